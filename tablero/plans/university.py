"""University reports over departments, teachers, subjects, people and enrolments.

Tables (column names as used below):

- ``departamentos``: id, departamento
- ``profesores``: id_profesor (a person id), profesor, id_departamento (nullable)
- ``asignaturas``: id, asignatura, grado, id_profesor (nullable), cuatrimestre, curso
- ``grados``: grado
- ``personas``: id, nif, nombre, apellido1, apellido2, telefono, sexo ('M' is a woman), tipo
  ('alumno' or 'profesor'), fecha_nacimiento
- ``matriculas``: id_alumno, id_asignatura, id_curso_escolar
- ``cursos``: id, anyo_inicio, anyo_fin

Missing-match questions (empty departments, idle teachers, unstaffed subjects) are anti joins;
counts with zeros are aggregates left-joined to the full dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.operators.relational import not_in, top_k

STUDENT = "alumno"
WOMAN = "M"


def teachers_with_department(departamentos: DataFrame, profesores: DataFrame) -> DataFrame:
    """Teachers whose department exists, with its name, by department, teacher name and id."""
    return (
        profesores.join(departamentos, profesores["id_departamento"] == departamentos["id"])
        .select("id_profesor", "profesor", "departamento")
        .orderBy("departamento", "profesor", "id_profesor")
    )


def departments_with_teachers(departamentos: DataFrame, profesores: DataFrame) -> DataFrame:
    """Every department with each of its teachers, or one row with null teacher if it has none."""
    return (
        departamentos.join(profesores, departamentos["id"] == profesores["id_departamento"], "left")
        .select("departamento", "id_profesor", "profesor")
        .orderBy(F.col("departamento"), F.col("profesor").asc_nulls_first(), F.col("id_profesor"))
    )


def empty_departments(departamentos: DataFrame, profesores: DataFrame) -> DataFrame:
    """Departments whose id is no teacher's department."""
    staffed = profesores.select(F.col("id_departamento").alias("id"))
    return departamentos.join(staffed, "id", "left_anti").select("id", "departamento")


def empty_departments_wide(departamentos: DataFrame, profesores: DataFrame) -> DataFrame:
    """``empty_departments`` with an always-null teacher column, as a report layout."""
    return empty_departments(departamentos, profesores).withColumn("id_profesor", F.lit(None).cast("bigint"))


def idle_teachers(profesores: DataFrame, asignaturas: DataFrame) -> DataFrame:
    """Teachers whose id is no subject's teacher."""
    teaching = asignaturas.select("id_profesor").filter(F.col("id_profesor").isNotNull())
    return profesores.join(teaching, "id_profesor", "left_anti").select("id_profesor", "profesor")


def unstaffed_subjects(asignaturas: DataFrame, profesores: DataFrame) -> DataFrame:
    """Subjects whose teacher is null or is not a teacher."""
    return asignaturas.join(profesores.select("id_profesor"), "id_profesor", "left_anti").select("id", "asignatura")


def unstaffed_subjects_right(asignaturas: DataFrame, profesores: DataFrame) -> DataFrame:
    """``unstaffed_subjects`` phrased as a right join of teachers to subjects, keeping unmatched rows."""
    teachers = profesores.select(F.col("id_profesor").alias("_t"))
    joined = teachers.join(asignaturas, teachers["_t"] == asignaturas["id_profesor"], "right")
    return joined.filter(F.col("_t").isNull()).select("id", "asignatura")


def teachers_per_department(departamentos: DataFrame, profesores: DataFrame) -> DataFrame:
    """Teachers per department with at least one, largest first, then by name."""
    counts = profesores.groupBy(F.col("id_departamento").alias("id")).agg(F.count(F.lit(1)).alias("profesores"))
    return (
        departamentos.join(counts, "id")
        .select("id", "departamento", "profesores")
        .orderBy(F.col("profesores").desc(), F.col("departamento").asc())
    )


def subjects_per_degree(grados: DataFrame, asignaturas: DataFrame) -> DataFrame:
    """Subjects per degree, degrees without subjects included, largest first, then by name."""
    counts = asignaturas.groupBy("grado").agg(F.count(F.lit(1)).alias("_n"))
    return (
        grados.select("grado")
        .join(counts, "grado", "left")
        .select("grado", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("asignaturas"))
        .orderBy(F.col("asignaturas").desc(), F.col("grado").asc())
    )


def subjects_per_teacher(profesores: DataFrame, asignaturas: DataFrame) -> DataFrame:
    """Subjects taught by every teacher, zeros included, largest first, then by id."""
    counts = asignaturas.groupBy("id_profesor").agg(F.count(F.lit(1)).alias("_n"))
    return (
        profesores.join(counts, "id_profesor", "left")
        .select("id_profesor", "profesor", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("asignaturas"))
        .orderBy(F.col("asignaturas").desc(), F.col("id_profesor").asc())
    )


def idle_teachers_with_department(
    departamentos: DataFrame, profesores: DataFrame, asignaturas: DataFrame
) -> DataFrame:
    """Teachers of an existing department who teach no subject, with the department name."""
    idle = profesores.join(idle_teachers(profesores, asignaturas).select("id_profesor"), "id_profesor", "left_semi")
    return idle.join(departamentos, idle["id_departamento"] == departamentos["id"]).select(
        "id_profesor", "profesor", "departamento"
    )


def departments_not_teaching(departamentos: DataFrame, profesores: DataFrame, asignaturas: DataFrame) -> DataFrame:
    """Departments none of whose teachers teaches a subject (departments without teachers included)."""
    teaching = profesores.join(
        asignaturas.select("id_profesor").filter(F.col("id_profesor").isNotNull()), "id_profesor", "left_semi"
    )
    active = teaching.select(F.col("id_departamento").alias("id")).filter(F.col("id").isNotNull())
    return departamentos.join(active, "id", "left_anti").select("id", "departamento")


def students(personas: DataFrame) -> DataFrame:
    return personas.filter(F.col("tipo") == STUDENT)


def students_born_in(alumnos: DataFrame, anio: int = 1999) -> DataFrame:
    """One row: the number of students born in calendar year ``anio`` (a pushed-down range)."""
    born = (F.col("fecha_nacimiento") >= F.lit(f"{anio}-01-01").cast("date")) & (
        F.col("fecha_nacimiento") < F.lit(f"{anio + 1}-01-01").cast("date")
    )
    return alumnos.filter(born).agg(F.count(F.lit(1)).cast("bigint").alias("alumnos"))


def youngest_student(alumnos: DataFrame) -> DataFrame:
    """The whole row of the student with the latest birth date (ties: lower id)."""
    return top_k(alumnos, [F.col("fecha_nacimiento").desc_nulls_last(), F.col("id").asc()], 1)


def student_roster(personas: DataFrame) -> DataFrame:
    """Every student once, sorted by first surname, second surname, first name and id."""
    return (
        students(personas)
        .select("id", "apellido1", "apellido2", "nombre")
        .orderBy(
            F.col("apellido1").asc_nulls_first(),
            F.col("apellido2").asc_nulls_first(),
            F.col("nombre").asc_nulls_first(),
            F.col("id"),
        )
    )


def full_name(personas: DataFrame) -> F.Column:
    return F.concat_ws(" ", personas["nombre"], personas["apellido1"], personas["apellido2"])


def no_phone_by_suffix(personas: DataFrame, sufijo: str = "K") -> DataFrame:
    """People without a phone whose tax id ends in ``sufijo`` (ignoring case), with full names."""
    picked = personas.filter(F.col("telefono").isNull() & F.col("nif").ilike(f"%{sufijo}"))
    return picked.select("id", "nif", full_name(personas).alias("nombre_completo"))


def subjects_in_term(asignaturas: DataFrame, cuatrimestre: int = 1, curso: int = 3, grado: str | None = None) -> DataFrame:
    """Subjects taught in term ``cuatrimestre`` of year ``curso`` of degree ``grado`` (all degrees if None)."""
    cond = (F.col("cuatrimestre") == F.lit(cuatrimestre)) & (F.col("curso") == F.lit(curso))
    if grado is not None:
        cond = cond & (F.col("grado") == F.lit(grado))
    return asignaturas.filter(cond).select("id", "asignatura", "grado", "cuatrimestre", "curso")


def _enrolments(matriculas: DataFrame, asignaturas: DataFrame, cursos: DataFrame) -> DataFrame:
    return (
        matriculas.join(asignaturas.select(F.col("id").alias("id_asignatura"), "asignatura"), "id_asignatura")
        .join(cursos.select(F.col("id").alias("id_curso_escolar"), "anyo_inicio", "anyo_fin"), "id_curso_escolar")
    )


def women_enrolled(
    personas: DataFrame,
    matriculas: DataFrame,
    asignaturas: DataFrame,
    cursos: DataFrame,
    asignatura: str,
    anyo_inicio: int,
) -> DataFrame:
    """Women enrolled in the named subject (ignoring case) in the school year starting ``anyo_inicio``.

    One row per enrolment.
    """
    picked = _enrolments(matriculas, asignaturas, cursos).filter(
        (F.lower("asignatura") == F.lower(F.lit(asignatura))) & (F.col("anyo_inicio") == F.lit(anyo_inicio))
    )
    women = personas.filter(F.col("sexo") == WOMAN).select(F.col("id").alias("id_alumno"), "nombre", "apellido1")
    return picked.join(women, "id_alumno").select("id_alumno", "nombre", "apellido1", "asignatura", "anyo_inicio")


def student_subjects(
    personas: DataFrame, matriculas: DataFrame, asignaturas: DataFrame, cursos: DataFrame, nif: str
) -> DataFrame:
    """The subjects of the student with tax id ``nif``, with start and end year of each school year."""
    student = personas.filter(F.col("nif") == F.lit(nif)).select(F.col("id").alias("id_alumno"))
    return (
        _enrolments(matriculas, asignaturas, cursos)
        .join(student, "id_alumno", "left_semi")
        .select("id_alumno", "id_asignatura", "asignatura", "anyo_inicio", "anyo_fin")
    )


def non_teachers(personas: DataFrame, profesores: DataFrame) -> DataFrame:
    """People whose id is NOT IN the teachers' ids (SQL null rules)."""
    return not_in(personas, "id", profesores, "id_profesor").select("id", "nombre", "apellido1", "apellido2", "tipo")


def never_taken_subjects(
    departamentos: DataFrame, profesores: DataFrame, asignaturas: DataFrame, matriculas: DataFrame
) -> DataFrame:
    """(department, subject) of subjects nobody ever enrolled in and whose teacher has a department."""
    untaken = asignaturas.join(
        matriculas.select(F.col("id_asignatura").alias("id")), "id", "left_anti"
    ).select("id", "asignatura", "id_profesor")
    staffed = untaken.join(profesores.select("id_profesor", "id_departamento"), "id_profesor")
    return staffed.join(departamentos, staffed["id_departamento"] == departamentos["id"]).select(
        "departamento", staffed["id"].alias("id_asignatura"), "asignatura"
    )


def enrolled_women(personas: DataFrame, matriculas: DataFrame) -> DataFrame:
    """One row: the number of distinct female students with at least one enrolment."""
    women = students(personas).filter(F.col("sexo") == WOMAN).select("id")
    enrolled = women.join(matriculas.select(F.col("id_alumno").alias("id")), "id", "left_semi")
    return enrolled.agg(F.count(F.lit(1)).cast("bigint").alias("alumnas"))


def people_without_department(personas: DataFrame, profesores: DataFrame) -> DataFrame:
    """Name and id of everyone with no department: non-teachers and teachers without one."""
    joined = personas.join(profesores.select(F.col("id_profesor").alias("id"), "id_departamento"), "id", "left")
    return joined.filter(F.col("id_departamento").isNull()).select("id", "nombre", "apellido1", "apellido2")
