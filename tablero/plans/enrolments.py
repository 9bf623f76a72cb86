"""Enrolments: raw rows checked and joined with their student, subject and department, and an exam timetable."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.related import related_items
from tablero.session import output_dir
from tablero.sources.ingest import CLEAN, QUARANTINE
from tablero.sources.sinks import write_snapshot
from tablero.sources.tables import Tables

UNKNOWN_STUDENT = "alumno desconocido"
UNKNOWN_SUBJECT = "asignatura desconocida"
FACTS = ["id_alumno", "id_asignatura", "anyo_inicio", "anyo_fin", "sexo", "asignatura", "grado", "departamento"]


def judge_enrolments(db: Tables) -> DataFrame:
    """Every distinct enrolment as a fact row, with ``motivo``: why it is bad, null for a good one.

    The department is that of the subject's teacher; enrolments stay where there is none. The subjects with their
    teachers are a small catalogue that Spark broadcasts, so a crowded subject is no hot key.
    """
    teachers = db.profesor.select("id_profesor", "departamento")
    subjects = db.asignatura.join(teachers, "id_profesor", "left").select(
        F.col("id").alias("id_asignatura"), F.col("nombre").alias("asignatura"), "grado", "departamento", F.lit(True).alias("_subject")
    )
    people = db.persona.select(F.col("id").alias("id_alumno"), "sexo", F.lit(True).alias("_person"))
    rows = db.matricula.distinct().join(subjects, "id_asignatura", "left").join(people, "id_alumno", "left")
    reasons = F.concat_ws(
        "; ", F.when(F.col("_person").isNull(), F.lit(UNKNOWN_STUDENT)), F.when(F.col("_subject").isNull(), F.lit(UNKNOWN_SUBJECT))
    )
    return rows.select(*FACTS, F.nullif(reasons, F.lit("")).alias("motivo"))


def write_enrolment_facts(db: Tables, out: str) -> DataFrame:
    """Write good and bad enrolments in one pass and return the good ones as written.

    The table at ``out`` is partitioned by ``destino`` (``limpio`` or ``cuarentena``) and the school year's start.
    """
    target = F.when(F.col("motivo").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    written = write_snapshot(judge_enrolments(db).withColumn("destino", target), out, ["destino", "anyo_inicio"])
    return written.filter(F.col("destino") == CLEAN).select(*FACTS)


def exam_slots(db: Tables, anyo: int = 2024) -> DataFrame:
    """A timetable for the exams of the school year that starts in ``anyo``: no student has two at once.

    One row per subject with an enrolment: ``alumnos``, its distinct students, and ``franja``, its slot from 1. The
    subjects with the most clashes are placed first, each in the first slot free of clashes, so none could sit
    earlier, and if n subjects at most clash with n - 1 others or more, n slots are enough.

    Clashes are counted over all students in parallel. What one task then places is the catalogue of subjects,
    which does not grow with the students.
    """
    enrolled = db.matricula.filter(F.col("anyo_inicio") == anyo).select("id_alumno", "id_asignatura").distinct()
    subjects = enrolled.groupBy("id_asignatura").agg(F.count(F.lit(1)).alias("alumnos"))
    pairs = related_items(enrolled, "id_alumno", "id_asignatura", None).select("item", "related")
    clashes = pairs.groupBy(F.col("item").alias("id_asignatura")).agg(F.collect_list("related").alias("_others"), F.count(F.lit(1)).alias("_n"))
    listed = subjects.join(clashes, "id_asignatura", "left").select("id_asignatura", "alumnos", F.coalesce("_others", F.array().cast("array<bigint>")).alias("_others"), F.coalesce("_n", F.lit(0)).alias("_n"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[int, int] = {}
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(3)]
            for subject, _, others in zip(*columns):
                taken = {slots[o] for o in others if o in slots}
                slots[subject] = next(slot for slot in count(1) if slot not in taken)
            found = pa.array([slots[subject] for subject in columns[0]], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["id_asignatura", "alumnos", "franja"])

    in_order = listed.repartition(1).sortWithinPartitions(F.col("_n").desc(), "id_asignatura")
    return in_order.select("id_asignatura", "alumnos", "_others").mapInArrow(place, "id_asignatura bigint, alumnos bigint, franja int")


ENROLMENT_FACTS_SQL = """
SELECT m.id_alumno, m.id_asignatura, m.anyo_inicio, m.anyo_fin, p.sexo, s.nombre AS asignatura, s.grado, t.departamento
FROM (SELECT DISTINCT * FROM matricula) m
JOIN persona p ON p.id = m.id_alumno
JOIN asignatura s ON s.id = m.id_asignatura
LEFT JOIN profesor t ON t.id_profesor = s.id_profesor
"""


def run_enrolment_facts(spark: SparkSession, path: str) -> DataFrame:
    return write_enrolment_facts(Tables.at(spark, path), output_dir(spark, "university", "matriculas"))


def run_exam_slots(spark: SparkSession, path: str) -> DataFrame:
    return exam_slots(Tables.at(spark, path))
