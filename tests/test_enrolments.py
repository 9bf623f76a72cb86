"""Enrolments are either facts or quarantined with a reason; country names may be looked up without accents."""

import os
import random
import tempfile

from tablero.plans import countries, enrolments
from tablero.sources.schemas import SCHEMAS
from tablero.sources.sinks import read_snapshot
from tablero.sources.tables import Tables


def test_every_distinct_enrolment_is_a_fact_or_quarantined(spark):
    person = lambda i, sex: (i, None, "n", "a", None, None, sex, "alumno", None)
    enrolled = [(1, 10, 2020, 2021), (1, 10, 2020, 2021), (1, 10, 2021, 2022), (2, 11, 2020, 2021), (2, 12, 2020, 2021), (3, 10, 2020, 2021), (9, 99, 2020, 2021)]
    db = Tables.of(
        spark, persona=spark.createDataFrame([person(1, "M"), person(2, None)], SCHEMAS["persona"]),
        profesor=spark.createDataFrame([(5, 1, "Física"), (6, None, None)], SCHEMAS["profesor"]),
        asignatura=spark.createDataFrame([(10, "Óptica", 1, 1, 1, "G", 5), (11, "Ética", 1, 1, 1, None, 6), (12, "Arte", 1, 1, 1, "G", 77)], SCHEMAS["asignatura"]),
        matricula=spark.createDataFrame(enrolled, SCHEMAS["matricula"]),
    )
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "matriculas")
    facts = [
        (1, 10, 2020, 2021, "M", "Óptica", "G", "Física"), (1, 10, 2021, 2022, "M", "Óptica", "G", "Física"),
        (2, 11, 2020, 2021, None, "Ética", None, None), (2, 12, 2020, 2021, None, "Arte", "G", None),
    ]
    for _ in range(2):  # a rerun gives the same table
        assert sorted((tuple(r) for r in enrolments.write_enrolment_facts(db, out).collect()), key=lambda r: r[:3]) == facts
        bad = read_snapshot(spark, out).filter("destino = 'cuarentena'").select("id_alumno", "motivo")
        assert sorted(tuple(r) for r in bad.collect()) == [
            (3, enrolments.UNKNOWN_STUDENT), (9, f"{enrolments.UNKNOWN_STUDENT}; {enrolments.UNKNOWN_SUBJECT}"),
        ]


def test_country_names_with_and_without_accents(spark):
    table = spark.createDataFrame([(1, "Perú", 5, "A"), (2, "España", 7, "B")], "id int, name string, population bigint, continent string")
    asked = spark.createDataFrame([("peru",), ("PERÚ",), ("Peru\u0301",), ("Espana",), ("Per",)], "pedido string")
    found = lambda **options: sorted(r["pedido"] for r in countries.country_population(table, asked, **options).collect())
    assert found() == ["PERÚ"]
    assert found(ignore_accents=True) == ["Espana", "PERÚ", "Peru\u0301", "peru"]


def test_exam_slots_keep_clashing_subjects_apart(spark):
    pick = random.Random(2)
    rows = [(student, subject, 2024, 2025) for student in range(60) for subject in pick.sample(range(100, 125), pick.choice([1, 2, 3]))]
    rows += [(99, subject, 2024, 2025) for subject in range(100, 106)] + [(1, 200, 2024, 2025), (500, 201, 2024, 2025), (1, 300, 2023, 2024)] + rows[:20]
    found = {r["id_asignatura"]: (r["alumnos"], r["franja"]) for r in enrolments.exam_slots(Tables.of(spark, matricula=spark.createDataFrame(rows, SCHEMAS["matricula"]))).collect()}
    students, clashes = {}, {}
    for student, subject, year, _ in rows:
        if year == 2024:
            students.setdefault(subject, set()).add(student)
    for a in students:
        clashes[a] = {b for b in students if b != a and students[a] & students[b]}
    assert {s: n for s, (n, _) in found.items()} == {s: len(who) for s, who in students.items()}
    slot = {s: f for s, (_, f) in found.items()}
    for subject, others in clashes.items():
        assert slot[subject] not in {slot[o] for o in others}
        assert set(range(1, slot[subject])) <= {slot[o] for o in others}
    most = max(n for n in range(1, len(clashes) + 1) if sum(len(o) >= n - 1 for o in clashes.values()) >= n)
    assert max(slot.values()) <= most
