"""Table-change operators and writers: SQL null rules, idempotent reruns and equivalent forms."""

import os
import tempfile

from pyspark.sql import functions as F

from tablero.operators.changes import add_column, append_rows, delete_where, update_from, update_where
from tablero.plans import university
from tablero.sources.sinks import append, create_table, replace_partitions


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, 0 if v is None else v) for v in r))


def test_update_where_skips_null_conditions(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id bigint, v int")
    out = update_where(df, F.col("v") > 15, {"v": F.col("v") + 1})
    assert rows(out) == [(1, 10), (2, None), (3, 31)]
    assert rows(update_where(df, None, {"v": 0})) == [(1, 0), (2, 0), (3, 0)]


def test_update_from_changes_matched_rows_only(spark):
    target = spark.createDataFrame([(1, 0), (2, 5)], "id bigint, n int")
    source = spark.createDataFrame([(1, 7), (9, 9)], "id bigint, total bigint")
    assert rows(update_from(target, source, "id", {"n": "total"})) == [(1, 7), (2, 5)]


def test_delete_where_keeps_rows_with_null_condition(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 5)], "id bigint, v int")
    assert rows(delete_where(df, F.col("v") > 2)) == [(1, 1), (2, None)]


def test_add_column_and_append_rows(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    with_col = add_column(df, "saldo", 0, "decimal(18,2)")
    assert with_col.schema["saldo"].dataType.simpleString() == "decimal(18,2)"
    assert add_column(with_col, "saldo", 5).collect() == with_col.collect()
    more = append_rows(with_col, spark.createDataFrame([(2,)], "id bigint"))
    assert sorted(r["id"] for r in more.collect()) == [1, 2]


def test_create_table_is_kept_and_partition_replacement_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(base, "t")
    schema = "dia date, n bigint"
    created = create_table(spark, path, spark.createDataFrame([], schema).schema)
    assert created.count() == 0
    day = spark.createDataFrame([("2025-07-01", 1)], "d string, n bigint").select(F.to_date("d").alias("dia"), "n")
    replace_partitions(day, path, ["dia"])
    again = replace_partitions(day, path, ["dia"])
    assert again.count() == 1
    assert append(day, os.path.join(base, "log")).count() == 1


def test_equivalent_university_forms_agree(spark):
    departamentos = spark.createDataFrame([(1, "A"), (2, "B")], "id bigint, departamento string")
    profesores = spark.createDataFrame([(10, "p", 1), (11, "q", None)], "id_profesor bigint, profesor string, id_departamento bigint")
    asignaturas = spark.createDataFrame(
        [(100, "x", "g", 10), (101, "y", "g", None), (102, "z", "g", 99)],
        "id bigint, asignatura string, grado string, id_profesor bigint",
    )
    wide = university.empty_departments_wide(departamentos, profesores)
    assert rows(wide.select("id", "departamento")) == rows(university.empty_departments(departamentos, profesores))
    assert rows(university.unstaffed_subjects_right(asignaturas, profesores)) == rows(
        university.unstaffed_subjects(asignaturas, profesores)
    ) == [(101, "y"), (102, "z")]
