"""Job guarantees: strict guards write nothing, reruns leave the same tables, every ingested row is
either clean or quarantined."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablero.operators.guards import GuardRejected
from tablero.plans import budgets, rental_jobs
from tablero.sources import ingest
from tablero.sources.schemas import SCHEMAS
from tablero.sources.sinks import add_columns, create_table, read_snapshot, snapshot_path, write_snapshot
from tablero.sources.tables import Tables

D = Decimal
T = dt.datetime(2025, 6, 10)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rentals(spark):
    rows = [
        (1, 1, 1, 1, T, T + dt.timedelta(days=2), T),
        (1, 1, 1, 1, T, T + dt.timedelta(days=2), T),  # repeated delivery
        (2, 99, 1, 1, T, None, T),  # unknown customer
        (3, 1, 77, None, T, None, T),  # unknown copy
        (4, 1, 1, 1, T, T - dt.timedelta(days=1), T),  # returned before rented
        (5, 2, 1, 1, T, None, T + dt.timedelta(hours=1)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["alquiler"])


def _customers(spark):
    return spark.createDataFrame(
        [(1, "n", "a", None, 1, 1, T, None), (2, "m", "b", None, 1, 1, T, None)], SCHEMAS["cliente"]
    )


def test_ingest_splits_every_distinct_row_once_and_reruns_give_the_same_table(spark):
    base = _scratch()
    raw = os.path.join(base, "raw")
    _rentals(spark).write.parquet(raw)
    inventario = spark.createDataFrame([(1, 1, 1)], SCHEMAS["inventario"])
    out = os.path.join(base, "out")
    first = sorted(tuple(r) for r in ingest.ingest_rentals(spark, raw, _customers(spark), inventario, out).collect())
    again = sorted(tuple(r) for r in ingest.ingest_rentals(spark, raw, _customers(spark), inventario, out).collect())
    assert first == again
    assert [r[0] for r in first] == [1, 5]
    quarantined = read_snapshot(spark, out).filter("destino = 'cuarentena'")
    assert sorted(r["id_alquiler"] for r in quarantined.collect()) == [2, 3, 4]
    reasons = {r["id_alquiler"]: r["motivo"] for r in quarantined.collect()}
    assert reasons[2] == ingest.UNKNOWN_CUSTOMER and reasons[3] == ingest.UNKNOWN_COPY
    assert reasons[4] == ingest.RETURN_BEFORE_RENTAL


def test_strict_rental_guard_writes_nothing(spark):
    base = _scratch()
    db = Tables.of(spark, alquiler=_rentals(spark), pago=spark.createDataFrame([], SCHEMAS["pago"]))
    with pytest.raises(GuardRejected):
        rental_jobs.write_rental_insert_guard(db, os.path.join(base, "out"), corte="2025-06-01 00:00:00", strict=True)
    assert not os.path.exists(os.path.join(base, "out"))
    labels = rental_jobs.write_rental_insert_guard(db, os.path.join(base, "out"), corte="2025-06-01 00:00:00")
    assert sorted(r["id_alquiler"] for r in labels.filter("aceptado").collect()) == [1, 2, 5]


def test_strict_budget_guard_writes_nothing(spark):
    base = _scratch()
    rows = spark.createDataFrame(
        [(1, "a", D("-1.00"), dt.date(2025, 1, 1), "ABIERTO"), (2, "b", D("1.00"), dt.date(2025, 1, 1), "ABIERTO")],
        SCHEMAS["presupuestos"],
    )
    with pytest.raises(GuardRejected):
        budgets.write_budget_insert_guard(rows, os.path.join(base, "out"), strict=True)
    assert not os.path.exists(os.path.join(base, "out"))


def test_dated_jobs_replace_their_own_rows_on_rerun(spark):
    base = _scratch()
    pelicula = spark.createDataFrame([(1, "Uno", 1, D("1.00"), 90), (2, "Dos", 1, D("1.00"), 90)], SCHEMAS["pelicula"])
    inventario = spark.createDataFrame([(1, 1, 1)], SCHEMAS["inventario"])
    db = Tables.of(spark, pelicula=pelicula, inventario=inventario, alquiler=_rentals(spark))
    out = os.path.join(base, "alertas")
    rental_jobs.write_idle_film_alerts(db, out, "2025-07-01")
    rental_jobs.write_idle_film_alerts(db, out, "2025-07-01")
    rental_jobs.write_idle_film_alerts(db, out, "2025-07-02")
    table = spark.read.parquet(out)
    assert sorted((r["id_pelicula"], str(r["dia"])) for r in table.collect()) == [(2, "2025-07-01"), (2, "2025-07-02")]


def test_partitioned_snapshot_writes_few_files_per_partition(spark):
    path = os.path.join(_scratch(), "by_month")
    df = spark.range(4000, numPartitions=16).select("id", (F.col("id") % 3).alias("mes"))
    back = write_snapshot(df, path, ["mes"])
    assert back.count() == 4000
    for month in range(3):
        folder = os.path.join(snapshot_path(spark, path), f"mes={month}")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(files) == 1, files


def test_a_rewrite_that_stops_leaves_the_old_table(spark):
    out = os.path.join(_scratch(), "tabla")
    write_snapshot(spark.range(3), out)
    failing = read_snapshot(spark, out).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_snapshot(failing, out)
    half = os.path.join(out, "version=000007-half")  # written, but never marked complete
    spark.range(1).write.parquet(half)
    assert sorted(r["id"] for r in read_snapshot(spark, out).collect()) == [0, 1, 2]
    assert sorted(r["id"] for r in write_snapshot(spark.range(5, 6), out).collect()) == [5]
    assert [r["id"] for r in read_snapshot(spark, out).collect()] == [5]
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, os.path.join(out, "other"))


def test_columns_are_added_to_a_stored_table_once(spark):
    out = os.path.join(_scratch(), "cliente")
    write_snapshot(spark.range(3).withColumnRenamed("id", "id_cliente"), out)
    table = add_columns(spark, out, {"saldo": (0, "decimal(18,2)"), "ID_CLIENTE": (9, "int")})
    assert table.columns == ["id_cliente", "saldo"] and [r["saldo"] for r in table.collect()] == [D("0.00")] * 3
    before = snapshot_path(spark, out)
    add_columns(spark, out, {"saldo": (5, "decimal(18,2)")})
    assert snapshot_path(spark, out) == before


def test_a_table_is_created_where_a_stopped_run_left_an_empty_folder(spark):
    out = os.path.join(_scratch(), "alertas")
    os.makedirs(os.path.join(out, "_temporary"))
    assert create_table(spark, out, SCHEMAS["idioma"]).count() == 0
    files = sorted(os.listdir(out))
    create_table(spark, out, SCHEMAS["idioma"])
    assert sorted(os.listdir(out)) == files


def test_expense_batches_keep_each_others_log(spark):
    out = os.path.join(_scratch(), "gastos")
    budget = spark.createDataFrame([(1, "a", D("10.00"), dt.date(2025, 1, 1), "ABIERTO")], SCHEMAS["presupuestos"])
    days = [(1, 1, D("2.00"), dt.datetime(2025, 1, 1), None), (2, 1, D("3.00"), dt.datetime(2025, 1, 2), None)]
    gastos = spark.createDataFrame(days, SCHEMAS["gastos"])
    budgets.write_apply_expenses(Tables.of(spark, presupuestos=budget, gastos=gastos), out, "2025-01-01", "2025-01-02")
    lowered = read_snapshot(spark, os.path.join(out, "presupuestos"), SCHEMAS["presupuestos"])
    after = budgets.write_apply_expenses(Tables.of(spark, presupuestos=lowered, gastos=gastos), out, "2025-01-02", "2025-01-03")
    assert [r["monto"] for r in after.collect()] == [D("5.00")]
    assert spark.read.parquet(os.path.join(out, "log")).count() == 2


def test_percentages_of_the_largest_amounts(spark):
    rows = spark.createDataFrame([(D("5000000000000.00"), D("1000000000000.00")), (D("1.00"), D("3.00"))], "a decimal(18,2), b decimal(18,2)")
    assert [r[0] for r in rows.select(budgets.percent_of(F.col("a"), F.col("b"))).collect()] == [D("500.00"), D("33.33")]
