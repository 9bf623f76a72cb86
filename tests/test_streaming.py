"""Streaming jobs agree with their batch counterparts and resume from checkpoints."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tablero.plans import rental_jobs
from tablero.sources.ingest import judge_rentals, split_valid
from tablero.sources.schemas import SCHEMAS
from tablero.sources.tables import Tables
from tablero.streaming import budgets as budget_streams
from tablero.streaming import rentals as rental_streams
from tablero.streaming.common import _parts, add_to_totals, read_totals, unseen


def _rental(i, employee, day, copy=1, customer=1):
    t = dt.datetime(2025, 1, day)
    return (i, customer, copy, employee, t, None, t + dt.timedelta(hours=1))


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_staff_counters_resume_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    empleado = spark.createDataFrame([(1, "A", "B", 1, 10), (2, "C", "D", 1, 0), (3, "E", "F", 2, 5)], SCHEMAS["empleado"])
    first = [_rental(1, 1, 1), _rental(2, 1, 1), _rental(3, 2, 2), _rental(4, None, 2)]
    second = [_rental(3, 2, 2), _rental(5, 2, 3), _rental(6, 99, 3)]  # rental 3 delivered again
    _land(spark, first, SCHEMAS["alquiler"], source)
    rental_streams.start_staff_counters(spark, source, sink, checkpoint).awaitTermination()
    _land(spark, second, SCHEMAS["alquiler"], source)
    rental_streams.start_staff_counters(spark, source, sink, checkpoint).awaitTermination()
    streamed = sorted(tuple(r) for r in rental_streams.staff_counters(spark, empleado, sink).collect())
    all_rows = spark.createDataFrame(first + second, SCHEMAS["alquiler"])
    batch = rental_jobs.staff_rental_counts(Tables.of(spark, empleado=empleado, alquiler=all_rows))
    assert streamed == sorted(tuple(r) for r in batch.collect()) == [(1, 12), (2, 2), (3, 5)]


def test_daily_store_counts_accept_late_rows(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    inventario = spark.createDataFrame([(1, 1, 7), (2, 1, 8)], SCHEMAS["inventario"])
    on_time = [_rental(1, 1, 20), _rental(2, 1, 25, copy=2)]
    late = dt.datetime(2025, 1, 2)
    late_row = (3, 1, 1, 1, late, None, dt.datetime(2025, 3, 30))  # loaded 87 days after the rental
    _land(spark, on_time, SCHEMAS["alquiler"], source)
    rental_streams.start_daily_store_rentals(spark, source, inventario, sink, checkpoint).awaitTermination()
    _land(spark, [late_row, _rental(4, 1, 28, copy=3)], SCHEMAS["alquiler"], source)
    rental_streams.start_daily_store_rentals(spark, source, inventario, sink, checkpoint).awaitTermination()
    out = sorted(tuple(r) for r in rental_streams.daily_store_rentals(spark, sink).collect())
    assert out == [(7, dt.date(2025, 1, 2), 1), (7, dt.date(2025, 1, 20), 1), (8, dt.date(2025, 1, 25), 1)]


def test_budget_spend_keeps_running_totals(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    t = dt.datetime(2025, 1, 1)
    _land(spark, [(1, 1, Decimal("2.00"), t, None), (2, None, Decimal("1.00"), t, None)], SCHEMAS["gastos"], source)
    budget_streams.start_budget_spend(spark, source, sink, checkpoint).awaitTermination()
    _land(spark, [(3, 1, None, t, None), (4, 5, None, t, None)], SCHEMAS["gastos"], source)
    budget_streams.start_budget_spend(spark, source, sink, checkpoint).awaitTermination()
    out = sorted(tuple(r) for r in budget_streams.budget_spend(spark, sink).collect())
    assert out == [(1, 2, Decimal("2.00")), (5, 1, None)]


def test_daily_store_counts_do_not_depend_on_the_session_zone(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    inventario = spark.createDataFrame([(1, 1, 7)], SCHEMAS["inventario"])
    late_evening = (1, 1, 1, 1, dt.datetime(2025, 1, 2, 23, 30), None, dt.datetime(2025, 1, 3))
    early_morning = (2, 1, 1, 1, dt.datetime(2025, 1, 2, 0, 30), None, dt.datetime(2025, 1, 3))
    _land(spark, [late_evening, early_morning], SCHEMAS["alquiler"], source)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        rental_streams.start_daily_store_rentals(spark, source, inventario, sink, checkpoint).awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    out = sorted(tuple(r) for r in rental_streams.daily_store_rentals(spark, sink).collect())
    assert out == [(7, dt.date(2025, 1, 2), 2)]


def test_rental_ingest_stream_matches_batch_ingest_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    cliente = spark.createDataFrame([(1, "n", "a", None, 1, 1, dt.datetime(2025, 1, 1), None)], SCHEMAS["cliente"])
    inventario = spark.createDataFrame([(1, 1, 1)], SCHEMAS["inventario"])
    loaded = dt.datetime(2025, 1, 10)
    first = [
        (1, 1, 1, 1, dt.datetime(2025, 1, 1), None, loaded),
        (2, 5, 1, 1, dt.datetime(2025, 1, 2), None, loaded),  # unknown customer
    ]
    second = [
        (1, 1, 1, 1, dt.datetime(2025, 1, 1), None, loaded),  # repeated delivery in a later batch
        (3, 1, 1, None, dt.datetime(2024, 11, 1), None, dt.datetime(2025, 1, 11)),  # late row
    ]
    _land(spark, first, SCHEMAS["alquiler"], source)
    rental_streams.start_rental_ingest(spark, source, cliente, inventario, sink, checkpoint).awaitTermination()
    _land(spark, second, SCHEMAS["alquiler"], source)
    rental_streams.start_rental_ingest(spark, source, cliente, inventario, sink, checkpoint).awaitTermination()
    streamed = sorted(tuple(r) for r in rental_streams.read_ingested_rentals(spark, sink).collect())
    good, _ = split_valid(judge_rentals(spark.createDataFrame(first + second, SCHEMAS["alquiler"]), cliente, inventario))
    assert streamed == sorted(tuple(r) for r in good.collect())
    assert [r[0] for r in streamed] == [1, 3]
    assert [r["id_alquiler"] for r in rental_streams.read_quarantined_rentals(spark, sink).collect()] == [2]


def test_rental_ingest_stream_with_spread_keys_matches_batch_without_broadcasts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(base, p) for p in ("landing", "sink", "checkpoint"))
    cliente = spark.createDataFrame(
        [(1, "n", "a", None, 1, 1, dt.datetime(2025, 1, 1), None), (2, "m", "b", None, 1, 1, dt.datetime(2025, 1, 1), None)],
        SCHEMAS["cliente"],
    )
    inventario = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], SCHEMAS["inventario"])
    first = [_rental(i, 1, 1 + i % 20, copy=1 + i % 3, customer=1) for i in range(1, 31)] + [_rental(31, 1, 2, customer=7)]
    second = [_rental(5, 1, 6, copy=3, customer=1), _rental(32, 1, 25, customer=2)]  # rental 5 delivered again
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch in (first, second):
            _land(spark, batch, SCHEMAS["alquiler"], source)
            rental_streams.start_rental_ingest(
                spark, source, cliente, inventario, sink, checkpoint, key_spread=3
            ).awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    streamed = sorted(tuple(r) for r in rental_streams.read_ingested_rentals(spark, sink).collect())
    good, bad = split_valid(judge_rentals(spark.createDataFrame(first + second, SCHEMAS["alquiler"]), cliente, inventario))
    assert streamed == sorted(tuple(r) for r in good.collect())
    quarantined = sorted(r["id_alquiler"] for r in rental_streams.read_quarantined_rentals(spark, sink).collect())
    assert quarantined == sorted(r["id_alquiler"] for r in bad.collect())
    assert quarantined


def test_rentals_loaded_long_ago_are_ingested_and_counted(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(base, "landing")
    cliente = spark.createDataFrame([(1,)], "id_cliente bigint")
    inventario = spark.createDataFrame([(1, 1, 7)], SCHEMAS["inventario"])
    empleado = spark.createDataFrame([(1, "A", "B", 1, 0)], SCHEMAS["empleado"])
    for number, day in ((1, 10), (2, 5), (3, 11), (2, 5)):  # load days out of order, then a repeated delivery
        _land(spark, [_rental(number, 1, day)], SCHEMAS["alquiler"], source)
        rental_streams.start_rental_ingest(
            spark, source, cliente, inventario, os.path.join(base, "sink"), os.path.join(base, "checkpoint")
        ).awaitTermination()
        rental_streams.start_staff_counters(
            spark, source, os.path.join(base, "counts"), os.path.join(base, "counts-checkpoint")
        ).awaitTermination()
    kept = rental_streams.read_ingested_rentals(spark, os.path.join(base, "sink"))
    assert sorted(r["id_alquiler"] for r in kept.collect()) == [1, 2, 3]
    counts = rental_streams.staff_counters(spark, empleado, os.path.join(base, "counts"))
    assert [tuple(r) for r in counts.collect()] == [(1, 3)]


def test_running_totals_are_folded_and_replayed_batches_count_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "mis totales")
    expected = {}
    for number in range(12):
        rows = [(key, number + key) for key in range(number % 4, 6)]
        for attempt in range(2 if number % 3 == 0 else 1):  # every third batch runs twice
            add_to_totals(spark.createDataFrame(rows, "k int, v bigint"), number, path, ["k"])
        for key, value in rows:
            expected[key] = expected.get(key, 0) + value
        assert {r["k"]: r["v"] for r in read_totals(spark, path, ["k"], ["v"]).collect()} == expected
        totals, log = _parts(spark, path)
        assert totals.count() + log.count() <= 2 * len(expected)


def test_only_new_keys_pass_whatever_the_order_of_days_and_replays(spark):
    seen = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "seen")
    day = lambda i: dt.date(2025, 1, 1 + i % 5)  # copies share their day
    batches = [[1, 7, 3, 3], [3, 12, 2], [2, 7, 1], [], [12, 4]]
    taken = []
    for number, ids in enumerate(batches):
        table = spark.createDataFrame([(i, day(i)) for i in ids], "id bigint, loaded date")
        for attempt in range(2):  # a replayed batch passes the same keys again
            found = sorted(r["id"] for r in unseen(table, number, "id", F.col("loaded"), seen).collect())
        taken.append(found)
    assert taken == [[1, 3, 7], [2, 12], [], [], [4]]
