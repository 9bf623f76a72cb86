"""Rentals and payments stored in buckets, and the check of what was paid against the rate of the time."""

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal as D

import pytest

from tablero.plans import revenue
from tablero.sources.buckets import bucket_rentals, read_buckets
from tablero.sources.schemas import SCHEMAS
from tablero.sources.tables import Tables

DAY = lambda m, d=1: dt.datetime(2025, m, d)


@pytest.fixture
def store(spark):
    rentals = [(i, 7, copy, 1, at, None, at) for i, copy, at in [(1, 1, DAY(1)), (2, 1, DAY(2)), (3, 1, DAY(3)), (4, 2, DAY(1)), (5, 3, DAY(1)), (6, 9, DAY(1)), (7, 1, DAY(2))]]
    paid = [(1, 1, "3.00"), (2, 2, "0.98"), (3, 3, "9.00"), (4, 3, "-8.00"), (5, 4, "1.00"), (6, 5, "0.00"), (7, 6, "0.00"), (8, 7, None)]
    payments = [(i, r, None, t and D(t), DAY(6)) for i, r, t in paid]
    db = Tables.of(
        spark, alquiler=spark.createDataFrame([*rentals, rentals[0]], SCHEMAS["alquiler"]),
        pago=spark.createDataFrame([*payments, payments[0], payments[2]], SCHEMAS["pago"]),
        inventario=spark.createDataFrame([(1, 10, 1), (2, 20, 1), (3, 30, 1)], SCHEMAS["inventario"]),
        pelicula=spark.createDataFrame([(10, "a", 1, D("2.00"), 90), (20, "b", 1, D("1.50"), 90), (30, "c", 1, None, 90)], SCHEMAS["pelicula"]),
    )
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "mis datos")
    changes = [(10, DAY(3), D("0.99"), D("2.00")), (10, DAY(2), D("3.99"), D("0.99"))]
    return bucket_rentals(db, out, 4), spark.createDataFrame(changes, "id_pelicula bigint, fecha timestamp_ntz, anterior decimal(18,2), nuevo decimal(18,2)"), out


def test_rates_follow_their_changes(store):
    found = revenue.undercharged_rentals(*store[:2]).collect()
    assert sorted((r["id_alquiler"], r["tarifa"], r["pagado"], r["falta"]) for r in found) == [
        (1, D("3.99"), D("3.00"), D("0.99")), (2, D("0.99"), D("0.98"), D("0.01")), (3, D("2.00"), D("1.00"), D("1.00")), (4, D("1.50"), D("1.00"), D("0.50")),
    ]


def test_rentals_and_payments_join_without_a_shuffle(spark, store):
    db, _, out = store
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        again = read_buckets(spark, f"{out}/pago", "id_pago bigint, id_alquiler bigint, id_cliente bigint, total decimal(18,2), fecha_pago timestamp_ntz", "id_alquiler", 4)
        for payments in (db.pago, again):
            joined = db.alquiler.join(payments.groupBy("id_alquiler").count(), "id_alquiler")
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and not re.search(r"\bExchange\b", plan)
            assert joined.count() == 7
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
