"""Running totals against plain addition, and their use for budgets that were overspent."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tablero.operators.relational import running_totals
from tablero.plans import budgets
from tablero.sources.schemas import SCHEMAS
from tablero.sources.tables import Tables


@pytest.fixture
def many_tasks(spark):
    names = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ["false", "8"]):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_totals_match_adding_up_and_a_busy_key_is_spread_out(spark, many_tasks):
    pick = random.Random(3)
    rows = [(1 if i % 4 else pick.choice([2, 3, None]), i // 25, i, pick.choice([None, -3, 0, 2, 9])) for i in range(2000)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "k int, day int, at int, v int").repartition(4)
    found = running_totals(table, "k", F.col("day"), ["at"], "v")
    sums, expected = {}, {}
    for k, _, at, v in sorted((r for r in rows if r[0] is not None), key=lambda r: r[2]):
        expected[at] = sums[k] = sums.get(k, 0) + (v or 0)
    assert found.columns == ["k", "day", "at", "v", "total"]
    assert {r["at"]: r["total"] for r in found.collect()} == expected
    tasks = [r["count"] for r in found.filter("k = 1").groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 3 and max(tasks) < 900


def test_overruns_with_ties_refunds_and_amounts_of_zero(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    budget = [(1, "a", D(10)), (2, "b", D(0)), (3, "c", D(-5)), (4, "d", None), (5, "e", D(10)), (6, "f", D(3))]
    gastos = [
        (11, 1, D(6), day(1)), (13, 1, D(5), day(2)), (12, 1, D(4), day(2)), (14, 1, D(-9), day(3)), (15, 1, D(90), day(4)),
        (21, 2, D(0), day(1)), (22, 2, None, day(1)), (23, 2, D("0.01"), day(1)), (31, 3, D(-7), day(1)), (32, 3, D(2), day(2)), (33, 3, D(1), day(2)),
        (41, 4, D(5), day(1)), (51, None, D(99), day(1)), (61, 6, D(5), day(1)), (62, 6, D(-5), day(1)), (91, 99, D(5), day(1)),
    ]
    db = Tables.of(
        spark,
        presupuestos=spark.createDataFrame([(*b, dt.date(2025, 1, 1), "ABIERTO") for b in budget], SCHEMAS["presupuestos"]),
        gastos=spark.createDataFrame([(*g, None) for g in gastos], SCHEMAS["gastos"]),
    )
    assert sorted(tuple(r) for r in budgets.budget_overruns(db).collect()) == [
        (1, 13, day(2), D(15), D(5)), (2, 23, day(1), D("0.01"), D("0.01")), (3, 33, day(2), D(-4), D(1)), (6, 61, day(1), D(5), D(2)),
    ]
