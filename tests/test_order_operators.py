"""Neighbours, nearest values and chains against plain loops, with nulls, ties in periods and a busy key."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from tablero.operators.relational import nearest_value, reachable, spread_join, with_neighbour
from tablero.plans import rental_jobs
from tablero.session import session_for_rows
from tablero.sources.schemas import SCHEMAS
from tablero.sources.tables import Tables


def test_neighbours_and_nearest_values(spark):
    pick = random.Random(11)
    rows = [(pick.choice([1, 1, 1, 2, None]), at // 9, at, pick.choice([None, None, at])) for at in range(200)]
    table = spark.createDataFrame(pick.sample(rows, len(rows)), "k int, period int, at int, v int").repartition(3)
    for ahead in (False, True):
        near = {r["at"]: r["n"] and tuple(r["n"]) for r in with_neighbour(table, "k", F.col("period"), ["at"], ["v", "at"], "n", ahead).collect()}
        value = {r["at"]: r["n"] for r in nearest_value(table, "k", F.col("period"), ["at"], "v", "n", ahead).collect()}
        for i, (k, _, at, _) in enumerate(rows):
            others = [r for r in (rows[i + 1 :] if ahead else rows[:i][::-1]) if r[0] == k]
            assert near[at] == next(((v, a) for _, _, a, v in others), None)
            assert value[at] == next((v for _, _, _, v in others if v is not None), None)


def test_spread_joins_equal_plain_ones(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(90)] + [(None, 500)], "k int, at int")
    parents = spark.createDataFrame([(i, f"p{i}") for i in range(0, 60, 2)] + [(1, "one")], "k int, name string")
    for how in ("left", "inner"):
        plain = sorted(map(str, rows.join(parents, "k", how).collect()))
        assert sorted(map(str, spread_join(rows, parents, "k", "at", how).collect())) == plain


def test_repeated_parents_are_not_broadcast(spark):
    rows, parents = spark.range(90).selectExpr("id % 7 k", "id at"), spark.range(7).selectExpr("id k", "id name")
    assert "BroadcastHashJoin" in rows.join(parents, "k", "left")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in spread_join(rows, parents, "k", "at")._jdf.queryExecution().executedPlan().toString()


def test_only_nodes_on_the_chains_are_reached(spark):
    links = [(i, i + 3 if i + 3 < 300 else None) for i in range(300)] + [(900, 0), (901, None)]
    table = spark.createDataFrame(links, "id bigint, next bigint").repartition(3)
    starts = spark.createDataFrame([(1,), (901,), (290,)], "id bigint")
    assert sorted(r["id"] for r in reachable(table, starts).collect()) == sorted([*range(1, 300, 3), 290, 293, 296, 299, 901])
    assert reachable(table, starts.limit(0)).count() == 0


def test_ended_chains_are_spread_over_tasks(spark):
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    own = spark.newSession()
    for key, value in plain.items():
        own.conf.set(key, value)
    links = own.range(1000).selectExpr("id", "IF(id % 100 = 0, id + 1, NULL) AS next")
    files = reachable(links, own.range(1000)).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(r["count"] for r in files) < 500


def test_shuffles_follow_the_number_of_rows(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    wide = session_for_rows(spark, 2_000_001)
    assert wide.conf.get("spark.sql.shuffle.partitions") == "11" and wide.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session_for_rows(spark, 5).conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_payment_between_two_rentals_frees_the_customer(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    rentals = [(1, 7, day(1)), (2, 7, day(3)), (3, 7, day(5)), (4, 7, day(6)), (5, 7, day(6)), (6, 7, day(9)), (7, 8, day(2)), (8, 8, day(2)), (9, 9, day(1)), (10, 9, day(1))]
    rows = [(i, c, 1, 1, at, None, at) for i, c, at in rentals]
    payments = [(1, 1, day(5)), (2, 1, day(8)), (3, 3, day(5)), (4, 4, day(9)), (5, 2, day(1)), (6, 9, dt.datetime(2024, 1, 1)), (7, None, day(1))]
    db = Tables.of(
        spark, alquiler=spark.createDataFrame([*rows, rows[0], rows[4]], SCHEMAS["alquiler"]),
        pago=spark.createDataFrame([(i, r, 7, D("0.00"), at) for i, r, at in payments], SCHEMAS["pago"]),
    )
    found = {r["id_alquiler"]: r["bloqueado_por"] if not r["aceptado"] else "yes" for r in rental_jobs.debt_rule_replay(db).collect()}
    assert found == {1: "yes", 2: 1, 3: "yes", 4: "yes", 5: 4, 6: "yes", 7: "yes", 8: 7, 9: "yes", 10: "yes"}
