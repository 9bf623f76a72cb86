"""Dangling references: what is found, and that each value is grouped once."""

from tablero.operators.quality import dangling_references


def test_both_sides_are_grouped_together(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "c int")
    parent = spark.createDataFrame([(1,), (1,), (4,), (None,)], "p bigint")
    found = dangling_references(child, "c", parent, "p")
    assert sorted(map(tuple, found.collect())) == [(2, 2), (3, 1)]
    plan = dangling_references(child, "c", parent, "p")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
