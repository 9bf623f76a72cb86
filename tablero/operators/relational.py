"""Relational building blocks shared by the domain reports.

Each operator is a DataFrame-to-DataFrame function. None collects data to the driver, and none
routes a whole key group through one task: per-key results are computed with aggregates (which
combine partially on the map side, so a hot key costs no more than a cold one) rather than with
windows partitioned by a possibly skewed key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.session import output_dir


def distinct_by_key(df: DataFrame, key: str | Sequence[str], *columns: str) -> DataFrame:
    """One row per key for tables whose repeated rows are exact copies.

    Repeated deliveries of a row are identical in every column, so keeping any row per key equals
    a distinct over all columns while shuffling only the key. ``columns`` selects the columns to
    keep first, so the shuffle carries only what the caller needs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns:
        wanted = list(dict.fromkeys([*keys, *columns]))
        df = df.select(*wanted)
    return df.dropDuplicates(keys)


def distinct_rows(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """The distinct rows of ``df``, shuffling whole rows only where ``key`` repeats.

    Rows are counted per key first (only the key is shuffled, and partial aggregation absorbs a
    hot key). A row whose key occurs once cannot equal any other row, so it passes through
    unshuffled; the rows of repeated keys, usually a small share, take a full-row ``distinct``,
    where copies collapse map-side. The repeated keys are matched null-safely, and adaptive
    execution broadcasts them when they turn out small. The result equals ``df.distinct()``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counts.filter(F.col("_n") > 1).select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)])
    on = [df[k].eqNullSafe(repeated[f"_r{i}"]) for i, k in enumerate(keys)]
    single = df.join(repeated, on, "left_anti")
    multiple = df.join(repeated, on, "left_semi").distinct()
    return single.unionByName(multiple)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; the caller passes a total order (ending in a unique key).

    Planned as a take-ordered (a bounded heap per partition, then a merge), never a full sort.
    """
    return df.orderBy(*order).limit(k)


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is NOT IN the keys of ``right``, with SQL's null rules.

    An empty ``right`` keeps every row; otherwise a null on the right empties the result, and a
    null left key is dropped. The right keys are de-duplicated first (map-side, so a key repeated
    on a large share of the rows costs little). The anti join is an ordinary shuffled (or
    broadcast) anti join that scales with both sides, and the two null rules are scalar subqueries
    evaluated once, instead of the null-aware anti join that Spark can only run by broadcasting
    ``right``.
    """
    keys = right.select(F.col(right_key).alias("_k"))
    stats = keys.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_k").isNull()).alias("nulls")).alias("s")
    ).scalar()
    present = keys.filter(F.col("_k").isNotNull()).distinct()
    kept = left.join(present, left[left_key] == F.col("_k"), "left_anti")
    return kept.filter(
        (stats["n"] == 0) | ((stats["nulls"] == 0) & F.col(left_key).isNotNull())
    )


def covering_groups(facts: DataFrame, entity: str, member: str, groups: DataFrame, group: str) -> DataFrame:
    """Relational division: (entity, group) pairs where the entity has every member of the group.

    ``facts`` holds (entity, member) pairs; ``groups`` holds (group, member) pairs. A group is
    covered when the number of its distinct members the entity has equals its size. Both counts
    are aggregates, so no per-entity candidate list is ever materialised.
    """
    members = groups.select(group, member).distinct()
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    held = (
        facts.select(entity, member)
        .distinct()
        .join(members, member)
        .groupBy(entity, group)
        .agg(F.count(F.lit(1)).alias("_held"))
    )
    return held.join(sizes, group).filter(F.col("_held") == F.col("_size")).select(entity, group)


def latest_per_key(changes: DataFrame, key: str | Sequence[str], seq: str, values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of the change with the highest ``seq``.

    ``max_by`` is an aggregate, so a key with many changes is combined map-side instead of being
    sorted in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(v) for v in values])
    latest = changes.groupBy(*keys).agg(F.max_by(packed, F.col(seq)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def first_per_key(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """For each key, ``value`` of the row that is first by ``order`` (an aggregate, skew-safe)."""
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return df.groupBy(key).agg(F.min(packed).alias("_first")).select(key, F.col("_first._v").alias(value))


def running_totals(
    rows: DataFrame, key: str, period: Column, order: Sequence[str], value: str, name: str = "total"
) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the key's rows up to each one, by ``order``.

    ``period`` cuts each key's rows into stretches and must never fall along ``order`` (a day or an hour of
    its time, say). Each stretch is summed up first; those few sums give what every stretch starts with, so
    a key that holds a large share of all rows is sorted stretch by stretch, in many tasks. Null values
    count as 0, rows without a key are left out, and ``order`` must be unique within a key.
    """
    dated = rows.filter(F.col(key).isNotNull()).withColumn("_period", period)
    sums = dated.groupBy(key, "_period").agg(F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(key).alias("_key"), F.col("_period").alias("_start"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(key, "_period").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = dated.join(starts, (F.col(key) == F.col("_key")) & F.col("_period").eqNullSafe(F.col("_start")))
    total = F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return met.withColumn(name, total).drop("_key", "_period", "_start", "_before")


def with_neighbour(
    rows: DataFrame, key: str, period: Column, order: Sequence[str], values: Sequence[str], name: str, ahead: bool = False
) -> DataFrame:
    """``rows`` with struct ``name``: the ``values`` of the key's row before each one by ``order``, or after it.

    Null where there is no such row. ``period`` works as in ``running_totals``: rows are ordered within a
    key's stretches, and only the last (or first) row of each is looked up from the next, so a key that
    holds a large share of all rows is spread over many tasks.
    """
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    dated = rows.withColumns({"_period": period, "_values": F.struct(*values)})
    edges = dated.groupBy(key, "_period").agg(edge("_values", F.struct(*order)).alias("_edge"))
    beyond = edges.select(
        F.col(key).alias("_key"), F.col("_period").alias("_from"), step("_edge").over(Window.partitionBy(key).orderBy("_period")).alias("_beyond")
    )
    near = dated.withColumn(name, step("_values").over(Window.partitionBy(key, "_period").orderBy(*order)))
    met = near.join(beyond, F.col(key).eqNullSafe(F.col("_key")) & F.col("_period").eqNullSafe(F.col("_from")))
    return met.withColumn(name, F.coalesce(name, "_beyond")).drop("_key", "_period", "_from", "_beyond", "_values")


def nearest_value(
    rows: DataFrame, key: str, period: Column, order: Sequence[str], value: str, name: str, ahead: bool = False
) -> DataFrame:
    """``rows`` with ``name``: the last ``value`` that is not null in an earlier row of the key, or the first in a later one.

    ``period`` works as in ``running_totals``. ``order`` must hold no nulls.
    """
    turned = lambda column: F.col(column).desc() if ahead else F.col(column).asc()
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    dated = rows.withColumn("_period", period)
    marked = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value")))
    edges = dated.groupBy(key, "_period").agg((F.min if ahead else F.max)(marked)["_value"].alias("_edge"))
    beyond = edges.select(
        F.col(key).alias("_key"), F.col("_period").alias("_from"),
        F.last("_edge", ignorenulls=True).over(before(Window.partitionBy(key).orderBy(turned("_period")))).alias("_beyond"),
    )
    within = F.last(value, ignorenulls=True).over(before(Window.partitionBy(key, "_period").orderBy(*map(turned, order))))
    met = dated.withColumn(name, within).join(beyond, F.col(key).eqNullSafe(F.col("_key")) & F.col("_period").eqNullSafe(F.col("_from")))
    return met.withColumn(name, F.coalesce(name, "_beyond")).drop("_key", "_period", "_from", "_beyond")


def spread_join(rows: DataFrame, parents: DataFrame, key: str, by: str, how: str = "left", spread: int = 16) -> DataFrame:
    """``rows`` joined with the parent row of their ``key``, where one key may hold a large share of all rows.

    Each parent is repeated for ``spread`` buckets, and rows are dealt over them by the hash of ``by``, so the rows
    of a busy key meet their parent in as many tasks. Spark's size estimate leaves out the repeats, so the parents
    are marked for a merge join; else it could send ``spread`` times a broadcast's limit through the driver.
    """
    repeated = parents.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).hint("merge")
    dealt = rows.withColumn("_bucket", F.pmod(F.hash(by), F.lit(spread)))
    return dealt.join(repeated, [key, "_bucket"], how).drop("_bucket")


def reachable(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The nodes on the chains that begin at ``starts`` (id) and follow ``links`` (id, next), starts included.

    Every node has one row in ``links``, with a null ``next`` at a chain's end. Each round doubles how far a link
    reaches, so a chain of a million nodes takes twenty rounds. Rounds are joins on the node, written to the
    shared folder, so that no plan grows with their number.
    """
    spark, rounds = links.sparkSession, output_dir(links.sparkSession, "chains", uuid.uuid4().hex)
    first = starts.select("id", F.lit(True).alias("_start"))
    table = links.join(first, "id", "left").select("id", "next", F.coalesce("_start", F.lit(False)).alias("reached"))
    count, number = -1, 0
    while True:
        table.write.parquet(f"{rounds}/{number}")
        table = spark.read.schema(table.schema).parquet(f"{rounds}/{number}")
        reached = table.filter("reached").count()
        if reached == count:
            return table.filter("reached").select("id")
        count, number = reached, number + 1
        hit = table.filter("reached and next is not null").select(F.col("next").alias("id"), F.lit(True).alias("_hit")).distinct()
        onward = table.filter("next is not null").select(F.col("id").alias("_id"), F.col("next").alias("_onward"))
        # Ended chains look for their own node, which has no onward link: nulls would all meet in one task.
        table = table.join(hit, "id", "left").join(onward, F.coalesce("next", "id") == F.col("_id"), "left").select(
            "id", F.col("_onward").alias("next"), (F.col("reached") | F.coalesce("_hit", F.lit(False))).alias("reached")
        )


def assign_dense_ids(df: DataFrame, order: Sequence[str], start: Column | int, name: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` (which must be unique per row).

    The rows are range-partitioned on ``order``, sorted, and written once to the shared folder with
    their partition number. Range partitioning samples its input, so running it again could cut the
    rows elsewhere; counts and ids therefore both come from the written table. A row's id is its
    position in its partition after the rows of all earlier partitions. No step puts all rows in one
    task, and a hot value of the leading column is split by the rest of the ordering.
    """
    start_col = F.lit(start) if isinstance(start, int) else start
    at = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    path = output_dir(df.sparkSession, "ordered", uuid.uuid4().hex)
    ranged.withColumn("_at", at).withColumn("_part", F.shiftright("_at", 33)).write.parquet(path)
    placed = df.sparkSession.read.parquet(path)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = placed.join(F.broadcast(offsets), "_part")
    position = F.col("_at") - F.shiftleft(F.col("_part"), 33)
    return numbered.withColumn(
        name, (start_col + F.coalesce(F.col("_before"), F.lit(0)) + position + 1).cast("bigint")
    ).drop("_at", "_part", "_before")
