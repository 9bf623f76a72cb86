"""Contiguous shards of nearly equal bytes from global prefix sums.

Documents are put in one global order by a hash of their text, sorted in parallel, and each gets the
number of bytes before it: the total of all earlier partitions plus its running sum within its own.
Shards are cut where that sum passes equal targets. Copies of a text are neighbours in this order; a
cut that would split a small group of them moves to the group's edge.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.common import stored, text_of


def assign_shards(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = 16, slack: float = 0.01) -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1 for the separator. ``slot`` numbers a shard's documents
    from 0 without gaps. Documents with equal texts share a shard unless they take more than
    ``slack`` of a shard's target together; such a group is cut like any other rows, so one text
    with a third of all copies cannot fill a shard. Null and empty texts are equal. Repeated rows are
    documents of their own, and null ids are allowed.

    Only ids, sizes and hashes are shuffled. They are written once in their global order, so offsets
    and rows come from one and the same partitioning.
    """
    whole = text_of(text)
    sized = docs.select(
        F.col(id).alias("_id"), (F.octet_length(whole) + 1).cast("bigint").alias("_size"),
        F.crc32(whole.cast("binary")).alias("_crc"), F.xxhash64(whole).alias("_text"),
    ).withColumn("_spread", F.xxhash64("_id"))
    order = ["_text", "_spread", "_id"]
    at = F.monotonically_increasing_id()
    placed = stored(
        sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.shiftright(at, 33)).withColumn("_at", at),
        "ordered-documents",
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows")).select(
        F.col("_part").alias("_p"),
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
    )
    own = Window.partitionBy("_part").orderBy("_at")
    summed = (
        placed.withColumn("_to", F.sum("_size").over(own)).withColumn("_n", F.row_number().over(own) - 1)
        .join(F.broadcast(offsets), F.col("_part") == F.col("_p"))
        .withColumn("_from", F.col("_bytes_before") + F.col("_to") - F.col("_size"))
        .withColumn("_row", F.col("_rows_before") + F.col("_n"))
        .select("_id", "_size", "_crc", "_text", "_from", "_row")
    )
    total = placed.agg(F.sum("_size")).first()[0] or 0
    cuts = _cuts(summed, total, shards, slack)
    shard = sum((F.col("_from") >= F.lit(cut)).cast("int") for cut in cuts) if cuts else F.lit(0)
    sharded = summed.withColumn("shard", shard)
    first = sharded.groupBy(F.col("shard").alias("_shard")).agg(F.min("_row").alias("_first"))
    return sharded.join(F.broadcast(first), F.col("shard") == F.col("_shard")).select(
        F.col("_id").alias(id), F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"), "shard",
        (F.col("_row") - F.col("_first")).alias("slot"),
    )


def _cuts(summed: DataFrame, total: int, shards: int, slack: float) -> list[int]:
    """The byte offsets at which shards 1, 2, ... begin."""
    goals = [total * k // shards for k in range(1, shards)]
    if not total:
        return goals
    shard_of = lambda at: F.floor(at.cast("double") * shards / total)
    hit = shard_of(F.col("_from")) != shard_of(F.col("_from") + F.col("_size"))
    texts = [r["_text"] for r in summed.filter(hit).select("_text").distinct().collect()]
    groups = summed.filter(F.col("_text").isin(texts)).groupBy("_text").agg(
        F.min("_from").alias("a"), F.max(F.col("_from") + F.col("_size")).alias("b"), F.max("_size").alias("one")
    )
    spans = sorted((r["a"], r["b"]) for r in groups.collect() if r["b"] - r["a"] <= max(r["one"], slack * total / shards))
    starts = [a for a, _ in spans]
    moved = []
    for goal in goals:
        i = bisect_right(starts, goal) - 1
        if i >= 0 and spans[i][0] <= goal <= spans[i][1]:
            goal = min(spans[i], key=lambda edge: abs(edge - goal))
        moved.append(goal)
    return moved


def write_shards(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text", shards: int = 16) -> None:
    """Write ``docs`` to a new folder ``path``, one ``shard=<n>`` folder per shard, rows in slot order.

    Ids must be unique and not null, since rows find their shard by id.
    """
    placed = assign_shards(docs, id, text, shards).select(F.col(id).alias("_id"), "shard", "slot")
    rows = docs.join(placed, docs[id] == F.col("_id")).drop("_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
