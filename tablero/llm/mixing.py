"""Mixing sources to target weights with weighted sampling without replacement.

Every source gets a budget of words. Whole epochs come first: a budget of 1.7 times the source takes
every document once and 0.7 of the source again. The documents of the last, partial epoch are chosen
as Efraimidis and Spirakis do it: each document draws an exponential key whose rate is its quality
weight, and documents are taken in key order until the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.common import WORD, stored, text_of

BUCKETS = 4096
MAX_SOURCES = 100_000
_UNIT = float(1 << 53)


def word_count(text: str | Column) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("bigint")


def text_quality(text: str | Column) -> Column:
    """A sampling weight from 0.1 to 1: the share of letters, blanks and common marks in the text.

    Symbol-laden pages weigh less, and an empty text weighs least.
    """
    whole = text_of(text)
    odd = F.length(whole) - F.length(F.translate(whole, "#*$%&|<>{}[]\\^~=_@!", ""))
    return F.greatest(F.lit(0.1), F.lit(1.0) - 5.0 * odd / F.greatest(F.length(whole), F.lit(1)))


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float = 2.0) -> dict[str | None, float]:
    """Each source's share of ``total`` by weight, at most ``most`` times its size.

    What a full source cannot take is shared among the others by weight, until nobody exceeds the
    limit. ``sizes`` holds one number per source.
    """
    out: dict[str | None, float] = {}
    open_sources = {s for s in sizes if sizes[s] > 0}
    out.update({s: 0.0 for s in sizes if s not in open_sources})
    left = float(total)
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] >= most * sizes[s]}
        if not full:
            return out | {s: share * weights[s] for s in open_sources}
        out.update({s: most * sizes[s] for s in full})
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return out


def cycle_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights repeated over the sources in code-point order, the null source last."""
    named = sorted((s for s in sources if s is not None), key=lambda s: s.encode("utf-8", "surrogatepass"))
    order = named + [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(order)}


def _draw(id: Column, weight: Column, seed: int) -> tuple[Column, Column]:
    """The exponential key of a document and its bucket; buckets ascend with keys."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id), 11).cast("double") + 0.5) / F.lit(_UNIT)
    key = -F.log(unit) / weight
    return key, F.floor((1 - F.exp(-key)) * BUCKETS).cast("int")


def mix(
    docs: DataFrame, id: str = "doc_id", source: str = "source", size: str = "size", weight: str = "weight",
    share: float = 1.5, cycle: tuple[float, ...] = (5, 2, 1), most: float = 2.0, seed: int = 42,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both of the document's source) and ``copies``.

    ``copies`` is how often the mix takes the document. The budget is ``share`` times all sizes,
    dealt out by :func:`cycle_weights` and :func:`targets`. ``size`` is the column with the
    document's words, ``weight`` its positive sampling weight (null or less: 0.000001). A document on
    the edge of the budget is taken if at least half of it fits. Null sizes count as 0, and the null
    source is a source of its own. Draws depend on the id and ``seed`` alone, so reruns agree; rows
    that repeat an id are drawn together.

    The keys of one source are summed up in ``BUCKETS`` ranges first. Only the range in which the
    budget runs out is sorted, so no task sees a whole source. What comes back to the documents is one
    row per source; more than ``MAX_SOURCES`` sources are an error.
    """
    amount = F.coalesce(F.col(size), F.lit(0)).cast("bigint")
    rate = F.greatest(F.coalesce(F.col(weight).cast("double"), F.lit(0.0)), F.lit(1e-6))
    key, bucket = _draw(F.col(id), rate, seed)
    rows = stored(docs.select(F.col(source).alias("_s"), F.col(id).alias("_id"), amount.alias("_n"), key.alias("_k"), bucket.alias("_b")), "draws")
    totals = rows.groupBy("_s").agg(F.sum("_n").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = {r["_s"]: r["n"] for r in totals}
    budget = targets(sizes, cycle_weights(list(sizes), cycle), share * sum(sizes.values()), most)
    epochs = {s: int(budget[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    plan = docs.sparkSession.createDataFrame(
        [(s, int(sizes[s]), float(budget[s]), epochs[s], float(budget[s] - epochs[s] * sizes[s])) for s in sizes],
        "_s string, source_size bigint, target double, _epochs int, _rest double",
    )
    by_bucket = rows.groupBy("_s", "_b").agg(F.sum("_n").alias("_n"))
    running = Window.partitionBy("_s").orderBy("_b")
    edges = (
        by_bucket.withColumn("_to", F.sum("_n").over(running))
        .join(F.broadcast(plan), by_bucket["_s"].eqNullSafe(plan["_s"]))
        .filter((F.col("_to") >= F.col("_rest")) & (F.col("_rest") > 0))
        .groupBy(by_bucket["_s"].alias("_s"), "_rest")
        .agg(F.min(F.struct("_b", (F.col("_to") - F.col("_n")).alias("_before"))).alias("_edge"))
        .select(F.col("_s").alias("_es"), "_rest", F.col("_edge._b").alias("_eb"), F.col("_edge._before").alias("_before"))
    )
    in_order = Window.partitionBy("_s").orderBy("_k", "_id")
    last = (
        rows.join(F.broadcast(edges), rows["_s"].eqNullSafe(F.col("_es")) & (F.col("_b") == F.col("_eb")))
        .withColumn("_to", F.col("_before") + F.sum("_n").over(in_order))
        .groupBy("_es", "_eb")
        .agg(F.max(F.when(F.col("_to") - F.col("_n") / 2 <= F.col("_rest"), F.struct("_k", "_id"))).alias("_last"))
    )
    rules = stored(plan.join(last, plan["_s"].eqNullSafe(F.col("_es")), "left").drop("_es", "_rest"), "mix-rules")
    kept = [c for c in docs.columns if c.lower() not in ("source_size", "target", "copies")]
    drawn = docs.select(*kept, F.col(source).alias("_of"), key.alias("_k"), bucket.alias("_b"), F.col(id).alias("_id"))
    again = (F.col("_b") < F.col("_eb")) | ((F.col("_b") == F.col("_eb")) & (F.struct("_k", "_id") <= F.col("_last")))
    copies = F.col("_epochs") + F.coalesce(again, F.lit(False)).cast("int")
    return drawn.join(F.broadcast(rules), F.col("_of").eqNullSafe(F.col("_s"))).select(
        *kept, "source_size", "target", copies.alias("copies")
    )
