"""Items that go together: for every item, those that most of its owners also have.

Pairs of items are counted, never listed: an owner of n items would give n * n of them. Every task counts
for a block of items against all others, in a matrix of fixed size, so an owner of the whole catalogue
costs each task one pass over its list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.operators.relational import assign_dense_ids

_CELLS = 4_000_000  # of a task's matrix of counts
_PAIRS = 4_000_000  # counted in one step


def related_items(held: DataFrame, owner: str, item: str, k: int | None) -> DataFrame:
    """For each item the ``k`` others (None: all) that it shares the most owners with: (item, place, related, owners).

    ``held`` has a row for every owner and item; repeated rows count once, and rows without an owner or an
    item not at all. Equal counts are ordered by the other item. Items that share no owner are not listed.
    The distinct items must fit in memory many times over, as in a catalogue; owners may be any number.
    """
    held = held.select(F.col(owner).alias("owner"), F.col(item).alias("item")).dropna().distinct()
    numbers = assign_dense_ids(held.select("item").distinct(), ["item"], -1, "number").select("item", F.col("number").cast("int"))
    size = numbers.count()
    if not size:
        return held.select("item", F.lit(0).alias("place"), F.col("item").alias("related"), F.lit(0).cast("bigint").alias("owners"))
    k = size if k is None else k
    blocks = -(-size // max(1, _CELLS // size))
    # Owners are dealt over chunks too, as far as there are tasks for more than the blocks.
    chunks = max(1, int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks)

    # These functions travel to the executors by value and use nothing else of this module.
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partial counts: one row per item of a block, with its count for every other item."""
        rows, current, counts = -(-size // blocks), None, None

        def finished() -> Iterator[pa.RecordBatch]:
            for row in np.flatnonzero(counts.any(axis=1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row * blocks + current[0]], pa.int32()), pa.array([counts[row].tobytes()], pa.binary())], ["number", "counts"]
                )

        for batch in batches:
            places = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist(), len(places)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if current is None or current != tuple(places[start]):
                    if current is not None:
                        yield from finished()
                    current, counts = tuple(places[start].tolist()), np.zeros((rows, size), np.int32)
                lists = batch.column(2).slice(start, end - start)
                values, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
                firsts = np.cumsum(lengths) - lengths
                own = np.flatnonzero(values % blocks == current[0])  # each meets its owner's whole list
                of = np.repeat(np.arange(len(lengths)), lengths)[own]
                step = np.cumsum(lengths[of]) // _PAIRS
                for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(step)) + 1):
                    many = lengths[of[part]]
                    within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    others = values[np.repeat(firsts[of[part]], many) + within]
                    np.add.at(counts.reshape(-1), np.repeat(values[own[part]] // blocks, many).astype(np.int64) * size + others, 1)
        if current is not None:
            yield from finished()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k largest of each item's summed counts."""

        def finished(number: int, counts: np.ndarray) -> pa.RecordBatch:
            counts[number] = 0
            keys = counts * size + np.arange(size)[::-1]  # of equal counts the first item has the largest key
            top = np.argpartition(-keys, min(k, size - 1))[:k]
            top = top[np.argsort(-keys[top])]
            top = top[counts[top] > 0]
            columns = [np.full(len(top), number), np.arange(1, len(top) + 1), top]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int32()) for c in columns), pa.array(counts[top], pa.int64())], ["number", "place", "other", "owners"]
            )

        current, total = None, None
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield finished(current, total)
                    current, total = number, np.zeros(size, np.int64)
                total += np.frombuffer(counts.as_buffer(), np.int32)
        if current is not None:
            yield finished(current, total)

    lists = held.join(numbers, "item").groupBy("owner").agg(F.collect_list("number").alias("numbers"))
    block = F.explode(F.array_distinct(F.transform("numbers", lambda n: n % blocks)))
    dealt = lists.select(block.alias("block"), F.pmod(F.xxhash64("owner"), F.lit(chunks)).cast("int").alias("chunk"), "numbers")
    partial = dealt.repartition("block", "chunk").sortWithinPartitions("block", "chunk").mapInArrow(counted, "number int, counts binary")
    found = partial.repartition("number").sortWithinPartitions("number").mapInArrow(best, "number int, place int, other int, owners bigint")
    others = numbers.select(F.col("item").alias("related"), F.col("number").alias("other"))
    return found.join(numbers, "number").join(others, "other").select("item", "place", "related", "owners")
