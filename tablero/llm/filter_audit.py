"""How document filters interact: what each one removes in every order they could run in.

Each document gets a mask with one bit for every filter that it fails. One of the filters drops copies
of earlier texts; it finds them with radix tries over whole texts. Everything after that works on
counts per mask, so all orders are replayed from a few numbers per part of the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.common import text_of

_PREFIX = 64  # bytes of a text that place it in a range
_TRIE_BYTES, _TRIE_TEXTS = 32 << 20, 50_000


class TextTrie:
    """Texts as paths whose edges carry runs of bytes; a text's end holds its smallest value."""

    def __init__(self):
        self.root = [{}, None]  # edges by their first byte: [run, node]; the value of the text that ends here
        self.size = self.count = 0

    def insert(self, text: bytes, value: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                edge = node[0][text[at]] = [text[at:], [{}, None]]
                self.size += len(text) - at
            elif not text.startswith(edge[0], at):
                run, below = edge
                same = _common(run, text[at : at + len(run)])
                edge[:] = run[:same], [{run[same]: [run[same:], below]}, None]
            at += len(edge[0])
            node = edge[1]
        self.count += node[1] is None
        node[1] = value if node[1] is None else min(node[1], value)

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text and its value."""
        waiting = [(b"", self.root)]
        while waiting:
            text, (edges, value) = waiting.pop()
            if value is not None:
                yield text, value
            waiting += [(text + run, node) for run, node in edges.values()]

    def full(self) -> bool:
        return self.size >= _TRIE_BYTES or self.count >= _TRIE_TEXTS


def _common(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` share at their start; they differ in length or content."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns[:3]))


def _first_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id of each text, within stretches of a task's rows that fit in memory."""
    trie = TextTrie()

    def found() -> Iterator[pa.RecordBatch]:
        texts, values = zip(*trie.items())
        ids, marks = zip(*values)
        arrays = [pa.array(texts, pa.binary()), pa.array(ids, pa.int64()), pa.array(marks, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["text", "id", "mark"])

    for text, id, mark in _rows(batches):
        trie.insert(text, (id, mark))
        if trie.full():
            yield from found()
            trie = TextTrie()
    if trie.count:
        yield from found()


def _first_in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id of each text, where rows are sorted so that equal texts follow each other."""
    trie, place = TextTrie(), None

    def found() -> Iterator[pa.RecordBatch]:
        ids, marks = zip(*(value for _, value in trie.items()))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, pa.int64())], ["id", "mark"])

    for text, id, mark in _rows(batches):
        if trie.full() and place != (text[:_PREFIX], mark):
            yield from found()
            trie = TextTrie()
        trie.insert(text, (id, mark))
        place = text[:_PREFIX], mark
    if trie.count:
        yield from found()


def first_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each different text the smallest id that has it, and the text's 64-bit hash: (id, mark).

    Each task first puts its own texts in a trie, so a text found everywhere leaves a task once. The
    rest is dealt into ranges of text prefixes whose cuts follow the data; where texts share a long
    beginning, their hashes cut it further. Rows without an id are left out.
    """
    texts = docs.filter(F.col(id).isNotNull()).select(text_of(text).cast("binary").alias("text"), F.col(id).cast("bigint").alias("id"))
    here = texts.withColumn("mark", F.xxhash64("text")).mapInArrow(_first_here, "text binary, id bigint, mark bigint")
    place = [F.substring("text", 1, _PREFIX), F.col("mark")]
    return here.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(_first_in_range, "id bigint, mark bigint")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    copies: str,
    part: Column,
    outcomes: Mapping[str, Column],
    id: str = "doc_id",
    text: str = "text",
    labels: DataFrame | None = None,
) -> DataFrame:
    """What every filter removes at every step of every order of ``filters`` and the filter ``copies``.

    ``filters`` maps one-letter names to conditions under which a document fails; null passes.
    ``copies`` names one more filter, which a document fails if a smaller id has the same text. ``part``
    splits the corpus (null: the empty string), and ``outcomes`` names conditions whose removed
    documents are counted apart; they may use the columns of ``labels``, joined by id.

    One row per part, ``filter_order`` and ``step``, with documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter, removed before), ``unique_fails`` (failing no other filter),
    ``<outcome>_lost`` (removed by it) and ``shapley`` (removed by its filter, summed over all orders).
    A null text counts as empty. Documents that share an id and a text are no copies of each other, and
    one without an id is no copy. An empty table gives no rows. Input columns of any name are fine.
    """
    names = [*filters, copies]
    bits = reduce(lambda a, b: a.bitwiseOR(b), [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(filters.values())])
    marked = docs.select(
        F.col(id).alias("_id"), F.xxhash64(text_of(text).cast("binary")).alias("_mark"),
        F.coalesce(part, F.lit("")).alias("part"), bits.alias("_bits"),
    )
    if labels is not None:
        marked = marked.join(labels.withColumnRenamed(id, "_id"), "_id", "left")
    marked = marked.select("_id", "_mark", "part", "_bits", *[F.when(o, 1).otherwise(0).alias(f"_{n}") for n, o in outcomes.items()])
    first = first_copies(docs, id, text).select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), F.lit(True).alias("_first"))
    copy = F.col("_id").isNotNull() & F.col("_first").isNull()
    masks = marked.join(first, ["_id", "_mark"], "left").withColumn("_mask", F.col("_bits") + F.when(copy, 1 << len(filters)).otherwise(0))
    sums = [F.count(F.lit(1)).alias("n"), *[F.sum(f"_{n}").alias(n) for n in outcomes]]
    counts = masks.groupBy("part", F.col("_mask").alias("mask")).agg(*sums)
    return _replay(counts, names, list(outcomes))


def _replay(counts: DataFrame, names: list[str], outcomes: list[str]) -> DataFrame:
    """All orders of ``names`` from the documents per part and mask (at most 2 ** len(names) rows a part)."""
    steps = [
        {"filter_order": "".join(names[i] for i in order), "step": at + 1, "bit": 1 << order[at], "before": sum(1 << i for i in order[:at])}
        for order in permutations(range(len(names)))
        for at in range(len(names))
    ]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", *outcomes)).alias("_masks"))
    bit, before = F.col("bit"), F.col("before")

    def total(value) -> Column:
        return F.aggregate("_masks", F.lit(0).cast("bigint"), lambda sum, m: sum + value(m).cast("bigint"))

    fails, met = lambda m: m["mask"].bitwiseAND(bit) != 0, lambda m: m["mask"].bitwiseAND(before) != 0
    where = lambda condition, value="n": total(lambda m: F.when(condition(m), m[value]).otherwise(0))
    removed = lambda m: fails(m) & ~met(m)
    orders = factorial(len(names))
    return parts.select("part", "_masks", F.inline(table)).select(
        "part", "filter_order", "step",
        where(lambda m: ~fails(m) & ~met(m)).alias("kept"),
        where(removed).alias("removed"),
        where(lambda m: fails(m) & met(m)).alias("redundant"),
        where(lambda m: m["mask"] == bit).alias("unique_fails"),
        *[where(removed, name).alias(f"{name}_lost") for name in outcomes],
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total(lambda m: F.when(fails(m), m["n"] * (F.lit(orders) / F.bit_count(m["mask"])).cast("bigint")).otherwise(0)).alias("shapley"),
    )
