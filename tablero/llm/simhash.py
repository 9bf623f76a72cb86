"""SimHash near-duplicate detection with BK-trees.

A document's fingerprint is a 64-bit majority vote over the hashes of its word shingles, so texts
that share most shingles differ in few bits. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

Links are found among distinct fingerprints, so thousands of exact copies cost as much as one text.
Two fingerprints that differ in at most k bits agree on at least one of k + 1 blocks of bits; each
fingerprint therefore goes to one shard per block, and every shard is searched with a BK-tree: a
node's children are keyed by their Hamming distance to it, and a search with radius k follows only
the edges within k of the query's own distance. Trees are built in the task that holds the shard.
They are not broadcast, because together they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.common import stored, text_of

SHARD_ROWS, SPLITS = 20_000, 2
_VOTES = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of one text.

    A-Z are lower-cased; shingles are ``shingle`` successive words joined by blanks, repeats
    included, hashed with XXH64. A text with fewer words has one shingle, a text without words has
    fingerprint 0. A bit is set when more than half the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(line, seed)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in spans), np.uint64, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for block in range(0, len(hashes), _VOTES):
        rows = hashes[block : block + _VOTES].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text as a bigint with the same 64 bits."""

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn(name, signed(text_of(text)))


class BKTree:
    """Distinct 64-bit values, each child keyed by its integer Hamming distance to its parent."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def search(self, value: int, radius: int) -> list[int]:
        """Positions of the stored values within ``radius`` bits of ``value``."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found

    def add(self, value: int) -> int:
        """Store ``value``, which must not be in the tree yet; returns its position."""
        position = len(self.values)
        self.values.append(value)
        self.children.append({})
        node = 0
        while position:
            edge = (self.values[node] ^ value).bit_count()
            if edge not in self.children[node]:
                self.children[node][edge] = position
                break
            node = self.children[node][edge]
        return position


def linked_values(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs (value, root) that connect the distinct ``values`` lying within ``radius`` bits.

    Values joined by a chain of links get the same root; at most one pair per value is returned, and
    none for a value without links.
    """
    if len(values) < 2:
        return []
    if len(values) == 2:
        a, b = values
        return [(b, a)] if (a ^ b).bit_count() <= radius else []
    tree, root = BKTree(), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for value in values:
        near = tree.search(value, radius)
        own = tree.add(value)
        root.append(own)
        for other in near:
            a, b = find(other), find(own)
            root[max(a, b)] = min(a, b)
    return [(values[i], values[find(i)]) for i in range(len(values)) if find(i) != i]


def _blocks(free: list[int], parts: int) -> list[list[int]]:
    return [list(x) for x in np.array_split(free, parts)]


def _mask(bits: list[int]) -> int:
    return int(np.array([sum(1 << int(b) for b in bits)], np.uint64).view(np.int64)[0])


def _shards(values: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """(mask, key, fp): every pair of values within ``max_bits`` bits shares at least one shard.

    A shard is the set of values that agree on the bits of ``mask``. A shard of more than
    ``shard_rows`` values is split by the same rule on the bits that are still free, at most
    ``SPLITS`` times, as each split copies its values to ``max_bits + 1`` smaller shards.
    """
    spark, parts = values.sparkSession, max_bits + 1
    layout = [(block, [b for b in range(64) if b not in block]) for block in _blocks(list(range(64)), parts)]
    masks = [F.lit(_mask(block)) for block, _ in layout]
    rows = values.select("fp", F.explode(F.array(*masks)).alias("mask")).withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
    done = None
    while True:
        full = rows.groupBy("mask", "key").count().filter(F.col("count") > shard_rows).drop("count")
        full = stored(full, "full-shards")
        if full.isEmpty() or len(layout) >= parts ** (SPLITS + 1):
            return rows if done is None else done.unionByName(rows)
        kept = rows.join(full, ["mask", "key"], "left_anti")
        done = kept if done is None else done.unionByName(kept)
        finer, table = [], []
        for fixed, free in layout:
            for block in _blocks(free, parts):
                finer.append((fixed + block, [b for b in free if b not in block]))
                table.append((_mask(fixed), _mask(fixed + block)))
        layout = finer
        children = spark.createDataFrame(table, "mask bigint, child bigint")
        rows = (
            rows.join(full, ["mask", "key"], "left_semi")
            .join(F.broadcast(children), "mask")
            .select("fp", F.col("child").alias("mask"), F.col("fp").bitwiseAND(F.col("child")).alias("key"))
        )


def near_links(values: DataFrame, max_bits: int = 3, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that connect all values of column ``fp`` (distinct bigints) within ``max_bits`` bits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, open_shard = None, []
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
            table = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], schema=schema)

        for batch in batches:
            found = []
            masks, keys, fps = (batch.column(c).to_numpy() for c in ("mask", "key", "fp"))
            cuts = np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1
            bounds = [0, *cuts.tolist(), len(fps)] if len(fps) else []
            for start, end in zip(bounds, bounds[1:]):
                if (masks[start], keys[start]) != last:
                    found += linked_values(open_shard, max_bits)
                    last, open_shard = (masks[start], keys[start]), []
                open_shard += fps[start:end].view(np.uint64).tolist()
            if found:
                yield pairs(found)
        if found := linked_values(open_shard, max_bits):
            yield pairs(found)

    shards = _shards(values, max_bits, shard_rows)
    placed = shards.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return placed.select("mask", "key", "fp").mapInArrow(search, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not its component's smallest node.

    Alternates two star steps: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Each round is an aggregate and a join and is written to the shared
    folder; the number of rounds grows with the logarithm of the component size.
    """

    def hung(edges: DataFrame) -> DataFrame:
        return edges.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = stored(hung(links), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = hung(both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        parent = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(parent, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(hung(smaller.unionByName(parent.withColumnRenamed("m", "b"))), "links")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id that a chain of links reaches, the document's own included.
    Documents without words share fingerprint 0 and are linked like any others. Null ids are passed
    over when the smallest id is chosen; a component that has only null ids has a null component.
    """
    prints = stored(with_fingerprint(docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")), "_text", shingle, "fp").select("_id", "fp"), "fingerprints")
    values = prints.groupBy("fp").agg(F.min("_id").alias("_least"))
    roots = connected(near_links(values.select("fp"), max_bits, shard_rows))
    rooted = values.join(roots, values["fp"] == roots["node"], "left").select("fp", "_least", F.coalesce("root", "fp").alias("_root"))
    linked = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    components = rooted.join(linked, "_root").select("fp", "component_id")
    return prints.join(components, "fp").select(F.col("_id").alias(id), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Rows are told apart by id, so rows that repeat an id stay or go together. Rows without an id
    cannot be compared by it and all stay.
    """
    found = near_duplicates(docs, id, text, shingle, max_bits)
    gone = found.groupBy(F.col(id).alias("_gone")).agg(F.bool_and(F.col(id) != F.col("component_id")).alias("_copy")).filter("_copy")
    return docs.join(gone.select("_gone"), docs[id] == F.col("_gone"), "left_anti")
