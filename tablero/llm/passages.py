"""Removal of passages that occur in several documents, by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends at the smallest hash of every window of
``MOST`` bytes. Cuts depend on the bytes around them alone, so a passage copied into another document
is cut there in the same places. Each cut is known by a digest of the ``SPAN`` bytes before it; spans
of successive cuts touch. Every passage of ``MOST + SPAN - 1`` = 80 bytes holds a whole span. A match
is then extended, byte by byte, to the edges of what both documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.common import stored, text_of

# The least and the largest bytes of a chunk, and the bytes before a cut that its digest covers.
LEAST, MOST, SPAN = 1, 40, 41
_REACH = 32  # bytes that a 32-bit gear hash remembers
_EDGE = 64  # bytes compared beyond a match; the next cut is less than MOST away
_BLOCK = 1 << 20
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 7) for b in range(256)], np.uint32)
_LOW = np.uint64(0xFFFFFFFF)


def _cut_points(data: np.ndarray) -> list[int]:
    """Positions of the smallest rolling hash in every window of ``MOST`` positions, the last one of equals.

    The hash ``h = 2 h + gear[byte]`` over the last 32 bytes is built by doubling the span of bytes,
    and so are the windows. No position lies inside a UTF-8 character. Where a text repeats itself,
    equal hashes follow each other; only as many stay as leave no gap above ``MOST``.
    """
    found, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(data), _BLOCK):
        lead = min(start, _REACH + MOST - 2)
        h = _GEAR[data[start - lead : start + _BLOCK]]
        span = 1
        while span < _REACH:
            h = h.copy()
            h[span:] += h[:-span] << np.uint32(span)
            span *= 2
        after = data[start - lead + 1 : start + _BLOCK + 1]
        h[: len(after)][(after & 0xC0) == 0x80] = 0xFFFFFFFF
        skip = _REACH - 1 if lead else 0
        least = (h[skip:].astype(np.uint64) << np.uint64(32)) | (_LOW - np.arange(len(h) - skip, dtype=np.uint64))
        if len(least) < MOST:
            continue
        span = 1
        while span < MOST:
            step = min(span, MOST - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        least = least[np.r_[True, least[1:] != least[:-1]]]
        found.append((_LOW - (least & _LOW)).astype(np.int64) + (start - lead + skip + 1))
        hashes.append(least >> np.uint64(32))
    cuts, own = np.concatenate(found), np.concatenate(hashes)
    new = np.r_[True, cuts[1:] != cuts[:-1]][: len(cuts)]
    cuts, own = cuts[new].tolist(), own[new]
    same = own[1:] == own[:-1]
    if not same.any():
        return cuts
    kept, same = [], [False, *same.tolist(), False]
    for i, cut in enumerate(cuts):
        if not (same[i] and same[i + 1] and cuts[i + 1] - kept[-1] <= MOST):
            kept.append(cut)
    return kept


def chunk_ends(data: bytes) -> list[int]:
    """Ends of successive chunks of at most ``MOST`` bytes, none inside a UTF-8 character."""
    ends = _cut_points(np.frombuffer(data, np.uint8))
    return ends if not data or ends[-1:] == [len(data)] else [*ends, len(data)]


def chunks(docs: DataFrame) -> DataFrame:
    """(id, mark, at, size, h) for the chunks of ``docs`` (id, mark, text): end, bytes, digest of the span before the end."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, sizes, digests = [], [], [], []
            for text in batch.column("text").to_pylist():
                data = text.encode("utf-8", "surrogatepass")
                ends = chunk_ends(data)
                whole = [(a, b) for a, b in zip([0, *ends], ends) if b >= SPAN]
                counts.append(len(whole))
                places += [b for _, b in whole]
                sizes += [b - a for a, b in whole]
                digests += [xxhash.xxh3_64_intdigest(data[b - SPAN : b]) for _, b in whole]
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            columns = {f.name: batch.column(f.name).take(rows) for f in kept}
            columns |= {"at": pa.array(places, pa.int32()), "size": pa.array(sizes, pa.int32())}
            columns["h"] = pa.array(np.array(digests, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(cut, f"{schema}, at int, size int, h bigint")


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their beginning."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _inward(data: bytes, at: int, step: int) -> int:
    """``at``, moved by ``step`` to the next edge of a word, or of a character if no blank is near.

    The blanks around a passage stay, so that the words beside it do not grow together.
    """
    outside = -1 if step > 0 else 0
    for i in range(at, at + step * _EDGE // 2, step):
        if not 0 <= i + outside < len(data) or data[i + outside] in b" \t\n\x0b\f\r":
            return i
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at += step
    return at


def exact_edges(start: int, end: int, head: bytes, tail: bytes, before: bytes, after: bytes) -> tuple[int, int]:
    """The match from ``start`` to ``end``, extended to all that both texts share, in whole words.

    ``head`` and ``tail`` are the text's own bytes up to ``_EDGE`` to either side of start and end;
    ``before`` and ``after`` are those that the first document has outside the match, one byte less.
    """
    to_start, to_end = min(start, _EDGE), min(end, _EDGE)
    left = to_start - _shared(head[:to_start][::-1], before[::-1])
    right = to_end + _shared(tail[to_end:], after)
    return start - to_start + _inward(head, left, 1), end - to_end + _inward(tail, right, -1)


def _matches(named: DataFrame) -> DataFrame:
    """(id, mark, start, end, first_id, before, after): runs of repeated spans, and what surrounds them where they stand first."""
    cut = chunks(named)
    often = cut.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("h")
    again = stored(cut.join(often, "h", "left_semi"), "repeated-chunks")
    place = F.struct("id", "mark", "at")
    first = again.groupBy("h").agg(F.min(place).alias("first"))
    later = (
        again.join(first, "h")
        .filter(~place.eqNullSafe(F.col("first")))
        .groupBy("id", "mark", "at")
        .agg(F.max("size").alias("size"), F.min("first").alias("first"))
    )
    in_text = Window.partitionBy("id", "mark").orderBy("at")
    begins = F.coalesce((F.lag("at").over(in_text) != F.col("at") - F.col("size")).cast("int"), F.lit(1))
    runs = (
        later.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_text))
        .groupBy("id", "mark", "run")
        .agg(
            (F.min("at") - SPAN).alias("start"), F.max("at").alias("end"), F.min("first.id").alias("first_id"),
            F.min_by("first", "at").alias("head"), F.max_by("first", "at").alias("tail"),
        )
        .withColumn("head", F.struct("head.id", "head.mark", (F.col("head.at") - SPAN).alias("at"), F.lit(True).alias("left")))
        .withColumn("tail", F.struct("tail.id", "tail.mark", "tail.at", F.lit(False).alias("left")))
    )
    runs = stored(runs.drop("run"), "runs")
    asked = runs.select(F.explode(F.array("head", "tail")).alias("e")).select("e.*").distinct()
    asked = asked.groupBy(F.col("id").alias("_of"), F.col("mark").alias("_as")).agg(F.collect_list(F.struct("at", "left")).alias("edges"))
    data = F.col("text").cast("binary")
    beside = lambda e: F.when(e["left"], _bytes(data, e["at"] - _EDGE + 1, e["at"])).otherwise(_bytes(data, e["at"], e["at"] + _EDGE - 1))
    joined = named.join(stored(asked, "edges"), F.col("id").eqNullSafe(F.col("_of")) & (F.col("mark") == F.col("_as")))
    seen = joined.select("id", "mark", F.explode(F.transform("edges", lambda e: F.struct(e["at"].alias("at"), e["left"].alias("left"), beside(e).alias("bytes")))).alias("e"))
    edge = F.struct("id", "mark", "e.at", "e.left")
    seen = stored(seen.select(edge.alias("edge"), "e.bytes").dropDuplicates(["edge"]), "edge-bytes")
    for side, name in (("head", "before"), ("tail", "after")):
        runs = runs.join(seen.select(F.col("edge").alias("_edge"), F.col("bytes").alias(name)), F.col(side) == F.col("_edge")).drop("_edge", side)
    return runs


def _bytes(data: Column, start: Column, end: Column) -> Column:
    begin = F.greatest(start, F.lit(0))
    return F.substring(data, begin + 1, end - begin)


def with_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", least_bytes: int = 80) -> DataFrame:
    """``docs`` with ``passages``: what stands earlier in the corpus; null if nothing does.

    A span is repeated when the same digest occurs in a document with a smaller id, or earlier in
    this one. Successive repeated spans make a passage, which is extended to its edges in the document
    that has its outer spans first, in whole words. It counts from ``least_bytes`` on, so that a stock
    phrase or a licence line stays. ``passages`` holds the byte offsets ``start`` and ``end`` and
    ``first_id``, the smallest id that has a span of the passage. As ids may repeat, a document is
    known by its id and text; rows that repeat both are one document.
    """
    mark = F.xxhash64(text_of(text))
    found = _matches(docs.select(F.col(id).alias("id"), mark.alias("mark"), text_of(text).alias("text")))
    runs = F.sort_array(F.collect_list(F.struct("start", "end", "first_id", "before", "after")))
    found = found.groupBy(F.col("id").alias("_of"), F.col("mark").alias("_as")).agg(runs.alias("_runs"))

    @F.pandas_udf("array<struct<start:bigint,end:bigint>>")
    def exact(rows: pd.Series) -> pd.Series:
        def one(runs):
            out, last = [], 0
            for r in runs:
                start, end = exact_edges(*[r[k] for k in ("start", "end", "head", "tail", "before", "after")])
                whole = end - start >= least_bytes and end > last
                out.append({"start": max(start, last), "end": end} if whole else None)
                last = end if whole else last
            return out

        return rows.map(lambda runs: None if runs is None else one(runs))

    data = text_of(text).cast("binary")
    around = lambda at: _bytes(data, at - _EDGE, at + _EDGE)
    own = F.transform("_runs", lambda r: F.struct(
        r["start"].alias("start"), r["end"].alias("end"), around(r["start"]).alias("head"),
        around(r["end"]).alias("tail"), r["before"].alias("before"), r["after"].alias("after"),
    ))
    joined = docs.withColumn("_mark", mark).join(found, F.col(id).eqNullSafe(F.col("_of")) & (F.col("_mark") == F.col("_as")), "left")
    named = F.zip_with("_exact", "_runs", lambda e, r: F.when(e.isNotNull(), F.struct(e["start"].alias("start"), e["end"].alias("end"), r["first_id"].alias("first_id"))))
    passages = F.filter(named, lambda p: p.isNotNull())
    return joined.withColumn("_exact", exact(own)).select(*[c for c in docs.columns if c.lower() != "passages"], F.when(F.size(passages) > 0, passages).alias("passages"))


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", least_bytes: int = 80) -> DataFrame:
    """(id, mark, passages) of the documents that have any; see :func:`with_repeated_passages`. ``mark`` hashes the text."""
    found = with_repeated_passages(docs, id, text, least_bytes).filter("passages is not null")
    return found.select(F.col(id).alias("id"), F.xxhash64(text_of(text)).alias("mark"), "passages").dropDuplicates(["id", "mark"])


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", least_bytes: int = 80) -> DataFrame:
    """``docs`` with every passage removed that stands earlier in the corpus.

    The first document to have a passage, by id, keeps it. Adds ``n_dropped_bytes`` and ``passages``
    (see :func:`with_repeated_passages`; null if nothing was removed). Null texts come back empty.
    """
    joined = with_repeated_passages(docs, id, text, least_bytes).withColumnRenamed("passages", "_found")
    data = text_of(text).cast("binary")
    piece = lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")
    size = F.octet_length(text_of(text)).cast("bigint")
    kept = F.zip_with(
        F.concat(F.array(F.lit(0).cast("bigint")), F.col("_found.end")), F.concat(F.col("_found.start"), F.array(size)), piece
    )
    whole = F.when(F.col("_found").isNull(), text_of(text)).otherwise(F.array_join(kept, ""))
    dropped = F.aggregate("_found", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    out = {c: F.col(c) for c in docs.columns}
    out[next(c for c in docs.columns if c.lower() == text.lower())] = whole
    out |= {"n_dropped_bytes": F.coalesce(dropped, F.lit(0).cast("bigint")), "passages": F.col("_found")}
    return joined.select(*[value.alias(name) for name, value in out.items()])
