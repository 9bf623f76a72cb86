"""The corpus operators applied to the tables of a data-set folder, with production parameters."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablero.llm import (
    filter_audit, lines, mixing, passages, personal_data, pieces, quality, sharding, simhash, token_counts, toxicity,
)
from tablero.llm.common import stored, text_of


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity per document, learned from two thirds of the labels; ``held_out`` marks the other third."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scorer = toxicity.fit(docs, _read(spark, folder, "labels").filter(~held_out))
    return toxicity.with_toxicity(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of exact formats, their digest, and all spans as text."""
    found = personal_data.spans_by_document(_read(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def spelled(spans: str) -> Column:
        one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
        return F.array_join(F.transform(spans, one), ",")

    def counted(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("bigint")

    counts = [counted(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(spelled("base"), 256).alias("base_sha256"), spelled("spans").alias("spans"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that an earlier document has."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures per document and whether it is kept."""
    scored = quality.score_quality(_read(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < quality.MIN_WORDS) | (F.col("n_repeat_words") > quality.MAX_REPEATED * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _read(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), mixing.text_quality("text").alias("weight"))
    mixed = mixing.mix(stored(sized, "sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per document and a digest of the text without lines that ten documents share."""
    kept = lines.drop_common_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them restores the text."""
    table = pieces.PieceTable.load()
    encoded = pieces.encode(_read(spark, folder, "documents").select("doc_id", "text"), table)
    decoded = pieces.decode(encoded, table, name="_decoded")
    same = F.col("_decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", same.alias("restored"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal bytes."""
    placed = sharding.assign_shards(_read(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    linked = simhash.near_duplicates(_read(spark, folder, "documents"))
    return linked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


_MEASURES = ["words", "distinct", "capitals", "chars", "signs"]


@F.arrow_udf(StructType([StructField(name, IntegerType()) for name in _MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    """Words (also distinct ones), characters A-Z, all characters and signs of markup, for UTF-8 texts."""
    capitals, signs, later = bytes(range(65, 91)), b"#$%&*|", bytes(range(128, 192))
    rows = []
    for value in texts:
        text = value.as_py()
        words = text.split()  # bytes are split at exactly the blank and tab to return
        rest = [len(text.translate(None, drop)) for drop in (capitals, later, signs)]
        rows.append((len(words), len(set(words)), len(text) - rest[0], rest[1], len(text) - rest[2]))
    columns = zip(*rows) if rows else [()] * len(_MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], _MEASURES)


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters (short, repetitive, shouting, marked-up, copied texts) remove per source, in every order."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "source", _measures(text_of("text").cast("binary")).alias("m"))
    filters = {
        "A": F.col("m.words") < 50,
        "B": 100 * F.col("m.distinct") < 65 * F.col("m.words"),
        "C": 100 * F.col("m.capitals") > 5 * F.col("m.chars"),
        "D": F.col("m.signs") > 0,
    }
    outcomes = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = _read(spark, folder, "labels").select("doc_id", "quality", "toxic")
    return filter_audit.audit_filters(docs, filters, "E", F.col("source"), outcomes, labels=labels)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 1,024."""
    counted = token_counts.count_tokens(_read(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(text_of("text")).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
