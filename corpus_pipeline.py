"""Prepares a text corpus for training: clean, de-duplicate, mix and encode its documents.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before kept
and the data-set folder, and returns documents; the last one adds their piece ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import lines, mixing, pieces, simhash, toxicity
from tablero.session import output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(os.path.join(folder, "labels.parquet")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten documents share go; ``n_chars`` follows the new text."""
    kept = lines.drop_common_lines(docs, n_lines=None, n_dropped=None)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A document that the mix takes twice is there twice."""
    # The document travels as one column, so that none of its own is mistaken for the mix's.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    sized = docs.select(whole, "doc_id", "source", mixing.word_count("text").alias("size"), mixing.text_quality("text").alias("weight"))
    mixed = mixing.mix(sized)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode(docs, pieces.PieceTable.load())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop common lines", drop_common_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, writing each result to the shared folder."""
    base = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(base, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
