"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.session import output_dir

# Words are runs of characters other than the blank and the ASCII control blanks (tab to return).
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and return it as read back.

    Steps that need one fixed result (a partitioning, a model's input, a round of an iteration) read
    the written table, so a lost executor cannot make them see two versions of it.
    """
    path = output_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
