"""Lazy access to the tables of one data set.

A data set is a folder holding one Parquet file (or folder) per table, named ``<table>.parquet``.
``Tables`` reads each table on first use with its declared schema, so a report that touches three
tables scans three files and Catalyst prunes their columns and pushes filters into the scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablero.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``path`` with its declared schema when one is known."""
    location = os.path.join(path, f"{name}.parquet")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(location)


class Tables:
    """Named DataFrames of one data set, read on first access.

    ``Tables.at(spark, folder)`` reads from Parquet files; ``Tables.of(spark, name=df, ...)`` wraps
    DataFrames built elsewhere (for example in tests, or by an upstream job).
    """

    def __init__(self, spark: SparkSession, path: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Tables":
        return cls(spark, path=path)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(str(exc)) from exc

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy where the given tables replace (or add to) the current ones."""
        merged = Tables(self.spark, self.path, self._frames)
        merged._frames.update(frames)
        return merged
