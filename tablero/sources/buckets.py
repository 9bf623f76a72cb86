"""Tables stored in buckets by a key, so that joins and groupings on it need no shuffle."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablero.sources.tables import Tables

BUCKETS = 64  # for new stores; tables that are joined must have the same number


def write_buckets(df: DataFrame, path: str, key: str, buckets: int = BUCKETS, distinct: bool = False) -> DataFrame:
    """Write ``df``, or its distinct rows, to the new folder ``path`` in ``buckets`` buckets by ``key`` and return it as stored."""
    dealt = df.repartition(buckets, key)  # each task then writes one file, sorted, for its bucket
    if distinct:
        dealt = dealt.distinct()  # equal rows are in one bucket already
    name = f"bucketed_{uuid.uuid4().hex}"
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def read_buckets(spark: SparkSession, path: str, columns: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """A table that ``write_buckets`` stored at ``path``, also in another session.

    ``columns`` declares names and types as in DDL; ``key`` and ``buckets`` must be those it was written with.
    """
    if not re.fullmatch(r"\w+", key):
        raise ValueError(f"not a plain column name: {key!r}")
    name = f"bucketed_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(buckets)} BUCKETS LOCATION :path",
        {"path": path},
    )
    return spark.table(name)


def bucket_rentals(db: Tables, out: str, buckets: int = BUCKETS) -> Tables:
    """``db`` with its distinct rentals and payments stored under ``out`` in buckets by rental.

    Reports that join the two, or count either by rental, then read matching buckets side by side.
    """
    return db.with_tables(
        alquiler=write_buckets(db.alquiler, f"{out}/alquiler", "id_alquiler", buckets, distinct=True),
        pago=write_buckets(db.pago, f"{out}/pago", "id_alquiler", buckets, distinct=True),
    )
