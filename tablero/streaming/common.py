"""Shared pieces of the streaming jobs: file streams, repeated deliveries and running totals.

Sources are folders where delivery files land; each micro-batch takes the new files. No job keeps state in
the stream itself. What a batch needs to know of earlier ones lies in tables: the keys seen, of which it
reads the batch's own days, and running totals, to which every batch adds its sums. Each batch writes under
its own number with overwrite, so one that is replayed after a failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tablero.sources.sinks import read_snapshot, snapshot_path, write_snapshot

_FILES_A_MONTH = 4  # at most, of one batch's keys

def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in folder ``source``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_batches(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start calling ``write(batch, number)`` for every micro-batch of ``rows``."""
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def unseen(batch: DataFrame, number: int, key: str, day: Column, seen: str) -> DataFrame:
    """One row for each ``key`` of the batch that no earlier batch had, whatever the order in which copies land.

    Copies of a row are alike in every column, so they share its ``day``. The table at ``seen`` holds the keys by
    month, in order of days; a batch adds its own and reads those of its days, so the work does not grow with the
    stream's age.
    """
    spark = batch.sparkSession
    shape = StructType([batch.schema[key], *[StructField(n, DateType()) for n in ("dia", "mes")], StructField("lote", LongType())])
    keys = batch.select(key, day.alias("dia"), F.trunc(day, "month").alias("mes"), F.lit(number).cast("bigint").alias("lote"))
    (
        keys.distinct().repartition("mes", F.pmod(F.xxhash64(key), F.lit(_FILES_A_MONTH))).sortWithinPartitions("mes", "dia")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes", "lote").parquet(seen)
    )
    known = spark.read.schema(shape).parquet(seen)
    days = [row["dia"] for row in known.filter(F.col("lote") == number).select("dia").distinct().collect()]
    months = {d and d.replace(day=1) for d in days}
    earlier = known.filter((F.col("lote") < number) & F.col("mes").isin(*months) & F.col("dia").isin(*days))
    return batch.dropDuplicates([key]).join(earlier.select(key).distinct(), key, "left_anti")


def add_to_totals(sums: DataFrame, number: int, path: str, keys: Sequence[str]) -> None:
    """Add one batch's sums per key to the running totals at ``path``.

    Sums are logged by batch. Once the log has as many rows as there are totals, it is folded into them, so reading
    costs two rows a key at most, and each row is folded a few times however long the stream runs.
    """
    spark = sums.sparkSession
    sums.write.mode("overwrite").parquet(f"{path}/log/lote={number}")
    totals, log = _parts(spark, path)
    if totals is None or log.count() >= totals.count():
        values = [c for c in sums.columns if c not in keys]
        folded = read_totals(spark, path, keys, values)
        write_snapshot(folded.withColumn("lote", F.lit(number)), f"{path}/totals")


def _parts(spark: SparkSession, path: str) -> tuple[DataFrame | None, DataFrame]:
    """(folded totals or None, the log since)."""
    log = spark.read.option("basePath", f"{path}/log").parquet(f"{path}/log")
    if snapshot_path(spark, f"{path}/totals") is None:
        return None, log
    totals = read_snapshot(spark, f"{path}/totals")
    last = totals.agg(F.max("lote")).first()[0]
    return totals, log if last is None else log.filter(F.col("lote") > last)


def read_totals(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The running totals at ``path``; a total of nulls alone is null."""
    totals, log = _parts(spark, path)
    rows = log if totals is None else totals.unionByName(log)
    return rows.groupBy(*keys).agg(*[F.sum(v).cast(log.schema[v].dataType).alias(v) for v in values])


def start_append(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    """Start an append-mode Parquet file sink at ``path`` (exactly-once through its commit log)."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
