"""Writers that make job reruns safe.

Parquet tables cannot be updated in place, so every job writes a whole new version of its table, or
replaces only the partitions its run owns (a report date, a month). Running a job twice, or again after
it stopped half-way, therefore leaves the same table behind. Results are read back from what was
written, which also cuts the lineage for whatever runs next.

A table written whole keeps each version in a folder of its own, marked once it is complete. Readers take
the last complete one (``read_snapshot``), so they never see half a table, and a table can be rewritten
from its own rows. Versions are never deleted here: results that were returned earlier stay readable, and
how long old ones are kept is for the storage's own rules to say.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped for a write partitioned by ``partition_by``.

    The rebalance hint shuffles rows by the partition columns so each task writes few partitions
    and each partition gets few files; adaptive execution splits a partition that holds a large
    share of the rows (one busy month) into pieces of the advisory size and merges small ones, so
    no task receives a whole hot partition and the file count follows the data, not the task
    count times the partition count.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)


def read_back(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written table with its declared schema (partition columns keep their types)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


_DONE = "_COMPLETE"


def _folder(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) of a folder, whatever its store and name."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), folder


def _versions(spark: SparkSession, path: str) -> dict[str, bool]:
    """The version folders of the table at ``path``, oldest first, and whether each is complete."""
    files, folder = _folder(spark, path)
    if not files.exists(folder):
        return {}
    names = sorted(n for f in files.listStatus(folder) if (n := f.getPath().getName()).startswith("version="))
    return {name: files.exists(_folder(spark, f"{path}/{name}/{_DONE}")[1]) for name in names}


def snapshot_path(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the last complete version of the table at ``path``; None if there is none."""
    complete = [name for name, done in _versions(spark, path).items() if done]
    return f"{path.rstrip('/')}/{complete[-1]}" if complete else None


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table that ``write_snapshot`` last completed at ``path``."""
    current = snapshot_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return read_back(spark, current, schema) if schema else spark.read.parquet(current)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the complete table at ``path`` and return it as read back.

    ``df`` may come from the table it replaces. The rows go to a new version folder, and the table changes
    when that folder is marked complete; a job that stops before leaves the old version in force.
    """
    spark, columns, schema = df.sparkSession, df.columns, df.schema
    last = max((int(name[8:14]) for name in _versions(spark, path)), default=0)
    version = f"{path.rstrip('/')}/version={last + 1:06}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = _by_partition(df, partition_by).write.partitionBy(*partition_by)
    writer.parquet(version)
    files, marker = _folder(spark, f"{version}/{_DONE}")
    files.createNewFile(marker)
    return read_back(spark, version, schema, columns)


def replace_partition(df: DataFrame, path: str, values: dict[str, str]) -> DataFrame:
    """Make ``df`` the whole content of one partition of the table at ``path``; return what it holds.

    ``values`` names the partition, for example a day and a batch. A rerun replaces its own rows, also
    when it has none left to write, and every other partition stays.
    """
    folder = "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in values.items())])
    rows = df.drop(*values)
    rows.write.mode("overwrite").parquet(folder)
    return read_back(df.sparkSession, folder, rows.schema)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Write ``df`` into the partitions it covers, replacing them and keeping all others.

    A rerun for the same report date or month replaces that date's rows instead of adding a second
    copy, and runs for other dates are untouched.
    """
    (
        _by_partition(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return read_back(df.sparkSession, path, df.schema, df.columns)


def create_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create an empty table with ``schema`` at ``path`` unless one exists there; return the table.

    A folder that a stopped run left without any data counts as absent.
    """
    files, folder = _folder(spark, path)
    if not files.exists(folder) or not any(not f.getPath().getName().startswith(("_", ".")) for f in files.listStatus(folder)):
        writer = spark.createDataFrame([], schema).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return read_back(spark, path, schema)


def add_columns(spark: SparkSession, path: str, columns: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Give the table that ``write_snapshot`` keeps at ``path`` the ``columns`` it lacks; return the table.

    ``columns`` maps names to (value for every row, type). When none is missing, nothing is written. The
    other rows and columns stay as they are.
    """
    table = read_snapshot(spark, path)
    present = {name.lower() for name in table.columns}
    missing = {name: default for name, default in columns.items() if name.lower() not in present}
    if not missing:
        return table
    return write_snapshot(table.withColumns({n: F.lit(value).cast(kind) for n, (value, kind) in missing.items()}), path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append ``df`` to the table at ``path`` (creating it when absent) and return the whole table.

    Plain appends are not idempotent; jobs that may rerun use ``replace_partitions`` instead.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = _by_partition(df, partition_by).write.mode("append").partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df.schema, df.columns)
