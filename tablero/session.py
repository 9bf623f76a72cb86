"""Spark session settings and the shared folder for written tables.

The settings below are the ones every job in the library relies on: a fixed UTC session time zone
(timestamps are stored without zone, but literals and casts still consult the session zone), adaptive
execution so that shuffle partition counts, join strategies and skewed partitions are re-planned from
runtime statistics, and a broadcast threshold that lets Catalyst broadcast the small, fixed catalogue
tables while anything larger falls back to a sort-merge join.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings shared by local runs and cluster jobs; cluster sizes (executors, memory, shuffle
# partitions) are left to the cluster configuration.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tablero", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_for_rows(spark: SparkSession, rows: int, rows_a_task: int = 200_000) -> SparkSession:
    """A session like ``spark`` whose shuffles have a partition for every ``rows_a_task`` rows, or more.

    With a fixed number of partitions, what a task sorts and joins in memory grows with the tables. Adaptive
    execution still merges partitions, up to 16 MB. ``spark`` itself keeps its settings.
    """
    wide = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            wide.conf.set(key, value)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_a_task))
    wide.conf.set("spark.sql.shuffle.partitions", str(partitions))
    wide.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    return wide


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs write their tables.

    Every executor must be able to reach it, so it is read from the session and never invented
    here; a session without it is a configuration error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's tables."""
    return os.path.join(shared_dir(spark), "tablero", *parts)
