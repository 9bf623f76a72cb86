"""Streaming customer audit: audit rows written continuously from a stream of customer updates.

The audit text is the same stateless projection as the batch operator; the Parquet file sink with
a checkpoint commits each micro-batch once, so a restart adds no duplicate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tablero.functions.dates import DEFAULT_AS_OF
from tablero.plans.rental_changes import customer_audit
from tablero.sources.schemas import SCHEMAS
from tablero.streaming.changes import start_change_log

_IMAGE = StructType([StructField(n, StringType(), True) for n in ("nombre", "apellidos", "email")])
UPDATE_SCHEMA = StructType(
    [SCHEMAS["cliente"]["id_cliente"], StructField("old", _IMAGE, True), StructField("new", _IMAGE, True)]
)


def start_customer_audit(
    spark: SparkSession, source: str, sink: str, checkpoint: str, as_of: dt.date | str = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start appending audit rows for the update files (id_cliente, old, new) landing in ``source``."""
    return start_change_log(
        spark, source, UPDATE_SCHEMA, lambda updates: customer_audit(updates, as_of), sink, checkpoint, (),
        max_files_per_trigger, available_now,
    )


def read_customer_audit(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("id_cliente", "fecha", "accion", "datos_anteriores", "datos_nuevos")


def run_customer_audit_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the audit stream over everything in ``source`` and return the audit table as written."""
    start_customer_audit(spark, source, sink, checkpoint, as_of, max_files_per_trigger=1).awaitTermination()
    return read_customer_audit(spark, sink)
