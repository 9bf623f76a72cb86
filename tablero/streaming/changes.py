"""Streaming change logs: any stateless change operator applied to a stream of change files.

The batch change operators (customer audit, rate history, deletion notices, budget update log)
are projections and filters of a change set, so they run unchanged on each micro-batch. The file
sink and its checkpoint commit each batch once, so a restart adds no duplicate log rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablero.streaming.common import read_stream, start_append


def start_change_log(
    spark: SparkSession,
    source: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``transform(changes)`` to the Parquet table at ``sink`` as change files land in ``source``."""
    changes = read_stream(spark, source, schema, max_files_per_trigger)
    return start_append(transform(changes), sink, checkpoint, partition_by, available_now)
