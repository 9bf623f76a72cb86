"""Streaming budget spend: running expense count and spend per budget as expenses arrive.

Each batch's sums per budget are added to a table of totals; a restart from the checkpoint neither loses
nor double-counts an expense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablero.functions.numeric import money_sum
from tablero.sources.schemas import SCHEMAS
from tablero.streaming.common import add_to_totals, read_stream, read_totals, start_batches

_KEYS, _VALUES = ["presupuesto_id"], ["n_gastos", "total_gastos"]


def start_budget_spend(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-budget running totals over the expense files landing in ``source``."""

    def write(batch: DataFrame, number: int) -> None:
        sums = batch.filter(F.col("presupuesto_id").isNotNull()).groupBy("presupuesto_id").agg(
            F.count(F.lit(1)).alias("n_gastos"), money_sum("monto").alias("total_gastos")
        )
        add_to_totals(sums, number, sink, _KEYS)

    return start_batches(read_stream(spark, source, SCHEMAS["gastos"], max_files_per_trigger), write, checkpoint, available_now)


def budget_spend(spark: SparkSession, sink: str) -> DataFrame:
    """Current count and spend per budget id seen so far."""
    return read_totals(spark, sink, _KEYS, _VALUES)
