"""Streaming rental jobs: continuous ingestion, per-employee counters and daily store counts.

A repeated delivery is an exact copy of the original and may land at any time, as may rentals that
were made or loaded long ago; no row is too old to be taken. Each job keeps the rental ids it has taken
by load day beside its checkpoint (see ``common.unseen``), so nothing grows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tablero.functions.dates import first_of_month
from tablero.sources.ingest import rental_reasons
from tablero.sources.schemas import SCHEMAS
from tablero.streaming.common import add_to_totals, read_stream, read_totals, start_batches, unseen

RENTAL_COLUMNS = [f.name for f in SCHEMAS["alquiler"].fields]
CLEAN = "alquiler"
QUARANTINE = "cuarentena"


def new_rentals(batch: DataFrame, number: int, checkpoint: str) -> DataFrame:
    """The batch's rentals that no earlier batch of the job had, each once."""
    return unseen(batch, number, "id_alquiler", F.to_date("fecha_carga"), f"{checkpoint}/seen")


def start_rental_ingest(
    spark: SparkSession,
    source: str,
    cliente: DataFrame,
    inventario: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    key_spread: int = 1,
) -> StreamingQuery:
    """Start continuous ingestion of the rental files landing in ``source``.

    Each batch drops repeated deliveries and writes good rows to ``sink/destino=alquiler`` and bad rows
    (unknown customer or copy, return before rental), with their reasons, to ``sink/destino=cuarentena``,
    both partitioned by month and batch. The checkpoint lets a restart resume without loss, and a replayed
    batch rewrites its own partitions. Set ``key_spread`` above 1 when the customer or copy keys are too many
    to broadcast, so a customer holding a large share of a batch is checked by several tasks.
    """

    def write(batch: DataFrame, number: int) -> None:
        checked = rental_reasons(new_rentals(batch, number, checkpoint), cliente, inventario, key_spread)
        rows = checked.select(
            "*",
            first_of_month("fecha_alquiler").alias("mes"),
            F.when(F.col("motivo").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("destino"),
            F.lit(number).cast("bigint").alias("lote"),
        )
        # A month's rows of one batch go to a few files, whatever the number of tasks.
        (
            rows.repartition("mes", F.pmod(F.xxhash64("id_alquiler"), F.lit(4))).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("destino", "mes", "lote")
            .parquet(sink)
        )

    return start_batches(read_stream(spark, source, SCHEMAS["alquiler"], max_files_per_trigger), write, checkpoint, available_now)


def read_ingested_rentals(spark: SparkSession, sink: str) -> DataFrame:
    """The clean rental table written by the ingestion stream."""
    schema = StructType([*SCHEMAS["alquiler"].fields, StructField("mes", DateType(), True)])
    return spark.read.schema(schema).parquet(f"{sink}/destino={CLEAN}").select(*RENTAL_COLUMNS, "mes")


def read_quarantined_rentals(spark: SparkSession, sink: str) -> DataFrame:
    """The quarantined rentals, with their reasons, written by the ingestion stream."""
    schema = StructType([*SCHEMAS["alquiler"].fields, StructField("motivo", StringType(), True)])
    return spark.read.schema(schema).parquet(f"{sink}/destino={QUARANTINE}").select(*RENTAL_COLUMNS, "motivo")


def start_staff_counters(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count of distinct rentals per employee (totals at ``sink``)."""

    def write(batch: DataFrame, number: int) -> None:
        rentals = new_rentals(batch, number, checkpoint).filter(F.col("id_empleado").isNotNull())
        add_to_totals(rentals.groupBy("id_empleado").agg(F.count(F.lit(1)).alias("n_alquileres")), number, sink, ["id_empleado"])

    return start_batches(read_stream(spark, source, SCHEMAS["alquiler"], max_files_per_trigger), write, checkpoint, available_now)


def staff_counters(spark: SparkSession, empleado: DataFrame, sink: str) -> DataFrame:
    """Stored counters plus the streamed counts; employees without streamed rentals keep theirs."""
    streamed = read_totals(spark, sink, ["id_empleado"], ["n_alquileres"])
    return empleado.join(streamed, "id_empleado", "left").select(
        "id_empleado",
        (F.col("total_alquileres").cast("bigint") + F.coalesce(F.col("n_alquileres"), F.lit(0))).alias(
            "total_alquileres"
        ),
    )


def start_daily_store_rentals(
    spark: SparkSession, source: str, inventario: DataFrame, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start daily distinct-rental counts per store, however late a rental arrives.

    Rentals of unknown copies drop out.
    """

    def write(batch: DataFrame, number: int) -> None:
        stores = new_rentals(batch, number, checkpoint).join(inventario.select("id_inventario", "id_almacen"), "id_inventario")
        counts = stores.groupBy("id_almacen", F.to_date("fecha_alquiler").alias("fecha")).agg(F.count(F.lit(1)).alias("total_alquileres"))
        add_to_totals(counts, number, sink, ["id_almacen", "fecha"])

    return start_batches(read_stream(spark, source, SCHEMAS["alquiler"], max_files_per_trigger), write, checkpoint, available_now)


def daily_store_rentals(spark: SparkSession, sink: str) -> DataFrame:
    """Current count per store and day."""
    return read_totals(spark, sink, ["id_almacen", "fecha"], ["total_alquileres"])
