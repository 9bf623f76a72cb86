"""Batch ingestion of raw rental and payment deliveries into clean, month-partitioned tables.

Raw files are read with the declared schema. Rows delivered twice are exact copies, so a full-row
distinct keeps one of each. Every distinct row is judged once and written in one pass, either to the
clean partitions or, with its reasons, to the quarantine partitions, never both.
Membership checks find the few unknown key values first (distinct child keys anti-joined with the
parent keys) and only then flag the rows holding them, so the raw rows never meet a large dimension
table keyed by a skewed column. The table is written whole with ``overwrite``, so a rerun, or
a restart after a stop, leaves the same table behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import first_of_month
from tablero.session import output_dir
from tablero.sources.schemas import SCHEMAS
from tablero.sources.sinks import write_snapshot
from tablero.sources.tables import Tables

UNKNOWN_CUSTOMER = "cliente desconocido"
UNKNOWN_COPY = "copia desconocida"
RETURN_BEFORE_RENTAL = "devolucion anterior al alquiler"
UNKNOWN_RENTAL = "alquiler desconocido"
NO_AMOUNT = "pago sin monto"

# The partitions that good and bad rows go to.
CLEAN, QUARANTINE = "limpio", "cuarentena"


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw delivery with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def flag_unknown(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str, keys: DataFrame | None = None
) -> DataFrame:
    """Add boolean ``flag``: true where ``rows.column`` is non-null and absent from the parent.

    ``keys``, when given, is where the values of ``column`` are looked up instead of ``rows`` (for
    example the raw rows before de-duplication, which hold the same values and read one column).
    """
    unknown = (
        (rows if keys is None else keys).select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .join(parent.select(F.col(parent_column).alias(column)).distinct(), column, "left_anti")
        .withColumn(flag, F.lit(True))
    )
    return rows.join(unknown, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _reasons(*checks: tuple[Column, str]) -> Column:
    return F.concat_ws("; ", *[F.when(cond, F.lit(text)) for cond, text in checks])


def judged(rows: DataFrame, checks: list[tuple[Column, str]], columns: list[str], day: str) -> DataFrame:
    """``columns``, ``motivo`` (why a row is bad, null for a good one) and ``mes``, the month of ``day``."""
    reason = _reasons(*checks)
    return rows.select(*columns, F.when(reason != "", reason).alias("motivo"), first_of_month(day).alias("mes"))


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with ``mes``, bad rows with ``motivo``) of judged rows."""
    return rows.filter(F.col("motivo").isNull()).drop("motivo"), rows.filter(F.col("motivo").isNotNull()).drop("mes")


def flag_missing(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str, spread: int = 1, by: str | None = None
) -> DataFrame:
    """Like ``flag_unknown``, with one direct left join against the distinct parent keys.

    It references ``rows`` once, so it suits streams, where each micro-batch meets the static
    parent keys in a single linear plan. Stream batches are planned without adaptive execution, so
    when the parent keys are too many to broadcast, ``spread`` > 1 splits every key over that many
    buckets: each row takes the bucket of its ``by`` column's hash, and each parent key is repeated
    once per bucket, so the rows of a hot key are shuffled to ``spread`` tasks instead of one.
    """
    keys = parent.select(F.col(parent_column).alias(column)).distinct().withColumn("_hit", F.lit(True))
    on = [column]
    if spread > 1:
        rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(by or column), F.lit(spread)))
        keys = keys.withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(spread - 1).cast("bigint"))))
        on = [column, "_bucket"]
    return (
        rows.join(keys, on, "left")
        .withColumn(flag, F.col(column).isNotNull() & F.col("_hit").isNull())
        .drop("_hit", "_bucket")
    )


def rental_reasons(rows: DataFrame, cliente: DataFrame, inventario: DataFrame, key_spread: int = 1) -> DataFrame:
    """The rental columns plus ``motivo``: the reasons a row is bad, or null for a good row.

    ``key_spread`` > 1 splits the customer and copy keys over that many buckets of rental ids
    (see ``flag_missing``), for catalogues too large to broadcast.
    """
    columns = [f.name for f in SCHEMAS["alquiler"].fields]
    flagged = flag_missing(
        rows.select(*columns), "id_cliente", cliente, "id_cliente", "_no_customer", key_spread, "id_alquiler"
    )
    flagged = flag_missing(flagged, "id_inventario", inventario, "id_inventario", "_no_copy", key_spread, "id_alquiler")
    reason = _reasons(*_rental_checks())
    return flagged.select(*columns, F.when(reason != "", reason).alias("motivo"))


def _rental_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("_no_customer"), UNKNOWN_CUSTOMER),
        (F.col("_no_copy"), UNKNOWN_COPY),
        (F.coalesce(F.col("fecha_devolucion") < F.col("fecha_alquiler"), F.lit(False)), RETURN_BEFORE_RENTAL),
    ]


def judge_rentals(raw: DataFrame, cliente: DataFrame, inventario: DataFrame) -> DataFrame:
    """The distinct raw rentals with ``motivo`` and ``mes`` (see ``judged``).

    Copies of a row collapse before the one shuffle that the de-duplication needs.
    """
    columns = [f.name for f in SCHEMAS["alquiler"].fields]
    rows = raw.select(*columns).distinct()
    rows = flag_unknown(rows, "id_cliente", cliente, "id_cliente", "_no_customer", keys=raw)
    rows = flag_unknown(rows, "id_inventario", inventario, "id_inventario", "_no_copy", keys=raw)
    return judged(rows, _rental_checks(), columns, "fecha_alquiler")


def judge_payments(raw: DataFrame, alquiler: DataFrame) -> DataFrame:
    """The distinct raw payments with ``motivo`` and ``mes`` (see ``judged``)."""
    columns = [f.name for f in SCHEMAS["pago"].fields]
    rows = flag_unknown(raw.select(*columns).distinct(), "id_alquiler", alquiler, "id_alquiler", "_no_rental", keys=raw)
    no_rental = F.col("_no_rental") | F.col("id_alquiler").isNull()
    return judged(rows, [(no_rental, UNKNOWN_RENTAL), (F.col("total").isNull(), NO_AMOUNT)], columns, "fecha_pago")


def write_judged(rows: DataFrame, out: str) -> DataFrame:
    """Write good and bad rows in one pass and return the good ones as written.

    The table at ``out`` is partitioned by ``destino`` (``limpio`` or ``cuarentena``) and month.
    """
    target = F.when(F.col("motivo").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    written = write_snapshot(rows.withColumn("destino", target), out, ["destino", "mes"])
    return split_valid(written.filter(F.col("destino") == CLEAN).drop("destino"))[0]


def ingest_rentals(
    spark: SparkSession, raw_path: str, cliente: DataFrame, inventario: DataFrame, out: str
) -> DataFrame:
    """Load the raw rentals at ``raw_path`` into the table at ``out`` (see ``write_judged``)."""
    return write_judged(judge_rentals(read_raw(spark, raw_path, "alquiler"), cliente, inventario), out)


def ingest_payments(spark: SparkSession, raw_path: str, alquiler: DataFrame, out: str) -> DataFrame:
    """Load the raw payments at ``raw_path`` into the table at ``out`` (see ``write_judged``)."""
    return write_judged(judge_payments(read_raw(spark, raw_path, "pago"), alquiler), out)


INGEST_RENTALS_SQL = """
SELECT DISTINCT a.*, CAST(date_trunc('month', a.fecha_alquiler) AS DATE) AS mes
FROM alquiler a
WHERE a.id_cliente IN (SELECT id_cliente FROM cliente)
  AND a.id_inventario IN (SELECT id_inventario FROM inventario)
  AND NOT COALESCE(a.fecha_devolucion < a.fecha_alquiler, FALSE)
"""

INGEST_PAYMENTS_SQL = """
SELECT DISTINCT p.*, CAST(date_trunc('month', p.fecha_pago) AS DATE) AS mes
FROM pago p
WHERE p.id_alquiler IN (SELECT id_alquiler FROM alquiler) AND p.total IS NOT NULL
"""


def run_ingest_rentals(spark: SparkSession, path: str) -> DataFrame:
    db = Tables.at(spark, path)
    return ingest_rentals(
        spark, f"{path}/alquiler.parquet", db.cliente, db.inventario, output_dir(spark, "ingest", "alquiler")
    )


def run_ingest_payments(spark: SparkSession, path: str) -> DataFrame:
    db = Tables.at(spark, path)
    return ingest_payments(spark, f"{path}/pago.parquet", db.alquiler, output_dir(spark, "ingest", "pago"))
