"""Budget ledger: spend reports, guarded changes and the daily, weekly and monthly jobs.

Budgets (``presupuestos``) hold an amount; expenses (``gastos``) point at a budget. Reports
aggregate expenses per budget once and join that aggregate to the budgets, so the shared budget
that holds a large share of all expenses is absorbed by map-side partial aggregation.

Changes that a row-at-a-time database would apply one statement at a time (insert, update,
delete, expense posting) are operators over a batch of changes that return a new snapshot; the
``write_*`` jobs persist snapshots and logs so that reruns leave the same tables behind.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import DEFAULT_AS_OF, add_months, as_date, date_lit, in_range, ts_lit
from tablero.functions.numeric import MONEY_TYPE, money, zero_if_null
from tablero.functions.text import money_text
from tablero.operators.changes import delete_where, update_from, update_where
from tablero.operators.guards import ensure_accepted, label, split
from tablero.operators.relational import assign_dense_ids, latest_per_key, running_totals
from tablero.session import output_dir
from tablero.sources.schemas import SCHEMAS
from tablero.sources.sinks import replace_partition, replace_partitions, write_snapshot
from tablero.sources.tables import Tables

BUDGET_COLUMNS = [f.name for f in SCHEMAS["presupuestos"].fields]
UPDATED = "ACTUALIZADO"
CLOSED = "CERRADO"
NEGATIVE_AMOUNT = "El monto no puede ser negativo"
HAS_EXPENSES = "No se puede eliminar un presupuesto con gastos asociados"
NEGATIVE_INCOME = "El monto del ingreso no puede ser negativo"


def spend_per_budget(gastos: DataFrame) -> DataFrame:
    """Per presupuesto_id: the sum of non-null expense amounts (null when all are null)."""
    return (
        gastos.filter(F.col("presupuesto_id").isNotNull())
        .groupBy("presupuesto_id")
        .agg(F.sum("monto").alias("_spend"))
        .withColumnRenamed("presupuesto_id", "id")
    )


def _with_spend(db: Tables) -> DataFrame:
    return db.presupuestos.join(spend_per_budget(db.gastos), "id", "left").withColumn(
        "_spend", zero_if_null("_spend")
    )


def budget_expense_totals(db: Tables) -> DataFrame:
    """Total spend per budget, 0.00 for budgets without expenses."""
    return _with_spend(db).select("id", F.col("_spend").alias("total_gastos"))


BUDGET_EXPENSE_TOTALS_SQL = """
SELECT p.id, CAST(COALESCE(SUM(g.monto), 0) AS DECIMAL(18,2)) AS total_gastos
FROM presupuestos p LEFT JOIN gastos g ON g.presupuesto_id = p.id
GROUP BY p.id
"""


def budget_balance(db: Tables) -> DataFrame:
    """Amount minus total spend per budget; null when the amount is null."""
    return _with_spend(db).select("id", money(F.col("monto") - F.col("_spend")).alias("saldo"))


BUDGET_BALANCE_SQL = """
SELECT p.id, CAST(p.monto - COALESCE(SUM(g.monto), 0) AS DECIMAL(18,2)) AS saldo
FROM presupuestos p LEFT JOIN gastos g ON g.presupuesto_id = p.id
GROUP BY p.id, p.monto
"""


def _cents(column: Column) -> Column:
    return (column * 100).cast("decimal(38,0)")


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole * 100, rounded half up (away from zero) to two decimals, computed exactly.

    The quotient is taken in integer cents, so no intermediate decimal rounding can move a value
    that sits exactly on a half. A zero whole gives 0.00; a null whole gives null.
    """
    num = (_cents(part) * 10000).cast("decimal(38,0)")
    den = _cents(whole)
    above, below = (F.abs(num) * 2 + F.abs(den)).cast("decimal(38,0)"), (F.abs(den) * 2).cast("decimal(38,0)")
    magnitude = (above - above % below) / below
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    exact = (signed.cast("decimal(38,0)") / 100).cast(MONEY_TYPE)
    return F.when(whole.isNull(), F.lit(None).cast(MONEY_TYPE)).when(
        whole == 0, F.lit(0).cast(MONEY_TYPE)
    ).otherwise(exact)


def budget_percent_spent(db: Tables) -> DataFrame:
    """Spend as a percentage of each budget's amount (two decimals, half up)."""
    return _with_spend(db).select("id", percent_of(F.col("_spend"), F.col("monto")).alias("porcentaje"))


BUDGET_PERCENT_SPENT_SQL = """
WITH s AS (
  SELECT p.id, p.monto, COALESCE(SUM(g.monto), 0) AS spend
  FROM presupuestos p LEFT JOIN gastos g ON g.presupuesto_id = p.id
  GROUP BY p.id, p.monto
), c AS (
  SELECT id, monto, CAST(spend * 100 AS HUGEINT) * 10000 AS num, CAST(monto * 100 AS HUGEINT) AS den FROM s
)
SELECT id, CAST(CASE
  WHEN monto IS NULL THEN NULL
  WHEN monto = 0 THEN 0
  ELSE (CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END)
       * ((abs(num) * 2 + abs(den)) // (abs(den) * 2)) * 0.01
END AS DECIMAL(18,2)) AS porcentaje
FROM c
"""


def budget_amount_labels(db: Tables) -> DataFrame:
    """Display text of each amount ('$1,234,567.50', '$-5.50') and the year of the budget."""
    return db.presupuestos.select(
        "id", money_text("monto").alias("monto_texto"), F.year("fecha").cast("int").alias("anio")
    )


BUDGET_AMOUNT_LABELS_SQL = """
SELECT id, '$' || format('{:,.2f}', monto) AS monto_texto, CAST(year(fecha) AS INTEGER) AS anio
FROM presupuestos
"""


# ---------------------------------------------------------------------------------------------
# Daily, weekly and monthly jobs


def daily_budget_summary(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row: the report date, the number of budgets and all-time spend (null if no expenses).

    Both figures are global aggregates; the spend is attached as a scalar subquery, so the two
    scans run independently and nothing is joined.
    """
    spend = db.gastos.agg(F.sum("monto").cast(MONEY_TYPE)).scalar()
    return db.presupuestos.agg(F.count(F.lit(1)).alias("total_presupuestos")).select(
        date_lit(as_of).alias("fecha"),
        F.col("total_presupuestos").cast("bigint"),
        spend.alias("total_gastos"),
    )


DAILY_BUDGET_SUMMARY_SQL = """
SELECT DATE '2025-07-01' AS fecha,
       (SELECT COUNT(*) FROM presupuestos) AS total_presupuestos,
       (SELECT CAST(SUM(monto) AS DECIMAL(18,2)) FROM gastos) AS total_gastos
"""


def monthly_budget_report(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The daily figures under the year-month label of ``as_of``; they are all-time, not limited to the month."""
    label_text = as_date(as_of).strftime("%Y-%m")
    return daily_budget_summary(db, as_of).select(
        F.lit(label_text).alias("mes"), "total_presupuestos", "total_gastos"
    )


MONTHLY_BUDGET_REPORT_SQL = """
SELECT '2025-07' AS mes,
       (SELECT COUNT(*) FROM presupuestos) AS total_presupuestos,
       (SELECT CAST(SUM(monto) AS DECIMAL(18,2)) FROM gastos) AS total_gastos
"""


def close_old_budgets(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every budget; status 'CERRADO' when its date is strictly before ``as_of`` minus a year."""
    cutoff = date_lit(add_months(as_of, -12))
    return update_where(db.presupuestos, F.col("fecha") < cutoff, {"estado": CLOSED}).select(*BUDGET_COLUMNS)


CLOSE_OLD_BUDGETS_SQL = """
SELECT id, nombre, monto, fecha,
       CASE WHEN fecha < DATE '2024-07-01' THEN 'CERRADO' ELSE estado END AS estado
FROM presupuestos
"""


def expense_batch(gastos: DataFrame, desde=None, hasta=None) -> DataFrame:
    """Expenses with ``desde <= fecha < hasta`` (open bounds when None)."""
    return gastos.filter(in_range("fecha", desde, hasta))


def apply_expenses(db: Tables, desde=None, hasta=None) -> DataFrame:
    """Every budget with its amount lowered by the batch's expenses.

    A null expense amount, or a null stored amount, makes the result null (each subtraction with
    null gives null). Applying consecutive batches one after another equals applying their union.
    """
    batch = expense_batch(db.gastos, desde, hasta).filter(F.col("presupuesto_id").isNotNull())
    per_budget = batch.groupBy(F.col("presupuesto_id").alias("id")).agg(
        F.sum("monto").alias("_spend"), (F.count("monto") < F.count(F.lit(1))).alias("_has_null")
    )
    joined = db.presupuestos.join(per_budget, "id", "left")
    lowered = F.when(F.col("_spend").isNull() & F.col("_has_null").isNull(), F.col("monto")).when(
        F.col("_has_null"), F.lit(None)
    ).otherwise(F.col("monto") - F.col("_spend"))
    return joined.select(*[money(lowered).alias("monto") if c == "monto" else F.col(c) for c in BUDGET_COLUMNS])


APPLY_EXPENSES_SQL = """
WITH b AS (
  SELECT presupuesto_id AS id, SUM(monto) AS s, COUNT(monto) < COUNT(*) AS has_null
  FROM gastos WHERE presupuesto_id IS NOT NULL GROUP BY presupuesto_id
)
SELECT p.id, CAST(CASE WHEN b.id IS NULL THEN p.monto WHEN b.has_null THEN NULL ELSE p.monto - b.s END
                  AS DECIMAL(18,2)) AS monto
FROM presupuestos p LEFT JOIN b ON b.id = p.id
"""


def expense_ledger(db: Tables) -> DataFrame:
    """Every expense with an amount and ``gastado``, its budget's spend up to and including it.

    Expenses count by ``fecha``, then ``id_gasto``. A day's expenses of one budget are added up together, so
    the shared budget is worked through in as many tasks as it has days.
    """
    gastos = db.gastos.filter(F.col("monto").isNotNull()).select("presupuesto_id", "id_gasto", "fecha", "monto")
    return running_totals(gastos, "presupuesto_id", F.to_date("fecha"), ["fecha", "id_gasto"], "monto", "gastado")


def budget_overruns(db: Tables) -> DataFrame:
    """Per overspent budget the expense that first took its spend above its amount.

    A budget stays listed if refunds bring it back under its amount later. Expenses without an amount or
    without a known budget are ignored, as are budgets without an amount.
    """
    limits = db.presupuestos.filter(F.col("monto").isNotNull()).select(F.col("id").alias("presupuesto_id"), F.col("monto").alias("_limit"))
    above = expense_ledger(db).join(limits, "presupuesto_id").filter(F.col("gastado") > F.col("_limit"))
    first = above.groupBy("presupuesto_id").agg(F.min(F.struct("fecha", "id_gasto", "gastado", "_limit")).alias("_first"))
    return first.select(
        F.col("presupuesto_id").alias("id"), "_first.id_gasto", "_first.fecha", money("_first.gastado").alias("gastado"),
        money(F.col("_first.gastado") - F.col("_first._limit")).alias("exceso"),
    )


BUDGET_OVERRUNS_SQL = """
WITH r AS (
  SELECT presupuesto_id, id_gasto, fecha, SUM(monto) OVER (PARTITION BY presupuesto_id ORDER BY fecha, id_gasto) AS gastado
  FROM gastos WHERE monto IS NOT NULL
), a AS (
  SELECT p.id, r.id_gasto, r.fecha, r.gastado, r.gastado - p.monto AS exceso,
         row_number() OVER (PARTITION BY p.id ORDER BY r.fecha, r.id_gasto) AS n
  FROM presupuestos p JOIN r ON r.presupuesto_id = p.id AND r.gastado > p.monto
)
SELECT id, id_gasto, fecha, CAST(gastado AS DECIMAL(18,2)) AS gastado, CAST(exceso AS DECIMAL(18,2)) AS exceso FROM a WHERE n = 1
"""


def expense_update_log(db: Tables, desde=None, hasta=None) -> DataFrame:
    """One log row per applied expense of a known budget: id_log, presupuesto_id, accion, fecha."""
    batch = expense_batch(db.gastos, desde, hasta)
    return batch.join(db.presupuestos.select(F.col("id").alias("presupuesto_id")), "presupuesto_id", "left_semi").select(
        F.col("id_gasto").alias("id_log"), "presupuesto_id", F.lit(UPDATED).alias("accion"), "fecha"
    )


def purge_budget_log(log: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Log rows not strictly older than midnight of ``as_of`` minus one month (null dates stay)."""
    return delete_where(log, F.col("fecha") < ts_lit(add_months(as_of, -1)))


PURGE_BUDGET_LOG_SQL = """
SELECT g.id_gasto AS id_log, g.presupuesto_id, 'ACTUALIZADO' AS accion, g.fecha
FROM gastos g
WHERE g.presupuesto_id IN (SELECT id FROM presupuestos)
  AND NOT COALESCE(g.fecha < TIMESTAMP '2025-06-01 00:00:00', FALSE)
"""


# ---------------------------------------------------------------------------------------------
# Guarded changes


def budget_insert_guard(rows: DataFrame) -> DataFrame:
    """Label budget rows to insert: a negative amount is rejected; zero and null pass."""
    return label(rows, F.col("monto") < 0, NEGATIVE_AMOUNT)


BUDGET_INSERT_GUARD_SQL = """
SELECT id, COALESCE(monto < 0, FALSE) = FALSE AS aceptado,
       CASE WHEN monto < 0 THEN '45000' END AS sqlstate,
       CASE WHEN monto < 0 THEN 'El monto no puede ser negativo' END AS motivo
FROM presupuestos
"""


def insert_budgets(existing: DataFrame, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new table, rejected rows): guarded new rows appended with ids after the largest id.

    Accepted rows are numbered ``m + 1, m + 2, ...`` in order of (fecha, their own id), where ``m``
    is the largest existing id (0 for an empty table); their own id is then discarded.
    """
    labelled = budget_insert_guard(new_rows)
    accepted, rejected = split(labelled)
    start = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    numbered = assign_dense_ids(
        accepted.select(F.col("id").alias("_orig"), "nombre", "monto", "fecha", "estado"),
        ["fecha", "_orig"],
        start,
    )
    table = existing.select(*BUDGET_COLUMNS).unionByName(numbered.select(*BUDGET_COLUMNS))
    return table, rejected


def update_budgets(budgets: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply (id, seq, nombre, monto) changes: the highest seq per id wins; unknown ids do nothing."""
    latest = latest_per_key(changes, "id", "seq", ["nombre", "monto"])
    updated = update_from(budgets, latest, "id", {"nombre": "nombre", "monto": "monto"})
    return updated.withColumn("monto", money("monto")).select(*BUDGET_COLUMNS)


def budget_update_log(budgets: DataFrame, changes: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One log row per change to a known budget, changed values or not."""
    return changes.join(budgets.select("id"), "id", "left_semi").select(
        F.col("id").alias("presupuesto_id"),
        F.col("seq").cast("int").alias("seq"),
        F.lit(UPDATED).alias("accion"),
        ts_lit(as_of).alias("fecha"),
    )


def budget_delete_guard(requests: DataFrame, gastos: DataFrame) -> DataFrame:
    """Label requested deletions: a budget with any expense row may not be deleted."""
    used = gastos.select(F.col("presupuesto_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    asked = requests.select("id").distinct()
    flagged = asked.join(used.withColumn("_used", F.lit(True)), "id", "left")
    return label(flagged, F.coalesce(F.col("_used"), F.lit(False)), HAS_EXPENSES).select(
        "id", "aceptado", "sqlstate", "motivo"
    )


def delete_budgets(budgets: DataFrame, requests: DataFrame, gastos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new table, rejected requests): requested budgets without expenses are removed."""
    labelled = budget_delete_guard(requests, gastos)
    accepted, rejected = split(labelled)
    return budgets.join(accepted.select("id"), "id", "left_anti"), rejected


def budget_lookup(budgets: DataFrame, ids: DataFrame) -> DataFrame:
    """Budget rows whose id is requested, each once; unknown ids give nothing."""
    return budgets.join(ids.select("id").distinct(), "id", "left_semi").select(*BUDGET_COLUMNS)


def income_update_guard(changes: DataFrame) -> DataFrame:
    """Apply (id, monto_anterior, monto_nuevo) income updates, rejecting negative new amounts.

    A rejected update keeps the old amount; a null new amount passes.
    """
    labelled = label(changes, F.col("monto_nuevo") < 0, NEGATIVE_INCOME)
    return labelled.select(
        "id",
        money(F.when(F.col("aceptado"), F.col("monto_nuevo")).otherwise(F.col("monto_anterior"))).alias("monto"),
        "aceptado",
        "motivo",
    )


# ---------------------------------------------------------------------------------------------
# Jobs that persist their results


def write_daily_budget_summary(db: Tables, out: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Append the day's summary to the table at ``out``; a rerun replaces that day's row."""
    written = replace_partitions(daily_budget_summary(db, as_of), out, ["fecha"])
    return written.filter(F.col("fecha") == date_lit(as_of))


def write_monthly_budget_report(db: Tables, out: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Append the month's report to the table at ``out``; a rerun replaces that month's row."""
    report = monthly_budget_report(db, as_of)
    written = replace_partitions(report, out, ["mes"])
    return written.filter(F.col("mes") == F.lit(as_date(as_of).strftime("%Y-%m")))


def write_close_old_budgets(db: Tables, out: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Write the budget snapshot with old budgets closed."""
    return write_snapshot(close_old_budgets(db, as_of), out)


def write_update_budgets(
    budgets: DataFrame, changes: DataFrame, out: str, as_of: dt.date | str = DEFAULT_AS_OF, lote: str = "0"
) -> DataFrame:
    """Log the batch's updates in ``out/log`` and write the updated budgets to ``out/presupuestos``."""
    log = budget_update_log(budgets, changes, as_of)
    replace_partition(log, f"{out}/log", {"dia": str(as_date(as_of)), "lote": lote})
    return write_snapshot(update_budgets(budgets, changes), f"{out}/presupuestos")


def write_apply_expenses(db: Tables, out: str, desde=None, hasta=None) -> DataFrame:
    """Add the batch's log rows to ``out/log`` and write the lowered budgets to ``out/presupuestos``.

    The log keeps one partition per batch, named by its bounds. Returns (id, monto) of the snapshot
    as written.
    """
    lote = re.sub(r"\W+", "-", f"{desde or 'inicio'}_{hasta or 'fin'}")
    replace_partition(expense_update_log(db, desde, hasta), f"{out}/log", {"lote": lote})
    snapshot = write_snapshot(apply_expenses(db, desde, hasta), f"{out}/presupuestos")
    return snapshot.select("id", "monto")


def write_budget_insert_guard(rows: DataFrame, out: str, strict: bool = False) -> DataFrame:
    """Write accepted rows to ``out/accepted`` and rejected ones with their reason to ``out/rejected``.

    In strict mode nothing is written when any row is rejected. Returns the labels.
    """
    labelled = budget_insert_guard(rows)
    if strict:
        ensure_accepted(labelled)
    accepted, rejected = split(labelled)
    kept = write_snapshot(accepted.drop("aceptado", "sqlstate", "motivo"), f"{out}/accepted")
    written = write_snapshot(rejected, f"{out}/rejected").select("id", "aceptado", "sqlstate", "motivo")
    return kept.select(
        "id",
        F.lit(True).alias("aceptado"),
        F.lit(None).cast("string").alias("sqlstate"),
        F.lit(None).cast("string").alias("motivo"),
    ).unionByName(written)


def write_purge_budget_log(log: DataFrame, out: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Rewrite the log at ``out`` without the purged rows."""
    return write_snapshot(purge_budget_log(log, as_of), out)


# ---------------------------------------------------------------------------------------------
# Entries over a data set folder


def run_budget_expense_totals(spark: SparkSession, path: str) -> DataFrame:
    return budget_expense_totals(Tables.at(spark, path))


def run_budget_balance(spark: SparkSession, path: str) -> DataFrame:
    return budget_balance(Tables.at(spark, path))


def run_budget_percent_spent(spark: SparkSession, path: str) -> DataFrame:
    return budget_percent_spent(Tables.at(spark, path))


def run_budget_amount_labels(spark: SparkSession, path: str) -> DataFrame:
    return budget_amount_labels(Tables.at(spark, path))


def run_daily_budget_summary(spark: SparkSession, path: str) -> DataFrame:
    return write_daily_budget_summary(Tables.at(spark, path), output_dir(spark, "budgets", "resumen_diario"))


def run_monthly_budget_report(spark: SparkSession, path: str) -> DataFrame:
    return write_monthly_budget_report(Tables.at(spark, path), output_dir(spark, "budgets", "reportes_mensuales"))


def run_close_old_budgets(spark: SparkSession, path: str) -> DataFrame:
    return write_close_old_budgets(Tables.at(spark, path), output_dir(spark, "budgets", "cerrados"))


def run_apply_expenses(spark: SparkSession, path: str) -> DataFrame:
    return write_apply_expenses(Tables.at(spark, path), output_dir(spark, "budgets", "gastos_aplicados"))


def run_budget_overruns(spark: SparkSession, path: str) -> DataFrame:
    return budget_overruns(Tables.at(spark, path))


def run_budget_insert_guard(spark: SparkSession, path: str) -> DataFrame:
    db = Tables.at(spark, path)
    return write_budget_insert_guard(db.presupuestos, output_dir(spark, "budgets", "insert_guard"))


def run_purge_budget_log(spark: SparkSession, path: str) -> DataFrame:
    db = Tables.at(spark, path)
    return write_purge_budget_log(expense_update_log(db), output_dir(spark, "budgets", "log_purgado"))
