"""Film-rental maintenance jobs: monthly report, stored counters and balances, alerts, the rental
insert guard and the denormalised rental fact table.

Stored counters and balances are never updated row by row. Each job recomputes the stored value
from the facts for every row in one plan (so a rerun gives the same snapshot) and writes a new
snapshot or replaces the partitions its run owns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import (
    DEFAULT_AS_OF,
    add_months,
    as_date,
    calendar_days,
    first_of_month,
    in_month,
    in_range,
    since,
    ts_lit,
)
from tablero.functions.numeric import zero_if_null
from tablero.operators.guards import ensure_accepted, label
from tablero.operators.relational import distinct_by_key, first_per_key, nearest_value, reachable
from tablero.plans.rentals import copies, film_categories, paid_rental_ids, payments_per_rental, rentals
from tablero.session import output_dir, session_for_rows
from tablero.sources.schemas import SCHEMAS
from tablero.sources.sinks import read_back, replace_partition, replace_partitions, write_snapshot
from tablero.sources.tables import Tables

HAS_DEBT = "El cliente tiene saldo pendiente y no puede realizar un nuevo alquiler."
RENTAL_COLUMNS = [f.name for f in SCHEMAS["alquiler"].fields]


def monthly_rental_report(
    db: Tables, as_of: dt.date | str = DEFAULT_AS_OF, distinct_rentals: bool = False
) -> DataFrame:
    """One row for the month before ``as_of``: mes, anio, rental count and payment revenue.

    Rentals are counted after joining their payments, so a rental paid twice counts twice and an
    unpaid one once; ``distinct_rentals=True`` counts each rental once. Payments are narrowed to the
    month's rentals before they are de-duplicated. An empty month still gives a row.
    """
    month = add_months(as_of, -1)
    month_rentals = rentals(db, where=in_month("fecha_alquiler", month.year, month.month)).select("id_alquiler")
    paid = (
        distinct_by_key(db.pago.join(month_rentals, "id_alquiler", "left_semi"), "id_pago", "id_alquiler", "total")
        .groupBy("id_alquiler")
        .agg(F.count(F.lit(1)).alias("n_pagos"), F.sum("total").alias("pagado"))
    )
    joined = month_rentals.join(paid, "id_alquiler", "left")
    rows = F.count(F.lit(1)) if distinct_rentals else F.sum(F.greatest(F.coalesce(F.col("n_pagos"), F.lit(0)), F.lit(1)))
    return joined.agg(
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("total_alquileres"), F.sum("pagado").alias("_s")
    ).select(
        F.lit(month.month).cast("int").alias("mes"),
        F.lit(month.year).cast("int").alias("anio"),
        "total_alquileres",
        zero_if_null("_s").alias("total_ingresos"),
    )


MONTHLY_RENTAL_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT id_alquiler FROM alquiler
  WHERE fecha_alquiler >= TIMESTAMP '2025-06-01 00:00:00' AND fecha_alquiler < TIMESTAMP '2025-07-01 00:00:00'
), p AS (SELECT DISTINCT * FROM pago)
SELECT 6 AS mes, 2025 AS anio, COUNT(r.id_alquiler) AS total_alquileres,
       CAST(COALESCE(SUM(p.total), 0) AS DECIMAL(18,2)) AS total_ingresos
FROM r LEFT JOIN p ON p.id_alquiler = r.id_alquiler
"""

MONTHLY_RENTAL_REPORT_DISTINCT_SQL = """
WITH r AS (
  SELECT DISTINCT id_alquiler FROM alquiler
  WHERE fecha_alquiler >= TIMESTAMP '2025-06-01 00:00:00' AND fecha_alquiler < TIMESTAMP '2025-07-01 00:00:00'
), p AS (SELECT DISTINCT * FROM pago)
SELECT 6 AS mes, 2025 AS anio, (SELECT COUNT(*) FROM r) AS total_alquileres,
       CAST(COALESCE((SELECT SUM(total) FROM p WHERE id_alquiler IN (SELECT id_alquiler FROM r)), 0)
            AS DECIMAL(18,2)) AS total_ingresos
"""


def monthly_rental_report_distinct(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``monthly_rental_report`` counting each rental once."""
    return monthly_rental_report(db, as_of, distinct_rentals=True)


def refresh_pending_balance(db: Tables) -> DataFrame:
    """Every customer with saldo_pendiente recomputed as the summed rate of their unpaid rentals."""
    unpaid = rentals(db, "id_cliente", "id_inventario").join(
        paid_rental_ids(db), "id_alquiler", "left_anti"
    )
    copy_rates = copies(db).join(db.pelicula.select("id_pelicula", "rental_rate"), "id_pelicula").select(
        "id_inventario", "rental_rate"
    )
    owed = unpaid.join(copy_rates, "id_inventario").groupBy("id_cliente").agg(F.sum("rental_rate").alias("_owed"))
    joined = db.cliente.join(owed, "id_cliente", "left")
    return joined.select(
        *[zero_if_null("_owed").alias(c) if c == "saldo_pendiente" else F.col(c) for c in db.cliente.columns]
    )


REFRESH_PENDING_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT * FROM alquiler),
unpaid AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM pago p WHERE p.id_alquiler = r.id_alquiler)),
owed AS (
  SELECT u.id_cliente, SUM(f.rental_rate) AS s
  FROM unpaid u JOIN inventario i ON i.id_inventario = u.id_inventario JOIN pelicula f ON f.id_pelicula = i.id_pelicula
  GROUP BY u.id_cliente
)
SELECT c.id_cliente, c.nombre, c.apellidos, c.email, c.id_direccion, c.activo, c.fecha_creacion,
       CAST(COALESCE(owed.s, 0) AS DECIMAL(18,2)) AS saldo_pendiente
FROM cliente c LEFT JOIN owed ON owed.id_cliente = c.id_cliente
"""


def idle_film_alerts(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """An alert for every film none of whose copies was rented in the year before ``as_of``."""
    rented_copies = db.alquiler.filter(since("fecha_alquiler", as_of, 12)).select("id_inventario").distinct()
    rented_films = rented_copies.join(copies(db).select("id_inventario", "id_pelicula"), "id_inventario").select(
        "id_pelicula"
    )
    idle = db.pelicula.join(rented_films, "id_pelicula", "left_anti")
    return idle.select(
        "id_pelicula",
        F.concat(F.lit('La película "'), F.col("titulo"), F.lit('" no ha sido alquilada en el último año.')).alias(
            "mensaje"
        ),
        ts_lit(as_of).alias("fecha_alerta"),
    )


IDLE_FILM_ALERTS_SQL = """
SELECT p.id_pelicula,
       'La película "' || p.titulo || '" no ha sido alquilada en el último año.' AS mensaje,
       TIMESTAMP '2025-07-01 00:00:00' AS fecha_alerta
FROM pelicula p
WHERE p.id_pelicula NOT IN (
  SELECT i.id_pelicula FROM alquiler a JOIN inventario i ON i.id_inventario = a.id_inventario
  WHERE a.fecha_alquiler >= TIMESTAMP '2024-07-01 00:00:00'
)
"""


def refresh_category_counts(db: Tables) -> DataFrame:
    """Every category with cantidad_alquileres recomputed as its number of distinct rentals."""
    per_film = (
        rentals(db, "id_inventario")
        .join(copies(db).select("id_inventario", "id_pelicula"), "id_inventario")
        .groupBy("id_pelicula")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_category = per_film.join(film_categories(db), "id_pelicula").groupBy("id_categoria").agg(
        F.sum("_n").alias("_n")
    )
    return db.categoria.join(per_category, "id_categoria", "left").select(
        "id_categoria", "nombre", F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("cantidad_alquileres")
    )


REFRESH_CATEGORY_COUNTS_SQL = """
WITH n AS (
  SELECT pc.id_categoria, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM alquiler) a
  JOIN inventario i ON i.id_inventario = a.id_inventario
  JOIN pelicula_categoria pc ON pc.id_pelicula = i.id_pelicula
  GROUP BY pc.id_categoria
)
SELECT c.id_categoria, c.nombre, CAST(COALESCE(n.n, 0) AS INTEGER) AS cantidad_alquileres
FROM categoria c LEFT JOIN n ON n.id_categoria = c.id_categoria
"""


def staff_rental_counts(db: Tables, desde=None, hasta=None) -> DataFrame:
    """Stored per-employee counters plus the batch of rentals loaded in ``[desde, hasta)``.

    Repeated deliveries are identical, including their load time, so they fall in the same batch
    and are counted once; consecutive batches applied one by one equal their union applied once.
    """
    batch = rentals(db, "id_empleado", where=in_range("fecha_carga", desde, hasta)).filter(
        F.col("id_empleado").isNotNull()
    )
    counts = batch.groupBy("id_empleado").agg(F.count(F.lit(1)).alias("_n"))
    return db.empleado.join(counts, "id_empleado", "left").select(
        "id_empleado",
        (F.col("total_alquileres").cast("bigint") + F.coalesce(F.col("_n"), F.lit(0))).alias("total_alquileres"),
    )


STAFF_RENTAL_COUNTS_SQL = """
WITH n AS (
  SELECT id_empleado, COUNT(*) AS n FROM (SELECT DISTINCT * FROM alquiler) a
  WHERE id_empleado IS NOT NULL GROUP BY id_empleado
)
SELECT e.id_empleado, CAST(e.total_alquileres AS BIGINT) + COALESCE(n.n, 0) AS total_alquileres
FROM empleado e LEFT JOIN n ON n.id_empleado = e.id_empleado
"""


def rental_insert_guard(db: Tables, corte: dt.datetime | str = "2025-06-01 00:00:00") -> DataFrame:
    """Label the rentals loaded at or after ``corte``: a customer who owes may not rent again.

    A customer owes when a rental loaded before ``corte`` has no payment. Their new rentals are all
    rejected. For everyone else the first new rental by (fecha_carga, id_alquiler) is accepted and
    the rest rejected, since the accepted one is itself unpaid. The first rental per customer is an
    aggregate and the final join is on the rental id, so a customer with a huge share of the rentals
    never lands in one task.
    """
    loaded_before = F.col("fecha_carga") < ts_lit(corte)
    existing = rentals(db, "id_cliente", where=loaded_before)
    new = rentals(db, *RENTAL_COLUMNS[1:], where=~loaded_before)
    debtors = existing.join(paid_rental_ids(db), "id_alquiler", "left_anti").select("id_cliente").distinct()
    firsts = first_per_key(new, "id_cliente", ["fecha_carga", "id_alquiler"], "id_alquiler")
    eligible = firsts.join(debtors, "id_cliente", "left_anti").select("id_alquiler", F.lit(True).alias("_ok"))
    flagged = new.join(eligible, "id_alquiler", "left")
    return label(flagged, ~F.coalesce(F.col("_ok"), F.lit(False)), HAS_DEBT).drop("_ok")


RENTAL_INSERT_GUARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM alquiler),
old AS (SELECT * FROM r WHERE fecha_carga < TIMESTAMP '2025-06-01 00:00:00'),
new AS (SELECT * FROM r WHERE fecha_carga >= TIMESTAMP '2025-06-01 00:00:00'),
debtors AS (
  SELECT DISTINCT id_cliente FROM old o WHERE NOT EXISTS (SELECT 1 FROM pago p WHERE p.id_alquiler = o.id_alquiler)
),
ranked AS (
  SELECT n.*, row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_carga, id_alquiler) AS rn FROM new n
),
ok AS (
  SELECT id_alquiler, id_cliente,
         rn = 1 AND id_cliente NOT IN (SELECT id_cliente FROM debtors) AS aceptado
  FROM ranked
)
SELECT id_alquiler, id_cliente, aceptado,
       CASE WHEN aceptado THEN NULL ELSE '45000' END AS sqlstate,
       CASE WHEN aceptado THEN NULL ELSE 'El cliente tiene saldo pendiente y no puede realizar un nuevo alquiler.' END
         AS motivo
FROM ok
"""


def debt_rule_replay(db: Tables) -> DataFrame:
    """Every rental as if customers with an unpaid rental had always been refused.

    An accepted rental is owed until its first payment, for ever without one; a payment between two rentals
    frees the customer for the second. ``bloqueado_por`` is the accepted rental still owed.

    If a rental is accepted, the customer's next accepted one is the first from its payment on. These links are
    found for all rentals at once and followed from each customer's first rental, so no customer is replayed
    rental by rental in one task.
    """
    own = ["fecha_alquiler", "id_alquiler"]
    paid = db.pago.filter(F.col("id_alquiler").isNotNull()).groupBy("id_alquiler").agg(F.min("fecha_pago").alias("_paid"))
    made = rentals(db, "id_cliente", "fecha_alquiler")
    settled = made.join(paid, "id_alquiler").withColumn("_late", F.col("_paid") > F.col("fecha_alquiler"))
    # Payments stand among the rentals: before those of their moment, or right after their own if made earlier.
    payments = settled.select(
        "id_cliente", F.when(F.col("_late"), F.col("_paid")).otherwise(F.col("fecha_alquiler")).alias("_at"),
        F.when(F.col("_late"), F.lit(-(2**63))).otherwise(F.col("id_alquiler")).alias("_id"), F.col("id_alquiler").alias("_pays"), F.lit(None).cast("bigint").alias("_rental"),
    )
    starts = made.select(
        "id_cliente", F.col("fecha_alquiler").alias("_at"), F.col("id_alquiler").alias("_id"), F.lit(-1).cast("bigint").alias("_pays"), F.col("id_alquiler").alias("_rental")
    )
    events = nearest_value(payments.unionByName(starts), "id_cliente", first_of_month("_at"), ["_at", "_id", "_pays"], "_rental", "next", ahead=True)
    following = events.filter(F.col("_rental").isNull()).select(F.col("_pays").alias("id"), "next")
    links = made.select(F.col("id_alquiler").alias("id")).join(following, "id", "left")
    first = made.groupBy("id_cliente").agg(F.min(F.struct(*own))["id_alquiler"].alias("id"))
    accepted = reachable(links, first).select(F.col("id").alias("id_alquiler"), F.col("id").alias("_accepted"))
    judged = nearest_value(made.join(accepted, "id_alquiler", "left"), "id_cliente", first_of_month("fecha_alquiler"), own, "_accepted", "_owed")
    return judged.select(
        "id_alquiler", "id_cliente", F.col("_accepted").isNotNull().alias("aceptado"),
        F.when(F.col("_accepted").isNull(), F.col("_owed")).alias("bloqueado_por"),
    )


DEBT_RULE_REPLAY_SQL = """
WITH RECURSIVE r AS (
  SELECT a.*, row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_alquiler, id_alquiler) AS n,
         COALESCE((SELECT MIN(fecha_pago) FROM pago p WHERE p.id_alquiler = a.id_alquiler), TIMESTAMP '9999-01-01') AS pagado
  FROM (SELECT DISTINCT id_alquiler, id_cliente, fecha_alquiler FROM alquiler) a
), s AS (
  SELECT id_alquiler, id_cliente, n, TRUE AS aceptado, CAST(NULL AS BIGINT) AS bloqueado_por, id_alquiler AS debe, pagado AS hasta FROM r WHERE n = 1
  UNION ALL
  SELECT r.id_alquiler, r.id_cliente, r.n, r.fecha_alquiler >= s.hasta, CASE WHEN r.fecha_alquiler < s.hasta THEN s.debe END,
         CASE WHEN r.fecha_alquiler >= s.hasta THEN r.id_alquiler ELSE s.debe END, CASE WHEN r.fecha_alquiler >= s.hasta THEN r.pagado ELSE s.hasta END
  FROM s JOIN r ON r.id_cliente IS NOT DISTINCT FROM s.id_cliente AND r.n = s.n + 1
)
SELECT id_alquiler, id_cliente, aceptado, bloqueado_por FROM s
"""


def rental_facts(db: Tables) -> DataFrame:
    """One row per distinct rental with its film, store, language, return days and payments.

    The copy-film-language dimension is built from the fixed catalogue first and joined once;
    payments are aggregated per rental and joined on the rental id. Unknown copies, films or
    languages leave their fields null.
    """
    dimension = (
        copies(db)
        .join(db.pelicula.select("id_pelicula", "id_idioma"), "id_pelicula", "left")
        .join(db.idioma.select("id_idioma", F.col("nombre").alias("idioma")), "id_idioma", "left")
        .select("id_inventario", "id_pelicula", "id_almacen", "idioma")
    )
    facts = (
        rentals(db, "id_cliente", "id_inventario", "fecha_alquiler", "fecha_devolucion")
        .join(payments_per_rental(db), "id_alquiler", "left")
        .join(dimension, "id_inventario", "left")
    )
    return facts.select(
        "id_alquiler",
        "id_cliente",
        "id_pelicula",
        "id_almacen",
        "idioma",
        "fecha_alquiler",
        calendar_days("fecha_alquiler", "fecha_devolucion").cast("int").alias("dias"),
        F.coalesce(F.col("n_pagos"), F.lit(0)).cast("bigint").alias("n_pagos"),
        zero_if_null("pagado").alias("pagado"),
    )


RENTAL_FACTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM alquiler),
p AS (SELECT id_alquiler, COUNT(*) AS n, SUM(total) AS s FROM (SELECT DISTINCT * FROM pago) x GROUP BY id_alquiler)
SELECT r.id_alquiler, r.id_cliente, i.id_pelicula, i.id_almacen, l.nombre AS idioma, r.fecha_alquiler,
       CAST(date_diff('day', CAST(r.fecha_alquiler AS DATE), CAST(r.fecha_devolucion AS DATE)) AS INTEGER) AS dias,
       COALESCE(p.n, 0) AS n_pagos, CAST(COALESCE(p.s, 0) AS DECIMAL(18,2)) AS pagado
FROM r
LEFT JOIN p ON p.id_alquiler = r.id_alquiler
LEFT JOIN inventario i ON i.id_inventario = r.id_inventario
LEFT JOIN pelicula f ON f.id_pelicula = i.id_pelicula
LEFT JOIN idioma l ON l.id_idioma = f.id_idioma
"""


# ---------------------------------------------------------------------------------------------
# Jobs that persist their results


def write_monthly_rental_report(
    db: Tables, out: str, as_of: dt.date | str = DEFAULT_AS_OF, distinct_rentals: bool = False
) -> DataFrame:
    """Append the month's report row, with its generation time, to the table at ``out``.

    The table is partitioned by (anio, mes); a rerun for the same month replaces that month's row.
    """
    report = monthly_rental_report(db, as_of, distinct_rentals).withColumn(
        "fecha_generacion", F.localtimestamp()
    )
    written = replace_partitions(report, out, ["anio", "mes"])
    month = add_months(as_of, -1)
    return written.filter((F.col("anio") == month.year) & (F.col("mes") == month.month)).select(
        "mes", "anio", "total_alquileres", "total_ingresos"
    )


def write_refresh_pending_balance(db: Tables, out: str) -> DataFrame:
    """Write the customer snapshot with recomputed pending balances."""
    return write_snapshot(refresh_pending_balance(db), out)


def write_idle_film_alerts(db: Tables, out: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Append the day's alerts to the table at ``out``, partitioned by alert day.

    A rerun for the same ``as_of`` replaces that day's alerts instead of adding a second copy.
    """
    return replace_partition(idle_film_alerts(db, as_of), out, {"dia": str(as_date(as_of))})


def write_refresh_category_counts(db: Tables, out: str) -> DataFrame:
    """Write the category snapshot with recomputed rental counters."""
    return write_snapshot(refresh_category_counts(db), out)


def write_rental_insert_guard(
    db: Tables, out: str, corte: dt.datetime | str = "2025-06-01 00:00:00", strict: bool = False
) -> DataFrame:
    """Write the new rentals with their verdict, and the reason of a rejection, to the table at ``out``.

    The table is partitioned by ``aceptado`` and written in one pass. In strict mode nothing is written when any
    rental is rejected. Returns the labels as written.
    """
    labelled = rental_insert_guard(db, corte).select(*RENTAL_COLUMNS, "aceptado", "sqlstate", "motivo")
    if strict:
        ensure_accepted(labelled)
    written = write_snapshot(labelled, out, ["aceptado"])
    return written.select("id_alquiler", "id_cliente", "aceptado", "sqlstate", "motivo")


def write_rental_facts(db: Tables, out: str) -> DataFrame:
    """Write the fact table partitioned by rental month (``mes``) and return it as written."""
    facts = rental_facts(db)
    written = write_snapshot(facts.withColumn("mes", first_of_month("fecha_alquiler")), out, ["mes"])
    return written.select(*facts.columns)


# ---------------------------------------------------------------------------------------------
# Entries over a data set folder


def run_monthly_rental_report(spark: SparkSession, path: str) -> DataFrame:
    return write_monthly_rental_report(Tables.at(spark, path), output_dir(spark, "rentals", "informe_mensual"))


def run_monthly_rental_report_distinct(spark: SparkSession, path: str) -> DataFrame:
    return write_monthly_rental_report(
        Tables.at(spark, path), output_dir(spark, "rentals", "informe_mensual_distinto"), distinct_rentals=True
    )


def run_refresh_pending_balance(spark: SparkSession, path: str) -> DataFrame:
    return write_refresh_pending_balance(Tables.at(spark, path), output_dir(spark, "rentals", "cliente_saldos"))


def run_idle_film_alerts(spark: SparkSession, path: str) -> DataFrame:
    return write_idle_film_alerts(Tables.at(spark, path), output_dir(spark, "rentals", "alertas_peliculas"))


def run_refresh_category_counts(spark: SparkSession, path: str) -> DataFrame:
    return write_refresh_category_counts(Tables.at(spark, path), output_dir(spark, "rentals", "categoria_conteos"))


def run_staff_rental_counts(spark: SparkSession, path: str) -> DataFrame:
    return staff_rental_counts(Tables.at(spark, path))


def run_rental_insert_guard(spark: SparkSession, path: str) -> DataFrame:
    return write_rental_insert_guard(Tables.at(spark, path), output_dir(spark, "rentals", "alquileres_nuevos"))


def run_debt_rule_replay(spark: SparkSession, path: str) -> DataFrame:
    """The replay as written, with shuffle partitions that follow the number of rentals."""
    wide = session_for_rows(spark, Tables.at(spark, path).alquiler.count())
    out = output_dir(spark, "rentals", "deudas", uuid.uuid4().hex)
    replay = debt_rule_replay(Tables.at(wide, path))
    replay.write.parquet(out)
    return read_back(spark, out, replay.schema)


def run_rental_facts(spark: SparkSession, path: str) -> DataFrame:
    return write_rental_facts(Tables.at(spark, path), output_dir(spark, "rentals", "hechos_alquiler"))
