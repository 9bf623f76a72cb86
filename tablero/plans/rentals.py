"""Film-rental reports.

Every report reads the raw tables through ``Tables`` and follows the same plan discipline:

- Rentals and payments can arrive twice as exact copies. Where a count or sum depends on it, rows
  are reduced to one per id with ``distinct_by_key`` after filtering and pruning columns, so the
  de-duplicating shuffle carries only the columns the report needs. Reports that only test for
  existence skip it.
- Facts are aggregated before they meet a dimension: payments per rental, rentals per copy or film,
  and only then joined to the film-category bridge, the customers or the stores. Hot customers and
  hit films are absorbed by map-side partial aggregation instead of skewing a join.
- The catalogue tables (films, copies, categories, languages, staff) are fixed in size, so Catalyst
  broadcasts them under the session's broadcast threshold; growing tables (customers, addresses)
  are joined after aggregation and fall back to sort-merge joins when large.
- Date windows are literal cut-offs (``since``) that reach the Parquet scan as pushed filters.

Each report has a ``run_<report>(spark, path)`` entry that reads the data set folder ``path`` and
applies the default parameters, and a DuckDB statement (``*_SQL``) stating the same result over
tables registered under their own names, used by the tests as an independent check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import DEFAULT_AS_OF, calendar_days, in_month, since, ts_lit
from tablero.functions.numeric import money, money_sum, zero_if_null
from tablero.operators.relational import covering_groups, distinct_by_key, not_in, top_k
from tablero.sources.tables import Tables



# ---------------------------------------------------------------------------------------------
# Shared building blocks


def rentals(db: Tables, *columns: str, where: Column | None = None) -> DataFrame:
    """Distinct rentals (one row per id_alquiler) with ``columns``, filtered before de-duplication."""
    df = db.alquiler if where is None else db.alquiler.filter(where)
    return distinct_by_key(df, "id_alquiler", *columns)


def payments(db: Tables, *columns: str, where: Column | None = None) -> DataFrame:
    """Distinct payments (one row per id_pago) with ``columns``, filtered before de-duplication."""
    df = db.pago if where is None else db.pago.filter(where)
    return distinct_by_key(df, "id_pago", *columns)


def payments_per_rental(db: Tables, where: Column | None = None) -> DataFrame:
    """Per id_alquiler: n_pagos (payment rows) and pagado (sum of non-null totals, null if none).

    Repeated deliveries are collapsed by an aggregate on id_pago before anything is shuffled by
    rental, so even a payment delivered very many times is reduced map-side and never lands on one
    task; the per-rental aggregate then combines partially as well.
    """
    return (
        payments(db, "id_alquiler", "total", where=where)
        .groupBy("id_alquiler")
        .agg(F.count(F.lit(1)).alias("n_pagos"), F.sum("total").alias("pagado"))
    )


def paid_rental_ids(db: Tables) -> DataFrame:
    """Distinct rental ids that have at least one payment (copies collapse map-side)."""
    return db.pago.select("id_alquiler").distinct()


def copies(db: Tables) -> DataFrame:
    return db.inventario.select("id_inventario", "id_pelicula", "id_almacen")


def film_categories(db: Tables) -> DataFrame:
    return db.pelicula_categoria.select("id_pelicula", "id_categoria")


def films_in_category(db: Tables, name: str) -> DataFrame:
    """Distinct films of every category whose name equals ``name`` exactly."""
    named = db.categoria.filter(F.col("nombre") == F.lit(name)).select("id_categoria")
    return film_categories(db).join(named, "id_categoria", "left_semi").select("id_pelicula").distinct()


def _count_desc(column: str, key: str) -> list[Column]:
    return [F.col(column).desc(), F.col(key).asc()]


# ---------------------------------------------------------------------------------------------
# Reports


def top_customer(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The customer with the most rentals in the six months before ``as_of`` (ties: lower id)."""
    counts = (
        rentals(db, "id_cliente", where=since("fecha_alquiler", as_of, 6))
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("total_alquileres"))
    )
    return top_k(counts, _count_desc("total_alquileres", "id_cliente"), 1)


TOP_CUSTOMER_SQL = """
SELECT id_cliente, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a
WHERE fecha_alquiler >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY id_cliente
ORDER BY total_alquileres DESC, id_cliente
LIMIT 1
"""


def top_films(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` most rented films of the year before ``as_of`` (ties: lower film id)."""
    per_film = (
        rentals(db, "id_inventario", where=since("fecha_alquiler", as_of, 12))
        .join(copies(db), "id_inventario")
        .groupBy("id_pelicula")
        .agg(F.count(F.lit(1)).alias("total_alquileres"))
    )
    named = per_film.join(db.pelicula.select("id_pelicula", "titulo"), "id_pelicula")
    return top_k(named, _count_desc("total_alquileres", "id_pelicula"), k).select(
        "id_pelicula", "titulo", "total_alquileres"
    )


TOP_FILMS_SQL = """
SELECT p.id_pelicula, p.titulo, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a
JOIN inventario i ON a.id_inventario = i.id_inventario
JOIN pelicula p ON i.id_pelicula = p.id_pelicula
WHERE a.fecha_alquiler >= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY p.id_pelicula, p.titulo
ORDER BY total_alquileres DESC, p.id_pelicula
LIMIT 5
"""


def _category_rollup(db: Tables, per_rental: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Aggregate per-rental measures to films, then spread films over their categories.

    ``measures`` maps output names to aggregate expressions over ``per_rental``; they are summed
    again per category, so every measure must be additive. The bridge is applied to one row per
    film, never to the rental rows.
    """
    per_film = per_rental.join(copies(db).select("id_inventario", "id_pelicula"), "id_inventario").groupBy(
        "id_pelicula"
    ).agg(*[expr.alias(name) for name, expr in measures.items()])
    return (
        per_film.join(film_categories(db), "id_pelicula")
        .groupBy("id_categoria")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def category_totals(db: Tables, distinct_rentals: bool = False) -> DataFrame:
    """Rentals and payment revenue per category, for categories with at least one rental.

    Rentals are counted after joining their payments, so a rental paid in two instalments counts
    twice and an unpaid one once. ``distinct_rentals=True`` counts each
    rental once instead. Revenue is the same either way.
    """
    per_rental = rentals(db, "id_inventario").join(payments_per_rental(db), "id_alquiler", "left")
    rows = F.greatest(F.coalesce(F.col("n_pagos"), F.lit(0)), F.lit(1))
    measures = {
        "total_alquileres": F.count(F.lit(1)) if distinct_rentals else F.sum(rows),
        "total_ingresos": F.sum("pagado"),
    }
    per_category = _category_rollup(db, per_rental, measures)
    return per_category.join(db.categoria.select("id_categoria", "nombre"), "id_categoria").select(
        "id_categoria",
        "nombre",
        F.col("total_alquileres").cast("bigint").alias("total_alquileres"),
        zero_if_null("total_ingresos").alias("total_ingresos"),
    )


def category_totals_distinct(db: Tables) -> DataFrame:
    """``category_totals`` counting each rental once."""
    return category_totals(db, distinct_rentals=True)


CATEGORY_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM alquiler), p AS (SELECT DISTINCT * FROM pago),
rp AS (
  SELECT r.id_alquiler, r.id_inventario, p.total
  FROM r LEFT JOIN p ON p.id_alquiler = r.id_alquiler
)
SELECT c.id_categoria, c.nombre, COUNT(*) AS total_alquileres,
       CAST(COALESCE(SUM(rp.total), 0) AS DECIMAL(18,2)) AS total_ingresos
FROM rp
JOIN inventario i ON rp.id_inventario = i.id_inventario
JOIN pelicula_categoria pc ON pc.id_pelicula = i.id_pelicula
JOIN categoria c ON c.id_categoria = pc.id_categoria
GROUP BY c.id_categoria, c.nombre
"""

CATEGORY_TOTALS_DISTINCT_SQL = """
WITH r AS (SELECT DISTINCT * FROM alquiler), p AS (SELECT DISTINCT * FROM pago),
paid AS (SELECT id_alquiler, SUM(total) AS pagado FROM p GROUP BY id_alquiler)
SELECT c.id_categoria, c.nombre, COUNT(*) AS total_alquileres,
       CAST(COALESCE(SUM(paid.pagado), 0) AS DECIMAL(18,2)) AS total_ingresos
FROM r
LEFT JOIN paid ON paid.id_alquiler = r.id_alquiler
JOIN inventario i ON r.id_inventario = i.id_inventario
JOIN pelicula_categoria pc ON pc.id_pelicula = i.id_pelicula
JOIN categoria c ON c.id_categoria = pc.id_categoria
GROUP BY c.id_categoria, c.nombre
"""


def customers_per_language(db: Tables, mes: int = 6, anio: int = 2025) -> DataFrame:
    """Distinct renters per film language in one calendar month (known copy, film and language)."""
    films = db.pelicula.select("id_pelicula", "id_idioma").filter(F.col("id_idioma").isNotNull())
    pairs = (
        db.alquiler.filter(in_month("fecha_alquiler", anio, mes))
        .select("id_inventario", "id_cliente")
        .join(copies(db).select("id_inventario", "id_pelicula"), "id_inventario")
        .join(films, "id_pelicula")
        .select("id_idioma", "id_cliente")
        .distinct()
    )
    counts = pairs.groupBy("id_idioma").agg(F.count(F.lit(1)).alias("total_clientes"))
    return counts.join(db.idioma.select("id_idioma", F.col("nombre").alias("idioma")), "id_idioma").select(
        "id_idioma", "idioma", "total_clientes"
    )


CUSTOMERS_PER_LANGUAGE_SQL = """
SELECT l.id_idioma, l.nombre AS idioma, COUNT(DISTINCT a.id_cliente) AS total_clientes
FROM alquiler a
JOIN inventario i ON a.id_inventario = i.id_inventario
JOIN pelicula p ON i.id_pelicula = p.id_pelicula
JOIN idioma l ON p.id_idioma = l.id_idioma
WHERE a.fecha_alquiler >= TIMESTAMP '2025-06-01 00:00:00' AND a.fecha_alquiler < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY l.id_idioma, l.nombre
"""


def category_completists(db: Tables) -> DataFrame:
    """Customers who rented every film listed for at least one category (all dates).

    Films of a category without any copy still count, so such a category cannot be covered.
    """
    rented = db.alquiler.select("id_inventario", "id_cliente").join(
        copies(db).select("id_inventario", "id_pelicula"), "id_inventario"
    )
    covered = covering_groups(rented, "id_cliente", "id_pelicula", film_categories(db), "id_categoria")
    return covered.select("id_cliente").distinct()


CATEGORY_COMPLETISTS_SQL = """
WITH rented AS (
  SELECT DISTINCT a.id_cliente, i.id_pelicula
  FROM alquiler a JOIN inventario i ON a.id_inventario = i.id_inventario
),
sizes AS (SELECT id_categoria, COUNT(DISTINCT id_pelicula) AS n FROM pelicula_categoria GROUP BY id_categoria),
held AS (
  SELECT r.id_cliente, pc.id_categoria, COUNT(DISTINCT r.id_pelicula) AS n
  FROM rented r JOIN pelicula_categoria pc ON pc.id_pelicula = r.id_pelicula
  GROUP BY r.id_cliente, pc.id_categoria
)
SELECT DISTINCT h.id_cliente
FROM held h JOIN sizes s ON s.id_categoria = h.id_categoria AND s.n = h.n
"""


def top_cities(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """The ``k`` cities (by city id) with most active customers created in the last three months."""
    recent = db.cliente.filter((F.col("activo") == 1) & since("fecha_creacion", as_of, 3)).select("id_direccion")
    per_address = recent.groupBy("id_direccion").agg(F.count(F.lit(1)).alias("_n"))
    per_city = (
        per_address.join(db.direccion.select("id_direccion", "id_ciudad", "ciudad"), "id_direccion")
        .groupBy("id_ciudad")
        .agg(F.min("ciudad").alias("ciudad"), F.sum("_n").alias("total_clientes"))
    )
    return top_k(per_city, _count_desc("total_clientes", "id_ciudad"), k).select(
        "id_ciudad", "ciudad", F.col("total_clientes").cast("bigint").alias("total_clientes")
    )


TOP_CITIES_SQL = """
SELECT d.id_ciudad, MIN(d.ciudad) AS ciudad, COUNT(*) AS total_clientes
FROM cliente c JOIN direccion d ON c.id_direccion = d.id_direccion
WHERE c.activo = 1 AND c.fecha_creacion >= TIMESTAMP '2025-04-01 00:00:00'
GROUP BY d.id_ciudad
ORDER BY total_clientes DESC, d.id_ciudad
LIMIT 3
"""


def least_rented_categories(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` categories with the fewest rentals in the last year; unrented ones are absent."""
    recent = rentals(db, "id_inventario", where=since("fecha_alquiler", as_of, 12))
    per_category = _category_rollup(db, recent, {"total_alquileres": F.count(F.lit(1))})
    named = per_category.join(db.categoria.select("id_categoria", "nombre"), "id_categoria")
    return top_k(named, [F.col("total_alquileres").asc(), F.col("id_categoria").asc()], k).select(
        "id_categoria", "nombre", F.col("total_alquileres").cast("bigint").alias("total_alquileres")
    )


LEAST_RENTED_CATEGORIES_SQL = """
SELECT c.id_categoria, c.nombre, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a
JOIN inventario i ON a.id_inventario = i.id_inventario
JOIN pelicula_categoria pc ON pc.id_pelicula = i.id_pelicula
JOIN categoria c ON c.id_categoria = pc.id_categoria
WHERE a.fecha_alquiler >= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY c.id_categoria, c.nombre
ORDER BY total_alquileres, c.id_categoria
LIMIT 5
"""


def avg_return_days(db: Tables) -> DataFrame:
    """Mean calendar days to return per customer, over returned rentals (negative days count)."""
    returned = rentals(
        db, "id_cliente", "fecha_alquiler", "fecha_devolucion", where=F.col("fecha_devolucion").isNotNull()
    )
    return returned.groupBy("id_cliente").agg(
        F.avg(calendar_days("fecha_alquiler", "fecha_devolucion")).cast("double").alias("promedio_dias")
    )


AVG_RETURN_DAYS_SQL = """
SELECT id_cliente,
       AVG(date_diff('day', CAST(fecha_alquiler AS DATE), CAST(fecha_devolucion AS DATE)))::DOUBLE AS promedio_dias
FROM (SELECT DISTINCT * FROM alquiler) a
WHERE fecha_devolucion IS NOT NULL
GROUP BY id_cliente
"""


def top_staff(db: Tables, categoria: str = "Acción", k: int = 5) -> DataFrame:
    """The ``k`` employees who handled most rentals of films in the named category."""
    category_copies = copies(db).join(films_in_category(db, categoria), "id_pelicula", "left_semi")
    counts = (
        rentals(db, "id_inventario", "id_empleado", where=F.col("id_empleado").isNotNull())
        .join(category_copies.select("id_inventario"), "id_inventario", "left_semi")
        .groupBy("id_empleado")
        .agg(F.count(F.lit(1)).alias("total_alquileres"))
    )
    named = counts.join(db.empleado.select("id_empleado", "nombre", "apellidos"), "id_empleado")
    return top_k(named, _count_desc("total_alquileres", "id_empleado"), k).select(
        "id_empleado", "nombre", "apellidos", "total_alquileres"
    )


TOP_STAFF_SQL = """
WITH films AS (
  SELECT DISTINCT pc.id_pelicula FROM pelicula_categoria pc
  JOIN categoria c ON c.id_categoria = pc.id_categoria WHERE c.nombre = 'Acción'
)
SELECT e.id_empleado, e.nombre, e.apellidos, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a
JOIN inventario i ON a.id_inventario = i.id_inventario
JOIN empleado e ON e.id_empleado = a.id_empleado
WHERE i.id_pelicula IN (SELECT id_pelicula FROM films)
GROUP BY e.id_empleado, e.nombre, e.apellidos
ORDER BY total_alquileres DESC, e.id_empleado
LIMIT 5
"""


def frequent_customers(db: Tables) -> DataFrame:
    """Every known customer who rented, with the rental count, busiest first."""
    counts = rentals(db, "id_cliente").groupBy("id_cliente").agg(F.count(F.lit(1)).alias("total_alquileres"))
    return (
        counts.join(db.cliente.select("id_cliente", "nombre", "apellidos"), "id_cliente")
        .select("id_cliente", "nombre", "apellidos", "total_alquileres")
        .orderBy(*_count_desc("total_alquileres", "id_cliente"))
    )


FREQUENT_CUSTOMERS_SQL = """
SELECT c.id_cliente, c.nombre, c.apellidos, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a JOIN cliente c ON c.id_cliente = a.id_cliente
GROUP BY c.id_cliente, c.nombre, c.apellidos
ORDER BY total_alquileres DESC, c.id_cliente
"""


def avg_rate_per_language(db: Tables) -> DataFrame:
    """Mean rental rate of each language's films (exact decimal mean, four decimals)."""
    total = F.sum("rental_rate").cast("decimal(28,2)")
    count = F.count("rental_rate").cast("decimal(20,0)")
    mean = F.round(F.try_divide(total, count), 4).cast("decimal(18,4)")
    per_language = (
        db.pelicula.filter(F.col("id_idioma").isNotNull())
        .groupBy("id_idioma")
        .agg(mean.alias("costo_promedio"))
    )
    return per_language.join(db.idioma.select("id_idioma", F.col("nombre").alias("idioma")), "id_idioma").select(
        "id_idioma", "idioma", "costo_promedio"
    )


AVG_RATE_PER_LANGUAGE_SQL = """
SELECT l.id_idioma, l.nombre AS idioma,
       CAST(CAST((CAST(SUM(p.rental_rate) * 100 AS HUGEINT) * 200 + COUNT(p.rental_rate))
                 // (2 * NULLIF(COUNT(p.rental_rate), 0)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS costo_promedio
FROM pelicula p JOIN idioma l ON l.id_idioma = p.id_idioma
GROUP BY l.id_idioma, l.nombre
"""


def longest_rented_films(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` longest films rented in the last year with their rental counts (null lengths last)."""
    per_film = (
        rentals(db, "id_inventario", where=since("fecha_alquiler", as_of, 12))
        .join(copies(db).select("id_inventario", "id_pelicula"), "id_inventario")
        .groupBy("id_pelicula")
        .agg(F.count(F.lit(1)).alias("total_alquileres"))
    )
    films = per_film.join(db.pelicula.select("id_pelicula", "titulo", "duracion"), "id_pelicula")
    return top_k(films, [F.col("duracion").desc_nulls_last(), F.col("id_pelicula").asc()], k).select(
        "id_pelicula", "titulo", "duracion", "total_alquileres"
    )


LONGEST_RENTED_FILMS_SQL = """
SELECT p.id_pelicula, p.titulo, p.duracion, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a
JOIN inventario i ON a.id_inventario = i.id_inventario
JOIN pelicula p ON p.id_pelicula = i.id_pelicula
WHERE a.fecha_alquiler >= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY p.id_pelicula, p.titulo, p.duracion
ORDER BY p.duracion DESC NULLS LAST, p.id_pelicula
LIMIT 5
"""


def category_fans(db: Tables, categoria: str = "Comedia") -> DataFrame:
    """Known customers ranked by their rentals of films in the named category (no limit)."""
    category_copies = copies(db).join(films_in_category(db, categoria), "id_pelicula", "left_semi")
    counts = (
        rentals(db, "id_inventario", "id_cliente")
        .join(category_copies.select("id_inventario"), "id_inventario", "left_semi")
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("total_alquileres"))
    )
    return (
        counts.join(db.cliente.select("id_cliente", "nombre", "apellidos"), "id_cliente")
        .select("id_cliente", "nombre", "apellidos", "total_alquileres")
        .orderBy(*_count_desc("total_alquileres", "id_cliente"))
    )


CATEGORY_FANS_SQL = """
WITH films AS (
  SELECT DISTINCT pc.id_pelicula FROM pelicula_categoria pc
  JOIN categoria c ON c.id_categoria = pc.id_categoria WHERE c.nombre = 'Comedia'
)
SELECT cl.id_cliente, cl.nombre, cl.apellidos, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a
JOIN inventario i ON a.id_inventario = i.id_inventario
JOIN cliente cl ON cl.id_cliente = a.id_cliente
WHERE i.id_pelicula IN (SELECT id_pelicula FROM films)
GROUP BY cl.id_cliente, cl.nombre, cl.apellidos
ORDER BY total_alquileres DESC, cl.id_cliente
"""


def days_rented(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Total calendar days per customer over returned rentals started in the last month."""
    recent = rentals(
        db,
        "id_cliente",
        "fecha_alquiler",
        "fecha_devolucion",
        where=F.col("fecha_devolucion").isNotNull() & since("fecha_alquiler", as_of, 1),
    )
    return recent.groupBy("id_cliente").agg(
        F.sum(calendar_days("fecha_alquiler", "fecha_devolucion")).cast("bigint").alias("total_dias_alquilados")
    )


DAYS_RENTED_SQL = """
SELECT id_cliente,
       CAST(SUM(date_diff('day', CAST(fecha_alquiler AS DATE), CAST(fecha_devolucion AS DATE))) AS BIGINT)
         AS total_dias_alquilados
FROM (SELECT DISTINCT * FROM alquiler) a
WHERE fecha_devolucion IS NOT NULL AND fecha_alquiler >= TIMESTAMP '2025-06-01 00:00:00'
GROUP BY id_cliente
"""


def daily_store_rentals(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Rentals per store and calendar day over the last three months, by store then day."""
    # Copies are a fixed catalogue and join by broadcast, map-side, so rentals go straight to the
    # per-store, per-day aggregate.
    return (
        rentals(db, "id_inventario", "fecha_alquiler", where=since("fecha_alquiler", as_of, 3))
        .join(copies(db).select("id_inventario", "id_almacen"), "id_inventario")
        .groupBy("id_almacen", F.to_date("fecha_alquiler").alias("fecha"))
        .agg(F.count(F.lit(1)).alias("total_alquileres"))
        .orderBy("id_almacen", "fecha")
    )


DAILY_STORE_RENTALS_SQL = """
SELECT i.id_almacen, CAST(a.fecha_alquiler AS DATE) AS fecha, COUNT(*) AS total_alquileres
FROM (SELECT DISTINCT * FROM alquiler) a JOIN inventario i ON a.id_inventario = i.id_inventario
WHERE a.fecha_alquiler >= TIMESTAMP '2025-04-01 00:00:00'
GROUP BY i.id_almacen, CAST(a.fecha_alquiler AS DATE)
ORDER BY i.id_almacen, fecha
"""


def store_revenue(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Payment revenue per store (the rental's copy's store) over the last six months."""
    paid = payments_per_rental(db, where=since("fecha_pago", as_of, 6))
    return (
        paid.join(rentals(db, "id_inventario"), "id_alquiler")
        .join(copies(db).select("id_inventario", "id_almacen"), "id_inventario")
        .groupBy("id_almacen")
        .agg(money_sum("pagado").alias("ingresos_totales"))
    )


STORE_REVENUE_SQL = """
SELECT i.id_almacen, CAST(SUM(p.total) AS DECIMAL(18,2)) AS ingresos_totales
FROM (SELECT DISTINCT * FROM pago) p
JOIN (SELECT DISTINCT id_alquiler, id_inventario FROM alquiler) a ON a.id_alquiler = p.id_alquiler
JOIN inventario i ON i.id_inventario = a.id_inventario
WHERE p.fecha_pago >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY i.id_almacen
"""


def largest_payment(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The customer (of the payment's rental) behind the largest payment of the last year."""
    recent = payments(
        db, "id_alquiler", "total", where=F.col("total").isNotNull() & since("fecha_pago", as_of, 12)
    )
    # Each customer's best payment (largest total, then lowest id) is an aggregate, so the join with
    # the customers sees one row per customer instead of every payment of a very busy customer.
    best = (
        recent.join(rentals(db, "id_cliente"), "id_alquiler")
        .groupBy("id_cliente")
        .agg(F.max(F.struct(F.col("total"), (-F.col("id_pago")).alias("neg_id"))).alias("_best"))
    )
    known = best.join(db.cliente.select("id_cliente", "nombre", "apellidos"), "id_cliente")
    return top_k(known, [F.col("_best.total").desc(), F.col("_best.neg_id").desc()], 1).select(
        "id_cliente", "nombre", "apellidos", money("_best.total").alias("total")
    )


LARGEST_PAYMENT_SQL = """
SELECT c.id_cliente, c.nombre, c.apellidos, p.total
FROM (SELECT DISTINCT * FROM pago) p
JOIN (SELECT DISTINCT id_alquiler, id_cliente FROM alquiler) a ON a.id_alquiler = p.id_alquiler
JOIN cliente c ON c.id_cliente = a.id_cliente
WHERE p.total IS NOT NULL AND p.fecha_pago >= TIMESTAMP '2024-07-01 00:00:00'
ORDER BY p.total DESC, p.id_pago
LIMIT 1
"""


def top_revenue_categories(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` categories with most payment revenue in the last three months (null revenue last)."""
    paid = payments_per_rental(db, where=since("fecha_pago", as_of, 3))
    per_rental = paid.join(rentals(db, "id_inventario"), "id_alquiler")
    per_category = _category_rollup(db, per_rental, {"ingresos_totales": F.sum("pagado")})
    named = per_category.join(db.categoria.select("id_categoria", "nombre"), "id_categoria")
    return top_k(
        named, [F.col("ingresos_totales").desc_nulls_last(), F.col("id_categoria").asc()], k
    ).select("id_categoria", "nombre", money("ingresos_totales").alias("ingresos_totales"))


TOP_REVENUE_CATEGORIES_SQL = """
SELECT c.id_categoria, c.nombre, CAST(SUM(p.total) AS DECIMAL(18,2)) AS ingresos_totales
FROM (SELECT DISTINCT * FROM pago) p
JOIN (SELECT DISTINCT id_alquiler, id_inventario FROM alquiler) a ON a.id_alquiler = p.id_alquiler
JOIN inventario i ON i.id_inventario = a.id_inventario
JOIN pelicula_categoria pc ON pc.id_pelicula = i.id_pelicula
JOIN categoria c ON c.id_categoria = pc.id_categoria
WHERE p.fecha_pago >= TIMESTAMP '2025-04-01 00:00:00'
GROUP BY c.id_categoria, c.nombre
ORDER BY ingresos_totales DESC NULLS LAST, c.id_categoria
LIMIT 5
"""


def rentals_per_language(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct rentals per film language in the last month (known copy, film and language)."""
    films = db.pelicula.select("id_pelicula", "id_idioma").filter(F.col("id_idioma").isNotNull())
    per_language = (
        rentals(db, "id_inventario", where=since("fecha_alquiler", as_of, 1))
        .join(copies(db).select("id_inventario", "id_pelicula"), "id_inventario")
        .join(films, "id_pelicula")
        .groupBy("id_idioma")
        .agg(F.count(F.lit(1)).alias("total_alquileres"))
    )
    return per_language.join(db.idioma.select("id_idioma", F.col("nombre").alias("idioma")), "id_idioma").select(
        "id_idioma", "idioma", "total_alquileres"
    )


RENTALS_PER_LANGUAGE_SQL = """
SELECT l.id_idioma, l.nombre AS idioma, COUNT(DISTINCT a.id_alquiler) AS total_alquileres
FROM alquiler a
JOIN inventario i ON a.id_inventario = i.id_inventario
JOIN pelicula p ON p.id_pelicula = i.id_pelicula
JOIN idioma l ON l.id_idioma = p.id_idioma
WHERE a.fecha_alquiler >= TIMESTAMP '2025-06-01 00:00:00'
GROUP BY l.id_idioma, l.nombre
"""


def lapsed_customers(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers not among the renters of the last year (a NOT IN test, with its null rules)."""
    recent = db.alquiler.filter(since("fecha_alquiler", as_of, 12)).select("id_cliente")
    return not_in(db.cliente, "id_cliente", recent, "id_cliente").select(*db.cliente.columns)


LAPSED_CUSTOMERS_SQL = """
SELECT * FROM cliente
WHERE id_cliente NOT IN (
  SELECT id_cliente FROM alquiler WHERE fecha_alquiler >= TIMESTAMP '2024-07-01 00:00:00'
)
"""


def customer_year_revenue(db: Tables, anios: Sequence[int] = (2023, 2024, 2025)) -> DataFrame:
    """Payments per customer and calendar year of payment, 0.00 for years without payments."""
    years = sorted(set(int(y) for y in anios))
    window = (F.col("fecha_pago") >= F.lit(f"{years[0]}-01-01 00:00:00").cast("timestamp_ntz")) & (
        F.col("fecha_pago") < F.lit(f"{years[-1] + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )
    sums = (
        payments(db, "id_cliente", "total", "fecha_pago", where=window & F.col("id_cliente").isNotNull())
        .withColumn("anio", F.year("fecha_pago"))
        .filter(F.col("anio").isin(years))
        .groupBy("id_cliente", "anio")
        .agg(F.sum("total").alias("_s"))
    )
    grid = db.cliente.select("id_cliente", F.explode(F.array(*[F.lit(y) for y in years])).alias("anio"))
    return grid.join(sums, ["id_cliente", "anio"], "left").select(
        "id_cliente", F.col("anio").cast("int").alias("anio"), zero_if_null("_s").alias("total")
    )


CUSTOMER_YEAR_REVENUE_SQL = """
WITH s AS (
  SELECT id_cliente, year(fecha_pago) AS anio, SUM(total) AS t
  FROM (SELECT DISTINCT * FROM pago) p WHERE id_cliente IS NOT NULL
  GROUP BY id_cliente, year(fecha_pago)
)
SELECT c.id_cliente, CAST(y.anio AS INTEGER) AS anio, CAST(COALESCE(s.t, 0) AS DECIMAL(18,2)) AS total
FROM cliente c CROSS JOIN (VALUES (2023), (2024), (2025)) y(anio)
LEFT JOIN s ON s.id_cliente = c.id_cliente AND s.anio = y.anio
"""


def category_revenue(db: Tables) -> DataFrame:
    """Payment revenue per category through the film-category bridge; 0.00 without revenue."""
    per_rental = payments_per_rental(db).join(rentals(db, "id_inventario"), "id_alquiler")
    per_category = _category_rollup(db, per_rental, {"_s": F.sum("pagado")})
    return db.categoria.select("id_categoria", "nombre").join(per_category, "id_categoria", "left").select(
        "id_categoria", "nombre", zero_if_null("_s").alias("total_ingresos")
    )


CATEGORY_REVENUE_SQL = """
WITH rev AS (
  SELECT pc.id_categoria, SUM(p.total) AS t
  FROM (SELECT DISTINCT * FROM pago) p
  JOIN (SELECT DISTINCT id_alquiler, id_inventario FROM alquiler) a ON a.id_alquiler = p.id_alquiler
  JOIN inventario i ON i.id_inventario = a.id_inventario
  JOIN pelicula_categoria pc ON pc.id_pelicula = i.id_pelicula
  GROUP BY pc.id_categoria
)
SELECT c.id_categoria, c.nombre, CAST(COALESCE(rev.t, 0) AS DECIMAL(18,2)) AS total_ingresos
FROM categoria c LEFT JOIN rev ON rev.id_categoria = c.id_categoria
"""


def vip_flag(db: Tables, min_pagos: int = 40, min_total: str = "500.00") -> DataFrame:
    """Per customer: payment rows, their total, and es_vip = 1 when both thresholds are met."""
    sums = (
        payments(db, "id_cliente", "total", where=F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_s"))
    )
    joined = db.cliente.select("id_cliente").join(sums, "id_cliente", "left")
    num = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    total = zero_if_null("_s")
    vip = (num >= F.lit(min_pagos)) & (total >= F.lit(min_total).cast("decimal(18,2)"))
    return joined.select(
        "id_cliente",
        num.alias("num_pagos"),
        total.alias("total"),
        F.when(vip, 1).otherwise(0).cast("int").alias("es_vip"),
    )


VIP_FLAG_SQL = """
WITH s AS (
  SELECT id_cliente, COUNT(*) AS n, SUM(total) AS t
  FROM (SELECT DISTINCT * FROM pago) p WHERE id_cliente IS NOT NULL GROUP BY id_cliente
)
SELECT c.id_cliente, COALESCE(s.n, 0) AS num_pagos, CAST(COALESCE(s.t, 0) AS DECIMAL(18,2)) AS total,
       CAST(CASE WHEN COALESCE(s.n, 0) >= 40 AND COALESCE(s.t, 0) >= 500 THEN 1 ELSE 0 END AS INTEGER) AS es_vip
FROM cliente c LEFT JOIN s ON s.id_cliente = c.id_cliente
"""


def rental_late_arrivals(db: Tables, days: int = 2) -> DataFrame:
    """Per rental month: distinct rentals, those loaded more than ``days`` days after the rental,
    and their share, to watch how late deliveries reach the warehouse."""
    late = F.col("fecha_carga") > F.col("fecha_alquiler") + F.make_interval(days=F.lit(days))
    per_month = (
        rentals(db, "fecha_alquiler", "fecha_carga")
        .withColumn("mes", F.trunc(F.to_date("fecha_alquiler"), "month"))
        .groupBy("mes")
        .agg(F.count(F.lit(1)).alias("total_alquileres"), F.count_if(late).alias("tardios"))
    )
    return per_month.select(
        "mes",
        "total_alquileres",
        "tardios",
        F.round(F.col("tardios") / F.col("total_alquileres"), 4).alias("proporcion_tardios"),
    ).orderBy("mes")


RENTAL_LATE_ARRIVALS_SQL = """
SELECT CAST(date_trunc('month', fecha_alquiler) AS DATE) AS mes, COUNT(*) AS total_alquileres,
       COUNT(*) FILTER (WHERE fecha_carga > fecha_alquiler + INTERVAL 2 DAY) AS tardios,
       ROUND(COUNT(*) FILTER (WHERE fecha_carga > fecha_alquiler + INTERVAL 2 DAY) / COUNT(*), 4) AS proporcion_tardios
FROM (SELECT DISTINCT * FROM alquiler) a
GROUP BY 1
ORDER BY 1
"""


def store_monthly_revenue(db: Tables) -> DataFrame:
    """Payment revenue per store and calendar month of payment, all dates, by store then month.

    Payments are summed per rental and month first, so the join with rentals and copies sees one
    row per rental and month.
    """
    per_rental = (
        payments(db, "id_alquiler", "total", "fecha_pago")
        .groupBy("id_alquiler", F.trunc(F.to_date("fecha_pago"), "month").alias("mes"))
        .agg(F.sum("total").alias("_s"))
    )
    return (
        per_rental.join(rentals(db, "id_inventario"), "id_alquiler")
        .join(copies(db).select("id_inventario", "id_almacen"), "id_inventario")
        .groupBy("id_almacen", "mes")
        .agg(money_sum("_s").alias("ingresos"))
        .orderBy("id_almacen", "mes")
    )


STORE_MONTHLY_REVENUE_SQL = """
SELECT i.id_almacen, CAST(date_trunc('month', p.fecha_pago) AS DATE) AS mes, CAST(SUM(p.total) AS DECIMAL(18,2)) AS ingresos
FROM (SELECT DISTINCT * FROM pago) p
JOIN (SELECT DISTINCT id_alquiler, id_inventario FROM alquiler) a ON a.id_alquiler = p.id_alquiler
JOIN inventario i ON i.id_inventario = a.id_inventario
GROUP BY 1, 2
ORDER BY 1, 2
"""


def film_utilization(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per film: its copies, its distinct rentals in the last year and rentals per copy.

    Films without copies show 0 copies and a null ratio; films without recent rentals show 0.
    """
    per_film_copies = copies(db).groupBy("id_pelicula").agg(F.count(F.lit(1)).alias("n_copias"))
    per_film_rentals = (
        rentals(db, "id_inventario", where=since("fecha_alquiler", as_of, 12))
        .join(copies(db).select("id_inventario", "id_pelicula"), "id_inventario")
        .groupBy("id_pelicula")
        .agg(F.count(F.lit(1)).alias("alquileres"))
    )
    films = db.pelicula.select("id_pelicula", "titulo")
    joined = films.join(per_film_copies, "id_pelicula", "left").join(per_film_rentals, "id_pelicula", "left")
    n_copies = F.coalesce(F.col("n_copias"), F.lit(0)).cast("bigint")
    n_rentals = F.coalesce(F.col("alquileres"), F.lit(0)).cast("bigint")
    return joined.select(
        "id_pelicula",
        "titulo",
        n_copies.alias("n_copias"),
        n_rentals.alias("alquileres_ultimo_anio"),
        F.when(n_copies > 0, F.round(n_rentals / n_copies, 4)).alias("alquileres_por_copia"),
    )


FILM_UTILIZATION_SQL = """
WITH c AS (SELECT id_pelicula, COUNT(*) AS n FROM inventario GROUP BY id_pelicula),
r AS (
  SELECT i.id_pelicula, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM alquiler) a JOIN inventario i ON i.id_inventario = a.id_inventario
  WHERE a.fecha_alquiler >= TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY i.id_pelicula
)
SELECT p.id_pelicula, p.titulo, COALESCE(c.n, 0) AS n_copias, COALESCE(r.n, 0) AS alquileres_ultimo_anio,
       CASE WHEN COALESCE(c.n, 0) > 0 THEN ROUND(COALESCE(r.n, 0) / c.n, 4) END AS alquileres_por_copia
FROM pelicula p LEFT JOIN c ON c.id_pelicula = p.id_pelicula LEFT JOIN r ON r.id_pelicula = p.id_pelicula
"""


def payment_gaps(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Collection list: per customer, the rentals returned before ``as_of`` that have no payment.

    Columns: the customer's id, name, surnames and email (null for a customer missing from the
    customer table, who is still listed), the number of unpaid returned rentals, the amount owed
    (the summed rental rate of their films; a copy or film without a rate adds nothing) and the
    earliest such return. Largest debt first, then by customer id.

    Unpaid rentals are counted per (customer, copy) before the rates are looked up, so the join
    with the catalogue sees one row per pair, and a customer holding many rentals is combined
    map-side.
    """
    returned = F.col("fecha_devolucion").isNotNull() & (F.col("fecha_devolucion") < ts_lit(as_of))
    unpaid = rentals(db, "id_cliente", "id_inventario", "fecha_devolucion", where=returned).join(
        paid_rental_ids(db), "id_alquiler", "left_anti"
    )
    per_copy = unpaid.groupBy("id_cliente", "id_inventario").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fecha_devolucion").alias("_first")
    )
    rates = copies(db).join(db.pelicula.select("id_pelicula", "rental_rate"), "id_pelicula").select(
        "id_inventario", "rental_rate"
    )
    per_customer = (
        per_copy.join(rates, "id_inventario", "left")
        .groupBy("id_cliente")
        .agg(
            F.sum("_n").cast("bigint").alias("alquileres_impagados"),
            F.sum(F.col("rental_rate") * F.col("_n")).alias("_owed"),
            F.min("_first").alias("primera_devolucion"),
        )
    )
    customers = db.cliente.select("id_cliente", "nombre", "apellidos", "email")
    return (
        per_customer.join(customers, "id_cliente", "left")
        .select(
            "id_cliente",
            "nombre",
            "apellidos",
            "email",
            "alquileres_impagados",
            zero_if_null("_owed").alias("importe_adeudado"),
            "primera_devolucion",
        )
        .orderBy(F.col("importe_adeudado").desc(), F.col("id_cliente"))
    )


PAYMENT_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM alquiler),
unpaid AS (
  SELECT * FROM r
  WHERE fecha_devolucion < TIMESTAMP '2025-07-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM pago p WHERE p.id_alquiler = r.id_alquiler)
),
g AS (
  SELECT u.id_cliente, COUNT(*) AS n, SUM(f.rental_rate) AS owed, MIN(u.fecha_devolucion) AS first_return
  FROM unpaid u LEFT JOIN inventario i ON i.id_inventario = u.id_inventario
  LEFT JOIN pelicula f ON f.id_pelicula = i.id_pelicula
  GROUP BY u.id_cliente
)
SELECT g.id_cliente, c.nombre, c.apellidos, c.email, g.n AS alquileres_impagados,
       CAST(COALESCE(g.owed, 0) AS DECIMAL(18,2)) AS importe_adeudado, g.first_return AS primera_devolucion
FROM g LEFT JOIN cliente c ON c.id_cliente = g.id_cliente
ORDER BY importe_adeudado DESC, g.id_cliente
"""


def overdue_rentals(db: Tables, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Reminder list: rentals not yet returned that started more than ``days`` days before ``as_of``.

    One row per distinct rental with the customer's contact (null for a customer missing from the
    customer table), the film title (null for an unknown copy or film) and the whole days it has
    been out at midnight of ``as_of``. Longest out first, then by rental id. The open-rental filter
    and the start cut-off reach the scan; customers and films are looked up per rental, so no
    customer's rentals are gathered in one task.
    """
    cutoff = ts_lit(as_of) - F.make_interval(days=F.lit(days))
    out = rentals(
        db,
        "id_cliente",
        "id_inventario",
        "fecha_alquiler",
        where=F.col("fecha_devolucion").isNull() & (F.col("fecha_alquiler") < cutoff),
    )
    titles = copies(db).join(db.pelicula.select("id_pelicula", "titulo"), "id_pelicula").select("id_inventario", "titulo")
    customers = db.cliente.select("id_cliente", "nombre", "apellidos", "email")
    return (
        out.join(customers, "id_cliente", "left")
        .join(titles, "id_inventario", "left")
        .select(
            "id_alquiler",
            "id_cliente",
            "nombre",
            "apellidos",
            "email",
            "titulo",
            "fecha_alquiler",
            calendar_days("fecha_alquiler", ts_lit(as_of)).cast("int").alias("dias_fuera"),
        )
        .orderBy(F.col("dias_fuera").desc(), F.col("id_alquiler"))
    )


OVERDUE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM alquiler)
SELECT r.id_alquiler, r.id_cliente, c.nombre, c.apellidos, c.email, f.titulo, r.fecha_alquiler,
       CAST(date_diff('day', CAST(r.fecha_alquiler AS DATE), DATE '2025-07-01') AS INTEGER) AS dias_fuera
FROM r
LEFT JOIN cliente c ON c.id_cliente = r.id_cliente
LEFT JOIN (
  SELECT i.id_inventario, p.titulo FROM inventario i JOIN pelicula p ON p.id_pelicula = i.id_pelicula
) f ON f.id_inventario = r.id_inventario
WHERE r.fecha_devolucion IS NULL AND r.fecha_alquiler < TIMESTAMP '2025-06-24 00:00:00'
ORDER BY dias_fuera DESC, r.id_alquiler
"""


# ---------------------------------------------------------------------------------------------
# Entries over a data set folder, with default parameters


def run_top_customer(spark: SparkSession, path: str) -> DataFrame:
    return top_customer(Tables.at(spark, path))


def run_top_films(spark: SparkSession, path: str) -> DataFrame:
    return top_films(Tables.at(spark, path))


def run_category_totals(spark: SparkSession, path: str) -> DataFrame:
    return category_totals(Tables.at(spark, path))


def run_category_totals_distinct(spark: SparkSession, path: str) -> DataFrame:
    return category_totals_distinct(Tables.at(spark, path))


def run_customers_per_language(spark: SparkSession, path: str) -> DataFrame:
    return customers_per_language(Tables.at(spark, path))


def run_category_completists(spark: SparkSession, path: str) -> DataFrame:
    return category_completists(Tables.at(spark, path))


def run_top_cities(spark: SparkSession, path: str) -> DataFrame:
    return top_cities(Tables.at(spark, path))


def run_least_rented_categories(spark: SparkSession, path: str) -> DataFrame:
    return least_rented_categories(Tables.at(spark, path))


def run_avg_return_days(spark: SparkSession, path: str) -> DataFrame:
    return avg_return_days(Tables.at(spark, path))


def run_top_staff(spark: SparkSession, path: str) -> DataFrame:
    return top_staff(Tables.at(spark, path))


def run_frequent_customers(spark: SparkSession, path: str) -> DataFrame:
    return frequent_customers(Tables.at(spark, path))


def run_avg_rate_per_language(spark: SparkSession, path: str) -> DataFrame:
    return avg_rate_per_language(Tables.at(spark, path))


def run_longest_rented_films(spark: SparkSession, path: str) -> DataFrame:
    return longest_rented_films(Tables.at(spark, path))


def run_category_fans(spark: SparkSession, path: str) -> DataFrame:
    return category_fans(Tables.at(spark, path))


def run_days_rented(spark: SparkSession, path: str) -> DataFrame:
    return days_rented(Tables.at(spark, path))


def run_daily_store_rentals(spark: SparkSession, path: str) -> DataFrame:
    return daily_store_rentals(Tables.at(spark, path))


def run_store_revenue(spark: SparkSession, path: str) -> DataFrame:
    return store_revenue(Tables.at(spark, path))


def run_largest_payment(spark: SparkSession, path: str) -> DataFrame:
    return largest_payment(Tables.at(spark, path))


def run_top_revenue_categories(spark: SparkSession, path: str) -> DataFrame:
    return top_revenue_categories(Tables.at(spark, path))


def run_rentals_per_language(spark: SparkSession, path: str) -> DataFrame:
    return rentals_per_language(Tables.at(spark, path))


def run_lapsed_customers(spark: SparkSession, path: str) -> DataFrame:
    return lapsed_customers(Tables.at(spark, path))


def run_customer_year_revenue(spark: SparkSession, path: str) -> DataFrame:
    return customer_year_revenue(Tables.at(spark, path))


def run_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    return category_revenue(Tables.at(spark, path))


def run_vip_flag(spark: SparkSession, path: str) -> DataFrame:
    return vip_flag(Tables.at(spark, path))


def run_rental_late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    return rental_late_arrivals(Tables.at(spark, path))


def run_store_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return store_monthly_revenue(Tables.at(spark, path))


def run_film_utilization(spark: SparkSession, path: str) -> DataFrame:
    return film_utilization(Tables.at(spark, path))


def run_payment_gaps(spark: SparkSession, path: str) -> DataFrame:
    return payment_gaps(Tables.at(spark, path))


def run_overdue_rentals(spark: SparkSession, path: str) -> DataFrame:
    return overdue_rentals(Tables.at(spark, path))
