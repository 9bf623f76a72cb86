"""Reports on how customers, films and copies behave: recommendations, retention, missing returns, stock, title search."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions.dates import first_of_month, ts_lit
from tablero.operators.related import related_items
from tablero.operators.relational import distinct_by_key, running_totals, with_neighbour
from tablero.plans.rentals import copies
from tablero.sources.tables import Tables


def related_films(db: Tables, k: int = 10) -> DataFrame:
    """For each film the ``k`` others that most of its customers also rented (ties: lower id).

    How often a customer rented a film does not matter. Films that share no customer are never listed.
    """
    held = db.alquiler.select("id_inventario", "id_cliente").join(copies(db), "id_inventario").select("id_cliente", "id_pelicula")
    found = related_items(held, "id_cliente", "id_pelicula", k)
    return found.select(
        F.col("item").alias("id_pelicula"), F.col("place").alias("puesto"), F.col("related").alias("id_relacionada"),
        F.col("owners").alias("clientes"),
    )


RELATED_FILMS_SQL = """
WITH h AS (SELECT DISTINCT a.id_cliente, i.id_pelicula FROM alquiler a JOIN inventario i USING (id_inventario)),
n AS (
  SELECT x.id_pelicula, y.id_pelicula AS id_relacionada, COUNT(*) AS clientes
  FROM h x JOIN h y ON x.id_cliente = y.id_cliente AND x.id_pelicula <> y.id_pelicula GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id_pelicula ORDER BY clientes DESC, id_relacionada) AS puesto FROM n
)
SELECT id_pelicula, CAST(puesto AS INTEGER) AS puesto, id_relacionada, clientes FROM r WHERE puesto <= 10
"""


def customer_cohorts(db: Tables) -> DataFrame:
    """Known customers by month of first rental, and how many of them rent in each month from then on.

    Each customer's rentals shrink to the months they fall in before anything is shuffled, so a customer
    with very many rentals counts like any other.
    """
    months = db.alquiler.select("id_cliente", first_of_month("fecha_alquiler").alias("_month"))
    active = months.groupBy("id_cliente").agg(F.min("_month").alias("cohorte"), F.collect_set("_month").alias("_months"))
    known = active.join(db.cliente.select("id_cliente").distinct(), "id_cliente", "left_semi")
    since = F.months_between("_month", "cohorte").cast("int").alias("meses")
    counts = known.select("cohorte", F.explode("_months").alias("_month")).groupBy("cohorte", since).agg(F.count(F.lit(1)).alias("clientes"))
    # Every customer of a cohort rents in its first month.
    whole = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("cohorte"))
    return counts.select("cohorte", "meses", "clientes", whole.alias("total_cohorte"))


CUSTOMER_COHORTS_SQL = """
WITH m AS (
  SELECT DISTINCT id_cliente, CAST(date_trunc('month', fecha_alquiler) AS DATE) AS mes
  FROM alquiler WHERE id_cliente IN (SELECT id_cliente FROM cliente)
), f AS (SELECT id_cliente, MIN(mes) AS cohorte FROM m GROUP BY id_cliente),
t AS (SELECT cohorte, COUNT(*) AS total_cohorte FROM f GROUP BY cohorte)
SELECT cohorte, CAST(date_diff('month', cohorte, mes) AS INTEGER) AS meses, COUNT(*) AS clientes, ANY_VALUE(total_cohorte) AS total_cohorte
FROM m JOIN f USING (id_cliente) JOIN t USING (cohorte) GROUP BY cohorte, mes
"""


def missing_returns(db: Tables) -> DataFrame:
    """Open rentals whose copy was rented again later, with the moment by which it must have been back.

    Each copy's rentals are ordered month by month; only the first rental of a month is looked up across months.
    """
    starts = db.alquiler.select("id_inventario", "fecha_alquiler", first_of_month("fecha_alquiler").alias("_month")).distinct()
    months = starts.groupBy("id_inventario", "_month").agg(F.min("fecha_alquiler").alias("_first"))
    later = months.select(
        "id_inventario", "_month", F.lead("_first").over(Window.partitionBy("id_inventario").orderBy("_month")).alias("_later")
    )
    following = F.lead("fecha_alquiler").over(Window.partitionBy("id_inventario", "_month").orderBy("fecha_alquiler"))
    again = starts.withColumn("_next", following).join(later, ["id_inventario", "_month"])
    again = again.select("id_inventario", "fecha_alquiler", F.coalesce("_next", "_later").alias("devuelta_antes_de"))
    still_out = distinct_by_key(db.alquiler.filter(F.col("fecha_devolucion").isNull()), "id_alquiler", "id_cliente", "id_inventario", "fecha_alquiler")
    return still_out.join(again.filter(F.col("devuelta_antes_de").isNotNull()), ["id_inventario", "fecha_alquiler"]).select(
        "id_alquiler", "id_cliente", "id_inventario", "fecha_alquiler", "devuelta_antes_de"
    )


MISSING_RETURNS_SQL = """
SELECT r.id_alquiler, r.id_cliente, r.id_inventario, r.fecha_alquiler, MIN(l.fecha_alquiler) AS devuelta_antes_de
FROM (SELECT DISTINCT * FROM alquiler WHERE fecha_devolucion IS NULL) r
JOIN alquiler l ON l.id_inventario = r.id_inventario AND l.fecha_alquiler > r.fecha_alquiler
GROUP BY ALL
"""


def copies_out(db: Tables, fin: dt.datetime | str) -> DataFrame:
    """When each copy was out before ``fin``: (id_inventario, desde, hasta), never overlapping.

    A rental keeps its copy until it is returned, or rented again where the return was never recorded. Rentals
    returned at or before their start are left out.
    """
    made = distinct_by_key(db.alquiler, "id_alquiler", "id_inventario", "fecha_alquiler", "fecha_devolucion")
    made = made.filter((F.col("fecha_alquiler") < ts_lit(fin)) & ~F.coalesce(F.col("fecha_devolucion") <= F.col("fecha_alquiler"), F.lit(False)))
    # Of rentals at one moment the one that lasts longest counts.
    starts = made.groupBy("id_inventario", F.col("fecha_alquiler").alias("desde")).agg(
        F.when(F.count("fecha_devolucion") == F.count(F.lit(1)), F.max("fecha_devolucion")).alias("_back")
    )
    following = with_neighbour(starts, "id_inventario", first_of_month("desde"), ["desde"], ["desde"], "_next", ahead=True)
    return following.select("id_inventario", "desde", F.least("_back", "_next.desde", ts_lit(fin)).alias("hasta"))


def stock_outs(db: Tables, fin: dt.datetime | str = "2025-07-01 00:00:00") -> DataFrame:
    """For each film in stock its copies, the most of them out at once and the seconds for which all were.

    Copies going out and coming back are summed per film and moment, and then along time, month by month, so the
    hit film is worked through in many tasks.
    """
    out = copies_out(db, fin).join(copies(db), "id_inventario")
    moves = out.select("id_pelicula", F.inline(F.array(
        F.struct(F.col("desde").alias("_at"), F.lit(1).alias("_copies")), F.struct(F.col("hasta").alias("_at"), F.lit(-1).alias("_copies"))
    )))
    moments = moves.groupBy("id_pelicula", "_at").agg(F.sum("_copies").alias("_change"))
    month = first_of_month("_at")
    level = running_totals(moments, "id_pelicula", month, ["_at"], "_change", "_out")
    level = with_neighbour(level, "id_pelicula", month, ["_at"], ["_at"], "_until", ahead=True)
    stock = copies(db).groupBy("id_pelicula").agg(F.count(F.lit(1)).alias("copias"))
    micros = lambda column: F.unix_micros(F.col(column).cast("timestamp"))
    spans = level.join(stock, "id_pelicula").groupBy("id_pelicula").agg(
        F.max("_out").alias("_most"), F.sum(F.when(F.col("_out") == F.col("copias"), micros("_until._at") - micros("_at"))).alias("_micros")
    )
    return stock.join(spans, "id_pelicula", "left").select(
        "id_pelicula", "copias", F.coalesce("_most", F.lit(0)).cast("bigint").alias("max_fuera"),
        (F.coalesce("_micros", F.lit(0)) / 1_000_000).alias("agotada"),
    )


STOCK_OUTS_SQL = """
WITH r AS (
  SELECT DISTINCT id_alquiler, id_inventario, fecha_alquiler AS desde, COALESCE(fecha_devolucion, TIMESTAMP '9999-01-01') AS vuelta FROM alquiler
  WHERE fecha_alquiler < TIMESTAMP '2025-07-01' AND NOT COALESCE(fecha_devolucion <= fecha_alquiler, FALSE)
), s AS (SELECT id_inventario, desde, MAX(vuelta) AS vuelta FROM r GROUP BY ALL),
o AS (
  SELECT id_inventario, desde,
         LEAST(vuelta, COALESCE(lead(desde) OVER (PARTITION BY id_inventario ORDER BY desde), vuelta), TIMESTAMP '2025-07-01') AS hasta FROM s
), m AS (
  SELECT id_pelicula, t, SUM(n) AS n FROM (
    SELECT id_inventario, desde AS t, 1 AS n FROM o UNION ALL SELECT id_inventario, hasta, -1 FROM o
  ) x JOIN inventario USING (id_inventario) GROUP BY ALL
), l AS (
  SELECT id_pelicula, t, SUM(n) OVER w AS fuera, lead(t) OVER w AS fin FROM m WINDOW w AS (PARTITION BY id_pelicula ORDER BY t)
), c AS (SELECT id_pelicula, COUNT(*) AS copias FROM inventario GROUP BY id_pelicula)
SELECT c.id_pelicula, c.copias, CAST(COALESCE(MAX(l.fuera), 0) AS BIGINT) AS max_fuera,
       COALESCE(SUM(CASE WHEN l.fuera = c.copias THEN epoch_us(l.fin) - epoch_us(l.t) END), 0) / 1000000 AS agotada
FROM c LEFT JOIN l ON l.id_pelicula = c.id_pelicula GROUP BY c.id_pelicula, c.copias
"""


def title_search_index(db: Tables) -> DataFrame:
    """The words of every film title, whatever their case and accents, and how often each occurs in it.

    Words are runs of letters and digits, after lower-casing and dropping accents. Spark has no function that
    decomposes letters, so Python does that for batches of titles.
    """

    @F.arrow_udf("string")
    def bare(titles: pa.Array) -> pa.Array:
        plain = (unicodedata.normalize("NFD", t.lower()) if t else t for t in titles.to_pylist())
        return pa.array(["".join(c for c in t if unicodedata.category(c)[0] != "M") if t else t for t in plain], pa.string())

    words = F.regexp_extract_all(bare("titulo"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return db.pelicula.select(F.explode(words).alias("palabra"), "id_pelicula").groupBy("palabra", "id_pelicula").agg(
        F.count(F.lit(1)).cast("int").alias("veces")
    )


TITLE_SEARCH_INDEX_SQL = """
SELECT palabra, id_pelicula, CAST(COUNT(*) AS INTEGER) AS veces
FROM (SELECT id_pelicula, unnest(regexp_extract_all(strip_accents(lower(titulo)), '[\\p{L}\\p{N}]+')) AS palabra FROM pelicula) x
GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------------
# Entries over a data set folder, with default parameters


def run_related_films(spark: SparkSession, path: str) -> DataFrame:
    return related_films(Tables.at(spark, path))


def run_customer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return customer_cohorts(Tables.at(spark, path))


def run_missing_returns(spark: SparkSession, path: str) -> DataFrame:
    return missing_returns(Tables.at(spark, path))


def run_stock_outs(spark: SparkSession, path: str) -> DataFrame:
    return stock_outs(Tables.at(spark, path))


def run_title_search_index(spark: SparkSession, path: str) -> DataFrame:
    return title_search_index(Tables.at(spark, path))
