"""Rentals expected per store in the coming weeks, from the trend of the last year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import as_date, date_lit, ts_lit
from tablero.operators.relational import distinct_by_key
from tablero.plans.rentals import copies
from tablero.session import output_dir
from tablero.sources.sinks import write_snapshot
from tablero.sources.tables import Tables

WEEKS_AHEAD = 13
WEEKS_LEARNT = 52


def weekly_rentals(db: Tables, corte: dt.date, first: int, last: int) -> DataFrame:
    """Rentals of every store in the weeks ``first`` to ``last``, counted from ``corte`` (0 begins there), zeros included."""
    start, end = corte + dt.timedelta(weeks=first), corte + dt.timedelta(weeks=last + 1)
    within = db.alquiler.filter((F.col("fecha_alquiler") >= ts_lit(start)) & (F.col("fecha_alquiler") < ts_lit(end)))
    made = distinct_by_key(within, "id_alquiler", "id_inventario", "fecha_alquiler").join(copies(db), "id_inventario")
    week = F.floor(F.datediff(F.to_date("fecha_alquiler"), date_lit(corte)) / 7).cast("int")
    counts = made.groupBy("id_almacen", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    every = db.inventario.select("id_almacen").distinct().withColumn("week", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return every.join(counts, ["id_almacen", "week"], "left").select("id_almacen", "week", F.coalesce("n", F.lit(0)).alias("n"))


def rental_forecast(db: Tables, corte: dt.date | str = "2025-03-31") -> DataFrame:
    """Expected rentals of every store in each of the 13 weeks from ``corte``; never below 0.

    A straight line through a store's last 52 weeks is carried on. Rentals from ``corte`` on are not read.
    """
    corte = as_date(corte)
    known = weekly_rentals(db, corte, -WEEKS_LEARNT, -1)
    line = known.groupBy("id_almacen").agg(F.regr_slope("n", "week").alias("_slope"), F.regr_intercept("n", "week").alias("_level"))
    ahead = line.withColumn("_week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_AHEAD - 1))))
    return ahead.select(
        "id_almacen", F.date_add(date_lit(corte), F.col("_week") * 7).alias("semana"),
        F.greatest(F.lit(0.0), F.col("_level") + F.col("_slope") * F.col("_week")).alias("pronostico"),
    )


def forecast_error(db: Tables, corte: dt.date | str = "2025-03-31") -> DataFrame:
    """How far off the forecast would have been in the 13 weeks before ``corte``, made from earlier weeks alone.

    One row per store: the rentals made, the summed weekly ``error`` and, for comparison, ``error_media``, that of
    carrying on the mean of the last 8 weeks.
    """
    held = as_date(corte) - dt.timedelta(weeks=WEEKS_AHEAD)
    mean = weekly_rentals(db, held, -8, -1).groupBy("id_almacen").agg(F.avg("n").alias("_mean"))
    real = weekly_rentals(db, held, 0, WEEKS_AHEAD - 1).withColumn("semana", F.date_add(date_lit(held), F.col("week") * 7))
    met = real.join(rental_forecast(db, held), ["id_almacen", "semana"]).join(mean, "id_almacen")
    return met.groupBy("id_almacen").agg(
        F.sum("n").alias("alquileres"), F.sum(F.abs(F.col("n") - F.col("pronostico"))).alias("error"),
        F.sum(F.abs(F.col("n") - F.col("_mean"))).alias("error_media"),
    )


def write_rental_forecast(db: Tables, out: str, corte: dt.date | str = "2025-03-31") -> DataFrame:
    """Write the forecast to ``out/pronostico`` and its error on the weeks held back to ``out/error``; return the forecast."""
    write_snapshot(forecast_error(db, corte), f"{out}/error")
    return write_snapshot(rental_forecast(db, corte), f"{out}/pronostico")


def run_rental_forecast(spark: SparkSession, path: str) -> DataFrame:
    return write_rental_forecast(Tables.at(spark, path), output_dir(spark, "rentals", "pronostico"))
