"""Revenue checks: what rentals brought in against what they should have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions.numeric import money
from tablero.plans.rentals import copies
from tablero.sources.tables import Tables


def film_rates(pelicula: DataFrame, changes: DataFrame) -> DataFrame:
    """Each film's current rate and its rate changes (id_pelicula, fecha, anterior, nuevo) in order of time."""
    history = changes.groupBy("id_pelicula").agg(F.array_sort(F.collect_list(F.struct("fecha", "anterior", "nuevo"))).alias("_changes"))
    return pelicula.select("id_pelicula", "rental_rate").join(history, "id_pelicula", "left")


def rate_at(moment: str) -> Column:
    """The rate at ``moment``: that of the last change by then, else what the first change replaced, else the current one."""
    by_then = F.filter("_changes", lambda c: c["fecha"] <= F.col(moment))
    return (
        F.when(F.col("_changes").isNull(), F.col("rental_rate"))
        .when(F.size(by_then) > 0, F.element_at(by_then, -1)["nuevo"])
        .otherwise(F.element_at("_changes", 1)["anterior"])
    )


def undercharged_rentals(db: Tables, changes: DataFrame) -> DataFrame:
    """Rentals paid with less than their film's rate at the time of the rental, and how much is missing.

    ``db`` holds distinct rentals and payments. Refunds count against what was paid. Rentals without any amount
    paid, of unknown copies or of films without a rate are left out.
    """
    paid = db.pago.groupBy("id_alquiler").agg(F.sum("total").alias("_paid")).filter(F.col("_paid").isNotNull())
    rented = db.alquiler.select("id_alquiler", "id_cliente", "id_inventario", "fecha_alquiler").join(paid, "id_alquiler")
    films = copies(db).join(film_rates(db.pelicula, changes), "id_pelicula").drop("id_almacen")
    due = rented.join(films, "id_inventario").withColumn("_rate", rate_at("fecha_alquiler"))
    return due.filter(F.col("_paid") < F.col("_rate")).select(
        "id_alquiler", "id_cliente", "id_pelicula", money("_rate").alias("tarifa"), money("_paid").alias("pagado"),
        money(F.col("_rate") - F.col("_paid")).alias("falta"),
    )
