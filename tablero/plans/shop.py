"""Shop catalogue reports.

``productos`` has columns nombre, precio (double) and id_fabricante; ``fabricantes`` has id and
nombre. Per-maker figures are aggregated from the products first and then joined to the makers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.functions.numeric import line_total


def shop_counts(productos: DataFrame, fabricantes: DataFrame) -> DataFrame:
    """One row: products, makers, makers with an id, and distinct maker ids among products."""
    makers = fabricantes.agg(F.count(F.lit(1)).alias("fabricantes"), F.count("id").alias("fabricantes_con_id"))
    return productos.agg(
        F.count(F.lit(1)).alias("productos"), F.count_distinct("id_fabricante").alias("fabricantes_con_productos")
    ).select(
        F.col("productos").cast("bigint"),
        makers.select(F.col("fabricantes").cast("bigint")).scalar().alias("fabricantes"),
        makers.select(F.col("fabricantes_con_id").cast("bigint")).scalar().alias("fabricantes_con_id"),
        F.col("fabricantes_con_productos").cast("bigint"),
    )


def mean_price(productos: DataFrame) -> DataFrame:
    """One row: the mean price, rounded half up to two decimals."""
    return productos.agg(F.round(F.avg("precio"), 2).alias("precio_medio"))


def maker_stats(productos: DataFrame, fabricante: int = 6) -> DataFrame:
    """One row for one maker, even without products: count, highest, lowest and mean price."""
    return productos.filter(F.col("id_fabricante") == F.lit(fabricante)).agg(
        F.count(F.lit(1)).alias("productos"),
        F.max("precio").alias("precio_max"),
        F.min("precio").alias("precio_min"),
        F.avg("precio").alias("precio_medio"),
    )


def products_per_name(productos: DataFrame) -> DataFrame:
    """Products per exact product name."""
    return productos.groupBy("nombre").agg(F.count(F.lit(1)).alias("productos"))


def _per_maker(productos: DataFrame) -> DataFrame:
    return productos.groupBy(F.col("id_fabricante").alias("id")).agg(
        F.count(F.lit(1)).alias("productos"),
        F.max("precio").alias("precio_max"),
        F.min("precio").alias("precio_min"),
        F.avg("precio").alias("precio_medio"),
    )


def products_per_maker(productos: DataFrame, fabricantes: DataFrame) -> DataFrame:
    """Products of every maker, zero included, by count descending then id."""
    makers = fabricantes.select(F.col("id").cast("bigint").alias("id"), F.col("nombre").alias("fabricante"))
    return (
        makers.join(_per_maker(productos), "id", "left")
        .select("id", "fabricante", F.coalesce(F.col("productos"), F.lit(0)).cast("bigint").alias("productos"))
        .orderBy(F.col("productos").desc(), F.col("id").asc())
    )


def prices_per_maker(productos: DataFrame, fabricantes: DataFrame) -> DataFrame:
    """Highest, lowest and mean price of every maker; null for makers without products."""
    makers = fabricantes.select(F.col("id").cast("bigint").alias("id"), F.col("nombre").alias("fabricante"))
    return makers.join(_per_maker(productos), "id", "left").select(
        "id", "fabricante", "precio_max", "precio_min", "precio_medio"
    )


def premium_makers(productos: DataFrame, fabricantes: DataFrame, piso: float = 200) -> DataFrame:
    """Makers with products whose mean price is at least ``piso``, with count and prices."""
    makers = fabricantes.select(F.col("id").cast("bigint").alias("id"), F.col("nombre").alias("fabricante"))
    return (
        _per_maker(productos)
        .filter(F.col("precio_medio") >= F.lit(piso))
        .join(makers, "id")
        .select("id", "fabricante", "productos", "precio_max", "precio_min", "precio_medio")
    )


def line_totals(lineas: DataFrame) -> DataFrame:
    """Per order line (l_orderkey, l_linenumber, precio, cantidad): total = precio * cantidad."""
    return lineas.select("l_orderkey", "l_linenumber", line_total("precio", "cantidad").alias("total"))
