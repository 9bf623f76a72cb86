"""Country lookups. ``countries`` has columns name, population, continent and an integer key
``id`` used to break ties; ``requests`` has one text column ``pedido``.

Lookups ignore case, and each requested name or continent is answered in one join for the whole
request list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POPULATION_LIMIT = 50_000_000
NO_COUNTRY = "no se encontro pais en ese continente"


def country_population(countries: DataFrame, requests: DataFrame, ignore_accents: bool = False) -> DataFrame:
    """Requests that match a country name ignoring case, with the country's name and population.

    With ``ignore_accents``, ``Peru`` also finds ``Perú``, composed or decomposed.
    """
    same = (lambda name: F.collate(name, "UNICODE_CI_AI")) if ignore_accents else F.lower
    keyed = countries.select(same(F.col("name")).alias("_k"), "name", "population")
    return requests.join(keyed, same(requests["pedido"]) == F.col("_k")).select("pedido", "name", "population")


def population_class(countries: DataFrame, limite: int = POPULATION_LIMIT) -> DataFrame:
    """Whether each country has fewer or more inhabitants than ``limite`` (exactly the limit is more)."""
    millions = limite // 1_000_000
    fewer = F.concat(F.col("name"), F.lit(f" tiene menos de {millions} millones de habitantes"))
    more = F.concat(F.col("name"), F.lit(f" tiene más de {millions} millones de habitantes"))
    return countries.select(
        "name", "population", F.when(F.col("population") < F.lit(limite), fewer).otherwise(more).alias("mensaje")
    )


def most_populous_country(countries: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested continent (ignoring case), its most populous country (ties: lower id)."""
    best = countries.groupBy(F.lower("continent").alias("_k")).agg(
        F.max_by("name", F.struct(F.col("population"), (-F.col("id")).alias("neg_id"))).alias("pais")
    )
    return requests.join(best, F.lower(requests["pedido"]) == F.col("_k"), "left").select(
        F.col("pedido").alias("continente"), F.coalesce(F.col("pais"), F.lit(NO_COUNTRY)).alias("pais")
    )


def country_info(countries: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: name, population and continent of the country it names, or a not-found message."""
    keyed = countries.select(F.lower("name").alias("_k"), "name", "population", "continent")
    joined = requests.join(keyed, F.lower(requests["pedido"]) == F.col("_k"), "left")
    missing = F.concat(F.lit("el pais"), F.col("pedido"), F.lit("no fue encontrado en la bd"))
    return joined.select(
        "pedido",
        "name",
        "population",
        "continent",
        F.when(F.col("_k").isNull(), missing).alias("mensaje"),
    )
