"""Data-quality checks: repeated keys and dangling references across many tables in one job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_text(columns: Sequence):
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("NULL")) for c in columns]
    return parts[0] if len(parts) == 1 else F.concat_ws(",", *parts)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values carried by two or more rows, with row and distinct-row counts.

    Rows are counted per key first, which shuffles only the key and a count (partial aggregation
    absorbs a hot key). Only the rows of repeated keys, usually a small share, are then grouped by
    all their columns to count distinct rows, so whole rows are shuffled only where a key repeats;
    repeated copies collapse map-side there too. Null keys are matched null-safely and reported.
    """
    key = list(key)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    repeated = counts.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(key)])
    on = [df[c].eqNullSafe(repeated[f"_r{i}"]) for i, c in enumerate(key)]
    rows = df.join(repeated, on, "left_semi").distinct()
    per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_distinct"))
    joined = counts.join(per_key, [counts[c].eqNullSafe(per_key[c]) for c in key])
    return joined.select(
        _key_text([counts[c] for c in key]).alias("key_value"),
        counts["n_rows"].cast("bigint").alias("n_rows"),
        per_key["n_distinct"].cast("bigint").alias("n_distinct"),
    )


def check_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Repeated keys of every table, as one union planned and run as a single job.

    Columns: table_name, key_value (decimal text; pairs joined by a comma; 'NULL' for null),
    n_rows and n_distinct (1 means pure repeats, more means conflicting rows).
    """
    parts = [
        repeated_keys(tables[name], keys[name]).select(F.lit(name).alias("table_name"), "*") for name in keys
    ]
    return reduce(DataFrame.unionByName, parts)


def dangling_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Values of ``child.column`` absent from ``parent.parent_column``, with their row counts.

    The values of both sides are grouped together once, so a task holds each value a single time, and
    partial aggregation absorbs values that many rows share. Null child values pass.
    """
    values = child.select(F.col(column).cast("bigint").alias("missing_id"), F.lit(1).cast("bigint").alias("_n"))
    parents = parent.select(F.col(parent_column).cast("bigint").alias("missing_id"), F.lit(None).cast("bigint").alias("_n"))
    both = values.unionAll(parents).filter(F.col("missing_id").isNotNull())
    counts = both.groupBy("missing_id").agg(F.count("_n").alias("n_rows"), F.count(F.lit(1)).alias("_all"))
    return counts.filter(F.col("n_rows") == F.col("_all")).select("missing_id", "n_rows")


def check_references(
    tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Dangling foreign keys of all ``(child, column, parent, parent_column)`` references, in one job.

    Columns: reference ('child.column'), missing_id, n_rows (each repeated child row counts).
    """
    parts = [
        dangling_references(tables[child], column, tables[parent], parent_column).select(
            F.lit(f"{child}.{column}").alias("reference"), "missing_id", "n_rows"
        )
        for child, column, parent, parent_column in references
    ]
    return reduce(DataFrame.unionByName, parts)
