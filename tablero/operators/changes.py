"""Table changes as transformations: each returns the new table instead of changing rows in place.

Parquet tables are immutable, so an update or delete is a projection or filter of the old snapshot
that a job then writes to a new path (see ``tablero.sources.sinks``). Conditions follow SQL: a row
whose condition is null is neither updated nor deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def add_column(df: DataFrame, name: str, default=None, dtype: str | None = None) -> DataFrame:
    """Add ``name`` with a default value when the column is absent; an existing column is kept."""
    if name in df.columns:
        return df
    value = _col(default)
    return df.withColumn(name, value.cast(dtype) if dtype else value)


def update_where(df: DataFrame, condition: Column | None, values: Mapping[str, object]) -> DataFrame:
    """Set ``values`` (column -> value or expression) on rows where ``condition`` is true.

    ``condition=None`` updates every row. Expressions see the old row, as in SQL ``UPDATE ... SET``.
    """
    hit = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    changed = {
        name: F.when(hit, _col(value)).otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, value in values.items()
    }
    return df.withColumns(changed)


def update_from(
    target: DataFrame, source: DataFrame, on: str | Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Update ``target`` columns from the matching ``source`` row (``values``: target -> source column).

    ``source`` must hold at most one row per key (aggregate it first); unmatched target rows keep
    their values, and source rows without a target row are ignored.
    """
    keys = [on] if isinstance(on, str) else list(on)
    renamed = source.select(
        *keys, *[F.col(src).alias(f"_new_{dst}") for dst, src in values.items()], F.lit(True).alias("_matched")
    )
    joined = target.join(renamed, keys, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined.select(
        *[
            F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
            if c in values
            else F.col(c)
            for c in target.columns
        ]
    )
    return out


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` except those where ``condition`` is true (a null condition keeps the row)."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` appended by column name; columns missing from ``rows`` are null."""
    return table.unionByName(rows, allowMissingColumns=True)
