"""Decimal helpers.

Money stays decimal end to end. Sums widen Spark's decimal type, so results are cast back to the
declared money type; a value that does not fit raises under ANSI mode rather than wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def money(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(MONEY_TYPE)


def money_sum(column: str | Column) -> Column:
    """Sum of non-null amounts, null when there are none, as money."""
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col).cast(MONEY_TYPE)


def zero_if_null(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col, F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE)


def exact_mean(column: str | Column, scale: int) -> Column:
    """Mean of non-null decimals as sum / count, rounded half up to ``scale`` decimals.

    Dividing the exact sum by the count keeps twelve decimals before the final rounding, which
    avoids the early rounding of ``avg`` to six decimals.
    """
    col = F.col(column) if isinstance(column, str) else column
    total = F.sum(col).cast("decimal(28,2)")
    count = F.count(col).cast("decimal(20,0)")
    return F.round(F.try_divide(total, count), scale).cast(f"decimal(18,{scale})")


def round_half_up(column: str | Column, scale: int) -> Column:
    """Half-up rounding of a decimal (``round`` on decimals is half up) or of a double."""
    col = F.col(column) if isinstance(column, str) else column
    return F.round(col, scale)


def line_total(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity as money, rounded half up to two decimals."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.round(p.cast("decimal(18,2)") * q.cast("decimal(18,2)"), 2).cast(MONEY_TYPE)
