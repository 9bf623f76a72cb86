"""Date windows relative to a report date.

Reports never read the wall clock: each takes an ``as_of`` date. Cut-offs are computed on the
driver as plain literals (month arithmetic clamps to the month end, as ``add_months`` does), so the
comparison reaches the Parquet scan as a pushed filter instead of a per-row function call.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 7, 1)


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Coerce a date, datetime or ISO text to a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    """Coerce a date (at midnight), datetime or ISO text to a datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def add_months(day: dt.date | str, months: int) -> dt.date:
    """Calendar month arithmetic, clamped to the last day of the target month."""
    day = as_date(day)
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def ts_lit(value: dt.date | dt.datetime | str) -> Column:
    """A timestamp-without-zone literal; a date means its midnight."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    return F.lit(as_date(value))


def since(column: str | Column, as_of: dt.date | str, months: int) -> Column:
    """``column`` at or after midnight of ``as_of`` minus ``months`` months; no upper bound."""
    col = F.col(column) if isinstance(column, str) else column
    return col >= ts_lit(add_months(as_of, -months))


def month_start(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def in_month(column: str | Column, year: int, month: int) -> Column:
    """``column`` inside a calendar month, written as a half-open range so it is pushed down."""
    col = F.col(column) if isinstance(column, str) else column
    start = month_start(year, month)
    end = add_months(start, 1)
    return (col >= ts_lit(start)) & (col < ts_lit(end))


def in_range(column: str | Column, start, end) -> Column:
    """``start <= column < end``; a ``None`` bound is open."""
    col = F.col(column) if isinstance(column, str) else column
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts_lit(start))
    if end is not None:
        cond = cond & (col < ts_lit(end))
    return cond


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days between the dates of two timestamps, ignoring the time of day."""
    start_col = F.col(start) if isinstance(start, str) else start
    end_col = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(end_col), F.to_date(start_col))


def first_of_month(column: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trunc(F.to_date(col), "month")
