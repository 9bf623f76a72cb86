"""Column helpers: date windows, decimal arithmetic and text."""

from tablero.functions.dates import (
    DEFAULT_AS_OF,
    add_months,
    as_date,
    calendar_days,
    date_lit,
    first_of_month,
    in_month,
    in_range,
    since,
    ts_lit,
)
from tablero.functions.numeric import MONEY_TYPE, exact_mean, money, money_sum, zero_if_null

__all__ = [
    "DEFAULT_AS_OF",
    "MONEY_TYPE",
    "add_months",
    "as_date",
    "calendar_days",
    "date_lit",
    "exact_mean",
    "first_of_month",
    "in_month",
    "in_range",
    "money",
    "money_sum",
    "since",
    "ts_lit",
    "zero_if_null",
]
