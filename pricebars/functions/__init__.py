"""Column expressions: calendar labels, exact arithmetic and response-body checks."""

from pricebars.functions.calendar import date_of, is_weekday, week_number, year_month, year_week
from pricebars.functions.numeric import (
    mean_double,
    mean_rounded,
    percent_diff_double,
    percent_diff_exact,
    percent_diff_rounded,
    relative_change,
    round_half_up,
    to_double,
)

__all__ = [
    "date_of",
    "is_weekday",
    "week_number",
    "year_month",
    "year_week",
    "mean_double",
    "mean_rounded",
    "percent_diff_double",
    "percent_diff_exact",
    "percent_diff_rounded",
    "relative_change",
    "round_half_up",
    "to_double",
]
