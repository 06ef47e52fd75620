"""Per-symbol window operators over daily bars.

Every window is partitioned by symbol and ordered by date. A symbol holds at
most one row per trading day, so a window partition is bounded by the
calendar (about 250 rows a year) however many symbols the table holds, and
the exchange by symbol spreads evenly. Windows that share the same partition
and order (averages, lag) are planned by Catalyst into a single exchange,
sort and ``Window`` node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import numeric


def symbol_window(symbol: str = "symbol", date: str = "date"):
    return Window.partitionBy(symbol).orderBy(date)


def with_moving_average(
    bars: DataFrame, n: int, value: str = "price", out: str | None = None, symbol: str = "symbol", date: str = "date"
) -> DataFrame:
    """Trailing ``n``-row mean of ``value`` per symbol, as double.

    Rows, not calendar days: missing days are not filled and the first rows
    average whatever precedes them. A NULL value takes a place in the frame but
    is not counted; an all-NULL frame gives NULL. The mean is the exact decimal
    sum divided by the count.
    """
    w = symbol_window(symbol, date).rowsBetween(1 - n, 0)
    out = out or f"moving_avg_{n}d"
    return bars.withColumn(out, numeric.mean_double(F.sum(value).over(w), F.count(value).over(w)))


def with_moving_average_rounded(
    bars: DataFrame, n: int, digits: int = 2, value: str = "price", out: str | None = None,
    symbol: str = "symbol", date: str = "date",
) -> DataFrame:
    """Trailing ``n``-row mean rounded half away from zero from its exact decimal value."""
    w = symbol_window(symbol, date).rowsBetween(1 - n, 0)
    out = out or f"moving_avg_{n}d"
    return bars.withColumn(out, numeric.mean_rounded(F.sum(value).over(w), F.count(value).over(w), digits))


def with_previous_value(
    bars: DataFrame, value: str = "price", offset: int = 1, out: str = "prev_close", symbol: str = "symbol", date: str = "date"
) -> DataFrame:
    """The value ``offset`` stored rows earlier for the same symbol (not the previous calendar day)."""
    return bars.withColumn(out, F.lag(value, offset).over(symbol_window(symbol, date)))


def with_daily_change(bars: DataFrame, value: str = "price", symbol: str = "symbol", date: str = "date") -> DataFrame:
    """Add ``close_price``, ``prev_close`` and ``pct_change`` (all double, unrounded)."""
    w = symbol_window(symbol, date)
    prev = F.lag(value, 1).over(w)
    return bars.withColumns(
        {
            "close_price": F.col(value).cast("double"),
            "prev_close": prev.cast("double"),
            "pct_change": numeric.percent_diff_double(F.col(value), prev),
        }
    )


def filter_symbol(bars: DataFrame, symbol: str, column: str = "symbol") -> DataFrame:
    """Rows of one symbol, compared exactly (case and spaces count).

    Applied before per-symbol windows, the filter reaches the Parquet scan as a
    pushed-down equality, and the window still sees the symbol's whole history.
    """
    return bars.where(F.col(column) == F.lit(symbol))


def latest_rows(df: DataFrame, n: int, order: str = "date") -> DataFrame:
    """The ``n`` rows with the greatest ``order`` value, returned in ascending order.

    Apply after any window so that the first kept row still sees its earlier
    history. Catalyst plans the limit as a top-k (``TakeOrderedAndProject``).
    """
    return df.orderBy(F.col(order).desc()).limit(n).orderBy(order)


def compact_history(bars: DataFrame, n: int = 100, symbol: str = "symbol", date: str = "date") -> DataFrame:
    """Keep each symbol's ``n`` latest rows, as a compact provider response would hold.

    The ``row_number() <= n`` filter becomes a ``WindowGroupLimit`` that also
    runs before the shuffle, so at most ``n`` rows per symbol and input
    partition are exchanged.
    """
    w = Window.partitionBy(symbol).orderBy(F.col(date).desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
