"""Data-quality checks on the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_audit(bars: DataFrame, symbol: str = "symbol", date: str = "date") -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their row count.

    ``problem`` is ``null_key`` when a part is NULL, else ``repeated``. NULL
    keys group together. An intact table gives no rows; the count is a
    partially aggregated ``groupBy``, so a hot key adds no skew.
    """
    g = bars.groupBy(symbol, date).agg(F.count(F.lit(1)).alias("copies"))
    null_key = F.col(symbol).isNull() | F.col(date).isNull()
    out = g.where(null_key | (F.col("copies") > 1))
    return out.select(
        symbol, date, F.when(null_key, F.lit("null_key")).otherwise(F.lit("repeated")).alias("problem"), "copies"
    )


def bar_problems(bars: DataFrame) -> DataFrame:
    """Bars whose prices are missing or inconsistent; the first broken rule names the problem."""
    p, o, h, lo = (F.col(c) for c in ["price", "open", "high", "low"])
    problem = (
        F.when(p.isNull(), F.lit("null_price"))
        .when(p <= 0, F.lit("nonpositive_price"))
        .when(o.isNull() | h.isNull() | lo.isNull(), F.lit("null_range"))
        .when(h < lo, F.lit("high_below_low"))
        .when((p < lo) | (p > h), F.lit("close_outside_range"))
        .when((o < lo) | (o > h), F.lit("open_outside_range"))
    )
    return bars.select("symbol", "date", problem.alias("problem")).where(F.col("problem").isNotNull())


def missing_weekdays(bars: DataFrame, symbol: str = "symbol", date: str = "date") -> DataFrame:
    """Every Monday-to-Friday date strictly inside a symbol's stored span that has no row.

    Each gap between consecutive stored rows is expanded with ``sequence``
    into the weekdays it skips, so the work is proportional to the missing
    days rather than to a full calendar per symbol. ``run_length`` counts the
    consecutive missing weekdays of the run a date belongs to; a run is keyed
    by the last stored weekday before it, so stored weekend rows do not split
    runs.
    """
    w = Window.partitionBy(symbol).orderBy(date)
    d = F.col(date)
    stored_weekday = F.when(F.weekday(d) < 5, d)
    rows = bars.select(symbol, date).where(F.col(symbol).isNotNull() & d.isNotNull()).distinct()
    rows = rows.withColumns(
        {
            "_prev": F.lag(date).over(w),
            # Last stored weekday strictly before this row, or the symbol's first day.
            "_run_key": F.coalesce(
                F.last(stored_weekday, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                F.first(date).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            ),
        }
    )
    gaps = rows.where(F.datediff(d, F.col("_prev")) > 1)
    days = gaps.select(
        symbol,
        "_run_key",
        F.explode(F.sequence(F.date_add(F.col("_prev"), 1), F.date_sub(d, 1))).alias(date),
    ).where(F.weekday(F.col(date)) < 5)
    runs = Window.partitionBy(symbol, "_run_key")
    return days.select(symbol, date, F.count(F.lit(1)).over(runs).cast("int").alias("run_length"))
