"""Period roll-ups and rankings: weekly and monthly gains, OHLC, latest periods.

A period gain runs from the first close to the last close of a symbol within
the period, by date. It is computed with ``min_by``/``max_by`` in one grouped
aggregate (partial aggregation before the exchange) instead of a
whole-partition ``first_value``/``last_value`` window followed by
``DISTINCT``. A NULL close at either end stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions import calendar, numeric
from pricebars.sources.store import checkpointed


def with_week_labels(bars: DataFrame, date: str = "date") -> DataFrame:
    """Add ``week`` (``WW``) and ``year_week`` (``YYYY-WW``) labels."""
    return bars.withColumns({"week": calendar.week_number(date), "year_week": calendar.year_week(date)})


def period_first_last(
    bars: DataFrame, period: Column, period_name: str, value: str = "price", symbol: str = "symbol", date: str = "date"
) -> DataFrame:
    """One row per (symbol, period): the value on its earliest and latest date and the row count."""
    return (
        bars.withColumn(period_name, period)
        .groupBy(symbol, period_name)
        .agg(
            F.min_by(value, date).alias("first_close"),
            F.max_by(value, date).alias("last_close"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def period_gains(
    bars: DataFrame, period: Column, period_name: str, value: str = "price", symbol: str = "symbol", date: str = "date"
) -> DataFrame:
    """Period gain per symbol: ``gain_exact`` (decimal) plus first/last close and days.

    The gain is NULL if an end value is NULL or the first is 0; a one-row
    period gains 0.
    """
    g = period_first_last(bars, period, period_name, value, symbol, date)
    return g.withColumn("gain_exact", numeric.percent_diff_exact("last_close", "first_close"))


def rank_in_period(df: DataFrame, period: str, by: str, out: str = "rank_in_week") -> DataFrame:
    """``RANK()`` within each period by ``by`` descending; ties share a rank and the next skips.

    NULL values rank after all others, tied together. A period holds one row
    per symbol, so its size grows with the symbol universe; the ranking is
    computed without gathering a period into one task
    (:func:`rank_desc_distributed`). The ranked rows feed three branches of
    that computation, so they are computed once and checkpointed first.
    """
    return rank_desc_distributed(checkpointed(df), [period], by, out)


def latest_periods(df: DataFrame, period: str, n: int) -> DataFrame:
    """The ``n`` greatest distinct period labels present in ``df``."""
    return df.select(period).distinct().orderBy(F.col(period).desc()).limit(n)


def keep_periods(df: DataFrame, periods: DataFrame, on: str) -> DataFrame:
    """Semi-join on a list of periods. The list comes from a ``limit``, so it is
    bounded by construction and broadcast."""
    return df.join(F.broadcast(periods), on, "left_semi")


def weekly_ranking_rows(bars: DataFrame, with_year: bool, rounded: bool, period_name: str) -> DataFrame:
    """Weekly gains ranked within each week label.

    ``with_year`` chooses ``YYYY-WW`` over the bare ``WW`` (which pools the same
    week number across years). ``rounded`` ranks gains rounded half away from
    zero to two places; otherwise gains are ranked exactly.
    """
    label = calendar.year_week("date") if with_year else calendar.week_number("date")
    g = period_gains(bars, label, period_name)
    if rounded:
        g = g.withColumn("_rank_by", F.round(numeric.relative_change("last_close", "first_close"), 4))
        g = g.withColumn("weekly_gain", (F.col("_rank_by") * numeric.hundred()).cast("double"))
    else:
        g = g.withColumn("_rank_by", numeric.relative_change_key("last_close", "first_close")).withColumn("weekly_gain", F.col("gain_exact").cast("double"))
    g = rank_in_period(g, period_name, "_rank_by", "rank_in_week")
    return g.withColumn("rank_in_week", F.col("rank_in_week").cast("int"))


def rank_desc_distributed(df: DataFrame, groups: list[str], by: str, out: str) -> DataFrame:
    """``RANK()`` by ``by`` descending (NULLs last, tied) within ``groups``, without one task per group.

    A rank is one plus the number of rows of the group with a greater value.
    The distinct (group, value) pairs are counted, range-partitioned by
    (group, value) - equal keys always share a partition, so ties never
    straddle a boundary - and each partition adds up its own counts in order;
    per-partition totals give the offsets of the later partitions. Every step
    works on bounded pieces: no group, however large, is sorted in one task.
    The ranks are joined back on (group, value); a value shared by many rows
    is a skewed join key that adaptive execution splits.
    """
    value = F.col(by)
    hist = df.groupBy(*groups, by).agg(F.count(F.lit(1)).alias("_n"))
    # Saved with its partition numbers: computed twice, the ranges could be cut at other values.
    ordered = checkpointed(
        hist.repartitionByRange(*[F.col(g) for g in groups], value.desc_nulls_last()).withColumn("_pid", F.spark_partition_id())
    )
    before = Window.partitionBy("_pid", *groups).orderBy(value.desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ordered.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = local.groupBy(*groups, "_pid").agg(F.sum("_n").alias("_t"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).drop("_t")
    ranks = local.join(offsets, [*groups, "_pid"]).select(
        *groups, F.col(by).alias("_v"), (F.lit(1) + F.col("_off") + F.col("_before")).cast("int").alias(out)
    )
    cond = [df[g] == ranks[g] for g in groups] + [df[by].eqNullSafe(ranks["_v"])]
    return df.join(ranks, cond, "left").select(df["*"], ranks[out])
