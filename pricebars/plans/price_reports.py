"""Reports over the stored price table (one row per symbol and trading day).

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame. The
source is a folder holding ``price_history``, or bars as a DataFrame, such as
``PriceStore.read()``; only ``watchlist_staleness`` needs a folder. Prices stay ``DECIMAL(18,4)``; averages
and percentages are returned as doubles, computed from exact decimal values
where they are rounded or compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions import calendar, numeric
from pricebars.operators import periods, splits, windows
from pricebars.sources import tables

# Symbol and depth of the "latest days of one symbol" reports.
DEFAULT_SYMBOL = "ZQX"
RECENT_ROWS = 10
RECENT_WEEKS = 4


def _bars(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return source if isinstance(source, DataFrame) else tables.read_price_history(spark, source)


# -- trailing windows ---------------------------------------------------------


def moving_avg_5d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-row trailing average of the close for every stored bar."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    out = windows.with_moving_average(bars, 5)
    return out.select("symbol", "date", F.col("price").cast("double").alias("close_price"), "moving_avg_5d")


def moving_avg_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-row trailing average per symbol, sorted by symbol and date.

    Range-partitioning by symbol first serves both the window (rows of a
    symbol together) and the final sort (partitions already in symbol order),
    so the plan has one exchange instead of a hash and a range exchange.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price").repartitionByRange("symbol")
    out = windows.with_moving_average(bars, 7)
    return out.select("symbol", "date", "price", "moving_avg_7d").orderBy("symbol", "date")


def daily_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day percent change against the previous stored bar of the symbol."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    out = windows.with_daily_change(bars)
    return out.select("symbol", "date", "close_price", "prev_close", "pct_change")


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol, its latest row with close, previous close, percent change and 5-row average.

    The windows run over the full history first; the latest row is then taken
    with ``max_by`` in an aggregate that reuses the window's partitioning by
    symbol, so no second exchange is planned.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    out = windows.with_moving_average(windows.with_daily_change(bars), 5)
    cols = ["date", "close_price", "prev_close", "pct_change", "moving_avg_5d"]
    latest = out.groupBy("symbol").agg(F.max_by(F.struct(*cols), "date").alias("r"))
    return latest.select("symbol", *[F.col("r")[c].alias(c) for c in cols])


def latest_standing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol, its latest row with change, seven-row average, and gain and rank in that row's week."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    out = windows.with_moving_average(windows.with_daily_change(bars), 7)
    latest = out.groupBy("symbol").agg(F.max_by(F.struct("date", "price", "pct_change", "moving_avg_7d"), "date").alias("r"))
    latest = latest.select("symbol", "r.*").withColumn("year_week", calendar.year_week("date"))
    ranks = weekly_ranking_by_year(spark, source_dir)
    return latest.join(ranks, ["symbol", "year_week"], "left").select(
        "symbol", "date", "price", "pct_change", "moving_avg_7d", "year_week", "weekly_gain", "rank_in_week"
    )


def ma_crossover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where the 5-row average crosses above (``up``) or below (``down``) the 7-row average.

    The averages are compared as exact fractions: ``sum5 / n5`` with
    ``sum7 / n7`` by cross-multiplication, so a flat price never crosses.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    return _crossings(bars).select("symbol", "date", "direction", "ma5", "ma7")


def _crossings(bars: DataFrame) -> DataFrame:
    """The bars on which the averages cross, with ``direction`` and both averages."""
    out = windows.with_moving_average(windows.with_moving_average(bars, 5, out="ma5"), 7, out="ma7")
    w = windows.symbol_window()
    total = lambda n: F.sum("price").over(w.rowsBetween(1 - n, 0)).cast("decimal(30,4)")
    counted = lambda n: F.count("price").over(w.rowsBetween(1 - n, 0)).cast("decimal(2,0)")
    # Positive if the short average is higher; NULL while either average is.
    out = out.withColumn("side", F.when(counted(5) > 0, F.signum(total(5) * counted(7) - total(7) * counted(5))))
    out = out.withColumn("before", F.lag("side").over(w))
    direction = F.when((F.col("before") <= 0) & (F.col("side") > 0), F.lit("up")).when(
        (F.col("before") >= 0) & (F.col("side") < 0), F.lit("down")
    )
    return out.withColumn("direction", direction).where(F.col("direction").isNotNull())


def crossover_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol, the gain from holding it only between upward and downward crossings, beside holding it throughout.

    A position opens on an ``up`` crossing and closes on the next ``down``
    one, or else on the symbol's latest date. Positions without two positive
    prices are left out.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    w = windows.symbol_window()
    # Only a crossing that differs from the one before opens or closes anything.
    turns = _crossings(bars).withColumn("earlier", F.lag("direction").over(w)).where(~F.col("direction").eqNullSafe(F.col("earlier")))
    turns = turns.withColumn("close", F.lead(F.struct("price")).over(w)).where("direction = 'up'")
    last = bars.groupBy("symbol").agg(F.max_by(F.struct("price"), "date").alias("last"))
    held = symbol_summary(spark, bars).select("symbol", F.col("total_gain").alias("hold_gain")).join(last, "symbol")
    positions = held.join(turns.select("symbol", F.col("price").alias("entry"), "close"), "symbol", "left").withColumn("exit", F.coalesce("close", "last")["price"])
    valid = (F.col("entry") > 0) & (F.col("exit") > 0)
    ratio = F.col("exit").cast("double") / F.col("entry").cast("double")
    return positions.groupBy("symbol", "hold_gain").agg(
        F.count_if(valid).alias("positions"),
        F.count_if(valid & (F.col("exit") > F.col("entry"))).alias("wins"),
        ((F.coalesce(F.product(F.when(valid, ratio)), F.lit(1.0)) - 1) * 100).alias("signal_gain"),
    ).select("symbol", "positions", "wins", "signal_gain", "hold_gain")


def recent_moving_avg(
    spark: SparkSession, source_dir: str, symbol: str = DEFAULT_SYMBOL, n: int = RECENT_ROWS
) -> DataFrame:
    """The ``n`` latest days of one symbol with its 5-row average rounded to cents.

    The symbol filter is pushed to the scan; the average is computed over the
    symbol's whole history before the latest rows are kept.
    """
    bars = windows.filter_symbol(_bars(spark, source_dir), symbol).select("symbol", "date", "price")
    out = windows.with_moving_average_rounded(bars, 5)
    return windows.latest_rows(out.select("symbol", "date", "price", "moving_avg_5d"), n)


def recent_daily_change(
    spark: SparkSession, source_dir: str, symbol: str = DEFAULT_SYMBOL, n: int = RECENT_ROWS
) -> DataFrame:
    """The ``n`` latest days of one symbol with previous close and percent change, rounded to 2 places."""
    bars = windows.filter_symbol(_bars(spark, source_dir), symbol).select("symbol", "date", "price")
    prev = F.lag("price").over(windows.symbol_window())
    out = bars.withColumns(
        {
            "prev_close": numeric.round_half_up(prev, 2),
            "pct_change": numeric.percent_diff_rounded(F.col("price"), prev, 2),
        }
    )
    return windows.latest_rows(out.select("symbol", "date", "price", "prev_close", "pct_change"), n)


def compact_history(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Each symbol's ``n`` latest stored rows, columns unchanged."""
    return windows.compact_history(_bars(spark, source_dir), n)


def split_adjusted_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-traded prices beside prices corrected for later splits, with the day-over-day change of the latter."""
    found = splits.with_split_factor(_bars(spark, source_dir))
    traded = F.col("price").cast("double")
    adjusted = found.select("symbol", "date", traded.alias("traded_price"), "factor", (traded / F.col("factor")).alias("adjusted_price"))
    change = windows.with_daily_change(adjusted, "adjusted_price")
    return change.select("symbol", "date", "traded_price", "factor", "adjusted_price", "pct_change")


def risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol, how much it swings, how strongly it follows the market, and its worst fall from a peak.

    The market's change on a day is the mean change of all symbols. That
    table has one row per trading day. Prices that are missing or not above 0
    are passed over.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", F.when(F.col("price") > 0, F.col("price")).alias("price"))
    so_far = windows.symbol_window().rowsBetween(Window.unboundedPreceding, 0)
    before = windows.symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    rows = bars.withColumns(
        {
            "change": numeric.percent_diff_double("price", F.last("price", ignorenulls=True).over(before)),
            "fall": -numeric.relative_change("price", F.max("price").over(so_far)),
        }
    )
    market = rows.groupBy("date").agg(F.avg("change").alias("market"))
    own_days = F.when(F.col("change").isNotNull(), F.col("market"))
    risk = rows.join(market, "date").groupBy("symbol").agg(
        F.count("change").alias("changes"),
        F.stddev_samp("change").alias("volatility"),
        F.try_divide(F.covar_samp("change", own_days), F.var_samp(own_days)).alias("beta"),
        F.max("fall").alias("fall"),
        F.max_by("date", F.when(F.col("fall") > 0, F.struct("fall", -F.datediff("date", F.lit("1970-01-01"))))).alias("trough_date"),
    )
    drawdown = (F.col("fall") * numeric.hundred()).cast("double")
    return risk.select("symbol", "changes", "volatility", "beta", drawdown.alias("max_drawdown"), "trough_date")


# -- calendar periods ---------------------------------------------------------


def week_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monday-first week number and year-week label of every stored bar."""
    bars = _bars(spark, source_dir).select("symbol", "date")
    return periods.with_week_labels(bars).select("symbol", "date", "week", "year_week")


def weekly_gain_by_year_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per symbol and year-week: first and last close, gain and row count."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    g = periods.period_gains(bars, calendar.year_week("date"), "year_week")
    return g.select(
        "symbol", "year_week", "first_close", "last_close", F.col("gain_exact").cast("double").alias("weekly_gain"), "days"
    )


def period_first_last_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beside each bar, the first and last close of its symbol's year-week."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price").withColumn("year_week", calendar.year_week("date"))
    w = Window.partitionBy("symbol", "year_week")
    return bars.select(
        "symbol",
        "date",
        "price",
        F.min_by("price", "date").over(w).alias("week_first_close"),
        F.max_by("price", "date").over(w).alias("week_last_close"),
    )


def weekly_ohlc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly bars per symbol: first open, highest high, lowest low, last close."""
    bars = _bars(spark, source_dir).withColumn("year_week", calendar.year_week("date"))
    return bars.groupBy("symbol", "year_week").agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("price", "date").alias("close"),
        F.count(F.lit(1)).alias("days"),
    )


def latest_periods(spark: SparkSession, source_dir: str, n: int = RECENT_WEEKS) -> DataFrame:
    """The ``n`` most recent year-weeks in the table, with their number of symbols."""
    bars = _bars(spark, source_dir).select("symbol", "date").withColumn("year_week", calendar.year_week("date"))
    per_week = bars.groupBy("year_week").agg(F.count_distinct("symbol").alias("symbols"))
    return per_week.orderBy(F.col("year_week").desc()).limit(n)


def weekly_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank symbols by exact weekly gain within each bare week number (years pooled)."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    r = periods.weekly_ranking_rows(bars, with_year=False, rounded=False, period_name="week")
    return r.select("week", "symbol", "weekly_gain", "rank_in_week").orderBy("week", "rank_in_week", "symbol")


def weekly_ranking_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank symbols by rounded weekly gain within every year-week."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    r = periods.weekly_ranking_rows(bars, with_year=True, rounded=True, period_name="year_week")
    return r.select("year_week", "symbol", "weekly_gain", "rank_in_week")


def recent_weekly_ranking(spark: SparkSession, source_dir: str, weeks: int = RECENT_WEEKS) -> DataFrame:
    """Rank symbols by rounded weekly gain within the latest ``weeks`` year-weeks, newest first.

    The first day of these weeks is found from the dates alone. As a bound on
    ``date`` it reaches the scan, so prices of older days are not read.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    weeks_of = bars.select("date", calendar.year_week("date").alias("week"))
    recent = periods.latest_periods(weeks_of, "week", weeks)
    start = periods.keep_periods(weeks_of, recent, "week").agg(F.min("date")).first()[0]
    kept = bars.where(F.col("date") >= F.lit(start))
    r = periods.weekly_ranking_rows(kept, with_year=True, rounded=True, period_name="week")
    return r.select("week", "symbol", "weekly_gain", "rank_in_week").orderBy(
        F.col("week").desc(), "rank_in_week", "symbol"
    )


def momentum_backtest(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Per week, the mean gain of the week before's ``top`` ranked symbols beside that of all symbols, and both compounded.

    Only the list of weeks, which the calendar bounds, is numbered and added up in one task.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    ranked = periods.weekly_ranking_rows(bars, with_year=True, rounded=True, period_name="year_week")
    in_order = Window.orderBy("year_week")
    weeks = ranked.select("year_week").distinct().withColumn("week_before", F.lag("year_week").over(in_order)).where(F.col("week_before").isNotNull())
    last = F.lag(F.struct("year_week", "last_close", "weekly_gain", "rank_in_week")).over(Window.partitionBy("symbol").orderBy("year_week"))
    held = ranked.select("symbol", "year_week", "last_close", last.alias("before")).where((F.col("last_close") > 0) & (F.col("before.last_close") > 0))
    gain = numeric.percent_diff_double("last_close", "before.last_close")
    is_winner = F.col("before.weekly_gain").isNotNull() & (F.col("before.rank_in_week") <= top)
    gains = held.select("year_week", F.col("before.year_week").alias("week_before"), gain.alias("gain"), F.when(is_winner, gain).alias("winner_gain"))
    by_week = weeks.join(gains, ["year_week", "week_before"], "left").groupBy("year_week").agg(
        F.count("winner_gain").alias("winners"), F.avg("winner_gain").alias("winners_gain"), F.avg("gain").alias("market_gain")
    )
    grown = lambda name: (F.product(1 + F.coalesce(name, F.lit(0.0)) / 100).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - 1) * 100
    return by_week.withColumns({"winners_total": grown("winners_gain"), "market_total": grown("market_gain")})


def first_place_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many year-weeks each symbol ranked first in (shared first places included)."""
    r = weekly_ranking_by_year(spark, source_dir)
    first = (F.col("rank_in_week") == 1) & F.col("weekly_gain").isNotNull()
    g = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("weeks"), F.count(F.when(first, F.lit(1))).alias("first_places")
    )
    return g.withColumn("share", F.col("first_places").cast("double") / F.col("weeks"))


def rank_change_week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each symbol's weekly rank next to its rank in its own previous ranked week."""
    r = weekly_ranking_by_year(spark, source_dir)
    w = Window.partitionBy("symbol").orderBy("year_week")
    out = r.withColumns({"prev_week": F.lag("year_week").over(w), "prev_rank": F.lag("rank_in_week").over(w)})
    return out.select(
        "year_week",
        "symbol",
        "rank_in_week",
        "prev_week",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank_in_week")).alias("rank_change"),
    )


def best_week_per_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each symbol's year-week of greatest gain (earliest on a tie), with its count of gained weeks."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    g = periods.period_gains(bars, calendar.year_week("date"), "year_week").where(F.col("gain_exact").isNotNull())
    g = g.withColumn("key", numeric.relative_change_key("last_close", "first_close"))
    best = g.groupBy("symbol").agg(
        F.min_by(F.struct("year_week", "gain_exact"), F.struct(-F.col("key.places"), -F.col("key.further"), F.col("year_week"))).alias("b"),
        F.count(F.lit(1)).alias("weeks"),
    )
    return best.select(
        "symbol", F.col("b.year_week").alias("year_week"), F.col("b.gain_exact").cast("double").alias("weekly_gain"), "weeks"
    )


def monthly_gain_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank symbols within each calendar month by gain from first to last stored close."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    g = periods.period_gains(bars, calendar.year_month("date"), "month")
    g = g.withColumn("key", numeric.relative_change_key("last_close", "first_close"))
    g = periods.rank_in_period(g, "month", "key", "rank_in_month")
    return g.select(
        "month", "symbol", F.col("gain_exact").cast("double").alias("gain"), F.col("rank_in_month").cast("int")
    )


def daily_movers_rank(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Per trading date, the symbols ranked in the top ``top`` by day-over-day change.

    Ranking is exact (on the decimal change). The ``rank <= top`` filter turns
    into a ``WindowGroupLimit`` before and after the exchange by date, so each
    date's group carries at most ``top`` rows (plus ties) per input partition.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    prev = F.lag("price").over(windows.symbol_window())
    chg = bars.withColumns(
        {"pct_change": numeric.percent_diff_double(F.col("price"), prev), "_exact": numeric.relative_change(F.col("price"), prev)}
    ).where(F.col("_exact").isNotNull())
    ranked = chg.withColumn("rank_in_day", F.rank().over(Window.partitionBy("date").orderBy(F.col("_exact").desc())))
    return ranked.where(F.col("rank_in_day") <= top).select(
        "date", "symbol", "pct_change", F.col("rank_in_day").cast("int").alias("rank_in_day")
    )


# -- distributions (approximate, mergeable sketches) ---------------------------

QUANTILE_ACCURACY = 10000


def daily_change_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, approximate 10th, 50th and 90th percentiles of day-over-day change.

    ``percentile_approx`` is a mergeable sketch with partial aggregation; its
    rank error is at most ``n / QUANTILE_ACCURACY``.
    """
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    chg = windows.with_daily_change(bars).where(F.col("pct_change").isNotNull())
    q = F.percentile_approx("pct_change", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    g = chg.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("date", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])])


def weekly_gain_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year-week, approximate quartiles of symbols' unrounded weekly gains."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    g = periods.period_gains(bars, calendar.year_week("date"), "year_week")
    g = g.select("year_week", F.col("gain_exact").cast("double").alias("gain")).where(F.col("gain").isNotNull())
    q = F.percentile_approx("gain", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = g.groupBy("year_week").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("year_week", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["q1", "q2", "q3"])])


# -- table profile and data quality ---------------------------------------------


def symbol_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per symbol: span, rows, first and last non-NULL close, total gain, price range."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price")
    priced_date = F.when(F.col("price").isNotNull(), F.col("date"))
    g = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("price", priced_date).alias("first_close"),
        F.max_by("price", priced_date).alias("last_close"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return g.select(
        "symbol",
        "rows",
        "first_date",
        "last_date",
        "first_close",
        "last_close",
        numeric.percent_diff_exact("last_close", "first_close").cast("double").alias("total_gain"),
        "min_price",
        "max_price",
    )


def store_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per symbol and calendar year, the unit in which the store is laid out."""
    bars = _bars(spark, source_dir).select("symbol", "date", "price").withColumn("year", F.year("date"))
    return bars.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("null_prices"),
    )


def store_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that break the table's key: NULL parts or repeated (symbol, date) pairs."""
    from pricebars.operators import quality

    return quality.key_audit(_bars(spark, source_dir))


def bar_sanity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored bars whose prices are missing or inconsistent with each other."""
    from pricebars.operators import quality

    return quality.bar_problems(_bars(spark, source_dir))


def gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekdays missing from each symbol's history between its first and last stored day."""
    from pricebars.operators import quality

    return quality.missing_weekdays(_bars(spark, source_dir).select("symbol", "date"))


def watchlist_staleness(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each listed symbol, how many days its history lags the newest stored day.

    The newest stored day is a scalar subquery, so the per-symbol aggregate
    and the watchlist join stay the only shuffles.
    """
    bars = _bars(spark, source_dir).select("symbol", "date")
    newest = bars.agg(F.max("date")).scalar()
    last = bars.groupBy("symbol").agg(F.max("date").alias("last_date"))
    listed = tables.read_watchlist(spark, source_dir).where(F.col("removed_on").isNull()).select("symbol")
    out = listed.join(last, "symbol", "left")
    return out.select(
        "symbol",
        "last_date",
        F.datediff(newest, F.col("last_date")).cast("int").alias("days_behind"),
        F.col("last_date").isNull().alias("never_loaded"),
    )


# -- ad hoc SQL ---------------------------------------------------------------

# The name under which the price table is registered for ad hoc SQL.
STORE_VIEW = "stocks"

# The default query: how widely each symbol's closes have ranged in each year.
YEARLY_RANGE_SQL = """
SELECT symbol, year(date) AS year, min(price) AS lowest, max(price) AS highest, count(price) AS closes
FROM stocks
GROUP BY symbol, year(date)
"""


def query_store(spark: SparkSession, bars: DataFrame, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over ``bars`` registered as ``stocks``, with optional named parameters."""
    bars.createOrReplaceTempView(STORE_VIEW)
    return spark.sql(sql, args=args or None)


def sql_over_store(spark: SparkSession, source_dir: str, sql: str = YEARLY_RANGE_SQL, args: dict | None = None) -> DataFrame:
    """Ad hoc SQL over the stored price table (by default, each symbol's yearly price range)."""
    return query_store(spark, _bars(spark, source_dir), sql, args)
