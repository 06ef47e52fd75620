"""Daily changes and trailing averages of all bars, stored and brought up to date after each load.

A changed bar alters its own row and the few rows of its symbol whose windows
reach back to it. An update therefore computes only the changed symbols, in
the changed years and as far beyond as those windows go; other years are
neither read nor written. It can list every figure that it alters, for those
who have already used the earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.operators import payloads, windows
from pricebars.sources import schemas
from pricebars.sources import store as st
from pricebars.sources import tables

#: How many earlier rows the longest window, the seven-row average, reads.
REACH = 6
VALUES = ["close_price", "prev_close", "pct_change", "moving_avg_5d", "moving_avg_7d"]
#: What the change and the seven-row average were computed from, so that two of either can be compared exactly.
EXACT = T.StructType(
    [T.StructField("price", schemas.PRICE), T.StructField("prev_price", schemas.PRICE)]
    + [T.StructField("total_7d", T.DecimalType(28, 4)), T.StructField("counted_7d", T.IntegerType())]
)
STORED = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(name, T.DoubleType()) for name in VALUES]
    + EXACT.fields
    + [T.StructField(st.PARTITION, T.IntegerType())]
)
ALTERED = "symbol string, date date, is_new boolean, old_change double, new_change double, old_avg double, new_avg double"


def trends(bars: DataFrame) -> DataFrame:
    """Change against the previous row and five- and seven-row averages for every bar."""
    rows = windows.with_daily_change(bars.select("symbol", "date", "price"))
    rows = windows.with_moving_average(windows.with_moving_average(rows, 5), 7)
    rows = windows.with_previous_value(rows, out="prev_price")
    last_seven = windows.symbol_window().rowsBetween(-REACH, 0)
    rows = rows.withColumns({"total_7d": F.sum("price").over(last_seven), "counted_7d": F.count("price").over(last_seven).cast("int")})
    return st.with_year(rows.select("symbol", "date", *VALUES, *EXACT.names))


def trend_table(spark: SparkSession, path: str) -> st.YearTable:
    """The stored report at ``path``, which :func:`build` fills."""
    return st.YearTable(spark, path, stored=STORED)


def build(report: st.YearTable, prices: st.PriceStore) -> None:
    """Compute the report anew from the whole price table."""
    trends(prices.read()).write.mode("overwrite").partitionBy(st.PARTITION).parquet(report.path)


def altered_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the report ``after`` a load that are new or whose change or seven-row average differs from ``before``.

    Fractions of stored decimals are compared by cross-multiplication, so no
    difference is lost to rounding and none comes from it. NULL differs from
    any figure, but not from NULL. Removed bars are not listed.
    """
    old, new = (lambda name: F.col(f"old.{name}")), (lambda name: F.col(f"new.{name}"))
    narrow = lambda count: count.cast("decimal(1,0)")

    def differs(figure: str, crossed: Column) -> Column:
        return F.when(old(figure).isNull() | new(figure).isNull(), old(figure).isNull() != new(figure).isNull()).otherwise(crossed)

    change = differs("pct_change", new("price") * old("prev_price") != old("price") * new("prev_price"))
    average = differs("moving_avg_7d", new("total_7d") * narrow(old("counted_7d")) != old("total_7d") * narrow(new("counted_7d")))
    is_new = old("symbol").isNull()
    both = after.alias("new").join(before.alias("old"), schemas.KEY, "left")
    return both.where(is_new | change | average).select(
        *schemas.KEY, is_new.alias("is_new"),
        old("pct_change").alias("old_change"), new("pct_change").alias("new_change"),
        old("moving_avg_7d").alias("old_avg"), new("moving_avg_7d").alias("new_avg"),
    )


def update(report: st.YearTable, prices: st.PriceStore, changed: DataFrame, altered: str | None = None) -> list[int]:
    """Bring the report up to date after a load that added, changed or removed the keys ``changed``.

    Returns the years it rewrote. Updating again for the same keys changes
    nothing, so a load and its update can be repeated after a failure.
    ``altered`` is a folder for this load's :func:`altered_figures`. They are
    listed before the report changes, and a list that is complete is kept when
    the update is repeated. :func:`read_altered` reads them.
    """
    report.recover()
    changed = st.checkpointed(st.with_year(changed.select("symbol", "date")).select("symbol", st.PARTITION).distinct())
    rewritten = []
    for first, last in _spans(sorted(row[0] for row in changed.select(st.PARTITION).distinct().collect())):
        symbols = changed.where(F.col(st.PARTITION).between(first, last)).select("symbol").distinct()
        years = [*range(first, last + 1), *_reached(prices, last, 1, symbols)]
        bars = prices.read_years([*_reached(prices, first, -1, symbols), *years]).join(symbols, "symbol", "left_semi")
        held = report.read_years(years)
        fresh = trends(bars).where(F.col(st.PARTITION).isin(years))
        if altered and not st.is_written(report.spark, f"{altered}/since={first}"):
            fresh = st.checkpointed(fresh)
            altered_figures(held.join(symbols, "symbol", "left_semi"), fresh).write.mode("overwrite").parquet(f"{altered}/since={first}")
        others = st.with_year(held.join(symbols, "symbol", "left_anti"))
        report.replace_years(others.unionByName(fresh), years)
        rewritten += years
    return sorted(set(rewritten))


def read_altered(spark: SparkSession, altered: str) -> DataFrame:
    """The figures that one load altered, from the folder given to :func:`update`; none if it changed no year."""
    if not st.exists_at(spark, altered):
        return spark.createDataFrame([], ALTERED)
    return spark.read.schema(ALTERED).parquet(altered).drop("since")


def _spans(years: list[int]) -> list[tuple[int, int]]:
    """First and last year of each run of consecutive years."""
    firsts = [year for year in years if year - 1 not in years]
    lasts = [year for year in years if year + 1 not in years]
    return list(zip(firsts, lasts))


def _reached(prices: st.PriceStore, edge: int, step: int, symbols: DataFrame) -> list[int]:
    """The years after (``step`` 1) or before (-1) ``edge`` that hold the ``REACH`` nearest bars of each symbol.

    The next year mostly does. Only where a symbol has too few bars there,
    the symbols of all years on that side are looked through.
    """
    beyond = sorted((year for year in prices.years() if (year - edge) * step > 0), key=lambda year: abs(year - edge))
    if not beyond:
        return []
    held = lambda years: st.with_year(prices.read_years(years)).join(symbols, "symbol", "left_semi").groupBy("symbol", st.PARTITION).count()
    if symbols.join(held(beyond[:1]).where(F.col("count") >= REACH), "symbol", "left_anti").isEmpty():
        return beyond[:1]
    away = F.abs(F.col(st.PARTITION) - edge)
    nearer = F.sum("count").over(Window.partitionBy("symbol").orderBy(away).rowsBetween(Window.unboundedPreceding, -1))
    needed = held(beyond).select(away.alias("away"), F.coalesce(nearer, F.lit(0)).alias("nearer")).where(F.col("nearer") < REACH)
    farthest = needed.agg(F.max("away")).first()[0] or 0
    return [year for year in beyond if abs(year - edge) <= farthest]


def _load_all(spark: SparkSession, source_dir: str, folder: str) -> None:
    """Build the report over a copy of the stored prices, load all responses and update it, all in ``folder``."""
    prices = st.PriceStore(spark, f"{folder}/price_table").load_initial(tables.read_price_history(spark, source_dir))
    report = trend_table(spark, f"{folder}/trends")
    build(report, prices)
    batch = st.checkpointed(payloads.latest_bar_per_key(tables.read_payloads(spark, source_dir)))
    prices.merge(batch)
    update(report, prices, batch, altered=f"{folder}/altered")


def trends_after_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored report of changes and averages once all responses are loaded."""
    folder = st.new_job_folder(spark, "trends-after-load")
    _load_all(spark, source_dir, folder)
    return spark.read.schema(STORED).parquet(f"{folder}/trends").select("symbol", "date", *VALUES)


def report_changes_after_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every figure of the stored report that loading all responses adds or alters, with the one it replaces."""
    folder = st.new_job_folder(spark, "report-changes")
    _load_all(spark, source_dir, folder)
    return read_altered(spark, f"{folder}/altered")
