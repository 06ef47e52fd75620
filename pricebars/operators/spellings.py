"""Bars loaded under mistyped symbols, folded into the symbols of the watchlist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.sources import schemas

WHITE_SPACE = " \t\r\n"


def plain(symbol: Column) -> Column:
    """A symbol without white space at its ends, in upper case."""
    return F.upper(F.btrim(symbol, F.lit(WHITE_SPACE)))


def with_listed_symbol(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``bars`` with the listed ``symbol``, and the original text as ``spelling``.

    A symbol on the list stays. Others become the listed one that is equal
    without white space at the ends and in upper case, the least if there are
    several, or stay if there is none. Each distinct text is looked up once,
    and the changes, far fewer than the bars, are joined back.
    """
    listed = watchlist.select("symbol").distinct()
    targets = listed.groupBy(plain(F.col("symbol")).alias("plain")).agg(F.min("symbol").alias("listed"))
    unlisted = bars.select("symbol").distinct().join(listed, "symbol", "left_anti")
    changes = unlisted.withColumn("plain", plain(F.col("symbol"))).join(targets, "plain").select(F.col("symbol").alias("spelling"), "listed")
    return bars.withColumnRenamed("symbol", "spelling").join(changes, "spelling", "left").withColumn("symbol", F.coalesce("listed", "spelling")).drop("listed")


def merge_spellings(bars: DataFrame) -> DataFrame:
    """One bar per symbol and day from the rows of :func:`with_listed_symbol`, all four prices from one row.

    The latest run wins, and rows without a run are older than all. Of equal
    ones, the row spelled like the symbol wins, then the least spelling.
    """
    order = F.struct(F.col("run_id").isNull(), -F.col("run_id"), F.col("spelling") != F.col("symbol"), "spelling")
    merged = bars.groupBy(*schemas.KEY).agg(F.min_by(F.struct(*schemas.PRICE_COLUMNS), order).alias("bar"))
    return merged.select(*schemas.KEY, "bar.*")
