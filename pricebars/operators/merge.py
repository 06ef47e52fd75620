"""Comparing and overlaying a batch of bars onto a stored table, keyed by (symbol, date)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.functions import numeric
from pricebars.sources import schemas


def overlay(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose key is not in ``batch``, plus every batch row (the batch wins)."""
    batch = batch.select(*schemas.BAR_COLUMNS)
    kept = stored.select(*schemas.BAR_COLUMNS).join(batch.select(*schemas.KEY), schemas.KEY, "left_anti")
    return kept.unionByName(batch)


def _differs(left: str, right: str, columns: list[str]) -> Column:
    return F.exists(
        F.array(*[~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]), lambda x: x
    )


def change_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per symbol: batch keys inserted, changed or unchanged, and stored keys kept."""
    s = stored.select(*schemas.BAR_COLUMNS).withColumn("_s", F.lit(True)).alias("s")
    b = batch.select(*schemas.BAR_COLUMNS).withColumn("_b", F.lit(True)).alias("b")
    j = s.join(b, [F.col("s.symbol") == F.col("b.symbol"), F.col("s.date") == F.col("b.date")], "full_outer")
    both = F.col("s._s").isNotNull() & F.col("b._b").isNotNull()
    changed = both & _differs("s", "b", schemas.PRICE_COLUMNS)
    g = j.groupBy(F.coalesce(F.col("b.symbol"), F.col("s.symbol")).alias("symbol")).agg(
        F.count(F.when(F.col("s._s").isNull(), F.lit(1))).alias("inserted"),
        F.count(F.when(changed, F.lit(1))).alias("changed"),
        F.count(F.when(both & ~changed, F.lit(1))).alias("unchanged"),
        F.count(F.when(F.col("b._b").isNull(), F.lit(1))).alias("kept"),
    )
    return g


def corrections(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored closes that ``batch`` revises (NULL-safe), with old and new values and the revising run."""
    s = stored.select("symbol", "date", F.col("price").alias("old_price"))
    b = batch.select("symbol", "date", F.col("price").alias("new_price"), "run_id")
    j = s.join(b, schemas.KEY).where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    return j.select(
        "symbol",
        "date",
        "old_price",
        "new_price",
        "run_id",
        numeric.percent_diff_exact("new_price", "old_price").cast("double").alias("pct_revision"),
    )


def reconcile(stored: DataFrame, reference: DataFrame) -> DataFrame:
    """Per symbol: keys equal on both sides, keys that differ, keys only in the reference, keys only stored."""
    s = stored.select(*schemas.BAR_COLUMNS).withColumn("_s", F.lit(True)).alias("s")
    r = reference.select(*schemas.BAR_COLUMNS).withColumn("_r", F.lit(True)).alias("r")
    j = s.join(r, [F.col("s.symbol") == F.col("r.symbol"), F.col("s.date") == F.col("r.date")], "full_outer")
    both = F.col("s._s").isNotNull() & F.col("r._r").isNotNull()
    differs = both & _differs("s", "r", schemas.PRICE_COLUMNS)
    return j.groupBy(F.coalesce(F.col("r.symbol"), F.col("s.symbol")).alias("symbol")).agg(
        F.count(F.when(both & ~differs, F.lit(1))).alias("same"),
        F.count(F.when(differs, F.lit(1))).alias("differs"),
        F.count(F.when(F.col("s._s").isNull(), F.lit(1))).alias("only_payloads"),
        F.count(F.when(F.col("r._r").isNull(), F.lit(1))).alias("only_store"),
    )
