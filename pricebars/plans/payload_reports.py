"""Reports over the landing area of fetch attempts and the run log.

Each function takes ``(spark, source_dir)`` and reads ``payloads`` (and, where
needed, ``runs``, ``watchlist`` or ``price_history``) with explicit schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions import calendar
from pricebars.functions import payload as pf
from pricebars.operators import counting, daily_quota
from pricebars.operators import payloads as ops
from pricebars.sources import schemas, tables

LATE_AFTER_SECONDS = 86_400


def _payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_payloads(spark, source_dir)


def classify_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every landed attempt ``ok``, ``bad_bar``, ``no_series``, ``malformed`` or ``http_error``."""
    return ops.classify_payloads(_payloads(spark, source_dir))


def payload_error_note(spark: SparkSession, source_dir: str) -> DataFrame:
    """The provider's failure reason for each attempt whose body has no daily series."""
    return ops.error_notes(_payloads(spark, source_dir))


def dedupe_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts that landed more than once, collapsed to their first landing."""
    return ops.dedupe_landings(_payloads(spark, source_dir))


def resolve_attempts(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Per run and requested symbol, the first usable response within the retry allowance."""
    return ops.resolve_attempts(_payloads(spark, source_dir), retries)


def refetch_list(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Run symbols with no usable response after all allowed retries, with the last status and note."""
    r = ops.resolve(ops.attempt_outcomes(_payloads(spark, source_dir)), retries)
    return r.where(F.col("outcome") == "failed").select(
        "run_id",
        "symbol",
        "last_status",
        F.when(F.col("last_status") == pf.NO_SERIES, F.col("last_note")).alias("last_note"),
    )


def parse_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ok response flattened into typed daily bars tagged with the requested symbol."""
    return ops.parse_bars(_payloads(spark, source_dir))


def bad_bar_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each defective daily entry inside responses that otherwise carry a series."""
    return ops.bad_entries(_payloads(spark, source_dir))


def latest_bar_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """All parsed bars reduced to one per symbol and day, the last write winning."""
    return ops.latest_bar_per_key(_payloads(spark, source_dir))


def rows_per_symbol(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Bars each accepted symbol contributes in each run (inserts and overwrites alike)."""
    r = ops.resolve(ops.attempt_outcomes(_payloads(spark, source_dir)), retries)
    return r.where(F.col("outcome") == pf.OK).select("run_id", "symbol", F.col("n_bars").cast("long").alias("rows"))


def run_summary(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Per run: symbols requested and loaded, failures and bars written."""
    r = ops.resolve(ops.attempt_outcomes(_payloads(spark, source_dir)), retries)
    return summarize_runs(r)


def summarize_runs(resolved: DataFrame) -> DataFrame:
    """Per-run tally from resolved requests: symbols, loaded, failed and rows."""
    ok = F.col("outcome") == pf.OK
    g = resolved.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(ok, F.lit(1))).alias("loaded"),
        F.coalesce(F.sum(F.when(ok, F.col("n_bars"))), F.lit(0)).cast("long").alias("rows"),
    )
    return g.select("run_id", "symbols", "loaded", (F.col("symbols") - F.col("loaded")).alias("failed"), "rows")


def run_status_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, distinct attempts counted by response status, plus throttling answers."""
    o = ops.attempt_outcomes(_payloads(spark, source_dir))
    counts = [F.count(F.when(F.col("status") == s, F.lit(1))).alias(s) for s in pf.STATUSES]
    g = o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"), *counts, F.count(F.when(F.col("throttled"), F.lit(1))).alias("throttled")
    )
    return g.select("run_id", "attempts", "ok", "bad_bar", "no_series", "malformed", "http_error", "throttled")


def run_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run log joined to its landed attempts: duration, unfinished and empty runs."""
    attempts = (
        _payloads(spark, source_dir)
        .select("run_id", "symbol", "attempt")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("symbol").alias("symbols"))
    )
    runs = tables.read_runs(spark, source_dir)
    out = runs.join(attempts, "run_id", "left").fillna(0, ["attempts", "symbols"])
    duration = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    state = (
        F.when(F.col("finished_at").isNull(), F.lit("unfinished"))
        .when(F.col("attempts") == 0, F.lit("empty"))
        .otherwise(F.lit("done"))
    )
    return out.select(
        "run_id",
        "flow",
        "requested",
        "attempts",
        "symbols",
        (duration / F.lit(1_000_000.0)).alias("duration_s"),
        state.alias("state"),
    )


def error_note_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each provider failure note occurs, over how many symbols, and when."""
    o = ops.attempt_outcomes(_payloads(spark, source_dir)).where(F.col("status") == pf.NO_SERIES)
    return o.groupBy("note").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def attempt_distribution(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Per symbol: requests, failures, retried requests, mean attempts and highest attempt landed."""
    p = _payloads(spark, source_dir)
    r = ops.resolve(ops.attempt_outcomes(p), retries)
    per_symbol = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") == "failed", F.lit(1))).alias("failed"),
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retried"),
        F.avg(F.col("attempts").cast("double")).alias("mean_attempts"),
    )
    highest = p.groupBy("symbol").agg(F.max("attempt").alias("max_attempt"))
    return per_symbol.join(highest, "symbol").select(
        "symbol", "requests", "failed", "retried", "mean_attempts", "max_attempt"
    )


def unknown_symbol_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested symbol texts not on the watchlist, with the listed symbol they normalize to.

    Listed symbols' rows are set aside before any body is parsed.
    """
    p = _payloads(spark, source_dir)
    listed = tables.read_watchlist(spark, source_dir).select("symbol")
    rows = p.join(listed, "symbol", "left_anti")
    per_text = ops.classify_payloads(rows).groupBy("symbol").agg(
        F.count_distinct("run_id").alias("requests"),
        F.max(F.col("status") == pf.OK).alias("ever_ok"),
    )
    normalized = F.upper(F.regexp_replace(F.col("symbol"), r"^\s+|\s+$", ""))
    aliases = listed.select(F.col("symbol").alias("listed_as"), F.col("symbol").alias("_norm"))
    matched = per_text.withColumn("_norm", normalized).join(aliases, "_norm", "left")
    out = matched.groupBy("symbol", "requests", "ever_ok").agg(F.min("listed_as").alias("listed_as"))
    return out.select("symbol", "requests", "listed_as", "ever_ok")


def late_landing_report(spark: SparkSession, source_dir: str, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows that landed more than ``late_after_s`` seconds after they were fetched.

    ``newer_runs`` counts the later runs of the same symbol text that had
    already landed a row before this one: per symbol, the runs with a greater
    id whose first landing is earlier. That is a two-sided count, done with
    :func:`counting.count_dominated` over one point per (symbol, run), so no
    late row is paired with every run of its symbol.
    """
    p = _payloads(spark, source_dir).select("run_id", "symbol", "attempt", "fetched_at", "landed_at")
    micros = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    late = p.where(micros > F.lit(late_after_s * 1_000_000)).select(
        "run_id", "symbol", "attempt", "landed_at", F.floor(micros / 1_000_000).cast("long").alias("delay_s"),
        F.col("landed_at").alias("at"),
    )
    points = p.groupBy("symbol", "run_id").agg(F.min("landed_at").alias("at"))
    counted = counting.count_dominated(points, late, ["symbol"], "run_id", "at", "newer_runs")
    return counted.select(
        "run_id", "symbol", "attempt", "landed_at", "delay_s", F.coalesce(F.col("newer_runs"), F.lit(0)).alias("newer_runs")
    )


def revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbol-days whose close differs between responses, with earliest and latest value."""
    bars = ops.parse_bars(_payloads(spark, source_dir))
    order = F.struct("run_id", "attempt")
    g = bars.groupBy("symbol", "date").agg(
        (F.count_distinct("price") + F.max(F.col("price").isNull().cast("int"))).alias("versions"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.count_distinct("run_id").alias("runs"),
    )
    return g.where(F.col("versions") > 1).select(
        "symbol", "date", F.col("versions").cast("long"), "first_price", "last_price", "runs"
    )


def bar_versions(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Every version of every daily bar, with the runs between which it held.

    A version begins at the first run that reports the day and at each run
    whose prices differ from the run before; the last one has no ``to_run``.
    """
    bars = ops.resolved_bars(_payloads(spark, source_dir), retries)
    by_run = Window.partitionBy("symbol", "date").orderBy("run_id")
    prices = F.struct(*schemas.PRICE_COLUMNS)
    begins = F.lag("run_id").over(by_run).isNull() | ~prices.eqNullSafe(F.lag(prices).over(by_run))
    versions = bars.withColumn("begins", begins).where("begins")
    return versions.select(
        "symbol", "date", F.col("run_id").alias("from_run"), F.lead("run_id").over(by_run).alias("to_run"), *schemas.PRICE_COLUMNS
    )


def approx_symbols_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct symbol texts requested per fetch day, with the exact number of attempts.

    The symbol count is computed exactly, in two partially aggregated steps
    (distinct day-symbol pairs, then a count per day). A sketch such as
    HyperLogLog cannot promise a 5% bound on days with only a few symbols,
    where one register collision is already 20%; the distinct pairs per day are
    bounded by the provider's daily quota, so the exact count stays cheap.
    """
    p = _payloads(spark, source_dir).select("symbol", calendar.date_of("fetched_at").alias("fetch_day"))
    pairs = p.groupBy("fetch_day", "symbol").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("n").cast("long").alias("attempts")
    )


def resolved_payload_span(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """For each resolved ok response: its span of days and how it relates to the stored history."""
    stored = tables.read_price_history(spark, source_dir).groupBy("symbol").agg(F.max("date").alias("stored_last"))
    j = ops.resolved_bars(_payloads(spark, source_dir), retries, stored)
    newer = F.col("stored_last").isNull() | (F.col("date") > F.col("stored_last"))
    return j.groupBy("run_id", "symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.first("stored_last").alias("stored_last"),
        F.count(F.when(newer, F.lit(1))).alias("new_bars"),
    )


def fetch_plan(spark: SparkSession, source_dir: str, quota: int = 25, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """On which day to fetch each listed symbol under the provider's daily quota, the stalest first.

    A symbol takes as many requests as its latest run needed, so that there is room for retries.
    """
    stored = tables.read_price_history(spark, source_dir).groupBy("symbol").agg(F.max("date").alias("last_date"))
    resolved = ops.resolve_attempts(_payloads(spark, source_dir), retries)
    needed = resolved.groupBy("symbol").agg(F.max_by("attempts", "run_id").alias("attempts"))
    listed = tables.read_watchlist(spark, source_dir).where(F.col("removed_on").isNull()).select("symbol")
    rows = listed.join(stored, "symbol", "left").join(needed, "symbol", "left")
    rows = rows.select("symbol", "last_date", F.greatest(F.coalesce("attempts", F.lit(1)), F.lit(1)).alias("requests"))
    planned = daily_quota.plan_days(daily_quota.with_position(rows, ["last_date", "symbol"]), quota)
    return planned.select("symbol", "last_date", "requests", F.col("position").cast("long"), F.col("plan_day").cast("long"))
