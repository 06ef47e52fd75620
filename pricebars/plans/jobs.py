"""Load jobs and table writers: they change the keyed price table.

Library entry points take DataFrames and a :class:`PriceStore`; the
``(spark, source_dir)`` functions below start a fresh copy of the stored
price table in a new job folder under the session's shared work root, apply
the job, and return what was written, read back from storage.

Every job parses response bodies once into a narrow staged table (one row per
landing plus one per series entry), from which both the retry resolution and
the bars are read. Applying the runs in increasing ``run_id`` order is
computed in one pass: the bar of the greatest run wins per key, which is the
state sequential loading leaves.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions import payload as pf
from pricebars.operators import merge, spellings
from pricebars.operators import payloads as ops
from pricebars.plans import price_reports
from pricebars.sources import store as st
from pricebars.sources import tables
from pricebars.streaming import landing

log = logging.getLogger(__name__)

#: How many failures a load writes to the log; all of them are in its report.
LOGGED_FAILURES = 20

#: How many response files are read in one go; the driver holds the paths of so many.
FILES_AT_ONCE = 50_000

LOADED = "loaded"
FAILED = "failed"


class RunFailed(RuntimeError):
    """A strict load found an unusable symbol in a run and wrote nothing for it."""


@contextmanager
def staged_responses(spark: SparkSession, payloads: DataFrame) -> Iterator[DataFrame]:
    """Parse bodies once and keep the narrow result in the shared folder until the block ends."""
    path = st.new_job_folder(spark, "landed")
    try:
        ops.explode_landed(payloads).write.mode("errorifexists").parquet(path)
        yield spark.read.parquet(path)
    finally:
        st.remove_job_folder(spark, path)


def _request_bars(landed: DataFrame, requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The batch that loading the given (run_id, symbol, attempt) requests in order writes.

    Entries of other attempts are set aside before anything is reduced.
    """
    entries = landed.where(F.col("date_text").isNotNull())
    return ops.latest_entries(entries.join(requests.select(*ops.ATTEMPT_KEY), ops.ATTEMPT_KEY, "left_semi"), keep)


def strict_plan(landed: DataFrame, retries: int | Column = ops.DEFAULT_RETRIES):
    """The all-or-nothing flow: (per-run report, batch of bars to write).

    A run is ``loaded`` only if every symbol it requested resolved ``ok``
    within the retry allowance; otherwise it writes nothing.
    """
    resolved = ops.resolve(ops.outcomes_of(landed), retries)
    runs = resolved.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.bool_and(F.col("outcome") == pf.OK).alias("_all_ok"),
        F.coalesce(F.sum("n_bars"), F.lit(0)).cast("long").alias("_rows"),
    )
    report = runs.select(
        "run_id",
        F.when(F.col("_all_ok"), F.lit(LOADED)).otherwise(F.lit(FAILED)).alias("outcome"),
        "symbols",
        F.when(F.col("_all_ok"), F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("rows_written"),
    )
    accepted = resolved.join(runs.where("_all_ok").select("run_id"), "run_id", "left_semi").select(
        "run_id", "symbol", F.col("resolved_attempt").alias("attempt")
    )
    batch = _request_bars(landed, accepted)
    return report, batch


def lenient_plan(landed: DataFrame, requests: DataFrame):
    """The skipping flow with no retries: (per-request report, batch of bars to write).

    Only attempt 1 of each (run_id, symbol) counts; a symbol whose first
    attempt is unusable is skipped and reported, the others load.
    """
    first = ops.outcomes_of(landed).where(F.col("attempt") == 1).select("run_id", "symbol", "status", "n_bars")
    report = requests.join(first, ops.REQUEST_KEY, "left").select(
        "run_id",
        "symbol",
        F.coalesce(F.col("status"), F.lit("no_attempt")).alias("status"),
        F.when(F.col("status") == pf.OK, F.col("n_bars")).otherwise(F.lit(0)).cast("long").alias("rows_written"),
    )
    accepted = first.where(F.col("status") == pf.OK).select("run_id", "symbol", F.lit(1).alias("attempt"))
    batch = _request_bars(landed, accepted)
    return report, batch


def _persist_report(spark: SparkSession, report: DataFrame, job: str) -> DataFrame:
    """``report`` written to a fresh folder of the job, and read back."""
    path = f"{st.new_job_folder(spark, job)}/report"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_strict(spark: SparkSession, payloads: DataFrame, store: st.PriceStore, retries: int = ops.DEFAULT_RETRIES,
                fail_on_error: bool = False) -> DataFrame:
    """Run the strict flow over ``payloads`` into ``store``; returns the per-run report.

    Runs with a failure write nothing. With ``fail_on_error`` any failed run
    raises :class:`RunFailed` before anything is written.
    """
    with staged_responses(spark, payloads) as landed:
        report, batch = strict_plan(landed, retries)
        report = _persist_report(spark, report, "etl-strict")
        if fail_on_error and not report.where(F.col("outcome") == FAILED).isEmpty():
            raise RunFailed(f"nothing was written: {ops.describe_failures(ops.resolve(ops.outcomes_of(landed), retries))}")
        store.merge(batch)
    total = report.agg(F.sum("rows_written")).first()[0] or 0
    log.info("strict load wrote %d rows", total)
    return report


def load_lenient(spark: SparkSession, payloads: DataFrame, store: st.PriceStore) -> DataFrame:
    """Run the skipping flow over ``payloads`` into ``store``; returns the per-request report."""
    requests = payloads.select(*ops.REQUEST_KEY).distinct()
    with staged_responses(spark, payloads) as landed:
        report, batch = lenient_plan(landed, requests)
        report = _persist_report(spark, report, "etl-lenient")
        store.merge(batch, replace_missing=True)
    return report


def ordered_plan(landed: DataFrame, retries: int | Column = ops.DEFAULT_RETRIES):
    """The flow that stops at a run's first failure: (per-run report, batch of bars to write).

    A run takes its symbols in the order in which they were first fetched,
    ties by symbol. Those before its first request without a loadable
    response are loaded; that request ends the run. The first failure of a
    run is the least of its failed places, so no run is sorted.
    """
    placed = landed.groupBy(*ops.REQUEST_KEY).agg(F.struct(F.min("fetched_at").alias("fetched_at"), F.col("symbol")).alias("place"))
    resolved = ops.resolve(ops.outcomes_of(landed), retries).join(placed, ops.REQUEST_KEY)
    failed = F.when(F.col("outcome") != pf.OK, F.col("place"))
    ends = resolved.groupBy("run_id").agg(
        F.min(failed).alias("end"), F.min_by(F.struct("symbol", ops.failure_reason().alias("reason"), ops.failure_note().alias("note")), failed).alias("failure")
    )
    loaded = F.col("end").isNull() | (F.col("place") < F.col("end"))
    requests = resolved.join(ends, "run_id").withColumn("loaded", loaded)
    report = requests.groupBy("run_id").agg(
        F.count_if("loaded").alias("loaded_symbols"),
        F.coalesce(F.sum(F.when(F.col("loaded"), F.col("n_bars"))), F.lit(0)).cast("long").alias("rows_written"),
        F.any_value("failure").alias("failure"),
    )
    report = report.select("run_id", "loaded_symbols", "rows_written", F.col("failure.symbol").alias("failed_symbol"), "failure.reason", "failure.note")
    return report, _request_bars(landed, requests.where("loaded").select("run_id", "symbol", F.col("resolved_attempt").alias("attempt")))


def load_in_order(spark: SparkSession, payloads: DataFrame, store: st.PriceStore, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Load each run symbol by symbol until its first failure; returns the per-run report.

    Symbols loaded before a failure stay loaded, and the next run goes ahead.
    The report names the symbol that ended a run, the reason and the
    provider's note. Loading the same responses again changes nothing.
    """
    with staged_responses(spark, payloads) as landed:
        report, batch = ordered_plan(landed, retries)
        report = _persist_report(spark, report, "load-in-order")
        store.merge(batch)
    for row in report.where("failed_symbol is not null").orderBy("run_id").limit(LOGGED_FAILURES).collect():
        log.warning("run %d ended at %s: %s %s", row.run_id, row.failed_symbol, row.reason, row.note or "")
    return report


def replay_runs(spark: SparkSession, payloads: DataFrame, runs: DataFrame, store: st.PriceStore) -> DataFrame:
    """Replay every logged run by its own flow and retry allowance; returns the per-run report.

    ``current`` runs are all-or-nothing with their own retries; ``legacy`` runs
    take attempt 1 only and skip unusable symbols. Payload rows of runs
    missing from the log are ignored.
    """
    runs = runs.select("run_id", "flow", "retries")
    with staged_responses(spark, payloads.join(runs.select("run_id"), "run_id", "left_semi")) as landed:
        report, batch = replay_plan(landed, runs)
        report = _persist_report(spark, report, "load-all-runs")
        store.merge(batch)
    return report


def replay_plan(landed: DataFrame, runs: DataFrame):
    """Every logged run by its own flow: (per-run report, batch of bars to write)."""
    outcomes = ops.outcomes_of(landed).join(runs, "run_id")
    current = outcomes.where(F.col("flow") == "current")
    resolved = ops.resolve(current, F.col("retries"))
    run_ok = resolved.groupBy("run_id").agg(F.bool_and(F.col("outcome") == pf.OK).alias("_all_ok"))
    current_written = resolved.join(run_ok, "run_id").select(
        "run_id", "symbol", F.col("resolved_attempt").alias("attempt"), "n_bars",
        (F.col("_all_ok") & (F.col("outcome") == pf.OK)).alias("written"),
    )
    legacy = outcomes.where(F.col("flow") == "legacy")
    legacy_requests = legacy.select(*ops.REQUEST_KEY).distinct()
    legacy_first = legacy.where(F.col("attempt") == 1).select("run_id", "symbol", "status", "n_bars")
    legacy_written = legacy_requests.join(legacy_first, ops.REQUEST_KEY, "left").select(
        "run_id", "symbol", F.lit(1).alias("attempt"), "n_bars",
        F.coalesce(F.col("status") == pf.OK, F.lit(False)).alias("written"),
    )
    requests = current_written.unionByName(legacy_written)
    report = requests.groupBy("run_id").agg(
        F.count(F.when(F.col("written"), F.lit(1))).alias("loaded_symbols"),
        F.count(F.when(~F.col("written"), F.lit(1))).alias("skipped_symbols"),
        F.coalesce(F.sum(F.when(F.col("written"), F.col("n_bars"))), F.lit(0)).cast("long").alias("rows_written"),
    ).join(runs.select("run_id", "flow"), "run_id")
    report = report.select("run_id", "flow", "loaded_symbols", "skipped_symbols", "rows_written")
    return report, _request_bars(landed, requests.where("written"))


def rebuild_plan(landed: DataFrame, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """The table the kept payloads alone imply: resolved ``ok`` bars, the greatest run winning per key."""
    resolved = ops.resolve(ops.outcomes_of(landed), retries)
    accepted = resolved.where(F.col("outcome") == pf.OK).select(
        "run_id", "symbol", F.col("resolved_attempt").alias("attempt")
    )
    return _request_bars(landed, accepted, keep=[])


# -- (spark, source_dir) jobs ----------------------------------------------------


def _start_store(spark: SparkSession, source_dir: str, job: str) -> st.PriceStore:
    return st.copy_of(spark, tables.read_price_history(spark, source_dir), job)


def load_response_files(
    spark: SparkSession, files: str, store: st.PriceStore, base: DataFrame, state: str, retries: int = ops.DEFAULT_RETRIES
) -> DataFrame | None:
    """Bring ``store`` up to date with the response files saved under ``files`` since the last call.

    The folder is read as a stream (see :func:`~pricebars.sources.tables.stream_response_files`)
    whose progress is kept in ``state``, so each file is loaded once, in
    whatever order they arrive, and a call that died is completed by the
    next. The files are first copied into few large ones in ``state``, from
    which the table is then brought up to date at once. ``base`` is what the table held before any file. Requests without a
    loadable response are skipped; they are logged and returned with their
    reasons. None if no file was ever found.
    """
    responses = tables.stream_response_files(spark, files, FILES_AT_ONCE)
    landing.start_collecting(spark, responses, f"{state}/responses", f"{state}/responses-checkpoint").awaitTermination()
    if not st.exists_at(spark, f"{state}/responses"):
        return None
    collected = landing.read_collected(spark, f"{state}/responses")
    landing.start_refresh(spark, collected, store, base, f"{state}/work", f"{state}/checkpoint", retries).awaitTermination()
    resolved = landing.read_resolved(spark, f"{state}/work", retries)
    return None if resolved is None else quarantine(spark, resolved)


def create_price_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the price table if absent; a second call keeps the stored rows.

    Creates an empty table, loads the stored price history into it, calls
    ``create`` again and returns the table read back.
    """
    store = st.PriceStore(spark, st.new_job_folder(spark, "create-price-table") + "/price_table")
    store.create()
    store.load_initial(tables.read_price_history(spark, source_dir))
    store.create()
    return store.read()


def append_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every parsed bar to the stored table, refusing the whole batch on any key conflict.

    Returns the offending keys; an empty result means the batch was appended.
    """
    store = _start_store(spark, source_dir, "append-bars")
    batch = ops.parse_bars(tables.read_payloads(spark, source_dir))
    return store.append(batch)


def upsert_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the latest bar per key from all payloads into the stored table; returns the merged table."""
    store = _start_store(spark, source_dir, "upsert-bars")
    store.merge(ops.latest_bar_per_key(tables.read_payloads(spark, source_dir)))
    return store.read()


def replace_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace whole stored rows by key with closing-price-only batch rows; returns the table."""
    store = _start_store(spark, source_dir, "replace-bars")
    batch = ops.latest_bar_per_key(tables.read_payloads(spark, source_dir)).select("symbol", "date", "price")
    store.merge(batch, replace_missing=True)
    return store.read()


def upsert_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Before merging: per symbol, batch keys inserted, changed or unchanged, and stored keys kept."""
    batch = ops.latest_bar_per_key(tables.read_payloads(spark, source_dir))
    return merge.change_counts(tables.read_price_history(spark, source_dir), batch)


def corrections_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored close the payloads revise, with old and new value, before it is overwritten."""
    batch = ops.latest_bar_per_key(tables.read_payloads(spark, source_dir))
    return merge.corrections(tables.read_price_history(spark, source_dir), batch)


def etl_strict(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """The current flow over all payloads into a copy of the stored table; returns the per-run report."""
    store = _start_store(spark, source_dir, "etl-strict")
    return load_strict(spark, tables.read_payloads(spark, source_dir), store, retries)


def etl_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy flow over all payloads into a copy of the stored table; returns the per-request report."""
    store = _start_store(spark, source_dir, "etl-lenient")
    return load_lenient(spark, tables.read_payloads(spark, source_dir), store)


def load_all_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every logged run into a copy of the stored table; returns the per-run report."""
    store = _start_store(spark, source_dir, "load-all-runs")
    return replay_runs(spark, tables.read_payloads(spark, source_dir), tables.read_runs(spark, source_dir), store)


def rebuild_store_from_payloads(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Write a fresh table from the kept payloads alone and return it."""
    store = st.PriceStore(spark, st.new_job_folder(spark, "rebuild-store") + "/price_table")
    with staged_responses(spark, tables.read_payloads(spark, source_dir)) as landed:
        store.load_initial(rebuild_plan(landed, retries))
    return store.read()


def refresh_and_report(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Load all responses into the price table, then report each symbol's latest standing from it.

    Symbols without a loadable response are skipped and listed, with the
    reason, in a quarantine table. Loading the same responses again changes
    nothing.
    """
    store = _start_store(spark, source_dir, "refresh-and-report")
    with staged_responses(spark, tables.read_payloads(spark, source_dir)) as landed:
        store.merge(rebuild_plan(landed, retries))
        quarantine(spark, ops.resolve(ops.outcomes_of(landed), retries))
    return price_reports.latest_standing(spark, store.read())


def store_reconciliation(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Per symbol, compare the stored table with the table the payloads alone imply."""
    with staged_responses(spark, tables.read_payloads(spark, source_dir)) as landed:
        compared = merge.reconcile(tables.read_price_history(spark, source_dir), rebuild_plan(landed, retries))
        return _persist_report(spark, compared, "store-reconciliation")


def quarantine(spark: SparkSession, resolved: DataFrame) -> DataFrame:
    """Write the requests that a skipping load sets aside, with the reason, to a table of their own; returns it.

    Its place and the first entries are logged.
    """
    _, rejected = ops.apply_error_policy(resolved, "skip")
    path = st.new_job_folder(spark, "quarantine") + "/rejected"
    rejected.select("run_id", "symbol", ops.failure_reason().alias("reason"), ops.failure_note().alias("note"), "attempts").write.mode("errorifexists").parquet(path)
    log.warning("skipped requests are listed in %s; the first: %s", path, ops.describe_failures(resolved, LOGGED_FAILURES) or "none")
    return spark.read.parquet(path)


def reject_report(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Quarantine the run symbols a skipping load sets aside, with the reason; returns the quarantine."""
    return quarantine(spark, ops.resolve(ops.attempt_outcomes(tables.read_payloads(spark, source_dir)), retries))


def load_until_failure(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Load all runs into a copy of the stored table, each up to its first failure; returns the per-run report."""
    store = _start_store(spark, source_dir, "load-until-failure")
    return load_in_order(spark, tables.read_payloads(spark, source_dir), store, retries)


def merge_symbol_spellings(spark: SparkSession, source_dir: str, retries: int = ops.DEFAULT_RETRIES) -> DataFrame:
    """Rebuild the price table with histories under mistyped symbols folded into the listed ones; returns the table.

    The list of folded spellings is written beside it.
    """
    folder = st.new_job_folder(spark, "merge-spellings")
    stored = tables.read_price_history(spark, source_dir)
    loaded = ops.resolved_bars(tables.read_payloads(spark, source_dir), retries)
    sources = spellings.with_listed_symbol(st.with_origin(loaded).unionByName(st.with_origin(stored)), tables.read_watchlist(spark, source_dir))
    sources.where("symbol != spelling").groupBy("symbol", "spelling").agg(F.count("*").alias("bars")).write.mode("errorifexists").parquet(f"{folder}/folded")
    log.info("folded spellings are listed in %s/folded", folder)
    return st.PriceStore(spark, f"{folder}/price_table").load_initial(spellings.merge_spellings(sources)).read()
