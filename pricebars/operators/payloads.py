"""Landed fetch attempts: classification, de-duplication, retry resolution and parsing.

The expensive step is parsing response bodies. It runs once per landed row,
map-side, before any exchange; every shuffle after it carries narrow rows
(status, counts, or typed bars), never whole bodies. Repeated landings of one
attempt are collapsed in partially aggregated ``groupBy`` steps, so a symbol
that is fetched far more often than others adds rows but no skewed group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.functions import payload as pf
from pricebars.sources import schemas

ATTEMPT_KEY = ["run_id", "symbol", "attempt"]
REQUEST_KEY = ["run_id", "symbol"]
DEFAULT_RETRIES = 3


def classify(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (the body struct), ``status`` and ``n_bars`` to every landed row.

    ``n_bars`` is the number of distinct date keys of an ``ok`` body, else NULL.
    """
    df = payloads.withColumn("parsed", pf.parse_body("body"))
    df = df.withColumn("status", pf.payload_status("http_status", "body", "parsed"))
    return df.withColumn("n_bars", F.when(F.col("status") == pf.OK, pf.distinct_dates("parsed")).cast("int"))


def rows_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Conditions on the parsed body must not be written as ``where``: Catalyst
    pushes a filter below the projection that parses the body and copies the
    parse into every branch of the predicate. Selecting through a generator
    keeps the parse computed once per row.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """One row per landed row with its status and bar count (repeated rows stay repeated)."""
    return classify(payloads).select("run_id", "symbol", "attempt", "landed_at", "status", "n_bars")


def error_notes(payloads: DataFrame) -> DataFrame:
    """The provider's failure reason for every landed row whose body has no daily series."""
    c = classify(payloads)
    return rows_where(
        c, F.col("status") == pf.NO_SERIES, ["run_id", "symbol", "attempt", pf.error_note("body", "parsed").alias("note")]
    )


def _first_landing() -> Column:
    """Order of copies of one attempt: the earliest landing wins, then the earliest fetch."""
    return F.struct(F.col("landed_at"), F.col("fetched_at"))


def dedupe_landings(payloads: DataFrame) -> DataFrame:
    """One row per (run_id, symbol, attempt) holding its first landing and the number of copies."""
    g = payloads.groupBy(*ATTEMPT_KEY).agg(
        F.min_by(F.struct("http_status", "body", "fetched_at"), _first_landing()).alias("first"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(
        *ATTEMPT_KEY,
        F.col("first.http_status").alias("http_status"),
        F.col("first.body").alias("body"),
        F.col("first.fetched_at").alias("fetched_at"),
        "landed_at",
        "copies",
    )


def attempt_outcomes(payloads: DataFrame) -> DataFrame:
    """One narrow row per (run_id, symbol, attempt): status, bar count, note and timing of its first landing.

    Bodies are classified before the exchange and only the outcome travels.
    """
    c = classify(payloads).withColumns(
        {
            "note": F.when(F.col("status") == pf.NO_SERIES, pf.error_note("body", "parsed")),
            "throttled": (F.col("status") == pf.NO_SERIES) & pf.is_throttle_note("body", "parsed"),
        }
    )
    return _first_outcomes(c)


def _first_outcomes(landings: DataFrame) -> DataFrame:
    """The outcome of each attempt's first landing, from one row per landing.

    The notes are aggregates of their own, so a report that doesn't ask for
    them neither looks them up in the bodies nor shuffles them.
    """
    order = F.struct("landed_at", "fetched_at", "status")
    g = landings.groupBy(*ATTEMPT_KEY).agg(
        F.min_by(F.struct("status", "n_bars", "fetched_at"), order).alias("o"),
        F.min_by("note", order).alias("note"),
        F.min_by("throttled", order).alias("throttled"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(*ATTEMPT_KEY, "o.status", "o.n_bars", "note", "throttled", "o.fetched_at", "landed_at", "copies")


def resolve(outcomes: DataFrame, retries: int | Column = DEFAULT_RETRIES) -> DataFrame:
    """Per (run_id, symbol), the first usable attempt within ``retries`` retries.

    ``outcomes`` holds one row per attempt (see :func:`attempt_outcomes`).
    ``retries`` may be a column (a run's own allowance). Returns the
    documented columns plus ``last_status``/``last_note`` (the highest counted
    attempt) and ``n_bars`` of the resolved attempt. The list of counted
    attempt numbers per request has at most ``retries + 1`` elements.
    """
    limit = (retries if isinstance(retries, Column) else F.lit(retries)) + 1
    counted = (F.col("attempt") >= 1) & (F.col("attempt") <= limit)
    usable = counted & F.col("status").isin(*pf.USABLE)
    g = outcomes.groupBy(*REQUEST_KEY).agg(
        F.min(F.when(usable, F.col("attempt"))).alias("resolved_attempt"),
        F.min_by(F.struct("status", "n_bars"), F.when(usable, F.col("attempt"))).alias("r"),
        F.max_by("status", F.when(counted, F.col("attempt"))).alias("last_status"),
        F.max_by("note", F.when(counted, F.col("attempt"))).alias("last_note"),
        F.collect_set(F.when(counted, F.col("attempt"))).alias("_counted"),
    )
    resolved = F.col("resolved_attempt")
    attempts = F.when(resolved.isNull(), F.size("_counted")).otherwise(
        F.size(F.filter("_counted", lambda a: a <= resolved))
    )
    return g.select(
        *REQUEST_KEY,
        resolved.cast("int").alias("resolved_attempt"),
        F.when(resolved.isNull(), F.lit("failed")).otherwise(F.col("r.status")).alias("outcome"),
        attempts.cast("int").alias("attempts"),
        "last_status",
        "last_note",
        F.when(resolved.isNotNull(), F.col("r.n_bars")).alias("n_bars"),
    )


def failure_reason() -> Column:
    """Why a resolved request is not loadable: its usable response's defect, or the status of its last attempt."""
    return F.when(F.col("outcome") == pf.BAD_BAR, F.lit(pf.BAD_BAR)).otherwise(F.coalesce("last_status", F.lit("no_attempt")))


def failure_note() -> Column:
    """The provider's note on a request that failed for want of a series."""
    return F.when(failure_reason() == pf.NO_SERIES, F.col("last_note"))


class UnusableResponses(RuntimeError):
    """A load that fails on error found requests without a usable response."""


def describe_failures(resolved: DataFrame, most: int = 20) -> str:
    """The first ``most`` requests without a loadable response, each with its last status and the provider's note."""
    rows = resolved.where(F.col("outcome") != pf.OK).orderBy(*REQUEST_KEY).limit(most).collect()
    return "; ".join(f"run {r.run_id}, {r.symbol}: {r.last_status or 'no attempt'}{f' ({r.last_note[:200]})' if r.last_note else ''}" for r in rows)


def apply_error_policy(resolved: DataFrame, on_error: str = "skip") -> tuple[DataFrame, DataFrame]:
    """Split resolved requests into (accepted, rejected) by their outcome.

    ``skip`` sets rejected requests aside and lets the others load; ``fail``
    raises :class:`UnusableResponses` when any request is rejected, before
    anything is written. A request is accepted only when its outcome is ``ok``
    (a ``bad_bar`` response is usable but not loadable).
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    accepted = resolved.where(F.col("outcome") == pf.OK)
    rejected = resolved.where(F.col("outcome") != pf.OK)
    if on_error == "fail" and not rejected.isEmpty():
        raise UnusableResponses(f"nothing was written: {describe_failures(resolved)}")
    return accepted, rejected


def resolve_attempts(payloads: DataFrame, retries: int = DEFAULT_RETRIES) -> DataFrame:
    """Documented view of :func:`resolve` starting from landed rows."""
    return resolve(attempt_outcomes(payloads), retries).select(
        *REQUEST_KEY, "resolved_attempt", "outcome", "attempts"
    )


def _series_entries(payloads: DataFrame) -> DataFrame:
    """The entries of all ``ok`` bodies as text, with the landing that each came from."""
    return _entries_of(classify(payloads), _ok_series())


def _ok_series() -> Column:
    return F.when(F.col("status") == pf.OK, pf.series_of("parsed"))


def _entries_of(landed: DataFrame, series: Column) -> DataFrame:
    exploded = landed.select(*ATTEMPT_KEY, "landed_at", "fetched_at", F.posexplode(series).alias("pos", "date_text", "fields"))
    return exploded.select("*", *[F.col("fields")[f].alias(f"f{i}") for i, f in enumerate(schemas.BAR_FIELDS)])


def _typed(entries: DataFrame) -> DataFrame:
    """Entries with their texts read as a date and prices, so that no exchange carries them as text."""
    return entries.select(
        *ATTEMPT_KEY, "landed_at", "fetched_at", "pos",
        pf.to_trade_date("date_text").alias("date"),
        *[pf.to_price(F.col(f"f{i}")).alias(name) for i, name in enumerate(schemas.PRICE_COLUMNS)],
    )


def _bar_per_date(bars: DataFrame) -> DataFrame:
    """One bar per attempt and date: the first landing's, and of a date listed twice the later entry."""
    order = F.struct(F.col("landed_at"), F.col("fetched_at"), -F.col("pos"))
    g = bars.groupBy(*ATTEMPT_KEY, "date").agg(F.min_by(F.struct(*schemas.PRICE_COLUMNS), order).alias("v"))
    return g.select(*ATTEMPT_KEY, "date", "v.*")


def parse_bars(payloads: DataFrame) -> DataFrame:
    """Typed daily bars of every ``ok`` attempt, one per (run_id, symbol, attempt, date).

    A date listed twice in one body keeps its later entry; copies of an
    attempt contribute one set of bars (the first landing's). The symbol is
    the requested text, never the body's own.
    """
    return _bar_per_date(_typed(_series_entries(payloads)))


def bad_entries(payloads: DataFrame) -> DataFrame:
    """Each defective series entry of ``bad_bar`` bodies, with the first rule it breaks.

    Bodies are re-read generically here (series and entries as raw JSON text)
    so that entries of any shape can be diagnosed; ``bad_bar`` bodies are rare,
    so the extra parse is cheap.
    """
    bad = rows_where(classify(payloads), F.col("status") == pf.BAD_BAR, [*ATTEMPT_KEY, "body", "landed_at", "fetched_at"])
    first = bad.groupBy(*ATTEMPT_KEY).agg(F.min_by(F.col("body"), _first_landing()).alias("body"))
    series = F.from_json(pf.series_text("body"), "map<string,string>")
    entries = first.select(*ATTEMPT_KEY, F.posexplode(series).alias("pos", "date_text", "entry"))
    fields = F.from_json(F.col("entry"), "map<string,string>")
    missing = [F.coalesce(~F.map_contains_key(fields, f), F.lit(True)) for f in schemas.BAR_FIELDS]
    badnum = [~pf.is_numeral(fields[f]) for f in schemas.BAR_FIELDS]

    def first_of(flags):
        out = F.lit(None).cast("string")
        for flag, name in reversed(list(zip(flags, schemas.BAR_FIELDS))):
            out = F.when(flag, F.lit(name)).otherwise(out)
        return out

    problem = (
        F.when(~pf.is_real_date("date_text"), F.lit("bad_date"))
        .when(first_of(missing).isNotNull(), F.lit("missing_field"))
        .when(first_of(badnum).isNotNull(), F.lit("bad_number"))
    )
    field = (
        F.when(~pf.is_real_date("date_text"), F.lit(None).cast("string"))
        .when(first_of(missing).isNotNull(), first_of(missing))
        .otherwise(first_of(badnum))
    )
    flagged = entries.select(*ATTEMPT_KEY, "pos", "date_text", problem.alias("problem"), field.alias("field"))
    flagged = flagged.where(F.col("problem").isNotNull())
    last = flagged.groupBy(*ATTEMPT_KEY, "date_text").agg(F.max_by(F.struct("problem", "field"), "pos").alias("p"))
    return last.select(*ATTEMPT_KEY, "date_text", F.col("p.problem").alias("problem"), F.col("p.field").alias("field"))


def last_write_wins(bars: DataFrame, order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One bar per (symbol, date): the one with the greatest ``order`` tuple, as sequential writes leave it.

    A single partially aggregated ``max_by``: copies of a hot key are reduced
    map-side before the exchange.
    """
    keep = keep if keep is not None else order
    payload_cols = schemas.PRICE_COLUMNS + [c for c in keep if c not in schemas.PRICE_COLUMNS]
    g = bars.groupBy(*schemas.KEY).agg(F.max_by(F.struct(*payload_cols), F.struct(*order)).alias("w"))
    return g.select(*schemas.KEY, *[F.col(f"w.{c}").alias(c) for c in payload_cols])


# The greatest run wins, then the greatest attempt, its first landing, and the later entry of a repeated date.
ENTRY_ORDER = ["run_id", "attempt", "landed", "fetched", "pos"]


def _ordered(entries: DataFrame) -> DataFrame:
    earlier = lambda name: -F.unix_micros(F.col(name).cast("timestamp"))
    return _typed(entries).withColumns({"landed": earlier("landed_at"), "fetched": earlier("fetched_at")})


def ordered_bars(landed: DataFrame) -> DataFrame:
    """The typed bars of every landing in :func:`read_landed`, copies included, with the columns of ``ENTRY_ORDER``.

    :func:`last_write_wins` with that order picks the bar that sequential
    loading would leave, so copies need no exchange of their own.
    """
    return _ordered(_entries_of(landed, F.col("series"))).drop("landed_at", "fetched_at")


def latest_entries(entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One bar per (symbol, date) from raw series entries, as :func:`last_write_wins` over their bars.

    ``entries`` has the columns of :func:`explode_landed`. As one order covers
    runs, attempts, landings and repeated dates, typed bars cross a single
    exchange.
    """
    return last_write_wins(_ordered(entries), ENTRY_ORDER, ["run_id", "attempt"] if keep is None else keep)


def latest_bar_per_key(payloads: DataFrame) -> DataFrame:
    """All parsed bars reduced to one per (symbol, date): greatest run, then greatest attempt."""
    return latest_entries(_series_entries(payloads))


def resolved_bars(payloads: DataFrame, retries: int | Column = DEFAULT_RETRIES, per_symbol: DataFrame | None = None) -> DataFrame:
    """Bars of each request's resolved attempt when its outcome is ``ok``.

    Outcomes and bars both come from the exploded landings, which are
    computed once and checkpointed, so each body is parsed a single time.
    Columns of ``per_symbol`` (one row per symbol) are added by way of the
    requests, which are far fewer than the bars.
    """
    from pricebars.sources.store import checkpointed

    landed = checkpointed(explode_landed(payloads))
    ok = resolve(outcomes_of(landed), retries).where(F.col("outcome") == pf.OK).select(
        *REQUEST_KEY, F.col("resolved_attempt").alias("attempt")
    )
    if per_symbol is not None:
        ok = ok.join(per_symbol, "symbol", "left")
    return bars_of(landed).join(ok, ATTEMPT_KEY)


def _with_notes(payloads: DataFrame) -> DataFrame:
    return classify(payloads).withColumns(
        {
            "note": F.when(F.col("status") == pf.NO_SERIES, pf.error_note("body", "parsed")),
            "throttled": (F.col("status") == pf.NO_SERIES) & pf.is_throttle_note("body", "parsed"),
        }
    )


def read_landed(payloads: DataFrame) -> DataFrame:
    """Every landed row with its outcome and, for ``ok`` bodies, the ``series`` as a map from date text to fields.

    One row per landing, so a job that keeps this table looks through outcomes
    without passing every bar.
    """
    return _with_notes(payloads).select(
        *ATTEMPT_KEY, "landed_at", "fetched_at", "status", "n_bars", "note", "throttled", _ok_series().alias("series")
    )


def explode_landed(payloads: DataFrame) -> DataFrame:
    """Every landed row with its outcome and, for ``ok`` bodies, one row per series entry.

    Rows with a NULL or zero ``pos`` carry the attempt's outcome once per
    landing; rows with a ``date_text`` carry raw entry values. Jobs write this
    table once, so bodies are parsed a single time and both the retry
    resolution and the bar extraction read the narrow staged copy.
    """
    exploded = _with_notes(payloads).select(
        *ATTEMPT_KEY, "landed_at", "fetched_at", "status", "n_bars", "note", "throttled",
        F.posexplode_outer(_ok_series()).alias("pos", "date_text", "fields"),
    )
    return exploded.select(
        *ATTEMPT_KEY, "landed_at", "fetched_at", "status", "n_bars", "note", "throttled", "pos", "date_text",
        *[F.col("fields")[f].alias(f"f{i}") for i, f in enumerate(schemas.BAR_FIELDS)],
    )


def outcomes_of(landed: DataFrame) -> DataFrame:
    """Per-attempt outcomes from :func:`explode_landed` or :func:`read_landed` rows (as :func:`attempt_outcomes`)."""
    if "pos" in landed.columns:
        landed = landed.where(F.col("pos").isNull() | (F.col("pos") == 0))
    return _first_outcomes(landed)


def bars_of(landed: DataFrame) -> DataFrame:
    """Typed bars from :func:`explode_landed` rows (as :func:`parse_bars`)."""
    return _bar_per_date(_typed(landed.where(F.col("date_text").isNotNull())))
