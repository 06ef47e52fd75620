"""Reference SQL (DuckDB) for the landing-area reports and the load jobs.

Each constant states one report's result over the tables registered as views
(``payloads``, ``price_history``, ``runs``, ``watchlist``), written
independently of the Spark code: JSON is read with DuckDB's own functions,
duplicate date keys are ordered by their position in the document
(``json_each``), and "first landing" and "last write wins" are row numbers.
The test suite compares the Spark reports with these statements.
"""

# Shared steps: every landed row with its status and note; the series entries
# of bodies that have a series; the first landing of every attempt; the
# resolution of each (run, symbol) with three retries; the typed bars of ok
# first landings (a repeated date keeps its later entry).
_NUMERAL = r"'-?[0-9]+(\.[0-9]+)?'"
_FIELDS = ['"1. open"', '"2. high"', '"3. low"', '"4. close"']
_ENTRY_OK = " AND ".join(
    [r"regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')", "try_cast(date_text AS DATE) IS NOT NULL",
     "entry_type = 'OBJECT'"]
    + [f"coalesce(regexp_full_match(json_extract_string(entry, '$.{f}'), {_NUMERAL}), false)" for f in _FIELDS]
)

STEPS = f"""
landed AS (
  SELECT p.*, row_number() OVER () AS rid,
         CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
              WHEN coalesce(json_type(json_extract(body, '$."Time Series (Daily)"')), '') <> 'OBJECT' THEN 'no_series'
              ELSE 'series' END AS pre
  FROM payloads p),
entries AS (
  SELECT l.rid, e.key AS date_text, e.value AS entry, e.type AS entry_type, e.id AS pos
  FROM landed l, json_each(json_extract(l.body, '$."Time Series (Daily)"')) e
  WHERE l.pre = 'series'),
checked AS (
  SELECT rid, count(DISTINCT date_text) AS n_keys, bool_or(NOT ({_ENTRY_OK})) AS has_bad
  FROM entries GROUP BY rid),
classified AS (
  SELECT l.*,
         CASE WHEN pre <> 'series' THEN pre WHEN coalesce(c.has_bad, false) THEN 'bad_bar' ELSE 'ok' END AS status,
         CASE WHEN pre = 'series' AND NOT coalesce(c.has_bad, false) THEN coalesce(c.n_keys, 0) END AS n_bars,
         CASE WHEN pre = 'no_series' THEN coalesce(
           nullif(json_extract_string(body, '$.Note'), ''), nullif(json_extract_string(body, '$.Information'), ''),
           nullif(json_extract_string(body, '$."Error Message"'), ''), body) END AS note,
         CASE WHEN pre = 'no_series' THEN coalesce(length(json_extract_string(body, '$.Note')), 0) > 0
           OR coalesce(length(json_extract_string(body, '$.Information')), 0) > 0 ELSE false END AS throttled
  FROM landed l LEFT JOIN checked c USING (rid)),
firsts AS (
  SELECT * EXCLUDE (k, copies), copies FROM (
    SELECT c.*, row_number() OVER w AS k, count(*) OVER (PARTITION BY run_id, symbol, attempt) AS copies
    FROM classified c WINDOW w AS (PARTITION BY run_id, symbol, attempt ORDER BY landed_at, fetched_at))
  WHERE k = 1),
res0 AS (
  SELECT run_id, symbol,
         min(attempt) FILTER (WHERE attempt BETWEEN 1 AND 4 AND status IN ('ok', 'bad_bar')) AS resolved_attempt,
         max(attempt) FILTER (WHERE attempt BETWEEN 1 AND 4) AS last_attempt
  FROM firsts GROUP BY run_id, symbol),
resolved AS (
  SELECT r.run_id, r.symbol, r.resolved_attempt,
         CASE WHEN r.resolved_attempt IS NULL THEN 'failed'
              ELSE max(f.status) FILTER (WHERE f.attempt = r.resolved_attempt) END AS outcome,
         count(*) FILTER (WHERE f.attempt BETWEEN 1 AND 4
                          AND (r.resolved_attempt IS NULL OR f.attempt <= r.resolved_attempt)) AS attempts,
         max(f.status) FILTER (WHERE f.attempt = r.last_attempt) AS last_status,
         max(f.note) FILTER (WHERE f.attempt = r.last_attempt) AS last_note,
         max(f.n_bars) FILTER (WHERE f.attempt = r.resolved_attempt) AS n_bars
  FROM res0 r JOIN firsts f USING (run_id, symbol)
  GROUP BY r.run_id, r.symbol, r.resolved_attempt),
bars AS (
  SELECT f.run_id, f.symbol, f.attempt, e.date_text::DATE AS "date",
         json_extract_string(e.entry, '$."1. open"')::DECIMAL(18,4) AS "open",
         json_extract_string(e.entry, '$."2. high"')::DECIMAL(18,4) AS high,
         json_extract_string(e.entry, '$."3. low"')::DECIMAL(18,4) AS low,
         json_extract_string(e.entry, '$."4. close"')::DECIMAL(18,4) AS price
  FROM firsts f
  JOIN (SELECT *, row_number() OVER (PARTITION BY rid, date_text ORDER BY pos DESC) AS kk FROM entries) e
    ON e.rid = f.rid AND e.kk = 1
  WHERE f.status = 'ok'),
latest AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "date" ORDER BY run_id DESC, attempt DESC) AS k FROM bars)
  WHERE k = 1),
rebuilt AS (
  SELECT symbol, "date", "open", high, low, price FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.symbol, b."date" ORDER BY b.run_id DESC, b.attempt DESC) AS k
    FROM bars b JOIN resolved r ON r.run_id = b.run_id AND r.symbol = b.symbol AND r.resolved_attempt = b.attempt
    WHERE r.outcome = 'ok')
  WHERE k = 1)
"""


def _with(body: str) -> str:
    return f"WITH {STEPS.strip()}\n{body.strip()}\n"


CLASSIFY_PAYLOADS_SQL = _with("""
SELECT run_id, symbol, attempt, landed_at, status, n_bars::INTEGER AS n_bars FROM classified
""")

PAYLOAD_ERROR_NOTE_SQL = _with("""
SELECT run_id, symbol, attempt, note FROM classified WHERE status = 'no_series'
""")

DEDUPE_LANDINGS_SQL = _with("""
SELECT run_id, symbol, attempt, http_status, body, fetched_at, landed_at, copies FROM firsts
""")

RESOLVE_ATTEMPTS_SQL = _with("""
SELECT run_id, symbol, resolved_attempt::INTEGER AS resolved_attempt, outcome, attempts::INTEGER AS attempts FROM resolved
""")

REFETCH_LIST_SQL = _with("""
SELECT run_id, symbol, last_status, CASE WHEN last_status = 'no_series' THEN last_note END AS last_note
FROM resolved WHERE outcome = 'failed'
""")

PARSE_BARS_SQL = _with("""
SELECT run_id, symbol, attempt, "date", "open", high, low, price FROM bars
""")

BAD_BAR_REPORT_SQL = _with("""
, d AS (
  SELECT f.run_id, f.symbol, f.attempt, e.date_text, e.pos,
         NOT (regexp_full_match(e.date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(e.date_text AS DATE) IS NOT NULL) AS bad_date,
         list_filter(['1. open', '2. high', '3. low', '4. close'],
                     lambda x: e.entry_type <> 'OBJECT' OR json_extract(e.entry, '$."' || x || '"') IS NULL) AS missing,
         list_filter(['1. open', '2. high', '3. low', '4. close'],
                     lambda x: NOT coalesce(regexp_full_match(json_extract_string(e.entry, '$."' || x || '"'), '-?[0-9]+(\\.[0-9]+)?'), false)) AS bad
  FROM firsts f JOIN entries e ON e.rid = f.rid WHERE f.status = 'bad_bar'),
p AS (
  SELECT run_id, symbol, attempt, date_text, pos,
         CASE WHEN bad_date THEN 'bad_date' WHEN len(missing) > 0 THEN 'missing_field'
              WHEN len(bad) > 0 THEN 'bad_number' END AS problem,
         CASE WHEN bad_date THEN NULL WHEN len(missing) > 0 THEN missing[1] WHEN len(bad) > 0 THEN bad[1] END AS field
  FROM d)
SELECT run_id, symbol, attempt, date_text, problem, field FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, symbol, attempt, date_text ORDER BY pos DESC) AS k
  FROM p WHERE problem IS NOT NULL)
WHERE k = 1
""")

LATEST_BAR_PER_KEY_SQL = _with("""
SELECT symbol, "date", "open", high, low, price, run_id, attempt FROM latest
""")

ROWS_PER_SYMBOL_SQL = _with("""
SELECT run_id, symbol, n_bars::BIGINT AS "rows" FROM resolved WHERE outcome = 'ok'
""")

RUN_SUMMARY_SQL = _with("""
SELECT run_id, count(*) AS symbols, count(*) FILTER (WHERE outcome = 'ok') AS loaded,
       count(*) FILTER (WHERE outcome <> 'ok') AS failed,
       coalesce(sum(n_bars) FILTER (WHERE outcome = 'ok'), 0)::BIGINT AS "rows"
FROM resolved GROUP BY run_id
""")

RUN_STATUS_ROLLUP_SQL = _with("""
SELECT run_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'bad_bar') AS bad_bar,
       count(*) FILTER (WHERE status = 'no_series') AS no_series, count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'http_error') AS http_error, count(*) FILTER (WHERE throttled) AS throttled
FROM firsts GROUP BY run_id
""")

ERROR_NOTE_FREQUENCY_SQL = _with("""
SELECT note, count(*) AS attempts, count(DISTINCT symbol) AS symbols, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM firsts WHERE status = 'no_series' GROUP BY note
""")

ATTEMPT_DISTRIBUTION_SQL = _with("""
SELECT r.symbol, count(*) AS requests, count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried, avg(attempts)::DOUBLE AS mean_attempts,
       any_value(m.max_attempt) AS max_attempt
FROM resolved r JOIN (SELECT symbol, max(attempt) AS max_attempt FROM payloads GROUP BY symbol) m USING (symbol)
GROUP BY r.symbol
""")

UNKNOWN_SYMBOL_REQUESTS_SQL = _with("""
SELECT u.symbol, u.requests,
       (SELECT min(w.symbol) FROM watchlist w WHERE w.symbol = upper(regexp_replace(u.symbol, '^\\s+|\\s+$', '', 'g'))) AS listed_as,
       u.ever_ok
FROM (SELECT symbol, count(DISTINCT run_id) AS requests, bool_or(status = 'ok') AS ever_ok FROM classified GROUP BY symbol) u
WHERE u.symbol NOT IN (SELECT symbol FROM watchlist)
""")

REVISION_HISTORY_SQL = _with("""
SELECT symbol, "date", versions, first_price, last_price, runs FROM (
  SELECT symbol, "date",
         count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS versions,
         first(price ORDER BY run_id, attempt) AS first_price, last(price ORDER BY run_id, attempt) AS last_price,
         count(DISTINCT run_id) AS runs
  FROM bars GROUP BY symbol, "date")
WHERE versions > 1
""")

RESOLVED_PAYLOAD_SPAN_SQL = _with("""
SELECT b.run_id, b.symbol, min(b."date") AS first_date, max(b."date") AS last_date, count(*) AS bars,
       any_value(s.stored_last) AS stored_last,
       count(*) FILTER (WHERE s.stored_last IS NULL OR b."date" > s.stored_last) AS new_bars
FROM bars b
JOIN resolved r ON r.run_id = b.run_id AND r.symbol = b.symbol AND r.resolved_attempt = b.attempt AND r.outcome = 'ok'
LEFT JOIN (SELECT symbol, max("date") AS stored_last FROM price_history GROUP BY symbol) s ON s.symbol = b.symbol
GROUP BY b.run_id, b.symbol
""")

UPSERT_BARS_SQL = _with("""
SELECT symbol, "date", "open", high, low, price FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.symbol = p.symbol AND l."date" = p."date")
UNION ALL
SELECT symbol, "date", "open", high, low, price FROM latest
""")

TRENDS_AFTER_LOAD_SQL = f"""
WITH merged AS ({UPSERT_BARS_SQL}),
trends AS (
  SELECT symbol, "date", price, lag(price) OVER w AS prev,
         (sum(price) OVER five)::DOUBLE / nullif(count(price) OVER five, 0) AS moving_avg_5d,
         (sum(price) OVER seven)::DOUBLE / nullif(count(price) OVER seven, 0) AS moving_avg_7d
  FROM merged
  WINDOW w AS (PARTITION BY symbol ORDER BY "date"),
         five AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         seven AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT symbol, "date", price::DOUBLE AS close_price, prev::DOUBLE AS prev_close,
       CASE WHEN prev <> 0 THEN (price::DOUBLE - prev::DOUBLE) / prev::DOUBLE * 100 END AS pct_change,
       moving_avg_5d, moving_avg_7d
FROM trends
"""

_FIGURES = """
SELECT symbol, "date", price, lag(price) OVER w AS prev, lag(price) OVER w <> 0 AND price IS NOT NULL AS moved,
       (sum(price) OVER seven)::DECIMAL(28,4) AS total, (count(price) OVER seven)::DECIMAL(1,0) AS n
FROM {bars}
WINDOW w AS (PARTITION BY symbol ORDER BY "date"),
       seven AS (PARTITION BY symbol ORDER BY "date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

REPORT_CHANGES_AFTER_LOAD_SQL = f"""
WITH merged AS ({UPSERT_BARS_SQL}),
earlier AS ({_FIGURES.format(bars="price_history")}),
later AS ({_FIGURES.format(bars="merged")}),
compared AS (
  SELECT l.symbol, l."date", e.symbol IS NULL AS is_new,
         coalesce(e.moved, false) AS had_change, coalesce(l.moved, false) AS has_change, coalesce(e.n > 0, false) AS had_avg, l.n > 0 AS has_avg,
         l.price * e.prev <> e.price * l.prev AS other_change, l.total * e.n <> e.total * l.n AS other_avg,
         CASE WHEN e.moved THEN (e.price::DOUBLE - e.prev::DOUBLE) / e.prev::DOUBLE * 100 END AS old_change,
         CASE WHEN l.moved THEN (l.price::DOUBLE - l.prev::DOUBLE) / l.prev::DOUBLE * 100 END AS new_change,
         e.total::DOUBLE / nullif(e.n, 0)::DOUBLE AS old_avg, l.total::DOUBLE / nullif(l.n, 0)::DOUBLE AS new_avg
  FROM later l LEFT JOIN earlier e ON e.symbol = l.symbol AND e."date" = l."date")
SELECT symbol, "date", is_new, old_change, new_change, old_avg, new_avg FROM compared
WHERE is_new OR had_change <> has_change OR (has_change AND had_change AND other_change)
   OR had_avg <> has_avg OR (has_avg AND had_avg AND other_avg)
"""

REPLACE_BARS_SQL = _with("""
SELECT symbol, "date", "open", high, low, price FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.symbol = p.symbol AND l."date" = p."date")
UNION ALL
SELECT symbol, "date", NULL::DECIMAL(18,4), NULL::DECIMAL(18,4), NULL::DECIMAL(18,4), price FROM latest
""")

APPEND_BARS_SQL = _with("""
SELECT b.symbol, b."date",
       CASE WHEN p.symbol IS NOT NULL THEN 'in_table' ELSE 'repeated_in_batch' END AS reason
FROM (SELECT symbol, "date", count(*) AS n FROM bars GROUP BY symbol, "date") b
LEFT JOIN price_history p ON p.symbol = b.symbol AND p."date" = b."date"
WHERE p.symbol IS NOT NULL OR b.n > 1
""")

UPSERT_CHANGE_COUNTS_SQL = _with("""
SELECT coalesce(l.symbol, p.symbol) AS symbol,
       count(*) FILTER (WHERE p.symbol IS NULL) AS inserted,
       count(*) FILTER (WHERE p.symbol IS NOT NULL AND l.symbol IS NOT NULL AND (
         p."open" IS DISTINCT FROM l."open" OR p.high IS DISTINCT FROM l.high OR p.low IS DISTINCT FROM l.low
         OR p.price IS DISTINCT FROM l.price)) AS changed,
       count(*) FILTER (WHERE p.symbol IS NOT NULL AND l.symbol IS NOT NULL AND NOT (
         p."open" IS DISTINCT FROM l."open" OR p.high IS DISTINCT FROM l.high OR p.low IS DISTINCT FROM l.low
         OR p.price IS DISTINCT FROM l.price)) AS unchanged,
       count(*) FILTER (WHERE l.symbol IS NULL) AS kept
FROM price_history p FULL OUTER JOIN latest l ON l.symbol = p.symbol AND l."date" = p."date"
GROUP BY 1
""")

CORRECTIONS_LOG_SQL = _with("""
SELECT p.symbol, p."date", p.price AS old_price, l.price AS new_price, l.run_id,
       CASE WHEN p.price <> 0 THEN ((l.price - p.price) / p.price * 100)::DOUBLE END AS pct_revision
FROM price_history p JOIN latest l ON l.symbol = p.symbol AND l."date" = p."date"
WHERE p.price IS DISTINCT FROM l.price
""")

CREATE_PRICE_TABLE_SQL = """
SELECT symbol, "date", "open", high, low, price FROM price_history
"""

ETL_STRICT_SQL = _with("""
SELECT run_id, CASE WHEN all_ok THEN 'loaded' ELSE 'failed' END AS outcome, symbols,
       CASE WHEN all_ok THEN coalesce(n, 0) ELSE 0 END::BIGINT AS rows_written
FROM (SELECT run_id, count(*) AS symbols, bool_and(outcome = 'ok') AS all_ok, sum(n_bars) AS n FROM resolved GROUP BY run_id)
""")

ETL_LENIENT_SQL = _with("""
SELECT r.run_id, r.symbol, coalesce(f.status, 'no_attempt') AS status,
       CASE WHEN f.status = 'ok' THEN f.n_bars ELSE 0 END::BIGINT AS rows_written
FROM (SELECT DISTINCT run_id, symbol FROM payloads) r
LEFT JOIN firsts f ON f.run_id = r.run_id AND f.symbol = r.symbol AND f.attempt = 1
""")

LOAD_ALL_RUNS_SQL = _with("""
, fr AS (SELECT f.*, r.flow, r.retries FROM firsts f JOIN runs r USING (run_id)),
r0 AS (
  SELECT run_id, symbol, any_value(flow) AS flow,
         min(attempt) FILTER (WHERE attempt BETWEEN 1 AND retries + 1 AND status IN ('ok', 'bad_bar')) AS ra
  FROM fr GROUP BY run_id, symbol),
rs AS (
  SELECT r0.run_id, r0.symbol, r0.flow,
         max(f.status) FILTER (WHERE f.attempt = r0.ra) AS ra_status, max(f.n_bars) FILTER (WHERE f.attempt = r0.ra) AS ra_bars,
         max(f.status) FILTER (WHERE f.attempt = 1) AS a1_status, max(f.n_bars) FILTER (WHERE f.attempt = 1) AS a1_bars
  FROM r0 JOIN fr f USING (run_id, symbol) GROUP BY r0.run_id, r0.symbol, r0.flow),
cur AS (SELECT run_id, bool_and(coalesce(ra_status = 'ok', false)) AS all_ok FROM rs WHERE flow = 'current' GROUP BY run_id),
w AS (
  SELECT rs.run_id, rs.flow,
         CASE WHEN rs.flow = 'current' THEN coalesce(cur.all_ok, false) AND coalesce(rs.ra_status = 'ok', false)
              ELSE coalesce(rs.a1_status = 'ok', false) END AS written,
         CASE WHEN rs.flow = 'current' THEN rs.ra_bars ELSE rs.a1_bars END AS n
  FROM rs LEFT JOIN cur USING (run_id))
SELECT run_id, any_value(flow) AS flow, count(*) FILTER (WHERE written) AS loaded_symbols,
       count(*) FILTER (WHERE NOT written) AS skipped_symbols, coalesce(sum(n) FILTER (WHERE written), 0)::BIGINT AS rows_written
FROM w GROUP BY run_id
""")

REBUILD_STORE_FROM_PAYLOADS_SQL = _with("""
SELECT * FROM rebuilt
""")

STORE_RECONCILIATION_SQL = _with("""
SELECT coalesce(r.symbol, p.symbol) AS symbol,
       count(*) FILTER (WHERE p.symbol IS NOT NULL AND r.symbol IS NOT NULL AND NOT (
         p."open" IS DISTINCT FROM r."open" OR p.high IS DISTINCT FROM r.high OR p.low IS DISTINCT FROM r.low
         OR p.price IS DISTINCT FROM r.price)) AS same,
       count(*) FILTER (WHERE p.symbol IS NOT NULL AND r.symbol IS NOT NULL AND (
         p."open" IS DISTINCT FROM r."open" OR p.high IS DISTINCT FROM r.high OR p.low IS DISTINCT FROM r.low
         OR p.price IS DISTINCT FROM r.price)) AS differs,
       count(*) FILTER (WHERE p.symbol IS NULL) AS only_payloads,
       count(*) FILTER (WHERE r.symbol IS NULL) AS only_store
FROM price_history p FULL OUTER JOIN rebuilt r ON r.symbol = p.symbol AND r."date" = p."date"
GROUP BY 1
""")

REJECT_REPORT_SQL = _with("""
SELECT run_id, symbol, reason, CASE WHEN reason = 'no_series' THEN last_note END AS note, attempts::INTEGER AS attempts
FROM (SELECT *, CASE WHEN outcome = 'bad_bar' THEN 'bad_bar' WHEN last_status IS NULL THEN 'no_attempt'
                     ELSE last_status END AS reason
      FROM resolved WHERE outcome <> 'ok')
""")

REFRESH_STREAM_SQL = _with("""
SELECT symbol, "date", "open", high, low, price FROM price_history p
WHERE NOT EXISTS (SELECT 1 FROM rebuilt r WHERE r.symbol = p.symbol AND r."date" = p."date")
UNION ALL
SELECT * FROM rebuilt
""")

STREAM_REJECTS_SQL = _with("""
SELECT run_id, symbol, attempt, status, note, landed_at FROM firsts WHERE status <> 'ok'
""")

STREAM_STATUS_COUNTS_SQL = _with("""
SELECT fetched_at::DATE AS fetch_day, status, count(*) AS attempts FROM firsts GROUP BY 1, 2
""")

STREAM_LATEST_CLOSE_SQL = _with("""
SELECT symbol, "date", price, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "date" DESC, run_id DESC, attempt DESC) AS k FROM bars)
WHERE k = 1
""")

RUN_HEALTH_SQL = """
SELECT r.run_id, r.flow, r.requested, coalesce(a.attempts, 0) AS attempts, coalesce(a.symbols, 0) AS symbols,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_s,
       CASE WHEN r.finished_at IS NULL THEN 'unfinished' WHEN coalesce(a.attempts, 0) = 0 THEN 'empty' ELSE 'done' END AS state
FROM runs r LEFT JOIN (
  SELECT run_id, count(*) AS attempts, count(DISTINCT symbol) AS symbols
  FROM (SELECT DISTINCT run_id, symbol, attempt FROM payloads) GROUP BY run_id) a USING (run_id)
"""

LATE_LANDING_REPORT_SQL = """
SELECT l.run_id, l.symbol, l.attempt, l.landed_at,
       (epoch_us(l.landed_at) - epoch_us(l.fetched_at)) // 1000000 AS delay_s,
       (SELECT count(*) FROM (SELECT symbol, run_id, min(landed_at) AS first_landed FROM payloads GROUP BY symbol, run_id) q
        WHERE q.symbol = l.symbol AND q.run_id > l.run_id AND q.first_landed < l.landed_at) AS newer_runs
FROM payloads l
WHERE epoch_us(l.landed_at) - epoch_us(l.fetched_at) > 86400000000
"""

APPROX_SYMBOLS_PER_DAY_SQL = """
SELECT fetched_at::DATE AS fetch_day, count(DISTINCT symbol) AS symbols, count(*) AS attempts FROM payloads GROUP BY 1
"""

REFERENCE_SQL = {
    "classify_payloads": CLASSIFY_PAYLOADS_SQL,
    "payload_error_note": PAYLOAD_ERROR_NOTE_SQL,
    "dedupe_landings": DEDUPE_LANDINGS_SQL,
    "resolve_attempts": RESOLVE_ATTEMPTS_SQL,
    "refetch_list": REFETCH_LIST_SQL,
    "parse_bars": PARSE_BARS_SQL,
    "bad_bar_report": BAD_BAR_REPORT_SQL,
    "latest_bar_per_key": LATEST_BAR_PER_KEY_SQL,
    "rows_per_symbol": ROWS_PER_SYMBOL_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "run_status_rollup": RUN_STATUS_ROLLUP_SQL,
    "run_health": RUN_HEALTH_SQL,
    "error_note_frequency": ERROR_NOTE_FREQUENCY_SQL,
    "attempt_distribution": ATTEMPT_DISTRIBUTION_SQL,
    "unknown_symbol_requests": UNKNOWN_SYMBOL_REQUESTS_SQL,
    "late_landing_report": LATE_LANDING_REPORT_SQL,
    "revision_history": REVISION_HISTORY_SQL,
    "approx_symbols_per_day": APPROX_SYMBOLS_PER_DAY_SQL,
    "resolved_payload_span": RESOLVED_PAYLOAD_SPAN_SQL,
    "create_price_table": CREATE_PRICE_TABLE_SQL,
    "append_bars": APPEND_BARS_SQL,
    "upsert_bars": UPSERT_BARS_SQL,
    "trends_after_load": TRENDS_AFTER_LOAD_SQL,
    "report_changes_after_load": REPORT_CHANGES_AFTER_LOAD_SQL,
    "replace_bars": REPLACE_BARS_SQL,
    "upsert_change_counts": UPSERT_CHANGE_COUNTS_SQL,
    "corrections_log": CORRECTIONS_LOG_SQL,
    "etl_strict": ETL_STRICT_SQL,
    "etl_lenient": ETL_LENIENT_SQL,
    "load_all_runs": LOAD_ALL_RUNS_SQL,
    "rebuild_store_from_payloads": REBUILD_STORE_FROM_PAYLOADS_SQL,
    "store_reconciliation": STORE_RECONCILIATION_SQL,
    "reject_report": REJECT_REPORT_SQL,
}
