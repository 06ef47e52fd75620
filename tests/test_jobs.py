"""Writers and load jobs: final tables and reports against the plain-Python model, and re-runs."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricebars.operators import payloads as ops
from pricebars.operators import spellings
from pricebars.plans import jobs, payload_reports
from pricebars.sources import store as st
from pricebars.sources import tables
from tests import payload_model as m
from tests.compare import assert_same_rows, duck_over, rows_of_spark

BAR_COLS = ["symbol", "date", "open", "high", "low", "price"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duck_over(folder)
    stored = {
        (r[0], r[1]): r[2:]
        for r in con.execute('SELECT symbol, "date", "open", high, low, price FROM price_history').fetchall()
    }
    runs = {r[0]: (r[1], r[2]) for r in con.execute("SELECT run_id, flow, retries FROM runs").fetchall()}
    return folder, m.rows_of(con), stored, runs


def _bars_by_attempt(rows):
    out = {}
    for k, r in m.first_landings(rows).items():
        st_, entries = m.classify(r["http_status"], r["body"])
        if st_ == "ok":
            out[k] = m.bars_of(entries)
    return out


def _overlay(stored, chosen):
    """chosen: {(run, symbol, attempt)} whose bars are written; greatest (run, attempt) wins per key."""
    table = dict(stored)
    best = {}
    for (run, sym, att), bars in chosen.items():
        for d, vals in bars.items():
            if (sym, d) not in best or (run, att) > best[(sym, d)][0]:
                best[(sym, d)] = ((run, att), vals)
    for key, (_, vals) in best.items():
        table[key] = vals
    return [k + tuple(v) for k, v in table.items()]


def _table_rows(df):
    return rows_of_spark(df, BAR_COLS)


def test_upsert_bars_and_rerun(spark, case):
    folder, rows, stored, _ = case
    bars = _bars_by_attempt(rows)
    expected = _overlay(stored, bars)
    assert_same_rows(_table_rows(jobs.upsert_bars(spark, folder)), expected)
    # Applying the same batch again, or an empty batch, changes nothing.
    store = st.copy_of(spark, tables.read_price_history(spark, folder), "upsert-rerun")
    batch = ops.latest_bar_per_key(tables.read_payloads(spark, folder))
    store.merge(batch)
    store.merge(batch)
    store.merge(batch.limit(0))
    assert_same_rows(_table_rows(store.read()), expected)


def test_replace_bars(spark, case):
    folder, rows, stored, _ = case
    bars = _bars_by_attempt(rows)
    best = {}
    for (run, sym, att), b in bars.items():
        for d, vals in b.items():
            if (sym, d) not in best or (run, att) > best[(sym, d)][0]:
                best[(sym, d)] = ((run, att), vals)
    table = dict(stored)
    for key, (_, vals) in best.items():
        table[key] = (None, None, None, vals[3])
    expected = [k + tuple(v) for k, v in table.items()]
    assert_same_rows(_table_rows(jobs.replace_bars(spark, folder)), expected)


def test_append_bars_refuses_conflicts(spark, case):
    folder, rows, stored, _ = case
    counts = defaultdict(int)
    for (run, sym, att), b in _bars_by_attempt(rows).items():
        for d in b:
            counts[(sym, d)] += 1
    expected = [
        k + ("in_table" if k in stored else "repeated_in_batch",)
        for k, n in counts.items()
        if k in stored or n > 1
    ]
    df = jobs.append_bars(spark, folder)
    assert_same_rows(rows_of_spark(df, ["symbol", "date", "reason"]), expected)


def test_append_bars_appends_a_clean_batch(spark, case):
    folder, _, stored, _ = case
    history = tables.read_price_history(spark, folder)
    store = st.copy_of(spark, history.where(F.year("date") < 2020), "append-clean")
    report = store.append(history.where(F.year("date") >= 2020))
    assert report.count() == 0
    assert_same_rows(_table_rows(store.read()), [k + tuple(v) for k, v in stored.items()])


def test_etl_strict_table_and_report(spark, case):
    folder, rows, stored, _ = case
    res = m.resolve(rows, 3)
    per_run = defaultdict(list)
    for (run, sym), v in res.items():
        per_run[run].append(v)
    loaded = {run for run, vs in per_run.items() if all(v["outcome"] == "ok" for v in vs)}
    bars = _bars_by_attempt(rows)
    chosen = {(run, sym, v["resolved_attempt"]): bars[(run, sym, v["resolved_attempt"])]
              for (run, sym), v in res.items() if run in loaded}
    store = st.copy_of(spark, tables.read_price_history(spark, folder), "strict-test")
    report = jobs.load_strict(spark, tables.read_payloads(spark, folder), store)
    assert_same_rows(_table_rows(store.read()), _overlay(stored, chosen))
    expected = [
        (run, "loaded" if run in loaded else "failed", len(vs),
         sum(v["n_bars"] for v in vs) if run in loaded else 0)
        for run, vs in per_run.items()
    ]
    assert_same_rows(rows_of_spark(report, ["run_id", "outcome", "symbols", "rows_written"]), expected)
    # Loading the same payloads again changes nothing.
    jobs.load_strict(spark, tables.read_payloads(spark, folder), store)
    assert_same_rows(_table_rows(store.read()), _overlay(stored, chosen))


def test_etl_lenient_table_and_report(spark, case):
    folder, rows, stored, _ = case
    firsts = m.first_landings(rows)
    requests = {(r["run_id"], r["symbol"]) for r in rows}
    bars = _bars_by_attempt(rows)
    expected, chosen = [], {}
    for run, sym in requests:
        r = firsts.get((run, sym, 1))
        status = m.classify(r["http_status"], r["body"])[0] if r else "no_attempt"
        n = len(bars[(run, sym, 1)]) if status == "ok" else 0
        expected.append((run, sym, status, n))
        if status == "ok":
            chosen[(run, sym, 1)] = bars[(run, sym, 1)]
    store = st.copy_of(spark, tables.read_price_history(spark, folder), "lenient-test")
    report = jobs.load_lenient(spark, tables.read_payloads(spark, folder), store)
    assert_same_rows(rows_of_spark(report, ["run_id", "symbol", "status", "rows_written"]), expected)
    assert_same_rows(_table_rows(store.read()), _overlay(stored, chosen))


def test_load_all_runs(spark, case):
    folder, rows, stored, runs = case
    bars = _bars_by_attempt(rows)
    firsts = m.first_landings(rows)
    logged = [r for r in rows if r["run_id"] in runs]
    expected, chosen = [], {}
    by_run = defaultdict(list)
    for r in logged:
        by_run[r["run_id"]].append(r)
    for run, rs in by_run.items():
        flow, retries = runs[run]
        syms = {r["symbol"] for r in rs}
        written = {}
        if flow == "current":
            res = m.resolve(rs, retries)
            if all(v["outcome"] == "ok" for v in res.values()):
                written = {(run, s, v["resolved_attempt"]): v["n_bars"] for (_, s), v in res.items()}
        else:
            for s in syms:
                r = firsts.get((run, s, 1))
                if r and m.classify(r["http_status"], r["body"])[0] == "ok":
                    written[(run, s, 1)] = len(bars[(run, s, 1)])
        for k in written:
            chosen[k] = bars[k]
        expected.append((run, flow, len(written), len(syms) - len(written), sum(written.values())))
    store = st.copy_of(spark, tables.read_price_history(spark, folder), "replay-test")
    report = jobs.replay_runs(spark, tables.read_payloads(spark, folder), tables.read_runs(spark, folder), store)
    assert_same_rows(
        rows_of_spark(report, ["run_id", "flow", "loaded_symbols", "skipped_symbols", "rows_written"]), expected
    )
    assert_same_rows(_table_rows(store.read()), _overlay(stored, chosen))


def test_rebuild_and_reconciliation(spark, case):
    folder, rows, stored, _ = case
    res = m.resolve(rows, 3)
    bars = _bars_by_attempt(rows)
    chosen = {(run, sym, v["resolved_attempt"]): bars[(run, sym, v["resolved_attempt"])]
              for (run, sym), v in res.items() if v["outcome"] == "ok"}
    rebuilt = _overlay({}, chosen)
    assert_same_rows(_table_rows(jobs.rebuild_store_from_payloads(spark, folder)), rebuilt)
    ref = {(r[0], r[1]): r[2:] for r in rebuilt}
    per = defaultdict(lambda: [0, 0, 0, 0])
    for k in set(ref) | set(stored):
        sym = k[0]
        if k in ref and k in stored:
            same = all((a is None and b is None) or (a is not None and b is not None and float(a) == float(b))
                       for a, b in zip(ref[k], stored[k]))
            per[sym][0 if same else 1] += 1
        elif k in ref:
            per[sym][2] += 1
        else:
            per[sym][3] += 1
    df = jobs.store_reconciliation(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), [(s, *v) for s, v in per.items()])


def test_create_price_table_keeps_data(spark, case, scratch_dir):
    folder, _, stored, _ = case
    assert_same_rows(_table_rows(jobs.create_price_table(spark, folder)), [k + tuple(v) for k, v in stored.items()])
    fresh = st.PriceStore(spark, os.path.join(scratch_dir, "t")).create()
    assert fresh.read().count() == 0
    assert fresh.read().schema.simpleString() == tables.read_price_history(spark, folder).schema.simpleString()


def test_runs_load_until_their_first_failure(spark, case):
    folder, rows, stored, _ = case
    first_fetch = {}
    for r in rows:
        key = (r["run_id"], r["symbol"])
        first_fetch[key] = min(first_fetch.get(key, r["fetched_at"]), r["fetched_at"])
    resolved, bars = m.resolve(rows, 3), _bars_by_attempt(rows)
    expected, chosen = [], {}
    for run in sorted({run for run, _ in resolved}):
        loaded, written, failure = 0, 0, (None, None, None)
        for _, symbol in sorted((at, symbol) for (own, symbol), at in first_fetch.items() if own == run):
            found = resolved[(run, symbol)]
            if found["outcome"] != "ok":
                reason = "bad_bar" if found["outcome"] == "bad_bar" else found["last_status"] or "no_attempt"
                failure = (symbol, reason, found["last_note"] if reason == "no_series" else None)
                break
            loaded, written = loaded + 1, written + found["n_bars"]
            attempt = (run, symbol, found["resolved_attempt"])
            chosen[attempt] = bars[attempt]
        expected.append((run, loaded, written, *failure))
    store = st.copy_of(spark, tables.read_price_history(spark, folder), "until-failure-test")
    for _ in range(2):
        report = jobs.load_in_order(spark, tables.read_payloads(spark, folder), store)
        assert_same_rows(rows_of_spark(report, report.columns), expected)
        assert_same_rows(_table_rows(store.read()), _overlay(stored, chosen))


def test_spellings_are_folded_into_listed_symbols(spark, case):
    folder, rows, stored, _ = case
    listed = {row["symbol"] for row in tables.read_watchlist(spark, folder).collect()}
    plain = lambda text: text.strip(" \t\r\n").upper()
    fold = lambda text: text if text in listed else min([s for s in listed if plain(s) == plain(text)], default=text)
    bars, best = _bars_by_attempt(rows), {}
    sources = [((symbol, date), values, None) for (symbol, date), values in stored.items()]
    for (run, symbol), found in m.resolve(rows, 3).items():
        if found["outcome"] == "ok":
            sources += [((symbol, date), values, run) for date, values in bars[(run, symbol, found["resolved_attempt"])].items()]
    for (symbol, date), values, run in sources:
        new = fold(symbol)
        order = (run is None, -(run or 0), symbol != new, symbol)
        if (new, date) not in best or order < best[(new, date)][0]:
            best[(new, date)] = (order, values)
    assert_same_rows(_table_rows(jobs.merge_symbol_spellings(spark, folder)), [key + tuple(values) for key, (_, values) in best.items()])


def test_the_latest_run_wins_among_spellings(spark):
    """Rows made up for the test: one stock under four spellings, and an unlisted one."""
    rows = [("abc", 1, 3, 10), ("ABC ", 1, 4, 11), ("ABC", 1, None, 12), ("ABC", 2, 4, 13), ("\tAbc", 2, 4, 14), ("abc", 3, 2, 15), ("Abc", 3, 2, 16), ("xyz", 1, 1, 17)]
    bars = spark.createDataFrame(rows, "symbol string, day int, run_id long, price int")
    bars = bars.select("symbol", F.date_from_unix_date("day").alias("date"), "run_id", "price", *[F.lit(None).alias(name) for name in ("open", "high", "low")])
    listed = spark.createDataFrame([("ABC",), ("aBc",)], "symbol string")
    merged = spellings.merge_spellings(spellings.with_listed_symbol(bars, listed))
    assert sorted((row["symbol"], row["date"].day - 1, row["price"]) for row in merged.collect()) == [("ABC", 1, 11), ("ABC", 2, 13), ("ABC", 3, 16), ("xyz", 1, 17)]


def test_fetch_plan_keeps_the_quota(spark, case):
    folder, rows, stored, _ = case
    last, needed = {}, {}
    for symbol, date in stored:
        last[symbol] = max(last.get(symbol, date), date)
    for (run, symbol), found in sorted(m.resolve(rows, 3).items()):
        needed[symbol] = max(1, found["attempts"])
    listed = [r["symbol"] for r in tables.read_watchlist(spark, folder).collect() if r["removed_on"] is None]
    expected, day, used = [], 1, 0
    for position, symbol in enumerate(sorted(listed, key=lambda s: (s in last, last.get(s), s) if s in last else (False, s)), 1):
        n = needed.get(symbol, 1)
        if used + n > 25:
            day, used = day + 1, 0
        used += n
        expected.append((symbol, last.get(symbol), n, position, day))
    plan = payload_reports.fetch_plan(spark, folder)
    assert_same_rows(rows_of_spark(plan, plan.columns), expected)
