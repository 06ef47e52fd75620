"""Payload reports against a plain-Python reading of the same rows (tests/payload_model.py)."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from pricebars.plans import payload_reports as pr
from tests import payload_model as m
from tests.compare import assert_same_rows, duck_over, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = os.environ["TEST_DATA_DIR"]
    folder = os.path.join(root, request.param)
    con = duck_over(folder)
    return folder, m.rows_of(con)


def test_classify_payloads(spark, case):
    folder, rows = case
    expected = []
    for r in rows:
        st, entries = m.classify(r["http_status"], r["body"])
        n = len({k for k, _ in entries}) if st == "ok" else None
        expected.append((r["run_id"], r["symbol"], r["attempt"], r["landed_at"], st, n))
    df = pr.classify_payloads(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_payload_error_note(spark, case):
    folder, rows = case
    expected = [
        (r["run_id"], r["symbol"], r["attempt"], m.note_of(r["body"]))
        for r in rows
        if m.classify(r["http_status"], r["body"])[0] == "no_series"
    ]
    df = pr.payload_error_note(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_dedupe_landings(spark, case):
    folder, rows = case
    copies = Counter((r["run_id"], r["symbol"], r["attempt"]) for r in rows)
    expected = [
        (k[0], k[1], k[2], r["http_status"], r["body"], r["fetched_at"], r["landed_at"], copies[k])
        for k, r in m.first_landings(rows).items()
    ]
    df = pr.dedupe_landings(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_resolve_attempts_and_refetch(spark, case):
    folder, rows = case
    res = m.resolve(rows)
    expected = [(k[0], k[1], v["resolved_attempt"], v["outcome"], v["attempts"]) for k, v in res.items()]
    df = pr.resolve_attempts(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)
    expected = [(k[0], k[1], v["last_status"], v["last_note"]) for k, v in res.items() if v["outcome"] == "failed"]
    df = pr.refetch_list(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def _parsed(rows):
    out = []
    for k, r in m.first_landings(rows).items():
        st, entries = m.classify(r["http_status"], r["body"])
        if st == "ok":
            for d, vals in m.bars_of(entries).items():
                out.append((k[0], k[1], k[2], d) + vals)
    return out


def test_parse_bars(spark, case):
    folder, rows = case
    df = pr.parse_bars(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), _parsed(rows))


def test_latest_bar_per_key(spark, case):
    folder, rows = case
    best = {}
    for run, sym, att, d, *vals in _parsed(rows):
        if (sym, d) not in best or (run, att) > best[(sym, d)][0]:
            best[(sym, d)] = ((run, att), vals)
    expected = [(s, d, *v, ra[0], ra[1]) for (s, d), (ra, v) in best.items()]
    df = pr.latest_bar_per_key(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_rows_per_symbol_and_run_summary(spark, case):
    folder, rows = case
    res = m.resolve(rows)
    expected = [(k[0], k[1], v["n_bars"]) for k, v in res.items() if v["outcome"] == "ok"]
    df = pr.rows_per_symbol(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)
    per_run = defaultdict(lambda: [0, 0, 0])
    for (run, _), v in res.items():
        per_run[run][0] += 1
        if v["outcome"] == "ok":
            per_run[run][1] += 1
            per_run[run][2] += v["n_bars"]
    expected = [(run, s, ld, s - ld, rw) for run, (s, ld, rw) in per_run.items()]
    df = pr.run_summary(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_run_status_rollup(spark, case):
    folder, rows = case
    per_run = defaultdict(Counter)
    for (run, _, _), r in m.first_landings(rows).items():
        st, _ = m.classify(r["http_status"], r["body"])
        per_run[run]["attempts"] += 1
        per_run[run][st] += 1
        if st == "no_series":
            top = dict(m.parse_object(r["body"]))
            if any(isinstance(top.get(f), str) and top.get(f) for f in ["Note", "Information"]):
                per_run[run]["throttled"] += 1
    cols = ["attempts", "ok", "bad_bar", "no_series", "malformed", "http_error", "throttled"]
    expected = [(run,) + tuple(c[x] for x in cols) for run, c in per_run.items()]
    df = pr.run_status_rollup(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), expected)


def test_bad_bar_report(spark, case):
    folder, rows = case
    expected = {}
    for k, r in m.first_landings(rows).items():
        st, entries = m.classify(r["http_status"], r["body"])
        if st != "bad_bar":
            continue
        for key, value in entries:
            problem = field = None
            if m.real_date(key) is None:
                problem = "bad_date"
            else:
                fields = dict(value[1]) if isinstance(value, tuple) else {}
                missing = [f for f in m.FIELDS if f not in fields]
                bad = [f for f in m.FIELDS if f in fields and not m.is_number(fields[f])]
                if missing:
                    problem, field = "missing_field", missing[0]
                elif bad:
                    problem, field = "bad_number", bad[0]
            if problem:
                expected[k + (key,)] = (problem, field)
    df = pr.bad_bar_report(spark, folder)
    assert_same_rows(rows_of_spark(df, df.columns), [k + v for k, v in expected.items()])


def test_approx_symbols_per_day_within_bound(spark, case):
    folder, rows = case
    exact = defaultdict(set)
    attempts = Counter()
    for r in rows:
        exact[r["fetched_at"].date()].add(r["symbol"])
        attempts[r["fetched_at"].date()] += 1
    got = {r["fetch_day"]: (r["symbols"], r["attempts"]) for r in pr.approx_symbols_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (symbols, n) in got.items():
        assert n == attempts[day]
        assert abs(symbols - len(exact[day])) <= 0.05 * len(exact[day])
