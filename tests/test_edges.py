"""Hand-worked edge cases: warm-up rows, NULL and zero closes, week 00, ties, bad payloads, upserts.

All rows here are invented for the tests; the expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricebars.operators import payloads as ops
from pricebars.operators import windows
from pricebars.functions import numeric
from pricebars.plans import jobs, payload_reports, price_reports
from pricebars.sources import schemas
from pricebars.sources import store as st
from pricebars.sources import tables

D = dt.date


def _bars_folder(spark, folder, rows):
    os.makedirs(folder, exist_ok=True)
    df = spark.createDataFrame(
        [(s, d, None, None, None, None if p is None else Decimal(str(p))) for s, d, p in rows], schemas.BARS
    )
    df.write.mode("overwrite").parquet(os.path.join(folder, "price_history.parquet"))
    return folder


# -- two full weeks of three made-up symbols ------------------------------------------

WEEKS = {
    "OAK": [50, 52, 51, 54, 55, 60, 57, 63],
    "ELM": [8, 8, 10, 9, 10, 10, 9, 8],
    "ASH": [200, 190, 180, 190, 190, 200, 210, 205],
}
WEEK_DAYS = [D(2025, 3, d) for d in [3, 4, 5, 6, 7, 10, 11, 12]]


@pytest.fixture(scope="module")
def weeks_dir(spark, tmp_path_factory):
    rows = [(s, d, p) for s, ps in WEEKS.items() for d, p in zip(WEEK_DAYS, ps)]
    return _bars_folder(spark, str(tmp_path_factory.mktemp("weeks")), rows)


def test_moving_average_warms_up_and_slides(spark, weeks_dir):
    got = _by_symbol(price_reports.moving_avg_5d(spark, weeks_dir).collect(), "moving_avg_5d")
    assert got["ELM"] == pytest.approx([8, 8, 26 / 3, 8.75, 9, 9.4, 9.6, 9.2])
    change = _by_symbol(price_reports.daily_change(spark, weeks_dir).collect(), "pct_change")
    assert change["ASH"][:3] == [None, pytest.approx(-5), pytest.approx(-100 / 19)]


def test_weekly_ranking_of_two_weeks(spark, weeks_dir):
    rows = [(r.week, r.symbol, round(r.weekly_gain, 4), r.rank_in_week)
            for r in price_reports.weekly_ranking(spark, weeks_dir).collect()]
    assert rows == [
        ("09", "ELM", 25.0, 1), ("09", "OAK", 10.0, 2), ("09", "ASH", -5.0, 3),
        ("10", "OAK", 5.0, 1), ("10", "ASH", 2.5, 2), ("10", "ELM", -20.0, 3),
    ]


def test_reports_take_the_table_that_jobs_write(spark, weeks_dir, scratch_dir):
    bars = spark.read.parquet(os.path.join(weeks_dir, "price_history.parquet"))
    store = st.PriceStore(spark, os.path.join(scratch_dir, "table")).create()
    store.merge(bars)
    reports = [price_reports.moving_avg_5d, price_reports.moving_avg_7d, price_reports.daily_change, price_reports.weekly_ranking,
               price_reports.recent_moving_avg, price_reports.recent_daily_change, price_reports.recent_weekly_ranking]
    for report in reports:
        assert sorted(map(str, report(spark, store.read()).collect())) == sorted(map(str, report(spark, weeks_dir).collect()))


def test_flat_prices_never_cross(spark, tmp_path):
    days = [D(2025, 3, d) for d in range(3, 29)]
    folder = _bars_folder(spark, str(tmp_path), [("FLAT", d, "0.10") for d in days])
    assert price_reports.ma_crossover(spark, folder).count() == 0


def test_nearly_equal_gains_at_high_prices_get_different_ranks(spark, tmp_path):
    closes = {"AAA": ("700000.0001", "700000.0003"), "BBB": ("700000.0002", "700000.0004"), "CCC": ("350000.0001", "350000.0002"),
              "DDD": ("700000.0002", "700000.0004")}
    folder = _bars_folder(spark, str(tmp_path), [(s, D(2025, 3, 3 + i), p) for s, ps in closes.items() for i, p in enumerate(ps)])
    got = {r.symbol: r.rank_in_week for r in price_reports.weekly_ranking(spark, folder).collect()}
    # 1/350000.0001 is less than 2/700000.0001 and equal to 2/700000.0002.
    assert got == {"AAA": 1, "BBB": 2, "CCC": 2, "DDD": 2}


# -- edge bars ------------------------------------------------------------------------

EDGE_DAYS = [D(2025, 12, 29), D(2025, 12, 31), D(2026, 1, 2), D(2026, 1, 5), D(2026, 1, 6), D(2026, 1, 9)]
EDGE = {
    "AAA": [10, 11, 12, 8, 9, 10],
    "BBB": [20, 22, None, 40, 44, 50],
    "CCC": [5, 4, 3, 0, 2, 4],
    "DDD": [1000, 1100.04, "-", 10, "-", 9],
}


@pytest.fixture(scope="module")
def edge_bars(spark, tmp_path_factory):
    rows = [(s, d, p) for s, ps in EDGE.items() for d, p in zip(EDGE_DAYS, ps) if p != "-"]
    folder = _bars_folder(spark, str(tmp_path_factory.mktemp("edge")), rows)
    return folder, spark.read.parquet(os.path.join(folder, "price_history.parquet"))


def _by_symbol(rows, col):
    out = {}
    for r in sorted(rows, key=lambda r: (r.symbol, r.date)):
        out.setdefault(r.symbol, []).append(r[col])
    return out


def test_edge_rounded_average_and_change(spark, edge_bars):
    _, bars = edge_bars
    avg = windows.with_moving_average_rounded(bars, 5).collect()
    assert _by_symbol(avg, "moving_avg_5d") == {
        "AAA": [10, 10.5, 11, 10.25, 10, 10],
        "BBB": [20, 21, 21, 27.33, 31.5, 39],
        "CCC": [5, 4.5, 4, 3, 2.8, 2.6],
        "DDD": [1000, 1050.02, 703.35, 529.76],
    }
    prev = F.lag("price").over(windows.symbol_window())
    chg = bars.withColumn("pct", numeric.percent_diff_rounded(F.col("price"), prev)).collect()
    assert _by_symbol(chg, "pct") == {
        "AAA": [None, 10, 9.09, -33.33, 12.5, 11.11],
        "BBB": [None, 10, None, None, 10, 13.64],
        "CCC": [None, -20, -25, -100, None, 100],
        "DDD": [None, 10, -99.09, -10],
    }


def test_edge_recent_weekly_ranking(spark, edge_bars):
    folder, _ = edge_bars
    got = [(r.week, r.symbol, r.weekly_gain, r.rank_in_week) for r in price_reports.recent_weekly_ranking(spark, folder).collect()]
    assert got == [
        ("2026-01", "AAA", 25.0, 1), ("2026-01", "BBB", 25.0, 1), ("2026-01", "DDD", -10.0, 3), ("2026-01", "CCC", None, 4),
        ("2026-00", "AAA", 0.0, 1), ("2026-00", "CCC", 0.0, 1), ("2026-00", "BBB", None, 3),
        ("2025-52", "AAA", 10.0, 1), ("2025-52", "BBB", 10.0, 1), ("2025-52", "DDD", 10.0, 1), ("2025-52", "CCC", -20.0, 4),
    ]


def test_edge_unrounded_ranking_breaks_the_rounding_tie(spark, edge_bars):
    folder, _ = edge_bars
    week52 = [(r.symbol, r.rank_in_week) for r in price_reports.weekly_ranking(spark, folder).collect() if r.week == "52"]
    assert week52 == [("DDD", 1), ("AAA", 2), ("BBB", 2), ("CCC", 4)]


def test_week_labels_split_new_year(spark, edge_bars):
    folder, _ = edge_bars
    labels = {r.date: (r.week, r.year_week) for r in price_reports.week_labels(spark, folder).collect()}
    assert labels[D(2025, 12, 31)] == ("52", "2025-52")
    assert labels[D(2026, 1, 2)] == ("00", "2026-00")
    assert labels[D(2026, 1, 5)] == ("01", "2026-01")


# -- edge payloads ------------------------------------------------------------------

GOOD = json.dumps({"Time Series (Daily)": {
    "2026-01-06": {"1. open": "8.1000", "2. high": "9.2500", "3. low": "8.0000", "4. close": "9.0000", "extra": "1"},
    "2026-01-05": {"1. open": "8.5000", "2. high": "8.7500", "3. low": "7.9000", "4. close": "8.0000"}}})
ENTRY = '{"1. open": "1", "2. high": "9", "3. low": "1", "4. close": "%s"}'
EDGE_PAYLOADS = [
    ("AAA", 1, 200, GOOD),
    ("BBB", 1, 200, '{"Note": "slow down"}'),
    ("BBB", 2, 200, GOOD),
    *[("CCC", a, 200, '{"Error Message": "unknown symbol"}') for a in range(1, 5)],
    ("CCC", 5, 200, GOOD),
    ("DDD", 1, 500, GOOD),
    ("EEE", 1, 200, "<html>"),
    ("FFF", 1, 200, '{"Note": "", "Information": "daily cap"}'),
    ("GGG", 1, 200, '{"x": 1}'),
    ("HHH", 1, 200, '{"Time Series (Daily)": {}}'),
    ("III", 1, 200, '{"Time Series (Daily)": null}'),
    ("JJJ", 1, 200, '{"Time Series (Daily)": {"2026-01-05": {"1. open": "1", "2. high": "2", "3. low": "1"}, '
                    '"2026-01-06": ' + ENTRY % "abc" + ', "2026-02-30": ' + ENTRY % "2" + "}}"),
    ("KKK", 1, 200, '{"Time Series (Daily)": {"2026-01-05": ' + ENTRY % "2" + ', "2026-01-05": ' + ENTRY % "8" + "}}"),
]


@pytest.fixture(scope="module")
def edge_payloads(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("payloads"))
    t0 = dt.datetime(2026, 1, 6, 18, 0, 0)
    rows = [(1, s, a, code, body, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=5))
            for i, (s, a, code, body) in enumerate(EDGE_PAYLOADS)]
    spark.createDataFrame(rows, schemas.PAYLOADS).write.parquet(os.path.join(folder, "payloads.parquet"))
    return folder


def test_edge_classification(spark, edge_payloads):
    got = {(r.symbol, r.attempt): (r.status, r.n_bars) for r in payload_reports.classify_payloads(spark, edge_payloads).collect()}
    assert got[("AAA", 1)] == ("ok", 2)
    assert got[("BBB", 1)] == ("no_series", None) and got[("BBB", 2)] == ("ok", 2)
    assert got[("DDD", 1)] == ("http_error", None)
    assert got[("EEE", 1)] == ("malformed", None)
    assert got[("FFF", 1)] == ("no_series", None)
    assert got[("GGG", 1)] == ("no_series", None)
    assert got[("HHH", 1)] == ("ok", 0)
    assert got[("III", 1)] == ("no_series", None)
    assert got[("JJJ", 1)] == ("bad_bar", None)
    assert got[("KKK", 1)] == ("ok", 1)
    notes = {r.symbol: r.note for r in payload_reports.payload_error_note(spark, edge_payloads).collect()}
    assert notes["FFF"] == "daily cap"
    assert notes["GGG"] == '{"x": 1}'
    problems = {(r.date_text, r.problem, r.field) for r in payload_reports.bad_bar_report(spark, edge_payloads).collect()}
    assert problems == {("2026-01-05", "missing_field", "4. close"), ("2026-01-06", "bad_number", "4. close"),
                        ("2026-02-30", "bad_date", None)}


def test_edge_resolution_and_bars(spark, edge_payloads):
    res = {r.symbol: (r.resolved_attempt, r.outcome, r.attempts) for r in payload_reports.resolve_attempts(spark, edge_payloads).collect()}
    assert res["BBB"] == (2, "ok", 2)
    assert res["CCC"] == (None, "failed", 4)
    assert res["JJJ"] == (1, "bad_bar", 1)
    bars = {(r.symbol, r.date): r.price for r in payload_reports.parse_bars(spark, edge_payloads).collect()}
    assert bars[("KKK", D(2026, 1, 5))] == Decimal("8.0000")
    assert bars[("AAA", D(2026, 1, 6))] == Decimal("9.0000")


def test_edge_strict_load_raises_and_writes_nothing(spark, edge_payloads, edge_bars):
    _, base = edge_bars
    store = st.copy_of(spark, base, "edge-strict")
    with pytest.raises(jobs.RunFailed, match=r"run 1, CCC: no_series \(unknown symbol\)"):
        jobs.load_strict(spark, spark.read.parquet(os.path.join(edge_payloads, "payloads.parquet")), store, fail_on_error=True)
    assert store.read().exceptAll(base.select(*schemas.BAR_COLUMNS)).count() == 0
    assert store.read().count() == base.count()


def test_edge_lenient_load_takes_usable_first_attempts(spark, edge_payloads):
    empty = spark.createDataFrame([], schemas.BARS)
    store = st.copy_of(spark, empty, "edge-lenient")
    report = jobs.load_lenient(spark, spark.read.parquet(os.path.join(edge_payloads, "payloads.parquet")), store)
    loaded = {r.symbol for r in report.collect() if r.status == "ok"}
    assert loaded == {"AAA", "HHH", "KKK"}
    assert store.read().count() == 3


# -- upsert cases -----------------------------------------------------------------------


def _files(folder):
    out = set()
    for root, _, names in os.walk(folder):
        out |= {(os.path.join(root, n), os.path.getmtime(os.path.join(root, n))) for n in names}
    return out


def test_upsert_cases(spark, scratch_dir):
    stored = spark.createDataFrame(
        [("AAA", D(2025, 12, 31), None, None, None, Decimal("11")), ("AAA", D(2026, 1, 2), None, None, None, Decimal("12")),
         ("BBB", D(2026, 1, 2), None, None, None, Decimal("30"))], schemas.BARS)
    store = st.PriceStore(spark, os.path.join(scratch_dir, "table")).load_initial(stored)
    bars = spark.createDataFrame(
        [(2, "AAA", 1, D(2026, 1, 2), None, None, None, Decimal("12.5")), (2, "AAA", 1, D(2026, 1, 5), None, None, None, Decimal("8")),
         (3, "AAA", 1, D(2026, 1, 5), None, None, None, Decimal("8.25"))],
        "run_id bigint, symbol string, attempt int, date date, open decimal(18,4), high decimal(18,4), low decimal(18,4), price decimal(18,4)")
    batch = ops.last_write_wins(bars, ["run_id", "attempt"], keep=[])
    before_2025 = _files(os.path.join(store.path, "year=2025"))
    store.merge(batch)
    assert not list(Path(st.work_root(spark).removeprefix("file:")).glob("merge-batch-*"))
    want = {("AAA", D(2025, 12, 31)): Decimal("11"), ("AAA", D(2026, 1, 2)): Decimal("12.5"),
            ("AAA", D(2026, 1, 5)): Decimal("8.25"), ("BBB", D(2026, 1, 2)): Decimal("30")}
    assert {(r.symbol, r.date): r.price for r in store.read().collect()} == want
    assert _files(os.path.join(store.path, "year=2025")) == before_2025
    store.merge(batch)
    store.merge(batch.limit(0))
    assert {(r.symbol, r.date): r.price for r in store.read().collect()} == want
    assert store.append(batch).count() > 0
    assert {(r.symbol, r.date): r.price for r in store.read().collect()} == want
    with pytest.raises(st.KeyViolation):
        store.merge(spark.createDataFrame([(None, D(2026, 1, 7), None, None, None, Decimal("1"))], schemas.BARS))


def _statuses(spark, bodies):
    df = spark.createDataFrame([(1, "X", i + 1, 200, b) for i, b in enumerate(bodies)],
                               "run_id bigint, symbol string, attempt int, http_status int, body string")
    return df, [r.status for r in ops.classify(df).orderBy("attempt").collect()]


def test_white_space_around_a_body_is_allowed(spark):
    bodies = [before + GOOD + after for before, after in [("\n", ""), ("", "\n"), ("\t", "\t"), ("\r\n", "\r\n"), (" ", " \n")]]
    assert _statuses(spark, bodies)[1] == ["ok"] * len(bodies)


def test_numerals_and_dates_end_where_they_seem_to(spark):
    # Made-up entries with a line break at the end of a price and of a date.
    price = '{"Time Series (Daily)": {"2026-01-05": ' + ENTRY % "1\\n" + "}}"
    date = '{"Time Series (Daily)": {"2026-01-05\\n": ' + ENTRY % "1" + "}}"
    assert _statuses(spark, [price, date])[1] == ["bad_bar", "bad_bar"]


def test_notes_must_be_strings(spark):
    # Made-up answers whose notes are numbers, objects or missing.
    bodies = ['{"Note": 5, "Information": "cap"}', '{"Note": {"a": 1}}', '{"Note": true, "Error Message": "gone"}', '{"Note": "5"}', '{"Note": null}']
    df, statuses = _statuses(spark, bodies)
    assert statuses == ["no_series"] * 5
    assert [r.note for r in ops.error_notes(df).orderBy("attempt").collect()] == ["cap", bodies[1], "gone", "5", bodies[4]]


def test_a_series_written_as_a_string_is_no_series(spark):
    """Such a response is not usable, so a good second attempt is loaded."""
    series = {"2026-06-01": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2"}}
    at = dt.datetime(2026, 6, 2)
    bodies = [{"Time Series (Daily)": text} for text in ("{}", "x", json.dumps(series))] + [{"Time Series (Daily)": {"2026-06-01": 5}}]
    rows = [(i, "ABC", 1, 200, json.dumps(body), at, at) for i, body in enumerate(bodies)]
    rows += [(i, "ABC", 2, 200, json.dumps({"Time Series (Daily)": series}), at, at) for i in range(3)]
    payloads = spark.createDataFrame(rows, schemas.PAYLOADS)
    statuses = {(r.run_id, r.attempt): r.status for r in ops.classify_payloads(payloads).collect()}
    assert [statuses[i, 1] for i in range(4)] == ["no_series"] * 3 + ["bad_bar"]
    store = st.PriceStore(spark, st.new_job_folder(spark, "string-series") + "/table").create()
    report = jobs.load_strict(spark, payloads.where("run_id < 3"), store)
    assert {r.outcome for r in report.collect()} == {"loaded"} and store.read().count() == 1


def test_malformed_bodies(spark):
    # Made-up bodies that are not exactly one JSON object.
    bodies = ["{'Note': 'slow'}", '{"Note": "two\nlines"}', GOOD.replace('"', "'"), '{"a": 1}{"b": 2}', '{"a": 1} tail', '[{"a": 1}]', '"text"', "", "null", '{"a": {"b":', "<html><head>"]
    df = spark.createDataFrame([(1, "X", i + 1, 200, b) for i, b in enumerate(bodies)],
                               "run_id bigint, symbol string, attempt int, http_status int, body string")
    assert {r.status for r in ops.classify(df).collect()} == {"malformed"}


def test_replace_keys_can_empty_a_year(spark, scratch_dir):
    stored = spark.createDataFrame(
        [("AAA", D(2024, 5, 2), None, None, None, Decimal("1")), ("AAA", D(2025, 5, 2), None, None, None, Decimal("2"))],
        schemas.BARS)
    store = st.PriceStore(spark, os.path.join(scratch_dir, "table")).load_initial(stored)
    removed = spark.createDataFrame([("AAA", D(2024, 5, 2))], "symbol string, date date")
    store.replace_keys(spark.createDataFrame([], schemas.BARS), removed)
    assert [(r.symbol, r.date) for r in store.read().collect()] == [("AAA", D(2025, 5, 2))]


def test_response_files_read_in_payload_layout(spark, scratch_dir):
    root = os.path.join(scratch_dir, "responses")
    for run, sym, att, body in [(7, "AAA", 1, GOOD), (7, "BBB", 1, '{"Note": "slow down"}'), (7, "BBB", 2, GOOD)]:
        folder = os.path.join(root, f"run_id={run}", f"symbol={sym}", f"attempt={att}")
        os.makedirs(folder)
        with open(os.path.join(folder, "response.json"), "w") as f:
            f.write(body)
    df = tables.read_response_files(spark, root)
    assert df.columns == [f.name for f in schemas.PAYLOADS.fields]
    got = {(r.symbol, r.attempt): (r.resolved_attempt, r.outcome) for r in
           ops.resolve_attempts(df).withColumn("attempt", F.lit(0)).collect()}
    assert got == {("AAA", 0): (1, "ok"), ("BBB", 0): (2, "ok")}


def test_error_policy(spark, edge_payloads):
    resolved = ops.resolve(ops.attempt_outcomes(spark.read.parquet(os.path.join(edge_payloads, "payloads.parquet"))))
    accepted, rejected = ops.apply_error_policy(resolved, "skip")
    assert {r.symbol for r in accepted.collect()} == {"AAA", "BBB", "HHH", "KKK"}
    assert {r.symbol for r in rejected.collect()} == {"CCC", "DDD", "EEE", "FFF", "GGG", "III", "JJJ"}
    with pytest.raises(ops.UnusableResponses):
        ops.apply_error_policy(resolved, "fail")


def test_catalog_table_sees_merged_years(spark, scratch_dir):
    store = st.PriceStore(spark, os.path.join(scratch_dir, "catalog_table"), table="stocks_catalog_test").create()
    store.create()
    assert spark.table("stocks_catalog_test").count() == 0
    batch = spark.createDataFrame(
        [("AAA", D(2025, 3, 3), None, None, None, Decimal("1")), ("AAA", D(2026, 3, 3), None, None, None, Decimal("2"))],
        schemas.BARS)
    store.merge(batch)
    assert {(r.symbol, r.date, r.price) for r in spark.table("stocks_catalog_test").collect()} == {
        ("AAA", D(2025, 3, 3), Decimal("1")), ("AAA", D(2026, 3, 3), Decimal("2"))}
    spark.sql("DROP TABLE stocks_catalog_test")
