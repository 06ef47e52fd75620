"""Plan shapes the reports rely on for scale, read from the physical plans without running them."""

import pytest

from pricebars.plans import jobs, payload_reports, price_reports
from pricebars.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PRICE = ["moving_avg_5d", "moving_avg_7d", "daily_change", "latest_snapshot", "weekly_gain_by_year_week",
         "daily_movers_rank", "gap_report", "symbol_summary", "recent_moving_avg", "recent_daily_change"]
PAYLOAD = ["classify_payloads", "payload_error_note", "resolve_attempts", "parse_bars", "bad_bar_report",
           "latest_bar_per_key", "run_summary", "revision_history", "unknown_symbol_requests"]


@pytest.mark.parametrize("name", PRICE + PAYLOAD)
def test_no_python_in_plans(spark, sf_dir, name):
    module = price_reports if name in PRICE else payload_reports
    plan = _plan(getattr(module, name)(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["parse_bars", "payload_error_note", "bad_bar_report", "latest_bar_per_key", "revision_history"])
def test_bodies_parsed_once(spark, sf_dir, name):
    plan = _plan(getattr(payload_reports, name)(spark, sf_dir))
    assert plan.count("from_json(StructField(Time Series (Daily),MapType") == 1


def test_symbol_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(price_reports.recent_moving_avg(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,ZQX)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(price_reports.moving_avg_5d(spark, sf_dir))
    assert "ReadSchema: struct<symbol:string,date:date,price:decimal(18,4)>" in plan


def test_top_ten_limited_before_the_exchange(spark, sf_dir):
    plan = _plan(price_reports.daily_movers_rank(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bars_cross_one_exchange(spark, sf_dir):
    assert _plan(payload_reports.latest_bar_per_key(spark, sf_dir)).count("Exchange hashpartitioning") == 1


def test_loads_set_other_attempts_aside_before_reducing(spark, sf_dir):
    with jobs.staged_responses(spark, tables.read_payloads(spark, sf_dir)) as landed:
        accepted = landed.where("attempt = 1").select("run_id", "symbol", "attempt").distinct()
        plan = jobs._request_bars(landed, accepted)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [symbol") < plan.index("Join LeftSemi")


def test_reports_without_notes_do_not_look_them_up(spark, sf_dir):
    assert "variant_get" not in _plan(payload_reports.resolve_attempts(spark, sf_dir))
    assert "variant_get" in _plan(payload_reports.payload_error_note(spark, sf_dir))
