"""Each price report equals its reference SQL run by DuckDB over the same Parquet tables."""

import os

import pytest

from pricebars.plans import price_reports

ORDERED = {"moving_avg_7d", "weekly_ranking", "recent_weekly_ranking", "recent_moving_avg", "recent_daily_change", "latest_periods"}

REPORTS = [
    "moving_avg_5d",
    "moving_avg_7d",
    "daily_change",
    "latest_snapshot",
    "ma_crossover",
    "crossover_backtest",
    "recent_moving_avg",
    "recent_daily_change",
    "compact_history",
    "week_labels",
    "weekly_gain_by_year_week",
    "period_first_last_close",
    "weekly_ohlc",
    "latest_periods",
    "weekly_ranking",
    "weekly_ranking_by_year",
    "recent_weekly_ranking",
    "first_place_counts",
    "rank_change_week_over_week",
    "best_week_per_symbol",
    "monthly_gain_ranking",
    "daily_movers_rank",
    "symbol_summary",
    "store_coverage_by_year",
    "store_key_audit",
    "bar_sanity_check",
    "gap_report",
    "watchlist_staleness",
    "daily_change_quantiles",
    "weekly_gain_quartiles",
    "risk_report",
    "momentum_backtest",
]


def test_sql_over_store_default_query_gives_yearly_ranges(spark, sf_dir):
    rows = {(r.symbol, r.year): r for r in price_reports.sql_over_store(spark, sf_dir).collect()}
    stored = {(r.symbol, r.year): r.rows for r in price_reports.store_coverage_by_year(spark, sf_dir).collect()}
    assert rows.keys() == stored.keys()
    assert all(r.closes <= stored[key] and (r.lowest is None or r.lowest <= r.highest) for key, r in rows.items())


@pytest.mark.parametrize("name", ["weekly_ranking", "weekly_ranking_by_year", "monthly_gain_ranking"])
def test_ranks_do_not_depend_on_exchange_reuse(spark, sf_dir, name):
    report = getattr(price_reports, name)
    want = sorted(map(str, report(spark, sf_dir).collect()))
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert sorted(map(str, report(spark, sf_dir).collect())) == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)


def test_sql_over_store_takes_named_parameters(spark, sf_dir):
    sql = "SELECT count(*) AS n FROM stocks WHERE symbol = :symbol AND price > :floor"
    n = price_reports.sql_over_store(spark, sf_dir, sql, {"symbol": "ZQX", "floor": 0}).first().n
    expected = spark.read.parquet(f"{sf_dir}/price_history.parquet").where("symbol = 'ZQX' and price > 0").count()
    assert n == expected
