"""Reports that follow a load, checked against the tables they must agree with."""

import os

import pytest
from pyspark.sql import functions as F

from pricebars.plans import jobs, payload_reports, price_reports
from pricebars.sources import tables


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_last_versions_are_the_rebuilt_table(spark, sf_dir):
    versions = payload_reports.bar_versions(spark, sf_dir).cache()
    columns = ["symbol", "date", "open", "high", "low", "price"]
    assert _rows(versions.where("to_run is null"), *columns) == _rows(jobs.rebuild_store_from_payloads(spark, sf_dir), *columns)
    assert versions.where("to_run <= from_run").count() == 0
    assert versions.where("to_run is not null").count() > 0


def test_table_as_it_stood_after_an_earlier_run(spark, sf_dir, scratch_dir):
    payloads = tables.read_payloads(spark, sf_dir)
    middle = payloads.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    payloads.where(F.col("run_id") <= middle).write.parquet(os.path.join(scratch_dir, "payloads.parquet"))
    held = payload_reports.bar_versions(spark, sf_dir).where((F.col("from_run") <= middle) & (F.col("to_run").isNull() | (F.col("to_run") > middle)))
    columns = ["symbol", "date", "open", "high", "low", "price"]
    assert _rows(held, *columns) == _rows(jobs.rebuild_store_from_payloads(spark, scratch_dir), *columns)


def test_refresh_reports_the_table_it_wrote(spark, sf_dir):
    got = {r.symbol: r for r in jobs.refresh_and_report(spark, sf_dir).collect()}
    rebuilt = jobs.rebuild_store_from_payloads(spark, sf_dir)
    stored = tables.read_price_history(spark, sf_dir)
    table = rebuilt.unionByName(stored.join(rebuilt, ["symbol", "date"], "left_anti")).cache()
    snapshot = price_reports.latest_snapshot(spark, table).collect()
    ranks = {(r.symbol, r.year_week): (r.weekly_gain, r.rank_in_week) for r in price_reports.weekly_ranking_by_year(spark, table).collect()}
    assert got.keys() == {r.symbol for r in snapshot}
    for r in snapshot:
        own = got[r.symbol]
        assert own.date == r.date and own.pct_change == (r.pct_change if r.pct_change is None else pytest.approx(r.pct_change))
        assert (own.weekly_gain, own.rank_in_week) == ranks[(r.symbol, own.year_week)]
