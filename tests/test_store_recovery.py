"""Merges that die half-way, and tables published for reports. All rows are made up for the test."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebars.plans import price_reports
from pricebars.sources import schemas
from pricebars.sources import store as st

YEARS = [2019, 2020, 2021]


class WriterDied(Exception):
    pass


def _bars(spark, prices):
    return spark.createDataFrame([(s, d, None, None, None, Decimal(p)) for (s, d), p in prices.items()], schemas.BARS)


def _content(store):
    return {(r.symbol, r.date): int(r.price) for r in store.read().collect()}


@pytest.fixture()
def stored():
    return {(symbol, dt.date(year, 3, day)): 10 for symbol in "AB" for year in YEARS for day in (1, 2)}


@pytest.fixture()
def store(spark, scratch_dir, stored):
    return st.PriceStore(spark, os.path.join(scratch_dir, "table")).load_initial(_bars(spark, stored))


@pytest.mark.parametrize("loses_a_year", [False, True])
@pytest.mark.parametrize("next_step", ["create", "merge", "append"])
def test_a_merge_that_dies_after_one_year_is_finished(spark, store, stored, monkeypatch, loses_a_year, next_step):
    write_years = st._write_years

    def write_one_year(df, path, mode, dynamic=True):
        write_years(df.where(F.col("year") == 2019), path, mode, dynamic)
        if loses_a_year:  # died between deleting a year's old files and moving in the new ones
            shutil.rmtree(os.path.join(path, "year=2020"))
        raise WriterDied

    batch = {("A", dt.date(year, 3, 2)): 20 for year in YEARS} | {("C", dt.date(2021, 5, 1)): 30}
    with monkeypatch.context() as patched, pytest.raises(WriterDied):
        patched.setattr(st, "_write_years", write_one_year)
        store.merge(_bars(spark, batch))
    want = stored | batch
    assert _content(store) != want

    restarted = st.PriceStore(spark, store.path)
    later = {("D", dt.date(2020, 7, 1)): 40}
    if next_step == "create":
        restarted.create()
    elif next_step == "merge":
        restarted.merge(_bars(spark, later))
        want |= later
    else:
        assert restarted.append(_bars(spark, later)).isEmpty()
        want |= later
    assert _content(restarted) == want
    assert restarted.recover() == 0
    assert _content(restarted) == want


def test_a_removal_that_dies_is_finished(spark, store, stored, monkeypatch):
    def die(self, year):
        raise WriterDied

    gone = {key: price for key, price in stored.items() if key[1].year == 2020}
    with monkeypatch.context() as patched, pytest.raises(WriterDied):
        patched.setattr(st.PriceStore, "_drop_year", die)
        store.replace_keys(_bars(spark, {("A", dt.date(2021, 3, 1)): 50}), _bars(spark, gone))
    assert store.recover() == 1
    assert _content(store) == {key: price for key, price in stored.items() if key not in gone} | {("A", dt.date(2021, 3, 1)): 50}


def test_a_merge_that_dies_before_its_journal_is_complete_changes_nothing(spark, store, stored, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(Exception):
        patched.setattr(st, "REPLACED", "no schema at all")  # fails after the rows were written
        store.merge(_bars(spark, {("A", dt.date(2020, 3, 1)): 60}))
    assert os.listdir(os.path.join(store.path, st.JOURNAL))
    assert store.recover() == 0
    assert _content(store) == stored


def test_a_finished_merge_leaves_no_journal(spark, store):
    store.merge(_bars(spark, {("A", dt.date(2020, 3, 1)): 60}))
    assert not os.listdir(os.path.join(store.path, st.JOURNAL))


def test_reports_over_a_published_table_need_no_shuffle(spark, store):
    published = store.publish("published_prices", 4)
    for report in (price_reports.moving_avg_5d, price_reports.daily_change, price_reports.latest_snapshot):
        result = report(spark, published)
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
        assert sorted(result.collect()) == sorted(report(spark, store.read()).collect())
    joined = published.join(spark.table("published_prices").groupBy("symbol").agg(F.max("date").alias("last")), "symbol")
    with_merge_join = joined.hint("merge")
    assert "Exchange" not in with_merge_join._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
