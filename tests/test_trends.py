"""The stored report of changes and averages against a full recomputation. All rows are made up for the test."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from pricebars.plans import trends
from pricebars.sources import schemas
from pricebars.sources import store as st


def _bars(spark, prices):
    return spark.createDataFrame([(s, d, None, None, None, None if p is None else Decimal(p)) for (s, d), p in prices.items()], schemas.BARS)


def _rows(df):
    return sorted(map(repr, df.select("symbol", "date", *trends.VALUES).collect()))


@pytest.fixture()
def tables(spark, scratch_dir):
    def start(prices):
        store = st.PriceStore(spark, os.path.join(scratch_dir, "prices")).load_initial(_bars(spark, prices))
        report = trends.trend_table(spark, os.path.join(scratch_dir, "trends"))
        trends.build(report, store)
        return store, report

    return start


def test_updates_after_random_loads_equal_a_full_recomputation(spark, tables):
    rnd = random.Random(8)
    day = lambda years: dt.date(rnd.choice(years), rnd.randint(1, 12), rnd.randint(1, 28))
    # "GAPS" has so few bars that its windows reach over several years.
    some = lambda n, years: {(rnd.choice("AB"), day(years)): rnd.randint(1, 99) for _ in range(n)} | {("GAPS", day(years)): rnd.choice([None, 7])}
    held = {key: price for year in range(2015, 2022) for key, price in some(25, [year]).items()}
    store, report = tables(held)
    for years in ([2018], [2015, 2021], [2022], [2016, 2017]):
        batch = some(4, years)
        gone = dict(rnd.sample(sorted((key, 1) for key in held if key[1].year == years[0] and key not in batch), 2)) if years[0] in (2015, 2016) else {}
        held = {key: price for key, price in (held | batch).items() if key not in gone}
        changed = _bars(spark, batch | gone)
        store.replace_keys(_bars(spark, batch), changed)
        trends.update(report, store, changed)
        assert _rows(report.read_years(report.years())) == _rows(trends.trends(store.read()))


def test_altered_figures_are_listed_once(spark, tables, scratch_dir):
    day = lambda n: dt.date(2020, 12, 28) + dt.timedelta(days=n)
    store, report = tables({("A", day(n)): price for n, price in enumerate([10, 20, 40, None, 5, 0, 7, 8])} | {("B", day(0)): 3})

    def load(name, batch):
        folder = os.path.join(scratch_dir, name)
        store.merge(_bars(spark, batch))
        trends.update(report, store, _bars(spark, batch), altered=folder)
        return {(row["symbol"], (row["date"] - day(0)).days): tuple(row)[2:] for row in trends.read_altered(spark, folder).collect()}

    # The second day's change stays at 100%, though both of its prices double.
    found = load("first", {("A", day(0)): 20, ("A", day(1)): 40, ("C", day(0)): 1})
    assert found.pop(("C", 0)) == (True, None, None, None, 1.0)
    assert found[("A", 0)] == (False, None, None, 10.0, 20.0)
    assert found[("A", 1)] == (False, 100.0, 100.0, 15.0, 30.0)
    assert found[("A", 2)] == (False, 100.0, 0.0, 70 / 3, 100 / 3)
    # Averages change as far as the windows reach: the eighth day's holds the second day's price.
    assert sorted(found) == [("A", n) for n in range(8)]
    assert load("again", {("A", day(0)): 20, ("A", day(1)): 40, ("C", day(0)): 1}) == {}
    assert load("nothing", {}) == {}
    # Repeating an update that was already listed keeps its list.
    assert len(load("first", {("A", day(0)): 20})) == 9


def test_an_update_reads_no_other_years(spark, tables):
    days = [dt.date(year, month, 1) for year in range(2018, 2024) for month in range(1, 13)]
    store, report = tables({(symbol, day): 5 for symbol in "AB" for day in days})
    # Text in place of the files of years out of reach, made up for the test: reading them fails.
    for table in (store, report):
        for year in (2018, 2019, 2023):
            folder = os.path.join(table.path, f"year={year}")
            for name in os.listdir(folder):
                if name.endswith(".parquet"):
                    with open(os.path.join(folder, name), "w") as file:
                        file.write("not a table")
    batch = _bars(spark, {("A", dt.date(2021, 12, 1)): 12})
    store.merge(batch)
    assert trends.update(report, store, batch) == [2021, 2022]
    averages = {row["date"]: row["moving_avg_7d"] for row in report.read_years([2021, 2022]).where("symbol = 'A'").collect()}
    assert [averages[day] for day in days[47:55]] == [6.0] * 7 + [5.0]
