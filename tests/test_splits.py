"""Splits planted in made-up price histories are found; real falls are not."""

import datetime as dt
import random

import pytest

from pricebars.operators import splits

SCHEMA = "symbol string, date date, open double, high double, low double, price double"


def made_up_history(symbol, falls, days=200, seed=1, scale=1.0, volatility=0.03):
    """Daily bars of a random walk whose as-traded prices fall by some ratio on some days."""
    rng = random.Random(seed)
    close, rows = 100.0 * scale, []
    for day in range(days):
        opened = close * (1 + rng.gauss(0, volatility / 3)) / falls.get(day, 1)
        close = opened * (1 + rng.gauss(0, volatility))
        rows.append((symbol, dt.date(2024, 1, 1) + dt.timedelta(day), opened, max(opened, close) * 1.01, min(opened, close) * 0.99, close))
    return rows


def test_splits_are_told_from_crashes(spark):
    planted = {"two": {50: 2.0}, "both": {60: 1.5, 150: 3.0}, "crash": {70: 2.45}, "slow": {}, "ten": {199: 10.0, 1: 4.0}}
    rows = [row for symbol, falls in planted.items() for row in made_up_history(symbol, falls)]
    # The day before a split lacks its close, the day itself its open, and one day all prices.
    rows = [(s, d, None if (s, i % 200) == ("two", 50) else o, h, l, None if (s, i % 200) == ("two", 49) else p) for i, (s, d, o, h, l, p) in enumerate(rows)]
    rows[30] = (*rows[30][:2], None, None, None, None)
    real = {**planted, "crash": {}}
    for row in splits.with_split_factor(spark.createDataFrame(rows, SCHEMA)).collect():
        day = (row["date"] - dt.date(2024, 1, 1)).days
        factor = 1.0
        for at, ratio in real[row["symbol"]].items():
            factor *= ratio if day < at else 1
        assert (row["split"], row["factor"]) == (real[row["symbol"]].get(day), factor)


def test_scale_does_not_matter_and_gains_across_splits_are_right(spark):
    plain = made_up_history("a", {})
    traded = {scale: made_up_history("a", {80: 2.0, 120: 1.5}, scale=scale) for scale in (1.0, 1e-3, 7e5)}
    for scale, rows in traded.items():
        adjusted = {row["date"]: row for row in splits.adjust_for_splits(spark.createDataFrame(rows, SCHEMA)).collect()}
        for day in range(1, 200):
            gain = lambda name, rows: rows[plain[day][1]][name] / rows[plain[day - 1][1]][name]
            truth = {row[1]: dict(zip(("symbol", "date", "open", "high", "low", "price"), row)) for row in plain}
            assert gain("price", adjusted) == pytest.approx(gain("price", truth))


def test_no_bars(spark):
    assert splits.with_split_factor(spark.createDataFrame([], SCHEMA)).count() == 0
