"""Random sequences of merges into the year-partitioned store against a dictionary overlay.

All rows are generated for the test.
"""

import datetime as dt
import os
import random
from decimal import Decimal

from pricebars.sources import schemas
from pricebars.sources import store as st


def _bars(rnd, n, symbols, years):
    keys = {(rnd.choice(symbols), dt.date(rnd.choice(years), rnd.randint(1, 12), rnd.randint(1, 28))) for _ in range(n)}
    return {k: Decimal(rnd.randint(1, 99999)) / 100 for k in keys}


def test_random_merges_match_overlay(spark, scratch_dir):
    rnd = random.Random(5)
    symbols, years = ["AAA", "BBB", "ccc", "DD D"], [2019, 2020, 2021, 2022]
    want = _bars(rnd, 60, symbols, years[:3])
    store = st.PriceStore(spark, os.path.join(scratch_dir, "t")).load_initial(
        spark.createDataFrame([(s, d, None, None, None, p) for (s, d), p in want.items()], schemas.BARS)
    )
    for _ in range(3):
        batch = _bars(rnd, 25, symbols, years)
        rows = [(s, d, p, p, p, p) for (s, d), p in batch.items()]
        store.merge(spark.createDataFrame(rows, schemas.BARS))
        for k, p in batch.items():
            want[k] = p
        got = {(r.symbol, r.date): r.price for r in store.read().collect()}
        assert got == want
