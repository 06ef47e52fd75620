"""The streaming refresh across a change of resolution: a late earlier attempt takes over a request.

Bodies and prices are invented for the test.
"""

import datetime as dt
import json
import os
from decimal import Decimal

from pricebars.operators import payloads as ops
from pricebars.plans import jobs
from pricebars.sources import schemas
from pricebars.sources import store as st

D = dt.date


def _body(prices):
    entry = lambda p: {"1. open": p, "2. high": p, "3. low": p, "4. close": p}
    return json.dumps({"Time Series (Daily)": {d: entry(p) for d, p in prices.items()}})


def test_landings_are_kept_as_one_row_each(spark):
    t = dt.datetime(2026, 1, 7, 18, 0)
    rows = [(1, "AAA", 1, 200, _body({f"2026-01-{day:02}": "5" for day in range(1, 21)}), t, t), (1, "BBB", 1, 500, None, t, t)]
    landed = ops.read_landed(spark.createDataFrame(rows, schemas.PAYLOADS))
    assert landed.count() == ops.outcomes_of(landed).count() == 2
    assert ops.ordered_bars(landed).count() == 20


def test_response_files_are_loaded_in_bounded_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_AT_ONCE", 2)
    raw, state = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "state")
    base = spark.createDataFrame([("A+B", D(2026, 1, 2), None, None, None, Decimal("12"))], schemas.BARS)
    table = st.PriceStore(spark, os.path.join(scratch_dir, "table")).load_initial(base)
    os.makedirs(raw)
    assert jobs.load_response_files(spark, raw, table, base, state) is None

    def save(*responses):
        rows = spark.createDataFrame([(run, symbol, 1, body) for run, symbol, body in responses], "run_id long, symbol string, attempt int, value string")
        rows.write.mode("append").partitionBy("run_id", "symbol", "attempt").text(raw)
        return {(row["run_id"], row["symbol"], row["reason"]) for row in jobs.load_response_files(spark, raw, table, base, state).collect()}

    first = save((1, "A+B", _body({"2026-01-02": "20"})), (1, "50%", _body({"2026-01-02": "5"})), (2, "é/%41", _body({"2026-01-02": "6"})), (2, "bad ", "{}"))
    assert first == {(2, "bad ", "no_series")}
    assert save((3, "A+B", _body({"2026-01-05": "21"}))) == first
    assert {(r.symbol, r.date.day): r.price for r in table.read().collect()} == {("A+B", 2): 20, ("A+B", 5): 21, ("50%", 2): 5, ("é/%41", 2): 6}
    with open(os.path.join(state, "responses-checkpoint", "offsets", "1")) as file:
        assert file.read()  # four files took more than one batch
