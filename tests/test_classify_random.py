"""Classification and bar counts of many generated bodies against the plain-Python reading.

All bodies are generated for the test: valid series, damaged entries, notes, and text that is not
one JSON object.
"""

import json
import random

from pricebars.operators import payloads as ops
from tests import payload_model as m

FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


def _value(rnd):
    return rnd.choice(["12.5", "7", "-3.25", "0.0001", "abc", "N/A", "", "1e5", "+4", "5.", ".5", 12.5, None, {"x": 1}])


def _date(rnd):
    return rnd.choice(["2026-01-05", "2026-01-06", "2026-02-28", "2026-02-30", "2026/06/01", "2026-13-01", "2024-02-29",
                       "2026-1-5", "20260105"])


def _entry(rnd):
    if rnd.random() < 0.05:
        return "not an object"
    fields = {f: (_value(rnd) if rnd.random() < 0.15 else rnd.choice(["1.0000", "2.5", "3"])) for f in FIELDS}
    for f in FIELDS:
        if rnd.random() < 0.05:
            fields.pop(f, None)
    return fields


def _series_text(rnd):
    pairs = [(_date(rnd) if rnd.random() < 0.3 else "2026-01-0%d" % rnd.randint(1, 9), _entry(rnd)) for _ in range(rnd.randint(0, 6))]
    return "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v) for k, v in pairs) + "}"


def _body(rnd):
    kind = rnd.random()
    if kind < 0.5:
        extra = rnd.choice(['"Meta Data": {"symbol": "X"}, ', "", '"Note": "", '])
        return "{" + extra + '"Time Series (Daily)": ' + _series_text(rnd) + "}"
    if kind < 0.65:
        return json.dumps({rnd.choice(["Note", "Information", "Error Message", "x"]): rnd.choice(["", "slow down", 5])})
    if kind < 0.7:
        return '{"Time Series (Daily)": ' + rnd.choice(["null", "[]", '"text"', "3", "{}"]) + "}"
    if kind < 0.8:
        return rnd.choice(["<html><head>", "", "null", "[1, 2]", '"text"', '{"a": 1} tail', '{"a": 1}{"b": 2}', "  {}  "])
    good = "{" + '"Time Series (Daily)": ' + _series_text(rnd) + "}"
    return good[: rnd.randint(1, len(good))]


def test_random_bodies_match_the_plain_reading(spark):
    rnd = random.Random(2026)
    rows = [(1, "S", i + 1, rnd.choice([200, 200, 200, 404, None]), _body(rnd)) for i in range(600)]
    df = spark.createDataFrame(rows, "run_id bigint, symbol string, attempt int, http_status int, body string")
    got = {r.attempt: (r.status, r.n_bars) for r in ops.classify(df).select("attempt", "status", "n_bars").collect()}
    for _, _, attempt, status, body in rows:
        want, entries = m.classify(status, body)
        n = len({k for k, _ in entries}) if want == "ok" else None
        assert got[attempt] == (want, n), (body, got[attempt], want)
