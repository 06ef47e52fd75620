"""A plain-Python statement of how landed payloads are read and resolved, used as an independent check.

It works row by row with the standard ``json`` module, independently of the
Spark implementation, over tables small enough to hold in memory.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import defaultdict

FIELDS = ["1. open", "2. high", "3. low", "4. close"]
NUMERAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def real_date(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def parse_object(body):
    """The top-level object as a list of (key, value) pairs keeping repeats, or None."""
    if body is None:
        return None
    try:
        dec = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs))
        value = dec.decode(body.strip(" \t\r\n"))
    except json.JSONDecodeError:
        return None
    if not (isinstance(value, tuple) and value[0] == "obj"):
        return None
    return value[1]


def classify(http_status, body):
    """(status, series pairs or None)."""
    if http_status is None or http_status >= 400:
        return "http_error", None
    pairs = parse_object(body)
    if pairs is None:
        return "malformed", None
    top = dict(pairs)
    series = top.get("Time Series (Daily)")
    if not (isinstance(series, tuple) and series[0] == "obj"):
        return "no_series", None
    entries = series[1]
    for key, value in entries:
        if real_date(key) is None:
            return "bad_bar", entries
        if not (isinstance(value, tuple) and value[0] == "obj"):
            return "bad_bar", entries
        fields = dict(value[1])
        for f in FIELDS:
            if f not in fields or not is_number(fields[f]):
                return "bad_bar", entries
    return "ok", entries


def is_number(v):
    """A plain decimal numeral written as a string, or a value written as a JSON number."""
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and NUMERAL.fullmatch(v) is not None


def note_of(body):
    top = dict(parse_object(body))
    for name in ["Note", "Information", "Error Message"]:
        v = top.get(name)
        if isinstance(v, str) and v != "":
            return v
    return body


def to_price(text):
    return decimal.Decimal(text).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)


def first_landings(rows):
    """One row per (run_id, symbol, attempt): the earliest landing, then earliest fetch."""
    best = {}
    for r in rows:
        k = (r["run_id"], r["symbol"], r["attempt"])
        if k not in best or (r["landed_at"], r["fetched_at"]) < (best[k]["landed_at"], best[k]["fetched_at"]):
            best[k] = r
    return best


def bars_of(entries):
    """Date -> (open, high, low, close) with the later entry of a repeated date winning."""
    out = {}
    for key, value in entries:
        fields = dict(value[1])
        out[real_date(key)] = tuple(to_price(str(fields[f])) for f in FIELDS)
    return out


def resolve(rows, retries=3):
    """(run_id, symbol) -> dict(resolved_attempt, outcome, attempts, last_status, last_note, n_bars)."""
    firsts = first_landings(rows)
    groups = defaultdict(dict)
    for (run, sym, att), r in firsts.items():
        groups[(run, sym)][att] = r
    out = {}
    for key, atts in groups.items():
        counted = sorted(a for a in atts if 1 <= a <= retries + 1)
        resolved = None
        for a in counted:
            st, _ = classify(atts[a]["http_status"], atts[a]["body"])
            if st in ("ok", "bad_bar"):
                resolved = a
                break
        if resolved is None:
            outcome, n, n_bars = "failed", len(counted), None
        else:
            st, entries = classify(atts[resolved]["http_status"], atts[resolved]["body"])
            outcome = st
            n = len([a for a in counted if a <= resolved])
            n_bars = len({k for k, _ in entries}) if st == "ok" else None
        last_status = last_note = None
        if counted:
            lr = atts[counted[-1]]
            last_status, _ = classify(lr["http_status"], lr["body"])
            last_note = note_of(lr["body"]) if last_status == "no_series" else None
        out[key] = dict(resolved_attempt=resolved, outcome=outcome, attempts=n, last_status=last_status,
                        last_note=last_note, n_bars=n_bars)
    return out


def rows_of(duck_con):
    cur = duck_con.execute("SELECT run_id, symbol, attempt, http_status, body, fetched_at, landed_at FROM payloads")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]
