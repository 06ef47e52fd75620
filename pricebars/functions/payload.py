"""Column expressions over provider response bodies.

A body is parsed once with ``from_json`` into the ``BODY`` struct. Spark's
partial-result parsing keeps the top-level note fields even when the series
has the wrong shape, and reports such bodies in ``_corrupt_record``. One
cheaper token pass (``json_array_length``) checks that the body is exactly
one JSON value; the slower diagnosis of a misshapen series sits in a
``when`` branch that only those rare bodies reach.

Statuses, first rule that applies:

* ``http_error``  no response (NULL status) or a status of 400 and above;
* ``malformed``   the body is not exactly one JSON object;
* ``no_series``   no ``Time Series (Daily)`` key, or its value is not an object;
* ``bad_bar``     some entry has a key that is not a real ``yyyy-MM-dd`` date,
  lacks one of the four price fields, or holds a value that is not a plain
  decimal numeral (a value written as a JSON number is read as its number);
* ``ok``          otherwise; an empty series is ok.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebars.sources import schemas

OK = "ok"
BAD_BAR = "bad_bar"
NO_SERIES = "no_series"
MALFORMED = "malformed"
HTTP_ERROR = "http_error"
STATUSES = [OK, BAD_BAR, NO_SERIES, MALFORMED, HTTP_ERROR]
USABLE = [OK, BAD_BAR]

# A plain decimal numeral: optional leading minus, digits, optional point and digits.
# Both patterns end with \z, as $ would also match before a final line break.
NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# White space that JSON allows around a value.
JSON_SPACE = " \t\r\n"
STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": schemas.CORRUPT, "mode": "PERMISSIVE"}

_SERIES_TEXT = "struct<`Time Series (Daily)`: string>"
_SERIES_OBJECT = "struct<`Time Series (Daily)`: struct<any: string>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body="body") -> Column:
    """Parse a body into the ``BODY`` struct; NULL for a NULL or empty body."""
    return F.from_json(_col(body), schemas.BODY, STRICT_JSON)


def series_of(parsed) -> Column:
    return _col(parsed)[schemas.SERIES_KEY]


def is_real_date(text) -> Column:
    """True when ``text`` is a real calendar date written ``yyyy-MM-dd``.

    The pattern fixes the layout; the cast (Spark's fast date parser) then
    rejects impossible days such as February 30.
    """
    t = _col(text)
    return F.coalesce(t.rlike(ISO_DATE) & t.try_cast("date").isNotNull(), F.lit(False))


def is_numeral(text) -> Column:
    return F.coalesce(_col(text).rlike(NUMERAL), F.lit(False))


def entry_is_valid(date_text, fields) -> Column:
    """An entry is valid when its date key is real and all four fields are present numerals."""
    ok = is_real_date(date_text)
    for name in schemas.BAR_FIELDS:
        ok = ok & is_numeral(fields[name])
    return ok


def payload_status(http_status="http_status", body="body", parsed="parsed") -> Column:
    """Classify one landed attempt (see the module docstring)."""
    status, b, p = _col(http_status), _col(body), _col(parsed)
    series = series_of(p)
    corrupt = p[schemas.CORRUPT].isNotNull()
    trimmed = F.btrim(b, F.lit(JSON_SPACE))
    framed = trimmed.startswith("{") & trimmed.endswith("}")
    # Exactly one JSON value: wrapped in brackets, the text is a valid array of
    # length one. With the braces around it, that value is one object; two
    # objects written back to back, or trailing text, fail here.
    single_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1, F.lit(False))
    # The parse also flags text that is no JSON at all. Read without asking for
    # any of its fields, only such text is flagged again.
    is_json = F.from_json(b, f"struct<`{schemas.CORRUPT}`: string>", STRICT_JSON)[schemas.CORRUPT].isNull()
    # Only evaluated for bodies the single parse flagged: a valid object whose
    # series (or one of its entries) has the wrong shape.
    # A struct takes any object, but not a string that spells one.
    series_is_object = F.from_json(b, _SERIES_OBJECT, STRICT_JSON)[schemas.SERIES_KEY].isNotNull()
    all_valid = F.forall(F.map_entries(series), lambda e: entry_is_valid(e["key"], e["value"]))
    return (
        F.when(status.isNull() | (status >= 400), F.lit(HTTP_ERROR))
        .when(b.isNull() | p.isNull() | ~framed | ~single_value, F.lit(MALFORMED))
        .when(corrupt & ~is_json, F.lit(MALFORMED))
        .when(corrupt & series.isNull() & series_is_object, F.lit(BAD_BAR))
        .when(series.isNull(), F.lit(NO_SERIES))
        .when(~all_valid, F.lit(BAD_BAR))
        .otherwise(F.lit(OK))
    )


def distinct_dates(parsed="parsed") -> Column:
    """Number of distinct date keys in the series."""
    return F.size(F.array_distinct(F.map_keys(series_of(parsed))))


def _note(name: str, body, parsed) -> Column:
    """A top-level field if it is a non-empty string, else NULL.

    The parsed struct holds numbers and objects as text too, so the field's
    JSON type is looked up; callers do so for bodies without a series only.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_col(body)), f"$['{name}']", "variant"))
    return F.when(F.coalesce(kind, F.lit("STRING")) == "STRING", F.nullif(_col(parsed)[name], F.lit("")))


def error_note(body="body", parsed="parsed") -> Column:
    """First non-empty string of ``Note``, ``Information``, ``Error Message``; else the whole body."""
    return F.coalesce(*[_note(name, body, parsed) for name in schemas.NOTE_FIELDS], _col(body))


def is_throttle_note(body="body", parsed="parsed") -> Column:
    """A non-empty ``Note`` or ``Information`` text: the provider's quota answers."""
    return _note("Note", body, parsed).isNotNull() | _note("Information", body, parsed).isNotNull()


def to_price(text) -> Column:
    """Numeral text to ``DECIMAL(18,4)``, rounded half away from zero; NULL if not a number."""
    return _col(text).try_cast(schemas.PRICE)


def to_trade_date(text) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL for anything else, including impossible dates."""
    return F.when(is_real_date(text), _col(text).try_cast("date"))


def series_text(body="body") -> Column:
    """The raw text of the series value, for the slow per-entry diagnosis."""
    return F.from_json(_col(body), _SERIES_TEXT)[schemas.SERIES_KEY]
