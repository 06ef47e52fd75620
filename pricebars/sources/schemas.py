"""Explicit schemas of every table the package reads or writes.

Nothing is inferred: the landing area and the store are always read with
these schemas, so a malformed file fails loudly instead of silently changing
column types.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)

PAYLOADS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("price", PRICE),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("flow", T.StringType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("retries", T.IntegerType()),
        T.StructField("requested", T.IntegerType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("removed_on", T.DateType()),
    ]
)

KEY = ["symbol", "date"]
PRICE_COLUMNS = ["open", "high", "low", "price"]
BAR_COLUMNS = KEY + PRICE_COLUMNS

# Wire names of the provider's response, as the provider spells them.
SERIES_KEY = "Time Series (Daily)"
OPEN_FIELD = "1. open"
HIGH_FIELD = "2. high"
LOW_FIELD = "3. low"
CLOSE_FIELD = "4. close"
BAR_FIELDS = [OPEN_FIELD, HIGH_FIELD, LOW_FIELD, CLOSE_FIELD]
NOTE_FIELDS = ["Note", "Information", "Error Message"]

# The top level of a response body. The series is read as a map from date
# text to a struct of the four price fields as text; other fields are ignored
# and a missing field reads as NULL. ``_corrupt_record`` receives bodies that
# are not a JSON object or whose series has the wrong shape.
CORRUPT = "_corrupt_record"
ENTRY = T.StructType([T.StructField(f, T.StringType()) for f in BAR_FIELDS])
BODY = T.StructType(
    [
        T.StructField(SERIES_KEY, T.MapType(T.StringType(), ENTRY)),
        T.StructField("Note", T.StringType()),
        T.StructField("Information", T.StringType()),
        T.StructField("Error Message", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "payloads": PAYLOADS,
    "price_history": BARS,
    "runs": RUNS,
    "watchlist": WATCHLIST,
}
