"""Readers for the tables the jobs start from, always with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.sources import schemas

#: The keys of a response in the path of its file.
RESPONSE_PATH = r"^.*/run_id=([^/]*)/symbol=([^/]*)/attempt=([^/]*)/[^/]*$"


def table_path(source_dir: str, name: str) -> str:
    """Location of one table inside a folder holding one Parquet file per table."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema.

    Parquet scans keep predicate and projection push-down, so callers should
    select and filter right after reading and let Catalyst prune the scan.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed fetch attempts: one row per attempt and landing."""
    return read_table(spark, source_dir, "payloads")


def read_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored price table, one row per (symbol, date)."""
    return read_table(spark, source_dir, "price_history")


def read_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of load runs."""
    return read_table(spark, source_dir, "runs")


def read_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list of symbols to fetch."""
    return read_table(spark, source_dir, "watchlist")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses stored one per file, as raw response text, in the payloads layout.

    The folder is laid out as ``run_id=<id>/symbol=<text>/attempt=<n>/<file>``;
    the three keys come from the folder names, the body is the whole file
    text, and the landing time is the file's modification time. Files only
    land for responses that arrived, so ``http_status`` is 200 and
    ``fetched_at`` is the landing time.

    Every response has a folder of its own, so the keys are read from the
    path of each row. Partition discovery would hold a partition for every
    file in the driver's memory.
    """
    return _as_payloads(spark.read.text(path, wholetext=True, recursiveFileLookup=True))


def stream_response_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream: each response file once, soon after it lands.

    Write files elsewhere and move them in when complete; a file is read as it
    is when first seen. The streaming jobs take this stream in place of a
    landing folder.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_payloads(reader.text(path, wholetext=True, recursiveFileLookup=True))


def _unescaped(name: Column) -> Column:
    """Text with its ``%XX`` escapes resolved; text with other percent signs stays as it is."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _as_payloads(files: DataFrame) -> DataFrame:
    # The path is escaped as a URI, and Spark escapes special characters in folder names before that.
    key = lambda i: _unescaped(_unescaped(F.regexp_extract("_metadata.file_path", RESPONSE_PATH, i)))
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return files.select(
        key(1).cast("long").alias("run_id"),
        key(2).alias("symbol"),
        key(3).cast("int").alias("attempt"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
        landed.alias("fetched_at"),
        landed.alias("landed_at"),
    )
