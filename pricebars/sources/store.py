"""The keyed daily price table, stored as Parquet partitioned by calendar year.

Parquet has no key constraint, so every writer here maintains
``(symbol, date)`` itself: batches are validated (no NULL key part, no repeated
key) before anything is written. Merges rewrite only the years a batch
touches, with dynamic partition overwrite passed per write, so other years
are never read or rewritten. Within a year, files are sorted by symbol and
date so Parquet statistics let symbol and date filters skip row groups.

A merge replaces its years one after the other. It first writes their new
content to a journal inside the table's folder, so a merge that is cut off
half-way is finished by the next writer, or by :meth:`PriceStore.recover`.
Run one writer per table at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.sources import schemas

PARTITION = "year"
# The request attempt that a bar was loaded from; NULL for bars from elsewhere.
ORIGIN = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("attempt", T.IntegerType())])
STORED = T.StructType(schemas.BARS.fields + ORIGIN.fields + [T.StructField(PARTITION, T.IntegerType())])
# Folder of the merges under way. Spark skips names that start with an underscore when it reads the table.
JOURNAL = "_merges"
# The years a merge replaces, and whether any rows are left in each.
REPLACED = "year int, filled boolean"
# A staged batch: rows to write (``_row`` true) and keys to delete (``_row`` false).
STAGED = T.StructType(
    schemas.BARS.fields + ORIGIN.fields + [T.StructField("_row", T.BooleanType()), T.StructField(PARTITION, T.IntegerType())]
)


class KeyViolation(ValueError):
    """A batch would break the table's key; nothing was written."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and staged tables: the session's ``spark.checkpoint.dir``.

    A cluster must set it to storage that all executors share. Only a local
    session, which has no other machines, falls back to its warehouse folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists_at(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, folder = _located(spark, path)
    return files.exists(folder)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing to ``path``."""
    return exists_at(spark, f"{path}/_SUCCESS")


def remove_job_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run named and wrote itself, once nothing reads it any more."""
    files, folder = _located(spark, path)
    files.delete(folder, True)


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def with_year(bars: DataFrame) -> DataFrame:
    return bars.withColumn(PARTITION, F.year("date"))


def with_origin(bars: DataFrame) -> DataFrame:
    """The stored columns of ``bars``, with a NULL origin where it has none."""
    origin = [F.col(f.name) if f.name in bars.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ORIGIN]
    return bars.select(*schemas.BAR_COLUMNS, *origin)


def _write_years(df: DataFrame, path: str, mode: str, dynamic: bool = True) -> None:
    """Write year partitions as files holding contiguous, sorted symbol ranges.

    A range exchange on (year, symbol) splits every year over many tasks in
    proportion to its size, so a large year is never written by one task,
    and each file covers a narrow symbol range that Parquet statistics can skip.
    """
    (
        df.repartitionByRange(PARTITION, "symbol")
        .sortWithinPartitions(PARTITION, "symbol", "date")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def check_keys(batch: DataFrame) -> None:
    """Raise :class:`KeyViolation` if a key part is NULL or a key repeats in ``batch``."""
    bad = (
        batch.groupBy(*schemas.KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("symbol").isNull() | F.col("date").isNull() | (F.col("n") > 1))
    )
    if not bad.isEmpty():
        raise KeyViolation("batch has NULL or repeated (symbol, date) keys")


class YearTable:
    """A table at ``path`` whose years are replaced as a whole; optionally registered in the catalog as ``table``."""

    def __init__(self, spark: SparkSession, path: str, table: str | None = None, stored: T.StructType = STORED):
        self.spark = spark
        self.path = path
        self.table = table
        self.stored = stored

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self.stored).parquet(self.path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def years(self) -> list[int]:
        """The years that the table has files for, from their folders' names."""
        files, folder = _located(self.spark, self.path)
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{PARTITION}=") and name[len(PARTITION) + 1 :].isdigit())

    def read_years(self, years: list[int]) -> DataFrame:
        """The rows of some years, for bars with the attempt that each was loaded from; other years are not read."""
        return self.spark.read.schema(self.stored).parquet(self.path).where(F.col(PARTITION).isin(years)).drop(PARTITION)

    def replace_years(self, rows: DataFrame, years: list[int]) -> None:
        """Make ``rows``, which carry their year, the whole content of ``years``.

        Their content is written to a journal first; see :meth:`recover`.
        """
        self._finish(self._write_journal(rows, years))

    def _write_journal(self, rows: DataFrame, years: list[int]) -> str:
        journal = f"{self.path}/{JOURNAL}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{journal}/rows")
        filled = {row[0] for row in self.spark.read.schema(self.stored).parquet(f"{journal}/rows").select(PARTITION).distinct().collect()}
        replaced = self.spark.createDataFrame([(year, year in filled) for year in years], REPLACED)
        replaced.coalesce(1).write.mode("errorifexists").parquet(f"{journal}/years")
        files, complete = _located(self.spark, f"{journal}/complete")
        files.createNewFile(complete)
        return journal

    def _finish(self, journal: str) -> None:
        self._apply(journal)
        remove_job_folder(self.spark, journal)

    def _apply(self, journal: str) -> None:
        """Replace the years of a complete journal; doing so again changes nothing."""
        replaced = self.spark.read.schema(REPLACED).parquet(f"{journal}/years").collect()
        # Dynamic partition overwrite swaps in only the years that have rows
        # and leaves all others as they are, so emptied years follow by name.
        _write_years(self.spark.read.schema(self.stored).parquet(f"{journal}/rows"), self.path, "overwrite")
        for row in replaced:
            if not row.filled:
                self._drop_year(row.year)
        self._refresh_catalog()

    def recover(self) -> int:
        """Finish a merge that was cut off while it replaced years; returns the number of merges finished.

        Every writer does this first. Call it before reading a table whose last
        writer may have died. A merge that died before its journal was complete
        changed nothing and is ignored. Journals of dead writers stay, marked
        as applied; they may be deleted once no writer runs.
        """
        files, folder = _located(self.spark, f"{self.path}/{JOURNAL}")
        if not files.exists(folder):
            return 0
        finished = 0
        for entry in files.listStatus(folder):
            journal = entry.getPath().toString()
            complete, applied = (_located(self.spark, f"{journal}/{mark}")[1] for mark in ("complete", "applied"))
            if files.exists(complete) and not files.exists(applied):
                self._apply(journal)
                files.createNewFile(applied)
                finished += 1
        return finished

    def _drop_year(self, year: int) -> None:
        """Empty one year partition: Spark overwrites it with an empty set of rows."""
        empty = self.spark.createDataFrame([], self.stored).drop(PARTITION)
        empty.write.mode("overwrite").parquet(f"{self.path}/{PARTITION}={year}")

    def _refresh_catalog(self) -> None:
        if self.table:
            self.spark.catalog.recoverPartitions(self.table)
            self.spark.catalog.refreshTable(self.table)


class PriceStore(YearTable):
    """A price table at ``path``; optionally registered in the catalog as ``table``."""

    # -- lifecycle --------------------------------------------------------------

    def create(self) -> "PriceStore":
        """Create the empty table if it does not exist; an existing one is left as it is, but for a merge to finish."""
        if self.exists():
            self.recover()
        else:
            empty = self.spark.createDataFrame([], STORED)
            empty.write.mode("errorifexists").partitionBy(PARTITION).parquet(self.path)
        if self.table:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schemas.BARS.fields, STORED[PARTITION]])
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table} ({cols}) USING parquet "
                f"PARTITIONED BY ({PARTITION}) LOCATION '{self.path}'"
            )
            self.spark.catalog.recoverPartitions(self.table)
        return self

    def read(self) -> DataFrame:
        """The table as bars."""
        return self.spark.read.schema(STORED).parquet(self.path).select(*schemas.BAR_COLUMNS)

    def load_initial(self, bars: DataFrame) -> "PriceStore":
        """Write ``bars`` as the table's whole content (for a new or rebuilt table)."""
        check_keys(bars)
        _write_years(with_year(bars.select(*schemas.BAR_COLUMNS)), self.path, "overwrite", dynamic=False)
        self._refresh_catalog()
        return self

    # -- writers ------------------------------------------------------------------

    def append(self, batch: DataFrame) -> DataFrame:
        """Append ``batch`` unless a key repeats, has a NULL part or is already stored.

        Returns the offending keys (``symbol, date, reason``) as a written table;
        when it is empty the batch was appended, otherwise nothing was written.
        """
        self.recover()
        batch = batch.select(*schemas.BAR_COLUMNS)
        counts = batch.groupBy(*schemas.KEY).agg(F.count(F.lit(1)).alias("n"))
        stored = self.read().select(*schemas.KEY).withColumn("_stored", F.lit(True))
        offending = (
            counts.join(stored, schemas.KEY, "left")
            .where(F.col("_stored").isNotNull() | (F.col("n") > 1) | F.col("symbol").isNull() | F.col("date").isNull())
            .select(
                *schemas.KEY,
                F.when(F.col("_stored"), F.lit("in_table")).otherwise(F.lit("repeated_in_batch")).alias("reason"),
            )
        )
        report_path = new_job_folder(self.spark, "append-report")
        offending.write.mode("errorifexists").parquet(report_path)
        report = self.spark.read.parquet(report_path)
        if report.isEmpty():
            _write_years(with_year(batch), self.path, "append")
            self._refresh_catalog()
        return report

    def merge(self, batch: DataFrame, replace_missing: bool = False) -> int:
        """Insert new keys and overwrite existing ones with the batch's rows.

        With ``replace_missing`` the batch replaces whole rows and price columns
        it lacks become NULL; otherwise all four prices are overwritten from the
        batch (the batch must carry them). Only the years present in the batch
        are read and rewritten. Returns the number of years rewritten.
        """
        if replace_missing:
            batch = batch.select(
                *[F.col(c) if c in batch.columns else F.lit(None).cast(schemas.PRICE).alias(c) for c in schemas.BAR_COLUMNS]
            )
        else:
            batch = batch.select(*schemas.BAR_COLUMNS)
        return self.replace_keys(batch, None)

    def replace_keys(self, rows: DataFrame, remove: DataFrame | None) -> int:
        """Delete the keys in ``remove`` (default: the keys of ``rows``) and insert ``rows``.

        The rows are staged once in the shared folder: the key check, the list
        of touched years and the journal all read the staged copy, which also
        cuts lineage back to the source. Only the touched years are read and
        rewritten. Returns the number of years rewritten.
        """
        self.recover()
        rows = with_year(with_origin(rows)).withColumn("_row", F.lit(True))
        if remove is not None:
            gone = with_year(remove.select(*schemas.KEY))
            rows = rows.unionByName(gone.withColumn("_row", F.lit(False)), allowMissingColumns=True)
        staged_path = new_job_folder(self.spark, "merge-batch")
        try:
            rows.write.mode("errorifexists").parquet(staged_path)
            merged, years = self._merged(staged_path)
            journal = self._write_journal(merged, years) if years else None
        finally:
            remove_job_folder(self.spark, staged_path)
        if journal:
            self._finish(journal)
        return len(years)

    def _merged(self, staged_path: str) -> tuple[DataFrame, list[int]]:
        """The years touched by a staged batch, and what they will hold."""
        both = self.spark.read.schema(STAGED).parquet(staged_path)
        staged = both.where("_row").drop("_row")
        check_keys(staged)
        # The touched years are bounded by the calendar, so this list is small.
        years = sorted(row[0] for row in both.select(PARTITION).distinct().collect())
        current = self.spark.read.schema(STORED).parquet(self.path).where(F.col(PARTITION).isin(years))
        kept = current.join(both.select(*schemas.KEY).distinct(), schemas.KEY, "left_anti")
        return kept.unionByName(staged), years

    def publish(self, table: str, buckets: int) -> DataFrame:
        """Save the bars as a new catalog table with each symbol's rows in one of ``buckets`` files.

        Spark reads such a table already distributed by symbol: per-symbol
        windows and aggregates over it, and joins on symbol with a table of as
        many buckets, need no shuffle. Worth its extra copy when many reports
        read the same state. Take enough buckets for one to fit into a task.
        """
        bars = self.read().repartition(buckets, "symbol")
        bars.write.mode("errorifexists").bucketBy(buckets, "symbol").sortBy("symbol", "date").saveAsTable(table)
        return self.spark.table(table)


def copy_of(spark: SparkSession, bars: DataFrame, job: str) -> PriceStore:
    """A new table in a fresh job folder holding ``bars`` (the starting state of a job)."""
    store = PriceStore(spark, new_job_folder(spark, job) + "/price_table")
    return store.load_initial(bars)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the session's checkpoint folder (shared storage).

    Used where an intermediate result feeds several branches of a plan that
    the planner would otherwise recompute from the source for each branch.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
