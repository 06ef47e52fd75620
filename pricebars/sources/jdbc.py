"""Delivering bars to an external relational database with a keyed upsert.

The bars are written in parallel by Spark's JDBC writer (one connection per
partition, batched inserts) into a staging table, then folded into the
target with one set-based statement executed by the database, so the key
stays unique and a re-run is idempotent. The statement below is PostgreSQL's
``INSERT ... ON CONFLICT``; other databases need their own ``MERGE`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars.sources import schemas

# Keyed upsert from the staging table into the target (PostgreSQL dialect).
UPSERT_SQL = """
INSERT INTO {target} (symbol, date, open, high, low, price)
SELECT symbol, date, open, high, low, price FROM {staging}
ON CONFLICT (symbol, date) DO UPDATE SET
  open = EXCLUDED.open, high = EXCLUDED.high, low = EXCLUDED.low, price = EXCLUDED.price
"""

CREATE_TARGET_SQL = """
CREATE TABLE IF NOT EXISTS {target} (
  symbol TEXT, date DATE, open NUMERIC, high NUMERIC, low NUMERIC, price NUMERIC,
  PRIMARY KEY (symbol, date))
"""


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements on the database in one transaction, from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    finally:
        conn.close()


def export_bars(
    spark: SparkSession, bars: DataFrame, url: str, target: str, properties: dict, partitions: int = 16
) -> None:
    """Upsert ``bars`` into ``target`` at ``url``: parallel load into a staging table, then one upsert."""
    staging = f"{target}_staging"
    _execute(spark, url, properties, [CREATE_TARGET_SQL.format(target=target)])
    (
        bars.select(*schemas.BAR_COLUMNS)
        .repartition(partitions, "symbol")
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", 10_000)
        .jdbc(url, staging, properties=properties)
    )
    _execute(spark, url, properties, [UPSERT_SQL.format(target=target, staging=staging)])


def read_bars(spark: SparkSession, url: str, target: str, properties: dict, partitions: int = 16) -> DataFrame:
    """Read the target table back in parallel, split on the year of the date."""
    query = f"(SELECT t.*, EXTRACT(YEAR FROM date)::INT AS year FROM {target} t) AS bars"
    return (
        spark.read.option("partitionColumn", "year")
        .option("lowerBound", 1900)
        .option("upperBound", 2100)
        .option("numPartitions", partitions)
        .jdbc(url, query, properties=properties)
        .drop("year")
    )
