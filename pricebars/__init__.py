"""Daily price time series on Spark.

The package turns landed provider responses (one JSON daily history per
symbol and fetch attempt) into a keyed price table with one row per symbol and
trading day, keeps that table current with idempotent batch and streaming
upserts, and computes moving averages, day-over-day changes and weekly
rankings over any number of symbols.

Layout:

* ``functions``  column expressions (calendar labels, percent change, exact
  rounding, JSON body validation).
* ``sources``    explicit-schema readers and the keyed, year-partitioned
  price store.
* ``operators``  DataFrame-to-DataFrame building blocks (windows, weekly
  gains, ranking, payload classification, merging).
* ``plans``      end-to-end reports and load jobs taking ``(spark, source_dir)``.
* ``streaming``  Structured Streaming jobs over the landing area.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
