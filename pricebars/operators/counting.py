"""Exact counting of rows before a key, and of rows dominating a point, without pairing rows.

Both operators answer "how many rows of the same group lie below this key"
for many query rows at once, the way a distributed sort does: rows are
range-partitioned by (group, key), so every partition holds a contiguous,
bounded slice; each partition adds up its own rows in order, and small
per-partition totals give the offsets of the later partitions. No group is
gathered into one task and no row is paired with every other row, so a group
holding a large share of the data only adds partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.sources.store import checkpointed

def count_before(points: DataFrame, queries: DataFrame, groups: list[str], key: str, out: str,
                 strict: bool = True) -> DataFrame:
    """``queries`` with ``out``: the number of ``points`` rows of the same group whose
    ``key`` is below the query's (``strict``) or at most it (not ``strict``).

    Points are first reduced to a count per distinct (group, key); queries to
    their distinct (group, key). Query keys are placed before equal point keys
    when ``strict`` and after them otherwise, and carry no weight.
    """
    hist = points.groupBy(*groups, key).agg(F.count(F.lit(1)).alias("_w"))
    point_side = 1 if strict else 0
    asked = queries.select(*groups, key).distinct()
    rows = hist.withColumn("_side", F.lit(point_side)).unionByName(
        asked.withColumn("_w", F.lit(0).cast("long")).withColumn("_side", F.lit(1 - point_side))
    )
    order = [F.col(key).asc(), F.col("_side").asc()]
    # Saved with its partition numbers: computed twice, the ranges could be cut at other keys.
    ordered = checkpointed(
        rows.repartitionByRange(*[F.col(g) for g in groups], *order).withColumn("_pid", F.spark_partition_id())
    )
    before = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_before", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = local.groupBy(*groups, "_pid").agg(F.sum("_w").alias("_t"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).drop("_t")
    counts = (
        local.where(F.col("_side") == 1 - point_side)
        .join(offsets, [*groups, "_pid"])
        .select(*groups, key, (F.col("_off") + F.col("_before")).cast("long").alias(out))
    )
    return queries.join(counts, [*groups, key], "left")


def count_dominated(points: DataFrame, queries: DataFrame, groups: list[str], x: str, y: str, out: str) -> DataFrame:
    """``queries`` with ``out``: the number of ``points`` of the same group with
    ``x`` greater than the query's ``x`` and ``y`` less than the query's ``y``.

    ``x`` must be unique among the points of a group. Points are ranked by
    ``x`` (0-based); the points with a greater ``x`` are all points minus the
    first ``t`` ranks, where ``t`` counts points with ``x`` at most the
    query's. The first ``t`` ranks split into at most ``log2(n)`` aligned
    blocks (one per set bit of ``t``); every point belongs to one block per
    level. Counting ``y`` below the query's in each block is a
    :func:`count_before` over (group, level, block), so the work is
    ``O((points + queries) * log n)`` rows, never points times queries.
    """
    # Points and the distinct query triples each feed several branches below;
    # computing them once (checkpointed) keeps the source from being re-read
    # per branch. The count depends on (group, x, y) only.
    points = checkpointed(points.select(*groups, x, y))
    asked = checkpointed(queries.select(*groups, x, y).distinct())
    ranked = count_before(points, points.select(*groups, x), groups, x, "_rank", strict=True)
    pts = points.select(*groups, x, y).join(ranked, [*groups, x])
    q = count_before(points, asked, groups, x, "_t", strict=False).fillna(0, ["_t"])
    # Levels needed: enough bits for the largest group's point count.
    largest = points.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    levels = max(int(largest).bit_length(), 1)

    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level")
    pts_l = pts.select(*groups, y, "_rank", level).select(*groups, y, "_level", F.expr("_rank >> _level").alias("_block"))
    q_l = q.select(*groups, x, y, "_t", level).where(F.expr("(_t >> _level) % 2 = 1"))
    q_l = q_l.select(*groups, x, y, "_level", F.expr("(_t >> _level) - 1").alias("_block"))

    keyed = [*groups, "_level", "_block"]
    partial = count_before(pts_l, q_l, keyed, y, "_c", strict=True).groupBy(*groups, x, y).agg(
        F.sum(F.coalesce(F.col("_c"), F.lit(0))).alias("_prefix")
    )
    everything = count_before(points.select(*groups, y), asked, groups, y, "_all", strict=True)
    result = everything.join(partial, [*groups, x, y], "left").select(
        *groups, x, y, (F.coalesce(F.col("_all"), F.lit(0)) - F.coalesce(F.col("_prefix"), F.lit(0))).alias(out)
    )
    return queries.join(result, [*groups, x, y], "left")
