"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Scores are inner products of vectors rounded to whole numbers, so they are
exact. A slice of the rows meets a group of anchors in one task, which scans
it dimension by dimension, the anchor's largest components first. What the
remaining dimensions can still add or take away bounds every score from both
sides; rows that can no longer be among the wanted ones leave the scan, until
exact scores are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.vectors import UNBOUNDED, is_usable, whole_numbers
from pricebars.sources.store import work_root

#: Dimensions read between two looks at the bounds.
STEP = 16


def scan(columns: np.ndarray, rows: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``count`` best in any range of scores, with their exact scores.

    ``columns`` holds the vectors by dimension, ``rows`` those to look at, and
    ``low`` and ``high`` the first and last score of each range.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * columns.min(1), anchor * columns.max(1)
    # What the dimensions from each place in the order on can add at most and at least.
    most, least = (np.append(np.cumsum(pick(*ends)[order][::-1])[::-1], 0.0) for pick in (np.maximum, np.minimum))
    scores = np.zeros(len(rows))
    for first in range(0, len(anchor), STEP):
        part = order[first : first + STEP]
        scores += anchor[part] @ columns[np.ix_(part, rows)]
        after = min(first + STEP, len(anchor))
        upper, lower = scores + most[after], scores + least[after]
        possible = (upper >= low[:, None]) & (lower <= high[:, None])
        if len(rows) > count:
            # The count-th best score in a range is at least the count-th best lower bound of rows sure to be in it.
            sure = np.where((lower >= low[:, None]) & (upper <= high[:, None]), lower, -np.inf)
            possible &= upper >= np.partition(sure, len(rows) - count, axis=1)[:, len(rows) - count, None]
        left = possible.any(0)
        rows, scores = rows[left], scores[left]
        if not len(rows):
            break
    return rows, scores


def best_in_ranges(vectors: DataFrame, anchors: DataFrame, scale: int, same_label: bool, count: int, slices: int, groups: int) -> DataFrame:
    """For each anchor and range of scores, the first ``count`` rows: best scores first, ties by smaller id.

    ``vectors`` has ``id``, ``label`` and ``vector``, and ``anchors`` also
    ``ranges``, an array of (key, base, low, high). Only rows with the
    anchor's label, or with another, are looked at, and never the anchor
    itself. Returns ``anchor_id``, ``key``, ``base``, ``id``, ``score`` and
    ``rank``.
    """

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: dict[str, list] = {name: [] for name in ("anchor_id", "key", "base", "id", "score")}
        if left.num_rows and right.num_rows:
            left, right = left.combine_chunks(), right.combine_chunks()
            ids, labels = (left[name].to_numpy() for name in ("id", "label"))
            columns = np.ascontiguousarray(whole_numbers(left["vector"].combine_chunks(), scale).T)
            wanted = whole_numbers(right["vector"].combine_chunks(), scale)
            width = min(len(columns), wanted.shape[1])
            columns, wanted = columns[:width], wanted[:, :width]
            for anchor_id, label, ranges, anchor in zip(right["id"].to_pylist(), right["label"].to_pylist(), right["ranges"].to_pylist(), wanted):
                rows = np.flatnonzero((labels == label) == same_label)
                rows = rows[ids[rows] != anchor_id]
                low, high = (np.array([r[name] for r in ranges], np.float64) for name in ("low", "high"))
                rows, scores = scan(columns, rows, anchor, low, high, count)
                order = np.lexsort((ids[rows], -scores))
                rows, scores = rows[order], scores[order]
                for r in ranges:
                    best = np.flatnonzero((scores >= r["low"]) & (scores <= r["high"]))[:count]
                    found["anchor_id"] += [anchor_id] * len(best)
                    found["key"] += [r["key"]] * len(best)
                    found["base"] += [r["base"]] * len(best)
                    found["id"] += ids[rows[best]].tolist()
                    found["score"] += scores[best].astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.select("id", "label", "vector", dealt(slices).alias("slice"), each(groups).alias("group"))
    # The anchors' columns are named anew, as Spark takes those that both sides inherit from one table for the same.
    own = [F.col(name).alias(name) for name in ("id", "label", "vector", "ranges")]
    right = anchors.select(*own, dealt(groups).alias("group"), each(slices).alias("slice"))
    pairs = left.groupBy("slice", "group").cogroup(right.groupBy("slice", "group"))
    found = pairs.applyInArrow(search, "anchor_id long, key long, base long, id long, score long")
    first = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    slice_rows: int = 1 << 14,
    least_slices: int = 16,
) -> DataFrame:
    """The hardest negatives for each anchor and positive.

    ``vectors`` has ``id`` (a whole number), ``label`` and ``vector``; other
    columns are ignored. Components become ``floor(scale * x)``. An anchor's
    positives are the ``positives`` best-scoring other rows of its label, its
    negatives for one of them the ``negatives`` best-scoring rows of other
    labels that score between the two percentages of the positive's score.
    Ties go to the smaller id.

    Rows with a NULL id, label or vector, or with a component that is NULL or
    not finite, take no part. Vectors of unequal length are compared over the
    dimensions that both have. A row that repeats an id is a candidate of its
    own; of anchors with one id, one counts. An empty table gives no rows.

    Slices have about ``slice_rows`` rows, and so have groups of anchors, so
    that memory is bounded at any size. There are ``least_slices`` or more.
    """
    work_root(vectors.sparkSession)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector"))
    rows = vectors.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))).where(usable)
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    search = lambda wanted, same_label, count: best_in_ranges(
        rows, wanted, scale, same_label, count, max(least_slices, -(-n_rows // slice_rows)), max(1, -(-n_anchors // slice_rows))
    )
    whole = lambda value: F.lit(value).cast("long")
    entry = lambda key, base, low, high: F.struct(key.alias("key"), base.alias("base"), low.alias("low"), high.alias("high"))
    everything = entry(whole(0), whole(0), whole(-UNBOUNDED), whole(UNBOUNDED))
    near = search(anchors.withColumn("ranges", F.array(everything)), True, positives)
    bounds = entry(F.col("id"), F.col("score"), F.ceil(F.col("score") * least_percent / 100), F.floor(F.col("score") * most_percent / 100))
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bounds).alias("ranges")).checkpoint()
    return search(anchors.join(ranges, "id"), False, negatives).select(
        "anchor_id",
        F.col("key").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("base").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
