"""Centroid clustering that skips most distances and still gives the exact result.

For each vector and centroid, the last distance worked out is kept with its
round. Since then the centroid has moved by the norm of its total displacement,
which the history of centroids gives and which is less than the steps of all
rounds added up. The old distance less that norm is a bound: only centroids
whose bound does not rule them out are measured again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.arrow_text import with_arrow_columns
from pricebars.llm.vectors import is_usable, whole_numbers
from pricebars.sources.store import work_root

#: A vector in whole numbers, its cluster and squared distance, and per centroid the last distance measured and its round.
STATE = "whole binary, cluster int, distance long, measured binary, rounds binary"


def matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """A column of equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def squared(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((x - centroid) ** 2).sum(1)


def reassign(x: np.ndarray, cluster: np.ndarray, measured: np.ndarray, rounds: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest centroid of the last round for each vector, and what was measured for it.

    ``history`` holds the centroids of all rounds. Returns the new cluster,
    squared distance, distances measured and their rounds.
    """
    now, centroids = len(history) - 1, history[-1]
    moved = np.sqrt(((history - centroids) ** 2).sum(2))
    own = ((x - centroids[cluster]) ** 2).sum(1)
    bounds = measured - moved[rounds, np.arange(len(centroids))]
    # The margin covers rounding of the roots; squared distances are exact.
    failed = bounds <= (np.sqrt(own) * (1 + 1e-9) + 1e-6)[:, None]
    exact = np.full(measured.shape, np.inf)
    exact[np.arange(len(x)), cluster] = own
    for j, centroid in enumerate(centroids):
        rows = np.flatnonzero(failed[:, j])
        exact[rows, j] = squared(x[rows], centroid)
    known = np.isfinite(exact)
    best = exact.argmin(1)
    return best, exact[np.arange(len(x)), best], np.where(known, np.sqrt(exact), measured), np.where(known, now, rounds)


def assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with each vector assigned to the nearest of the last centroids in ``history``."""
    _, k, dims = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            x = matrix(batch.column("whole"), np.int32, dims).astype(np.float64)
            cluster = batch.column("cluster").to_numpy()
            found = reassign(x, cluster, matrix(batch.column("measured"), np.float64, k), matrix(batch.column("rounds"), np.int16, k), history)
            pack = lambda rows, kind: pa.array([row.tobytes() for row in rows.astype(kind)], pa.binary())
            yield [batch.column("whole"), pa.array(found[0], pa.int32()), pa.array(found[1].astype(np.int64)), pack(found[2], np.float64), pack(found[3], np.int16)]

    return with_arrow_columns(state, STATE, run)


def cluster_sums(state: DataFrame, k: int, dims: int) -> np.ndarray:
    """For each cluster, its vectors added up, and how many they are.

    Tasks add up their own rows, so each passes on at most ``k * (dims + 1)`` numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            x = np.column_stack([matrix(batch.column("whole"), np.int32, dims), np.ones(batch.num_rows, np.int64)])
            cluster = batch.column("cluster").to_numpy()
            for j in range(k):
                total[j] += x[cluster == j].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = np.zeros(k * (dims + 1), object)
    for row in state.select("whole", "cluster").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row["place"]] = row["total"]
    return sums.reshape(k, dims + 1)


def cluster_vectors(vectors: DataFrame, dims: int, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 0) -> tuple[DataFrame, list[list[int]]]:
    """``id``, ``cluster`` and squared ``distance`` of each vector, and the final centroids.

    ``vectors`` has ``id`` and ``vector``; other columns are ignored. Vectors
    that are NULL, have not exactly ``dims`` components, or have one that is
    NULL or not finite are left out. Components become ``floor(scale * x)``.
    The first centroids are the ``k`` vectors (or all, if fewer) whose ids
    have the smallest SHA-256 with the seed. Each round assigns every vector
    to the nearest centroid, ties to the smaller number, and moves each
    centroid to the mean of its vectors, rounded down; one without vectors
    stays. A last assignment follows. Rows that repeat an id are vectors of
    their own; without vectors, there are no rows and no centroids.
    """
    work_root(vectors.sparkSession)
    rows = vectors.select("id", "vector").where((F.size("vector") == dims) & is_usable(F.col("vector")))
    first = rows.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256), "id", "vector").limit(k).select("vector").toArrow()
    history = whole_numbers(first["vector"].combine_chunks(), scale)[None]
    if not history.size:
        return rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    k = history.shape[1]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            n, whole = batch.num_rows, whole_numbers(batch.column("vector"), scale).astype(np.int32)
            # Nothing is measured yet: a distance of 0 rules no centroid out.
            blank = lambda size: pa.array([bytes(size)] * n, pa.binary())
            yield [pa.array([row.tobytes() for row in whole], pa.binary()), pa.array(np.zeros(n, np.int32)), pa.array(np.zeros(n, np.int64)), blank(8 * k), blank(2 * k)]

    state, before = with_arrow_columns(rows, STATE, start, ("vector",)), None
    for _ in range(rounds):
        # Kept in the executors for the next round; a lost one's rows are worked out anew from the vectors.
        state = assign(state, history).persist()
        sums = cluster_sums(state, k, dims)
        if before is not None:
            before.unpersist()
        before = state
        means = [[int(total) // int(row[-1]) for total in row[:-1]] if row[-1] else old.tolist() for row, old in zip(sums, history[-1])]
        history = np.concatenate([history, np.array(means, np.float64)[None]])
    found = assign(state, history).select("id", "cluster", "distance").checkpoint()
    state.unpersist()
    return found, [[int(x) for x in centroid] for centroid in history[-1]]
