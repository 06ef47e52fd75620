"""Operators on embeddings, against plain loops over made-up vectors."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from pricebars.llm import clustering, hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string, rank string, cluster string, slice string"


def made_up_vectors(spark, dims=64, n=400, seed=3):
    """Vectors around a few centres, with copies, ties, and rows that must take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = [(i, i % 4, [x + rng.gauss(0, 0.7) for x in centres[i % 5]]) for i in range(n)]
    rows += [(n + i, i % 4, rows[8][2]) for i in range(60)]
    bad = [None, [], [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [None] + [1.0] * (dims - 1)]
    rows += [(n + 100 + i, 1, vector) for i, vector in enumerate(bad)] + [(n + 200, None, rows[0][2]), (None, 1, rows[0][2])]
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(5)


def whole(vector, scale):
    return [math.floor(scale * x) for x in vector]


def test_hard_negatives_equal_a_plain_search(spark):
    vectors = made_up_vectors(spark)
    rows = {r["id"]: (r["label"], whole(r["vector"], 256)) for r in vectors.collect() if None not in (r["id"], r["label"], r["vector"]) and all(x is not None and math.isfinite(x) for x in r["vector"])}
    expected = set()
    for anchor, (label, vector) in rows.items():
        if anchor % 20:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), key, own) for key, (own, other) in rows.items() if key != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            expected |= {(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near, 1)}
    for size in (1 << 14, 64):
        found = hard_negatives.hard_negatives(vectors, F.col("id") % 20 == 0, slice_rows=size, least_slices=3).collect()
        assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("id") % 20 == 0).count() == 0


def plain_clusters(rows, k, rounds):
    first = sorted(rows, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:k]
    centroids = [vector for _, vector in first]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda vector: min((distance(vector, centroid), j) for j, centroid in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(vector)[1] for _, vector in rows]
        for j in range(k):
            members = [vector for (_, vector), cluster in zip(rows, own) if cluster == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return {key: nearest(vector)[::-1] for key, vector in rows}, centroids


def test_clusters_equal_plain_rounds(spark):
    vectors = made_up_vectors(spark, dims=8)
    rows = [(r["id"], whole(r["vector"], 1024)) for r in vectors.where("id is not null").collect() if r["vector"] and all(x is not None and math.isfinite(x) for x in r["vector"])]
    for k, rounds in ((8, 10), (3, 0)):
        expected, centroids = plain_clusters(rows, k, rounds)
        found, last = clustering.cluster_vectors(vectors.where("id is not null"), 8, k, rounds, seed=3)
        assert {row["id"]: (row["cluster"], row["distance"]) for row in found.collect()} == expected
        assert last == centroids
    found, last = clustering.cluster_vectors(vectors, 7)
    assert (found.count(), last) == (0, [])


def test_bounds_rule_out_most_distances():
    rng = np.random.default_rng(0)
    x = np.round(np.repeat(rng.normal(0, 1000, (8, 16)), 50, 0) + rng.normal(0, 50, (400, 16)))
    history = np.stack([x[::50] + drift for drift in (0, 5, -5, 3)])
    cluster, measured, rounds = np.zeros(400, int), np.zeros((400, 8)), np.zeros((400, 8), int)
    for now in range(1, 5):
        cluster, _, measured, rounds = clustering.reassign(x, cluster, measured, rounds, history[:now])
    assert cluster.tolist() == np.repeat(np.arange(8), 50).tolist()
    # Only the own centroid is measured again after the first round.
    assert (rounds == 3).sum() == 400
