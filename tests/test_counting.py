"""Distributed counting operators against brute force on small rows the test builds."""

import random

from pricebars.operators import counting


def test_count_before_matches_brute_force(spark):
    rnd = random.Random(7)
    points = [(rnd.choice("ab"), rnd.randint(0, 30)) for _ in range(300)]
    queries = [(i, rnd.choice("abc"), rnd.randint(-2, 32)) for i in range(80)]
    p = spark.createDataFrame(points, "g string, k int")
    q = spark.createDataFrame(queries, "qid int, g string, k int")
    for strict in (True, False):
        got = {r.qid: r.n for r in counting.count_before(p, q, ["g"], "k", "n", strict=strict).collect()}
        for qid, g, k in queries:
            want = sum(1 for pg, pk in points if pg == g and (pk < k if strict else pk <= k))
            assert (got[qid] or 0) == want


def test_count_dominated_matches_brute_force(spark):
    rnd = random.Random(11)
    points = []
    for g in "abc":
        xs = rnd.sample(range(1000), {"a": 200, "b": 37, "c": 1}[g])
        points += [(g, x, rnd.randint(0, 50)) for x in xs]
    queries = [(i, rnd.choice("abcd"), rnd.randint(-5, 1005), rnd.randint(-2, 52)) for i in range(150)]
    p = spark.createDataFrame(points, "g string, x int, y int")
    q = spark.createDataFrame(queries, "qid int, g string, x int, y int")
    got = {r.qid: r.n for r in counting.count_dominated(p, q, ["g"], "x", "y", "n").collect()}
    assert len(got) == len(queries)
    for qid, g, x, y in queries:
        want = sum(1 for pg, px, py in points if pg == g and px > x and py < y)
        assert got[qid] == want, (qid, g, x, y)
