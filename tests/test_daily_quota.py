import random

import pytest

from pricebars.operators import daily_quota


@pytest.mark.parametrize("quota, largest", [(25, 4), (5, 5), (3, 6), (1, 1)])
def test_plan_equals_a_plain_loop(spark, quota, largest):
    rng = random.Random(quota)
    rows = [(i, rng.randint(1, largest)) for i in range(1, 238)]
    expected, day, used = {}, 1, 0
    for position, n in rows:
        if used and used + n > quota:
            day, used = day + 1, 0
        used += n
        expected[position] = day
    frame = spark.createDataFrame(rows, "position long, requests int").repartition(3)
    for chunk in (10, 1000):
        assert {row["position"]: row["plan_day"] for row in daily_quota.plan_days(frame, quota, chunk).collect()} == expected


def test_positions_put_missing_dates_first(spark):
    rows = [("b", 3), ("a", 3), ("z", None), ("c", 1), ("Y", None)]
    frame = daily_quota.with_position(spark.createDataFrame(rows, "symbol string, day int"), ["day", "symbol"])
    assert [row["symbol"] for row in frame.orderBy("position").collect()] == ["Y", "z", "c", "a", "b"]
    assert [row["position"] for row in frame.orderBy("position").collect()] == [1, 2, 3, 4, 5]
