"""Spreading requests over days under a daily quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators.periods import rank_desc_distributed
from pricebars.sources.store import checkpointed

#: Consecutive entries of the list that are planned together.
CHUNK = 1000


def with_position(rows: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """``rows`` numbered from 1 by the columns in ``order``, which together are unique, NULL first.

    Places come from counts of later rows, so no task sorts the whole list.
    """
    keyed = checkpointed(rows.withColumn("_place", F.struct(*order)))
    total = keyed.count()
    ranked = rank_desc_distributed(keyed, [], "_place", "_later")
    return ranked.withColumn(out, F.lit(total + 1) - F.col("_later")).drop("_place", "_later")


def plan_days(rows: DataFrame, quota: int, chunk: int = CHUNK) -> DataFrame:
    """``rows`` with ``plan_day``: in order of ``position``, each day takes entries while their ``requests`` fit the quota.

    The entry that does not fit begins the next day, so every day depends on
    all before it. What the rest of the list needs to know of the entries
    before is only how many requests the current day already holds, a number
    up to the quota. Each chunk of the list works out for all these numbers
    how many days it adds and how many requests it leaves in the last; the
    chunks' answers, a small table, are then followed from the first to the
    last. An entry above the quota has a day of its own.
    """
    step = lambda day, used, n: F.when(used + n > quota, F.struct((day + F.when(used > 0, 1).otherwise(0)).alias("day"), n.alias("used"))).otherwise(
        F.struct(day.alias("day"), (used + n).alias("used"))
    )
    start = lambda day, used: F.struct(day.cast("long").alias("day"), used.cast("long").alias("used"))
    entries = rows.withColumn("_chunk", F.floor((F.col("position") - 1) / chunk))
    needs = F.transform(F.array_sort(F.collect_list(F.struct("position", F.col("requests").cast("long").alias("n")))), lambda entry: entry["n"])
    highest = max(quota, 1)
    chunks = checkpointed(entries.groupBy("_chunk").agg(needs.alias("needs")))
    moves = F.transform(
        F.sequence(F.lit(0), F.lit(highest)),
        lambda used: F.aggregate("needs", start(F.lit(0), used), lambda at, n: step(at["day"], at["used"], n)),
    )
    answers = chunks.select("_chunk", moves.alias("moves")).agg(F.array_sort(F.collect_list(F.struct("_chunk", "moves"))).alias("all"))
    # An entry above the quota leaves more than the quota behind, which any next entry exceeds as well.
    follow = lambda seen, chunk_moves: F.concat(
        seen,
        F.array(
            F.struct(
                (F.element_at(seen, -1)["day"] + F.get(chunk_moves["moves"], F.least(F.element_at(seen, -1)["used"], F.lit(highest)).cast("int"))["day"]).alias("day"),
                F.get(chunk_moves["moves"], F.least(F.element_at(seen, -1)["used"], F.lit(highest)).cast("int"))["used"].alias("used"),
            )
        ),
    )
    starts = answers.select(F.posexplode(F.aggregate("all", F.array(start(F.lit(1), F.lit(0))), follow)).alias("_chunk", "start"))
    placed = F.aggregate(
        "needs",
        F.array(F.col("start")),
        lambda seen, n: F.concat(seen, F.array(step(F.element_at(seen, -1)["day"], F.element_at(seen, -1)["used"], n))),
    )
    days = chunks.join(starts, "_chunk").select("_chunk", F.posexplode(F.slice(placed, F.lit(2), F.size("needs"))).alias("_i", "at"))
    days = days.select((F.col("_chunk") * chunk + F.col("_i") + 1).alias("position"), F.col("at.day").alias("plan_day"))
    return rows.join(days, "position")
