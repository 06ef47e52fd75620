"""Stock splits in as-traded prices: finding them, and correcting earlier prices.

On the day of a split every share becomes several, so the price falls
overnight by a whole ratio though nothing was lost. Such a fall is told from a
real one by its size: the night's move must be close to one of the usual
ratios. Only ratios of prices are compared, so the scale of a symbol's prices
does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators import windows
from pricebars.sources import schemas

#: New shares for each old one.
RATIOS = [1.5, 2.0, 3.0, 4.0, 5.0, 10.0]
#: How far the night's move may be from a ratio, as a difference of logarithms. The ratios are further apart.
TOLERANCE = 0.09


def with_split_factor(bars: DataFrame, ratios: list[float] = RATIOS, tolerance: float = TOLERANCE) -> DataFrame:
    """``bars`` with ``split`` and ``factor``.

    ``split`` is the ratio of a split that took effect on the bar's day, else
    NULL. ``factor`` is the product of the ratios of all later splits of the
    symbol; dividing a price by it makes it comparable to the latest ones.

    The night's move runs from the last known close to the day's open. Where
    one is missing or not above 0, the day's middle price, or the other of
    the two, takes its place. Days without any price are passed over.
    """
    positive = lambda name: F.when(F.col(name) > 0, F.col(name).cast("double"))
    middle = (positive("high") + positive("low")) / 2
    closed = F.coalesce(positive("price"), middle, positive("open"))
    opened = F.coalesce(positive("open"), middle, positive("price"))
    history = windows.symbol_window()
    before = F.last(closed, ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    moved = F.log(before / opened)
    split = F.coalesce(*[F.when(F.abs(moved - F.log(F.lit(ratio))) <= tolerance, F.lit(ratio)) for ratio in ratios])
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    found = bars.withColumn("split", split)
    return found.withColumn("factor", F.coalesce(F.product(F.coalesce("split", F.lit(1.0))).over(newest_first), F.lit(1.0)))


def adjust_for_splits(bars: DataFrame, ratios: list[float] = RATIOS, tolerance: float = TOLERANCE) -> DataFrame:
    """``bars`` with all four prices, as doubles, divided by the ratios of later splits."""
    found = with_split_factor(bars, ratios, tolerance)
    return found.withColumns({name: F.col(name).cast("double") / F.col("factor") for name in schemas.PRICE_COLUMNS}).drop("split", "factor")
