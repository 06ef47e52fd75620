"""Calendar labels used to group daily bars.

The week number is the Monday-first count used by ``strftime('%W')``: days
before a year's first Monday are week ``00``, so a week spanning New Year is
split in two. It is not the ISO week (``weekofyear``), which differs from it
on a large share of days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_number(date) -> Column:
    """Two-digit Monday-first week of the year, ``00`` to ``53``.

    ``weekday`` is 0 on Monday, so ``dayofyear + 6 - weekday`` reaches a
    multiple of 7 exactly on each Monday.
    """
    d = _col(date)
    n = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7)
    return F.lpad(n.cast("string"), 2, "0")


def year_week(date) -> Column:
    """``YYYY-WW``: calendar year and Monday-first week; sorts chronologically as text."""
    d = _col(date)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), week_number(d))


def year_month(date) -> Column:
    """``YYYY-MM`` label of a date."""
    d = _col(date)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def is_weekday(date) -> Column:
    """True from Monday to Friday."""
    return F.weekday(_col(date)) < 5


def date_of(ts) -> Column:
    """Calendar date of a timestamp without time zone."""
    return F.to_date(_col(ts))
