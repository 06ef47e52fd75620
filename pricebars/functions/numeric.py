"""Percent changes, averages and rounding with exact decimal semantics.

Prices are ``DECIMAL(18,4)``. Rounded outputs are computed in decimal and
rounded half away from zero before the cast to double, so a value that lies
exactly on a half cent rounds the same way on every engine. Division always
goes through ``try_divide``: a zero or NULL divisor gives NULL instead of an
error under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hundred() -> Column:
    """100 as a narrow decimal, so scaling a 19-place quotient keeps 15 places."""
    return F.lit(100).cast("decimal(3,0)")


def to_double(c) -> Column:
    return _col(c).cast("double")


def percent_diff_double(new, old) -> Column:
    """``(new - old) / old * 100`` in double arithmetic; NULL if either is NULL or ``old`` is 0."""
    n, o = to_double(new), to_double(old)
    return F.try_divide(n - o, o) * 100


def relative_change(new, old) -> Column:
    """Exact ``(new - old) / old`` as a decimal with 19 places; NULL on zero or NULL."""
    return F.try_divide(_col(new) - _col(old), _col(old))


def relative_change_key(new, old) -> Column:
    """A sort key for exact ``(new - old) / old``; NULL on zero or NULL.

    The 19-place quotient alone ties changes that differ further behind, so
    the key also holds 19 places of what the division left over. It covers
    prices below a thousand million and changes below ten-thousandfold.
    """
    quotient = relative_change(new, old)
    narrow_old = _col(old).try_cast("decimal(13,4)")
    left = (_col(new) - _col(old)).try_cast("decimal(36,23)") - quotient.try_cast("decimal(23,19)") * narrow_old
    further = F.try_divide((left * F.lit(f"{10**19}").cast("decimal(20,0)")).try_cast("decimal(18,4)"), narrow_old)
    return F.when(quotient.isNotNull(), F.struct(quotient.alias("places"), further.alias("further")))


def percent_diff_exact(new, old) -> Column:
    """``(new - old) / old * 100`` kept in decimal, for exact comparisons."""
    return relative_change(new, old) * hundred()


def percent_diff_rounded(new, old, digits: int = 2) -> Column:
    """Percent change rounded half away from zero to ``digits`` places, as double.

    Rounding the ratio to ``digits + 2`` places and then scaling by 100 is the
    same as rounding the percentage, and keeps the 19-place quotient intact.
    """
    return (F.round(relative_change(new, old), digits + 2) * hundred()).cast("double")


def mean_double(total, count) -> Column:
    """Mean as double from an exact decimal sum and a count; NULL when nothing is counted."""
    return F.try_divide(_col(total).cast("double"), _col(count))


def mean_rounded(total, count, digits: int = 2) -> Column:
    """Mean rounded half away from zero from its exact decimal value, as double."""
    return F.round(F.try_divide(_col(total), _col(count).cast("decimal(20,0)")), digits).cast("double")


def round_half_up(c, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_col(c), digits).cast("double")
