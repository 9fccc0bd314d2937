"""Repeatable arithmetic on measures.

Floating-point sums depend on the order in which Spark's partial aggregates
meet, so the same job can print different last digits on each run or cluster.
Measures are therefore summed as fixed-point decimals (nine places, exact for
kilograms and money) and turned back into doubles once, which makes every sum
independent of partitioning.  The type is wide enough for totals of a whole
corpus of sales, not only for single lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Nine decimal places: grams are three, money two; the rest absorbs rounding.
# Totals are summed again in later steps, so the type holds values up to 10^19.
MEASURE_TYPE = T.DecimalType(28, 9)
TOTAL_TYPE = T.DecimalType(38, 9)
LONG_TYPE = T.DecimalType(19, 0)

# Places of a mean: equal values then have exactly that value as their mean.
MEAN_PLACES = 12

# Results closer to zero than this are cancellation noise and shown as 0.
ZERO_TOLERANCE = 1e-9


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sums(c: str | Column) -> tuple[Column, Column]:
    """Sums of the whole units and of the billionths of a double measure, as longs.

    Turning every value into a decimal would cost several times as much as the rest of
    an aggregation.  NULLs and values that are not finite add nothing."""
    value = col_(c).cast("double")
    value = F.when(F.abs(value) < F.lit(float("inf")), value)
    whole = F.rint(value).cast("long")  # to the nearest, so that the rests of many values cancel
    billionths = (value - whole) * F.lit(1e9)
    rounded = (billionths + F.when(billionths < 0, F.lit(-0.5)).otherwise(F.lit(0.5))).cast("long")
    return F.sum(whole), F.sum(rounded)


def _decimal(units: Column, rest: Column) -> Column:
    return (units.cast(LONG_TYPE) + rest.cast(LONG_TYPE) * F.lit(Decimal("1e-9"))).cast(TOTAL_TYPE)


def exact_sum(c: str | Column) -> Column:
    """Sum of a double measure, exact to nine decimals and order independent.

    NULLs add nothing; the sum of only NULLs is NULL, as for ``sum``.
    """
    units, rest = _sums(c)
    small = (F.abs(units) < 4_000_000) & (F.abs(rest) < 4 * 10**15)  # together below 2^53 billionths
    return F.when(small, (units * 10**9 + rest).cast("double") / F.lit(1e9)).otherwise(_decimal(units, rest).cast("double"))


def exact_total(c: str | Column) -> Column:
    """:func:`exact_sum` as a decimal, for totals that are summed again."""
    return _decimal(*_sums(c))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values, built on :func:`exact_sum` and rounded, so
    that the mean of equal values is that value and ties are seen as such."""
    return F.round(F.try_divide(exact_sum(c), F.count(col_(c)).cast("double")), MEAN_PLACES)


def snap_zero(c: str | Column, tol: float = ZERO_TOLERANCE) -> Column:
    """Replace values within ``tol`` of zero by 0.0 (NULL stays NULL)."""
    c = col_(c)
    return F.when(F.abs(c) < F.lit(tol), F.lit(0.0)).otherwise(c)


def quantise(c: str | Column, places: int = 9) -> Column:
    """Round half up to ``places`` decimals, the same way on every engine."""
    scale = float(10**places)
    return F.floor(col_(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct_change(post: str | Column, pre: str | Column) -> Column:
    """``post / pre - 1``, NULL when ``pre`` is 0 or NULL."""
    return safe_ratio(post, pre) - F.lit(1.0)
