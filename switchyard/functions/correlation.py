"""Rank (Spearman) and value (Pearson) correlation over small point sets.

Each group holds one point per launch date, so its size is bounded by the
calendar and plain windows over the group are appropriate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.numeric import exact_sum


def guarded_pearson(x: str, y: str) -> Column:
    """Pearson correlation; NULL for one point or a constant variable."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def positions_descending(
    group: Sequence[str], value: str, tiebreak: Sequence[str], ties: str
) -> Column:
    """Position of ``value`` within its group, 1 = largest.

    ``ties='first'`` breaks ties by the tiebreak columns (a row number);
    ``ties='average'`` gives tied values the mean of the positions they span.
    """
    if ties == "first":
        w = Window.partitionBy(*group).orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tiebreak])
        return F.row_number().over(w).cast("double")
    if ties == "average":
        w = Window.partitionBy(*group).orderBy(F.col(value).desc())
        same = Window.partitionBy(*group, value)
        return F.rank().over(w).cast("double") + (F.count(F.lit(1)).over(same) - F.lit(1)) / F.lit(2.0)
    raise ValueError(f"unknown ties mode {ties!r}")


def correlate_points(
    points: DataFrame,
    group: Sequence[str],
    x: str,
    y: str,
    tiebreak: Sequence[str],
    ties: str = "first",
    *more: Column,
) -> DataFrame:
    """Per group: n, Spearman 1 - 6 sum d^2 / (n (n^2 - 1)) on descending
    positions (NULL for n = 1), Pearson on the values, the sum of ``y``, and the
    aggregates ``more``."""
    ranked = points.withColumn("_px", positions_descending(group, x, tiebreak, ties)).withColumn(
        "_py", positions_descending(group, y, tiebreak, ties)
    )
    n = F.count(F.lit(1))
    d2 = F.sum(F.pow(F.col("_px") - F.col("_py"), 2))
    return ranked.groupBy(*group).agg(
        n.cast("long").alias("n"),
        F.when(n > 1, F.lit(1.0) - F.lit(6.0) * d2 / (n * (n * n - F.lit(1))).cast("double")).alias("spearman"),
        guarded_pearson(x, y).alias("pearson"),
        exact_sum(y).alias("total_flow"),
        *more,
    )
