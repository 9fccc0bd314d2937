"""Lifecycle flags and the checks on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.numeric import MEASURE_TYPE, exact_sum, pct_change
from switchyard.operators.labels import CHECK, EXISTING, LAPSED, NEW

YEARLY_SCOPE = ("customer_id", "launch_date")
OFFER_SCOPE = ("customer_id", "launch_date", "offer_id")


def exact_window_sum(c: str | Column, scope: Sequence[str]) -> Column:
    """Partition total of a measure, exact and order independent."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MEASURE_TYPE)).over(Window.partitionBy(*scope)).cast("double")


def lifecycle_flag(total_pre: Column, total_post: Column) -> Column:
    """NEW, LAPSED, EXISTING, or CHECK (also for NULL totals)."""
    return (
        F.when((total_pre == 0) & (total_post > 0), F.lit(NEW))
        .when((total_pre > 0) & (total_post == 0), F.lit(LAPSED))
        .when((total_pre > 0) & (total_post > 0), F.lit(EXISTING))
        .otherwise(F.lit(CHECK))
    )


def classify_customers(pre_post: DataFrame, scope: Sequence[str] = YEARLY_SCOPE) -> DataFrame:
    """Add scope totals of pre and post volume and the lifecycle flag.

    The windows partition by the scope only (no ORDER BY), so they span the
    whole scope.  A scope holds one customer's assortments, so no window
    partition grows with the data - not even the one of all NULL customers,
    which arrives already aggregated.
    """
    out = pre_post.withColumn("total_pre", exact_window_sum("pre_volume", scope)).withColumn(
        "total_post", exact_window_sum("post_volume", scope)
    )
    return out.withColumn("flag", lifecycle_flag(F.col("total_pre"), F.col("total_post")))


def lifecycle_row_counts(classified: DataFrame) -> DataFrame:
    """Rows (customer x assortment, not customers) per flag."""
    return classified.groupBy("flag").agg(F.count(F.lit(1)).alias("n_rows"))


def volume_change(classified: DataFrame, keys: Sequence[str] = ("assortment",)) -> DataFrame:
    """Total pre and post volume per key and post / pre - 1 (NULL for pre 0)."""
    return (
        classified.groupBy(*keys)
        .agg(exact_sum("pre_volume").alias("pre_volume"), exact_sum("post_volume").alias("post_volume"))
        .withColumn("pct_change", pct_change("post_volume", "pre_volume"))
    )


def distinct_customers_per_flag(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct known customers per key x flag, smallest first."""
    return (
        classified.groupBy(*keys, "flag")
        .agg(F.countDistinct("customer_id").alias("n_customers"))
        .orderBy("n_customers", *keys, "flag")
    )
