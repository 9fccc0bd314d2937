"""Customers' tiers at regular dates, each over the year before it, kept as a history.

The windows overlap, so the lines are summed once per customer and step between
dates, and each sum then counts in every window that covers its step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import exact_sum
from switchyard.functions.ranking import group_sizes, row_number_and_rank
from switchyard.operators.labels import POULTRY, RED_MEAT
from switchyard.operators.prepare import sale_filter
from switchyard.operators.segmentation import percentile_tiers, recode_category

OPEN_END = dt.date(9999, 12, 31)


def rolling_volumes(
    basket_lines: DataFrame,
    assortment: DataFrame,
    hierarchy: DataFrame,
    division: str,
    first: dt.date,
    n_anchors: int,
    step_days: int = 91,
    steps: int = 4,
) -> DataFrame:
    """Poultry and red meat volume of each customer in the ``steps`` steps up to each anchor.

    The anchors are ``first`` and every ``step_days`` days after it.  Only customers with
    a qualified line in the window have a row; a missing volume adds 0."""
    last = first + dt.timedelta(days=step_days * (n_anchors - 1))
    start = first - dt.timedelta(days=step_days * steps - 1)
    lines = basket_lines.where(
        F.col("customer_id").isNotNull() & sale_filter(division) & F.col("txn_date").between(F.lit(start), F.lit(last))
    )
    listed = broadcast_if_bounded(assortment.select("article_id", "assortment"))
    tree = broadcast_if_bounded(hierarchy.select("assortment", "product_group"))
    category = recode_category(F.col("product_group"))

    def volume(axis: str) -> Column:
        return exact_sum(F.when(category == axis, F.col("volume")).otherwise(0.0))

    per_step = (
        lines.join(listed, "article_id")
        .join(tree, "assortment", "left")
        .groupBy("customer_id", F.ceil(F.datediff("txn_date", F.lit(first)) / step_days).cast("int").alias("step"))
        .agg(volume(POULTRY).alias("volume_a"), volume(RED_MEAT).alias("volume_b"))
    )
    covered = F.sequence(F.greatest("step", F.lit(0)), F.least(F.col("step") + steps - 1, F.lit(n_anchors - 1)))
    return (
        per_step.withColumn("number", F.explode(covered))
        .groupBy("customer_id", F.date_add(F.lit(first), F.col("number") * step_days).alias("anchor"))
        .agg(*(F.coalesce(exact_sum(v), F.lit(0.0)).alias(v) for v in ("volume_a", "volume_b")))
    )


def anchor_tiers(volumes: DataFrame) -> DataFrame:
    """Tiers on both axes of each customer among all customers of the same anchor."""
    ranked = volumes.withColumnRenamed("anchor", "year")
    for axis in ("a", "b"):
        ranked = row_number_and_rank(ranked, ["year"], f"volume_{axis}", ["customer_id"], f"rn_{axis}")
    tiers = percentile_tiers(group_sizes(ranked, ["year"], "n_customers"))
    return tiers.select("customer_id", F.col("year").alias("anchor"), "tier_a", "tier_b")


def tier_intervals(tiers: DataFrame, last_anchor: dt.date, step_days: int = 91) -> DataFrame:
    """Unbroken runs of anchors with the same tiers, as intervals of dates.

    A run that includes ``last_anchor`` is open.  A customer who has no tiers at an
    anchor and returns starts a new row.  Anchors that were loaded twice don't matter."""
    number = F.datediff("anchor", F.lit(last_anchor)) / step_days
    same = Window.partitionBy("customer_id", "tier_a", "tier_b").orderBy("anchor")
    ends = F.date_add(F.max("anchor"), step_days - 1)
    return (
        tiers.select("customer_id", "anchor", "tier_a", "tier_b")
        .distinct()
        .withColumn("run", number - F.row_number().over(same))
        .groupBy("customer_id", "tier_a", "tier_b", "run")
        .agg(
            F.min("anchor").alias("valid_from"),
            F.when(F.max("anchor") == F.lit(last_anchor), F.lit(OPEN_END)).otherwise(ends).alias("valid_to"),
        )
        .drop("run")
    )
