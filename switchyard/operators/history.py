"""Segment histories: snapshots to intervals and point-in-time profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.sweep import prior_max_and_next

UNSEGMENTED_GROUP = "Unsegmented_group"
NO_SEGMENT = "NO SEGMENT"


def snapshots_to_intervals(
    snapshots: DataFrame, names: DataFrame, banner: str = "super", open_days: int = 100_000
) -> DataFrame:
    """Each distinct snapshot is valid after its date up to the customer's
    next strictly later snapshot date (inclusive), or ``open_days`` later if
    there is none; codes sharing a date share the end.  The banner's group
    name is attached, 'Unsegmented_group' when it has none.

    The next later date is the following row among the customer's distinct
    snapshot dates, found by a sweep spread over range partitions (a customer
    with a huge history is not one task), and joined back on (customer, date).
    """
    distinct = snapshots.select("customer_id", "needs_code", "snapshot_date").distinct()
    dates = prior_max_and_next(
        snapshots.select("customer_id", "snapshot_date").distinct(),
        ["customer_id"],
        ["snapshot_date"],
        "snapshot_date",
        "snapshot_date",
        "_unused",
        "_next_date",
    ).drop("_unused")
    nxt = F.col("_next_date")
    groups = broadcast_if_bounded(
        names.filter(F.col("banner") == banner).select("needs_code", "needs_group").distinct()
    )
    return (
        distinct.join(dates, ["customer_id", "snapshot_date"])
        .select(
            "customer_id",
            "needs_code",
            F.col("snapshot_date").alias("valid_after"),
            F.coalesce(nxt, F.date_add("snapshot_date", open_days)).alias("valid_to"),
        )
        .join(groups, "needs_code", "left")
        .select(
            "customer_id",
            "needs_code",
            "valid_after",
            "valid_to",
            F.coalesce(F.col("needs_group"), F.lit(UNSEGMENTED_GROUP)).alias("needs_group"),
        )
    )


def profile_as_of(
    customers: DataFrame,
    price_history: DataFrame,
    lifestage_history: DataFrame,
    needs_intervals: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Price segment, life stage and needs group valid on ``as_of``.

    The first two histories apply on [valid_from, valid_to]; needs intervals
    on (valid_after, valid_to], matched on the numeric id written as a
    string.  Each history is filtered to the rows valid on the day before the
    join, so a customer contributes only those rows; several valid rows give
    one output row per combination, and no match gives 'NO SEGMENT'.
    """
    day = F.lit(as_of)
    price = price_history.filter((F.col("valid_from") <= day) & (day <= F.col("valid_to"))).select(
        "customer_id", "price_segment"
    )
    life = lifestage_history.filter((F.col("valid_from") <= day) & (day <= F.col("valid_to"))).select(
        "customer_id", "lifestage"
    )
    needs = needs_intervals.filter((F.col("valid_after") < day) & (day <= F.col("valid_to"))).select(
        F.col("customer_id").cast("string").alias("customer_id"), "needs_group"
    )
    return (
        customers.join(price, "customer_id", "left")
        .join(life, "customer_id", "left")
        .join(needs, "customer_id", "left")
        .na.fill({"price_segment": NO_SEGMENT, "lifestage": NO_SEGMENT, "needs_group": NO_SEGMENT})
    )
