"""How groups of customers differ from all customers in who they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import safe_ratio
from switchyard.operators.history import NO_SEGMENT

DIMENSIONS = ("price_segment", "lifestage", "needs_group")


def customer_attributes(
    customers: DataFrame, price_history: DataFrame, lifestage_history: DataFrame, needs_intervals: DataFrame, as_of: dt.date
) -> DataFrame:
    """Each customer's values of each dimension on ``as_of``: one row per distinct value.

    The histories apply as in :func:`switchyard.operators.history.profile_as_of`.  A
    customer with several valid values has a row for each, one with none 'NO SEGMENT'."""
    day = F.lit(as_of)
    within = day.between(F.col("valid_from"), F.col("valid_to"))
    needs = needs_intervals.where((F.col("valid_after") < day) & (day <= F.col("valid_to")))
    valid = [
        table.select(F.col("customer_id").cast("string"), F.lit(name).alias("dimension"), F.col(name).alias("value"))
        for name, table in zip(DIMENSIONS, (price_history.where(within), lifestage_history.where(within), needs))
    ]
    known = valid[0].union(valid[1]).union(valid[2]).distinct()
    asked = customers.select("customer_id").distinct()
    asked = asked.withColumn("dimension", F.explode(F.array(*map(F.lit, DIMENSIONS))))
    return asked.join(known, ["customer_id", "dimension"], "left").na.fill(NO_SEGMENT, ["value"])


def affinity_index(attributes: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and value: customers, their share of the group, and 100 times that share over everyone's.

    ``attributes`` has all customers; ``groups`` gives some of them a group of columns
    ``keys``.  Everything after the first count is as small as groups times values."""
    member = groups.select("customer_id", *keys, F.lit(True).alias("member")).distinct()
    cells = (
        attributes.join(member, "customer_id", "left")
        .groupBy("member", *keys, "dimension", "value")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    sizes = broadcast_if_bounded(member.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")))
    everyone = F.broadcast(attributes.agg(F.countDistinct("customer_id").alias("n")))
    with_value = F.sum("n_customers").over(Window.partitionBy("dimension", "value"))
    return (
        cells.withColumn("with_value", with_value)
        .where("member")
        .join(sizes, keys)
        .join(everyone)
        .withColumn("share", safe_ratio("n_customers", "group_size"))
        .withColumn("benchmark_share", safe_ratio("with_value", "n"))
        .withColumn("affinity_index", 100 * safe_ratio("share", "benchmark_share"))
        .select(*keys, "dimension", "value", "n_customers", "share", "benchmark_share", "affinity_index")
    )
