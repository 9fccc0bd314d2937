"""Volume that a promotion added, judged by districts where the product was not promoted.

Sales are first summed per article, district and day.  The control districts of an
offer are all but a few, so their volume is the total of all districts less those few;
totals are decimals, which makes the difference exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import MEASURE_TYPE, snap_zero
from switchyard.operators.prepare import sale_filter

ALL_LISTED = "*"  # stands for all listed articles together


def daily_volumes(txns: DataFrame, assortment: DataFrame, division: str) -> DataFrame:
    """Volume per item, district and day; an item is an article, or all listed articles together."""
    listed = broadcast_if_bounded(assortment.select("article_id", F.lit(True).alias("listed")).distinct())
    volume = F.sum(F.col("volume").cast(MEASURE_TYPE)).cast(MEASURE_TYPE)
    daily = (
        txns.where(sale_filter(division) & F.col("volume").isNotNull())
        .groupBy("article_id", "district", F.col("txn_date").alias("day"))
        .agg(volume.alias("volume"))
        .join(listed, "article_id", "left")
    )
    items = F.array(F.col("article_id"), F.when(F.col("listed"), F.lit(ALL_LISTED)))
    return (
        daily.withColumn("item", F.explode(F.array_compact(items)))
        .groupBy("item", "district", "day")
        .agg(volume.alias("volume"))
    )


def promoted_elsewhere(offers: DataFrame, promo_plan: DataFrame) -> DataFrame:
    """Districts that are no control of an offer: its own, and those where the product was promoted meanwhile."""
    plan = promo_plan.where("promo_flag = 1 and promo_start <= promo_end").select(
        "product_number", F.col("district").alias("other"), F.col("promo_start").alias("ran_from"), F.col("promo_end").alias("ran_to")
    )
    meanwhile = (F.col("ran_from") <= F.col("promo_end")) & (F.col("ran_to") >= F.col("pre_start"))
    ran = offers.join(broadcast_if_bounded(plan.distinct()), "product_number").where(meanwhile)
    own = offers.select("offer_id", "district", F.lit(True).alias("own"))
    others = ran.where(F.col("other") != F.col("district")).select("offer_id", F.col("other").alias("district"), F.lit(False).alias("own"))
    return own.union(others.distinct())


def promo_uplift(offers: DataFrame, daily: DataFrame, no_control: DataFrame, assortment: DataFrame) -> DataFrame:
    """Per offer: volume before and in the promotion, the volume expected without it, and what it added.

    The expected volume is that before the promotion, changed as in the control districts;
    it is NULL where these had none before.  ``protein_uplift`` is the same for the offer's
    article and all listed articles together."""
    day = F.col("day")
    listed = broadcast_if_bounded(assortment.select("article_id", F.lit(True).alias("listed")).distinct())
    items = F.array(
        F.struct(F.lit("product").alias("scope"), F.col("article_id").alias("item")),
        F.struct(F.lit("protein").alias("scope"), F.lit(ALL_LISTED).alias("item")),
        F.when(F.col("listed").isNull(), F.struct(F.lit("protein").alias("scope"), F.col("article_id").alias("item"))),
    )
    days = (
        offers.where("pre_start <= promo_end")
        .join(listed, "article_id", "left")
        .select("*", F.explode(F.array_compact(items)).alias("_i"))
        .select("*", "_i.*", F.explode(F.sequence("pre_start", "promo_end")).alias("day"))
        .select(
            "offer_id",
            "scope",
            "item",
            "day",
            day.between(F.col("pre_start"), F.col("pre_end")).alias("before"),
            day.between(F.col("promo_start"), F.col("promo_end")).alias("during"),
        )
        .where("before or during")
    )
    everywhere = daily.groupBy("item", "day").agg(F.sum("volume").cast(MEASURE_TYPE).alias("volume"))
    total = days.join(everywhere, ["item", "day"]).withColumn("own", F.lit(None).cast("boolean"))
    less = days.join(broadcast_if_bounded(no_control), "offer_id").join(daily, ["item", "district", "day"])
    rows = total.select("offer_id", "scope", "own", "before", "during", "volume").union(
        less.select("offer_id", "scope", "own", "before", "during", "volume")
    )

    def summed(window: str, own: bool) -> Column:
        sign = F.when(F.col("own").isNull(), 1).otherwise(-1)
        value = F.when(F.col("own"), F.col("volume")) if own else F.col("volume") * sign
        return F.coalesce(F.sum(F.when(F.col(window), value)), F.lit(0)).cast("double")

    sums = rows.groupBy("offer_id", "scope").agg(
        summed("before", True).alias("pre"),
        summed("during", True).alias("promo"),
        summed("before", False).alias("control_pre"),
        summed("during", False).alias("control_promo"),
    )
    expected = F.try_divide(F.col("pre") * F.col("control_promo"), F.col("control_pre"))
    sums = sums.withColumn("expected", expected).withColumn("uplift", snap_zero(F.col("promo") - F.col("expected")))
    product = sums.where("scope = 'product'").select(
        "offer_id", F.col("pre").alias("pre_volume"), F.col("promo").alias("promo_volume"), F.col("expected").alias("expected_volume"), "uplift"
    )
    protein = sums.where("scope = 'protein'").select("offer_id", F.col("uplift").alias("protein_uplift"))
    return (
        offers.select("offer_id", "product_number", "district", "promo_start")
        .join(product, "offer_id", "left")
        .join(protein, "offer_id", "left")
        .na.fill(0.0, ["pre_volume", "promo_volume"])
    )
