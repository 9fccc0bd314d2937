"""Customers whom a promotion offer won, and whether they came back.

Each offer is expanded to the days on which its sales count, before, in and after
the promotion, and each day says whether any promotion of the product ran.  Sales
join these days on article, district and date, so a sale meets only the offers that
it counts for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import safe_ratio
from switchyard.operators.prepare import sale_filter

COUNTS = ["n_buyers", "n_new", "n_repeat", "n_full_price_repeat"]


def offer_periods(offers: DataFrame, promo_plan: DataFrame, days: int = 56) -> DataFrame:
    """One row per offer and day from ``days`` before the promotion to ``days`` after it.

    ``period`` is 'before', 'promotion' or 'after'; ``promoted`` says whether a promotion
    of the same product in the same district ran that day, of whatever family."""
    dates = F.sequence(F.date_sub("promo_start", days), F.date_add("promo_end", days))
    period = (
        F.when(F.col("day") < F.col("promo_start"), "before")
        .when(F.col("day") > F.col("promo_end"), "after")
        .otherwise("promotion")
    )
    ran = (
        promo_plan.where((F.col("promo_flag") == 1) & (F.col("promo_start") <= F.col("promo_end")))
        .select("product_number", "district", F.explode(F.sequence("promo_start", "promo_end")).alias("day"))
        .distinct()
        .withColumn("promoted", F.lit(True))
    )
    return (
        offers.where(F.col("promo_start") <= F.col("promo_end"))
        .select("offer_id", "product_number", "article_id", "district", "promo_start", "promo_end", F.explode(dates).alias("day"))
        .withColumn("period", period)
        .join(ran, ["product_number", "district", "day"], "left")
        .select("offer_id", "article_id", "district", "day", "period", F.coalesce("promoted", F.lit(False)).alias("promoted"))
    )


def promo_repeat(txns: DataFrame, offers: DataFrame, periods: DataFrame, division: str) -> DataFrame:
    """Per offer: buyers in the promotion, new ones among them, and new ones who bought again.

    A new customer did not buy the product in the period before.  ``n_full_price_repeat``
    counts those who bought again on a day without a promotion of the product.  Offers
    without sales have zeros and no rate."""
    sales = txns.where(sale_filter(division) & F.col("customer_id").isNotNull())

    def bought(when) -> F.Column:
        return F.max(F.when(when, 1).otherwise(0))

    period = F.col("period")
    customers = (
        sales.select("customer_id", "article_id", "district", F.col("txn_date").alias("day"))
        .join(broadcast_if_bounded(periods), ["article_id", "district", "day"])
        .groupBy("offer_id", "customer_id")
        .agg(
            bought(period == "promotion").alias("buyer"),
            bought(period == "before").alias("earlier"),
            bought(period == "after").alias("again"),
            bought((period == "after") & ~F.col("promoted")).alias("full_price"),
        )
        .where("buyer = 1")
        .withColumn("new", 1 - F.col("earlier"))
    )
    sums = [F.col("buyer"), F.col("new"), F.col("new") * F.col("again"), F.col("new") * F.col("full_price")]
    counted = customers.groupBy("offer_id").agg(*(F.sum(c).alias(name) for name, c in zip(COUNTS, sums)))
    return (
        offers.select("offer_id", "product_number", "district", "promo_start")
        .join(counted, "offer_id", "left")
        .na.fill(0, COUNTS)
        .withColumn("repeat_rate", safe_ratio("n_repeat", "n_new"))
    )
