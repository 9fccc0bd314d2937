"""Assortments that are bought together in one basket more often than chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.numeric import safe_ratio


def basket_items(lines: DataFrame) -> DataFrame:
    """The distinct assortments of each basket; lines without one make an empty basket."""
    return lines.groupBy("basket_id").agg(F.sort_array(F.collect_set("assortment")).alias("items"))


def basket_rules(baskets: DataFrame, one_in: int = 1000) -> DataFrame:
    """Every set of assortments that at least one in ``one_in`` baskets holds, and each member as a consequence of the others.

    The sets, of any size, come from parallel FP-growth, whose threshold is put just
    below the limit and then applied exactly.  What follows is as small as the number
    of frequent sets."""
    n = baskets.count()
    found = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets
    sets = found.where(F.col("freq") * one_in >= n).select(F.sort_array("items").alias("items"), "freq")
    members = sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
    rest = F.array_remove("items", F.col("consequent"))
    return (
        members.withColumn("rest", rest)
        .join(sets.select(F.col("items").alias("rest"), F.col("freq").alias("with_rest")), "rest")
        .join(sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone")), "consequent")
        .withColumn("confidence", safe_ratio("freq", "with_rest"))
        .select(
            F.array_join("rest", " + ").alias("antecedent"),
            "consequent",
            F.size("items").cast("long").alias("n_items"),
            F.col("freq").alias("n_baskets"),
            safe_ratio("freq", F.lit(n)).alias("support"),
            "confidence",
            safe_ratio(F.col("confidence") * n, "alone").alias("lift"),
        )
    )
