"""Does a deeper discount go with more switching into the promoted label?

Points are (mean depth, total flow) per launch date.  A labelled pair counts
once per article of its family, which weights families by their article count;
``dedupe=True`` counts each pair once instead.  The pairs are summed to points
first, and a point is then weighted by the family's articles, so no pair is
ever repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.correlation import correlate_points
from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import MEASURE_TYPE, exact_mean
from switchyard.operators.labels import PROMO_SUFFIX

POINT = ["promoted_label", "source_product_group", "launch_date"]


def _weighted_points(labelled: DataFrame, families: DataFrame, keys: list[str], dedupe: bool, suffix: str) -> DataFrame:
    """Points per label, source group and launch date, for each of the family's ``keys``."""
    points = labelled.groupBy(*POINT).agg(
        exact_mean("depth").alias("mean_depth"), F.sum(F.col("flow").cast(MEASURE_TYPE)).cast(MEASURE_TYPE).alias("_flow")
    )
    label = F.concat(F.col("family_desc"), F.lit(suffix)).alias("promoted_label")
    articles = F.lit(1) if dedupe else F.count(F.lit(1))
    weights = broadcast_if_bounded(families.groupBy(label, *keys).agg(articles.cast("decimal(9,0)").alias("_weight")))
    flow = (F.col("_flow") * F.col("_weight")).cast("double")
    return points.join(weights, "promoted_label").withColumn("total_flow", flow).drop("_flow", "_weight")


def depth_correlation_by_family(
    labelled: DataFrame,
    family_assortments: DataFrame,
    dedupe: bool = False,
    ties: str = "first",
    suffix: str = PROMO_SUFFIX,
) -> DataFrame:
    """Per promoted label x source product group: n, spearman, pearson, total_flow."""
    return correlate_points(
        _weighted_points(labelled, family_assortments, [], dedupe, suffix),
        ["promoted_label", "source_product_group"],
        "mean_depth",
        "total_flow",
        ["launch_date", "promoted_label"],
        ties,
    )


def depth_correlation_by_assortment(
    labelled: DataFrame,
    family_assortments: DataFrame,
    dedupe: bool = False,
    ties: str = "first",
    suffix: str = PROMO_SUFFIX,
) -> DataFrame:
    """Per usual assortment of the promoted articles x source product group, with
    ``n_dates``, the number of launch dates among the points."""
    return correlate_points(
        _weighted_points(labelled, family_assortments, ["assortment"], dedupe, suffix),
        ["assortment", "source_product_group"],
        "mean_depth",
        "total_flow",
        ["launch_date", "promoted_label"],
        ties,
        F.countDistinct("launch_date").alias("n_dates"),
    )
