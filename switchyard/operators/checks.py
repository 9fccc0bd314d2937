"""Data checks that run before the analyses.

Each check returns one row per subject and issue, so it can be published as
a table and watched; :func:`require_unique_articles` stops a run outright.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.sweep import prior_max_and_next


class CatalogError(ValueError):
    """The article catalogue cannot be used as a lookup."""


def require_unique_articles(assortment: DataFrame) -> None:
    """Fail when an article is listed twice: every join on the catalogue
    would silently multiply its sales."""
    dup = assortment.groupBy("article_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).collect()
    if dup:
        raise CatalogError(f"article_id {dup[0]['article_id']!r} is listed {dup[0]['n']} times")


def catalog_integrity_check(assortment: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Assortments without a hierarchy row, hierarchy assortments without
    articles, and hierarchy rows without a product group, with each
    assortment's article count."""
    require_unique_articles(assortment)
    counts = assortment.groupBy("assortment").agg(F.count(F.lit(1)).alias("n_articles"))
    tree = hierarchy.select("assortment", "product_group")
    no_hierarchy = counts.join(tree, "assortment", "left_anti").select(
        "assortment", F.lit("no_hierarchy").alias("issue"), "n_articles"
    )
    with_counts = tree.join(counts, "assortment", "left").select(
        "assortment", "product_group", F.coalesce("n_articles", F.lit(0)).cast("long").alias("n_articles")
    )
    no_articles = with_counts.filter(F.col("n_articles") == 0).select(
        "assortment", F.lit("no_articles").alias("issue"), "n_articles"
    )
    null_group = with_counts.filter(F.col("product_group").isNull()).select(
        "assortment", F.lit("null_product_group").alias("issue"), "n_articles"
    )
    return no_hierarchy.unionByName(no_articles).unionByName(null_group).distinct()


def promo_plan_check(promo_plan: DataFrame, key_families: DataFrame, product_attributes: DataFrame) -> DataFrame:
    """Plan problems that drop or distort offers: key families without plan
    rows, run key-family products without attributes, products with two
    subcategories, and windows that end before they start."""
    fams = key_families.select("family_id").distinct()
    no_plan = fams.join(promo_plan.select("family_id"), "family_id", "left_anti").select(
        F.col("family_id").alias("subject"), F.lit("family_without_plan").alias("issue")
    )
    run_key = promo_plan.filter(F.col("promo_flag") == 1).join(fams, "family_id", "left_semi")
    no_attr = run_key.select("product_number").join(
        product_attributes.select("product_number"), "product_number", "left_anti"
    ).select(F.col("product_number").alias("subject"), F.lit("product_without_attributes").alias("issue"))
    two_sub = (
        product_attributes.groupBy("product_number")
        .agg(F.countDistinct("subcategory").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.col("product_number").alias("subject"), F.lit("product_two_subcategories").alias("issue"))
    )
    reversed_ = promo_plan.filter(F.col("promo_end") < F.col("promo_start")).select(
        F.col("product_number").alias("subject"), F.lit("window_reversed").alias("issue")
    )
    return no_plan.unionByName(no_attr).unionByName(two_sub).unionByName(reversed_).distinct()


def interval_issues(history: DataFrame, source: str, segment_col: str) -> DataFrame:
    """Empty intervals and intervals sharing a day with another distinct
    interval of the same customer.

    Overlap is found with a sweep over each customer's intervals sorted by
    start: an interval overlaps an earlier-starting one when the latest end
    before it reaches its start, and a later-starting one when the next start
    falls before its end.  No pairs are formed, and the sweep is spread over
    range partitions, so a customer with a huge history is not one task.
    """
    iv = history.select(
        "customer_id", F.col(segment_col).alias("segment"), "valid_from", "valid_to"
    ).distinct()
    empty = iv.filter(F.col("valid_from") > F.col("valid_to")).select("*", F.lit("empty").alias("issue"))
    real = iv.filter(F.col("valid_from") <= F.col("valid_to"))
    swept = prior_max_and_next(
        real, ["customer_id"], ["valid_from", "valid_to", "segment"], "valid_to", "valid_from", "_prev_end", "_next_start"
    )
    overlap = (
        swept.filter((F.col("_prev_end") >= F.col("valid_from")) | (F.col("_next_start") <= F.col("valid_to")))
        .select("customer_id", "segment", "valid_from", "valid_to", F.lit("overlap").alias("issue"))
    )
    return empty.unionByName(overlap).select(
        F.lit(source).alias("source"), "customer_id", "segment", "valid_from", "valid_to", "issue"
    )


def history_interval_check(price_history: DataFrame, lifestage_history: DataFrame) -> DataFrame:
    return interval_issues(price_history, "price_segment", "price_segment").unionByName(
        interval_issues(lifestage_history, "lifestage", "lifestage")
    )


def needs_snapshot_conflicts(snapshots: DataFrame) -> DataFrame:
    """Customer-dates carrying more than one distinct needs code."""
    return (
        snapshots.groupBy("customer_id", "snapshot_date")
        .agg(F.countDistinct("needs_code").alias("n_codes"))
        .filter(F.col("n_codes") > 1)
    )
