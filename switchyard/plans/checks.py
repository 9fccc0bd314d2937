"""Data checks over the input tables, run before the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators import checks as ck
from switchyard.sources.tables import Tables


def catalog_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ck.catalog_integrity_check(t.article_assortment, t.assortment_hierarchy)


def promo_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ck.promo_plan_check(t.promo_plan, t.key_families, t.product_attributes)


def history_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ck.history_interval_check(t.price_segment_history, t.lifestage_history)


def needs_snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.needs_snapshot_conflicts(Tables(spark, data_dir).needs_snapshots)
