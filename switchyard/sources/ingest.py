"""Batch ingest of raw sales and basket lines into clean tables.

Raw deliveries repeat lines (a re-sent file, a replayed feed).  A clean table
holds each distinct line once, with the earliest arrival time, partitioned
by transaction date.  Lines that cannot be analysed go to a quarantine table
with the reason, once per distinct row.  Rewriting the output on every run
makes the load idempotent: a rerun or a restart never writes a line twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.sources.schemas import BASKET_LINES, TXN_LINES

SALES_REQUIRED = ("article_id", "txn_date", "division", "volume")
BASKET_REQUIRED = ("basket_id", "txn_date", "article_id", "product_number", "division", "volume")


def quarantine_reason(required: Sequence[str]) -> Column:
    """Comma-separated list of the required columns that are NULL, or NULL."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required]
    reason = F.concat_ws(",", *parts)
    return F.when(reason == "", F.lit(None).cast("string")).otherwise(reason)


def split_bad_lines(lines: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(good lines, distinct bad lines with a ``reason`` column)."""
    tagged = lines.withColumn("reason", quarantine_reason(required))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).distinct()
    return good, bad


def collapse_repeats(
    lines: DataFrame, schema: T.StructType, cluster_by: Sequence[str] = ("txn_date",)
) -> DataFrame:
    """One row per distinct line ignoring ``loaded_at``, keeping the earliest
    ``loaded_at``.

    The lines are range-partitioned on the date (plus the other columns, so
    one busy day still spreads over many tasks); the aggregation reuses that
    partitioning, and a later date-partitioned write gets few files per day.
    """
    keys = [f.name for f in schema.fields if f.name != "loaded_at"]
    rest = [k for k in keys if k not in cluster_by]
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(n, *cluster_by, *rest[:3])
    return ranged.groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at")).select(*schema.fieldNames())


def _ingest(
    spark: SparkSession,
    raw: DataFrame,
    schema: T.StructType,
    required: Sequence[str],
    table_dir: str,
    quarantine_dir: str,
) -> DataFrame:
    good, bad = split_bad_lines(raw, required)
    bad.write.mode("overwrite").parquet(quarantine_dir)
    clean = collapse_repeats(good, schema)
    clean.write.mode("overwrite").partitionBy("txn_date").parquet(table_dir)
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def sales_line_ingest(spark: SparkSession, raw_path: str, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Load raw sales lines (declared schema) into the clean sales table.

    Bad: NULL article, date, division or volume.  Returns, zero amounts and
    anonymous customers stay; later jobs filter them.  Returns the table."""
    raw = spark.read.schema(TXN_LINES).parquet(raw_path)
    return _ingest(spark, raw, TXN_LINES, SALES_REQUIRED, table_dir, quarantine_dir)


def basket_line_ingest(spark: SparkSession, raw_path: str, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Load raw basket lines into the clean basket table.

    Bad: NULL basket, date, article, product number, division or volume.
    Two different lines of one basket and product both stay; descriptions
    are kept byte for byte."""
    raw = spark.read.schema(BASKET_LINES).parquet(raw_path)
    return _ingest(spark, raw, BASKET_LINES, BASKET_REQUIRED, table_dir, quarantine_dir)
