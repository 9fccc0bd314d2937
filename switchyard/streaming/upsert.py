"""Daily article x district sales summary kept current batch by batch.

Each batch of raw lines is reduced to distinct lines (ignoring arrival time)
of the supermarket division with positive amount and quantity, merged into a
date-partitioned line store, and the summary partitions of the touched days
are recomputed from the store.  Because the store holds each line once, a
batch applied twice, batches in any order, or a late line all leave the
summary equal to the summary over all lines - a late line updates its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import exact_sum
from switchyard.operators.prepare import sale_filter
from switchyard.sources.schemas import TXN_LINES
from switchyard.streaming.merge import finish_merge, merge_partitions, replace_partitions, stream_source, table_exists

LINE_SCHEMA = T.StructType([f for f in TXN_LINES.fields if f.name != "loaded_at"])

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("txn_date", T.DateType()),
        T.StructField("district", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("assortment", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def summarise(lines: DataFrame, assortment: DataFrame) -> DataFrame:
    """Lines, volume and amount per day x district x article, with assortment."""
    catalogue = broadcast_if_bounded(assortment.select("article_id", "assortment"))
    return (
        lines.groupBy("txn_date", "district", "article_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), exact_sum("volume").alias("volume"), exact_sum("amount").alias("amount"))
        .join(catalogue, "article_id", "left")
        .select(*SUMMARY_SCHEMA.fieldNames())
    )


def merge_daily_batch(
    spark: SparkSession,
    batch: DataFrame,
    assortment: DataFrame,
    lines_dir: str,
    summary_dir: str,
    division: str = "1005",
) -> None:
    """Merge one batch of raw lines into the line store and the summary."""
    lines = batch.filter(sale_filter(division)).select(*LINE_SCHEMA.fieldNames()).distinct()
    dates = merge_partitions(spark, lines, lines_dir, LINE_SCHEMA, lambda rows: rows.distinct())
    if not dates:
        return
    touched = spark.read.schema(LINE_SCHEMA).parquet(lines_dir).filter(F.col("txn_date").isin(dates))
    replace_partitions(summarise(touched, assortment), summary_dir, SUMMARY_SCHEMA)


def start_daily_summary_stream(
    spark: SparkSession,
    source_path: str,
    assortment: DataFrame,
    lines_dir: str,
    summary_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the summary current from a stream of raw sales files."""
    finish_merge(spark, lines_dir, LINE_SCHEMA)  # the summary is made anew from the lines when the batch is repeated
    folder, options = stream_source(spark, source_path, TXN_LINES)
    reader = spark.readStream.schema(TXN_LINES).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return (
        reader.parquet(folder)
        .writeStream.foreachBatch(lambda df, bid: merge_daily_batch(spark, df, assortment, lines_dir, summary_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    if not table_exists(spark, summary_dir):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir).select(*SUMMARY_SCHEMA.fieldNames())
