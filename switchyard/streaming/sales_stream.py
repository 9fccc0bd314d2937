"""Continuous ingest of sales lines into the clean sales table.

Sales files are read as a stream with the declared schema.  Each micro-batch
is split into bad lines (quarantined with a reason, per batch, so a replayed
batch replaces its own output) and good lines, which are merged into the
date-partitioned clean table keeping one row per distinct line with its
earliest arrival.  A line that arrives weeks late simply rewrites its day.

Progress is kept in the stream's checkpoint, and every batch write is
idempotent, so a restart resumes where it stopped and writes no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from switchyard.sources.ingest import SALES_REQUIRED, split_bad_lines
from switchyard.sources.schemas import TXN_LINES
from switchyard.streaming.merge import finish_merge, merge_partitions, stream_source

KEYS = [f.name for f in TXN_LINES.fields if f.name != "loaded_at"]


def earliest_arrival(rows: DataFrame) -> DataFrame:
    """One row per distinct line ignoring loaded_at, with the earliest loaded_at."""
    return rows.groupBy(*KEYS).agg(F.min("loaded_at").alias("loaded_at"))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    """Quarantine the bad lines of one batch and merge the good ones."""
    good, bad = split_bad_lines(batch, SALES_REQUIRED)
    bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={int(batch_id)}")
    merge_partitions(spark, good, table_dir, TXN_LINES, earliest_arrival)


def start_sales_stream(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream over the files at ``source_path``.

    ``available_now`` processes what has arrived and stops (a scheduled
    run); otherwise the stream keeps polling for new files."""
    finish_merge(spark, table_dir, TXN_LINES)
    folder, options = stream_source(spark, source_path, TXN_LINES)
    reader = spark.readStream.schema(TXN_LINES).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(folder)
    writer = lines.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(spark, df, bid, table_dir, quarantine_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(TXN_LINES).parquet(table_dir).select(*TXN_LINES.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Distinct quarantined lines over all batches."""
    schema = T.StructType([*TXN_LINES.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(quarantine_dir).distinct()
