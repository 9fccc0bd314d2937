"""Idempotent merge of a batch into a date-partitioned Parquet table.

Without a transactional table format, a merge by key is a rewrite of the
partitions the batch touches: read those partitions, combine them with the
batch, reduce to one row per key, and overwrite just those partitions
(dynamic partition overwrite).  Applying the same batch twice, or batches in
any order, gives the same table.

An overwrite first removes the old files of a partition, so a stop in the middle
could lose them.  The combined rows are therefore written to a folder of their
own beside the table first, with a digest that says that they are complete, and
the table is overwritten from there.  :func:`finish_merge` repeats the last
overwrite, which changes nothing if it had ended; a stream calls it when it starts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table, False when it is missing or empty.

    Any other error is raised: taking a table that cannot be read just now for
    a new one would replace its rows."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def touched_dates(batch: DataFrame, date_col: str = "txn_date") -> list:
    """Distinct partition dates of a batch (bounded by the calendar)."""
    return [r[0] for r in batch.select(date_col).distinct().collect()]


def _digest(rows: DataFrame) -> DataFrame:
    """Number of rows and an order-free hash of them, as one row."""
    return rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hash")
    )


def _store_merge(rows: DataFrame, table_dir: str) -> DataFrame:
    """Keep the merged rows beside the table, and read them back."""
    spark, schema = rows.sparkSession, rows.schema
    rows.write.mode("overwrite").parquet(f"{table_dir}-merge/rows")
    stored = spark.read.schema(schema).parquet(f"{table_dir}-merge/rows")
    _digest(stored).coalesce(1).write.mode("overwrite").parquet(f"{table_dir}-merge/digest")
    return stored


def finish_merge(spark: SparkSession, table_dir: str, schema: T.StructType, date_col: str = "txn_date") -> bool:
    """Repeat the last overwrite of the table if all its rows are stored; True if so.

    Rows whose digest does not fit were still being stored, and the table was not touched."""
    if not all(table_exists(spark, f"{table_dir}-merge/{part}") for part in ("rows", "digest")):
        return False
    stored = spark.read.schema(schema).parquet(f"{table_dir}-merge/rows").select(*schema.fieldNames())
    if spark.read.parquet(f"{table_dir}-merge/digest").collect() != _digest(stored).collect():
        return False
    replace_partitions(stored, table_dir, schema, date_col)
    return True


def merge_partitions(
    spark: SparkSession,
    batch: DataFrame,
    table_dir: str,
    schema: T.StructType,
    combine: Callable[[DataFrame], DataFrame],
    date_col: str = "txn_date",
) -> list:
    """Merge ``batch`` into the table at ``table_dir``.

    ``combine`` reduces the union of existing and new rows of the touched
    partitions to the table's rows (for example one row per key with the
    earliest arrival).  Returns the touched dates."""
    dates = touched_dates(batch, date_col)
    if not dates:
        return dates
    rows = batch.select(*schema.fieldNames())
    if table_exists(spark, table_dir):
        old = spark.read.schema(schema).parquet(table_dir).filter(F.col(date_col).isin(dates))
        rows = old.select(*schema.fieldNames()).unionByName(rows)
    merged = _store_merge(combine(rows).select(*schema.fieldNames()), table_dir)
    replace_partitions(merged, table_dir, schema, date_col)
    return dates


def replace_partitions(rows: DataFrame, table_dir: str, schema: T.StructType, date_col: str = "txn_date") -> None:
    """Overwrite the partitions present in ``rows`` and keep the others.

    Rows are range-partitioned on the date first, so each task writes a
    contiguous run of days (few files per day) while a busy day can still be
    split over several tasks by the following columns."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in schema.fieldNames() if c != date_col][:2]
    (
        rows.select(*schema.fieldNames())
        .repartitionByRange(n, date_col, *others)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(table_dir)
    )


def stream_source(spark: SparkSession, path: str, schema: T.StructType) -> tuple[str, dict[str, str]]:
    """Folder and reader options that stream the table at ``path``.

    A file stream watches a folder.  A table stored as a folder of part files
    is streamed as is; a table stored as one file is streamed from its
    parent folder, filtered to that file name."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1]):
        return os.path.dirname(target), {"pathGlobFilter": os.path.basename(target)}
    return target, {}
