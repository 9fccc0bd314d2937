"""Runs of jobs: each writes its tables into a folder of its own, and one record publishes them.

A stop at any point leaves the tables of the last finished run in use, because
a run is only found through its record, which is written last.  The record also
says what the input files were, so that a job that builds on another's tables
knows whether they are still current."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.session import output_root
from switchyard.sources.tables import table_path

RECORDS = "finished"
RECORD_SCHEMA = "run string, inputs string, finished_at timestamp"


def run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of ``job`` for one input folder.

    The folder name carries a digest of the input path so that runs over
    different inputs never mix their tables."""
    own = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(own.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"


def input_identity(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A digest of the files of the input tables: their names, sizes and times, not their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(data_dir, t) for t in tables])
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    )
    count, total = files.agg(F.count("file"), F.sum("file")).first()
    return f"{','.join(tables)}:{count}:{total}"


class JobRun:
    """One run of a job over the input ``tables`` of ``data_dir``.

    ``write`` stores a table in the folder of this run; ``finish`` makes the run the current one."""

    def __init__(self, spark: SparkSession, job: str, data_dir: str, tables: Sequence[str], out_dir: str | None = None):
        self.spark = spark
        self.base = out_dir or run_dir(spark, job, data_dir)
        self.inputs = input_identity(spark, data_dir, tables)  # first, so that later changes show
        self.name = f"run-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return f"{self.base}/{self.name}"

    def write(self, df: DataFrame, table: str, partition_by: str | None = None, unlike: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` and return it read back, which also cuts the lineage for the steps that follow.

        Columns in ``unlike`` hold few equal values, and are stored without trying a dictionary first."""
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer = writer.options(**{f"parquet.enable.dictionary#{c}": "false" for c in unlike})
        writer.parquet(f"{self.path}/{table}")
        return self.spark.read.parquet(f"{self.path}/{table}").select(*df.columns)

    def finish(self) -> None:
        record = self.spark.range(1).select(
            F.lit(self.name).alias("run"), F.lit(self.inputs).alias("inputs"), F.current_timestamp().alias("finished_at")
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.base}/{RECORDS}")


def finished_run(spark: SparkSession, base: str, inputs: str | None = None) -> str | None:
    """Folder of the last finished run under ``base``; with ``inputs``, of the last one if it had these."""
    try:
        records = spark.read.schema(RECORD_SCHEMA).parquet(f"{base}/{RECORDS}")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    last = records.orderBy(F.desc("finished_at"), F.desc("run")).first()
    return f"{base}/{last.run}" if last and inputs in (None, last.inputs) else None


def tables_of(
    spark: SparkSession,
    job: str,
    data_dir: str,
    tables: Sequence[str],
    run_job: Callable[[SparkSession, str], DataFrame],
) -> str:
    """Folder with the tables of ``job``, which runs only if its input has changed since it last finished."""
    base = run_dir(spark, job, data_dir)
    found = finished_run(spark, base, input_identity(spark, data_dir, tables))
    if found is None:
        run_job(spark, data_dir)
        found = finished_run(spark, base)
    return found
