"""A job's tables are replaced together, reused while the input stays, and made anew when it changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchyard.plans.common import JobRun, finished_run, input_identity, run_dir, tables_of


@pytest.fixture
def job(spark, tmp_path):
    """A job that doubles the numbers of table ``a``, and counts its runs."""
    data, runs = str(tmp_path), []
    spark.range(5).write.parquet(f"{data}/a.parquet")

    def double(spark, data_dir):
        runs.append(1)
        run = JobRun(spark, "double", data_dir, ["a"])
        result = run.write(spark.read.parquet(f"{data_dir}/a.parquet").select((2 * F.col("id")).alias("x")), "doubled")
        run.finish()
        return result

    return data, runs, double


def numbers(spark, folder):
    return sorted(r.x for r in spark.read.parquet(f"{folder}/doubled").collect())


def test_finished_tables_are_reused_until_the_input_changes(spark, job):
    data, runs, double = job
    first = tables_of(spark, "double", data, ["a"], double)
    assert tables_of(spark, "double", data, ["a"], double) == first
    assert len(runs) == 1 and numbers(spark, first) == [0, 2, 4, 6, 8]
    spark.range(5, 6).write.mode("append").parquet(f"{data}/a.parquet")
    assert numbers(spark, tables_of(spark, "double", data, ["a"], double)) == [0, 2, 4, 6, 8, 10]
    assert len(runs) == 2


def test_a_stop_leaves_the_last_finished_tables(spark, job):
    data, runs, double = job
    base = run_dir(spark, "double", data)
    assert finished_run(spark, base) is None
    stopped = JobRun(spark, "double", data, ["a"])
    stopped.write(spark.range(1).select(F.lit(-1).alias("x")), "doubled")
    assert finished_run(spark, base) is None
    double(spark, data)
    finished = finished_run(spark, base)
    again = JobRun(spark, "double", data, ["a"])
    with pytest.raises(Exception, match="on purpose"):
        again.write(spark.range(3).select(F.raise_error(F.lit("stopped on purpose")).alias("x")), "doubled")
    assert finished_run(spark, base) == finished and numbers(spark, finished) == [0, 2, 4, 6, 8]


def test_identity_follows_files_not_reads(spark, job):
    data, _, _ = job
    before = input_identity(spark, data, ["a"])
    spark.read.parquet(f"{data}/a.parquet").collect()
    assert input_identity(spark, data, ["a"]) == before
