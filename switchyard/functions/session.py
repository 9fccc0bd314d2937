"""Shared storage locations taken from the running session.

Jobs write their tables, and lineage is cut, under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local folder: when the setting is missing it raises, and the caller
(a test or a local run) sets it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "switchyard.output.root"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def output_root(spark: SparkSession) -> str:
    """Root folder of job outputs: ``switchyard.output.root`` or the shared folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return (root or f"{shared_dir(spark)}/switchyard").rstrip("/")


def job_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{job}"


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> list:
    """Results of ``steps``, which run at the same time, so that one uses the cores that another leaves idle."""
    with ThreadPool(len(steps)) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda step: step()), steps)
