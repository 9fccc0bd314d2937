"""Ordered sweeps within groups that may be very large.

A window such as ``max(x) OVER (PARTITION BY customer ORDER BY d ROWS
UNBOUNDED PRECEDING)`` or ``lead(d) OVER (PARTITION BY customer ORDER BY d)``
puts each customer in one task; a customer holding a third of a table would
make one task do a third of the work.  :func:`prior_max_and_next` gives the
same two values with the groups split across range partitions:

1. range-partition on (group, order) - Spark samples the keys and picks
   balanced boundaries, so a hot group spans several partitions - and tag
   each row with its partition index;
2. checkpoint to the shared folder so that the tags are fixed once, even if
   a stage is recomputed after an executor loss;
3. summarise each (partition, group) chunk: its largest value and its first
   row's next-value - a table with one row per chunk;
4. over the chunks of a group (a few rows for a hot group, one for most):
   the largest value of all earlier chunks and the first value of the next;
5. inside each chunk, a window on (partition, group) finishes the sweep and
   the chunk summaries fill in across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.session import ensure_checkpoint_dir


def prior_max_and_next(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    max_col: str,
    next_col: str,
    prior_max_out: str,
    next_out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, for each row in the order ``order_cols`` within ``group_cols``:

    * ``prior_max_out``: the largest ``max_col`` of the earlier rows of the
      group (NULL for the first row);
    * ``next_out``: ``next_col`` of the following row of the group (NULL for
      the last row).

    ``(group_cols, order_cols)`` must identify a row, and the order columns
    and ``next_col`` must not be NULL, so that the order is total, the result
    repeatable and a NULL ``next_out`` always means "no later row".
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in [*group_cols, *order_cols]]
    tagged = (
        df.repartitionByRange(n, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    first = F.min(F.struct(*[F.col(c) for c in order_cols], F.col(next_col).alias("_v")))
    chunks = tagged.groupBy("_pid", *group_cols).agg(
        F.max(max_col).alias("_chunk_max"), first.getField("_v").alias("_chunk_first")
    )
    over_chunks = Window.partitionBy(*group_cols).orderBy("_pid")
    bounds = chunks.select(
        "_pid",
        *group_cols,
        F.max("_chunk_max").over(over_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_max"),
        F.lead("_chunk_first").over(over_chunks).alias("_after_first"),
    )

    in_chunk = Window.partitionBy("_pid", *group_cols).orderBy(*[F.col(c) for c in order_cols])
    prior_in_chunk = F.max(max_col).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    next_in_chunk = F.lead(next_col).over(in_chunk)
    return (
        tagged.join(bounds, ["_pid", *group_cols])
        .withColumn(prior_max_out, F.greatest(prior_in_chunk, F.col("_before_max")))
        .withColumn(next_out, F.coalesce(next_in_chunk, F.col("_after_first")))
        .drop("_pid", "_before_max", "_after_first")
    )
