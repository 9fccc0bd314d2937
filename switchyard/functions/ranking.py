"""Exact row numbers and ranks within a few very large groups.

``row_number() OVER (PARTITION BY year ORDER BY volume)`` sends every row of a
year to one task: with two years that is two tasks for the whole customer
base.  :func:`row_number_and_rank` gives the same numbers with the work spread
over all partitions:

1. range-partition on (group, value, tiebreak) - Spark samples the keys to
   pick balanced boundaries - and sort each partition locally;
2. tag each row with ``monotonically_increasing_id``, which inside a sorted
   partition is the partition index in the high bits plus the row's position;
3. checkpoint to the shared folder so that the tags are fixed once;
4. count rows per (partition, group) - a table with one row per partition -
   and turn the counts into running offsets;
5. row number = offset of the partition + position inside it + 1.

Ranks with gaps (``rank()``) are the row number of the first row of each tie.
Inside a partition that is the first row with the value; where a tie runs on
from earlier partitions, its rank is carried along the table with one row per
partition.  A huge tie, such as all customers at zero volume, stays spread
over its partitions.

Use it for groups that are few and large.  For many small groups a plain
window is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.session import ensure_checkpoint_dir

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def row_number_and_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak_cols: Sequence[str],
    rn_col: str,
    rank_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rn_col`` (position 1..n by value ascending, NULLs first, then the
    tiebreak columns ascending) and optionally ``rank_col`` (1 + number of rows
    of the group with a smaller value) within each group.

    ``(group_cols, tiebreak_cols)`` must identify a row, so that the order is
    total and the numbering repeatable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in [*group_cols, value_col, *tiebreak_cols]]

    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _PID_SHIFT))
        .checkpoint(eager=True)
    )

    if rank_col is None:
        stats = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    else:
        tie = Window.partitionBy("_pid", *group_cols, value_col)
        ties = tagged.groupBy("_pid", *group_cols, F.col(value_col).alias("_v")).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_start")
        )
        stats = ties.groupBy("_pid", *group_cols).agg(
            F.sum("_n").alias("_n"),
            F.min("_start").alias("_first"),
            F.min(F.struct("_start", "_v")).alias("_head"),
            F.max(F.struct("_start", "_v")).alias("_tail"),
        )
        tagged = tagged.withColumn("_start", F.min("_mid").over(tie))

    along = Window.partitionBy(*group_cols).orderBy("_pid")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if rank_col is not None:
        earlier = F.lag("_tail").over(along)
        runs_on = earlier.isNotNull() & earlier["_v"].eqNullSafe(F.col("_head._v"))
        own = F.col("_before") + F.col("_tail._start") - F.col("_first") + 1
        offsets = (
            offsets.withColumn("_runs_on", runs_on)
            .withColumn("_opened", F.when(~F.col("_runs_on") | (F.col("_head._start") != F.col("_tail._start")), own))
            .withColumn("_carried", F.when(F.col("_runs_on"), F.last("_opened", ignorenulls=True).over(before)))
        )
    offsets = offsets.drop("_n", "_head", "_tail", "_runs_on", "_opened")

    def position(mid: str) -> Column:
        return (F.col("_before") + F.col(mid) - F.col("_first") + 1).cast("long")

    numbered = tagged.join(broadcast_if_bounded(offsets), ["_pid", *group_cols]).withColumn(rn_col, position("_mid"))
    if rank_col is not None:
        carried = F.when(F.col("_start") == F.col("_first"), F.col("_carried"))
        numbered = numbered.withColumn(rank_col, F.coalesce(carried, position("_start")))
    return numbered.drop("_mid", "_pid", "_first", "_before", "_start", "_carried")


def group_sizes(df: DataFrame, group_cols: Sequence[str], out_col: str) -> DataFrame:
    """Attach the row count of each group (a small aggregate, broadcast back)."""
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(out_col))
    return df.join(broadcast_if_bounded(sizes), list(group_cols))
