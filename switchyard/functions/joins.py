"""Size-checked broadcasts.

A broadcast ships the whole side to every executor, so it is only safe for a
side whose size is proven small.  :func:`broadcast_if_bounded` counts at most
``max_rows + 1`` rows of the candidate (a bounded read, cheap for dimension
tables) and broadcasts only below the bound; above it the join is left to
Catalyst, which plans a shuffle join and lets adaptive execution re-plan it
with the runtime sizes.

The verdict is remembered per plan and set of input files, so a dimension
read by many queries of one session is counted once; rewritten inputs get
new file names and are counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 50 MB of narrow rows: safe to replicate to every executor.
DIMENSION_ROW_LIMIT = 500_000

_verdicts: dict[tuple, bool] = {}


def row_count_at_most(df: DataFrame, max_rows: int) -> int:
    """Number of rows of ``df``, reading no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count()


def _key(df: DataFrame, max_rows: int) -> tuple:
    return (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)


def is_bounded(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    key = _key(df, max_rows)
    if key not in _verdicts:
        _verdicts[key] = row_count_at_most(df, max_rows) <= max_rows
    return _verdicts[key]


def broadcast_if_bounded(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df
