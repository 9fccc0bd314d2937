"""Splitting an existing customer's volume change into gain and switch.

Within one scope (a customer, a launch date and, for promotions, an offer),
with change_i = post_i - pre_i and T = sum of changes:

* same_i = 1 when change_i has the sign of T;
* S = sum of same_i x change_i;
* gain_i = change_i x same_i / S x T (0 when S = 0): the net change of the
  scope is attributed to the assortments that moved with it, pro rata;
* switch_i = change_i - gain_i: what moved between assortments, summing to 0;
* W = sum |switch_i| / 2: the volume switched within the scope.

All sums are scope windows without ORDER BY; Catalyst evaluates the three
chained windows over one shuffle and one sort on the scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.numeric import snap_zero
from switchyard.operators.labels import EXISTING
from switchyard.operators.lifecycle import YEARLY_SCOPE, exact_window_sum


def decompose_change(classified: DataFrame, scope: Sequence[str] = YEARLY_SCOPE) -> DataFrame:
    """EXISTING rows with change, total_change, same, gain, switch, switch_total."""
    change = F.col("change")
    total = F.col("total_change")
    s = F.col("_same_total")
    existing = classified.filter(F.col("flag") == EXISTING).withColumn(
        "change", F.col("post_volume") - F.col("pre_volume")
    )
    out = existing.withColumn("total_change", exact_window_sum("change", scope))
    out = out.withColumn("same", F.when(change * total > 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    out = out.withColumn("_same_total", exact_window_sum(F.col("same") * change, scope))
    gain = (
        F.when(change.isNull(), F.lit(None).cast("double"))
        .when(s != 0, change * F.col("same") / s * total)
        .otherwise(F.lit(0.0))
    )
    out = out.withColumn("gain", snap_zero(gain))
    out = out.withColumn("switch", snap_zero(change - F.col("gain")))
    out = out.withColumn("switch_total", exact_window_sum(F.abs(F.col("switch")), scope) / F.lit(2.0))
    return out.drop("_same_total")
