"""Sums of measures against Python's decimals."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from switchyard.functions.numeric import exact_sum, exact_total


def test_sums_are_exact_without_a_decimal_per_value(spark):
    rng = random.Random(3)
    values = {
        "small": [round(rng.uniform(-50, 50), 3) for _ in range(500)],
        "long": [rng.uniform(-1, 1) / 3 for _ in range(500)],
        "large": [1e15, 0.1, 0.2, -1e15, 3e9, 7e12],
        "cancels": [0.1, 0.2, -0.3],
        "gaps": [None, 1.25, float("nan"), float("inf")],
        "none": [None, None],
    }
    rows = [(k, v) for k, own in values.items() for v in own]
    sums = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s"), exact_total("v").alias("t"))
    found = {r.k: (r.s, r.t) for r in sums.collect()}
    for k, own in values.items():
        known = [Decimal(repr(v)).quantize(Decimal("1e-9"), ROUND_HALF_UP) for v in own if v is not None and abs(v) < float("inf")]
        assert found[k] == ((float(sum(known)), sum(known)) if known else (None, None)), k
    plan = spark.createDataFrame(rows, "k string, v double").agg(exact_sum("v"))._jdf.queryExecution().optimizedPlan()
    assert "as decimal(28,9)" not in plan.toString()
