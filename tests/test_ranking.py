"""Distributed ranking equals plain window ranking, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from switchyard.functions.ranking import row_number_and_rank


@pytest.fixture(scope="module")
def customers(spark):
    rng = random.Random(11)
    rows = []
    for year in ("LY", "TY"):
        for c in range(500):
            # many ties at zero and on a few repeated values, plus a NULL
            v = rng.choice([0.0, 0.0, 0.0, 1.5, 2.0, round(rng.uniform(0, 50), 3)])
            rows.append((f"{c:05d}", year, None if c == 7 else v))
    return spark.createDataFrame(rows, "customer_id string, year string, volume double")


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_matches_window_functions(customers, partitions):
    got = row_number_and_rank(customers, ["year"], "volume", ["customer_id"], "rn", "rk", partitions)
    order = Window.partitionBy("year").orderBy(F.col("volume").asc_nulls_first(), "customer_id")
    ties = Window.partitionBy("year").orderBy(F.col("volume").asc_nulls_first())
    want = customers.select(
        "customer_id", "year", F.row_number().over(order).alias("rn"), F.rank().over(ties).alias("rk")
    )
    a = {(r["year"], r["customer_id"]): (r["rn"], r["rk"]) for r in got.collect()}
    b = {(r["year"], r["customer_id"]): (r["rn"], r["rk"]) for r in want.collect()}
    assert a == b
