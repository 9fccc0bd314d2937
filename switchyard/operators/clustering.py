"""A tree of assortments that the same customers buy.

Buyers are counted in Spark; what is left, a distance for each pair of
assortments, is as small as the catalogue, and one task merges it into a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded

TIE = 1e-9
TREE_SCHEMA = "step long, left_name string, right_name string, distance double, n_assortments long"


def common_buyers(sales: DataFrame) -> DataFrame:
    """Customers who bought both ``left`` and ``right`` (``left <= right``).

    A row whose two names are equal counts the buyers of one assortment, and the
    row without names counts all customers.  Each customer's assortments, which are
    bounded by the catalogue, are gathered once, so repeated lines don't matter and
    only counts of pairs are shuffled."""
    bought = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set("assortment").alias("a"))
    everyone = F.struct(F.lit(None).cast("string").alias("left"), F.lit(None).cast("string").alias("right"))
    pairs = F.flatten(
        F.transform(
            "a",
            lambda x: F.transform(
                F.filter("a", lambda y: y >= x), lambda y: F.struct(x.alias("left"), y.alias("right"))
            ),
        )
    )
    return (
        bought.select(F.explode(F.concat(F.array(everyone), pairs)).alias("p"))
        .groupBy("p.left", "p.right")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )


def buying_distances(counts: DataFrame) -> DataFrame:
    """1 - the correlation of having bought ``left`` and ``right``, for every two assortments.

    The correlation takes out how popular each is.  It is undefined where everyone
    bought one of the two, and the distance is then 1."""
    single = counts.where(F.col("left") == F.col("right"))
    left = single.select("left", F.col("n_customers").alias("n_left"))
    right = broadcast_if_bounded(single.select("right", F.col("n_customers").alias("n_right")))
    everyone = counts.where(F.col("left").isNull()).select(F.col("n_customers").cast("double").alias("n"))
    both = broadcast_if_bounded(counts.withColumnRenamed("n_customers", "n_both"))
    n = F.col("n")
    spread = F.sqrt(F.col("n_left") * (n - F.col("n_left"))) * F.sqrt(F.col("n_right") * (n - F.col("n_right")))
    shared = n * F.coalesce("n_both", F.lit(0)) - F.col("n_left").cast("double") * F.col("n_right")
    return (
        left.join(right, F.col("left") < F.col("right"))
        .join(both, ["left", "right"], "left")
        .join(F.broadcast(everyone))
        .select("left", "right", F.when(spread == 0, 1.0).otherwise(1 - shared / spread).alias("distance"))
    )


def merge_closest(pairs: pd.DataFrame) -> pd.DataFrame:
    """Average linkage: the two clusters with the smallest mean distance merge, until one is left."""
    names = sorted({*pairs["left"], *pairs["right"]})
    place = {name: i for i, name in enumerate(names)}
    total = np.full((len(names), len(names)), np.inf)  # summed distances, above the diagonal
    rows, columns = pairs["left"].map(place).to_numpy(), pairs["right"].map(place).to_numpy()
    total[rows, columns] = pairs["distance"]
    size, steps, last = np.ones(len(names)), [], -np.inf
    for step in range(1, len(names)):
        mean = total / np.outer(size, size)
        i, j = np.argwhere(mean <= mean.min() + TIE)[0]
        last = max(last, mean[i, j])
        size[i] += size[j]
        steps.append((step, names[i], names[j], last, int(size[i])))
        apart = np.minimum(total, total.T)
        joined = apart[i] + apart[j]
        joined[[i, j]] = np.inf
        total[i, i:], total[:i, i] = joined[i:], joined[:i]
        total[j], total[:, j] = np.inf, np.inf
    return pd.DataFrame(steps, columns=["step", "left_name", "right_name", "distance", "n_assortments"])


def assortment_tree(distances: DataFrame) -> DataFrame:
    """One row for each merge of two clusters of assortments, from the closest to the furthest.

    A cluster bears the name of its first assortment.  Equal means (to 1e-9) merge in
    the order of their names.  One task holds the distances, as many as the catalogue
    has pairs of assortments."""
    return distances.groupBy().applyInPandas(merge_closest, TREE_SCHEMA)
