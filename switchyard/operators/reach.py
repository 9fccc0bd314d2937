"""The order in which to keep the articles of an assortment so that few of them reach most customers."""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import safe_ratio
from switchyard.functions.session import ensure_checkpoint_dir

LEADING = 16  # articles of an assortment that one round chooses among


def customer_ranges(sales: DataFrame) -> DataFrame:
    """The sets of articles that customers buy in each assortment, and how many customers buy exactly these.

    Repeated lines don't matter, and lines without a customer are left out.  A set is
    as small as its assortment."""
    bought = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "assortment")
    sets = bought.agg(F.sort_array(F.collect_set("article_id")).alias("articles"))
    return sets.groupBy("assortment", "articles").agg(F.count(F.lit(1)).alias("n_customers"))


def choose_leading(held: pd.DataFrame) -> pd.DataFrame:
    """Chooses leading articles of one assortment while none of the others can come before them.

    Each row counts the customers who hold the same leading articles, bit i for
    the i-th.  The others have no more new customers than when the round began."""
    first = held.iloc[0]
    names, bits = list(first["leading"]), held["held"].to_numpy("int64")
    buys = (bits[:, None] >> np.arange(len(names))) & 1
    left, chosen = held["n_customers"].to_numpy("int64"), []
    others = (-first["next"]["n"], first["next"]["article_id"]) if first["next"] is not None else (0, "")
    while True:
        added, name, i = min((-int(n), name, i) for i, (n, name) in enumerate(zip(left @ buys, names)))
        if not added or (added, name) > others:
            return pd.DataFrame(chosen, columns=["assortment", "article_id", "n_added"])
        chosen.append((first["assortment"], name, -added))
        left = np.where(buys[:, i] == 1, 0, left)


def added_customers(ranges: DataFrame, leading: int = LEADING) -> DataFrame:
    """How many customers each article adds when always the one that adds most comes next.

    Articles that add nobody are left out.  Customers are counted by which of the
    ``leading`` best articles they buy, so a round makes several choices for every
    assortment at once, from at most 2 ** ``leading`` counts each.  Then those reached
    leave, and the next round goes on with the rest."""
    ensure_checkpoint_dir(ranges.sparkSession)
    left, rounds = ranges, []
    while left.take(1):
        buyers = left.select("assortment", F.explode("articles").alias("article_id"), "n_customers").groupBy("assortment", "article_id").agg(F.sum("n_customers").alias("n"))
        best = buyers.groupBy("assortment").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "article_id"))).alias("best"))
        after = F.get("best", F.lit(leading))
        best = best.select(
            "assortment",
            F.slice("best.article_id", 1, leading).alias("leading"),
            F.when(after.isNotNull(), F.struct((-after["n"]).alias("n"), after["article_id"].alias("article_id"))).alias("next"),
        )
        bits = F.transform("leading", lambda name, i: F.when(F.array_contains("articles", name), F.pow(F.lit(2), i)).otherwise(0.0))
        held = (
            left.join(broadcast_if_bounded(best), "assortment")
            .groupBy("assortment", "leading", "next", F.aggregate(bits, F.lit(0.0), lambda a, b: a + b).cast("long").alias("held"))
            .agg(F.sum("n_customers").alias("n_customers"))
        )
        chosen = held.groupBy("assortment").applyInPandas(choose_leading, "assortment string, article_id string, n_added long").checkpoint()
        rounds.append(chosen)
        reached = broadcast_if_bounded(chosen.groupBy("assortment").agg(F.collect_list("article_id").alias("chosen")))
        left = left.join(reached, "assortment").where(~F.arrays_overlap("articles", "chosen")).drop("chosen").checkpoint()
    if not rounds:
        return ranges.select("assortment", F.lit("").alias("article_id"), F.lit(0).cast("long").alias("n_added"))
    return functools.reduce(DataFrame.union, rounds)


def range_reach(ranges: DataFrame, added: DataFrame) -> DataFrame:
    """Every article with its step, its buyers, those it adds to the steps before, and those who buy nothing else.

    No later article adds more than an earlier one, and equal ones follow in the order of
    their ids, so the steps are the order of what each adds.  The windows hold the articles
    of one assortment."""
    n = F.col("n_customers")
    articles = (
        ranges.select("assortment", F.explode("articles").alias("article_id"), n, (F.size("articles") == 1).alias("alone"))
        .groupBy("assortment", "article_id")
        .agg(F.sum(n).alias("n_buyers"), F.sum(F.when(F.col("alone"), n).otherwise(0)).alias("n_only"))
    )
    order = Window.partitionBy("assortment").orderBy(F.desc("n_added"), "article_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        articles.join(added, ["assortment", "article_id"], "left")
        .withColumn("n_added", F.coalesce("n_added", F.lit(0)))
        .withColumn("reached", F.sum("n_added").over(so_far))
        .select(
            "assortment",
            "article_id",
            F.row_number().over(order).cast("long").alias("step"),
            "n_buyers",
            "n_added",
            safe_ratio("reached", F.sum("n_added").over(Window.partitionBy("assortment"))).alias("reach"),
            "n_only",
        )
    )
