"""How strongly the volume of an assortment reacts to its price.

Volume and price are compared within an article and district, and within a week, so
that neither large shops nor busy weeks pass for an effect of the price.  The levels
of articles and districts are taken out pair by pair; what is left for the weeks is one
small system of equations for each assortment, which tasks add up from their pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.numeric import MEASURE_TYPE

LEAST_SPREAD = 0.005
# Columns of the equations after those of the weeks: price, volume and their products.
PRICE, VOLUME, CELLS = -1, -2, -3


def weekly_prices(sales: DataFrame, first_day: dt.date) -> DataFrame:
    """ln volume and ln price of each article, district and week from ``first_day``, gathered per article and district."""
    total = {c: F.sum(F.col(c).cast(MEASURE_TYPE)).cast("double").alias(c) for c in ("volume", "amount")}
    week = F.floor(F.datediff("txn_date", F.lit(first_day)) / 7).cast("int").alias("week")
    cells = sales.where("volume > 0").groupBy("assortment", "article_id", "district", week).agg(*total.values())
    cell = F.struct("week", F.log("volume").alias("volume"), F.log(F.col("amount") / F.col("volume")).alias("price"))
    return (
        cells.groupBy("assortment", "article_id", "district")
        .agg(F.collect_list(cell).alias("c"))
        .select("assortment", F.col("c.week").alias("week"), F.col("c.volume").alias("volume"), F.col("c.price").alias("price"))
    )


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Entries of each assortment's equations, summed over the pairs of a task."""
    sums: dict[tuple[str, int, int], float] = {}
    for batch in batches:
        for assortment, week, volume, price in batch.itertuples(index=False, name=None):
            n = len(week)
            volume, price = volume - volume.mean(), price - price.mean()
            entries = [(PRICE, PRICE, price @ price), (PRICE, VOLUME, price @ volume), (CELLS, CELLS, float(n))]
            for i, w in enumerate(week.tolist()):
                entries += [(w, PRICE, price[i]), (w, VOLUME, volume[i]), (w, w, 1.0)]
                entries += [(w, other, -1 / n) for other in week.tolist()]
            for row, column, value in entries:
                key = (assortment, row, column)
                sums[key] = sums.get(key, 0.0) + float(value)
    yield pd.DataFrame([(*k, v) for k, v in sums.items()], columns=["assortment", "row", "column", "value"])


def _solve(entries: pd.DataFrame) -> pd.DataFrame:
    """Takes the levels of the weeks out, and fits what is left."""
    at = {(r, c): v for r, c, v in entries[["row", "column", "value"]].itertuples(index=False, name=None)}
    weeks = sorted({r for r, _ in at if r >= 0})
    left = np.array([[at.get((r, c), 0.0) for c in weeks] for r in weeks])
    price, volume = (np.array([at[r, c] for r in weeks]) for c in (PRICE, VOLUME))
    levels = np.linalg.lstsq(left, price, rcond=1e-10)[0]
    n, spread = at[CELLS, CELLS], max(at[PRICE, PRICE] - levels @ price, 0.0)
    price_spread = float(np.sqrt(spread / n))
    slope = (at[PRICE, VOLUME] - levels @ volume) / spread if price_spread >= LEAST_SPREAD else None
    return pd.DataFrame({"assortment": entries["assortment"].iloc[:1], "elasticity": [slope], "price_spread": price_spread, "n_cells": int(n)})


def price_elasticity(prices: DataFrame) -> DataFrame:
    """Per assortment: the slope of ln volume on ln price, how much the price moved, and the number of cells.

    The slope is NULL where the price hardly moved.  One task solves an assortment's
    equations, one for each week."""
    entries = prices.mapInPandas(_add_up, "assortment string, row int, column int, value double")
    summed = entries.groupBy("assortment", "row", "column").agg(F.sum("value").alias("value"))
    return summed.groupBy("assortment").applyInPandas(
        _solve, "assortment string, elasticity double, price_spread double, n_cells long"
    )
