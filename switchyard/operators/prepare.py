"""Qualifying sales lines and forming pre / post volumes (gains and loss)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import exact_sum
from switchyard.operators.labels import POST, PRE, UNIVERSE

TXN_COLUMNS = [
    "customer_id",
    "article_id",
    "txn_date",
    "division",
    "district",
    "amount",
    "quantity",
    "volume",
    "loaded_at",
]


def yearly_periods(anchor: dt.date, weeks: int = 52) -> dict[str, dt.date]:
    """Two back-to-back periods of ``weeks`` weeks ending on ``anchor``.

    The post period is [anchor - (7w - 1), anchor], the pre period the
    ``7w`` days before it; the launch date is the first post day.
    """
    days = 7 * weeks
    post_start = anchor - dt.timedelta(days=days - 1)
    return {
        "pre_start": anchor - dt.timedelta(days=2 * days - 1),
        "pre_end": post_start - dt.timedelta(days=1),
        "post_start": post_start,
        "post_end": anchor,
        "launch_date": post_start,
    }


def sale_filter(division: str) -> F.Column:
    """Lines of one division with a positive amount and quantity."""
    return (F.col("division") == F.lit(division)) & (F.col("amount") > 0) & (F.col("quantity") > 0)


def qualify_transactions(
    txns: DataFrame,
    assortment: DataFrame,
    division: str,
    start: dt.date,
    end: dt.date,
    drop_anonymous: bool = False,
) -> DataFrame:
    """Sales lines of ``division`` with amount > 0 and quantity > 0, dated in
    [start, end] and listed in ``assortment``, with their assortment.

    Repeated lines stay repeated; NULL customers are kept unless
    ``drop_anonymous``.  The filters reach the Parquet scan; the catalog is a
    size-checked broadcast, so the fact side is never shuffled here.
    """
    cond = sale_filter(division) & F.col("txn_date").between(F.lit(start), F.lit(end))
    if drop_anonymous:
        cond = cond & F.col("customer_id").isNotNull()
    catalog = broadcast_if_bounded(assortment.select("article_id", "assortment"))
    return txns.filter(cond).join(catalog, "article_id").select(*TXN_COLUMNS, "assortment")


def tag_pre_post(qualified: DataFrame, anchor: dt.date, weeks: int = 52) -> DataFrame:
    """Label each line PRE or POST and attach the launch date."""
    p = yearly_periods(anchor, weeks)
    d = F.col("txn_date")
    period = F.when(d.between(F.lit(p["pre_start"]), F.lit(p["pre_end"])), F.lit(PRE)).when(
        d.between(F.lit(p["post_start"]), F.lit(p["post_end"])), F.lit(POST)
    )
    return qualified.select(
        "customer_id",
        "article_id",
        "assortment",
        "txn_date",
        "volume",
        period.alias("period"),
        F.lit(p["launch_date"]).alias("launch_date"),
    )


def pre_post_volume(tagged: DataFrame, universe: str = UNIVERSE) -> DataFrame:
    """Pre and post volume per customer x assortment (NULL customers are one
    group).  A period with no line gives 0; NULL volumes add nothing."""
    vol = F.col("volume")
    return tagged.groupBy("customer_id", "assortment", "launch_date").agg(
        exact_sum(F.when(F.col("period") == PRE, vol).otherwise(F.lit(0.0))).alias("pre_volume"),
        exact_sum(F.when(F.col("period") == POST, vol).otherwise(F.lit(0.0))).alias("post_volume"),
    ).select(
        F.lit(universe).alias("universe"),
        "customer_id",
        "assortment",
        "launch_date",
        "pre_volume",
        "post_volume",
    )


def stage_row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
