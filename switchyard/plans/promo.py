"""Promotion switching per key promotion offer.

Promotions of the key families that ran and started in the two years to
2022-07-29 become offers; each offer's promoted product is compared between
the promotion week and the week before (7 days earlier), per customer, and
the change is split into new customers, spending and switching.  Switching
into the promoted label is then related to the discount depth.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import bridge as br
from switchyard.operators import correlation as co
from switchyard.operators import decompose as dc
from switchyard.operators import lifecycle as lc
from switchyard.operators import promotions as pr
from switchyard.operators import repeat as rp
from switchyard.operators import uplift as up
from switchyard.plans.common import JobRun
from switchyard.sources.tables import Tables

PROMO_ANCHOR = dt.date(2022, 7, 29)
DIVISION = "1005"
LAG_DAYS = 7
EXCLUDED_ASSORTMENT = "CHICKEN BREAST FILLET"
INPUTS = (
    "txn_lines",
    "promo_plan",
    "key_families",
    "product_attributes",
    "article_assortment",
    "assortment_hierarchy",
)

CLASSIFIED_COLUMNS = [
    "customer_id",
    "assortment",
    "offer_id",
    "launch_date",
    "district",
    "pre_volume",
    "post_volume",
    "total_pre",
    "total_post",
    "flag",
]
DECOMPOSED_COLUMNS = [
    "customer_id",
    "assortment",
    "offer_id",
    "launch_date",
    "pre_volume",
    "post_volume",
    "change",
    "total_change",
    "same",
    "gain",
    "switch",
    "switch_total",
]
BRIDGE_COLUMNS = ["assortment", "offer_id", "launch_date", "source_of_change", "gain_loss_net", "total_gain_loss"]
REPORT_COLUMNS = ["scope", "assortment", "source_of_change", "launch_date", "offer_id", "gain_loss_net", "total_gain_loss"]


def _calendar(t: Tables) -> DataFrame:
    return pr.promo_calendar(t.promo_plan, t.key_families, PROMO_ANCHOR, lag_days=LAG_DAYS)


def _offers(t: Tables) -> DataFrame:
    return pr.promo_offers(_calendar(t), t.product_attributes)


def _classified(t: Tables, offers: DataFrame, exclude: str | None = None) -> DataFrame:
    listed = t.article_assortment
    if exclude is not None:  # the offer's own article counts under its label, listed or not
        listed = listed.where(F.col("assortment") != exclude)
    volumes = pr.promo_pre_post_volume(t.txn_lines, offers, listed, DIVISION)
    return lc.classify_customers(volumes, lc.OFFER_SCOPE).select(*CLASSIFIED_COLUMNS)


def _decomposed(classified: DataFrame) -> DataFrame:
    return dc.decompose_change(classified, lc.OFFER_SCOPE).select(*DECOMPOSED_COLUMNS)


def _labelled(decomposed: DataFrame, t: Tables, offers: DataFrame) -> DataFrame:
    return pr.label_promo_pairs(pr.promo_switching_pairs(decomposed), t.assortment_hierarchy, offers)


def _bridge(classified: DataFrame, decomposed: DataFrame) -> DataFrame:
    return br.gain_loss_bridge(classified, decomposed, ["offer_id", "launch_date"]).select(*BRIDGE_COLUMNS)


def _chain(
    spark: SparkSession, data_dir: str, exclude: str | None = None
) -> tuple[Tables, DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    offers = _offers(t)
    classified = _classified(t, offers, exclude)
    return t, offers, classified, _decomposed(classified)


def promo_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(Tables(spark, data_dir))


def promo_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _offers(Tables(spark, data_dir))


def promo_offers_by_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers whose articles come from the products of the basket lines, not from the product number."""
    t = Tables(spark, data_dir)
    master = t.basket_lines.where(F.col("division") == DIVISION).select("product_number", "article_id").distinct()
    return pr.promo_offers(_calendar(t), t.product_attributes, master=master)


def family_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pr.family_assortments(_offers(t), t.article_assortment)


def offer_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pr.offer_universe(_offers(t), t.article_assortment)


def offer_sku_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pr.offer_sku_counts(_offers(t), t.article_assortment)


def promo_pre_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pr.promo_pre_post_volume(t.txn_lines, _offers(t), t.article_assortment, DIVISION)


def classify_offer_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _classified(t, _offers(t))


def offer_lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.distinct_customers_per_flag(classify_offer_customers(spark, data_dir), ["offer_id"])


def offer_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.offer_reach_approx(classify_offer_customers(spark, data_dir))


def decompose_offer_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir)[3]


def promo_switching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.promo_switching_pairs(decompose_offer_change(spark, data_dir))


def label_promo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t, offers, _, decomposed = _chain(spark, data_dir)
    return _labelled(decomposed, t, offers)


def offer_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switching into promoted labels per source product group and
    10-point discount band."""
    t, offers, _, decomposed = _chain(spark, data_dir)
    return pr.offer_depth_bands(_labelled(decomposed, t, offers), offers)


def promo_switching_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.promo_switching_weekly(label_promo_pairs(spark, data_dir))


def _correlation_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t, offers, _, decomposed = _chain(spark, data_dir)
    return _labelled(decomposed, t, offers), pr.family_assortments(offers, t.article_assortment)


def depth_correlation_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.depth_correlation_by_family(*_correlation_inputs(spark, data_dir))


def depth_correlation_by_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.depth_correlation_by_assortment(*_correlation_inputs(spark, data_dir)).drop("n_dates")


def depth_correlation_by_assortment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth correlation per usual assortment, each pair counted once, with the number of launch dates."""
    found = co.depth_correlation_by_assortment(*_correlation_inputs(spark, data_dir), dedupe=True)
    return found.select("assortment", "source_product_group", "n", "n_dates", "spearman", "pearson", "total_flow")


def depth_correlation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.depth_correlation_by_family(*_correlation_inputs(spark, data_dir), dedupe=True)


def depth_correlation_average_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.depth_correlation_by_family(*_correlation_inputs(spark, data_dir), ties="average")


def promo_gain_loss_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, classified, decomposed = _chain(spark, data_dir)
    return _bridge(classified, decomposed)


def promo_bridge_excluding_assortment(
    spark: SparkSession, data_dir: str, assortment: str = EXCLUDED_ASSORTMENT
) -> DataFrame:
    """The offer bridge worked out again without the sales of one assortment."""
    _, _, classified, decomposed = _chain(spark, data_dir, assortment)
    return _bridge(classified, decomposed)


def promo_gain_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.promo_gain_loss_report(promo_gain_loss_bridge(spark, data_dir)).select(*REPORT_COLUMNS)


def promo_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per promoted label x source of change over all offers (computed lazily)."""
    return pr.promo_source_share(promo_gain_loss_bridge(spark, data_dir))


def promo_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.volume_change(classify_offer_customers(spark, data_dir), ["assortment", "offer_id"])


def promo_switching_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the promotion analysis end to end; return the promoted labels'
    source shares.

    Writes the calendar, the numbered offers, the offer universe, classified
    and decomposed offer rows, labelled promo pairs, the weekly switching
    and depth correlation reports, the offer bridge and its report."""
    run = JobRun(spark, "promo_switching", data_dir, INPUTS, out_dir)
    t = Tables(spark, data_dir)
    run.write(_calendar(t), "calendar")
    offers = run.write(_offers(t), "offers")
    run.write(pr.offer_universe(offers, t.article_assortment), "offer_universe")
    classified = run.write(_classified(t, offers), "classified")
    decomposed = run.write(_decomposed(classified), "decomposed")
    labelled = run.write(_labelled(decomposed, t, offers), "labelled_pairs")
    fam = run.write(pr.family_assortments(offers, t.article_assortment), "family_assortments")
    run.write(pr.promo_switching_weekly(labelled), "switching_weekly")
    run.write(co.depth_correlation_by_family(labelled, fam), "depth_correlation_by_family")
    run.write(co.depth_correlation_by_assortment(labelled, fam).drop("n_dates"), "depth_correlation_by_assortment")
    bridge = run.write(_bridge(classified, decomposed), "bridge")
    run.write(pr.promo_gain_loss_report(bridge).select(*REPORT_COLUMNS), "bridge_report")
    shares = run.write(pr.promo_source_share(bridge), "source_share")
    run.finish()
    return shares


def promo_repeat_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers that each offer won for the product, and how many of them bought it again.

    Writes the offers, the days on which their sales count, and the result."""
    inputs = ("txn_lines", "promo_plan", "key_families", "product_attributes")
    run = JobRun(spark, "promo_repeat", data_dir, inputs, out_dir)
    t = Tables(spark, data_dir)
    offers = run.write(_offers(t), "offers")
    periods = run.write(rp.offer_periods(offers, t.promo_plan), "offer_periods")
    result = run.write(rp.promo_repeat(t.txn_lines, offers, periods, DIVISION), "repeat")
    run.finish()
    return result


def promo_uplift_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Volume that each offer added to the product and to all protein, against districts without the promotion.

    Writes the offers, the daily volumes and the result."""
    run = JobRun(spark, "promo_uplift", data_dir, INPUTS, out_dir)
    t = Tables(spark, data_dir)
    offers = run.write(_offers(t), "offers")
    daily = run.write(up.daily_volumes(t.txn_lines, t.article_assortment, DIVISION), "daily_volumes")
    no_control = run.write(up.promoted_elsewhere(offers, t.promo_plan), "promoted_districts")
    result = run.write(up.promo_uplift(offers, daily, no_control, t.article_assortment), "uplift")
    run.finish()
    return result
