"""Promotion switching: offers, their sales, and the promoted label's flows.

An offer is one promoted product in one district for one promotion window.
Its sales are compared between the pre window (the promotion window moved
back by a lag, 7 days by default) and the promotion window itself.  Inside
an offer, the promoted article counts under the label
``family_desc + '-On Promo week'``; every other listed article counts under
its usual assortment, and other unlisted articles are ignored.

Joining sales to the offer universe (offers x catalogue) would build and
shuffle a table that grows with offers times articles.  Instead each offer is
expanded to its days - a table of offers x window length, size-checked and
broadcast - and sales join it map-side on (district, date); the article's
label is decided per row.  A sale still counts once in every offer whose
window and district cover it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.joins import DIMENSION_ROW_LIMIT, broadcast_if_bounded
from switchyard.functions.numeric import exact_mean, exact_sum, safe_ratio
from switchyard.functions.ranking import row_number_and_rank
from switchyard.operators.labels import PROMO_SUFFIX, UNIVERSE
from switchyard.operators.prepare import sale_filter

CALENDAR_COLUMNS = [
    "product_number",
    "family_id",
    "family_desc",
    "promo_start",
    "promo_end",
    "pre_start",
    "pre_end",
    "depth",
    "district",
]

OFFER_ORDER = [
    "product_number",
    "article_id",
    "family_id",
    "family_desc",
    "promo_start",
    "promo_end",
    "pre_start",
    "pre_end",
    "depth",
    "district",
    "subcategory",
]


def promo_calendar(
    promo_plan: DataFrame,
    key_families: DataFrame,
    anchor: dt.date,
    weeks: int = 104,
    lag_days: int = 7,
) -> DataFrame:
    """Distinct run promotions (flag 1) of the key families starting in the
    ``weeks`` weeks up to ``anchor``, with the pre window ``lag_days`` earlier."""
    first = anchor - dt.timedelta(days=7 * weeks - 1)
    families = broadcast_if_bounded(key_families.select("family_id").distinct())
    return (
        promo_plan.filter(
            (F.col("promo_flag") == 1) & F.col("promo_start").between(F.lit(first), F.lit(anchor))
        )
        .join(families, "family_id", "left_semi")
        .select(
            "product_number",
            "family_id",
            "family_desc",
            "promo_start",
            "promo_end",
            F.date_sub("promo_start", lag_days).alias("pre_start"),
            F.date_sub("promo_end", lag_days).alias("pre_end"),
            "depth",
            "district",
        )
        .distinct()
    )


def article_of_product(product_number: str = "product_number", suffix_len: int = 3) -> F.Column:
    """The article: the product number without its unit suffix."""
    return F.expr(f"substring({product_number}, 1, length({product_number}) - {int(suffix_len)})")


def promo_offers(
    calendar: DataFrame, product_attributes: DataFrame, suffix_len: int = 3, master: DataFrame | None = None
) -> DataFrame:
    """Calendar rows with subcategory and article, deduplicated and numbered.

    The article is the product number without its suffix or, with ``master``
    (``product_number`` and ``article_id``), each article that the master gives
    the product; a product that the master lacks has no offer.

    offer_id is the position in the order of all eleven columns (NULLs
    first), so it is repeatable.  The plan grows with products x districts x
    weeks, so the numbering is spread over range partitions instead of a
    global window, which would sort every offer in one task.
    """
    rows = calendar.join(product_attributes.select("product_number", "subcategory"), "product_number")
    if master is None:
        rows = rows.withColumn("article_id", article_of_product("product_number", suffix_len))
    else:
        articles = master.select("product_number", "article_id").distinct()
        rows = rows.join(broadcast_if_bounded(articles), "product_number")
    rows = rows.select(*OFFER_ORDER).distinct()
    numbered = row_number_and_rank(rows, [], OFFER_ORDER[0], OFFER_ORDER[1:], "offer_id")
    return numbered.select("offer_id", *OFFER_ORDER)


def family_assortments(offers: DataFrame, assortment: DataFrame) -> DataFrame:
    """Distinct family description x article with its usual assortment."""
    return (
        offers.select("family_desc", "article_id")
        .distinct()
        .join(broadcast_if_bounded(assortment.select("article_id", "assortment")), "article_id", "left")
        .select("family_desc", "article_id", "assortment")
    )


def promoted_label(family_desc: str = "family_desc", suffix: str = PROMO_SUFFIX) -> F.Column:
    return F.concat(F.col(family_desc), F.lit(suffix))


UNIVERSE_COLUMNS = ["offer_id", "article_id", "assortment", "district", "promo_start", "promo_end", "pre_start", "pre_end"]


def offer_universe(offers: DataFrame, assortment: DataFrame, suffix: str = PROMO_SUFFIX) -> DataFrame:
    """Per offer, every listed article except its own under its assortment,
    plus its own article under the promoted label.

    The result is offers x catalogue by definition; both are dimensions, and
    the sales path never builds it (see :func:`promo_pre_post_volume`).
    """
    dates = ["district", "promo_start", "promo_end", "pre_start", "pre_end"]
    own = offers.select(
        "offer_id", "article_id", promoted_label("family_desc", suffix).alias("assortment"), *dates
    )
    o = offers.select("offer_id", F.col("article_id").alias("_own_article"), *dates)
    catalogue = broadcast_if_bounded(assortment.select("article_id", "assortment"))
    others = o.join(catalogue, F.col("article_id") != F.col("_own_article")).select(*UNIVERSE_COLUMNS)
    return own.select(*UNIVERSE_COLUMNS).unionByName(others)


def offer_sku_counts(offers: DataFrame, assortment: DataFrame) -> DataFrame:
    """Distinct articles counted per offer, without building the universe:
    every listed article, plus the offer's own article when it is unlisted."""
    listed = assortment.select("article_id").distinct()
    n_listed = listed.count()
    flagged = offers.select("offer_id", "article_id").join(
        broadcast_if_bounded(listed.withColumn("_listed", F.lit(1))), "article_id", "left"
    )
    return flagged.select(
        "offer_id",
        (F.lit(n_listed) + F.when(F.col("_listed").isNull(), 1).otherwise(0)).cast("long").alias("sku_count"),
    )


def offer_days(offers: DataFrame, suffix: str = PROMO_SUFFIX) -> DataFrame:
    """One row per offer and day of [pre_start, promo_end]."""
    return offers.filter(F.col("pre_start") <= F.col("promo_end")).select(
        "offer_id",
        F.col("article_id").alias("offer_article"),
        promoted_label("family_desc", suffix).alias("offer_label"),
        F.col("district").alias("offer_district"),
        "promo_start",
        "promo_end",
        "pre_start",
        "pre_end",
        F.explode(F.sequence(F.col("pre_start"), F.col("promo_end"))).alias("day"),
    )


def promo_pre_post_volume(
    txns: DataFrame,
    offers: DataFrame,
    assortment: DataFrame,
    division: str = "1005",
    suffix: str = PROMO_SUFFIX,
    universe: str = UNIVERSE,
) -> DataFrame:
    """Pre-window and promotion-window volume per customer x label x offer.

    Sales of ``division`` with positive amount and quantity join the offer
    days on (district, date), both map-side broadcasts.  A day in both
    windows counts in both; a day in neither still makes a 0 / 0 row.
    The date range of all offers is pushed into the scan.
    """
    days = offer_days(offers, suffix)
    # One small aggregate gives both the overall date span (pushed into the
    # scan) and the size of the offer-day table (checked before broadcast).
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    sales = txns.filter(sale_filter(division))
    if span["lo"] is not None:
        sales = sales.filter(F.col("txn_date").between(F.lit(span["lo"]), F.lit(span["hi"])))
    day_side = F.broadcast(days) if span["n"] <= DIMENSION_ROW_LIMIT else days
    catalogue = broadcast_if_bounded(assortment.select("article_id", F.col("assortment").alias("_usual")))
    promoted = broadcast_if_bounded(offers.select(F.col("article_id").alias("_promoted")).distinct())
    # Resolve the usual assortment and drop lines that can count in no offer
    # (neither listed nor promoted) before the join that repeats each line
    # once per covering offer.
    lines = (
        sales.select("customer_id", "article_id", "txn_date", "district", "volume")
        .join(catalogue, "article_id", "left")
        .join(promoted, F.col("article_id") == F.col("_promoted"), "left")
        .filter(F.col("_usual").isNotNull() | F.col("_promoted").isNotNull())
    )
    joined = lines.join(
        day_side,
        (F.col("district") == F.col("offer_district")) & (F.col("txn_date") == F.col("day")),
    )
    label = F.when(F.col("article_id") == F.col("offer_article"), F.col("offer_label")).otherwise(
        F.col("_usual")
    )
    d = F.col("txn_date")
    vol = F.col("volume")
    in_pre = d.between(F.col("pre_start"), F.col("pre_end"))
    in_post = d.between(F.col("promo_start"), F.col("promo_end"))
    return (
        joined.withColumn("assortment", label)
        .filter(F.col("assortment").isNotNull())
        .groupBy(
            "customer_id",
            "assortment",
            "offer_id",
            F.col("promo_start").alias("launch_date"),
            F.col("offer_district").alias("district"),
        )
        .agg(
            exact_sum(F.when(in_pre, vol).otherwise(F.lit(0.0))).alias("pre_volume"),
            exact_sum(F.when(in_post, vol).otherwise(F.lit(0.0))).alias("post_volume"),
        )
        .select(
            "customer_id",
            "assortment",
            F.lit(universe).alias("universe"),
            "offer_id",
            "launch_date",
            "district",
            "pre_volume",
            "post_volume",
        )
    )


def promo_switching_pairs(decomposed: DataFrame, suffix: str = PROMO_SUFFIX) -> DataFrame:
    """Flow into each promoted label from every other assortment of the same
    known customer, launch date and offer.  Partners are gathered inside the
    scope's window partition (see :mod:`switchyard.operators.switching`), so
    the output is linear in the input times the assortments of a scope."""
    from switchyard.operators.switching import pair_flow, scope_partners

    scope = ["customer_id", "launch_date", "offer_id"]
    fields = {"assortment": "source_assortment", "switch": "source_switch", "switch_total": "source_switch_total"}
    targets = scope_partners(decomposed, scope, fields, F.col("assortment").contains(suffix))
    source_switch = F.col("_partner.source_switch")
    source_total = F.col("_partner.source_switch_total")
    return targets.select(
        "customer_id",
        "offer_id",
        F.col("assortment").alias("promoted_label"),
        F.col("_partner.source_assortment").alias("source_assortment"),
        "launch_date",
        F.col("switch").alias("target_switch"),
        source_switch.alias("source_switch"),
        source_total.alias("source_switch_total"),
        pair_flow(F.col("switch"), source_switch, source_total).alias("flow"),
    )


def label_promo_pairs(pairs: DataFrame, hierarchy: DataFrame, offers: DataFrame) -> DataFrame:
    """Source node and product group ('Other' if missing) and offer depth (0 if NULL)."""
    from switchyard.operators.switching import hierarchy_labels

    depth = broadcast_if_bounded(offers.select("offer_id", F.coalesce(F.col("depth"), F.lit(0.0)).alias("depth")))
    return (
        pairs.join(hierarchy_labels(hierarchy, "source"), "source_assortment", "left")
        .join(depth, "offer_id", "left")
        .na.fill({"source_node": "Other", "source_product_group": "Other", "depth": 0.0})
        .select(
            "customer_id",
            "offer_id",
            "promoted_label",
            "source_assortment",
            "launch_date",
            "flow",
            "source_node",
            "source_product_group",
            "depth",
        )
    )


def promo_switching_weekly(labelled: DataFrame) -> DataFrame:
    """Mean depth over pair rows (zero flows included) and total flow per
    promoted label x source x launch date."""
    return labelled.groupBy(
        "promoted_label", "source_assortment", "launch_date", "source_node", "source_product_group"
    ).agg(exact_mean("depth").alias("mean_depth"), exact_sum("flow").alias("total_flow"))


def promo_gain_loss_report(bridge: DataFrame, suffix: str = PROMO_SUFFIX) -> DataFrame:
    """The offer bridge for all assortments ('all') and promoted labels only
    ('promoted'), from one scan of the bridge."""
    scopes = F.when(F.col("assortment").contains(suffix), F.array(F.lit("all"), F.lit("promoted"))).otherwise(
        F.array(F.lit("all"))
    )
    keys = ["scope", "assortment", "source_of_change", "launch_date", "offer_id"]
    return (
        bridge.withColumn("scope", F.explode(scopes))
        .groupBy(*keys)
        .agg(exact_sum("gain_loss_net").alias("gain_loss_net"), exact_sum("total_gain_loss").alias("total_gain_loss"))
    )


def promo_source_share(bridge: DataFrame, suffix: str = PROMO_SUFFIX) -> DataFrame:
    """Per promoted label x source over all offers: net, the totals of the
    offers having that source, proportion (total / total) and share of the
    label's net."""
    agg = (
        bridge.filter(F.col("assortment").contains(suffix))
        .groupBy(F.col("assortment").alias("promoted_label"), "source_of_change")
        .agg(exact_sum("gain_loss_net").alias("gain_loss_net"), exact_sum("total_gain_loss").alias("total_gain_loss"))
    )
    from switchyard.operators.lifecycle import exact_window_sum

    return agg.select(
        "promoted_label",
        "source_of_change",
        "gain_loss_net",
        "total_gain_loss",
        safe_ratio("total_gain_loss", "total_gain_loss").alias("proportion"),
        safe_ratio(F.col("gain_loss_net"), exact_window_sum("gain_loss_net", ["promoted_label"])).alias(
            "share_of_total"
        ),
    )


def offer_reach_approx(classified: DataFrame) -> DataFrame:
    """Distinct known customers per offer x flag, for a quick look at reach.

    Most groups have a few dozen customers, where a sketch that misses one is
    already 2% off and is larger than the group itself, so they are counted."""
    return classified.groupBy("offer_id", "flag").agg(F.countDistinct("customer_id").alias("n_customers"))


def depth_band(depth: str | F.Column = "depth", width_pct: int = 10) -> F.Column:
    """Lower bound, in whole percent, of the ``width_pct`` wide discount band
    holding ``depth`` (a fraction).  The depth is rounded to whole percent
    first so that 0.3 lands in the 30 band whatever its binary form."""
    c = F.col(depth) if isinstance(depth, str) else depth
    pct = F.round(c * F.lit(100.0)).cast("int")
    return (F.floor(pct / F.lit(width_pct)) * F.lit(width_pct)).cast("int")


def offer_depth_bands(labelled: DataFrame, offers: DataFrame, width_pct: int = 10) -> DataFrame:
    """Switching into each promoted label from each source product group,
    summed per discount-depth band.

    A direct view of whether deeper discounts draw more switching, without
    ranks: per band, the offers with a switching partner, the pair rows and
    the total and per-offer flow.  Rows without a source assortment (a
    promoted label with no other purchase) are left out.  Offers of unknown
    depth have a band of their own, NULL."""
    depth = broadcast_if_bounded(offers.select("offer_id", "depth"))
    banded = labelled.drop("depth").join(depth, "offer_id").filter(F.col("source_assortment").isNotNull()).withColumn(
        "depth_band_pct", depth_band("depth", width_pct)
    )
    agg = banded.groupBy("promoted_label", "source_product_group", "depth_band_pct").agg(
        F.countDistinct("offer_id").alias("n_offers"),
        F.count(F.lit(1)).alias("n_pairs"),
        exact_sum("flow").alias("total_flow"),
    )
    return agg.select(
        "promoted_label",
        "source_product_group",
        "depth_band_pct",
        "n_offers",
        "n_pairs",
        "total_flow",
        safe_ratio("total_flow", "n_offers").alias("flow_per_offer"),
    )
