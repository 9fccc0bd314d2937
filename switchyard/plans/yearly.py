"""Year-on-year gains and loss per assortment.

Anchor 2022-08-02, supermarket division '1005': two 52-week periods, pre
and post.  Each customer's change per assortment is split into new or lapsed
customers, spending more or less, and switching between assortments; the
switching is traced pair by pair and rolled up into matrices and a bridge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators import bridge as br
from switchyard.operators import clustering as cl
from switchyard.operators import decompose as dc
from switchyard.operators import elasticity as el
from switchyard.operators import lifecycle as lc
from switchyard.operators import prepare as pp
from switchyard.operators import reach as rr
from switchyard.operators import switching as sw
from switchyard.operators.labels import POULTRY_GROUP, RED_MEAT_GROUP
from switchyard.plans.common import JobRun, tables_of
from switchyard.sources.tables import Tables

YEARLY_ANCHOR = dt.date(2022, 8, 2)
DIVISION = "1005"
INPUTS = ("txn_lines", "article_assortment", "assortment_hierarchy")
# Default assortments for the single-assortment reports.
DETAIL_TARGET = "CHICKEN BREAST FILLET"
EXCLUDED_ASSORTMENT = "CHICKEN BREAST FILLET"

BRIDGE_COLUMNS = ["assortment", "source_of_change", "node", "product_group", "gain_loss_net", "total_gain_loss"]
CLASSIFIED_COLUMNS = [
    "universe",
    "customer_id",
    "assortment",
    "launch_date",
    "pre_volume",
    "post_volume",
    "total_pre",
    "total_post",
    "flag",
]
DECOMPOSED_COLUMNS = [
    "customer_id",
    "assortment",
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


def _qualified(t: Tables, exclude: str | None = None) -> DataFrame:
    p = pp.yearly_periods(YEARLY_ANCHOR)
    q = pp.qualify_transactions(t.txn_lines, t.article_assortment, DIVISION, p["pre_start"], YEARLY_ANCHOR)
    if exclude is not None:
        q = q.filter(q["assortment"] != exclude)
    return q


def _classified(t: Tables, exclude: str | None = None) -> DataFrame:
    tagged = pp.tag_pre_post(_qualified(t, exclude), YEARLY_ANCHOR)
    return lc.classify_customers(pp.pre_post_volume(tagged)).select(*CLASSIFIED_COLUMNS)


def _decomposed(classified: DataFrame) -> DataFrame:
    return dc.decompose_change(classified).select(*DECOMPOSED_COLUMNS)


def _labelled(decomposed: DataFrame, hierarchy: DataFrame) -> DataFrame:
    return sw.label_pairs(sw.switching_pairs(decomposed), hierarchy)


def _bridge(classified: DataFrame, decomposed: DataFrame, hierarchy: DataFrame) -> DataFrame:
    return br.label_bridge(br.gain_loss_bridge(classified, decomposed), hierarchy).select(*BRIDGE_COLUMNS)


def qualify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines counted by the yearly analysis, with their assortment."""
    return _qualified(Tables(spark, data_dir))


def tag_pre_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified lines labelled PRE or POST, with the launch date."""
    return pp.tag_pre_post(_qualified(Tables(spark, data_dir)), YEARLY_ANCHOR)


def pre_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre and post volume per customer x assortment."""
    return pp.pre_post_volume(tag_pre_post(spark, data_dir))


def classify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer x assortment rows with scope totals and lifecycle flag."""
    return _classified(Tables(spark, data_dir))


def lifecycle_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.lifecycle_row_counts(classify_customers(spark, data_dir))


def stage_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.stage_row_count(qualify_transactions(spark, data_dir))


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.volume_change(classify_customers(spark, data_dir))


def decompose_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decomposed(classify_customers(spark, data_dir))


def switching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sw.switching_pairs(decompose_change(spark, data_dir))


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _labelled(_decomposed(_classified(t)), t.assortment_hierarchy)


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flow per target x source assortment, summed before labelling."""
    t = Tables(spark, data_dir)
    return sw.flow_sums(sw.switching_pairs(_decomposed(_classified(t))), t.assortment_hierarchy)


def assortment_switching_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sw.assortment_switching_matrix(_flows(spark, data_dir))


def node_switching_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sw.node_switching_matrix(_flows(spark, data_dir))


def top_switch_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return sw.top_switch_in(_flows(spark, data_dir))


def ranked_switching_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sw.ranked_switching_matrix(assortment_switching_matrix(spark, data_dir))


def customer_switching_detail(spark: SparkSession, data_dir: str, target: str = DETAIL_TARGET) -> DataFrame:
    return sw.customer_switching_detail(label_pairs(spark, data_dir), target)


def customer_switching_trace(spark: SparkSession, data_dir: str, customer_id: str | None = None) -> DataFrame:
    """One customer's switching between assortments, to check the split by hand."""
    return sw.customer_switching_trace(switching_pairs(spark, data_dir), customer_id)


def red_meat_to_poultry_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who switched from red meat to poultry, with the main assortments left and entered."""
    return sw.switched_customers(label_pairs(spark, data_dir), RED_MEAT_GROUP, POULTRY_GROUP)


def gain_loss_bridge(spark: SparkSession, data_dir: str, exclude: str | None = None) -> DataFrame:
    """The labelled bridge computed lazily (no tables written)."""
    t = Tables(spark, data_dir)
    classified = _classified(t, exclude)
    return _bridge(classified, _decomposed(classified), t.assortment_hierarchy)


def gain_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly bridge summed per assortment x source x node x product group, sorted."""
    return br.gain_loss_report(gain_loss_bridge(spark, data_dir))


def node_gain_loss_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly bridge per node x product group x source of change, with
    the node's total, so a category manager sees gains and losses per node."""
    return br.node_bridge(gain_loss_bridge(spark, data_dir))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.top_gainers(gain_loss_bridge(spark, data_dir))


def bridge_excluding_assortment(spark: SparkSession, data_dir: str, assortment: str = EXCLUDED_ASSORTMENT) -> DataFrame:
    """The yearly bridge recomputed with one assortment's lines removed."""
    return gain_loss_bridge(spark, data_dir, exclude=assortment)


def gain_loss_yearly_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the yearly analysis end to end and return the bridge.

    Writes, in order: classified customer x assortment rows, decomposed rows
    of existing customers, labelled switching pairs, the assortment and node
    matrices, the bridge and its sorted report.  Each table is read back
    before the next step so that the sales are scanned once."""
    run = JobRun(spark, "gain_loss_yearly", data_dir, INPUTS, out_dir)
    t = Tables(spark, data_dir)
    classified = run.write(_classified(t), "classified")
    decomposed = run.write(_decomposed(classified), "decomposed")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))  # fixed, as the pairs are many times the rows they come from
    spread = decomposed.repartition(n, "customer_id")
    labelled = run.write(_labelled(spread, t.assortment_hierarchy), "labelled_pairs", unlike=["flow"])
    flows = sw.flow_sums(labelled, t.assortment_hierarchy).persist()  # a row per two assortments, for both matrices
    run.write(sw.assortment_switching_matrix(flows), "assortment_matrix")
    run.write(sw.node_switching_matrix(flows), "node_matrix")
    flows.unpersist()
    bridge = run.write(_bridge(classified, decomposed, t.assortment_hierarchy), "bridge")
    run.write(br.gain_loss_report(bridge), "bridge_report")
    run.finish()
    return bridge


def labelled_pairs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs of the yearly job, which runs only if the input has changed since."""
    tables = tables_of(spark, "gain_loss_yearly", data_dir, INPUTS, gain_loss_yearly_job)
    return spark.read.parquet(f"{tables}/labelled_pairs")


def assortment_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart any two assortments are by who buys them."""
    return cl.buying_distances(cl.common_buyers(_qualified(Tables(spark, data_dir))))


def assortment_tree_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group assortments that the same customers buy into a tree, merge by merge.

    Writes the counts of common buyers, the distance of every two assortments, and the tree."""
    run = JobRun(spark, "assortment_tree", data_dir, ("txn_lines", "article_assortment"), out_dir)
    counts = run.write(cl.common_buyers(_qualified(Tables(spark, data_dir))), "common_buyers")
    distances = run.write(cl.buying_distances(counts), "distances")
    tree = run.write(cl.assortment_tree(distances), "tree")
    run.finish()
    return tree


def price_elasticity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How strongly each assortment's volume reacts to its price per kilogram.

    Writes the weekly volumes and prices, and the result.  Weeks start on the weekday of
    the first day of the analysis, a Wednesday like the promotions."""
    run = JobRun(spark, "price_elasticity", data_dir, ("txn_lines", "article_assortment"), out_dir)
    first_day = pp.yearly_periods(YEARLY_ANCHOR)["pre_start"]
    prices = run.write(el.weekly_prices(_qualified(Tables(spark, data_dir)), first_day), "weekly_prices")
    result = run.write(el.price_elasticity(prices), "elasticity")
    run.finish()
    return result


def range_reach_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """In which order to keep an assortment's articles so that a smaller range still reaches most customers.

    Looks at the last 52 weeks.  Writes the sets of articles that customers buy, and the result."""
    run = JobRun(spark, "range_reach", data_dir, ("txn_lines", "article_assortment"), out_dir)
    t = Tables(spark, data_dir)
    first_day = pp.yearly_periods(YEARLY_ANCHOR)["post_start"]
    sales = pp.qualify_transactions(t.txn_lines, t.article_assortment, DIVISION, first_day, YEARLY_ANCHOR, drop_anonymous=True)
    ranges = run.write(rr.customer_ranges(sales), "customer_ranges")
    result = run.write(rr.range_reach(ranges, rr.added_customers(ranges)), "range_reach")
    run.finish()
    return result
