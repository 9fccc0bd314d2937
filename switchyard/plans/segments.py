"""Customer segmentation by poultry and red meat volume, year on year.

Anchor 2022-09-20: last year (LY) and this year (TY).  Customers are ranked
on each axis within a year, tiered and placed in a 3 x 3 grid, compared
between the years, profiled as of 2022-03-22, and joined to the yearly
switching pairs to see where customers who bought more poultry came from.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.session import side_by_side
from switchyard.operators import affinity as af
from switchyard.operators import baskets as bk
from switchyard.operators import forecast as fc
from switchyard.operators import history as hi
from switchyard.operators import segmentation as sg
from switchyard.operators import tier_history as th
from switchyard.operators import transitions as tr
from switchyard.plans import yearly
from switchyard.plans.common import JobRun, tables_of
from switchyard.sources.tables import Tables

ANCHOR = sg.SEGMENTATION_ANCHOR
DIVISION = "1005"
PROFILE_AS_OF = ANCHOR - dt.timedelta(days=182)
NEEDS_BANNER = "super"
INPUTS = ("basket_lines", "article_assortment", "assortment_hierarchy")
FIRST_TIERS = dt.date(2021, 6, 22)
LAST_TIERS = ANCHOR  # every 91 days
PROFILE_INPUTS = (*INPUTS, "price_segment_history", "lifestage_history", "needs_snapshots", "needs_names")


def _lines(t: Tables) -> DataFrame:
    return sg.qualified_baskets(t.basket_lines, t.article_assortment, t.assortment_hierarchy, ANCHOR, DIVISION)


def _pivot(t: Tables) -> DataFrame:
    return sg.customer_category_pivot(_lines(t))


def _ranked(t: Tables) -> DataFrame:
    return sg.rank_customers(_pivot(t))


def basket_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.basket_base(_lines(Tables(spark, data_dir)))


def tag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.tag_periods(Tables(spark, data_dir).basket_lines, ANCHOR)


def period_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.category_totals(_lines(Tables(spark, data_dir)), "volume")


def period_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.category_totals(_lines(Tables(spark, data_dir)), "amount")


def customer_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pivot(Tables(spark, data_dir))


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(Tables(spark, data_dir))


def category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers buy each category in a year, and how much and how often."""
    return sg.category_buyers(_lines(Tables(spark, data_dir)))


def buyer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.buyer_average(rank_customers(spark, data_dir))


def percentile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.percentile_tiers(rank_customers(spark, data_dir))


def segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_grid(rank_customers(spark, data_dir))


def segment_grid_close_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_grid(rank_customers(spark, data_dir), close_gap=True)


def volume_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.volume_bands(customer_category_pivot(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.customer_segments(rank_customers(spark, data_dir))


def tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.tier_thresholds(customer_segments(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_sizes(customer_segments(spark, data_dir))


def unsegmented_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.unsegmented_sample(customer_segments(spark, data_dir))


def customer_percentile_lookup(spark: SparkSession, data_dir: str, customer_id: str | None = None) -> DataFrame:
    return sg.customer_percentile_lookup(rank_customers(spark, data_dir), customer_id, "LY")


def consumer_type_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.consumer_type_grid(percentile_tiers(spark, data_dir))


def segment_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_crosscheck(customer_segments(spark, data_dir))


def zero_volume_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.zero_volume_customers(rank_customers(spark, data_dir))


def tier_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.tier_cutoffs_approx(customer_category_pivot(spark, data_dir))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.segment_transitions(customer_segments(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers moved from each grid segment last year to each
    segment this year, and the share of the starting segment."""
    return tr.segment_migration(segment_transitions(spark, data_dir))


def tier_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.tier_movements(customer_segments(spark, data_dir))


def upgrade_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.upgrade_rates(tier_movements(spark, data_dir))


def up_down_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = (F.col("a_up") == 1) & (F.col("b_down") == 1)
    return tr.upgrade_rates(tier_movements(spark, data_dir), cond)


def segment_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lines = _lines(t)
    movements = tr.tier_movements(sg.customer_segments(sg.rank_customers(sg.customer_category_pivot(lines))))
    return tr.segment_category_volume(lines, movements)


def segment_customer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lines = _lines(t)
    movements = tr.tier_movements(sg.customer_segments(sg.rank_customers(sg.customer_category_pivot(lines))))
    return tr.segment_customer_volume(lines, movements)


def snapshots_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hi.snapshots_to_intervals(t.needs_snapshots, t.needs_names, NEEDS_BANNER)


def segmentation_yearly_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment customers in both years and return their tier movements.

    Writes the qualified basket base, the ranked customer x year table, the
    customer segments, the transitions and the movements."""
    run = JobRun(spark, "segmentation_yearly", data_dir, INPUTS, out_dir)
    t = Tables(spark, data_dir)
    base = run.write(sg.basket_base(_lines(t)), "basket_base", partition_by="year")
    ranked = run.write(sg.rank_customers(sg.customer_category_pivot(base)), "ranked")
    segments = run.write(sg.customer_segments(ranked), "segments")
    run.write(tr.segment_transitions(segments), "transitions")
    result = run.write(tr.tier_movements(segments), "movements")
    run.finish()
    return result


def segmentation_tables(spark: SparkSession, data_dir: str) -> str:
    """Folder with the tables of the segmentation job, which runs only if the input has changed since."""
    return tables_of(spark, "segmentation_yearly", data_dir, INPUTS, segmentation_yearly_job)


def movements_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{segmentation_tables(spark, data_dir)}/movements").select(*tr.MOVEMENT_COLUMNS)


def segment_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the tracked customers as of 2022-03-22.

    Writes the needs interval table and the profile table."""
    run = JobRun(spark, "segment_profile", data_dir, PROFILE_INPUTS, out_dir)
    t = Tables(spark, data_dir)
    intervals = run.write(
        hi.snapshots_to_intervals(t.needs_snapshots, t.needs_names, NEEDS_BANNER), "needs_intervals"
    )
    profile = hi.profile_as_of(
        movements_table(spark, data_dir), t.price_segment_history, t.lifestage_history, intervals, PROFILE_AS_OF
    )
    result = run.write(profile, "profile")
    run.finish()
    return result


def segment_switch_in_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the poultry assortments that customers with a higher poultry
    grade switched into, per last-year tier pair.

    Reads the labelled pairs of the yearly gains-and-loss job and the
    movements of the segmentation job (running either if its tables are
    missing) and writes the ranked result."""
    run = JobRun(spark, "segment_switch_in", data_dir, (*INPUTS, "txn_lines"), out_dir)
    tables = (yearly.labelled_pairs_table, movements_table)
    labelled, movements = side_by_side(spark, [partial(table, spark, data_dir) for table in tables])
    result = run.write(tr.top_switch_in_by_segment(labelled, movements), "ranked_switch_in")
    run.finish()
    return result


def tier_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tier customers every quarter on their last 52 weeks, and keep the tiers as a validity history.

    Writes each quarter's volumes and tiers, and the history."""
    run = JobRun(spark, "tier_history", data_dir, INPUTS, out_dir)
    t = Tables(spark, data_dir)
    n_anchors = (LAST_TIERS - FIRST_TIERS).days // 91 + 1
    volumes = th.rolling_volumes(
        t.basket_lines, t.article_assortment, t.assortment_hierarchy, DIVISION, FIRST_TIERS, n_anchors
    )
    tiers = run.write(th.anchor_tiers(run.write(volumes, "volumes")), "tiers", partition_by="anchor")
    history = run.write(th.tier_intervals(tiers, LAST_TIERS), "history")
    run.finish()
    return history.select("customer_id", "tier_a", "tier_b", "valid_from", "valid_to")


def segment_profile_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the customers of each last-year tier pair differ from all protein customers of that year.

    Reads the tables of the segmentation job, and writes the profile of all customers and the index."""
    run = JobRun(spark, "segment_profile_index", data_dir, PROFILE_INPUTS, out_dir)
    t = Tables(spark, data_dir)
    tables = segmentation_tables(spark, data_dir)
    everyone = spark.read.parquet(f"{tables}/segments").where("year = 'LY'")
    movements = spark.read.parquet(f"{tables}/movements")
    intervals = hi.snapshots_to_intervals(t.needs_snapshots, t.needs_names, NEEDS_BANNER)
    profile = run.write(
        af.customer_attributes(everyone, t.price_segment_history, t.lifestage_history, intervals, PROFILE_AS_OF), "profile"
    )
    index = run.write(af.affinity_index(profile, movements, ["tier_a_before", "tier_b_before"]), "index")
    run.finish()
    return index


def basket_rules_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assortments bought together more often than chance, for joint promotions.

    Writes the baskets and the rules."""
    run = JobRun(spark, "basket_rules", data_dir, INPUTS, out_dir)
    baskets = run.write(bk.basket_items(_lines(Tables(spark, data_dir))), "baskets")
    rules = run.write(bk.basket_rules(baskets), "rules")
    run.finish()
    return rules


def poultry_upgrade_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How likely each customer is to move up a poultry grade within a year, so that promotions can address them.

    Reads the tables of the segmentation job, and writes what the forecasts are made from and the forecasts."""
    run = JobRun(spark, "poultry_upgrade_forecast", data_dir, INPUTS, out_dir)
    tables = segmentation_tables(spark, data_dir)
    ranked, segments, movements = (spark.read.parquet(f"{tables}/{name}") for name in ("ranked", "segments", "movements"))
    habits = fc.purchase_habits(_lines(Tables(spark, data_dir)), ANCHOR)
    rows = run.write(fc.forecast_rows(ranked, segments, movements, habits), "features")
    forecast = run.write(fc.upgrade_forecast(rows), "forecast")
    run.finish()
    return forecast
