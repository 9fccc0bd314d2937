"""Customer segmentation by poultry (axis A) and red meat (axis B) volume.

Customers are ranked within each year on each axis; percentiles of the
position give light / medium / heavy tiers and a 3 x 3 grid of segments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.joins import broadcast_if_bounded
from switchyard.functions.numeric import exact_mean, exact_sum, safe_ratio
from switchyard.functions.ranking import group_sizes, row_number_and_rank
from switchyard.operators.labels import POULTRY, POULTRY_GROUP, RED_MEAT, RED_MEAT_GROUP
from switchyard.operators.prepare import sale_filter

SEGMENTATION_ANCHOR = dt.date(2022, 9, 20)

BASE_KEYS = [
    "basket_id",
    "txn_date",
    "site_id",
    "customer_id",
    "product_number",
    "department_desc",
    "category_desc",
    "subcategory_desc",
    "assortment",
    "node",
    "segment_desc",
    "article_desc",
    "promo_week_end",
    "price_segment",
    "lifestage",
    "needs",
    "category",
    "half_year",
    "year",
]

NO_SEGMENT = "NO SEGMENT"


def _days(anchor: dt.date, n: int) -> Column:
    return F.lit(anchor - dt.timedelta(days=n))


def half_year_label(date: Column, anchor: dt.date) -> Column:
    """'L26W' for the half-year before last, 'R26W' for the last, else 'LY'.
    The ranges overlap by a day and the first match wins."""
    return (
        F.when(date.between(_days(anchor, 365), _days(anchor, 182)), F.lit("L26W"))
        .when(date.between(_days(anchor, 183), F.lit(anchor)), F.lit("R26W"))
        .otherwise(F.lit("LY"))
    )


def year_label(date: Column, anchor: dt.date) -> Column:
    """'LY' for the year before last, 'TY' for the last, else 'ERROR'; the
    ranges overlap by a day and the first match wins."""
    return (
        F.when(date.between(_days(anchor, 729), _days(anchor, 364)), F.lit("LY"))
        .when(date.between(_days(anchor, 365), F.lit(anchor)), F.lit("TY"))
        .otherwise(F.lit("ERROR"))
    )


def tag_periods(lines: DataFrame, anchor: dt.date = SEGMENTATION_ANCHOR) -> DataFrame:
    """Basket id, date and the two period labels of every line."""
    d = F.col("txn_date")
    return lines.select("basket_id", "txn_date", half_year_label(d, anchor).alias("half_year"), year_label(d, anchor).alias("year"))


def recode_category(product_group: Column) -> Column:
    return (
        F.when(product_group.isNull(), F.lit("Other"))
        .when(product_group == POULTRY_GROUP, F.lit(POULTRY))
        .when(product_group == RED_MEAT_GROUP, F.lit(RED_MEAT))
        .otherwise(product_group)
    )


def qualified_baskets(
    basket_lines: DataFrame,
    assortment: DataFrame,
    hierarchy: DataFrame,
    anchor: dt.date = SEGMENTATION_ANCHOR,
    division: str = "1005",
) -> DataFrame:
    """Qualified protein lines of the two years to ``anchor`` of known customers,
    with their category and periods.  Totals are summed from these directly."""
    d = F.col("txn_date")
    lines = basket_lines.filter(
        F.col("customer_id").isNotNull()
        & sale_filter(division)
        & d.between(_days(anchor, 729), F.lit(anchor))
    )
    catalogue = broadcast_if_bounded(assortment.select("article_id", F.col("assortment").alias("_listed")))
    tree = broadcast_if_bounded(hierarchy.select(F.col("assortment"), "node", "product_group"))
    joined = lines.join(catalogue, "article_id").join(tree, F.col("_listed") == F.col("assortment"), "left")
    return joined.withColumn("category", recode_category(F.col("product_group"))).withColumn(
        "half_year", half_year_label(d, anchor)
    ).withColumn("year", year_label(d, anchor))


def basket_base(lines: DataFrame) -> DataFrame:
    """Qualified lines summed over the descriptive columns."""
    return lines.groupBy(*BASE_KEYS).agg(
        exact_sum("amount").alias("amount"),
        exact_sum("volume").alias("volume"),
        exact_sum("quantity").alias("quantity"),
    )


def category_totals(base: DataFrame, measure: str = "volume") -> DataFrame:
    """Sum of a measure per year x category."""
    return base.groupBy("year", "category").agg(exact_sum(measure).alias(measure))


def customer_category_pivot(base: DataFrame) -> DataFrame:
    """Per customer x year: volume and sales on each axis (0 if none) and all sales."""
    cat = F.col("category")

    def on(axis: str, measure: str) -> Column:
        return exact_sum(F.when(cat == axis, F.col(measure)).otherwise(F.lit(0.0)))

    return base.groupBy("customer_id", "year").agg(
        on(POULTRY, "volume").alias("volume_a"),
        on(RED_MEAT, "volume").alias("volume_b"),
        exact_sum("amount").alias("sales"),
        on(POULTRY, "amount").alias("sales_a"),
        on(RED_MEAT, "amount").alias("sales_b"),
    )


RANK_COLUMNS = [
    "customer_id",
    "year",
    "volume_a",
    "volume_b",
    "sales",
    "sales_a",
    "sales_b",
    "rn_a",
    "rank_a",
    "rn_b",
    "rank_b",
    "n_customers",
]


def rank_customers(pivot: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Position (ties by customer id) and rank of each customer per year on
    each axis, plus the customer count of the year.  Customers with zero
    volume are ranked.  The ranking is distributed over all partitions (see
    :mod:`switchyard.functions.ranking`), not one task per year."""
    out = row_number_and_rank(pivot, ["year"], "volume_a", ["customer_id"], "rn_a", "rank_a", num_partitions)
    out = row_number_and_rank(out, ["year"], "volume_b", ["customer_id"], "rn_b", "rank_b", num_partitions)
    return group_sizes(out, ["year"], "n_customers").select(*RANK_COLUMNS)


def buyer_average(ranked: DataFrame) -> DataFrame:
    """Mean red meat volume and number of red meat buyers per year."""
    return (
        ranked.filter(F.col("volume_b") > 0)
        .groupBy("year")
        .agg(exact_mean("volume_b").alias("mean_volume"), F.count(F.lit(1)).alias("n_buyers"))
        .orderBy(F.col("year").desc())
    )


def category_buyers(lines: DataFrame) -> DataFrame:
    """Per year and category: buyers, their share of the year's customers, and how much and how often one buys.

    A buyer's volume in the category is above 0."""
    bought = (
        lines.groupBy("year", "category", "customer_id")
        .agg(
            exact_sum("volume").alias("volume"),
            exact_sum("amount").alias("amount"),
            F.countDistinct("basket_id").alias("n_baskets"),
        )
        .where(F.col("volume") > 0)
    )
    customers = broadcast_if_bounded(lines.groupBy("year").agg(F.countDistinct("customer_id").alias("n")))
    return (
        bought.groupBy("year", "category")
        .agg(
            F.count(F.lit(1)).alias("n_buyers"),
            exact_mean("volume").alias("mean_volume"),
            exact_mean("amount").alias("mean_amount"),
            exact_mean("n_baskets").alias("mean_baskets"),
        )
        .join(customers, "year")
        .select(
            "year",
            "category",
            "n_buyers",
            safe_ratio("n_buyers", "n").alias("penetration"),
            "mean_volume",
            "mean_amount",
            "mean_baskets",
        )
    )


def percentile(rn: str, n: str = "n_customers") -> Column:
    return F.col(rn).cast("double") / F.col(n).cast("double")


def _tier(p: Column, name: str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    lo, hi = cuts
    return (
        F.when(p < lo, F.lit(f"{labels[0]} {name}"))
        .when(p < hi, F.lit(f"{labels[1]} {name}"))
        .when(p <= 1, F.lit(f"{labels[2]} {name}"))
        .otherwise(F.lit("ERROR"))
    )


def _grade(p: Column, cuts: Sequence[float]) -> Column:
    lo, hi = cuts
    return F.when(p < lo, 1).when(p < hi, 2).when(p <= 1, 3).cast("long")


def percentile_tiers(ranked: DataFrame, cuts: Sequence[float] = (0.5, 0.8)) -> DataFrame:
    """Light / medium / heavy tiers and grades 1-3 on both axes from the
    position percentile, and the occasion scheme on red meat (0.25 / 0.75)."""
    pa, pb = percentile("rn_a"), percentile("rn_b")
    lmh = ("LIGHT", "MEDIUM", "HEAVY")
    occasion = (
        F.when(pb < 0.25, F.lit("OCCASION RED"))
        .when(pb < 0.75, F.lit("MEDIUM RED"))
        .when(pb <= 1, F.lit("HEAVY RED"))
        .otherwise(F.lit("ERROR"))
    )
    return ranked.select(
        "customer_id",
        "year",
        pa.alias("p_a"),
        pb.alias("p_b"),
        _tier(pa, POULTRY, cuts, lmh).alias("tier_a"),
        _tier(pb, RED_MEAT, cuts, lmh).alias("tier_b"),
        _grade(pa, cuts).alias("grade_a"),
        _grade(pb, cuts).alias("grade_b"),
        occasion.alias("occasion_b"),
    )


def grid_level(p: Column, cuts: Sequence[float] = (0.25, 0.75), close_gap: bool = False) -> Column:
    """LOW below the first cut, MEDIUM up to the second, HIGH above it.  A
    percentile exactly at the second cut has no level unless ``close_gap``."""
    lo, hi = cuts
    high = p >= hi if close_gap else p > hi
    return F.when(p < lo, F.lit("LOW")).when((p >= lo) & (p < hi), F.lit("MEDIUM")).when(high, F.lit("HIGH"))


def grid_segment(pa: Column, pb: Column, cuts: Sequence[float] = (0.25, 0.75), close_gap: bool = False) -> Column:
    a, b = grid_level(pa, cuts, close_gap), grid_level(pb, cuts, close_gap)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(NO_SEGMENT))
        .when((a == "LOW") & (b == "LOW"), F.lit("OCCASIONAL CONSUMERS"))
        .otherwise(F.concat(b, F.lit(" RED MEAT - "), a, F.lit(" POULTRY")))
    )


def segment_grid(ranked: DataFrame, cuts: Sequence[float] = (0.25, 0.75), close_gap: bool = False) -> DataFrame:
    """Grid segment per customer x year."""
    return ranked.select(
        "customer_id", "year", grid_segment(percentile("rn_a"), percentile("rn_b"), cuts, close_gap).alias("segment")
    )


def volume_band(v: Column, edges: Sequence[float] = (0.0, 1.5, 5.0, 10.0)) -> Column:
    e0, e1, e2, e3 = edges
    return (
        F.when(v <= e0, F.lit("0.<= 0"))
        .when(v <= e1, F.lit("1. <=1.5"))
        .when(v <= e2, F.lit("2. <=5"))
        .when(v <= e3, F.lit("3. <=10"))
        .when(v > e3, F.lit("4. >10"))
        .otherwise(F.lit("ERROR"))
    )


def volume_bands(pivot: DataFrame) -> DataFrame:
    """Right-closed volume bands on both axes."""
    return pivot.select(
        "customer_id", "year", volume_band(F.col("volume_a")).alias("band_a"), volume_band(F.col("volume_b")).alias("band_b")
    )


SEGMENT_COLUMNS = ["customer_id", "year", "tier_a", "tier_b", "grade_a", "grade_b", "segment", "volume_a", "volume_b"]


def customer_segments(ranked: DataFrame) -> DataFrame:
    """Tiers, grades, grid segment and volumes per customer x year."""
    pa, pb = percentile("rn_a"), percentile("rn_b")
    lmh = ("LIGHT", "MEDIUM", "HEAVY")
    cuts = (0.5, 0.8)
    return ranked.select(
        "customer_id",
        "year",
        _tier(pa, POULTRY, cuts, lmh).alias("tier_a"),
        _tier(pb, RED_MEAT, cuts, lmh).alias("tier_b"),
        _grade(pa, cuts).alias("grade_a"),
        _grade(pb, cuts).alias("grade_b"),
        grid_segment(pa, pb).alias("segment"),
        "volume_a",
        "volume_b",
    )


def tier_thresholds(segments: DataFrame) -> DataFrame:
    """Min and max axis volume per grade, and mean red meat volume, for both
    axes and years, from one scan."""
    axes = F.explode(
        F.array(
            F.struct(F.lit("A").alias("axis"), F.col("grade_a").alias("grade"), F.col("volume_a").alias("v")),
            F.struct(F.lit("B").alias("axis"), F.col("grade_b").alias("grade"), F.col("volume_b").alias("v")),
        )
    )
    return (
        segments.select("year", "volume_b", axes.alias("_x"))
        .select("_x.axis", "year", "_x.grade", "_x.v", "volume_b")
        .groupBy("axis", "year", "grade")
        .agg(F.min("v").alias("min_volume"), F.max("v").alias("max_volume"), exact_mean("volume_b").alias("mean_volume_b"))
    )


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Distinct customers per year overall, by segment, by tier A and by
    tier A x tier B, from one scan."""
    none = F.lit(None).cast("string")

    def cut(name: str, seg: Column, ta: Column, tb: Column) -> Column:
        return F.struct(F.lit(name).alias("breakdown"), seg.alias("segment"), ta.alias("tier_a"), tb.alias("tier_b"))

    cuts = F.explode(
        F.array(
            cut("all", none, none, none),
            cut("segment", F.col("segment"), none, none),
            cut("tier_a", none, F.col("tier_a"), none),
            cut("tier_a_tier_b", none, F.col("tier_a"), F.col("tier_b")),
        )
    )
    return (
        segments.select("customer_id", "year", cuts.alias("_c"))
        .select("_c.breakdown", "year", "_c.segment", "_c.tier_a", "_c.tier_b", "customer_id")
        .groupBy("breakdown", "year", "segment", "tier_a", "tier_b")
        .agg(F.countDistinct("customer_id").alias("n_customers"))
    )


def unsegmented_sample(segments: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows in no grid segment (lowest customer ids, to be repeatable)."""
    return segments.filter(F.col("segment") == NO_SEGMENT).orderBy("customer_id", "year").limit(n)


def customer_percentile_lookup(ranked: DataFrame, customer_id: str | None = None, year: str = "LY") -> DataFrame:
    """One customer's ranking row with percentiles from rank; by default the
    smallest customer id of the year."""
    rows = ranked.filter(F.col("year") == year)
    if customer_id is None:
        first = rows.agg(F.min("customer_id").alias("_c"))
        rows = rows.join(F.broadcast(first), F.col("customer_id") == F.col("_c")).drop("_c")
    else:
        rows = rows.filter(F.col("customer_id") == customer_id)
    return rows.select(
        *RANK_COLUMNS,
        safe_ratio("rank_a", "n_customers").alias("pr_a"),
        safe_ratio("rank_b", "n_customers").alias("pr_b"),
    )


def coarse_segment(segment: Column) -> Column:
    """Older three-level red meat labels recognised in grid segment names."""
    return (
        F.when(segment.contains("MEDIUM RED MEAT"), F.lit("MEDIUM RED MEAT"))
        .when(segment.contains("HEAVY RED MEAT"), F.lit("HEAVY RED MEAT"))
        .when(
            segment.contains("OCCASION") | segment.isin("MEDIUM POULTRY CONSUMERS", "HEAVY POULTRY CONSUMERS"),
            F.lit("LOW RED MEAT"),
        )
    )


def consumer_type_grid(tiers: DataFrame) -> DataFrame:
    """Seven consumer types per customer x year, and the older red meat label of each.

    ``tiers`` has the percentiles p_a (poultry) and p_b (red meat).  Above the
    low poultry level only the red meat level sets consumers apart."""
    a, b = grid_level(F.col("p_a")), grid_level(F.col("p_b"))
    some_poultry = F.col("p_a") >= 0.25
    kind = (
        F.when((a == "LOW") & (b == "LOW"), "OCCASIONAL CONSUMERS")
        .when((a == "LOW") & (b == "MEDIUM"), "MEDIUM RED MEAT CONSUMERS")
        .when((a == "LOW") & (b == "HIGH"), "HEAVY RED MEAT CONSUMERS")
        .when((a == "MEDIUM") & (b == "LOW"), "MEDIUM POULTRY CONSUMERS")
        .when((a == "HIGH") & (b == "LOW"), "HEAVY POULTRY CONSUMERS")
        .when(some_poultry & (b == "MEDIUM"), "MEDIUM RED MEAT - MEDIUM HIGH POULTRY CONSUMER")
        .when(some_poultry & (b == "HIGH"), "HEAVY RED MEAT - MEDIUM HIGH POULTRY CONSUMER")
        .otherwise(NO_SEGMENT)
    )
    return tiers.select("customer_id", "year", kind.alias("consumer_type"), coarse_segment(kind).alias("coarse"))


def segment_crosscheck(segments: DataFrame) -> DataFrame:
    """Distinct customers per year x coarse label x red meat tier."""
    return (
        segments.withColumn("coarse", coarse_segment(F.col("segment")))
        .groupBy("year", "coarse", "tier_b")
        .agg(F.countDistinct("customer_id").alias("n_customers"))
    )


def zero_volume_customers(ranked: DataFrame) -> DataFrame:
    """Per year x axis: customers with zero volume and all customers."""
    axes = F.explode(
        F.array(
            F.struct(F.lit("A").alias("axis"), F.col("volume_a").alias("v")),
            F.struct(F.lit("B").alias("axis"), F.col("volume_b").alias("v")),
        )
    )
    return (
        ranked.select("year", axes.alias("_x"))
        .select("year", "_x.axis", "_x.v")
        .groupBy("year", "axis")
        .agg(
            F.sum(F.when(F.col("v") == 0, 1).otherwise(0)).cast("long").alias("n_zero"),
            F.count(F.lit(1)).alias("n_customers"),
        )
    )


def tier_cutoffs_approx(
    pivot: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75, 0.8), accuracy: int = 100_000
) -> DataFrame:
    """Approximate axis volume at each cut point per year (rank error at most
    1 / accuracy of the count), with the exact customer count."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = pivot.groupBy("year").agg(
        F.percentile_approx("volume_a", arr, accuracy).alias("_a"),
        F.percentile_approx("volume_b", arr, accuracy).alias("_b"),
        F.count(F.lit(1)).alias("n_customers"),
    )
    axes = F.explode(
        F.array(
            F.struct(F.lit("A").alias("axis"), F.arrays_zip(arr.alias("p"), F.col("_a").alias("cutoff")).alias("z")),
            F.struct(F.lit("B").alias("axis"), F.arrays_zip(arr.alias("p"), F.col("_b").alias("cutoff")).alias("z")),
        )
    )
    return (
        agg.select("year", "n_customers", axes.alias("_x"))
        .select("year", "_x.axis", F.explode("_x.z").alias("_z"), "n_customers")
        .select("year", "axis", "_z.p", "_z.cutoff", "n_customers")
    )
