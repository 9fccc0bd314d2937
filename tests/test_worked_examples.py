"""Small hand-checked examples of each analysis, built in the test.

All customers, articles, districts and families below are made up for the
tests; the expected values follow from the definitions of the operators.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.functions.numeric import exact_mean, exact_sum
from switchyard.functions.correlation import correlate_points
from switchyard.operators import correlation as co
from switchyard.operators import decompose as dc
from switchyard.operators import history as hi
from switchyard.operators import lifecycle as lc
from switchyard.operators import promotions as pr
from switchyard.operators import segmentation as sg
from switchyard.operators import switching as sw
from switchyard.sources.schemas import KEY_FAMILIES, PRODUCT_ATTRIBUTES, PROMO_PLAN, TXN_LINES

D = dt.date
LAUNCH = D(2021, 8, 4)

PRE_POST = T.StructType(
    [
        T.StructField("universe", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("assortment", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("pre_volume", T.DoubleType()),
        T.StructField("post_volume", T.DoubleType()),
    ]
)

# customer -> {assortment: (pre, post)}
YEARLY_EXAMPLE = {
    "c1": {"A": (2, 8), "B": (1, 3), "C": (6, 2)},
    "c2": {"A": (5, 0), "C": (0, 5)},
    "c3": {"A": (1, 2), "B": (1, 4)},
    "c4": {"A": (0, 2), "B": (6, 0), "C": (4, 2)},
    "c5": {"A": (0, 7)},
    "c6": {"B": (3, 0)},
    "c7": {"C": (1, 3)},
    "c8": {"A": (0, 0)},
    None: {"A": (4, 1), "B": (0, 3)},
}


@pytest.fixture(scope="module")
def yearly(spark):
    rows = [
        ("PROTEIN UNIVERSE", c, a, LAUNCH, float(pre), float(post))
        for c, parts in YEARLY_EXAMPLE.items()
        for a, (pre, post) in parts.items()
    ]
    classified = lc.classify_customers(spark.createDataFrame(rows, PRE_POST))
    decomposed = dc.decompose_change(classified)
    pairs = sw.switching_pairs(decomposed)
    return classified, decomposed, pairs


def _by(df, *keys, value):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r[value] for r in df.collect()}


def test_flags(yearly):
    classified, _, _ = yearly
    flags = {r["customer_id"]: r["flag"] for r in classified.collect()}
    assert flags == {
        "c1": "EXISTING", "c2": "EXISTING", "c3": "EXISTING", "c4": "EXISTING", "c5": "NEW",
        "c6": "LAPSED", "c7": "EXISTING", "c8": "CHECK", None: "EXISTING",
    }


def test_gain_and_switch(yearly):
    _, decomposed, _ = yearly
    gain = _by(decomposed, "customer_id", "assortment", value="gain")
    switch = _by(decomposed, "customer_id", "assortment", value="switch")
    total = _by(decomposed, "customer_id", "assortment", value="switch_total")
    expected = {
        ("c1", "A"): (3, 3, 4), ("c1", "B"): (1, 1, 4), ("c1", "C"): (0, -4, 4),
        ("c2", "A"): (0, -5, 5), ("c2", "C"): (0, 5, 5),
        ("c3", "A"): (1, 0, 0), ("c3", "B"): (3, 0, 0),
        ("c4", "A"): (0, 2, 2), ("c4", "B"): (-4.5, -1.5, 2), ("c4", "C"): (-1.5, -0.5, 2),
        ("c7", "C"): (2, 0, 0),
        (None, "A"): (0, -3, 3), (None, "B"): (0, 3, 3),
    }
    assert set(gain) == set(expected)
    for key, (g, s, w) in expected.items():
        assert gain[key] == pytest.approx(g) and switch[key] == pytest.approx(s) and total[key] == pytest.approx(w)


def test_pairs_and_net_flows(yearly):
    _, _, pairs = yearly
    rows = pairs.collect()
    assert len(rows) == 19
    per_customer = {}
    for r in rows:
        per_customer[r["customer_id"]] = per_customer.get(r["customer_id"], 0) + 1
    assert per_customer == {"c1": 6, "c4": 6, "c2": 2, "c3": 2, "c7": 1, None: 2}
    assert all(r["source_assortment"] is None and r["flow"] == 0 for r in rows if r["customer_id"] in (None, "c7"))
    net = {}
    for r in rows:
        if r["source_assortment"] is not None:
            key = (r["target_assortment"], r["source_assortment"])
            net[key] = net.get(key, 0.0) + r["flow"]
    assert net[("A", "B")] == pytest.approx(1.5) and net[("B", "A")] == pytest.approx(-1.5)
    assert net[("A", "C")] == pytest.approx(-1.5) and net[("C", "A")] == pytest.approx(1.5)
    assert net[("B", "C")] == pytest.approx(1.0) and net[("C", "B")] == pytest.approx(-1.0)


def test_depth_bands(spark):
    depths = [0.0, 0.099, 0.1, 0.15, 0.3, 0.299999, 0.33, 0.5]
    df = spark.createDataFrame([(d,) for d in depths], "depth double")
    bands = [r[0] for r in df.select(pr.depth_band("depth")).collect()]
    assert bands == [0, 10, 10, 10, 30, 30, 30, 50]
    labelled = spark.createDataFrame(
        [
            ("k1", 1, "Fam-On Promo week", "C", D(2022, 3, 9), 2.0, "N2", "Red meat", 0.25),
            ("k2", 1, "Fam-On Promo week", "C", D(2022, 3, 9), 1.0, "N2", "Red meat", 0.25),
            ("k1", 2, "Fam-On Promo week", "D", D(2022, 4, 9), -1.0, "N2", "Red meat", 0.2),
            ("k3", 3, "Fam-On Promo week", None, D(2022, 5, 9), 0.0, "Other", "Other", 0.3),
            ("k3", 4, "Fam-On Promo week", "C", D(2022, 6, 9), 4.0, "N2", "Red meat", 0.3),
            ("k4", 5, "Fam-On Promo week", "C", D(2022, 7, 9), 5.0, "N2", "Red meat", 0.0),
            ("k4", 6, "Fam-On Promo week", "C", D(2022, 8, 9), 6.0, "N2", "Red meat", 0.0),
        ],
        "customer_id string, offer_id long, promoted_label string, source_assortment string, launch_date date, "
        "flow double, source_node string, source_product_group string, depth double",
    )
    offers = spark.createDataFrame(
        [(1, 0.25), (2, 0.2), (3, 0.3), (4, 0.3), (5, 0.0), (6, None)], "offer_id long, depth double"
    )
    got = {
        r["depth_band_pct"]: (r["n_offers"], r["n_pairs"], r["total_flow"], r["flow_per_offer"])
        for r in pr.offer_depth_bands(labelled, offers).collect()
    }
    assert got == {
        20: (2, 3, pytest.approx(2.0), pytest.approx(1.0)),
        30: (1, 1, pytest.approx(4.0), pytest.approx(4.0)),
        0: (1, 1, pytest.approx(5.0), pytest.approx(5.0)),
        None: (1, 1, pytest.approx(6.0), pytest.approx(6.0)),
    }


def test_totals_above_a_thousand_million(spark):
    rows = spark.createDataFrame([("a", 2.5e9), ("a", 2.5e9), ("b", 0.1), ("b", 0.1), ("b", 0.1)], "k string, v double")
    got = {r["k"]: (r["total"], r["mean"]) for r in rows.groupBy("k").agg(exact_sum("v").alias("total"), exact_mean("v").alias("mean")).collect()}
    assert got["a"] == (5e9, 2.5e9) and got["b"][1] == 0.1


def _promo_inputs(spark, promo_end):
    plan = spark.createDataFrame(
        [("100-EA", "F1", "Fam", D(2022, 3, 9), promo_end, 0.25, "N", 1)], PROMO_PLAN
    )
    families = spark.createDataFrame([("F1",)], KEY_FAMILIES)
    attrs = spark.createDataFrame([("100-EA", "SUB")], PRODUCT_ATTRIBUTES)
    assortment = spark.createDataFrame([("100", "A"), ("101", "A"), ("200", "C")], "article_id string, assortment string")
    loaded = dt.datetime(2022, 3, 20)
    sales = spark.createDataFrame(
        [
            ("k1", "200", D(2022, 3, 1), "1005", "N", 10.0, 1.0, 9.0, loaded),
            ("k1", "200", D(2022, 3, 2), "1005", "N", 10.0, 1.0, 3.0, loaded),
            ("k1", "101", D(2022, 3, 8), "1005", "N", 10.0, 1.0, 1.0, loaded),
            ("k1", "100", D(2022, 3, 9), "1005", "N", 10.0, 1.0, 2.0, loaded),
            ("k1", "100", D(2022, 3, 15), "1005", "N", 10.0, 1.0, 4.0, loaded),
            ("k1", "100", D(2022, 3, 10), "1005", "S", 10.0, 1.0, 9.0, loaded),
        ],
        TXN_LINES,
    )
    offers = pr.promo_offers(pr.promo_calendar(plan, families, D(2022, 7, 29)), attrs)
    return sales, offers, assortment


def test_one_promotion(spark):
    sales, offers, assortment = _promo_inputs(spark, D(2022, 3, 15))
    volumes = pr.promo_pre_post_volume(sales, offers, assortment)
    got = _by(volumes, "assortment", value="pre_volume"), _by(volumes, "assortment", value="post_volume")
    assert got == ({"C": 3.0, "A": 1.0, "Fam-On Promo week": 0.0}, {"C": 0.0, "A": 0.0, "Fam-On Promo week": 6.0})
    decomposed = dc.decompose_change(lc.classify_customers(volumes, lc.OFFER_SCOPE), lc.OFFER_SCOPE)
    label = [r for r in decomposed.collect() if r["assortment"] == "Fam-On Promo week"][0]
    assert (label["gain"], label["switch"]) == pytest.approx((2.0, 4.0))
    flows = _by(pr.promo_switching_pairs(decomposed), "source_assortment", value="flow")
    assert flows == pytest.approx({"C": 3.0, "A": 1.0})


def test_longer_promotion_counts_the_overlap_twice(spark):
    sales, offers, assortment = _promo_inputs(spark, D(2022, 3, 16))
    volumes = pr.promo_pre_post_volume(sales, offers, assortment)
    assert _by(volumes, "assortment", value="pre_volume")["Fam-On Promo week"] == 2.0
    assert _by(volumes, "assortment", value="post_volume")["Fam-On Promo week"] == 6.0


def test_universe_and_sku_counts_agree(spark):
    _, offers, assortment = _promo_inputs(spark, D(2022, 3, 15))
    universe = pr.offer_universe(offers, assortment)
    assert sorted((r["article_id"], r["assortment"]) for r in universe.collect()) == [
        ("100", "Fam-On Promo week"), ("101", "A"), ("200", "C")
    ]
    assert [r["sku_count"] for r in pr.offer_sku_counts(offers, assortment).collect()] == [3]


POINTS = "promoted_label string, source_product_group string, launch_date date, mean_depth double, total_flow double"


def test_correlation_examples(spark):
    days = [D(2022, 1, 5) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [("L1", "Poultry", d, x, y) for d, x, y in zip(days, [0.4, 0.3, 0.2, 0.1], [50.0, 20.0, 30.0, 10.0])]
    rows += [("L2", "Poultry", days[0], 0.25, 10.0)]
    rows += [("L3", "Poultry", d, 0.25, y) for d, y in zip(days, [30.0, 20.0, 10.0])]
    out = {r["promoted_label"]: r for r in correlate_points(
        spark.createDataFrame(rows, POINTS), ["promoted_label", "source_product_group"], "mean_depth", "total_flow",
        ["launch_date", "promoted_label"]).collect()}
    assert out["L1"]["spearman"] == pytest.approx(0.8)
    assert out["L1"]["pearson"] == pytest.approx(0.831522, abs=1e-6)
    assert out["L2"]["spearman"] is None and out["L2"]["pearson"] is None
    assert out["L3"]["spearman"] == pytest.approx(1.0) and out["L3"]["pearson"] is None


def test_average_ties_do_not_depend_on_order(spark):
    days = [D(2022, 1, 5) + dt.timedelta(days=7 * i) for i in range(3)]
    rows = [("L3", "Poultry", d, 0.25, y) for d, y in zip(days, [30.0, 20.0, 10.0])]
    out = correlate_points(spark.createDataFrame(rows, POINTS), ["promoted_label", "source_product_group"],
                           "mean_depth", "total_flow", ["launch_date", "promoted_label"], ties="average").first()
    assert out["spearman"] == pytest.approx(0.5)


def test_family_fan_out(spark):
    labelled = spark.createDataFrame(
        [("k1", 1, "Fam-On Promo week", "C", D(2022, 3, 9), f, "n", "Poultry", 0.25) for f in (50.0, 60.0)],
        "customer_id string, offer_id bigint, promoted_label string, source_assortment string, launch_date date, "
        "flow double, source_node string, source_product_group string, depth double",
    )
    fam = spark.createDataFrame([("Fam", "100", "A"), ("Fam", "101", "A")], "family_desc string, article_id string, assortment string")
    assert co.depth_correlation_by_family(labelled, fam).first()["total_flow"] == 220.0
    assert co.depth_correlation_by_family(labelled, fam, dedupe=True).first()["total_flow"] == 110.0


PIVOT = "customer_id string, year string, volume_a double, volume_b double, sales double, sales_a double, sales_b double"


def test_tiers_grid_and_bands(spark):
    pivot = spark.createDataFrame([(f"c{v:02d}", "TY", float(v), float(v), 1.0, 1.0, 1.0) for v in range(1, 21)], PIVOT)
    ranked = sg.rank_customers(pivot)
    tiers = {int(r["customer_id"][1:]): r["tier_a"] for r in sg.percentile_tiers(ranked).collect()}
    assert {v for v, t in tiers.items() if t == "LIGHT POULTRY"} == set(range(1, 10))
    assert {v for v, t in tiers.items() if t == "MEDIUM POULTRY"} == set(range(10, 16))
    assert {v for v, t in tiers.items() if t == "HEAVY POULTRY"} == set(range(16, 21))
    grid = {int(r["customer_id"][1:]): r["segment"] for r in sg.segment_grid(ranked).collect()}
    assert {v for v, s in grid.items() if s == "OCCASIONAL CONSUMERS"} == set(range(1, 5))
    assert {v for v, s in grid.items() if s == "MEDIUM RED MEAT - MEDIUM POULTRY"} == set(range(5, 15))
    assert grid[15] == "NO SEGMENT"
    assert {v for v, s in grid.items() if s == "HIGH RED MEAT - HIGH POULTRY"} == set(range(16, 21))
    closed = {int(r["customer_id"][1:]): r["segment"] for r in sg.segment_grid(ranked, close_gap=True).collect()}
    assert closed[15] == "HIGH RED MEAT - HIGH POULTRY"
    bands = {int(r["customer_id"][1:]): r["band_a"] for r in sg.volume_bands(pivot).collect()}
    assert bands[1] == "1. <=1.5" and {bands[v] for v in range(2, 6)} == {"2. <=5"}
    assert {bands[v] for v in range(6, 11)} == {"3. <=10"} and {bands[v] for v in range(11, 21)} == {"4. >10"}


def test_period_labels(spark):
    dates = [D(2020, 9, 20), D(2020, 9, 21), D(2021, 9, 20), D(2021, 9, 21), D(2021, 9, 22), D(2022, 3, 22), D(2022, 3, 23)]
    lines = spark.createDataFrame([("b", d) for d in dates], "basket_id string, txn_date date")
    got = {r["txn_date"]: (r["half_year"], r["year"]) for r in sg.tag_periods(lines).collect()}
    assert got == {
        D(2020, 9, 20): ("LY", "ERROR"), D(2020, 9, 21): ("LY", "LY"), D(2021, 9, 20): ("L26W", "LY"),
        D(2021, 9, 21): ("L26W", "LY"), D(2021, 9, 22): ("L26W", "TY"), D(2022, 3, 22): ("L26W", "TY"),
        D(2022, 3, 23): ("R26W", "TY"),
    }


SEGMENTS = ("customer_id string, year string, tier_a string, tier_b string, grade_a bigint, grade_b bigint, "
            "segment string, volume_a double, volume_b double")
TIER_A = {1: "LIGHT POULTRY", 2: "MEDIUM POULTRY", 3: "HEAVY POULTRY"}
TIER_B = {1: "LIGHT RED MEAT", 2: "MEDIUM RED MEAT", 3: "HEAVY RED MEAT"}


def test_intervals_and_profile(spark):
    snaps = spark.createDataFrame(
        [(7, "x", D(2022, 1, 4)), (7, "y", D(2022, 3, 22)), (7, "z", D(2022, 6, 7))],
        "customer_id bigint, needs_code string, snapshot_date date",
    )
    names = spark.createDataFrame(
        [("x", "X group", "super"), ("y", "Y group", "super"), ("z", "Z other", "metro")],
        "needs_code string, needs_group string, banner string",
    )
    intervals = hi.snapshots_to_intervals(snaps, names)
    got = {r["needs_code"]: (r["valid_after"], r["valid_to"], r["needs_group"]) for r in intervals.collect()}
    assert got == {
        "x": (D(2022, 1, 4), D(2022, 3, 22), "X group"),
        "y": (D(2022, 3, 22), D(2022, 6, 7), "Y group"),
        "z": (D(2022, 6, 7), D(2022, 6, 7) + dt.timedelta(days=100000), "Unsegmented_group"),
    }
    customers = spark.createDataFrame([("7",)], "customer_id string")
    price = spark.createDataFrame([("7", "BUDGET", D(2022, 3, 22), D(9999, 12, 31))],
                                  "customer_id string, price_segment string, valid_from date, valid_to date")
    life = spark.createDataFrame([], "customer_id string, lifestage string, valid_from date, valid_to date")
    profile = hi.profile_as_of(customers, price, life, intervals, D(2022, 3, 22)).collect()
    assert [(r["price_segment"], r["lifestage"], r["needs_group"]) for r in profile] == [("BUDGET", "NO SEGMENT", "X group")]
    two = snaps.unionByName(spark.createDataFrame([(7, "w", D(2022, 1, 4))], snaps.schema))
    profile = hi.profile_as_of(customers, price, life, hi.snapshots_to_intervals(two, names), D(2022, 3, 22))
    assert profile.count() == 2
