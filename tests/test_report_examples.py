"""Worked examples of reports that are empty on small sales tables; all rows are made up here."""

from __future__ import annotations

from decimal import Decimal

from switchyard.operators import segmentation as sg
from switchyard.operators import switching as sw


def test_large_inflows_are_ranked_within_their_node(spark):
    rows = [
        ("BREAST", "Chicken", "Poultry", "MINCE", "Beef", "Red meat", 30000),
        ("BREAST", "Chicken", "Poultry", "CHOPS", "Lamb", "Red meat", -5000),
        ("WINGS", "Chicken", "Poultry", "MINCE", "Beef", "Red meat", 40000),
        ("THIGH", "Chicken", "Poultry", "MINCE", "Beef", "Red meat", 20000),  # not above the limit
        ("DUCK", "Other birds", "Poultry", "MINCE", "Beef", "Red meat", 25000),
        ("DUCK", "Other birds", "Poultry", "WINGS", "Chicken", "Poultry", 20001),
        ("MINCE", "Beef", "Red meat", "WINGS", "Chicken", "Poultry", 90000),
        ("WINGS", "Chicken", "Poultry", "TOFU", "Soy", "Plant based", 90000),
    ]
    names = [f"{end}_{c} string" for end in ("target", "source") for c in ("assortment", "node", "product_group")]
    flows = spark.createDataFrame([(*r[:6], Decimal(r[6])) for r in rows], f"{', '.join(names)}, _net decimal(28,9)")
    found = {(r.source_group, r.target_assortment): (r.net_flow, r.rank_in_node) for r in sw.top_switch_in(flows).collect()}
    assert found == {
        ("Red meat", "WINGS"): (40000.0, 1),
        ("Red meat", "BREAST"): (25000.0, 2),
        ("Red meat", "DUCK"): (25000.0, 1),
        ("Poultry", "DUCK"): (20001.0, 1),
    }


def test_sample_takes_the_first_unsegmented_customers(spark):
    rows = [(f"{i:02}", "LY", "NO SEGMENT" if i % 2 else "HIGH") for i in range(30)]
    segments = spark.createDataFrame(rows, "customer_id string, year string, segment string")
    assert [r.customer_id for r in sg.unsegmented_sample(segments).collect()] == [f"{i:02}" for i in range(1, 20, 2)]


def test_consumer_types_of_the_whole_grid(spark):
    expected = {
        (0.1, 0.1): ("OCCASIONAL CONSUMERS", "LOW RED MEAT"),
        (0.1, 0.5): ("MEDIUM RED MEAT CONSUMERS", "MEDIUM RED MEAT"),
        (0.1, 0.9): ("HEAVY RED MEAT CONSUMERS", "HEAVY RED MEAT"),
        (0.5, 0.1): ("MEDIUM POULTRY CONSUMERS", "LOW RED MEAT"),
        (0.9, 0.1): ("HEAVY POULTRY CONSUMERS", "LOW RED MEAT"),
        (0.5, 0.5): ("MEDIUM RED MEAT - MEDIUM HIGH POULTRY CONSUMER", "MEDIUM RED MEAT"),
        (0.75, 0.9): ("HEAVY RED MEAT - MEDIUM HIGH POULTRY CONSUMER", "HEAVY RED MEAT"),
        (0.75, 0.1): ("NO SEGMENT", None),
    }
    tiers = spark.createDataFrame([(f"{a}|{b}", "LY", a, b) for a, b in expected], "customer_id string, year string, p_a double, p_b double")
    found = {tuple(map(float, r.customer_id.split("|"))): (r.consumer_type, r.coarse) for r in sg.consumer_type_grid(tiers).collect()}
    assert found == expected


def test_trace_of_one_customer(spark):
    day = "date '2021-08-04'"
    rows = [("b", "X", "Y", 2.0), ("b", "Y", "X", -2.0), ("b", "X", "P-On Promo week", 1.0), ("b", "Z", "P-On Promo week", 3.0), ("a", "X", "Y", 0.0), (None, "X", None, 0.0)]
    pairs = spark.createDataFrame(rows, "customer_id string, target_assortment string, source_assortment string, flow double")
    trace = sw.customer_switching_trace(pairs.selectExpr("*", f"{day} as launch_date")).collect()
    assert {(r.customer_id, r.target_assortment, r.source_assortment, r.flow) for r in trace} == {
        ("b", "X", "Y", 2.0),
        ("b", "Y", "X", -2.0),
        ("b", "Z", None, 0.0),
    }
