"""Properties that hold for any input, checked on seeded random data."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from switchyard.operators import decompose as dc
from switchyard.operators import lifecycle as lc
from switchyard.operators import switching as sw
from tests.test_worked_examples import PRE_POST

ASSORTMENTS = ["A", "B", "C", "D", "E"]


@pytest.fixture(scope="module")
def random_scopes(spark):
    rng = random.Random(7)
    rows = []
    for c in range(300):
        customer = None if c == 0 else f"r{c:04d}"
        for a in rng.sample(ASSORTMENTS, rng.randint(1, 5)):
            pre = rng.choice([0.0, 0.0, round(rng.uniform(0.1, 9), 3)])
            post = rng.choice([0.0, round(rng.uniform(0.1, 9), 3)])
            rows.append(("PROTEIN UNIVERSE", customer, a, dt.date(2021, 8, 4), pre, post))
    classified = lc.classify_customers(spark.createDataFrame(rows, PRE_POST))
    decomposed = dc.decompose_change(classified)
    return classified, decomposed, sw.switching_pairs(decomposed)


def test_gain_sums_to_total_and_switch_to_zero(random_scopes):
    _, decomposed, _ = random_scopes
    gain, switch, total = defaultdict(float), defaultdict(float), {}
    for r in decomposed.collect():
        gain[r["customer_id"]] += r["gain"]
        switch[r["customer_id"]] += r["switch"]
        total[r["customer_id"]] = r["total_change"]
    for c in total:
        assert gain[c] == pytest.approx(total[c], abs=1e-6)
        assert switch[c] == pytest.approx(0.0, abs=1e-6)


def test_flows_are_antisymmetric_and_add_up_to_switch(random_scopes):
    _, decomposed, pairs = random_scopes
    flow = {(r["customer_id"], r["target_assortment"], r["source_assortment"]): r["flow"] for r in pairs.collect()}
    for (c, t, s), f in flow.items():
        if s is not None:
            assert flow[(c, s, t)] == -f
    into = defaultdict(float)
    for (c, t, s), f in flow.items():
        into[(c, t)] += f
    for r in decomposed.collect():
        if r["customer_id"] is not None:
            assert into[(r["customer_id"], r["assortment"])] == pytest.approx(r["switch"], abs=1e-6)


def test_node_matrix_diagonal_is_zero(random_scopes, spark):
    _, _, pairs = random_scopes
    hierarchy = spark.createDataFrame(
        [("A", "n1", "Poultry"), ("B", "n1", "Poultry"), ("C", "n2", "Red meat"), ("D", "n2", None)],
        "assortment string, node string, product_group string",
    )
    matrix = sw.node_switching_matrix(sw.flow_sums(pairs, hierarchy))
    for r in matrix.collect():
        same = (r["target_node"], r["target_product_group"]) == (r["source_node"], r["source_product_group"])
        if same and r["target_node"] != "Other":
            assert r["net_flow"] == pytest.approx(0.0, abs=1e-9)


def test_matrices_from_pairs_equal_sums_of_labelled_pairs(random_scopes, spark):
    _, _, pairs = random_scopes
    hierarchy = spark.createDataFrame(
        [("A", "n1", "Poultry"), ("B", "n1", "Poultry"), ("C", "n2", "Red meat"), ("D", "n2", None)],
        "assortment string, node string, product_group string",
    )
    labelled = sw.label_pairs(pairs, hierarchy).collect()
    keys = ["target_node", "target_product_group", "source_node", "source_product_group"]
    want = defaultdict(float)
    for r in labelled:
        want[tuple(r[k] for k in keys)] += r["flow"]
    got = {tuple(r[k] for k in keys): r["net_flow"] for r in sw.node_switching_matrix(sw.flow_sums(pairs, hierarchy)).collect()}
    # each flow is summed rounded to nine places, so many rows may drift by a few 1e-9
    assert got == pytest.approx(dict(want), abs=1e-7)
    from_labelled = sw.assortment_switching_matrix(sw.flow_sums(sw.label_pairs(pairs, hierarchy), hierarchy))
    from_pairs = sw.assortment_switching_matrix(sw.flow_sums(pairs, hierarchy))
    assert {tuple(r) for r in from_labelled.collect()} == {tuple(r) for r in from_pairs.collect()}
