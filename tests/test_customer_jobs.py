"""Assortment tree, tier history, promotion repeats and profile index on small tables made up here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.operators import affinity, clustering, repeat, tier_history
from switchyard.sources.schemas import BASKET_LINES, PROMO_PLAN, TXN_LINES

D = dt.date


def sale(customer, article, day, district="D1", amount=5.0, division="1005"):
    return (customer, article, day, division, district, amount, 1.0, 1.0, dt.datetime(2022, 9, 1))


def slow_tree(bought: dict[str, set[str]]) -> list[tuple]:
    """Average linkage over clusters held as lists, distances from numpy's correlation."""
    customers = sorted(bought)
    names = sorted(set().union(*bought.values()))
    flags = {n: np.array([n in bought[c] for c in customers], float) for n in names}

    def apart(a: str, b: str) -> float:
        return 1.0 if flags[a].all() or flags[b].all() else 1 - np.corrcoef(flags[a], flags[b])[0, 1]

    clusters, steps = [[n] for n in names], []
    while len(clusters) > 1:
        found = [
            (round(np.mean([apart(x, y) for x in a for y in b]), 8), a[0], b[0])
            for i, a in enumerate(clusters)
            for b in clusters[i + 1 :]
        ]
        distance, left, right = min(found)
        a, b = (next(c for c in clusters if c[0] == n) for n in (left, right))
        clusters = sorted([*(c for c in clusters if c not in (a, b)), sorted(a + b)])
        steps.append((len(steps) + 1, left, right, distance, len(a) + len(b)))
    return steps


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    names = [f"N{i}" for i in range(8)]
    bought = {f"c{c}": {"ALL", *(n for i, n in enumerate(names) if rng.random() < 0.2 + 0.6 * ((c + i) % 3 == 0))} for c in range(30)}
    bought |= {f"d{c}": {"ALL", "TWIN A", "TWIN B", "TWIN C"} for c in range(4)}
    rows = [(c, a) for c, own in bought.items() for a in own] * 2 + [(None, "N1"), (None, "UNKNOWN")]
    sales = spark.createDataFrame(rows, "customer_id string, assortment string")
    tree = clustering.assortment_tree(clustering.buying_distances(clustering.common_buyers(sales)))
    got = [(r.step, r.left_name, r.right_name, round(r.distance, 8), r.n_assortments) for r in tree.orderBy("step").collect()]
    assert [g[:3] + g[4:] for g in got] == [s[:3] + s[4:] for s in slow_tree(bought)]
    assert [g[3] for g in got] == pytest.approx([s[3] for s in slow_tree(bought)], abs=1e-7)


def test_tree_of_one_assortment_has_no_merge(spark):
    sales = spark.createDataFrame([("c", "A"), ("d", "A")], "customer_id string, assortment string")
    for rows in (sales, sales.where("false")):
        assert clustering.assortment_tree(clustering.buying_distances(clustering.common_buyers(rows))).count() == 0


FIRST = D(2021, 6, 22)
ANCHORS = [FIRST + dt.timedelta(days=91 * i) for i in range(4)]


def test_runs_of_tiers_become_intervals(spark):
    tiers = {
        "stays": ["HEAVY"] * 4,
        "moves": ["LIGHT", "LIGHT", "HEAVY", "LIGHT"],
        "returns": ["LIGHT", None, "LIGHT", None],
    }
    rows = [(c, a, t, "B") for c, own in tiers.items() for a, t in zip(ANCHORS, own) if t]
    table = spark.createDataFrame(rows, "customer_id string, anchor date, tier_a string, tier_b string")
    again = table.union(table.where(F.col("anchor") == F.lit(ANCHORS[1])))  # one anchor loaded twice
    day, end = dt.timedelta(days=1), tier_history.OPEN_END
    expected = {
        ("stays", "HEAVY", FIRST, end),
        ("moves", "LIGHT", FIRST, ANCHORS[2] - day),
        ("moves", "HEAVY", ANCHORS[2], ANCHORS[3] - day),
        ("moves", "LIGHT", ANCHORS[3], end),
        ("returns", "LIGHT", FIRST, ANCHORS[1] - day),
        ("returns", "LIGHT", ANCHORS[2], ANCHORS[3] - day),
    }
    for source in (table, again):
        rows = tier_history.tier_intervals(source, ANCHORS[-1]).collect()
        assert len(rows) == len(expected)
        assert {(r.customer_id, r.tier_a, r.valid_from, r.valid_to) for r in rows} == expected


def test_rolling_windows_include_their_edge_days(spark):
    def line(customer, day, article="p", volume=1.0):
        given = {"customer_id": customer, "txn_date": day, "article_id": article, "volume": volume}
        given |= {"division": "1005", "amount": 1.0, "quantity": 1.0, "basket_id": "b", "product_number": f"{article}-EA"}
        return tuple(given.get(f.name) for f in BASKET_LINES.fields)

    year = dt.timedelta(days=364)
    rows = [
        line("first day", ANCHORS[1] - year + dt.timedelta(days=1)),
        line("day before", ANCHORS[0] - year),
        line("last day", ANCHORS[0], volume=2.5),
        line("last day", ANCHORS[0], volume=None),
        line("too late", ANCHORS[1] + dt.timedelta(days=1)),
        line("unlisted", ANCHORS[0], "x"),
        line("no tree", ANCHORS[0], "q", None),
    ]
    lines = spark.createDataFrame(rows, BASKET_LINES)
    listed = spark.createDataFrame([("p", "CHICKEN"), ("q", "OTHER")], "article_id string, assortment string")
    tree = spark.createDataFrame([("CHICKEN", "n", "Poultry")], "assortment string, node string, product_group string")
    found = tier_history.rolling_volumes(lines, listed, tree, "1005", ANCHORS[0], 2).collect()
    assert {(r.customer_id, r.anchor, r.volume_a, r.volume_b) for r in found} == {
        ("first day", ANCHORS[0], 1.0, 0.0),
        ("first day", ANCHORS[1], 1.0, 0.0),
        ("last day", ANCHORS[0], 2.5, 0.0),
        ("last day", ANCHORS[1], 2.5, 0.0),
        ("no tree", ANCHORS[0], 0.0, 0.0),
        ("no tree", ANCHORS[1], 0.0, 0.0),
    }


def test_purchases_on_the_edge_days_of_an_offer(spark):
    start, end, days = D(2022, 3, 2), D(2022, 3, 8), dt.timedelta
    offers = spark.createDataFrame(
        [(1, "a-EA", "a", "D1", start, end), (2, "z-EA", "z", "D1", start, end)],
        "offer_id long, product_number string, article_id string, district string, promo_start date, promo_end date",
    )
    other = {"product_number": "a-EA", "district": "D1", "promo_start": D(2022, 4, 1), "promo_end": D(2022, 4, 7), "promo_flag": 1}
    plan = spark.createDataFrame([tuple((other | x).get(f.name) for f in PROMO_PLAN.fields) for x in ({}, {"promo_flag": 0, "promo_end": D(2022, 5, 1)})], PROMO_PLAN)
    sales = [
        *[sale(c, "a", start) for c in ("old", "new", "again", "promoted", "late")],
        sale("new", "a", start),
        sale("old", "a", start - days(56)),
        sale("new", "a", start - days(57)),
        sale("again", "a", end + days(56)),
        sale("late", "a", end + days(57)),
        sale("promoted", "a", D(2022, 4, 7)),
        sale("elsewhere", "a", start, "D2"),
        sale("returned", "a", start, amount=-5.0),
        sale(None, "a", start),
        sale("after only", "a", end + days(1)),
    ]
    txns = spark.createDataFrame(sales, TXN_LINES)
    result = repeat.promo_repeat(txns, offers, repeat.offer_periods(offers, plan), "1005").orderBy("offer_id").collect()
    counts = [(r.n_buyers, r.n_new, r.n_repeat, r.n_full_price_repeat, r.repeat_rate) for r in result]
    assert counts == [(5, 4, 2, 1, 0.5), (0, 0, 0, 0, None)]


def test_repeated_history_rows_change_no_share(spark):
    customers = spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "customer_id string")
    groups = spark.createDataFrame([("1", "X"), ("2", "X"), ("3", "Y")], "customer_id string, tier string")
    spans = "valid_from date, valid_to date"
    always, over = (D(2020, 1, 1), D(2030, 1, 1)), (D(2020, 1, 1), D(2021, 1, 1))
    price = [("1", "BUDGET", *always), ("1", "PREMIUM", *always), ("2", "BUDGET", *always), ("4", "BUDGET", *over)]
    life = spark.createDataFrame([], f"customer_id string, lifestage string, {spans}")
    needs = spark.createDataFrame([(3, "Quick", *always)], "customer_id long, needs_group string, valid_after date, valid_to date")
    for rows in (price, price * 3):
        history = spark.createDataFrame(rows, f"customer_id string, price_segment string, {spans}")
        profile = affinity.customer_attributes(customers, history, life, needs, D(2022, 3, 22))
        index = {(r.tier, r.value): r for r in affinity.affinity_index(profile, groups, ["tier"]).where("dimension = 'price_segment'").collect()}
        found = {k: (r.n_customers, r.share, r.benchmark_share, r.affinity_index) for k, r in index.items()}
        assert found == {
            ("X", "BUDGET"): (2, 1.0, 0.5, 200.0),
            ("X", "PREMIUM"): (1, 0.5, 0.25, 200.0),
            ("Y", "NO SEGMENT"): (1, 1.0, 0.5, 200.0),
        }
