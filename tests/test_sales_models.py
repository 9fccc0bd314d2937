"""Basket rules and price elasticity against brute force, over sales made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from switchyard.operators import baskets, elasticity
from switchyard.operators.forecast import purchase_habits, upgrade_forecast


def test_rules_of_sets_of_any_size(spark):
    rng = random.Random(4)
    held = [sorted({rng.choice("ABCDEF") for _ in range(rng.randint(0, 5))}) for _ in range(150)]
    rows = [(f"b{i}", item) for i, own in enumerate(held) for item in [*own, *own[:1], None]]
    rules = baskets.basket_rules(baskets.basket_items(spark.createDataFrame(rows, "basket_id string, assortment string")), 15)
    count = {
        s: sum(set(s) <= set(own) for own in held) for n in range(1, 7) for s in itertools.combinations("ABCDEF", n)
    }
    expected = {}
    for items, n in count.items():
        if len(items) > 1 and n * 15 >= len(held):
            for item in items:
                rest = tuple(x for x in items if x != item)
                confidence = n / count[rest]
                expected[" + ".join(rest), item] = (len(items), n, n / 150, confidence, confidence * 150 / count[item,])
    found = {(r.antecedent, r.consequent): tuple(r)[2:] for r in rules.collect()}
    assert found.keys() == expected.keys() and any(v[0] > 2 for v in expected.values())
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_elasticity_equals_a_fit_with_all_levels(spark):
    """A third of the weeks are missing at random; one assortment's price never moves."""
    rng, first, cells, rows = np.random.default_rng(6), dt.date(2021, 8, 4), [], []
    for article, district, week in itertools.product("abcde", ("D1", "D2", "D3"), range(12)):
        if rng.random() < 0.33:
            continue
        price = np.exp(rng.normal(2, 0.2) + week / 50)
        volume = np.exp(rng.normal(0, 0.1) + ord(article) / 30 + week / 9) * price**-1.7
        cells.append((article + district, week, np.log(price), np.log(volume)))
        for assortment, p in (("MOVES", price), ("STAYS", 5.0)):
            for part in (0.25, 0.75):  # two lines of one cell
                day = first + dt.timedelta(days=7 * week + int(6 * part))
                rows.append((assortment, assortment[0] + article, district, day, float(part * volume * p), float(part * volume)))
    rows.append(("STAYS", "Sa", "D1", first, 3.0, None))
    schema = "assortment string, article_id string, district string, txn_date date, amount double, volume double"
    found = {r.assortment: r for r in elasticity.price_elasticity(elasticity.weekly_prices(spark.createDataFrame(rows, schema), first)).collect()}

    pairs, weeks = sorted({c[0] for c in cells}), range(12)
    levels = np.array([[*(c[0] == p for p in pairs), *(c[1] == w for w in weeks)] for c in cells], float)
    price, volume = np.array([c[2] for c in cells]), np.array([c[3] for c in cells])
    left = price - levels @ np.linalg.lstsq(levels, price)[0]
    slope = np.linalg.lstsq(np.column_stack([levels, price]), volume)[0][-1]
    assert (found["MOVES"].elasticity, found["MOVES"].price_spread) == pytest.approx((slope, np.sqrt(np.mean(left**2))))
    assert found["MOVES"].n_cells == found["STAYS"].n_cells == len(cells)
    assert found["STAYS"].elasticity is None


def test_habits_count_baskets_without_repeating_lines(spark):
    day = dt.date(2022, 9, 20)
    rows = [
        ("a", "TY", "b1", "POULTRY", day, 1.5),
        ("a", "TY", "b1", "POULTRY", day, 0.5),
        ("a", "TY", "b1", "RED MEAT", day, 9.0),
        ("a", "TY", "b2", "POULTRY", day - dt.timedelta(days=100), 3.0),
        ("a", "TY", "b3", "RED MEAT", day, 9.0),
        ("a", "TY", None, "POULTRY", day - dt.timedelta(days=200), -4.0),
        ("b", "LY", "b1", None, day - dt.timedelta(days=400), None),
    ]
    schema = "customer_id string, year string, basket_id string, category string, txn_date date, volume double"
    habits = purchase_habits(spark.createDataFrame(rows, schema), day)
    found = {r.customer_id: tuple(r)[2:] for r in habits.collect()}
    assert found["a"] == pytest.approx((*np.log1p([5.0, 5.0, 2.0, 2.0, 3.0]), 0.0))
    assert found["b"] == pytest.approx((0, 0, 0, 0, np.log1p(1.0), 1.0))
    assert "Expand" not in habits._jdf.queryExecution().toString()


def test_forecasts_learn_from_others_only(spark):
    """Customers whose poultry share decides whether they move up, but for some noise."""
    rng = np.random.default_rng(8)
    rows = [(f"{i:03}", "LY", float(x), int(x + rng.normal(0, 0.3) > 0.5)) for i, x in enumerate(rng.random(300))]
    rows += [("900", "TY", 0.95, None), ("901", "TY", 0.05, None)]
    schema = "customer_id string, year string, p_a double, a_up long"

    def forecast(rows):
        return {(r.customer_id, r.year): r.up_probability for r in upgrade_forecast(spark.createDataFrame(rows, schema)).collect()}

    found = forecast(rows)
    assert len(found) == len(rows) and all(0 < p < 1 for p in found.values())
    assert found["900", "TY"] > 0.7 > 0.3 > found["901", "TY"]
    loss = -np.mean([np.log(found[c, y] if up else 1 - found[c, y]) for c, y, _, up in rows[:300]])
    assert loss < 0.55
    other = forecast([(*rows[0][:3], 1 - rows[0][3]), *rows[1:]])
    assert other["000", "LY"] == pytest.approx(found["000", "LY"], abs=2e-6) and other != found
    assert set(forecast([(c, y, x, 0) for c, y, x, _ in rows[:20]]).values()) <= {1 / n for n in range(10, 25)} | {round(1 / n, 6) for n in range(10, 25)}
