"""The order of an assortment's articles against choosing them one by one, over sales made up here."""

from __future__ import annotations

import random

import pytest

from switchyard.operators import reach
from switchyard.plans import yearly


def chosen_one_by_one(buyers: dict[str, set]) -> list[tuple]:
    everyone, reached, rows, left = set().union(*buyers.values()), set(), [], dict(buyers)
    while left:
        name = min(left, key=lambda a: (-len(left[a] - reached), a))
        new = left.pop(name) - reached
        reached |= new
        others = set().union(*(b for a, b in buyers.items() if a != name))
        rows.append((name, len(rows) + 1, len(buyers[name]), len(new), len(reached) / len(everyone), len(buyers[name] - others)))
    return rows


@pytest.mark.parametrize("leading", [1, 3, 16])
def test_order_equals_choosing_one_by_one(spark, leading):
    """Many ties, an article that all buy, one assortment of one article, repeated lines and lines without a customer."""
    rng, buyers = random.Random(leading), {"ONE": {"z": {"c1"}}}
    for assortment, size in (("LARGE", 17), ("SMALL", 4)):
        own = {f"{assortment[0]}{i}": {f"c{rng.randrange(60)}" for _ in range(rng.randint(1, 9))} for i in range(size)}
        buyers[assortment] = own
    buyers["SMALL"]["S9"] = set().union(*buyers["SMALL"].values())
    rows = [(c, name, a) for name, own in buyers.items() for a, who in own.items() for c in who]
    rows += rows[:20] + [(None, "LARGE", "L0"), (None, "NOBODY", "n")]
    ranges = reach.customer_ranges(spark.createDataFrame(rows, "customer_id string, assortment string, article_id string"))
    found = reach.range_reach(ranges, reach.added_customers(ranges, leading)).orderBy("assortment", "step").collect()
    expected = [(name, *row) for name in sorted(buyers) for row in chosen_one_by_one(buyers[name])]
    assert [tuple(r) for r in found] == expected


def test_no_sales(spark):
    ranges = reach.customer_ranges(spark.createDataFrame([], "customer_id string, assortment string, article_id string"))
    assert reach.range_reach(ranges, reach.added_customers(ranges)).collect() == []


def test_job_on_odd_tables(spark, odd_dir, tmp_path):
    found = yearly.range_reach_job(spark, odd_dir, str(tmp_path / "out")).collect()
    last = {}
    for r in sorted(found, key=lambda r: (r.assortment, r.step)):
        assert 0 <= r.n_only <= r.n_added <= r.n_buyers
        last[r.assortment] = r.reach
    assert found and set(last.values()) == {1.0}
    assert sorted(found) == sorted(yearly.range_reach_job(spark, odd_dir, str(tmp_path / "out")).collect())
