"""The spread-out sweep equals a brute-force check, however a large group is split."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from switchyard.functions.sweep import prior_max_and_next
from switchyard.operators.checks import interval_issues
from switchyard.operators.history import snapshots_to_intervals


def _intervals(seed: int) -> list[tuple]:
    """Made-up histories: one customer with most of the rows, a few small
    ones, repeated rows, empty intervals and intervals that only touch."""
    rng = random.Random(seed)
    base = dt.date(2020, 1, 1)
    rows = []
    for customer, n in (("hot", 400), ("a", 3), ("b", 1), ("c", 6)):
        for i in range(n):
            start = base + dt.timedelta(days=rng.randrange(0, 3000))
            length = rng.choice([-2, 0, 0, 1, 5, 30])
            rows.append((customer, rng.choice(["P1", "P2"]), start, start + dt.timedelta(days=length)))
    rows.append(rows[0])
    rows.append(("d", "P1", base, base + dt.timedelta(days=9)))
    rows.append(("d", "P2", base + dt.timedelta(days=10), base + dt.timedelta(days=19)))
    return rows


def _brute_force_issues(rows: list[tuple]) -> set[tuple]:
    distinct = set(rows)
    out = set()
    for c, s, f, t in distinct:
        if f > t:
            out.add((c, s, f, t, "empty"))
            continue
        for c2, s2, f2, t2 in distinct:
            if c2 == c and (s2, f2, t2) != (s, f, t) and f2 <= t2 and f2 <= t and f <= t2:
                out.add((c, s, f, t, "overlap"))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_interval_issues_match_brute_force(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = _intervals(partitions)
        df = spark.createDataFrame(rows, "customer_id string, price_segment string, valid_from date, valid_to date")
        got = {
            (r["customer_id"], r["segment"], r["valid_from"], r["valid_to"], r["issue"])
            for r in interval_issues(df, "price_segment", "price_segment").collect()
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == _brute_force_issues(rows)


def test_snapshot_ends_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.date(2021, 1, 1)
    rows = [(1, rng.choice(["N1", "N2", "N3"]), base + dt.timedelta(days=rng.randrange(0, 900))) for _ in range(300)]
    rows += [(2, "N1", base), (2, "N2", base), (3, "N1", base)]
    df = spark.createDataFrame(rows, "customer_id long, needs_code string, snapshot_date date")
    names = spark.createDataFrame([("super", "N1", "Group one")], "banner string, needs_code string, needs_group string")
    got = {
        (r["customer_id"], r["needs_code"], r["valid_after"]): r["valid_to"]
        for r in snapshots_to_intervals(df, names).collect()
    }
    want = {}
    for c, code, d in set(rows):
        later = [d2 for c2, _, d2 in rows if c2 == c and d2 > d]
        want[(c, code, d)] = min(later) if later else d + dt.timedelta(days=100_000)
    assert got == want


def test_sweep_across_many_partitions(spark):
    rows = [("g", i, (i * 37) % 101) for i in range(200)] + [("h", 0, 5)]
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    got = {
        (r["g"], r["pos"]): (r["prior_max"], r["next_pos"])
        for r in prior_max_and_next(df, ["g"], ["pos"], "v", "pos", "prior_max", "next_pos", num_partitions=16).collect()
    }
    want = {}
    for g in ("g", "h"):
        mine = sorted((p, v) for gg, p, v in rows if gg == g)
        for i, (p, _) in enumerate(mine):
            prior = max((v for _, v in mine[:i]), default=None)
            nxt = mine[i + 1][0] if i + 1 < len(mine) else None
            want[(g, p)] = (prior, nxt)
    assert got == want
