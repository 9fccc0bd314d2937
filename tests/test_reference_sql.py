"""Every exact query equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from switchyard.plans import checks, loading, promo, promo_sql, segments, segments_sql, yearly, yearly_sql
from tests.compare import compare, duckdb_over

QUERIES = {}
for module in (yearly, promo, segments, checks, loading):
    for name in dir(module):
        QUERIES.setdefault(name, getattr(module, name))

ORACLES = {**yearly_sql.ORACLES, **promo_sql.ORACLES, **segments_sql.ORACLES}

# The core of each analysis, also run on the tables with NULLs and repeats.
CORE = [
    "classify_customers",
    "decompose_change",
    "label_pairs",
    "gain_loss_yearly_job",
    "node_gain_loss_bridge",
    "promo_pre_post_volume",
    "promo_switching_pairs",
    "depth_correlation_by_family",
    "offer_depth_bands",
    "promo_switching_job",
    "rank_customers",
    "customer_segments",
    "segmentation_yearly_job",
    "segment_profile_job",
    "snapshots_to_intervals",
    "history_interval_check",
    "sales_line_ingest",
    "basket_line_ingest",
    "daily_sales_upsert",
]


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, small_dir, name):
    problems = compare(QUERIES[name](spark, small_dir), duckdb_over(small_dir), ORACLES[name])
    assert not problems, problems


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    problems = compare(QUERIES[name](spark, odd_dir), duckdb_over(odd_dir), ORACLES[name])
    assert not problems, problems
