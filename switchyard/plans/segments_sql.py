"""Reference SQL (DuckDB) for segmentation, data checks and loading.

Ranks are plain window functions over each year here; the library computes
the same numbers with a distributed ranking, so these queries check it.
"""

from __future__ import annotations

from switchyard.plans.yearly_sql import YEARLY_STEPS

SEGMENT_STEPS = """
WITH base AS (
    SELECT b.basket_id, b.txn_date, b.site_id, b.customer_id, b.product_number, b.department_desc, b.category_desc,
           b.subcategory_desc, h.assortment, h.node, b.segment_desc, b.article_desc, b.promo_week_end,
           b.price_segment, b.lifestage, b.needs,
           CASE WHEN h.product_group IS NULL THEN 'Other'
                WHEN h.product_group = 'Poultry' THEN 'POULTRY'
                WHEN h.product_group = 'Red meat' THEN 'RED MEAT'
                ELSE h.product_group END AS category,
           CASE WHEN b.txn_date BETWEEN DATE '2021-09-20' AND DATE '2022-03-22' THEN 'L26W'
                WHEN b.txn_date BETWEEN DATE '2022-03-21' AND DATE '2022-09-20' THEN 'R26W'
                ELSE 'LY' END AS half_year,
           CASE WHEN b.txn_date BETWEEN DATE '2020-09-21' AND DATE '2021-09-21' THEN 'LY'
                WHEN b.txn_date BETWEEN DATE '2021-09-20' AND DATE '2022-09-20' THEN 'TY'
                ELSE 'ERROR' END AS year,
           CAST(SUM(CAST(b.amount AS DECIMAL(28,9))) AS DOUBLE) AS amount,
           CAST(SUM(CAST(b.volume AS DECIMAL(28,9))) AS DOUBLE) AS volume,
           CAST(SUM(CAST(b.quantity AS DECIMAL(28,9))) AS DOUBLE) AS quantity
    FROM basket_lines b
    JOIN article_assortment a ON b.article_id = a.article_id
    LEFT JOIN assortment_hierarchy h ON a.assortment = h.assortment
    WHERE b.customer_id IS NOT NULL AND b.division = '1005' AND b.amount > 0 AND b.quantity > 0
      AND b.txn_date BETWEEN DATE '2020-09-21' AND DATE '2022-09-20'
    GROUP BY ALL
),
category_pivot AS (
    SELECT customer_id, year,
           CAST(SUM(CAST(CASE WHEN category = 'POULTRY' THEN volume ELSE 0.0::DOUBLE END AS DECIMAL(28,9))) AS DOUBLE) AS volume_a,
           CAST(SUM(CAST(CASE WHEN category = 'RED MEAT' THEN volume ELSE 0.0::DOUBLE END AS DECIMAL(28,9))) AS DOUBLE) AS volume_b,
           CAST(SUM(CAST(amount AS DECIMAL(28,9))) AS DOUBLE) AS sales,
           CAST(SUM(CAST(CASE WHEN category = 'POULTRY' THEN amount ELSE 0.0::DOUBLE END AS DECIMAL(28,9))) AS DOUBLE) AS sales_a,
           CAST(SUM(CAST(CASE WHEN category = 'RED MEAT' THEN amount ELSE 0.0::DOUBLE END AS DECIMAL(28,9))) AS DOUBLE) AS sales_b
    FROM base GROUP BY customer_id, year
),
ranked AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY year ORDER BY volume_a NULLS FIRST, customer_id) AS BIGINT) AS rn_a,
           CAST(rank() OVER (PARTITION BY year ORDER BY volume_a NULLS FIRST) AS BIGINT) AS rank_a,
           CAST(row_number() OVER (PARTITION BY year ORDER BY volume_b NULLS FIRST, customer_id) AS BIGINT) AS rn_b,
           CAST(rank() OVER (PARTITION BY year ORDER BY volume_b NULLS FIRST) AS BIGINT) AS rank_b,
           CAST(count(*) OVER (PARTITION BY year) AS BIGINT) AS n_customers
    FROM category_pivot
),
pct AS (
    SELECT *, CAST(rn_a AS DOUBLE) / n_customers AS p_a, CAST(rn_b AS DOUBLE) / n_customers AS p_b FROM ranked
),
tiers AS (
    SELECT customer_id, year, p_a, p_b,
           CASE WHEN p_a < 0.5e0 THEN 'LIGHT POULTRY' WHEN p_a < 0.8e0 THEN 'MEDIUM POULTRY'
                WHEN p_a <= 1 THEN 'HEAVY POULTRY' ELSE 'ERROR' END AS tier_a,
           CASE WHEN p_b < 0.5e0 THEN 'LIGHT RED MEAT' WHEN p_b < 0.8e0 THEN 'MEDIUM RED MEAT'
                WHEN p_b <= 1 THEN 'HEAVY RED MEAT' ELSE 'ERROR' END AS tier_b,
           CAST(CASE WHEN p_a < 0.5e0 THEN 1 WHEN p_a < 0.8e0 THEN 2 WHEN p_a <= 1 THEN 3 END AS BIGINT) AS grade_a,
           CAST(CASE WHEN p_b < 0.5e0 THEN 1 WHEN p_b < 0.8e0 THEN 2 WHEN p_b <= 1 THEN 3 END AS BIGINT) AS grade_b,
           CASE WHEN p_b < 0.25e0 THEN 'OCCASION RED' WHEN p_b < 0.75e0 THEN 'MEDIUM RED'
                WHEN p_b <= 1 THEN 'HEAVY RED' ELSE 'ERROR' END AS occasion_b
    FROM pct
),
levels AS (
    SELECT customer_id, year,
           CASE WHEN p_a < 0.25e0 THEN 'LOW' WHEN p_a >= 0.25e0 AND p_a < 0.75e0 THEN 'MEDIUM'
                WHEN p_a > 0.75e0 THEN 'HIGH' END AS la,
           CASE WHEN p_b < 0.25e0 THEN 'LOW' WHEN p_b >= 0.25e0 AND p_b < 0.75e0 THEN 'MEDIUM'
                WHEN p_b > 0.75e0 THEN 'HIGH' END AS lb,
           CASE WHEN p_a < 0.25e0 THEN 'LOW' WHEN p_a >= 0.25e0 AND p_a < 0.75e0 THEN 'MEDIUM'
                WHEN p_a >= 0.75e0 THEN 'HIGH' END AS la_closed,
           CASE WHEN p_b < 0.25e0 THEN 'LOW' WHEN p_b >= 0.25e0 AND p_b < 0.75e0 THEN 'MEDIUM'
                WHEN p_b >= 0.75e0 THEN 'HIGH' END AS lb_closed
    FROM pct
),
grid AS (
    SELECT customer_id, year,
           CASE WHEN la IS NULL OR lb IS NULL THEN 'NO SEGMENT'
                WHEN la = 'LOW' AND lb = 'LOW' THEN 'OCCASIONAL CONSUMERS'
                ELSE lb || ' RED MEAT - ' || la || ' POULTRY' END AS segment,
           CASE WHEN la_closed IS NULL OR lb_closed IS NULL THEN 'NO SEGMENT'
                WHEN la_closed = 'LOW' AND lb_closed = 'LOW' THEN 'OCCASIONAL CONSUMERS'
                ELSE lb_closed || ' RED MEAT - ' || la_closed || ' POULTRY' END AS segment_closed
    FROM levels
),
segments AS (
    SELECT DISTINCT t.customer_id, t.year, t.tier_a, t.tier_b, t.grade_a, t.grade_b, g.segment, p.volume_a, p.volume_b
    FROM tiers t JOIN grid g USING (customer_id, year) JOIN category_pivot p USING (customer_id, year)
),
ly AS (SELECT * FROM segments WHERE year = 'LY' AND segment <> 'NO SEGMENT'),
ty AS (SELECT * FROM segments WHERE year = 'TY' AND segment <> 'NO SEGMENT'),
movements AS (
    SELECT ly.customer_id, ly.tier_a AS tier_a_before, ly.tier_b AS tier_b_before, ly.grade_a AS grade_a_before,
           ly.grade_b AS grade_b_before, ty.volume_a AS volume_a_after, ty.volume_b AS volume_b_after,
           CAST(CASE WHEN ty.grade_a > ly.grade_a THEN 1 ELSE 0 END AS BIGINT) AS a_up,
           CAST(CASE WHEN ty.grade_b < ly.grade_b THEN 1 ELSE 0 END AS BIGINT) AS b_down
    FROM ly JOIN ty ON ly.customer_id = ty.customer_id
),
snapshot_dates AS (SELECT DISTINCT customer_id, needs_code, snapshot_date FROM needs_snapshots),
intervals AS (
    SELECT s.customer_id, s.needs_code, s.snapshot_date AS valid_after,
           coalesce((SELECT min(o.snapshot_date) FROM snapshot_dates o
                     WHERE o.customer_id = s.customer_id AND o.snapshot_date > s.snapshot_date),
                    s.snapshot_date + 100000) AS valid_to,
           coalesce(n.needs_group, 'Unsegmented_group') AS needs_group
    FROM snapshot_dates s
    LEFT JOIN (SELECT DISTINCT needs_code, needs_group FROM needs_names WHERE banner = 'super') n
           ON s.needs_code = n.needs_code
)
"""


def _rates(condition: str) -> str:
    return SEGMENT_STEPS + f"""
, cells AS (
    SELECT tier_a_before, tier_b_before, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers,
           CAST(count(DISTINCT CASE WHEN {condition} THEN customer_id END) AS BIGINT) AS n_up
    FROM movements GROUP BY ALL
)
SELECT tier_a_before, tier_b_before, n_customers, n_up, CAST(n_up AS DOUBLE) / n_customers AS up_rate,
       CAST(n_up AS DOUBLE) / SUM(n_customers) OVER () AS up_share
FROM cells
"""


BASKET_BASE_SQL = SEGMENT_STEPS + "SELECT * FROM base"

TAG_PERIODS_SQL = """
SELECT basket_id, txn_date,
       CASE WHEN txn_date BETWEEN DATE '2021-09-20' AND DATE '2022-03-22' THEN 'L26W'
            WHEN txn_date BETWEEN DATE '2022-03-21' AND DATE '2022-09-20' THEN 'R26W'
            ELSE 'LY' END AS half_year,
       CASE WHEN txn_date BETWEEN DATE '2020-09-21' AND DATE '2021-09-21' THEN 'LY'
            WHEN txn_date BETWEEN DATE '2021-09-20' AND DATE '2022-09-20' THEN 'TY'
            ELSE 'ERROR' END AS year
FROM basket_lines
"""

PERIOD_CATEGORY_VOLUME_SQL = SEGMENT_STEPS + """
SELECT year, category, CAST(SUM(CAST(volume AS DECIMAL(28,9))) AS DOUBLE) AS volume FROM base GROUP BY ALL
"""

PERIOD_CATEGORY_SALES_SQL = SEGMENT_STEPS + """
SELECT year, category, CAST(SUM(CAST(amount AS DECIMAL(28,9))) AS DOUBLE) AS amount FROM base GROUP BY ALL
"""

CUSTOMER_CATEGORY_PIVOT_SQL = SEGMENT_STEPS + "SELECT * FROM category_pivot"

RANK_CUSTOMERS_SQL = SEGMENT_STEPS + "SELECT * FROM ranked"

BUYER_AVERAGE_SQL = SEGMENT_STEPS + """
SELECT year, CAST(SUM(CAST(volume_b AS DECIMAL(28,9))) AS DOUBLE) / count(volume_b) AS mean_volume,
       CAST(count(*) AS BIGINT) AS n_buyers
FROM ranked WHERE volume_b > 0 GROUP BY year
"""

PERCENTILE_TIERS_SQL = SEGMENT_STEPS + "SELECT * FROM tiers"

SEGMENT_GRID_SQL = SEGMENT_STEPS + "SELECT customer_id, year, segment FROM grid"

SEGMENT_GRID_CLOSE_GAP_SQL = SEGMENT_STEPS + "SELECT customer_id, year, segment_closed AS segment FROM grid"

VOLUME_BANDS_SQL = SEGMENT_STEPS + """
SELECT customer_id, year,
       CASE WHEN volume_a <= 0 THEN '0.<= 0' WHEN volume_a <= 1.5e0 THEN '1. <=1.5' WHEN volume_a <= 5 THEN '2. <=5'
            WHEN volume_a <= 10 THEN '3. <=10' WHEN volume_a > 10 THEN '4. >10' ELSE 'ERROR' END AS band_a,
       CASE WHEN volume_b <= 0 THEN '0.<= 0' WHEN volume_b <= 1.5e0 THEN '1. <=1.5' WHEN volume_b <= 5 THEN '2. <=5'
            WHEN volume_b <= 10 THEN '3. <=10' WHEN volume_b > 10 THEN '4. >10' ELSE 'ERROR' END AS band_b
FROM category_pivot
"""

CUSTOMER_SEGMENTS_SQL = SEGMENT_STEPS + "SELECT * FROM segments"

TIER_THRESHOLDS_SQL = SEGMENT_STEPS + """
SELECT axis, year, grade, min(v) AS min_volume, max(v) AS max_volume,
       CAST(SUM(CAST(volume_b AS DECIMAL(28,9))) AS DOUBLE) / count(volume_b) AS mean_volume_b
FROM (SELECT 'A' AS axis, year, grade_a AS grade, volume_a AS v, volume_b FROM segments
      UNION ALL
      SELECT 'B', year, grade_b, volume_b, volume_b FROM segments)
GROUP BY axis, year, grade
"""

SEGMENT_SIZES_SQL = SEGMENT_STEPS + """
SELECT breakdown, year, segment, tier_a, tier_b, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM (SELECT 'all' AS breakdown, year, NULL::VARCHAR AS segment, NULL::VARCHAR AS tier_a, NULL::VARCHAR AS tier_b,
             customer_id FROM segments
      UNION ALL SELECT 'segment', year, segment, NULL, NULL, customer_id FROM segments
      UNION ALL SELECT 'tier_a', year, NULL, tier_a, NULL, customer_id FROM segments
      UNION ALL SELECT 'tier_a_tier_b', year, NULL, tier_a, tier_b, customer_id FROM segments)
GROUP BY ALL
"""

CUSTOMER_PERCENTILE_LOOKUP_SQL = SEGMENT_STEPS + """
SELECT customer_id, year, volume_a, volume_b, sales, sales_a, sales_b, rn_a, rank_a, rn_b, rank_b, n_customers,
       CAST(rank_a AS DOUBLE) / n_customers AS pr_a, CAST(rank_b AS DOUBLE) / n_customers AS pr_b
FROM ranked
WHERE year = 'LY' AND customer_id = (SELECT min(customer_id) FROM ranked WHERE year = 'LY')
"""

SEGMENT_CROSSCHECK_SQL = SEGMENT_STEPS + """
SELECT year,
       CASE WHEN segment LIKE '%MEDIUM RED MEAT%' THEN 'MEDIUM RED MEAT'
            WHEN segment LIKE '%HEAVY RED MEAT%' THEN 'HEAVY RED MEAT'
            WHEN segment LIKE '%OCCASION%' OR segment IN ('MEDIUM POULTRY CONSUMERS', 'HEAVY POULTRY CONSUMERS')
                THEN 'LOW RED MEAT' END AS coarse,
       tier_b, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM segments GROUP BY ALL
"""

ZERO_VOLUME_CUSTOMERS_SQL = SEGMENT_STEPS + """
SELECT year, axis, CAST(SUM(CASE WHEN v = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_zero,
       CAST(count(*) AS BIGINT) AS n_customers
FROM (SELECT year, 'A' AS axis, volume_a AS v FROM ranked UNION ALL SELECT year, 'B', volume_b FROM ranked)
GROUP BY year, axis
"""

SEGMENT_TRANSITIONS_SQL = SEGMENT_STEPS + """
SELECT ly.customer_id, ly.segment AS segment_before, ty.segment AS segment_after
FROM ly JOIN ty ON ly.customer_id = ty.customer_id
"""

SEGMENT_MIGRATION_SQL = SEGMENT_STEPS + """
SELECT segment_before, segment_after, n_customers,
       CAST(n_customers AS DOUBLE) / CAST(SUM(n_customers) OVER (PARTITION BY segment_before) AS DOUBLE)
           AS share_of_before
FROM (SELECT ly.segment AS segment_before, ty.segment AS segment_after, count(*) AS n_customers
      FROM ly JOIN ty ON ly.customer_id = ty.customer_id GROUP BY ALL)
"""

SEGMENTATION_YEARLY_JOB_SQL = SEGMENT_STEPS + "SELECT * FROM movements"

UPGRADE_RATES_SQL = _rates("a_up = 1")

UP_DOWN_RATES_SQL = _rates("a_up = 1 AND b_down = 1")

SEGMENT_CATEGORY_VOLUME_SQL = SEGMENT_STEPS + """
SELECT m.tier_a_before, m.tier_b_before, b.category, CAST(SUM(CAST(b.volume AS DECIMAL(28,9))) AS DOUBLE) AS volume
FROM base b JOIN movements m ON b.customer_id = m.customer_id
WHERE b.year = 'LY'
GROUP BY ALL
"""

SEGMENT_CUSTOMER_VOLUME_SQL = SEGMENT_STEPS + """
SELECT b.customer_id, CAST(SUM(CAST(b.volume AS DECIMAL(28,9))) AS DOUBLE) AS volume
FROM base b JOIN movements m ON b.customer_id = m.customer_id
WHERE b.year = 'LY' AND b.category = 'RED MEAT'
  AND m.tier_a_before = 'LIGHT POULTRY' AND m.tier_b_before = 'HEAVY RED MEAT'
GROUP BY b.customer_id
"""

SNAPSHOTS_TO_INTERVALS_SQL = SEGMENT_STEPS + "SELECT * FROM intervals"

SEGMENT_PROFILE_JOB_SQL = SEGMENT_STEPS + """
SELECT m.*, coalesce(p.price_segment, 'NO SEGMENT') AS price_segment,
       coalesce(l.lifestage, 'NO SEGMENT') AS lifestage, coalesce(n.needs_group, 'NO SEGMENT') AS needs_group
FROM movements m
LEFT JOIN price_segment_history p
       ON m.customer_id = p.customer_id AND DATE '2022-03-22' BETWEEN p.valid_from AND p.valid_to
LEFT JOIN lifestage_history l
       ON m.customer_id = l.customer_id AND DATE '2022-03-22' BETWEEN l.valid_from AND l.valid_to
LEFT JOIN intervals n
       ON m.customer_id = CAST(n.customer_id AS VARCHAR)
      AND DATE '2022-03-22' > n.valid_after AND DATE '2022-03-22' <= n.valid_to
"""

CATEGORY_BUYERS_SQL = SEGMENT_STEPS + """
, sums AS (
    SELECT year, category, customer_id, sum(volume) AS volume, sum(amount) AS amount, count(DISTINCT basket_id) AS n_baskets
    FROM base GROUP BY ALL
)
SELECT year, category, count(*) AS n_buyers,
       count(*) / (SELECT count(DISTINCT customer_id) FROM base b WHERE b.year = s.year)::DOUBLE AS penetration,
       avg(volume) AS mean_volume, avg(amount) AS mean_amount, avg(n_baskets) AS mean_baskets
FROM sums s WHERE volume > 0 GROUP BY year, category
"""

SEGMENT_PROFILE_INDEX_JOB_SQL = SEGMENT_STEPS + """
, everyone AS (SELECT DISTINCT customer_id FROM segments WHERE year = 'LY'),
valid AS (
    SELECT customer_id, 'price_segment' AS dimension, price_segment AS value FROM price_segment_history
    WHERE DATE '2022-03-22' BETWEEN valid_from AND valid_to
    UNION
    SELECT customer_id, 'lifestage', lifestage FROM lifestage_history WHERE DATE '2022-03-22' BETWEEN valid_from AND valid_to
    UNION
    SELECT CAST(customer_id AS VARCHAR), 'needs_group', needs_group FROM intervals
    WHERE valid_after < DATE '2022-03-22' AND DATE '2022-03-22' <= valid_to
),
dimensions AS (SELECT unnest(['price_segment', 'lifestage', 'needs_group']) AS dimension),
profile AS (
    SELECT e.customer_id, d.dimension, coalesce(v.value, 'NO SEGMENT') AS value
    FROM everyone e CROSS JOIN dimensions d
    LEFT JOIN valid v ON v.customer_id = e.customer_id AND v.dimension = d.dimension
),
benchmark AS (
    SELECT dimension, value, count(DISTINCT customer_id) / (SELECT count(*) FROM everyone)::DOUBLE AS benchmark_share
    FROM profile GROUP BY dimension, value
),
sizes AS (SELECT tier_a_before, tier_b_before, count(DISTINCT customer_id) AS n FROM movements GROUP BY ALL),
cells AS (
    SELECT m.tier_a_before, m.tier_b_before, p.dimension, p.value, count(DISTINCT m.customer_id) AS n_customers
    FROM movements m JOIN profile p USING (customer_id) GROUP BY ALL
)
SELECT c.*, c.n_customers / s.n::DOUBLE AS share, b.benchmark_share,
       100 * (c.n_customers / s.n::DOUBLE) / b.benchmark_share AS affinity_index
FROM cells c JOIN sizes s USING (tier_a_before, tier_b_before) JOIN benchmark b USING (dimension, value)
"""

TIER_HISTORY_JOB_SQL = """
WITH anchors AS (SELECT CAST(i AS INTEGER) AS i, DATE '2021-06-22' + CAST(91 * i AS INTEGER) AS anchor FROM range(6) r(i)),
volumes AS (
    SELECT b.customer_id, n.i, n.anchor,
           coalesce(sum(CASE WHEN h.product_group = 'Poultry' THEN CAST(b.volume AS DECIMAL(28,9)) END), 0) AS volume_a,
           coalesce(sum(CASE WHEN h.product_group = 'Red meat' THEN CAST(b.volume AS DECIMAL(28,9)) END), 0) AS volume_b
    FROM basket_lines b
    JOIN anchors n ON b.txn_date BETWEEN n.anchor - 363 AND n.anchor
    JOIN article_assortment a ON b.article_id = a.article_id
    LEFT JOIN assortment_hierarchy h ON a.assortment = h.assortment
    WHERE b.customer_id IS NOT NULL AND b.division = '1005' AND b.amount > 0 AND b.quantity > 0
    GROUP BY ALL
),
percentiles AS (
    SELECT customer_id, i, anchor,
           row_number() OVER (PARTITION BY i ORDER BY volume_a, customer_id) / (count(*) OVER (PARTITION BY i))::DOUBLE AS p_a,
           row_number() OVER (PARTITION BY i ORDER BY volume_b, customer_id) / (count(*) OVER (PARTITION BY i))::DOUBLE AS p_b
    FROM volumes
),
tiers AS (
    SELECT customer_id, i, anchor,
           CASE WHEN p_a < 0.5e0 THEN 'LIGHT' WHEN p_a < 0.8e0 THEN 'MEDIUM' ELSE 'HEAVY' END || ' POULTRY' AS tier_a,
           CASE WHEN p_b < 0.5e0 THEN 'LIGHT' WHEN p_b < 0.8e0 THEN 'MEDIUM' ELSE 'HEAVY' END || ' RED MEAT' AS tier_b
    FROM percentiles
),
changes AS (
    SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(tier_a) OVER w = tier_a AND lag(tier_b) OVER w = tier_b THEN 0 ELSE 1 END AS new
    FROM tiers WINDOW w AS (PARTITION BY customer_id ORDER BY i)
),
runs AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY i) AS run FROM changes)
SELECT customer_id, tier_a, tier_b, min(anchor) AS valid_from,
       CASE WHEN max(i) = 5 THEN DATE '9999-12-31' ELSE max(anchor) + 90 END AS valid_to
FROM runs GROUP BY customer_id, run, tier_a, tier_b
"""

CATALOG_INTEGRITY_CHECK_SQL = """
WITH counts AS (SELECT assortment, count(*) AS n FROM article_assortment GROUP BY assortment)
SELECT c.assortment, 'no_hierarchy' AS issue, CAST(c.n AS BIGINT) AS n_articles
FROM counts c WHERE c.assortment NOT IN (SELECT assortment FROM assortment_hierarchy)
UNION
SELECT h.assortment, 'no_articles', 0 FROM assortment_hierarchy h
WHERE h.assortment NOT IN (SELECT assortment FROM counts)
UNION
SELECT h.assortment, 'null_product_group', CAST(coalesce(c.n, 0) AS BIGINT)
FROM assortment_hierarchy h LEFT JOIN counts c ON h.assortment = c.assortment
WHERE h.product_group IS NULL
"""

PROMO_PLAN_CHECK_SQL = """
SELECT DISTINCT family_id AS subject, 'family_without_plan' AS issue FROM key_families
WHERE family_id NOT IN (SELECT family_id FROM promo_plan)
UNION
SELECT DISTINCT p.product_number, 'product_without_attributes' FROM promo_plan p
WHERE p.promo_flag = 1 AND p.family_id IN (SELECT family_id FROM key_families)
  AND p.product_number NOT IN (SELECT product_number FROM product_attributes)
UNION
SELECT product_number, 'product_two_subcategories' FROM product_attributes
GROUP BY product_number HAVING count(DISTINCT subcategory) > 1
UNION
SELECT DISTINCT product_number, 'window_reversed' FROM promo_plan WHERE promo_end < promo_start
"""

_HISTORY_ISSUES = """
SELECT DISTINCT '{source}' AS source, i.customer_id, i.segment, i.valid_from, i.valid_to, 'empty' AS issue
FROM (SELECT DISTINCT customer_id, {col} AS segment, valid_from, valid_to FROM {table}) i
WHERE i.valid_from > i.valid_to
UNION ALL
SELECT DISTINCT '{source}', i.customer_id, i.segment, i.valid_from, i.valid_to, 'overlap'
FROM (SELECT DISTINCT customer_id, {col} AS segment, valid_from, valid_to FROM {table}) i
JOIN (SELECT DISTINCT customer_id, {col} AS segment, valid_from, valid_to FROM {table}) j
  ON i.customer_id = j.customer_id
 AND (i.segment, i.valid_from, i.valid_to) IS DISTINCT FROM (j.segment, j.valid_from, j.valid_to)
 AND i.valid_from <= i.valid_to AND j.valid_from <= j.valid_to
 AND j.valid_from <= i.valid_to AND i.valid_from <= j.valid_to
"""

HISTORY_INTERVAL_CHECK_SQL = (
    _HISTORY_ISSUES.format(source="price_segment", col="price_segment", table="price_segment_history")
    + " UNION ALL "
    + _HISTORY_ISSUES.format(source="lifestage", col="lifestage", table="lifestage_history")
)

NEEDS_SNAPSHOT_CONFLICTS_SQL = """
SELECT customer_id, snapshot_date, CAST(count(DISTINCT needs_code) AS BIGINT) AS n_codes
FROM needs_snapshots GROUP BY customer_id, snapshot_date HAVING count(DISTINCT needs_code) > 1
"""

SALES_LINE_INGEST_SQL = """
SELECT customer_id, article_id, txn_date, division, district, amount, quantity, volume, min(loaded_at) AS loaded_at
FROM txn_lines
WHERE article_id IS NOT NULL AND txn_date IS NOT NULL AND division IS NOT NULL AND volume IS NOT NULL
GROUP BY ALL
"""

BASKET_LINE_INGEST_SQL = """
SELECT basket_id, txn_date, site_id, customer_id, product_number, article_id, department_desc, category_desc,
       subcategory_desc, segment_desc, article_desc, promo_week_end, price_segment, lifestage, needs, division,
       amount, volume, quantity, min(loaded_at) AS loaded_at
FROM basket_lines
WHERE basket_id IS NOT NULL AND txn_date IS NOT NULL AND article_id IS NOT NULL AND product_number IS NOT NULL
  AND division IS NOT NULL AND volume IS NOT NULL
GROUP BY ALL
"""

DAILY_SALES_UPSERT_SQL = """
WITH lines AS (
    SELECT DISTINCT customer_id, article_id, txn_date, division, district, amount, quantity, volume
    FROM txn_lines WHERE division = '1005' AND amount > 0 AND quantity > 0
)
SELECT l.txn_date, l.district, l.article_id, a.assortment, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(SUM(CAST(l.volume AS DECIMAL(28,9))) AS DOUBLE) AS volume,
       CAST(SUM(CAST(l.amount AS DECIMAL(28,9))) AS DOUBLE) AS amount
FROM lines l LEFT JOIN article_assortment a ON l.article_id = a.article_id
GROUP BY l.txn_date, l.district, l.article_id, a.assortment
"""

SEGMENT_SWITCH_IN_JOB_SQL = YEARLY_STEPS + "," + SEGMENT_STEPS.replace("WITH", "", 1) + """
SELECT *, CAST(row_number() OVER (PARTITION BY tier_a_before, tier_b_before
                                  ORDER BY net_flow DESC, target_assortment) AS BIGINT) AS rank_in_pair
FROM (SELECT m.tier_a_before, m.tier_b_before, l.target_assortment,
             CAST(SUM(CAST(l.flow AS DECIMAL(28,9))) AS DOUBLE) AS net_flow
      FROM labelled l JOIN movements m ON l.customer_id = m.customer_id
      WHERE m.a_up = 1 AND l.target_product_group = 'Poultry'
      GROUP BY ALL)
"""

ORACLES = {
    "category_buyers": CATEGORY_BUYERS_SQL,
    "segment_profile_index_job": SEGMENT_PROFILE_INDEX_JOB_SQL,
    "tier_history_job": TIER_HISTORY_JOB_SQL,
    "segment_switch_in_job": SEGMENT_SWITCH_IN_JOB_SQL,
    "basket_base": BASKET_BASE_SQL,
    "tag_periods": TAG_PERIODS_SQL,
    "period_category_volume": PERIOD_CATEGORY_VOLUME_SQL,
    "period_category_sales": PERIOD_CATEGORY_SALES_SQL,
    "customer_category_pivot": CUSTOMER_CATEGORY_PIVOT_SQL,
    "rank_customers": RANK_CUSTOMERS_SQL,
    "buyer_average": BUYER_AVERAGE_SQL,
    "percentile_tiers": PERCENTILE_TIERS_SQL,
    "segment_grid": SEGMENT_GRID_SQL,
    "segment_grid_close_gap": SEGMENT_GRID_CLOSE_GAP_SQL,
    "volume_bands": VOLUME_BANDS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "tier_thresholds": TIER_THRESHOLDS_SQL,
    "segment_sizes": SEGMENT_SIZES_SQL,
    "customer_percentile_lookup": CUSTOMER_PERCENTILE_LOOKUP_SQL,
    "segment_crosscheck": SEGMENT_CROSSCHECK_SQL,
    "zero_volume_customers": ZERO_VOLUME_CUSTOMERS_SQL,
    "segment_transitions": SEGMENT_TRANSITIONS_SQL,
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "segmentation_yearly_job": SEGMENTATION_YEARLY_JOB_SQL,
    "tier_movements": SEGMENTATION_YEARLY_JOB_SQL,
    "upgrade_rates": UPGRADE_RATES_SQL,
    "up_down_rates": UP_DOWN_RATES_SQL,
    "segment_category_volume": SEGMENT_CATEGORY_VOLUME_SQL,
    "segment_customer_volume": SEGMENT_CUSTOMER_VOLUME_SQL,
    "snapshots_to_intervals": SNAPSHOTS_TO_INTERVALS_SQL,
    "segment_profile_job": SEGMENT_PROFILE_JOB_SQL,
    "catalog_integrity_check": CATALOG_INTEGRITY_CHECK_SQL,
    "promo_plan_check": PROMO_PLAN_CHECK_SQL,
    "history_interval_check": HISTORY_INTERVAL_CHECK_SQL,
    "needs_snapshot_conflicts": NEEDS_SNAPSHOT_CONFLICTS_SQL,
    "sales_line_ingest": SALES_LINE_INGEST_SQL,
    "basket_line_ingest": BASKET_LINE_INGEST_SQL,
    "sales_line_stream_ingest": SALES_LINE_INGEST_SQL,
    "daily_sales_upsert": DAILY_SALES_UPSERT_SQL,
}
