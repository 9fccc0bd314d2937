"""Reference SQL (DuckDB) for the yearly gains-and-loss queries.

Each constant states what the query of the same name returns, over views
named like the input tables.  Sums are exact decimals turned into doubles,
as in the library, so results agree to the last digit.
"""

from __future__ import annotations

# Shared steps: qualified lines, pre / post volumes, flags, decomposition.
YEARLY_STEPS = """
WITH qualified AS (
    SELECT t.customer_id, t.article_id, t.txn_date, t.division, t.district, t.amount, t.quantity,
           t.volume, t.loaded_at, a.assortment
    FROM txn_lines t JOIN article_assortment a ON t.article_id = a.article_id
    WHERE t.division = '1005' AND t.amount > 0 AND t.quantity > 0
      AND t.txn_date BETWEEN DATE '2020-08-05' AND DATE '2022-08-02'
),
tagged AS (
    SELECT customer_id, article_id, assortment, txn_date, volume,
           CASE WHEN txn_date BETWEEN DATE '2020-08-05' AND DATE '2021-08-03' THEN 'PRE'
                WHEN txn_date BETWEEN DATE '2021-08-04' AND DATE '2022-08-02' THEN 'POST' END AS period,
           DATE '2021-08-04' AS launch_date
    FROM qualified
),
pre_post AS (
    SELECT 'PROTEIN UNIVERSE' AS universe, customer_id, assortment, launch_date,
           CAST(SUM(CAST(CASE WHEN period = 'PRE' THEN volume ELSE 0.0::DOUBLE END AS DECIMAL(28,9))) AS DOUBLE) AS pre_volume,
           CAST(SUM(CAST(CASE WHEN period = 'POST' THEN volume ELSE 0.0::DOUBLE END AS DECIMAL(28,9))) AS DOUBLE) AS post_volume
    FROM tagged GROUP BY customer_id, assortment, launch_date
),
totals AS (
    SELECT *,
           CAST(SUM(CAST(pre_volume AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date) AS DOUBLE) AS total_pre,
           CAST(SUM(CAST(post_volume AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date) AS DOUBLE) AS total_post
    FROM pre_post
),
classified AS (
    SELECT *,
           CASE WHEN total_pre = 0 AND total_post > 0 THEN 'NEW'
                WHEN total_pre > 0 AND total_post = 0 THEN 'LAPSED'
                WHEN total_pre > 0 AND total_post > 0 THEN 'EXISTING'
                ELSE 'CHECK' END AS flag
    FROM totals
),
d1 AS (
    SELECT customer_id, assortment, launch_date, pre_volume, post_volume, post_volume - pre_volume AS change
    FROM classified WHERE flag = 'EXISTING'
),
d2 AS (
    SELECT *, CAST(SUM(CAST(change AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date) AS DOUBLE) AS total_change
    FROM d1
),
d3 AS (
    SELECT *, CAST(CASE WHEN change * total_change > 0 THEN 1 ELSE 0 END AS BIGINT) AS same FROM d2
),
d4 AS (
    SELECT *, CAST(SUM(CAST(same * change AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date) AS DOUBLE) AS s
    FROM d3
),
d5 AS (
    SELECT *, CASE WHEN change IS NULL THEN NULL
                   WHEN s <> 0 THEN change * same / s * total_change
                   ELSE 0.0::DOUBLE END AS raw_gain
    FROM d4
),
d6 AS (
    SELECT *, CASE WHEN abs(raw_gain) < 1e-9 THEN 0.0::DOUBLE ELSE raw_gain END AS gain FROM d5
),
d7 AS (
    SELECT *, CASE WHEN abs(change - gain) < 1e-9 THEN 0.0::DOUBLE ELSE change - gain END AS switch FROM d6
),
decomposed AS (
    SELECT customer_id, assortment, launch_date, pre_volume, post_volume, change, total_change, same, gain, switch,
           CAST(SUM(CAST(abs(switch) AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date) AS DOUBLE) / 2.0::DOUBLE
               AS switch_total
    FROM d7
),
pairs AS (
    SELECT t.customer_id, t.launch_date, t.assortment AS target_assortment, s.assortment AS source_assortment,
           CASE WHEN t.switch * s.switch < 0 THEN abs(s.switch) * t.switch / t.switch_total ELSE 0.0::DOUBLE END AS flow
    FROM decomposed t LEFT JOIN decomposed s
      ON t.customer_id = s.customer_id AND t.launch_date = s.launch_date AND t.assortment <> s.assortment
),
labelled AS (
    SELECT p.customer_id, p.launch_date, p.target_assortment, p.source_assortment, p.flow,
           coalesce(ht.node, 'Other') AS target_node, coalesce(ht.product_group, 'Other') AS target_product_group,
           coalesce(hs.node, 'Other') AS source_node, coalesce(hs.product_group, 'Other') AS source_product_group
    FROM pairs p
    LEFT JOIN assortment_hierarchy ht ON p.target_assortment = ht.assortment
    LEFT JOIN assortment_hierarchy hs ON p.source_assortment = hs.assortment
),
contributions AS (
    SELECT assortment, 'INCREMENTAL DUE TO SPENDING MORE/LESS' AS source_of_change, gain AS value
    FROM decomposed WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT assortment, 'SWITCHING', switch FROM decomposed WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT assortment, 'INCREMENTAL DUE TO NEW CUSTOMERS', post_volume - pre_volume
    FROM classified WHERE customer_id IS NOT NULL AND flag IN ('NEW', 'LAPSED')
),
net AS (
    SELECT assortment, source_of_change, CAST(SUM(CAST(value AS DECIMAL(28,9))) AS DOUBLE) AS gain_loss_net
    FROM contributions GROUP BY assortment, source_of_change
),
bridge AS (
    SELECT n.assortment, n.source_of_change, coalesce(h.node, 'Other') AS node,
           coalesce(h.product_group, 'Other') AS product_group, n.gain_loss_net,
           CAST(SUM(CAST(n.gain_loss_net AS DECIMAL(28,9))) OVER (PARTITION BY n.assortment) AS DOUBLE) AS total_gain_loss
    FROM net n LEFT JOIN assortment_hierarchy h ON n.assortment = h.assortment
),
matrix AS (
    SELECT target_assortment, target_node, target_product_group, source_assortment, source_node, source_product_group,
           CAST(SUM(CAST(flow AS DECIMAL(28,9))) AS DOUBLE) AS net_flow
    FROM labelled GROUP BY ALL
)
"""

QUALIFY_TRANSACTIONS_SQL = YEARLY_STEPS + "SELECT * FROM qualified"

TAG_PRE_POST_SQL = YEARLY_STEPS + "SELECT * FROM tagged"

PRE_POST_VOLUME_SQL = YEARLY_STEPS + "SELECT * FROM pre_post"

CLASSIFY_CUSTOMERS_SQL = YEARLY_STEPS + "SELECT * FROM classified"

LIFECYCLE_ROW_COUNTS_SQL = YEARLY_STEPS + "SELECT flag, count(*) AS n_rows FROM classified GROUP BY flag"

STAGE_ROW_COUNT_SQL = YEARLY_STEPS + "SELECT count(*) AS n_rows FROM qualified"

VOLUME_CHANGE_SQL = YEARLY_STEPS + """
SELECT assortment, pre_volume, post_volume, post_volume / nullif(pre_volume, 0) - 1 AS pct_change
FROM (SELECT assortment,
             CAST(SUM(CAST(pre_volume AS DECIMAL(28,9))) AS DOUBLE) AS pre_volume,
             CAST(SUM(CAST(post_volume AS DECIMAL(28,9))) AS DOUBLE) AS post_volume
      FROM classified GROUP BY assortment)
"""

DECOMPOSE_CHANGE_SQL = YEARLY_STEPS + "SELECT * FROM decomposed"

SWITCHING_PAIRS_SQL = YEARLY_STEPS + "SELECT * FROM pairs"

LABEL_PAIRS_SQL = YEARLY_STEPS + "SELECT * FROM labelled"

ASSORTMENT_SWITCHING_MATRIX_SQL = YEARLY_STEPS + "SELECT * FROM matrix"

NODE_SWITCHING_MATRIX_SQL = YEARLY_STEPS + """
SELECT target_node, target_product_group, source_node, source_product_group,
       CAST(SUM(CAST(flow AS DECIMAL(28,9))) AS DOUBLE) AS net_flow
FROM labelled GROUP BY ALL
"""

TOP_SWITCH_IN_SQL = YEARLY_STEPS + """
SELECT *, CAST(row_number() OVER (PARTITION BY source_group, target_node
                                  ORDER BY net_flow DESC, target_assortment) AS BIGINT) AS rank_in_node
FROM (SELECT source_product_group AS source_group, target_assortment, target_node, target_product_group,
             CAST(SUM(CAST(flow AS DECIMAL(28,9))) AS DOUBLE) AS net_flow
      FROM labelled
      WHERE target_product_group = 'Poultry' AND source_product_group IN ('Red meat', 'Poultry')
      GROUP BY ALL)
WHERE net_flow > 20000
"""

TOP_GAINERS_SQL = YEARLY_STEPS + """
SELECT *, CAST(row_number() OVER (PARTITION BY product_group, node
                                  ORDER BY total_gain_loss DESC, assortment) AS BIGINT) AS rank_in_node
FROM (SELECT assortment, node, product_group, max(total_gain_loss) AS total_gain_loss
      FROM bridge WHERE product_group = 'Poultry' GROUP BY ALL)
"""

GAIN_LOSS_REPORT_SQL = YEARLY_STEPS + """
SELECT assortment, source_of_change, node, product_group,
       CAST(SUM(CAST(gain_loss_net AS DECIMAL(28,9))) AS DOUBLE) AS gain_loss_net,
       CAST(SUM(CAST(total_gain_loss AS DECIMAL(28,9))) AS DOUBLE) AS total_gain_loss
FROM bridge GROUP BY ALL
"""

NODE_GAIN_LOSS_BRIDGE_SQL = YEARLY_STEPS + """
SELECT node, product_group, source_of_change, n_assortments, gain_loss_net,
       CAST(SUM(CAST(gain_loss_net AS DECIMAL(28,9))) OVER (PARTITION BY node, product_group) AS DOUBLE)
           AS total_gain_loss
FROM (SELECT node, product_group, source_of_change, count(*) AS n_assortments,
             CAST(SUM(CAST(gain_loss_net AS DECIMAL(28,9))) AS DOUBLE) AS gain_loss_net
      FROM bridge GROUP BY ALL)
"""

GAIN_LOSS_YEARLY_JOB_SQL = YEARLY_STEPS + "SELECT * FROM bridge"

RANKED_SWITCHING_MATRIX_SQL = YEARLY_STEPS + """
SELECT target_assortment, source_assortment, net_flow,
       CAST(row_number() OVER (PARTITION BY target_assortment ORDER BY net_flow DESC, source_assortment) AS BIGINT)
           AS rank_in_target
FROM matrix WHERE source_assortment IS NOT NULL AND net_flow > 0
"""

CUSTOMER_SWITCHING_DETAIL_SQL = YEARLY_STEPS + """
SELECT customer_id, target_assortment, source_assortment, flow, source_product_group
FROM labelled
WHERE target_assortment = 'CHICKEN BREAST FILLET' AND source_assortment IS NOT NULL AND flow <> 0
"""

BRIDGE_EXCLUDING_ASSORTMENT_SQL = YEARLY_STEPS.replace(
    "t.txn_date BETWEEN DATE '2020-08-05' AND DATE '2022-08-02'",
    "t.txn_date BETWEEN DATE '2020-08-05' AND DATE '2022-08-02' AND a.assortment <> 'CHICKEN BREAST FILLET'",
) + "SELECT * FROM bridge"

CUSTOMER_SWITCHING_TRACE_SQL = YEARLY_STEPS + """
, own AS (SELECT * FROM labelled WHERE customer_id = (SELECT min(customer_id) FROM labelled WHERE abs(flow) > 1e-9)),
kept AS (SELECT * FROM own WHERE source_assortment NOT LIKE '%-On Promo week%')
SELECT t.customer_id, t.launch_date, t.target_assortment, k.source_assortment, coalesce(k.flow, 0) AS flow
FROM (SELECT DISTINCT customer_id, launch_date, target_assortment FROM own) t
LEFT JOIN kept k ON k.target_assortment = t.target_assortment
"""

RED_MEAT_TO_POULTRY_CUSTOMERS_SQL = YEARLY_STEPS + """
, moved AS (
    SELECT customer_id, source_assortment, target_assortment, CAST(flow AS DECIMAL(28,9)) AS flow FROM labelled
    WHERE customer_id IS NOT NULL AND source_product_group = 'Red meat' AND target_product_group = 'Poultry'
),
sources AS (
    SELECT customer_id, source_assortment, row_number() OVER (PARTITION BY customer_id ORDER BY flow DESC, source_assortment) AS n
    FROM (SELECT customer_id, source_assortment, sum(flow) AS flow FROM moved GROUP BY customer_id, source_assortment)
),
targets AS (
    SELECT customer_id, target_assortment, row_number() OVER (PARTITION BY customer_id ORDER BY flow DESC, target_assortment) AS n
    FROM (SELECT customer_id, target_assortment, sum(flow) AS flow FROM moved GROUP BY customer_id, target_assortment)
)
SELECT m.customer_id, m.net_flow, s.source_assortment AS main_source, t.target_assortment AS main_target
FROM (SELECT customer_id, sum(flow)::DOUBLE AS net_flow FROM moved GROUP BY customer_id HAVING sum(flow) > 1e-9) m
JOIN sources s ON s.customer_id = m.customer_id AND s.n = 1
JOIN targets t ON t.customer_id = m.customer_id AND t.n = 1
"""

ASSORTMENT_DISTANCES_SQL = YEARLY_STEPS + """
, buyers AS (SELECT DISTINCT customer_id, assortment FROM qualified WHERE customer_id IS NOT NULL),
flags AS (
    SELECT c.customer_id, a.assortment, CASE WHEN b.customer_id IS NULL THEN 0 ELSE 1 END AS bought
    FROM (SELECT DISTINCT customer_id FROM buyers) c CROSS JOIN (SELECT DISTINCT assortment FROM buyers) a
    LEFT JOIN buyers b ON b.customer_id = c.customer_id AND b.assortment = a.assortment
),
correlations AS (
    SELECT l.assortment AS "left", r.assortment AS "right", min(l.bought) = 1 OR min(r.bought) = 1 AS everyone,
           CASE WHEN min(l.bought) = 1 OR min(r.bought) = 1 THEN 0 ELSE corr(l.bought, r.bought) END AS r
    FROM flags l JOIN flags r ON l.customer_id = r.customer_id AND l.assortment < r.assortment GROUP BY ALL
)
SELECT "left", "right", 1 - r::DOUBLE AS distance FROM correlations
"""

ORACLES = {
    "customer_switching_trace": CUSTOMER_SWITCHING_TRACE_SQL,
    "red_meat_to_poultry_customers": RED_MEAT_TO_POULTRY_CUSTOMERS_SQL,
    "assortment_distances": ASSORTMENT_DISTANCES_SQL,
    "qualify_transactions": QUALIFY_TRANSACTIONS_SQL,
    "tag_pre_post": TAG_PRE_POST_SQL,
    "pre_post_volume": PRE_POST_VOLUME_SQL,
    "classify_customers": CLASSIFY_CUSTOMERS_SQL,
    "lifecycle_row_counts": LIFECYCLE_ROW_COUNTS_SQL,
    "stage_row_count": STAGE_ROW_COUNT_SQL,
    "volume_change": VOLUME_CHANGE_SQL,
    "decompose_change": DECOMPOSE_CHANGE_SQL,
    "switching_pairs": SWITCHING_PAIRS_SQL,
    "label_pairs": LABEL_PAIRS_SQL,
    "assortment_switching_matrix": ASSORTMENT_SWITCHING_MATRIX_SQL,
    "node_switching_matrix": NODE_SWITCHING_MATRIX_SQL,
    "top_switch_in": TOP_SWITCH_IN_SQL,
    "top_gainers": TOP_GAINERS_SQL,
    "gain_loss_yearly_job": GAIN_LOSS_YEARLY_JOB_SQL,
    "gain_loss_report": GAIN_LOSS_REPORT_SQL,
    "node_gain_loss_bridge": NODE_GAIN_LOSS_BRIDGE_SQL,
    "ranked_switching_matrix": RANKED_SWITCHING_MATRIX_SQL,
    "customer_switching_detail": CUSTOMER_SWITCHING_DETAIL_SQL,
    "bridge_excluding_assortment": BRIDGE_EXCLUDING_ASSORTMENT_SQL,
}
