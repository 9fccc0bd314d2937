"""Reference SQL (DuckDB) for the promotion queries.

The sales are joined to the full offer universe (offers x catalogue), the
plain statement of the analysis; the library reaches the same rows through
offer days instead, so these queries also check that design.
"""

from __future__ import annotations

PROMO_STEPS = """
WITH calendar AS (
    SELECT DISTINCT product_number, family_id, family_desc, promo_start, promo_end,
           promo_start - 7 AS pre_start, promo_end - 7 AS pre_end, depth, district
    FROM promo_plan
    WHERE promo_flag = 1 AND family_id IN (SELECT family_id FROM key_families)
      AND promo_start BETWEEN DATE '2020-08-01' AND DATE '2022-07-29'
),
offer_rows AS (
    SELECT DISTINCT c.product_number, substring(c.product_number, 1, length(c.product_number) - 3) AS article_id,
           c.family_id, c.family_desc, c.promo_start, c.promo_end, c.pre_start, c.pre_end, c.depth, c.district,
           pa.subcategory
    FROM calendar c JOIN product_attributes pa ON c.product_number = pa.product_number
),
offers AS (
    SELECT CAST(row_number() OVER (ORDER BY product_number, article_id, family_id, family_desc, promo_start, promo_end,
                                            pre_start, pre_end, depth NULLS FIRST, district, subcategory) AS BIGINT)
               AS offer_id, *
    FROM offer_rows
),
fam AS (
    SELECT f.family_desc, f.article_id, a.assortment
    FROM (SELECT DISTINCT family_desc, article_id FROM offers) f
    LEFT JOIN article_assortment a ON f.article_id = a.article_id
),
universe AS (
    SELECT offer_id, article_id, family_desc || '-On Promo week' AS assortment, district,
           promo_start, promo_end, pre_start, pre_end
    FROM offers
    UNION ALL
    SELECT o.offer_id, a.article_id, a.assortment, o.district, o.promo_start, o.promo_end, o.pre_start, o.pre_end
    FROM offers o JOIN article_assortment a ON a.article_id <> o.article_id
),
pre_post AS (
    SELECT s.customer_id, u.assortment, 'PROTEIN UNIVERSE' AS universe, u.offer_id, u.promo_start AS launch_date,
           u.district,
           CAST(SUM(CAST(CASE WHEN s.txn_date BETWEEN u.pre_start AND u.pre_end THEN s.volume ELSE 0.0::DOUBLE END
                         AS DECIMAL(28,9))) AS DOUBLE) AS pre_volume,
           CAST(SUM(CAST(CASE WHEN s.txn_date BETWEEN u.promo_start AND u.promo_end THEN s.volume ELSE 0.0::DOUBLE END
                         AS DECIMAL(28,9))) AS DOUBLE) AS post_volume
    FROM txn_lines s
    JOIN universe u ON s.article_id = u.article_id AND s.district = u.district
                   AND s.txn_date BETWEEN u.pre_start AND u.promo_end
    WHERE s.division = '1005' AND s.amount > 0 AND s.quantity > 0
    GROUP BY s.customer_id, u.assortment, u.offer_id, u.promo_start, u.district
),
totals AS (
    SELECT customer_id, assortment, offer_id, launch_date, district, pre_volume, post_volume,
           CAST(SUM(CAST(pre_volume AS DECIMAL(28,9))) OVER w AS DOUBLE) AS total_pre,
           CAST(SUM(CAST(post_volume AS DECIMAL(28,9))) OVER w AS DOUBLE) AS total_post
    FROM pre_post WINDOW w AS (PARTITION BY customer_id, launch_date, offer_id)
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
    SELECT customer_id, assortment, offer_id, launch_date, pre_volume, post_volume, post_volume - pre_volume AS change
    FROM classified WHERE flag = 'EXISTING'
),
d2 AS (
    SELECT *, CAST(SUM(CAST(change AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date, offer_id) AS DOUBLE)
               AS total_change
    FROM d1
),
d3 AS (SELECT *, CAST(CASE WHEN change * total_change > 0 THEN 1 ELSE 0 END AS BIGINT) AS same FROM d2),
d4 AS (
    SELECT *, CAST(SUM(CAST(same * change AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date, offer_id)
                   AS DOUBLE) AS s
    FROM d3
),
d5 AS (
    SELECT *, CASE WHEN change IS NULL THEN NULL WHEN s <> 0 THEN change * same / s * total_change
                   ELSE 0.0::DOUBLE END AS raw_gain
    FROM d4
),
d6 AS (SELECT *, CASE WHEN abs(raw_gain) < 1e-9 THEN 0.0::DOUBLE ELSE raw_gain END AS gain FROM d5),
d7 AS (SELECT *, CASE WHEN abs(change - gain) < 1e-9 THEN 0.0::DOUBLE ELSE change - gain END AS switch FROM d6),
decomposed AS (
    SELECT customer_id, assortment, offer_id, launch_date, pre_volume, post_volume, change, total_change, same, gain,
           switch,
           CAST(SUM(CAST(abs(switch) AS DECIMAL(28,9))) OVER (PARTITION BY customer_id, launch_date, offer_id)
                AS DOUBLE) / 2.0::DOUBLE AS switch_total
    FROM d7
),
pairs AS (
    SELECT t.customer_id, t.offer_id, t.assortment AS promoted_label, s.assortment AS source_assortment,
           t.launch_date, t.switch AS target_switch, s.switch AS source_switch, s.switch_total AS source_switch_total,
           CASE WHEN t.switch * s.switch < 0 THEN abs(s.switch) * t.switch / s.switch_total ELSE 0.0::DOUBLE END AS flow
    FROM (SELECT * FROM decomposed WHERE assortment LIKE '%-On Promo week%') t
    LEFT JOIN decomposed s
      ON t.customer_id = s.customer_id AND t.launch_date = s.launch_date AND t.offer_id = s.offer_id
     AND t.assortment <> s.assortment
),
labelled AS (
    SELECT p.customer_id, p.offer_id, p.promoted_label, p.source_assortment, p.launch_date, p.flow,
           coalesce(h.node, 'Other') AS source_node, coalesce(h.product_group, 'Other') AS source_product_group,
           coalesce(o.depth, 0.0::DOUBLE) AS depth
    FROM pairs p
    LEFT JOIN assortment_hierarchy h ON p.source_assortment = h.assortment
    LEFT JOIN offers o ON p.offer_id = o.offer_id
),
contributions AS (
    SELECT assortment, offer_id, launch_date, 'INCREMENTAL DUE TO SPENDING MORE/LESS' AS source_of_change, gain AS value
    FROM decomposed WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT assortment, offer_id, launch_date, 'SWITCHING', switch FROM decomposed WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT assortment, offer_id, launch_date, 'INCREMENTAL DUE TO NEW CUSTOMERS', post_volume - pre_volume
    FROM classified WHERE customer_id IS NOT NULL AND flag IN ('NEW', 'LAPSED')
),
net AS (
    SELECT assortment, offer_id, launch_date, source_of_change,
           CAST(SUM(CAST(value AS DECIMAL(28,9))) AS DOUBLE) AS gain_loss_net
    FROM contributions GROUP BY ALL
),
bridge AS (
    SELECT *, CAST(SUM(CAST(gain_loss_net AS DECIMAL(28,9))) OVER (PARTITION BY assortment, offer_id, launch_date)
                   AS DOUBLE) AS total_gain_loss
    FROM net
),
fam_rows AS (
    SELECT l.*, f.assortment AS family_assortment
    FROM labelled l JOIN fam f ON l.promoted_label = f.family_desc || '-On Promo week'
)
"""


def _depth_correlation(rows: str, keys: str, point_keys: str, ties_average: bool = False) -> str:
    """SQL of a depth correlation over ``rows`` grouped by ``keys``."""
    if ties_average:
        px = (f"rank() OVER (PARTITION BY {keys} ORDER BY mean_depth DESC)"
              f" + (count(*) OVER (PARTITION BY {keys}, mean_depth) - 1) / 2.0::DOUBLE")
        py = (f"rank() OVER (PARTITION BY {keys} ORDER BY total_flow DESC)"
              f" + (count(*) OVER (PARTITION BY {keys}, total_flow) - 1) / 2.0::DOUBLE")
    else:
        px = f"row_number() OVER (PARTITION BY {keys} ORDER BY mean_depth DESC, launch_date, promoted_label)"
        py = f"row_number() OVER (PARTITION BY {keys} ORDER BY total_flow DESC, launch_date, promoted_label)"
    return f"""
, points AS (
    SELECT {point_keys},
           round(CAST(SUM(CAST(depth AS DECIMAL(28,9))) AS DOUBLE) / count(depth), 12) AS mean_depth,
           CAST(SUM(CAST(flow AS DECIMAL(28,9))) AS DOUBLE) AS total_flow
    FROM {rows} GROUP BY {point_keys}
),
positioned AS (
    SELECT *, CAST({px} AS DOUBLE) AS px, CAST({py} AS DOUBLE) AS py FROM points
)
SELECT {keys}, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) > 1 THEN 1 - 6 * SUM(power(px - py, 2)) / (count(*) * (count(*) * count(*) - 1)) END
           AS spearman,
       covar_pop(mean_depth, total_flow) / nullif(stddev_pop(mean_depth) * stddev_pop(total_flow), 0) AS pearson,
       CAST(SUM(CAST(total_flow AS DECIMAL(28,9))) AS DOUBLE) AS total_flow
FROM positioned GROUP BY {keys}
"""


PROMO_CALENDAR_SQL = PROMO_STEPS + "SELECT * FROM calendar"

PROMO_OFFERS_SQL = PROMO_STEPS + "SELECT * FROM offers"

FAMILY_ASSORTMENTS_SQL = PROMO_STEPS + "SELECT * FROM fam"

OFFER_UNIVERSE_SQL = PROMO_STEPS + "SELECT * FROM universe"

OFFER_SKU_COUNTS_SQL = PROMO_STEPS + """
SELECT offer_id, CAST(count(DISTINCT article_id) AS BIGINT) AS sku_count FROM universe GROUP BY offer_id
"""

PROMO_PRE_POST_VOLUME_SQL = PROMO_STEPS + "SELECT * FROM pre_post"

CLASSIFY_OFFER_CUSTOMERS_SQL = PROMO_STEPS + "SELECT * FROM classified"

OFFER_LIFECYCLE_COUNTS_SQL = PROMO_STEPS + """
SELECT offer_id, flag, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers FROM classified GROUP BY ALL
"""

DECOMPOSE_OFFER_CHANGE_SQL = PROMO_STEPS + "SELECT * FROM decomposed"

PROMO_SWITCHING_PAIRS_SQL = PROMO_STEPS + "SELECT * FROM pairs"

LABEL_PROMO_PAIRS_SQL = PROMO_STEPS + "SELECT * FROM labelled"

PROMO_SWITCHING_WEEKLY_SQL = PROMO_STEPS + """
SELECT promoted_label, source_assortment, launch_date, source_node, source_product_group,
       round(CAST(SUM(CAST(depth AS DECIMAL(28,9))) AS DOUBLE) / count(depth), 12) AS mean_depth,
       CAST(SUM(CAST(flow AS DECIMAL(28,9))) AS DOUBLE) AS total_flow
FROM labelled GROUP BY ALL
"""

DEPTH_CORRELATION_BY_FAMILY_SQL = PROMO_STEPS + _depth_correlation(
    "fam_rows", "promoted_label, source_product_group", "promoted_label, source_product_group, launch_date"
)

DEPTH_CORRELATION_BY_ASSORTMENT_SQL = PROMO_STEPS.replace(
    "SELECT l.*, f.assortment AS family_assortment", "SELECT l.*, f.assortment AS assortment"
) + _depth_correlation(
    "fam_rows", "assortment, source_product_group", "assortment, source_product_group, launch_date, promoted_label"
)

DEPTH_CORRELATION_DEDUP_SQL = PROMO_STEPS + _depth_correlation(
    "labelled", "promoted_label, source_product_group", "promoted_label, source_product_group, launch_date"
)

DEPTH_CORRELATION_AVERAGE_TIES_SQL = PROMO_STEPS + _depth_correlation(
    "fam_rows", "promoted_label, source_product_group", "promoted_label, source_product_group, launch_date", True
)

DEPTH_CORRELATION_BY_ASSORTMENT_DEDUP_SQL = PROMO_STEPS + """
, once AS (
    SELECT l.*, f.assortment
    FROM labelled l JOIN (SELECT DISTINCT family_desc, assortment FROM fam) f
      ON l.promoted_label = f.family_desc || '-On Promo week'
)
""" + _depth_correlation(
    "once", "assortment, source_product_group", "assortment, source_product_group, launch_date, promoted_label"
).replace("CAST(count(*) AS BIGINT) AS n,", "CAST(count(*) AS BIGINT) AS n, count(DISTINCT launch_date) AS n_dates,")

PROMO_BRIDGE_EXCLUDING_ASSORTMENT_SQL = PROMO_STEPS.replace(
    "WHERE s.division = '1005'", "WHERE u.assortment <> 'CHICKEN BREAST FILLET' AND s.division = '1005'"
) + "SELECT * FROM bridge"

PROMO_OFFERS_BY_MASTER_SQL = PROMO_STEPS.replace(
    "substring(c.product_number, 1, length(c.product_number) - 3) AS article_id", "m.article_id"
).replace(
    "FROM calendar c JOIN",
    "FROM calendar c JOIN (SELECT DISTINCT product_number, article_id FROM basket_lines WHERE division = '1005') m"
    " ON m.product_number = c.product_number JOIN",
) + "SELECT * FROM offers"

PROMO_GAIN_LOSS_BRIDGE_SQL = PROMO_STEPS + "SELECT * FROM bridge"

PROMO_GAIN_LOSS_REPORT_SQL = PROMO_STEPS + """
SELECT scope, assortment, source_of_change, launch_date, offer_id,
       CAST(SUM(CAST(gain_loss_net AS DECIMAL(28,9))) AS DOUBLE) AS gain_loss_net,
       CAST(SUM(CAST(total_gain_loss AS DECIMAL(28,9))) AS DOUBLE) AS total_gain_loss
FROM (SELECT 'all' AS scope, * FROM bridge
      UNION ALL
      SELECT 'promoted' AS scope, * FROM bridge WHERE assortment LIKE '%-On Promo week%')
GROUP BY ALL
"""

PROMO_VOLUME_CHANGE_SQL = PROMO_STEPS + """
SELECT assortment, offer_id, pre_volume, post_volume, post_volume / nullif(pre_volume, 0) - 1 AS pct_change
FROM (SELECT assortment, offer_id,
             CAST(SUM(CAST(pre_volume AS DECIMAL(28,9))) AS DOUBLE) AS pre_volume,
             CAST(SUM(CAST(post_volume AS DECIMAL(28,9))) AS DOUBLE) AS post_volume
      FROM classified GROUP BY ALL)
"""

OFFER_DEPTH_BANDS_SQL = PROMO_STEPS + """
SELECT promoted_label, source_product_group, depth_band_pct,
       count(DISTINCT offer_id) AS n_offers, count(*) AS n_pairs,
       CAST(SUM(CAST(flow AS DECIMAL(28,9))) AS DOUBLE) AS total_flow,
       CAST(SUM(CAST(flow AS DECIMAL(28,9))) AS DOUBLE) / count(DISTINCT offer_id) AS flow_per_offer
FROM (SELECT l.*, CAST(floor(CAST(round(o.depth * 100.0) AS INTEGER) / 10) * 10 AS INTEGER) AS depth_band_pct
      FROM labelled l JOIN offers o USING (offer_id) WHERE source_assortment IS NOT NULL)
GROUP BY ALL
"""

PROMO_SWITCHING_JOB_SQL = PROMO_STEPS + """
, share AS (
    SELECT assortment AS promoted_label, source_of_change,
           CAST(SUM(CAST(gain_loss_net AS DECIMAL(28,9))) AS DOUBLE) AS gain_loss_net,
           CAST(SUM(CAST(total_gain_loss AS DECIMAL(28,9))) AS DOUBLE) AS total_gain_loss
    FROM bridge WHERE assortment LIKE '%-On Promo week%' GROUP BY ALL
)
SELECT promoted_label, source_of_change, gain_loss_net, total_gain_loss,
       total_gain_loss / nullif(total_gain_loss, 0) AS proportion,
       gain_loss_net / nullif(CAST(SUM(CAST(gain_loss_net AS DECIMAL(28,9))) OVER (PARTITION BY promoted_label)
                                   AS DOUBLE), 0) AS share_of_total
FROM share
"""

PROMO_REPEAT_JOB_SQL = PROMO_STEPS.split("fam AS (")[0].rstrip().rstrip(",") + """
, sales AS (
    SELECT DISTINCT customer_id, article_id, district, txn_date FROM txn_lines
    WHERE division = '1005' AND amount > 0 AND quantity > 0 AND customer_id IS NOT NULL
),
buyers AS (
    SELECT DISTINCT o.*, s.customer_id
    FROM offers o JOIN sales s ON s.article_id = o.article_id AND s.district = o.district
                              AND s.txn_date BETWEEN o.promo_start AND o.promo_end
),
new_buyers AS (
    SELECT * FROM buyers b
    WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.customer_id = b.customer_id AND s.article_id = b.article_id
                      AND s.district = b.district AND s.txn_date BETWEEN b.promo_start - 56 AND b.promo_start - 1)
),
later AS (
    SELECT n.offer_id, n.customer_id,
           max(CASE WHEN EXISTS (SELECT 1 FROM promo_plan p WHERE p.promo_flag = 1 AND p.product_number = n.product_number
                                 AND p.district = n.district AND s.txn_date BETWEEN p.promo_start AND p.promo_end)
                    THEN 0 ELSE 1 END) AS full_price
    FROM new_buyers n JOIN sales s ON s.customer_id = n.customer_id AND s.article_id = n.article_id
                                  AND s.district = n.district AND s.txn_date BETWEEN n.promo_end + 1 AND n.promo_end + 56
    GROUP BY ALL
),
counted AS (
    SELECT o.offer_id, o.product_number, o.district, o.promo_start,
           (SELECT count(*) FROM buyers b WHERE b.offer_id = o.offer_id) AS n_buyers,
           (SELECT count(*) FROM new_buyers b WHERE b.offer_id = o.offer_id) AS n_new,
           (SELECT count(*) FROM later l WHERE l.offer_id = o.offer_id) AS n_repeat,
           (SELECT count(*) FROM later l WHERE l.offer_id = o.offer_id AND l.full_price = 1) AS n_full_price_repeat
    FROM offers o
)
SELECT *, CASE WHEN n_new > 0 THEN CAST(n_repeat AS DOUBLE) / n_new END AS repeat_rate FROM counted
"""

PROMO_UPLIFT_JOB_SQL = PROMO_STEPS.split("fam AS (")[0].rstrip().rstrip(",") + """
, daily AS (
    SELECT t.article_id, t.district, t.txn_date, sum(CAST(t.volume AS DECIMAL(28,9))) AS volume,
           t.article_id IN (SELECT article_id FROM article_assortment) AS listed
    FROM txn_lines t WHERE t.division = '1005' AND t.amount > 0 AND t.quantity > 0 AND t.volume IS NOT NULL GROUP BY ALL
),
listed_daily AS (SELECT district, txn_date, sum(volume) AS volume FROM daily WHERE listed GROUP BY ALL),
blocked AS (
    SELECT DISTINCT o.offer_id, p.district FROM offers o JOIN promo_plan p
      ON p.product_number = o.product_number AND p.promo_flag = 1
     AND p.promo_start <= o.promo_end AND p.promo_end >= o.pre_start AND p.promo_start <= p.promo_end
),
sold AS (
    SELECT o.offer_id, 'product' AS scope, d.district, d.txn_date, d.volume
    FROM offers o JOIN daily d ON d.article_id = o.article_id AND d.txn_date BETWEEN o.pre_start AND o.promo_end
    UNION ALL
    SELECT o.offer_id, 'protein', d.district, d.txn_date, d.volume
    FROM offers o JOIN daily d ON d.article_id = o.article_id AND NOT d.listed AND d.txn_date BETWEEN o.pre_start AND o.promo_end
    UNION ALL
    SELECT o.offer_id, 'protein', d.district, d.txn_date, d.volume
    FROM offers o JOIN listed_daily d ON d.txn_date BETWEEN o.pre_start AND o.promo_end
),
sums AS (
    SELECT s.offer_id, s.scope,
           coalesce(sum(CASE WHEN s.district = o.district AND s.txn_date BETWEEN o.pre_start AND o.pre_end THEN s.volume END), 0)::DOUBLE AS pre,
           coalesce(sum(CASE WHEN s.district = o.district AND s.txn_date BETWEEN o.promo_start AND o.promo_end THEN s.volume END), 0)::DOUBLE AS promo,
           sum(CASE WHEN s.district <> o.district AND b.district IS NULL AND s.txn_date BETWEEN o.pre_start AND o.pre_end THEN s.volume END)::DOUBLE AS control_pre,
           coalesce(sum(CASE WHEN s.district <> o.district AND b.district IS NULL AND s.txn_date BETWEEN o.promo_start AND o.promo_end
                             THEN s.volume END), 0)::DOUBLE AS control_promo
    FROM sold s JOIN offers o USING (offer_id) LEFT JOIN blocked b ON b.offer_id = s.offer_id AND b.district = s.district
    GROUP BY s.offer_id, s.scope
),
judged AS (SELECT *, pre * control_promo / nullif(control_pre, 0) AS expected FROM sums)
SELECT o.offer_id, o.product_number, o.district, o.promo_start, coalesce(a.pre, 0) AS pre_volume, coalesce(a.promo, 0) AS promo_volume,
       a.expected AS expected_volume, a.promo - a.expected AS uplift, b.promo - b.expected AS protein_uplift
FROM offers o LEFT JOIN judged a ON a.offer_id = o.offer_id AND a.scope = 'product'
LEFT JOIN judged b ON b.offer_id = o.offer_id AND b.scope = 'protein'
"""

ORACLES = {
    "promo_uplift_job": PROMO_UPLIFT_JOB_SQL,
    "depth_correlation_by_assortment_dedup": DEPTH_CORRELATION_BY_ASSORTMENT_DEDUP_SQL,
    "promo_bridge_excluding_assortment": PROMO_BRIDGE_EXCLUDING_ASSORTMENT_SQL,
    "promo_offers_by_master": PROMO_OFFERS_BY_MASTER_SQL,
    "promo_repeat_job": PROMO_REPEAT_JOB_SQL,
    "promo_calendar": PROMO_CALENDAR_SQL,
    "promo_offers": PROMO_OFFERS_SQL,
    "family_assortments": FAMILY_ASSORTMENTS_SQL,
    "offer_universe": OFFER_UNIVERSE_SQL,
    "offer_sku_counts": OFFER_SKU_COUNTS_SQL,
    "promo_pre_post_volume": PROMO_PRE_POST_VOLUME_SQL,
    "classify_offer_customers": CLASSIFY_OFFER_CUSTOMERS_SQL,
    "offer_lifecycle_counts": OFFER_LIFECYCLE_COUNTS_SQL,
    "decompose_offer_change": DECOMPOSE_OFFER_CHANGE_SQL,
    "promo_switching_pairs": PROMO_SWITCHING_PAIRS_SQL,
    "label_promo_pairs": LABEL_PROMO_PAIRS_SQL,
    "promo_switching_weekly": PROMO_SWITCHING_WEEKLY_SQL,
    "offer_depth_bands": OFFER_DEPTH_BANDS_SQL,
    "depth_correlation_by_family": DEPTH_CORRELATION_BY_FAMILY_SQL,
    "depth_correlation_by_assortment": DEPTH_CORRELATION_BY_ASSORTMENT_SQL,
    "depth_correlation_dedup": DEPTH_CORRELATION_DEDUP_SQL,
    "depth_correlation_average_ties": DEPTH_CORRELATION_AVERAGE_TIES_SQL,
    "promo_gain_loss_bridge": PROMO_GAIN_LOSS_BRIDGE_SQL,
    "promo_gain_loss_report": PROMO_GAIN_LOSS_REPORT_SQL,
    "promo_volume_change": PROMO_VOLUME_CHANGE_SQL,
    "promo_switching_job": PROMO_SWITCHING_JOB_SQL,
    "promo_source_share": PROMO_SWITCHING_JOB_SQL,
}
