"""DuckDB reference queries for ``anchors``, using the default run parameters."""

from salesgap.plans.report_sql import ALLOCATED_SHARES, SALES_BASELINE, WEEKLY_BUY_BOX

ANCHOR_SOURCE_MIX = f"""
SELECT period, CASE WHEN NOT imputed THEN source WHEN anchor IS NULL THEN 'none' ELSE 'imputed' END AS source,
       count(*) AS row_count, count(DISTINCT product_id) AS products, count(*) FILTER (flag = 1) AS short_history_rows,
       coalesce(sum(lost_sales), 0) AS lost_sales
FROM ({ALLOCATED_SHARES}) GROUP BY 1, 2"""

IMPUTATION_SENSITIVITY = f"""
WITH shares AS (FROM ({WEEKLY_BUY_BOX}) LEFT JOIN ({SALES_BASELINE}) USING (product_id, period)),
products AS (SELECT DISTINCT product_id, anchor FROM shares),
methods AS (
    SELECT 'row_mean' AS method, avg(anchor) AS fill_value FROM shares
    UNION ALL SELECT 'product_mean', avg(anchor) FROM products
    UNION ALL SELECT 'product_median', median(anchor) FROM products
    UNION ALL SELECT 'zero', 0)
SELECT method, fill_value, (SELECT count(*) FROM shares WHERE anchor IS NULL) AS filled_rows,
       (SELECT coalesce(sum(fill_value * buy_box_percent / 100), 0) FROM shares WHERE anchor IS NULL)
           AS filled_lost_sales,
       (SELECT coalesce(sum(coalesce(anchor, fill_value) * buy_box_percent / 100), 0) FROM shares) AS total_lost_sales
FROM methods"""

UNMATCHED_PRODUCT_CODES = rf"""
WITH baseline AS ({SALES_BASELINE}),
unmatched AS (
    SELECT product_id, count(*) AS share_rows, ltrim(regexp_replace(trim(product_id, ' '), '\.0$', ''), '0') AS repaired
    FROM ({WEEKLY_BUY_BOX})
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM baseline WHERE anchor IS NOT NULL)
    GROUP BY 1),
explained AS (
    SELECT *, CASE WHEN product_id IN (SELECT product_id FROM baseline) THEN 'no_value_for_week'
                   WHEN product_id IN (SELECT product_id FROM sales_history) THEN 'not_in_newest_snapshot'
                   WHEN repaired IN (SELECT product_id FROM baseline) THEN 'code_format'
                   ELSE 'unknown' END AS reason
    FROM unmatched)
SELECT product_id, share_rows, reason, if(reason = 'code_format', repaired, NULL) AS suggested_id FROM explained"""
