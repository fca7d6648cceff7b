"""DuckDB reference queries for ``audits``, using the default run parameters."""

from salesgap.plans.report_sql import REPORT_FOR_ALL_WEEKS
from salesgap.plans.sellers_sql import WEEKLY_SHARES

REPORT_INTEGRITY_AUDIT = """
SELECT period, count(*) AS row_count, count(DISTINCT report_run_date) AS run_dates,
       count(*) - count(DISTINCT (product_id, seller_name, buy_box_percent, anchor, lost_sales, flag, report_run_date))
           AS repeated_rows,
       count(*) FILTER (coalesce(product_id, '') IN ('', 'None', 'nan')) AS keyless_rows,
       count(*) - count(lost_sales) AS unpriced_rows,
       count(*) FILTER (abs(lost_sales - expected) > 0.006 OR (lost_sales IS NULL) <> (expected IS NULL))
           AS miscalculated_rows,
       count(DISTINCT product_id) FILTER (allocated > 100.505) AS overallocated_products
FROM (SELECT *, anchor * buy_box_percent / 100 AS expected,
             sum(buy_box_percent) OVER (PARTITION BY period, product_id) AS allocated
      FROM published_report)
GROUP BY period"""

REPORT_RESTATEMENT = f"""
WITH stored AS (SELECT period, product_id, count(*) AS n, sum(lost_sales) AS total FROM published_report GROUP BY ALL),
fresh AS (
    SELECT period, product_id, count(*) AS n, sum(lost_sales) AS total
    FROM ({REPORT_FOR_ALL_WEEKS}) WHERE period IN (SELECT period FROM stored) GROUP BY ALL)
SELECT coalesce(stored.period, fresh.period) AS period, coalesce(stored.product_id, fresh.product_id) AS product_id,
       coalesce(stored.n, 0) AS stored_rows, coalesce(fresh.n, 0) AS fresh_rows,
       round(coalesce(stored.total, 0), 2) AS stored_lost_sales, round(coalesce(fresh.total, 0), 2) AS fresh_lost_sales,
       CASE WHEN stored_rows = 0 THEN 'new' WHEN fresh_rows = 0 THEN 'orphaned'
            WHEN stored_rows = fresh_rows AND stored_lost_sales = fresh_lost_sales THEN 'same'
            ELSE 'restated' END AS status
FROM stored FULL JOIN fresh
  ON stored.period = fresh.period AND stored.product_id IS NOT DISTINCT FROM fresh.product_id"""

LATE_SHARE_RERUN_LIST = f"""
WITH late AS (
    SELECT runs.period, product_id, last_run, count(*) AS late_rows, max(loaded_at) AS last_loaded_at
    FROM ({WEEKLY_SHARES}) shares
    JOIN (SELECT period, max(report_run_date)::DATE AS last_run FROM published_report GROUP BY 1) runs
      ON runs.period::DATE = shares.period
    WHERE loaded_at::DATE > last_run GROUP BY ALL)
SELECT *, (SELECT count(*) FROM published_report stored
           WHERE stored.period = late.period AND stored.product_id IS NOT DISTINCT FROM late.product_id) AS stored_rows
FROM late"""

REPORT_REPLACE_PREVIEW = """
WITH weeks AS (
    SELECT batch_id, period, count(DISTINCT [product_id]) AS products, count(*) AS added_rows
    FROM report_batches GROUP BY ALL),
fates AS (
    SELECT batch_id, period,
           EXISTS (FROM report_batches b WHERE b.batch_id = weeks.batch_id
                   AND b.product_id IS NOT DISTINCT FROM stored.product_id) AS deleted,
           EXISTS (FROM report_batches b WHERE b.batch_id = weeks.batch_id AND b.period = weeks.period
                   AND b.product_id IS NOT DISTINCT FROM stored.product_id) AS replaced
    FROM weeks JOIN published_report stored USING (period))
SELECT batch_id, period, products, added_rows, count(*) FILTER (deleted) AS deleted_rows,
       count(*) FILTER (deleted AND NOT replaced) AS unreplaced_rows, count(*) FILTER (NOT deleted) AS kept_rows
FROM weeks LEFT JOIN fates USING (batch_id, period) GROUP BY ALL"""
