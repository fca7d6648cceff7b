"""DuckDB SQL equivalents of the ``inputs`` plans, using the default run parameters."""

from salesgap.functions.values_sql import FEED_ROWS, SALES_ROWS
from salesgap.plans.sellers_sql import LAST_LOADED_SHARES, WEEKLY_SHARES

MARKETPLACE_ROWS = (
    "SELECT * FROM buy_box WHERE marketplace = 'Main' AND reporting_range = 'Weekly'"
)

SALES_TABLE_PROFILE = f"""
SELECT count(*) AS row_count, count(product_id) AS product_id_count, count(week) AS week_count,
       count(period) AS period_count, count(sales) AS sales_count, count(DISTINCT week) AS snapshots,
       max(week) AS latest_week
FROM ({SALES_ROWS})"""

SALES_INPUT_QUARANTINE = f"""
SELECT product_id, raw_week AS week, raw_period AS period, sales, fault
FROM (SELECT *, CASE WHEN week IS NULL THEN 'bad_week' WHEN period IS NULL THEN 'bad_period'
                     WHEN product_id IS NULL THEN 'no_product'
                     WHEN count(*) OVER (PARTITION BY product_id, week, period) > 1 THEN 'repeated_key'
                     WHEN dayofweek(period) <> 0 THEN 'not_sunday' END AS fault
      FROM ({SALES_ROWS}))
WHERE fault IS NOT NULL"""

BUY_BOX_INPUT_CHECK = f"""
SELECT marketplace, reporting_range,
       CASE WHEN moment IS NULL THEN 'bad_period'
            WHEN moment::TIME > '00:00' OR (reporting_range = 'Weekly' AND dayofweek(moment) <> 0) THEN 'off_calendar'
            WHEN product_id IS NULL OR product_id = '' THEN 'no_product'
            WHEN seller_name IS NULL OR seller_name = '' THEN 'no_seller'
            WHEN buy_box_percent IS NULL THEN 'no_share'
            WHEN buy_box_percent < 0 OR buy_box_percent > 100 THEN 'share_out_of_range'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM ({FEED_ROWS}) GROUP BY ALL"""

BUY_BOX_SHARE_AUDIT = f"""
SELECT product_id, period, count(*) AS row_count, count(*) - count(DISTINCT [seller_name]) AS surplus_rows,
       count(*) - count(buy_box_percent) AS missing_shares,
       count(*) FILTER (buy_box_percent < 0 OR buy_box_percent > 100) AS out_of_range,
       round(coalesce(sum(buy_box_percent), 0), 2) AS total_percent
FROM ({WEEKLY_SHARES}) WHERE product_id IS NOT NULL GROUP BY ALL
HAVING surplus_rows > 0 OR missing_shares > 0 OR out_of_range > 0 OR total_percent NOT BETWEEN 99.5 AND 100.5"""

MONTHLY_SHARE_RECONCILIATION = f"""
WITH shares AS (
    SELECT *, date_trunc('month', period)::DATE AS month FROM ({LAST_LOADED_SHARES}) WHERE buy_box_percent IS NOT NULL),
weekly AS (
    SELECT product_id, seller_name, month, sum(buy_box_percent) / max(dates) AS weekly_mean
    FROM (SELECT *, count(DISTINCT period) OVER (PARTITION BY product_id, month) AS dates
          FROM shares WHERE reporting_range = 'Weekly')
    GROUP BY ALL),
monthly AS (
    SELECT product_id, seller_name, month, buy_box_percent AS monthly_percent
    FROM shares WHERE reporting_range = 'Monthly' AND period = month)
SELECT product_id, seller_name, month, monthly_percent, weekly_mean,
       CASE WHEN monthly_percent IS NULL THEN 'weekly_only' WHEN weekly_mean IS NULL THEN 'monthly_only'
            WHEN abs(monthly_percent - weekly_mean) > 1.0001 THEN 'differs' ELSE 'agrees' END AS status
FROM weekly FULL JOIN monthly USING (product_id, seller_name, month)"""
