"""DuckDB reference queries for the final state of each streaming table, using the default run parameters."""

from salesgap.functions.values_sql import FEED_ROWS
from salesgap.plans.report_sql import ALLOCATED_SHARES, SALES_BASELINE
from salesgap.plans.sellers_sql import (
    BUY_BOX_CURRENT_SHARES,
    BUY_BOX_LEADERS,
    WEEKLY_SHARES,
)
from salesgap.plans.series_sql import LATEST_WEEK

INGESTED_SHARES = f"""
SELECT DISTINCT product_id, seller_name, buy_box_percent, moment AS period, marketplace, reporting_range
FROM ({FEED_ROWS}) WHERE moment IS NOT NULL"""

FEED_COUNTS = f"""
SELECT loaded_at::DATE AS load_day, marketplace, reporting_range, count(*) AS row_count,
       count(*) - count(moment) AS bad_periods, count(*) - count(buy_box_percent) AS missing_shares,
       count(*) FILTER (reporting_range = 'Weekly' AND loaded_at::DATE - moment::DATE > 7) AS late_rows,
       max(loaded_at::DATE - moment::DATE)::INT AS max_lag_days
FROM ({FEED_ROWS}) GROUP BY ALL"""

NEW_SELLER_ALERTS = f"""
SELECT product_id, seller_name, min(period) AS first_period,
       first(buy_box_percent ORDER BY period, buy_box_percent DESC) AS first_percent
FROM ({WEEKLY_SHARES}) WHERE product_id <> '' AND seller_name <> '' AND buy_box_percent > 0
GROUP BY 1, 2 QUALIFY first_period > min(first_period) OVER (PARTITION BY product_id)"""

STOREFRONT_LOSS_ALERTS = f"""
WITH own AS (FROM ({BUY_BOX_CURRENT_SHARES}) WHERE seller_name = 'Brand Storefront')
SELECT lost.product_id, lost.period, leader AS new_leader, leader_percent AS new_leader_percent,
       earlier.buy_box_percent AS own_percent_before, coalesce(later.buy_box_percent, 0) AS own_percent_now
FROM ({BUY_BOX_LEADERS}) lost
JOIN own earlier ON earlier.product_id = lost.product_id AND earlier.period = lost.period - 7
LEFT JOIN own later ON later.product_id = lost.product_id AND later.period = lost.period
WHERE previous_leader = 'Brand Storefront' AND changed"""

SELLER_TOTALS = f"""
SELECT period, seller_name, count(*) AS row_count, count(*) FILTER (imputed) AS imputed_rows,
       coalesce(sum(lost_sales), 0) AS lost_sales
FROM ({ALLOCATED_SHARES}) GROUP BY ALL"""

CURRENT_ANCHORS = f"SELECT product_id, ({LATEST_WEEK}) AS week, anchor, weeks_available, flag FROM ({SALES_BASELINE})"

LATEST_RUNS = """
SELECT * FROM (FROM published_report UNION ALL BY NAME FROM report_batches)
QUALIFY rank() OVER (PARTITION BY period, product_id ORDER BY batch_id DESC NULLS LAST) = 1"""
