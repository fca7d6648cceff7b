"""DuckDB SQL equivalents of the ``report`` plans, using the default run parameters."""

from salesgap.functions.values_sql import LOST_SALES, SALES_ROWS
from salesgap.plans.sellers_sql import HELD_SHARES, WEEKLY_SHARES
from salesgap.plans.series_sql import (
    CLEAN_SNAPSHOTS,
    EXPECTED_SALES,
    LATEST_SALES_SNAPSHOT,
    SERIES_CTES,
)

WEEKLY_BUY_BOX = (
    f"SELECT * EXCLUDE (loaded_at) FROM ({WEEKLY_SHARES}) WHERE period = '2025-03-30'"
)

HISTORY_FLAGS = f"""
SELECT product_id, count(period) AS weeks_available, (weeks_available < 26)::INT AS flag
FROM ({LATEST_SALES_SNAPSHOT}) GROUP BY product_id"""

SALES_BASELINE = f"""
SELECT product_id, DATE '2025-03-30' AS period, sales AS anchor, weeks_available, flag
FROM ({HISTORY_FLAGS}) LEFT JOIN (FROM ({EXPECTED_SALES}) WHERE period = '2025-03-30') USING (product_id)"""

ALLOCATED_SHARES = f"""
SELECT *, {LOST_SALES} AS lost_sales
FROM (SELECT product_id, seller_name, buy_box_percent, period, flag, source, sales AS own_anchor,
             coalesce(sales, avg(sales) OVER (PARTITION BY period)) AS anchor, sales IS NULL AS imputed
      FROM ({WEEKLY_SHARES}) LEFT JOIN ({EXPECTED_SALES}) USING (product_id, period)
      LEFT JOIN ({HISTORY_FLAGS}) USING (product_id))"""

REPORT_FOR_ALL_WEEKS = f"""
SELECT product_id, seller_name, buy_box_percent, period::VARCHAR AS period, anchor, lost_sales, flag::DOUBLE AS flag,
       '2025-04-09' AS report_run_date
FROM ({ALLOCATED_SHARES})"""

LOST_SALES_REPORT = (
    f"SELECT * FROM ({REPORT_FOR_ALL_WEEKS}) WHERE period = '2025-03-30'"
)

LOST_SALES_POINT_IN_TIME = f"""
WITH RECURSIVE snapshot AS (SELECT *, week AS as_of FROM ({CLEAN_SNAPSHOTS})), {SERIES_CTES},
arrived AS (
    SELECT * FROM ({WEEKLY_SHARES}) JOIN (SELECT DISTINCT week FROM ({SALES_ROWS})) ON week = period + 7
    WHERE loaded_at::DATE <= week),
anchored AS (
    SELECT product_id, seller_name, buy_box_percent, period, week, flag,
           coalesce(sales, avg(sales) OVER (PARTITION BY week)) AS anchor
    FROM arrived
    LEFT JOIN (FROM filled UNION ALL BY NAME FROM forecast) USING (week, product_id, period)
    LEFT JOIN (SELECT week, product_id, count(period) < 26 AS flag FROM snapshot GROUP BY ALL) USING (week, product_id))
SELECT product_id, seller_name, buy_box_percent, period::VARCHAR AS period, anchor, {LOST_SALES} AS lost_sales,
       flag::DOUBLE AS flag, week::VARCHAR AS report_run_date
FROM anchored"""

LOST_SALES_NORMALISED = f"""
SELECT *, anchor * share AS lost_sales
FROM (SELECT product_id, seller_name, share, coalesce(own.anchor, avg(own.anchor) OVER ()) AS anchor,
             own.anchor IS NULL AS imputed
      FROM ({HELD_SHARES}) held LEFT JOIN ({SALES_BASELINE}) own USING (product_id)
      WHERE held.period = '2025-03-30')"""
