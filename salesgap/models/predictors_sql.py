"""DuckDB reference queries for the model-independent outputs of ``predictors``, using the default run parameters."""

from salesgap.plans.report_sql import SALES_BASELINE, WEEKLY_BUY_BOX
from salesgap.plans.sellers_sql import BUY_BOX_CURRENT_SHARES, BUY_BOX_LEADERS
from salesgap.plans.series_sql import OBSERVED_SALES

SALES_TEST_WEEKS = f"""
WITH observed AS ({OBSERVED_SALES})
SELECT a.product_id, a.period, a.sales AS actual, avg(b.sales) AS baseline, arg_max(b.sales, b.period) AS last_sales
FROM observed a JOIN observed b ON a.product_id = b.product_id AND a.period - b.period BETWEEN 7 AND 26 * 7
WHERE a.period >= '2025-01-12' GROUP BY ALL"""

LISTED_ANCHORS = f"""
SELECT DISTINCT product_id, anchor FROM ({WEEKLY_BUY_BOX}) LEFT JOIN ({SALES_BASELINE}) USING (product_id)
WHERE product_id IS NOT NULL"""

LOST_LEADS = f"""
WITH leaders AS ({BUY_BOX_LEADERS})
SELECT a.product_id, a.period, a.leader, b.changed AS lost
FROM leaders a LEFT JOIN leaders b ON a.product_id = b.product_id AND b.period = a.period + 7
WHERE a.period >= '2025-01-12'"""

STOREFRONT_SHARE_EFFECT = f"""
SELECT count(DISTINCT product_id) AS products, count(*) AS points,
       if(sum(x * x) >= 1e-9, sum(x * y) / sum(x * x), NULL) AS slope,
       if(sum(y * y) >= 1e-9, slope ^ 2 * sum(x * x) / sum(y * y), NULL) AS r_squared
FROM (SELECT product_id, (buy_box_percent - avg(buy_box_percent) OVER product) / 100 AS x,
             ln(sales) - avg(ln(sales)) OVER product AS y
      FROM ({BUY_BOX_CURRENT_SHARES}) JOIN ({OBSERVED_SALES}) USING (product_id, period)
      WHERE seller_name = 'Brand Storefront' AND buy_box_percent BETWEEN 0 AND 100 AND sales > 0
      WINDOW product AS (PARTITION BY product_id) QUALIFY count(*) OVER product >= 2)"""
