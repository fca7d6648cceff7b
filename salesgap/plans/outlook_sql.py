"""DuckDB SQL equivalents of the ``outlook`` plans, using the default run parameters."""

from salesgap.plans.sellers_sql import BUY_BOX_LEADERS, HELD_SHARES, WEEKLY_SHARES
from salesgap.plans.series_sql import LATEST_SALES_SNAPSHOT, OBSERVED_SALES, SERIES_CTES

UNREPORTED_SALES = f"""
SELECT period, count(*) AS products, count(*) FILTER (NOT is_listed) AS unreported_products, sum(sold) AS sales,
       sum(if(is_listed, 0, sold)) AS unreported_sales
FROM (SELECT period, sales AS sold,
             EXISTS (FROM ({WEEKLY_SHARES}) s WHERE s.product_id = o.product_id AND s.period = o.period) AS is_listed
      FROM ({OBSERVED_SALES}) o)
WHERE period BETWEEN (SELECT min(period) FROM ({WEEKLY_SHARES})) AND (SELECT max(period) FROM ({WEEKLY_SHARES}))
GROUP BY period"""

LEAKAGE_OUTLOOK = f"""
WITH RECURSIVE snapshot AS (SELECT *, DATE '2025-06-29' AS as_of FROM ({LATEST_SALES_SNAPSHOT})), {SERIES_CTES}
SELECT product_id, period, sales AS forecast, rival_share, sales * rival_share AS sales_at_risk
FROM forecast
JOIN (SELECT product_id, weighted_avg((seller_name <> 'Brand Storefront')::INT, buy_box_percent) AS rival_share
      FROM ({HELD_SHARES}) WHERE DATE '2025-03-30' - period IN (0, 7, 14, 21) GROUP BY 1) USING (product_id)
WHERE period BETWEEN '2025-04-13' AND '2025-06-29'"""

STOREFRONT_RECOVERY_CURVE = f"""
WITH RECURSIVE leaders AS (FROM ({BUY_BOX_LEADERS}) WHERE dayofweek(period) = 0),
followed AS (
    SELECT product_id, period, 0 AS weeks_since_loss, false AS is_back
    FROM leaders WHERE changed AND previous_leader = 'Brand Storefront'
    UNION ALL
    SELECT l.product_id, l.period, weeks_since_loss + 1, leader = 'Brand Storefront'
    FROM followed f JOIN leaders l ON l.product_id = f.product_id AND l.period = f.period + 7 WHERE NOT is_back)
SELECT *, product(1 - recovered / at_risk) OVER (ORDER BY weeks_since_loss) AS still_lost
FROM (SELECT weeks_since_loss, count(*) AS at_risk, count(*) FILTER (is_back) AS recovered
      FROM followed WHERE weeks_since_loss > 0 GROUP BY 1)"""
