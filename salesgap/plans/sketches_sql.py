"""DuckDB reference queries for the exact values that ``sketches`` estimates, using the default run parameters."""

from salesgap.plans.sellers_sql import WEEKLY_SHARES

EXACT_SELLER_REACH = f"""
SELECT seller_name, month, count(*) AS row_count, count(DISTINCT product_id) AS products
FROM (SELECT *, unnest([strftime(period, '%Y-%m'), 'all']) AS month FROM ({WEEKLY_SHARES}))
WHERE product_id IS NOT NULL AND seller_name IS NOT NULL AND buy_box_percent > 0 GROUP BY ALL"""

SORTED_LOST_SALES = """
SELECT label AS period, list(lost_sales ORDER BY lost_sales) AS amounts
FROM (SELECT lost_sales, unnest([period, 'all']) AS label FROM published_report WHERE lost_sales IS NOT NULL)
GROUP BY 1"""

EXACT_SELLER_ROWS = """
SELECT buy_box_winning_seller AS seller_name, count(*) AS row_count
FROM buy_box WHERE seller_name IS NOT NULL GROUP BY 1"""
