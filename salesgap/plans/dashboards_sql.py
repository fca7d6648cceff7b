"""DuckDB SQL equivalents of the ``dashboards`` plans, using the default run parameters."""

LOST_SALES_BY_SELLER = """
WITH totals AS (
    SELECT period, seller_name, count(DISTINCT product_id) AS products,
           round(coalesce(sum(r.lost_sales), 0), 2) AS lost_sales,
           round(coalesce(sum(r.lost_sales) FILTER (flag = 1), 0), 2) AS short_history_lost_sales
    FROM published_report r GROUP BY ALL)
SELECT a.*, rank() OVER (PARTITION BY a.period ORDER BY a.lost_sales DESC) AS seller_rank,
       if(a.period::DATE - 7 IN (SELECT period::DATE FROM totals), coalesce(b.lost_sales, 0), NULL)
           AS previous_lost_sales
FROM totals a
LEFT JOIN totals b ON b.period::DATE = a.period::DATE - 7 AND a.seller_name IS NOT DISTINCT FROM b.seller_name"""

TOP_PRODUCTS_PER_SELLER = """
SELECT seller_name, product_id,
       row_number() OVER (PARTITION BY seller_name ORDER BY total DESC, product_id)::INT AS product_rank,
       total AS lost_sales, weeks
FROM (SELECT seller_name, product_id, round(sum(lost_sales), 2) AS total, count(DISTINCT period) AS weeks
      FROM published_report WHERE seller_name IS NOT NULL AND product_id IS NOT NULL AND lost_sales IS NOT NULL
      GROUP BY ALL)
QUALIFY product_rank <= 10"""

STOREFRONT_LEAKAGE = """
SELECT *, leaked_sales / nullif(kept_sales + leaked_sales, 0) AS leak_rate,
       sum(leaked_sales) OVER (ORDER BY leaked_sales DESC, product_id)
           / nullif(round(sum(leaked_sales) OVER (), 2), 0) AS cumulative_share
FROM (SELECT product_id,
             round(coalesce(sum(lost_sales) FILTER (seller_name = 'Brand Storefront'), 0), 2) AS kept_sales,
             round(coalesce(sum(lost_sales) FILTER (seller_name IS DISTINCT FROM 'Brand Storefront'), 0), 2)
                 AS leaked_sales
      FROM published_report WHERE product_id IS NOT NULL GROUP BY 1)"""

LOST_SALES_ROLLUP = """
SELECT grain, if(grain IN ('month_seller', 'month'), period[:7], NULL) AS month,
       if(grain IN ('month_seller', 'seller'), seller_name, NULL) AS seller_name, count(*) AS row_count,
       count(DISTINCT product_id) AS products, round(coalesce(sum(lost_sales), 0), 2) AS lost_sales
FROM (SELECT *, unnest(['month_seller', 'month', 'seller', 'total']) AS grain FROM published_report)
GROUP BY 1, 2, 3"""

LEAKAGE_CHANGE_DRIVERS = """
WITH weeks AS (
    SELECT product_id, period, max(anchor) AS anchor,
           round(coalesce(sum(buy_box_percent) FILTER (seller_name IS DISTINCT FROM 'Brand Storefront'), 0), 2)
               AS rival_percent
    FROM published_report GROUP BY ALL)
SELECT a.*, (a.anchor - b.anchor) * b.rival_percent / 100 AS demand_effect,
       a.anchor * (a.rival_percent - b.rival_percent) / 100 AS share_effect
FROM weeks a JOIN weeks b ON a.product_id = b.product_id AND b.period::DATE = a.period::DATE - 7
WHERE a.anchor IS NOT NULL AND b.anchor IS NOT NULL"""
