"""DuckDB SQL fragments for parsing dates and numbers, shared by the ``_sql`` modules."""

SALES_ROWS = r"""
SELECT product_id, week AS raw_week, period AS raw_period, sales AS raw_sales,
       CASE WHEN regexp_full_match(week, '\d{4}-\d\d?-\d\d?') AND week >= '0001'
            THEN try_cast(week AS DATE) END AS week,
       CASE WHEN regexp_full_match(period, '\d{4}-\d\d?-\d\d?') AND period >= '0001'
            THEN try_cast(period AS DATE) END AS period,
       CASE WHEN NOT isnan(sales) THEN sales END AS sales
FROM sales_history"""

FEED_ROWS = r"""
SELECT product_code AS product_id, buy_box_winning_seller AS seller_name,
       CASE WHEN NOT isnan(observed_buy_box) THEN observed_buy_box END AS buy_box_percent,
       CASE WHEN regexp_full_match(period, '\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND period >= '0001'
            THEN try_cast(period AS TIMESTAMP) END AS moment,
       *
FROM buy_box"""

LOST_SALES = "round_even(anchor * (buy_box_percent / 100) * 100, 0) / 100"
