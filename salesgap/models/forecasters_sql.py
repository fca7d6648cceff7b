"""DuckDB reference queries for ``forecasters``, using the default run parameters."""

from salesgap.plans.series_sql import OBSERVED_SALES, SALES_SERIES_FILLED

FORECAST_WINDOW_SELECTION = f"""
WITH tried AS (
    SELECT product_id, period, sales, length, source = 'observed' AND lag(source) OVER weeks = 'observed' AS is_case,
           avg(sales) OVER (weeks ROWS BETWEEN length PRECEDING AND 1 PRECEDING) AS forecast,
           avg(sales) OVER (weeks ROWS length - 1 PRECEDING) AS following
    FROM (SELECT *, unnest([4, 8, 13, 26, 52]) AS length FROM ({SALES_SERIES_FILLED}) WHERE sales IS NOT NULL)
    WINDOW weeks AS (PARTITION BY product_id, length ORDER BY period)),
fits AS (
    SELECT product_id, length, count(*) FILTER (is_case) AS cases, avg(abs(forecast - sales)) FILTER (is_case) AS mae,
           arg_max(following, period) AS next_forecast
    FROM tried GROUP BY ALL)
SELECT DISTINCT ON (product_id) product_id, cases, length AS best_window, mae AS best_mae,
       max(mae) FILTER (length = 26) OVER product AS standard_mae, next_forecast
FROM fits WHERE cases >= 8 WINDOW product AS (PARTITION BY product_id)
QUALIFY mae <= min(mae) OVER product + 0.000001 ORDER BY product_id, length"""

SALES_SMOOTHING_FIT = f"""
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY period) AS number,
           count(*) OVER (PARTITION BY product_id) AS points
    FROM ({OBSERVED_SALES})),
smoothed AS (
    SELECT product_id, points, number, unnest(range(1, 10)) / 10 AS alpha, sales AS level, 0::DOUBLE AS squares
    FROM numbered WHERE number = 1 AND points >= 8
    UNION ALL
    SELECT s.product_id, s.points, n.number, alpha, level + alpha * (sales - level), squares + (sales - level) ^ 2
    FROM smoothed s JOIN numbered n ON n.product_id = s.product_id AND n.number = s.number + 1)
SELECT DISTINCT ON (product_id) product_id, points, alpha, sqrt(squares / (points - 1)) AS rmse, level AS next_forecast
FROM smoothed WHERE number = points
QUALIFY rmse <= min(rmse) OVER (PARTITION BY product_id) + 0.000001 ORDER BY product_id, alpha"""
