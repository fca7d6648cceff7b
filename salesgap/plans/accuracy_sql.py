"""DuckDB reference queries for ``accuracy``, using the default run parameters."""

from salesgap.plans.series_sql import (
    CLEAN_SNAPSHOTS,
    LATEST_SALES_SNAPSHOT,
    LATEST_WEEK,
    OBSERVED_SALES,
    SALES_SERIES_FILLED,
    SERIES_CTES,
)

BACKTEST_CASES = f"""
WITH RECURSIVE weeks AS ({SALES_SERIES_FILLED}),
replayed AS (
    SELECT product_id, period, count(*) OVER (PARTITION BY product_id ORDER BY period) < 26 AS short_history, 0 AS step,
           list(sales) OVER (PARTITION BY product_id ORDER BY period ROWS 25 PRECEDING) AS recent
    FROM weeks QUALIFY source = 'observed'
    UNION ALL
    SELECT product_id, period + 7, short_history, step + 1,
           list_append(if(len(recent) = 26, recent[2:], recent), list_reduce(recent, lambda a, b: a + b) / len(recent))
    FROM replayed WHERE step < 12)
SELECT step, short_history, recent[-1] AS forecast, sales AS actual, forecast - actual AS error
FROM replayed JOIN weeks USING (product_id, period) WHERE step > 0 AND source = 'observed' AND forecast IS NOT NULL"""

FORECAST_BACKTEST = f"""
SELECT step, short_history, count(*) AS cases, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse, avg(error) AS bias,
       sum(abs(error)) / nullif(sum(abs(actual)), 0) AS wape
FROM ({BACKTEST_CASES}) GROUP BY ALL"""

FORECAST_VS_LATER_ACTUALS = f"""
WITH RECURSIVE snapshot AS (SELECT *, week AS as_of FROM ({CLEAN_SNAPSHOTS}) WHERE week < ({LATEST_WEEK})),
{SERIES_CTES}
SELECT f.week, product_id, period, step, f.sales AS forecast, newest.sales AS actual
FROM forecast f JOIN ({LATEST_SALES_SNAPSHOT}) newest USING (product_id, period)
WHERE f.sales IS NOT NULL AND newest.sales IS NOT NULL"""

INTERPOLATION_HOLDOUT_ERROR = f"""
SELECT ((x1 - x0) // 7)::INT AS span_weeks, count(*) AS cases, avg(abs(error)) AS mae,
       sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM (SELECT sales, lag(period) OVER weeks AS x0, lag(sales) OVER weeks AS y0, lead(period) OVER weeks AS x1,
             lead(sales) OVER weeks AS y1, y0 + (y1 - y0) * (period - x0) / (x1 - x0) - sales AS error
      FROM ({OBSERVED_SALES}) WINDOW weeks AS (PARTITION BY product_id ORDER BY period))
WHERE error IS NOT NULL GROUP BY 1"""
