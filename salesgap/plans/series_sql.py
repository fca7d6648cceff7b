"""DuckDB reference queries for ``series``, using the default run parameters."""

from salesgap.functions.values_sql import SALES_ROWS

CLEAN_SNAPSHOTS = f"""
SELECT product_id, week, period, max(sales) AS sales
FROM ({SALES_ROWS}) WHERE product_id IS NOT NULL AND week IS NOT NULL GROUP BY ALL"""

LATEST_WEEK = f"SELECT max(week) AS latest_week FROM ({SALES_ROWS})"

LATEST_SALES_SNAPSHOT = (
    f"SELECT * FROM ({CLEAN_SNAPSHOTS}) WHERE week = ({LATEST_WEEK})"
)

# Defines the bounds, filled and forecast CTEs. Requires a ``snapshot`` table of cleaned rows with an ``as_of`` column.
SERIES_CTES = """
bounds AS (
    SELECT week, product_id, min(period) AS first_period, max(period) AS last_period,
           first_period + ((7 - dayofweek(first_period)) % 7)::INT AS first_sunday,
           CASE WHEN first_sunday <= last_period THEN last_period - dayofweek(last_period)::INT END AS last_sunday,
           coalesce((last_sunday - first_sunday) // 7 + 1, 0)::INT AS calendar_weeks,
           CASE WHEN calendar_weeks > 0 THEN greatest(12, (as_of - last_sunday) // 7 + 1)::INT END AS horizon
    FROM snapshot GROUP BY week, product_id, as_of),
calendar AS (
    SELECT week, product_id, unnest(generate_series(first_sunday, last_sunday, INTERVAL 7 DAYS))::DATE AS period
    FROM bounds),
neighbours AS (
    SELECT week, product_id, period, sales AS known,
           last_value(sales IGNORE NULLS) OVER earlier AS y0, max(period) FILTER (sales IS NOT NULL) OVER earlier AS x0,
           last_value(sales IGNORE NULLS) OVER later AS y1, min(period) FILTER (sales IS NOT NULL) OVER later AS x1
    FROM calendar LEFT JOIN snapshot USING (week, product_id, period)
    WINDOW earlier AS (PARTITION BY week, product_id ORDER BY period),
           later AS (PARTITION BY week, product_id ORDER BY period DESC)),
filled AS (
    SELECT week, product_id, period,
           CASE WHEN known IS NOT NULL OR y1 IS NULL THEN y0
                ELSE (y1 - y0) / ((x1 - x0) // 7) * ((period - x0) // 7) + y0 END AS sales,
           CASE WHEN known IS NOT NULL THEN 'observed' WHEN y0 IS NULL THEN 'missing'
                WHEN y1 IS NULL THEN 'carried' ELSE 'interpolated' END AS source
    FROM neighbours),
extended AS (
    SELECT week, product_id, last_sunday, horizon, 0 AS step, list(sales ORDER BY period) AS recent
    FROM filled JOIN bounds USING (week, product_id) WHERE period > last_sunday - 26 * 7 GROUP BY ALL
    UNION ALL
    SELECT week, product_id, last_sunday, horizon, step + 1,
           list_append(if(len(recent) = 26, recent[2:], recent), list_reduce(recent, lambda a, b: a + b) / len(recent))
    FROM extended WHERE step < horizon),
forecast AS (
    SELECT week, product_id, last_sunday + 7 * step AS period, step, recent[-1] AS sales
    FROM extended WHERE step > 0)"""

WITH_SERIES = f"""
WITH RECURSIVE snapshot AS (SELECT *, DATE '2025-04-09' AS as_of FROM ({LATEST_SALES_SNAPSHOT})), {SERIES_CTES}"""

SALES_SERIES_FILLED = f"{WITH_SERIES} SELECT * EXCLUDE (week) FROM filled"

OBSERVED_SALES = (
    f"SELECT * EXCLUDE (source) FROM ({SALES_SERIES_FILLED}) WHERE source = 'observed'"
)

SALES_FORECAST = (
    f"{WITH_SERIES} SELECT * EXCLUDE (week), sales AS moving_avg FROM forecast"
)

EXPECTED_SALES = f"""{WITH_SERIES}
SELECT product_id, period, sales, NULL::DOUBLE AS moving_avg, source FROM filled
UNION ALL SELECT product_id, period, sales, sales, if(sales IS NULL, 'missing', 'forecast') FROM forecast"""

FORECAST_HORIZONS = f"""{WITH_SERIES}
SELECT product_id, first_period, last_period, calendar_weeks, last_sunday, horizon,
       last_sunday + 7 * horizon AS forecast_end
FROM bounds"""

SALES_TRAILING_MEAN = f"""
SELECT product_id, period, sales, len(recent)::INT AS weeks_used,
       list_reduce(recent, lambda a, b: a + b) / len(recent) AS trailing_mean
FROM (SELECT *, list(sales) OVER (PARTITION BY product_id ORDER BY period ROWS 25 PRECEDING) AS recent
      FROM ({SALES_SERIES_FILLED}))"""

SALES_SERIES_EXPORT = f"""
SELECT * EXCLUDE (source), row_number() OVER (ORDER BY product_id, period) - 1 AS row_index FROM ({EXPECTED_SALES})"""

SALES_GAP_RUNS = f"""{WITH_SERIES},
gaps AS (
    SELECT product_id, min(period) AS first_period, max(period) AS last_period, count(*) AS weeks, min(source) AS source
    FROM (SELECT *, period - 7 * row_number() OVER (PARTITION BY product_id ORDER BY period)::INT AS gap
          FROM filled WHERE source <> 'observed')
    GROUP BY product_id, gap)
SELECT gaps.*, earlier.sales AS sales_before, later.sales AS sales_after
FROM gaps
LEFT JOIN filled earlier ON earlier.product_id = gaps.product_id AND earlier.period = first_period - 7
LEFT JOIN filled later ON later.product_id = gaps.product_id AND later.period = last_period + 7"""

SALES_OUTLIER_WEEKS = f"""
WITH observed AS ({OBSERVED_SALES})
SELECT a.product_id, a.period, a.sales, count(*) AS prior_weeks, avg(b.sales) AS prior_mean,
       stddev_samp(b.sales) AS prior_stddev, (a.sales - prior_mean) / prior_stddev AS z_score
FROM observed a JOIN observed b ON a.product_id = b.product_id AND a.period - b.period BETWEEN 7 AND 26 * 7
GROUP BY a.product_id, a.period, a.sales
HAVING prior_weeks >= 13 AND prior_stddev > 0.001 AND abs(z_score) > 3"""
