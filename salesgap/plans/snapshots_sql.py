"""DuckDB reference queries for ``snapshots``."""

from salesgap.functions.values_sql import SALES_ROWS
from salesgap.plans.series_sql import CLEAN_SNAPSHOTS

_WITH_SNAPSHOTS = f"""
WITH cleaned AS (FROM ({CLEAN_SNAPSHOTS}) WHERE period IS NOT NULL),
weeks AS (
    SELECT week, lag(week) OVER by_date AS previous_week, lead(week) OVER by_date AS next_week,
           row_number() OVER by_date AS number
    FROM (SELECT DISTINCT week FROM ({SALES_ROWS}) WHERE week IS NOT NULL) WINDOW by_date AS (ORDER BY week))"""

SNAPSHOT_REVISIONS = f"""{_WITH_SNAPSHOTS},
newer AS (
    SELECT week, product_id, period, previous_week, sales AS new_sales, true AS in_newer
    FROM cleaned JOIN weeks USING (week) WHERE previous_week IS NOT NULL),
older AS (
    SELECT next_week AS week, product_id, period, weeks.week AS previous_week, sales AS old_sales, true AS in_older
    FROM cleaned JOIN weeks USING (week) WHERE next_week IS NOT NULL)
SELECT week, product_id, period, previous_week,
       CASE WHEN in_older IS NULL THEN 'added' WHEN in_newer IS NULL THEN 'removed'
            WHEN old_sales IS DISTINCT FROM new_sales THEN 'revised' END AS change,
       old_sales, new_sales
FROM newer FULL JOIN older USING (week, product_id, period, previous_week) WHERE change IS NOT NULL"""

SALES_VERSION_HISTORY = f"""{_WITH_SNAPSHOTS}
SELECT product_id, period, min(week) AS valid_from, last(next_week ORDER BY week) AS valid_to, sales
FROM (SELECT *, number - row_number() OVER (PARTITION BY product_id, period, sales ORDER BY week) AS run
      FROM cleaned JOIN weeks USING (week))
GROUP BY product_id, period, sales, run"""

SALES_SNAPSHOT_MERGE = f"""{_WITH_SNAPSHOTS}
SELECT product_id, period, arg_max(cleaned.sales, week) AS sales,
       max(week) FILTER (cleaned.sales IS NOT NULL) AS source_week, min(week) AS first_week, max(week) AS last_week
FROM cleaned GROUP BY ALL"""
