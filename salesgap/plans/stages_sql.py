"""DuckDB reference queries for the results in ``stages``, using the default run parameters."""

from salesgap.functions.values_sql import FEED_ROWS, SALES_ROWS
from salesgap.plans.publishing_sql import NEWEST_BATCH
from salesgap.plans.report_sql import ALLOCATED_SHARES, HISTORY_FLAGS
from salesgap.plans.sellers_sql import WEEKLY_SHARES
from salesgap.plans.series_sql import (
    EXPECTED_SALES,
    LATEST_SALES_SNAPSHOT,
    LATEST_WEEK,
    WITH_SERIES,
)

RAW_SALES = "SELECT product_id, week, period, sales FROM sales_history"

SALES_DATES = f"""
SELECT product_id, raw_week AS week, raw_period AS period, s.week AS week_date, s.period AS period_date
FROM ({SALES_ROWS}) s"""

TYPED_SALES = f"SELECT product_id, week, period, sales FROM ({SALES_ROWS})"

RAW_LATEST_SNAPSHOT = f"""
SELECT product_id, raw_week AS week, raw_period AS period, raw_sales AS sales
FROM ({SALES_ROWS}) s WHERE s.week = ({LATEST_WEEK})"""

SPARSE_SERIES = f"SELECT product_id, period, sales FROM ({LATEST_SALES_SNAPSHOT})"

SERIES_BOUNDS = (
    f"{WITH_SERIES} SELECT product_id, first_period, last_period FROM bounds"
)

WEEKLY_CALENDAR = f"{WITH_SERIES} SELECT product_id, period FROM calendar"

SALES_ON_CALENDAR = (
    f"{WITH_SERIES} SELECT product_id, period, known AS sales FROM neighbours"
)

FUTURE_CALENDAR = f"{WITH_SERIES} SELECT product_id, period, step FROM forecast"

HISTORY_AND_FORECAST = (
    f"SELECT * EXCLUDE (source) FROM ({EXPECTED_SALES}) ORDER BY product_id, period"
)

ANCHOR_WEEK = f"SELECT product_id, period, sales AS anchor, source FROM ({EXPECTED_SALES}) WHERE period = '2025-03-30'"

WEEKS_AVAILABLE = f"SELECT product_id, weeks_available FROM ({HISTORY_FLAGS})"

SHARES_WITH_TIMESTAMPS = f"""
SELECT product_code, buy_box_winning_seller, observed_buy_box, period, marketplace, reporting_range, moment
FROM ({FEED_ROWS}) WHERE marketplace = 'Main' AND reporting_range = 'Weekly'"""

RAW_SHARES = f"SELECT * EXCLUDE (moment) FROM ({SHARES_WITH_TIMESTAMPS})"

RAW_SHARES_FOR_WEEK = f"{RAW_SHARES} WHERE moment = '2025-03-30'"

RENAMED_SHARES = f"SELECT * EXCLUDE (loaded_at) FROM ({WEEKLY_SHARES})"

PRODUCT_KEYS = f"""
SELECT product_id, count(*) FILTER (is_sale) AS sales_rows, count(*) FILTER (NOT is_sale) AS share_rows
FROM (SELECT product_id, true AS is_sale FROM sales_history UNION ALL SELECT product_id, false FROM ({WEEKLY_SHARES}))
GROUP BY 1"""

_SHARE_COLUMNS = "product_id, seller_name, buy_box_percent, period"
_WEEK_ALLOCATIONS = f"({ALLOCATED_SHARES}) WHERE period = '2025-03-30'"

SHARES_WITH_ANCHORS = (
    f"SELECT {_SHARE_COLUMNS}, own_anchor AS anchor FROM {_WEEK_ALLOCATIONS}"
)

SHARES_WITH_FLAGS = (
    f"SELECT {_SHARE_COLUMNS}, own_anchor AS anchor, flag FROM {_WEEK_ALLOCATIONS}"
)

MEAN_ANCHOR = f"SELECT period, avg(own_anchor) AS mean_anchor FROM {_WEEK_ALLOCATIONS} GROUP BY period"

IMPUTED_ANCHORS = f"SELECT {_SHARE_COLUMNS}, anchor, imputed FROM {_WEEK_ALLOCATIONS}"

SHARES_WITH_LOST_SALES = f"SELECT {_SHARE_COLUMNS}, anchor, flag, imputed, lost_sales FROM {_WEEK_ALLOCATIONS}"

REPORT_COLUMNS = (
    f"SELECT {_SHARE_COLUMNS}, anchor, lost_sales, flag FROM {_WEEK_ALLOCATIONS}"
)

REPORT_WITH_RUN_DATE = (
    f"SELECT *, DATE '2025-04-09' AS report_run_date FROM ({REPORT_COLUMNS})"
)

DATES_AS_TEXT = f"SELECT * REPLACE (period::VARCHAR AS period), '2025-04-09' AS report_run_date FROM ({RENAMED_SHARES})"

BATCH_KEYS = f"""
SELECT 'period' AS key_column, period AS key_value FROM ({NEWEST_BATCH})
UNION SELECT 'product_id', product_id FROM ({NEWEST_BATCH})"""

PUBLISHED_ROWS = "SELECT * FROM published_report"

REPORT_AFTER_APPEND = f"{PUBLISHED_ROWS} UNION ALL {NEWEST_BATCH}"
