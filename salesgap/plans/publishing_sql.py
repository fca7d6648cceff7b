"""DuckDB SQL equivalents of the tables written by ``publishing``, using the default run parameters."""

from salesgap.plans.audits_sql import LATE_SHARE_RERUN_LIST
from salesgap.plans.report_sql import LOST_SALES_REPORT, REPORT_FOR_ALL_WEEKS

# Existing rows that are not replaced by the ``batch`` CTE.
_RETAINED_ROWS = """
SELECT * FROM published_report stored
WHERE NOT (period IN (SELECT period FROM batch)
           AND EXISTS (FROM batch WHERE batch.product_id IS NOT DISTINCT FROM stored.product_id))"""

NEWEST_BATCH = "SELECT * EXCLUDE (batch_id) FROM report_batches QUALIFY batch_id = max(batch_id) OVER ()"

PUBLISH_LOST_SALES = (
    f"WITH batch AS ({LOST_SALES_REPORT}) {_RETAINED_ROWS} UNION ALL FROM batch"
)

REPORT_DELETE_SCOPE = f"WITH batch AS ({NEWEST_BATCH}) {_RETAINED_ROWS}"

REPORT_REPLACE_BATCH = f"{REPORT_DELETE_SCOPE} UNION ALL FROM batch"

REPORT_AFTER_EACH_WRITE = f"""
WITH replaced AS ({REPORT_REPLACE_BATCH}), fresh AS ({LOST_SALES_REPORT})
SELECT 1 AS write_no, * FROM published_report
UNION ALL SELECT 2, * FROM replaced
UNION ALL SELECT 3, * FROM fresh
UNION ALL SELECT 3, * FROM replaced r
WHERE NOT EXISTS (FROM fresh f WHERE f.period = r.period AND f.product_id IS NOT DISTINCT FROM r.product_id)"""

REPORT_CREATE_AND_APPEND = "SELECT * EXCLUDE (batch_id) FROM report_batches"

REPORT_AFTER_REPLAY = """
SELECT * EXCLUDE (batch_id) FROM (FROM published_report UNION ALL BY NAME FROM report_batches) written
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT batch_id, period FROM report_batches) weeks
    JOIN (SELECT DISTINCT batch_id, product_id FROM report_batches) products USING (batch_id)
    WHERE weeks.period = written.period AND products.product_id IS NOT DISTINCT FROM written.product_id
      AND (written.batch_id IS NULL OR weeks.batch_id > written.batch_id))"""

PUBLISH_MISSING_WEEKS = f"""
SELECT * FROM ({REPORT_FOR_ALL_WEEKS})
WHERE dayofweek(period::DATE) = 0 AND period NOT IN (SELECT period FROM published_report)
  AND period BETWEEN (SELECT coalesce(min(period), '') FROM published_report) AND '2025-04-09'"""

RUN_REQUEST_VALIDATION = r"""
WITH bodies AS (
    SELECT request_id, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS object FROM run_requests),
fields AS (
    SELECT *, if(json_type(object -> 'projectId') = 'VARCHAR', nullif(object ->> 'projectId', ''), NULL) AS project_id,
           if(regexp_full_match(object ->> 'startDate', '\d{4}-\d\d-\d\d'),
              try_cast(object ->> 'startDate' AS DATE), NULL) AS start_date
    FROM bodies)
SELECT request_id, project_id, start_date,
       CASE WHEN object IS NULL THEN 'bad_body' WHEN project_id IS NULL THEN 'no_project'
            WHEN (object ->> 'startDate') IS NULL THEN 'no_start_date' WHEN start_date IS NULL THEN 'bad_start_date'
            ELSE 'accepted' END AS status
FROM fields"""

# The report table after each product-week in the ``batch`` CTE has replaced the matching existing rows.
_REPORT_AFTER_WEEKLY_WRITES = """
SELECT stored.* FROM published_report stored
ANTI JOIN batch ON stored.period = batch.period AND stored.product_id IS NOT DISTINCT FROM batch.product_id
UNION ALL FROM batch"""

PUBLISH_REQUESTED_WEEKS = f"""
WITH batch AS (
    FROM ({REPORT_FOR_ALL_WEEKS})
    WHERE period::DATE IN (SELECT start_date FROM ({RUN_REQUEST_VALIDATION}) WHERE status = 'accepted'))
{_REPORT_AFTER_WEEKLY_WRITES}"""

REPUBLISH_LATE_WEEKS = f"""
WITH batch AS (FROM ({REPORT_FOR_ALL_WEEKS}) WHERE period IN (SELECT period FROM ({LATE_SHARE_RERUN_LIST})))
SELECT * FROM ({_REPORT_AFTER_WEEKLY_WRITES}) WHERE period IN (SELECT period FROM batch)"""
