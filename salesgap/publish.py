"""Publish reports to the report table. Every function is safe to rerun after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StringType

from salesgap.functions.dates import date_literal, is_sunday
from salesgap.operators.allocation import week_report, weeks_report
from salesgap.operators.lateness import find_late_arriving_shares
from salesgap.operators.requests import ACCEPTED, validate_requests
from salesgap.parameters import RunParameters
from salesgap.sources.report_table import ReportTable
from salesgap.sources.schemas import REPORT_SCHEMA, require_columns, build_schema
from salesgap.sources.table import NAME_METADATA_KEY, CommitMetadata, StoredTable

log = logging.getLogger(__name__)

_REQUEST_LOG_SCHEMA = build_schema(
    request_id=LongType(),
    project_id=StringType(),
    start_date=DateType(),
    status=StringType(),
    rows_loaded=LongType(),
)


@dataclass(frozen=True)
class PublishResult:
    """Result of publishing a week. ``status`` is ``published``, or ``no_shares`` if the week had no shares."""

    status: str
    rows_loaded: int


def adopt(published_df: DataFrame, target: ReportTable) -> bool:
    """Seed an unused report table with rows previously published elsewhere. Return whether it was seeded."""
    is_unused = not target.partitions and target.notes.keys() <= {NAME_METADATA_KEY}
    if is_unused:
        seed_df = require_columns(published_df, REPORT_SCHEMA.names, "published_report")
        target.append(seed_df, notes={"adopted": "published_report"})
    return is_unused


def publish_week(
    buy_box: DataFrame,
    sales_history: DataFrame,
    target: ReportTable,
    run: RunParameters,
) -> PublishResult:
    """Compute and publish the run's week, replacing existing rows for the same week and products."""
    report_df = week_report(buy_box, sales_history, run)
    rows_loaded = target.replace_batch(report_df, [run.start_date.isoformat()]).count()
    result = PublishResult("published" if rows_loaded else "no_shares", rows_loaded)
    log.info(
        "week %s: %s, %d rows loaded into %s",
        run.start_date,
        result.status,
        rows_loaded,
        target.path,
    )
    return result


def publish_weeks(
    buy_box: DataFrame,
    sales_history: DataFrame,
    target: ReportTable,
    run: RunParameters,
    weeks: Sequence[date],
    notes: CommitMetadata | None = None,
) -> dict[str, int]:
    """Publish several weeks as in ``publish_week``, in one pass over the inputs. Return row counts per week."""
    if not weeks:
        return {}
    report_df = weeks_report(buy_box, sales_history, run, weeks)
    loaded_df = target.replace_each_week(
        report_df, [week.isoformat() for week in weeks], notes
    )
    return dict(loaded_df.groupBy("period").count().collect())


def publish_all_weeks(
    buy_box: DataFrame,
    sales_history: DataFrame,
    target: ReportTable,
    run: RunParameters,
) -> list[str]:
    """Fully rebuild every week in the share feed and return those weeks. Other stored weeks are unchanged."""
    staged = target.stage(weeks_report(buy_box, sales_history, run))
    target.commit(staged, replacing=staged)
    return sorted(staged)


def _find_missing_sundays(stored_weeks: set[date], end_date: date) -> list[date]:
    first_week = min(stored_weeks)
    days = (
        first_week + timedelta(days=offset)
        for offset in range((end_date - first_week).days + 1)
    )
    return [day for day in days if day.isoweekday() == 7 and day not in stored_weeks]


def catch_up(
    buy_box: DataFrame,
    sales_history: DataFrame,
    target: ReportTable,
    run: RunParameters,
) -> list[str]:
    """Backfill missing Sundays from the table's first week through the run date. Return the published weeks.

    If the table is empty, backfill every Sunday in the feed through the run date.
    """
    if target.partitions:
        missing_weeks = _find_missing_sundays(
            {date.fromisoformat(week) for week in target.partitions}, run.as_of
        )
        return sorted(publish_weeks(buy_box, sales_history, target, run, missing_weeks))
    is_past_sunday = (
        f"{is_sunday('date(period)')} AND date(period) <= {date_literal(run.as_of)}"
    )
    staged = target.stage(
        weeks_report(buy_box, sales_history, run).filter(is_past_sunday)
    )
    target.commit(staged)
    return sorted(staged)


def refresh(
    buy_box: DataFrame,
    sales_history: DataFrame,
    target: ReportTable,
    run: RunParameters,
) -> dict[str, int]:
    """Republish stored weeks that have late-arriving shares. Return row counts per week.

    Each week's latest load time is committed as a high-water mark, so only a newer load triggers another refresh.
    """
    late_loads_df = (
        find_late_arriving_shares(buy_box, target.read(), run)
        .groupBy("period")
        .agg(F.max("loaded_at"))
    )
    load_times = {
        week: loaded_at.isoformat(timespec="microseconds")
        for week, loaded_at in late_loads_df.collect()
    }
    stale_weeks = [
        week
        for week, loaded_at in load_times.items()
        if loaded_at > target.notes.get(f"served {week}", "")
    ]
    return publish_weeks(
        buy_box,
        sales_history,
        target,
        run,
        stale_weeks,
        {f"served {week}": load_times[week] for week in stale_weeks},
    )


def open_request_log(spark: SparkSession, path: str) -> StoredTable:
    """Open the persistent log of processed requests, with the status and loaded row count of each."""
    return StoredTable(spark, path, _REQUEST_LOG_SCHEMA)


def serve_requests(
    run_requests: DataFrame,
    buy_box: DataFrame,
    sales_history: DataFrame,
    target: ReportTable,
    request_log: StoredTable,
    run: RunParameters,
) -> dict[str, int]:
    """Publish the weeks of accepted requests that are not yet logged. Return row counts per week.

    Requested weeks are deduplicated, so each is computed once. Requests are logged after their weeks
    are committed, so a failure in between only causes the next run to republish the same rows.
    """
    pending_df = validate_requests(run_requests).join(
        request_log.read(), "request_id", "left_anti"
    )
    weeks = [
        week
        for (week,) in pending_df.filter(f"status = '{ACCEPTED}'")
        .select("start_date")
        .distinct()
        .collect()
    ]
    rows_per_week = publish_weeks(buy_box, sales_history, target, run, weeks)

    map_entries = ", ".join(
        f"{date_literal(week)}, {rows_per_week.get(week.isoformat(), 0)}L"
        for week in weeks
    )
    row_count_expr = (
        f"CASE WHEN status = '{ACCEPTED}' THEN map({map_entries})[start_date] ELSE 0L END"
        if weeks
        else "0L"
    )
    request_log.append(pending_df.selectExpr("*", f"{row_count_expr} AS rows_loaded"))
    return rows_per_week


def list_batch_ids(batches_df: DataFrame) -> list[int]:
    """Return the distinct batch IDs, oldest first."""
    return sorted(
        batch_id for (batch_id,) in batches_df.select("batch_id").distinct().collect()
    )


def get_batch(batches_df: DataFrame, batch_id: int | None) -> DataFrame:
    """Return the report rows of one batch, or an empty DataFrame if ``batch_id`` is ``None``."""
    return batches_df.filter(col("batch_id") == batch_id).drop("batch_id")


def get_latest_batch(batches_df: DataFrame) -> DataFrame:
    return get_batch(batches_df, batches_df.selectExpr("max(batch_id)").first()[0])


def replay_batches(batches_df: DataFrame, target: ReportTable) -> list[int]:
    """Apply uncommitted batches, oldest first, and return their IDs.

    A batch's rows and completion marker are committed atomically, so each is applied exactly once across
    restarts. A new batch older than a committed one is rejected because it would overwrite newer data.
    """
    committed_ids = {
        int(key.removeprefix("batch "))
        for key in target.notes
        if key.startswith("batch ")
    }
    pending_ids = [
        batch_id
        for batch_id in list_batch_ids(batches_df)
        if batch_id not in committed_ids
    ]
    if pending_ids and committed_ids and pending_ids[0] < max(committed_ids):
        raise ValueError(
            f"batch {pending_ids[0]} is older than the finished batch {max(committed_ids)}"
        )
    for batch_id in pending_ids:
        target.replace_batch(
            get_batch(batches_df, batch_id), notes={f"batch {batch_id}": "finished"}
        )
        log.info("batch %d written to %s", batch_id, target.path)
    return pending_ids
