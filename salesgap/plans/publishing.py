"""Jobs that write the report table and return its contents after the write.

The table is stored at ``<output_dir>/report``. Most of these jobs initialize it from the
``published_report`` input, which is never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesgap import publish
from salesgap.operators.requests import validate_requests
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize, output_path
from salesgap.sources.inputs import (
    has_input,
    read_buy_box,
    read_published_report,
    read_report_batches,
    read_run_requests,
    read_sales_history,
)
from salesgap.sources.report_table import ReportTable


def _open_report_table(spark: SparkSession, output_dir: str | None) -> ReportTable:
    return ReportTable(spark, output_path(spark, output_dir, "report"))


def adopt_published_report(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ReportTable:
    """Open the report table, seeding it on first use with any previously published rows."""
    table = _open_report_table(spark, output_dir)
    if has_input(spark, data_dir, "published_report"):
        publish.adopt(read_published_report(spark, data_dir), table)
    return table


def publish_lost_sales(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute one week's report from the raw inputs and write it idempotently: a rerun replaces its own rows.

    Existing rows are retained for other weeks and for products no longer listed in that week.
    """
    target = adopt_published_report(spark, data_dir, output_dir)
    publish.publish_week(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), target, run
    )
    return target.read()


def publish_named_report(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    name: str | None = None,
    clear_superseded: bool = False,
) -> DataFrame:
    """Register the report in the catalog and return a snapshot read by table name after each write.

    The writes, numbered by ``write_no``, load the published rows, apply the latest pending batch and
    publish the run's week. ``name`` defaults to ``lost_sales_report``, or to a unique name for a trial run
    without ``output_dir``. ``clear_superseded`` deletes the files that this run both wrote and replaced.
    """
    name = name or (
        "lost_sales_report" if output_dir else f"lost_sales_trial_{uuid.uuid4().hex}"
    )
    target = ReportTable(
        spark, output_path(spark, output_dir, "report"), clear_superseded
    )
    target.expose(name)

    def capture_snapshot(write_no: int) -> DataFrame:
        return materialize(spark.table(name).selectExpr(f"{write_no} AS write_no", "*"))

    publish.adopt(read_published_report(spark, data_dir), target)
    initial_snapshot = capture_snapshot(1)
    target.replace_batch(publish.get_latest_batch(read_report_batches(spark, data_dir)))
    post_batch_snapshot = capture_snapshot(2)
    publish.publish_week(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), target, run
    )
    return initial_snapshot.union(post_batch_snapshot).union(capture_snapshot(3))


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the JSON run requests.

    Returns one row per request. A valid request is a JSON object with a non-empty ``projectId`` and a
    ``startDate`` that is a valid date in YYYY-MM-DD format.
    """
    return validate_requests(read_run_requests(spark, data_dir))


def publish_requested_weeks(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Process run requests, skipping invalid ones. Every request is recorded in ``<output_dir>/request_log``."""
    target = adopt_published_report(spark, data_dir, output_dir)
    publish.serve_requests(
        read_run_requests(spark, data_dir),
        read_buy_box(spark, data_dir),
        read_sales_history(spark, data_dir),
        target,
        publish.open_request_log(spark, output_path(spark, output_dir, "request_log")),
        run,
    )
    return target.read()


def publish_missing_weeks(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Catch up after missed runs: publish the weeks missing from the table and return only those weeks."""
    target = adopt_published_report(spark, data_dir, output_dir)
    added_weeks = publish.catch_up(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), target, run
    )
    return target.read(added_weeks)


def republish_late_weeks(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Republish and return the published weeks that have received late-arriving shares since their last run.

    Whole weeks are recomputed because a late row also changes the mean used to impute missing anchors.
    """
    target = adopt_published_report(spark, data_dir, output_dir)
    refreshed_weeks = publish.refresh(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), target, run
    )
    return target.read(refreshed_weeks)


def lost_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the report for every week of the share feed into a new table in a single run.

    Each week uses the latest sales snapshot and its own mean anchor. All weeks are written in one
    atomic commit.
    """
    target = _open_report_table(spark, output_dir)
    publish.publish_all_weeks(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), target, run
    )
    return target.read()


def report_replace_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest pending batch, replacing the existing rows for its weeks and products.

    The scope is the Cartesian product of the batch's weeks and products; use ``report_replace_preview``
    to preview it.
    """
    target = adopt_published_report(spark, data_dir, output_dir)
    target.replace_batch(publish.get_latest_batch(read_report_batches(spark, data_dir)))
    return target.read()


def report_delete_scope(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the existing rows for the latest pending batch's weeks and products, without inserting the batch."""
    target = adopt_published_report(spark, data_dir, output_dir)
    target.withdraw(publish.get_latest_batch(read_report_batches(spark, data_dir)))
    return target.read()


def report_create_and_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the report table on first use and append each pending batch exactly once, oldest first."""
    target = _open_report_table(spark, output_dir)
    batches = read_report_batches(spark, data_dir)
    for batch_id in publish.list_batch_ids(batches):
        idempotency_key = f"batch {batch_id}"
        if idempotency_key not in target.notes:
            target.append(
                publish.get_batch(batches, batch_id),
                notes={idempotency_key: "appended"},
            )
    return target.read()


def report_replay_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: replay the pending batches on a copy of the report, abort halfway and restart.

    The first attempt stops with the middle batch's files staged but not committed. The second resumes
    using only the table's committed state. See ``replay_batches`` for an uninterrupted replay.
    """
    batches = read_report_batches(spark, data_dir)
    interrupted_table = adopt_published_report(spark, data_dir, None)
    batch_ids = publish.list_batch_ids(batches)
    if batch_ids:
        interrupted_batch_id = batch_ids[len(batch_ids) // 2]
        publish.replay_batches(
            batches.filter(f"batch_id < {interrupted_batch_id}"), interrupted_table
        )
        interrupted_table.stage(publish.get_batch(batches, interrupted_batch_id))

    restarted_table = ReportTable(spark, interrupted_table.path)
    publish.replay_batches(batches, restarted_table)
    return restarted_table.read()
