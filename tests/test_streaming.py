"""Tests that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salesgap.parameters import DEFAULT_RUN
from salesgap.sources.table import read_stored
from salesgap.streaming import alerts, feed, reports, tables_sql
from salesgap.streaming.runner import StreamOptions
from tests.odd_rows import make_edge_case_tables
from tests.statements import REFERENCE_SQL_BY_JOB
from tests.support import (
    OWN_SELLER,
    add_input_file,
    assert_matches_sql,
    assert_rows_equal,
    sales_row,
    share,
    stopping_at_commit,
    report_row,
    sunday,
)

SINGLE_FILE_OPTIONS = StreamOptions(files_per_batch=1, buckets=3)

# (job, source table, last table written in each micro-batch, reference SQL for the final result)
STREAM_CASES = [
    (feed.stream_buy_box_ingest, "buy_box", "shares", tables_sql.INGESTED_SHARES),
    (feed.stream_feed_monitor, "buy_box", "counts", tables_sql.FEED_COUNTS),
    (
        alerts.stream_new_seller_alerts,
        "buy_box",
        "alerts",
        tables_sql.NEW_SELLER_ALERTS,
    ),
    (
        alerts.stream_storefront_loss_alerts,
        "buy_box",
        "alerts",
        tables_sql.STOREFRONT_LOSS_ALERTS,
    ),
    (reports.stream_lost_sales, "buy_box", "totals", tables_sql.SELLER_TOTALS),
    (
        reports.stream_sales_baseline,
        "sales_history",
        "anchors",
        tables_sql.CURRENT_ANCHORS,
    ),
    (reports.stream_report_upsert, "report_batches", "report", tables_sql.LATEST_RUNS),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a file to an input table and runs a streaming job on all unprocessed files."""

    def append_and_run(job, data_dir, table, rows):
        add_input_file(data_dir, table, rows)
        return job(
            spark, data_dir, output_dir=str(tmp_path), options=SINGLE_FILE_OPTIONS
        )

    return append_and_run


@pytest.mark.parametrize(
    ("job", "source", "last_table", "statement"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    inputs, deliver, job, source, last_table, statement
):
    tables = make_edge_case_tables(seed=11)
    rows = tables[source]
    data_dir = inputs(**{**tables, source: rows[0::3]})
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(
        last_table, after=1
    ):
        deliver(job, data_dir, source, rows[1::3])
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(
        last_table, committed=True
    ):
        deliver(job, data_dir, source, rows[2::3])
    assert_matches_sql(deliver(job, data_dir, source, []), data_dir, statement)


def test_ingest_drops_late_duplicates_and_quarantines_invalid_rows(
    spark, inputs, deliver, tmp_path
):
    invalid_rows = [share("A", "s", 5, "n/a"), share("A", "s", 5, None)]
    data_dir = inputs(buy_box=[share("A", None, float("nan")), invalid_rows[0]])
    late_rows = [
        share("A", None, None, "2025-3-30T00:00:00", loaded=datetime(2026, 1, 1)),
        share("A", None, 7),
        *invalid_rows,
    ]
    shares_df = deliver(feed.stream_buy_box_ingest, data_dir, "buy_box", late_rows)
    assert_rows_equal(shares_df.select("buy_box_percent"), [(None,), (7,)])
    assert_rows_equal(
        read_stored(spark, str(tmp_path / "buy_box_ingest/quarantine")),
        [invalid_rows[0], *invalid_rows],
    )


def test_late_arriving_earlier_win_updates_new_seller_alert(inputs, deliver):
    data_dir = inputs(buy_box=[share("A", "first", 100, sunday(-1))])
    job = alerts.stream_new_seller_alerts
    assert_rows_equal(
        deliver(job, data_dir, "buy_box", [share("A", "second", 30)]),
        [("A", "second", sunday(0), 30)],
    )
    late_rows = [share("A", "second", 5, sunday(-2))]
    assert_rows_equal(
        deliver(job, data_dir, "buy_box", late_rows), [("A", "first", sunday(-1), 100)]
    )


@pytest.mark.parametrize(
    ("job", "source", "row"),
    [
        (
            alerts.stream_new_seller_alerts,
            "buy_box",
            lambda n, week: share(str(n), f"s{week}", 5, sunday(week)),
        ),
        (
            reports.stream_sales_baseline,
            "sales_history",
            lambda n, week: sales_row(str(n), sunday(week), 5 + week),
        ),
    ],
)
def test_write_volume_scales_with_batch_size_not_state_size(
    inputs, deliver, tmp_path, job, source, row
):
    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    data_dir = inputs()
    deliver(job, data_dir, source, [row(product, -1) for product in range(20_000)])
    initial_count = count_written_rows()
    result_df = deliver(
        job, data_dir, source, [row(product, 0) for product in range(200)]
    )
    assert count_written_rows() - initial_count <= 5 * 200
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL_BY_JOB[job])


def test_compaction_preserves_rows_and_can_delete_superseded_files(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        buy_box=[share("A", "first", 1, sunday(-1)), share("A", "second", 1)]
    )
    add_input_file(data_dir, "buy_box", [share("A", "second", 1, sunday(-1))])
    job = partial(
        alerts.stream_new_seller_alerts, spark, data_dir, output_dir=str(tmp_path)
    )
    options = replace(SINGLE_FILE_OPTIONS, compact_every=2, clear_superseded=True)
    alerts_dir = tmp_path / "new_sellers/alerts"
    add_input_file(data_dir, "buy_box", [share("A", "third", 1)])
    assert_rows_equal(job(options=options), [("A", "third", sunday(0), 1)])
    assert [
        pq.read_metadata(file).num_rows for file in alerts_dir.rglob("*.parquet")
    ] == [1]
    add_input_file(data_dir, "buy_box", [share("A", "third", 1, sunday(-1))])
    assert (
        job(options=options).isEmpty() and read_stored(spark, str(alerts_dir)).isEmpty()
    )


def test_previous_week_correction_retracts_loss_alert(inputs, deliver):
    data_dir = inputs(buy_box=[share("A", OWN_SELLER, 60), share("A", "rival", 40)])
    job = alerts.stream_storefront_loss_alerts
    loss_rows = [share("A", "rival", 90, sunday(1))]
    assert_rows_equal(
        deliver(job, data_dir, "buy_box", loss_rows),
        [("A", sunday(1), "rival", 90, 60, 0)],
    )
    assert deliver(
        job,
        data_dir,
        "buy_box",
        [share("A", OWN_SELLER, 10, loaded=datetime(2025, 5, 1))],
    ).isEmpty()


def test_imputed_rows_update_when_mean_anchor_changes(inputs, deliver):
    sales = [sales_row("A", sunday(0), 100), sales_row("B", sunday(0), 300)]
    data_dir = inputs(
        sales_history=sales, buy_box=[share("unknown", "s", 50), share("A", "t", 0)]
    )
    totals_df = deliver(
        reports.stream_lost_sales, data_dir, "buy_box", [share("B", "t", 0)]
    )
    assert_rows_equal(
        totals_df, [(sunday(0), "s", 1, 1, 100), (sunday(0), "t", 2, 0, 0)]
    )


def test_latest_snapshot_is_used_regardless_of_arrival_order(inputs, deliver):
    data_dir = inputs(sales_history=[sales_row("old", sunday(0), 1, week="2025-03-30")])
    job = reports.stream_sales_baseline
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(
        "anchors", after=1
    ):
        deliver(job, data_dir, "sales_history", [sales_row("new", sunday(0), 2)])
    anchors_df = deliver(
        job,
        data_dir,
        "sales_history",
        [sales_row("late and old", sunday(0), 3, week="2025-03-30")],
    )
    assert_rows_equal(anchors_df, [("new", sunday(1), 2, 1, 1)])


def test_upsert_handles_split_and_out_of_order_batches(inputs, deliver):
    published_rows = [report_row("A", "old"), report_row("B", "old")]
    data_dir = inputs(
        published_report=published_rows, report_batches=[(2, *report_row("A", "x"))]
    )
    late_rows = [(1, *report_row("A", "stale")), (2, *report_row("A", "x"))]
    report_df = deliver(
        reports.stream_report_upsert, data_dir, "report_batches", late_rows
    )
    assert_rows_equal(
        report_df,
        [
            (*report_row("A", "x"), 2),
            (*report_row("A", "x"), 2),
            (*report_row("B", "old"), None),
        ],
    )


def test_polling_stream_ingests_new_files_while_running(spark, inputs, tmp_path):
    data_dir = inputs(buy_box=[share("A", "s", 1)])
    table_dir = tmp_path / "buy_box_ingest/shares"

    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 120
        while (
            not any(table_dir.glob("versions/*.json"))
            or read_stored(spark, str(table_dir)).count() != expected_count
        ):
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        options = StreamOptions(poll_seconds=1)
        stream_future = pool.submit(
            feed.stream_buy_box_ingest,
            spark,
            data_dir,
            output_dir=str(tmp_path),
            options=options,
        )
        try:
            wait_for_row_count(1)
            add_input_file(
                data_dir, "buy_box", [share("A", "s", 1), share("B", "s", 1)]
            )
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_stream_rejects_missing_input_and_strict_mode(spark, empty_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="buy_box"):
        feed.stream_feed_monitor(spark, str(tmp_path))
    with pytest.raises(ValueError, match="cannot be strict"):
        alerts.stream_new_seller_alerts(
            spark, empty_dir, replace(DEFAULT_RUN, strict=True)
        )
