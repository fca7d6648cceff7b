"""Tests for row replacement in the report table and recovery from interrupted writes."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit, udf

from salesgap import ReportTable, SchemaError, publish
from salesgap.parameters import DEFAULT_RUN
from salesgap.plans import publishing, publishing_sql, report_sql
from salesgap.sources.inputs import (
    read_buy_box,
    read_report_batches,
    read_sales_history,
)
from salesgap.sources.schemas import REPORT_SCHEMA, SALES_HISTORY_SCHEMA
from salesgap.sources.table import StoredTable
from tests.support import (
    WEEK,
    Stopped,
    add_input_file,
    to_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    sales_row,
    share,
    stopping_at_commit,
    report_row,
    sunday,
)

PREVIOUS_WEEK = str(sunday(-1))
EXISTING_ROWS = [report_row("A", "s1"), report_row("A", "s2"), report_row("B", "s1")]
EXISTING_ROWS += [
    report_row("A", "s1", PREVIOUS_WEEK),
    report_row("B", "s1", PREVIOUS_WEEK),
]


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(to_arrow_table("published_report", rows))


@pytest.fixture
def table(spark, tmp_path, batch):
    table = ReportTable(spark, str(tmp_path / "report"))
    table.append(batch(*EXISTING_ROWS))
    return table


def reopen_table(table):
    return ReportTable(table.spark, table.path)


def test_rerun_deletes_stale_sellers_and_keeps_products_absent_from_batch(table, batch):
    for _ in range(2):
        assert_rows_equal(
            table.replace_batch(batch(report_row("A", "s1", lost=1))),
            [report_row("A", "s1", lost=1)],
        )
    assert_rows_equal(
        reopen_table(table).read(), [report_row("A", "s1", lost=1), *EXISTING_ROWS[2:]]
    )


def test_replace_batch_overwrites_cross_product_of_weeks_and_products(table, batch):
    rows = [report_row("A", "new", PREVIOUS_WEEK), report_row("B", "new")]
    table.replace_batch(batch(*rows))
    assert_rows_equal(table.read(), rows)


def test_replace_each_week_overwrites_only_matching_week_product_pairs(table, batch):
    rows = [report_row("A", "new", PREVIOUS_WEEK), report_row("B", "new")]
    table.replace_each_week(batch(*rows))
    assert_rows_equal(table.read(), [*rows, *EXISTING_ROWS[:2], EXISTING_ROWS[4]])


def test_key_matching_is_null_safe_and_handles_quotes(table, batch):
    table.append(
        batch(
            report_row(None, "old"),
            report_row("None", "old"),
            report_row("", "old"),
            report_row("O'Neil", "old"),
        )
    )
    rows = [report_row(None, "new"), report_row("O'Neil", "new")]
    table.replace_batch(batch(*rows))
    assert_rows_equal(
        table.read(),
        [*EXISTING_ROWS, *rows, report_row("None", "old"), report_row("", "old")],
    )


def test_batch_is_evaluated_only_once(spark, table, batch):
    evaluations = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_evaluations(product):
        evaluations.add(1)
        return product

    table.replace_batch(
        batch(report_row("A", "new")).withColumn(
            "product_id", count_evaluations("product_id")
        )
    )
    assert evaluations.value == 1


def test_empty_batch_is_noop(table, batch):
    table.replace_batch(batch())
    table.withdraw(batch())
    table.append(batch())
    assert_rows_equal(reopen_table(table).read(), EXISTING_ROWS)


def test_partition_is_dropped_when_all_rows_are_deleted(table, batch):
    table.withdraw(batch(report_row("A", "x"), report_row("B", "x")))
    assert reopen_table(table).partitions == [PREVIOUS_WEEK]


def test_unaffected_partitions_are_not_rewritten(table, batch):
    files = table.read([PREVIOUS_WEEK]).inputFiles()
    table.replace_batch(batch(report_row("A", "new")))
    assert table.read([PREVIOUS_WEEK]).inputFiles() == files


@pytest.mark.parametrize("write", [ReportTable.append, ReportTable.replace_batch])
def test_batch_with_invalid_schema_or_period_is_rejected(table, batch, write):
    valid_df = batch(report_row("A", "new"))
    schema_mismatches = [
        valid_df.drop("flag"),
        valid_df.withColumn("note", lit(1)),
        valid_df.withColumn("anchor", lit("high")),
    ]
    for invalid_df in [
        *schema_mismatches,
        batch(report_row("A", "new", "last week")),
        batch(report_row("A", "new", None)),
    ]:
        with pytest.raises(SchemaError):
            write(table, invalid_df)
    assert_rows_equal(reopen_table(table).read(), EXISTING_ROWS)


def test_append_accepts_reordered_columns_and_narrower_numeric_types(table, batch):
    table.append(
        batch(report_row("C", "s"))
        .withColumn("flag", lit(0))
        .select(*reversed(REPORT_SCHEMA.names))
    )
    assert_rows_equal(table.read(), [*EXISTING_ROWS, report_row("C", "s")])


def test_task_failure_during_write_preserves_existing_rows(table, batch):
    failing_df = batch(report_row("A", "new")).withColumn(
        "anchor", expr("if(rand() < 2, raise_error('disk full'), 1D)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_batch(failing_df)
    assert_rows_equal(reopen_table(table).read(), EXISTING_ROWS)


def test_concurrent_write_is_rejected_and_first_commit_is_preserved(table, batch):
    stale_writer = reopen_table(table)
    table.append(batch(report_row("C", "first")))
    with pytest.raises(FileExistsError):
        stale_writer.replace_batch(batch(report_row("A", "second")))
    assert_rows_equal(
        reopen_table(table).read(), [*EXISTING_ROWS, report_row("C", "first")]
    )


def test_opening_table_with_mismatched_schema_raises(table):
    with pytest.raises(SchemaError):
        StoredTable(table.spark, table.path, SALES_HISTORY_SCHEMA)


def test_plain_parquet_directory_is_not_opened_as_empty_table(spark, inputs):
    with pytest.raises(FileExistsError, match="other files"):
        ReportTable(
            spark, f"{inputs(published_report=EXISTING_ROWS)}/published_report.parquet"
        )


def test_unused_folders_are_listed_but_not_deleted(table, batch):
    before_df = table.read()
    assert table.unused_folders() == []
    table.replace(batch(report_row("C", "s")))
    (unused_folder,) = table.unused_folders()
    assert all(unused_folder in file for file in before_df.inputFiles())
    assert_rows_equal(before_df, EXISTING_ROWS)


def test_exposed_table_reflects_later_writes_and_rejects_name_conflicts(
    spark, table, batch, tmp_path
):
    table.expose("named_once")
    ReportTable(spark, table.path).replace_batch(batch(report_row("A", "new")))
    assert_rows_equal(
        spark.table("named_once"), [report_row("A", "new"), *EXISTING_ROWS[2:]]
    )
    with pytest.raises(ValueError, match="taken"):
        ReportTable(spark, str(tmp_path / "another")).expose("named_once")


def test_cleanup_deletes_only_superseded_files_from_same_writer(
    spark, table, batch, tmp_path
):
    writer = ReportTable(spark, table.path, clear_superseded=True)
    for seller in ("first", "second", "third"):
        writer.replace(batch(report_row("C", seller)))
    assert_rows_equal(writer.read(), [report_row("C", "third")])
    files = map(str, tmp_path.glob("report/data/*/*/*.parquet"))
    assert_rows_equal(
        spark.read.parquet(*files), [*EXISTING_ROWS, report_row("C", "third")]
    )


def test_named_report_recovers_from_interruption_with_cleanup_enabled(
    spark, odd_dir, tmp_path
):
    options = {
        "output_dir": str(tmp_path),
        "name": "stopped_report",
        "clear_superseded": True,
    }
    with pytest.raises(Stopped), stopping_at_commit("report", after=1):
        publishing.publish_named_report(spark, odd_dir, **options)
    assert_matches_sql(spark.table("stopped_report"), odd_dir, "FROM published_report")
    result_df = publishing.publish_named_report(spark, odd_dir, **options)
    assert_matches_sql(result_df, odd_dir, publishing_sql.REPORT_AFTER_EACH_WRITE)


def test_share_loaded_after_run_date_is_republished_once(spark, inputs, tmp_path):
    data_dir = inputs(
        published_report=[report_row("A", "old")],
        sales_history=[sales_row("A", WEEK, 10)],
    )
    for expected_count, day in enumerate((20, 21), 1):
        add_input_file(
            data_dir, "buy_box", [share("A", "s", 50, loaded=datetime(2025, 4, day))]
        )
        results = [
            publishing.republish_late_weeks(spark, data_dir, output_dir=str(tmp_path))
            for _ in range(2)
        ]
        assert [republished_df.count() for republished_df in results] == [
            expected_count,
            0,
        ]


def test_publish_creates_table_and_reports_rows_loaded(spark, odd_dir, tmp_path):
    sources = read_buy_box(spark, odd_dir), read_sales_history(spark, odd_dir)
    target = ReportTable(spark, str(tmp_path / "new"))
    results = [publish.publish_week(*sources, target, DEFAULT_RUN) for _ in range(2)]
    assert results == [publish.PublishResult("published", target.read().count())] * 2
    empty_week_run = replace(DEFAULT_RUN, start_date="2020-01-05")
    assert publish.publish_week(
        *sources, target, empty_week_run
    ) == publish.PublishResult("no_shares", 0)
    assert_matches_sql(target.read(), odd_dir, report_sql.LOST_SALES_REPORT)


@pytest.mark.parametrize("finished", [0, 3])
def test_replay_resumes_from_first_uncommitted_batch(
    spark, odd_dir, tmp_path, finished
):
    batches_df = read_report_batches(spark, odd_dir)
    table = publishing.adopt_published_report(spark, odd_dir, str(tmp_path))
    with pytest.raises(Stopped), stopping_at_commit("report", after=finished):
        publish.replay_batches(batches_df, table)
    assert (
        publish.replay_batches(batches_df, reopen_table(table))
        == [2, 5, 7, 9][finished:]
    )
    assert publish.replay_batches(batches_df, reopen_table(table)) == []
    assert_matches_sql(
        reopen_table(table).read(), odd_dir, publishing_sql.REPORT_AFTER_REPLAY
    )


def test_replay_rejects_out_of_order_batch(spark, odd_dir, table):
    batches_df = read_report_batches(spark, odd_dir)
    publish.replay_batches(batches_df.filter("batch_id = 5"), table)
    with pytest.raises(ValueError, match="batch 2 is older"):
        publish.replay_batches(batches_df, table)


@pytest.mark.parametrize("stopped_table", ["report", "request_log"])
def test_requests_are_applied_exactly_once_after_interruption(
    spark, inputs, tmp_path, stopped_table
):
    def make_request(request_id, start_date):
        return (
            request_id,
            datetime(2025, 4, 1),
            f'{{"projectId": "p", "startDate": "{start_date}"}}',
        )

    data_dir = inputs(
        sales_history=[sales_row("A", PREVIOUS_WEEK, 10), sales_row("A", WEEK, 10)],
        buy_box=[
            share("A", "s1", 50),
            share("A", "s2", 50),
            share("A", "s1", 100, PREVIOUS_WEEK),
        ],
        published_report=[report_row("A", "old")],
        run_requests=[
            make_request(1, WEEK),
            make_request(2, "soon"),
            make_request(3, WEEK),
            make_request(4, "2020-01-05"),
        ],
    )
    publishing.adopt_published_report(spark, data_dir, str(tmp_path))
    with pytest.raises(Stopped), stopping_at_commit(stopped_table):
        publishing.publish_requested_weeks(spark, data_dir, output_dir=str(tmp_path))
    publishing.publish_requested_weeks(spark, data_dir, output_dir=str(tmp_path))
    add_input_file(data_dir, "run_requests", [make_request(5, PREVIOUS_WEEK)])
    report_df = publishing.publish_requested_weeks(
        spark, data_dir, output_dir=str(tmp_path)
    )

    assert_rows_equal(
        report_df.select("period", "seller_name"),
        [(WEEK, "s1"), (WEEK, "s2"), (PREVIOUS_WEEK, "s1")],
    )
    log_df = publish.open_request_log(spark, str(tmp_path / "request_log")).read()
    assert_rows_equal(
        log_df.select("request_id", "status", "rows_loaded"),
        [
            (1, "accepted", 2),
            (2, "bad_start_date", 0),
            (3, "accepted", 2),
            (4, "accepted", 0),
            (5, "accepted", 1),
        ],
    )


def test_catch_up_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    table = publishing.adopt_published_report(spark, odd_dir, str(tmp_path))
    with pytest.raises(Stopped), stopping_at_commit("report"):
        publishing.publish_missing_weeks(spark, odd_dir, output_dir=str(tmp_path))
    assert reopen_table(table).partitions == table.partitions
    added_df = publishing.publish_missing_weeks(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    assert_rows_equal(
        added_df.select("period").distinct(), [(str(sunday(-4)),), (str(sunday(1)),)]
    )
    assert publishing.publish_missing_weeks(
        spark, odd_dir, output_dir=str(tmp_path)
    ).isEmpty()


def test_catch_up_on_empty_table_publishes_all_past_sunday_periods(spark, inputs):
    days = [sunday(-30), sunday(1), sunday(2), "2025-03-31"]
    added_df = publishing.publish_missing_weeks(
        spark, inputs(buy_box=[share("A", "s", 1, day) for day in days])
    )
    assert_rows_equal(
        added_df.select("period"), [(str(sunday(-30)),), (str(sunday(1)),)]
    )


def test_weeks_with_late_arriving_shares_are_republished_once(spark, inputs, tmp_path):
    data_dir = inputs(
        buy_box=[
            share("A", "on time", 1, PREVIOUS_WEEK),
            share("A", "late", 1, loaded=datetime(2025, 4, 3)),
        ],
        published_report=EXISTING_ROWS,
    )
    republished_df = publishing.republish_late_weeks(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_rows_equal(
        republished_df.select("period", "product_id", "seller_name"),
        [(WEEK, "A", "late"), (WEEK, "B", "s1")],
    )
    assert publishing.republish_late_weeks(
        spark, data_dir, output_dir=str(tmp_path)
    ).isEmpty()


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        report_df = publishing.lost_sales_backfill(
            spark, odd_dir, output_dir=str(tmp_path)
        )
    assert_matches_sql(report_df, odd_dir, report_sql.REPORT_FOR_ALL_WEEKS)
