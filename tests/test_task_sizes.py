"""Tests that partition count, not size, scales with input rows, regardless of ``spark.sql.shuffle.partitions``."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from salesgap.operators import skew
from salesgap.operators.snapshots import clean_snapshots
from salesgap.plans import accuracy, report, rivalry, sellers, snapshots
from salesgap.plans.inputs import buy_box_share_audit, sales_input_quarantine
from salesgap.sources.inputs import read_sales_history
from salesgap.streaming.feed import stream_buy_box_ingest
from tests.statements import REFERENCE_SQL_BY_JOB
from tests.support import (
    assert_matches_sql,
    sales_row,
    share,
    sunday,
    weekly_sales_rows,
)

SESSION_PARTITIONS = 2
TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)
    conf = {
        "spark.sql.shuffle.partitions": str(SESSION_PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(conf):
        yield


def get_shuffle_partition_counts(
    spark, job, data_dir: str, key_pattern: str = "product_id"
) -> list[int]:
    """Check a job against its reference SQL and return its shuffle partition counts.

    Includes each shuffle whose key matches ``key_pattern``, in both the job's writes and its result.
    """
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result_df = job(spark, data_dir)
    dfs = [*(call.args[0]._df for call in write_spy.call_args_list), result_df]
    plans = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL_BY_JOB[job])
    return [
        int(count)
        for count in re.findall(
            rf"Exchange \w+partitioning\(.*(?:{key_pattern}).*, (\d+)\), [A-Z]", plans
        )
    ]


@pytest.mark.parametrize(("products", "repeats"), [(200, 0), (800, 0), (800, 5000)])
def test_cleaned_sales_partition_size_is_bounded(spark, inputs, products, repeats):
    rows = [
        row
        for product in range(products)
        for row in weekly_sales_rows(str(product), [1, 2, 3])
    ]
    rows += [sales_row("0", sunday(0), 3 - n) for n in range(repeats)]
    cleaned_df = clean_snapshots(
        read_sales_history(spark, inputs(sales_history=rows)), [sunday(1)]
    )
    partition_stats = (
        cleaned_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("sales"))
        .collect()
    )
    assert sum(sales for _, _, sales in partition_stats) == 6 * products
    assert max(row_count for _, row_count, _ in partition_stats) <= 2 * TASK_ROWS


def test_version_history_partitions_scale_with_row_count(spark, odd_dir):
    assert (
        min(
            get_shuffle_partition_counts(
                spark, snapshots.sales_version_history, odd_dir
            )
        )
        > SESSION_PARTITIONS
    )


def test_snapshot_revisions_use_single_shuffle_sized_by_row_count(spark, odd_dir):
    (num_partitions,) = get_shuffle_partition_counts(
        spark, snapshots.snapshot_revisions, odd_dir
    )
    assert num_partitions > SESSION_PARTITIONS


def test_point_in_time_report_partitions_scale_with_row_count(spark, inputs):
    sales = [
        row
        for product in range(200)
        for row in weekly_sales_rows(str(product), [10, 20, product])
    ]
    shares = [
        share(product, seller, 50)
        for product in [None, *map(str, range(220))]
        for seller in "AB"
    ]
    data_dir = inputs(sales_history=sales, buy_box=shares)
    assert sorted(
        get_shuffle_partition_counts(
            spark, report.lost_sales_point_in_time, data_dir, "product_id|_key"
        )
    ) == [5, 5, 6]


def test_ingest_deduplicates_and_writes_with_single_shuffle(spark, odd_dir):
    (num_partitions,) = get_shuffle_partition_counts(
        spark, stream_buy_box_ingest, odd_dir, "product_id|part"
    )
    assert num_partitions > SESSION_PARTITIONS


def test_heavily_duplicated_row_is_partially_aggregated_before_shuffle(spark, inputs):
    data_dir = inputs(buy_box=[share("1", "A", 50)] * 5000 + [share("2", "A", 50)])
    assert get_shuffle_partition_counts(spark, stream_buy_box_ingest, data_dir) == [
        SESSION_PARTITIONS
    ]


def test_forecast_vs_actuals_partitions_scale_with_row_count(spark, odd_dir):
    assert (
        min(
            get_shuffle_partition_counts(
                spark, accuracy.forecast_vs_later_actuals, odd_dir
            )
        )
        > SESSION_PARTITIONS
    )


def test_share_transfer_partitions_scale_with_row_count(spark, odd_dir):
    assert (
        min(get_shuffle_partition_counts(spark, rivalry.share_transfer_matrix, odd_dir))
        > SESSION_PARTITIONS
    )


def test_share_audit_uses_single_shuffle_sized_by_row_count(spark, odd_dir):
    (num_partitions,) = get_shuffle_partition_counts(
        spark, buy_box_share_audit, odd_dir
    )
    assert num_partitions > SESSION_PARTITIONS


def test_current_shares_use_single_shuffle_per_merge(spark, odd_dir):
    initial_partitions, incremental_partitions = get_shuffle_partition_counts(
        spark, sellers.buy_box_current_shares, odd_dir, "product_id|part"
    )
    assert min(initial_partitions, incremental_partitions) > SESSION_PARTITIONS


@pytest.mark.parametrize(
    ("repeats", "shuffles"), [(TASK_ROWS // 2, 1), (3 * TASK_ROWS, 5)]
)
def test_duplicate_sales_quarantine_partitions_scale_with_row_count(
    spark, inputs, repeats, shuffles
):
    rows = [sales_row(None, sunday(0), 1), sales_row("0", None, 1)]
    rows += [
        row
        for product in range(200)
        for row in weekly_sales_rows(str(product), [1, 2, 3])
    ]
    partition_counts = get_shuffle_partition_counts(
        spark,
        sales_input_quarantine,
        inputs(sales_history=rows + rows[:repeats]),
        "product_id|_key",
    )
    assert (
        len(partition_counts) == shuffles and min(partition_counts) > SESSION_PARTITIONS
    )
