"""Audits of the published report: data integrity, staleness and the impact of pending batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from salesgap.functions import exprs
from salesgap.functions.dates import format_iso_date
from salesgap.functions.measures import total, rounded_sum
from salesgap.operators.allocation import weeks_report
from salesgap.operators.lateness import find_late_arriving_shares, reported_weeks
from salesgap.operators.skew import lookup_join
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.sources.inputs import (
    read_buy_box,
    read_published_report,
    read_report_batches,
    read_sales_history,
)

# Placeholders produced when an upstream tool converts a null product id to a string.
MISSING_KEY_PLACEHOLDERS = "('', 'None', 'nan')"
# Thresholds set just above the error from rounding to cents and from rounding a listing's shares.
ARITHMETIC_TOLERANCE = 0.006
MAX_TOTAL_PERCENT = 100.505


def report_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, missing keys, calculation errors and over-allocated products in the published report.

    Returns one row per week. A product is over-allocated if its shares sum to more than 100% plus the
    rounding tolerance.
    """
    report = read_published_report(spark, data_dir)
    expected = "anchor * buy_box_percent / 100"
    is_miscalculated = f"abs(lost_sales - {expected}) > {ARITHMETIC_TOLERANCE} OR isnull(lost_sales) <> isnull({expected})"
    weekly_counts = report.groupBy("period").agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT report_run_date) AS run_dates",
            f"count_if(product_id IS NULL OR product_id IN {MISSING_KEY_PLACEHOLDERS}) AS keyless_rows",
            "count_if(lost_sales IS NULL) AS unpriced_rows",
            f"count_if({is_miscalculated}) AS miscalculated_rows",
        )
    )
    distinct_rows = report.groupBy(*report.columns).agg(
        *exprs("sum(buy_box_percent) AS allocated")
    )
    product_totals = distinct_rows.groupBy("period", "product_id").agg(
        *exprs("count(*) AS distinct_rows", "sum(allocated) AS allocated")
    )
    duplicate_stats = product_totals.groupBy("period").agg(
        *exprs(
            "sum(distinct_rows) AS distinct_rows",
            f"count(product_id) FILTER (WHERE allocated > {MAX_TOTAL_PERCENT}) AS overallocated_products",
        )
    )
    return weekly_counts.join(duplicate_stats, "period").selectExpr(
        "period",
        "row_count",
        "run_dates",
        "row_count - distinct_rows AS repeated_rows",
        "keyless_rows",
        "unpriced_rows",
        "miscalculated_rows",
        "overallocated_products",
    )


def report_restatement(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Reconcile the published report with one recomputed from current inputs, including stale rows no rerun removes.

    Returns one row per published week and product in either version. ``status`` is ``new``, ``orphaned``
    (the feed no longer lists the product), ``restated`` or ``same``.
    """
    published = read_published_report(spark, data_dir)
    weeks = reported_weeks(published)
    recomputed = weeks_report(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), run, weeks
    )
    combined = published.selectExpr("*", "true AS is_stored").unionByName(
        recomputed.selectExpr("*", "false AS is_stored")
    )
    comparison = combined.groupBy("period", "product_id").agg(
        *exprs(
            "count_if(is_stored) AS stored_rows",
            "count_if(NOT is_stored) AS fresh_rows",
            f"{rounded_sum('lost_sales', 'is_stored')} AS stored_lost_sales",
            f"{rounded_sum('lost_sales', 'NOT is_stored')} AS fresh_lost_sales",
        )
    )
    return comparison.selectExpr(
        "*",
        """CASE WHEN stored_rows = 0 THEN 'new'
                WHEN fresh_rows = 0 THEN 'orphaned'
                WHEN stored_rows <> fresh_rows OR stored_lost_sales <> fresh_lost_sales THEN 'restated'
                ELSE 'same' END AS status""",
    )


def late_share_rerun_list(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """List the published weeks and products that need a rerun because of late-arriving shares.

    A share row is late if its load date is after the last run date for its week.
    """
    report = read_published_report(spark, data_dir)
    late_counts = (
        find_late_arriving_shares(read_buy_box(spark, data_dir), report, run)
        .groupBy(
            *exprs(f"{format_iso_date('period')} AS period", "product_id", "last_run")
        )
        .agg(*exprs("count(*) AS late_rows", "max(loaded_at) AS last_loaded_at"))
    )
    published_counts = report.groupBy("period", "product_id").agg(
        *exprs("count(*) AS stored_rows")
    )
    return lookup_join(late_counts, published_counts, ["period", "product_id"]).fillna(
        {"stored_rows": 0}
    )


def report_replace_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each pending batch, counting the rows it would insert, delete, and delete without replacement.

    Returns one row per batch and week. Each batch is compared with the unchanged report, and nothing is written.
    Rows are deleted without replacement when the batch contains their product only in another of its weeks.
    """
    batches = read_report_batches(spark, data_dir)
    insert_counts = batches.groupBy("batch_id", "period").agg(
        *exprs(
            "count(DISTINCT product_id) + max(int(product_id IS NULL)) AS products",
            "count(*) AS added_rows",
        )
    )
    # This broadcast and the collect_set below are both bounded by the number of distinct weeks.
    weeks = broadcast(batches.select("period").distinct())
    report = read_published_report(spark, data_dir).join(weeks, "period", "left_semi")
    published_counts = report.groupBy("period", "product_id").agg(
        *exprs("count(*) AS stored_rows")
    )
    replace_scopes = batches.groupBy(
        "batch_id", col("product_id").alias("batch_product")
    ).agg(*exprs("collect_set(period) AS replaced_weeks"))
    delete_counts = (
        published_counts.join(replace_scopes, expr("product_id <=> batch_product"))
        .groupBy("batch_id", "period")
        .agg(
            *exprs(
                "sum(stored_rows) AS deleted_rows",
                f"{total('stored_rows', 'NOT array_contains(replaced_weeks, period)')} AS unreplaced_rows",
            )
        )
    )
    weekly_counts = published_counts.groupBy("period").agg(
        *exprs("sum(stored_rows) AS stored_rows")
    )
    preview = (
        insert_counts.join(delete_counts, ["batch_id", "period"], "left")
        .join(weekly_counts, "period", "left")
        .fillna(0)
    )
    return preview.selectExpr(
        *insert_counts.columns,
        "deleted_rows",
        "unreplaced_rows",
        "stored_rows - deleted_rows AS kept_rows",
    )
