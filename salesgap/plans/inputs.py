"""Raw input inspection: ad-hoc SQL, profiling, validation and quarantine."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from salesgap.functions import exprs
from salesgap.functions.dates import is_sunday, month_start, parse_date
from salesgap.functions.measures import parse_measure, rounded_sum
from salesgap.operators.filters import filter_without_pushdown
from salesgap.operators.shares import (
    current_shares,
    select_feed_columns,
    has_hot_product,
    select_shares,
    parse_period_timestamp,
    estimate_share_partitions,
)
from salesgap.operators.skew import (
    repartition_unless_skewed,
    has_hot_key,
    lookup_join,
    estimate_partitions,
    with_group_aggregates,
)
from salesgap.operators.snapshots import select_sales_columns, parse_sales
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize, output_path
from salesgap.sources.inputs import query_inputs, read_buy_box, read_sales_history
from salesgap.sources.table import overwrite_table

MARKETPLACE_STATEMENT = """
    SELECT product_code, buy_box_winning_seller, observed_buy_box, period, marketplace, reporting_range, loaded_at
    FROM buy_box
    WHERE marketplace = :marketplace AND reporting_range = :reporting_range"""

MONTHLY_RANGE = "Monthly"
# Tolerances in percentage points: a listing's total share vs. 100, and a monthly share vs. the weekly mean.
TOTAL_TOLERANCE = 0.5
MONTHLY_TOLERANCE = 1.0001


def sql_source_query(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    statement: str = MARKETPLACE_STATEMENT,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterized SQL query. By default, select the feed rows for one marketplace and reporting range."""
    defaults = {"marketplace": run.marketplace, "reporting_range": run.reporting_range}
    return query_inputs(spark, data_dir, statement, {**defaults, **(parameters or {})})


def sales_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full sales history: row count, valid values per column, snapshot count and latest snapshot.

    Returns one row. Dates are valid if they can be parsed; sales are valid if they are neither null nor NaN.
    """
    return parse_sales(read_sales_history(spark, data_dir)).selectExpr(
        "count(*) AS row_count",
        *(
            f"count({column}) AS {column}_count"
            for column in ("product_id", "week", "period", "sales")
        ),
        "count(DISTINCT week) AS snapshots",
        "max(week) AS latest_week",
    )


def _with_sales_validation_errors(sales_history: DataFrame) -> DataFrame:
    """Return each raw row with its parsed dates and its first validation error, if any, in ``fault``."""
    raw = select_sales_columns(sales_history)
    parsed = raw.selectExpr(
        *(
            f"CAST({column} AS STRING) AS {column}"
            for column in ("product_id", "week", "period")
        ),
        f"{parse_measure('sales')} AS sales",
        f"{parse_date(raw, 'week')} AS week_date",
        f"{parse_date(raw, 'period')} AS period_date",
    )
    key_columns = ["product_id", "week_date", "period_date"]
    num_partitions = estimate_partitions(raw)
    keys = repartition_unless_skewed(
        parsed.select(*key_columns),
        "product_id",
        has_hot_key(parsed, "product_id"),
        num_partitions,
    )
    duplicate_keys = materialize(
        keys.groupBy(*key_columns)
        .agg(*exprs("count(*) AS copies"))
        .filter("copies > 1")
    )
    if estimate_partitions(duplicate_keys) <= 1:
        # The duplicate keys fit in one task, so broadcast them to avoid shuffling the sales rows.
        with_duplicate_counts = lookup_join(
            parsed, broadcast(duplicate_keys), key_columns
        )
    else:
        with_duplicate_counts = lookup_join(
            parsed, duplicate_keys, key_columns, tasks=num_partitions
        )
    return with_duplicate_counts.selectExpr(
        *parsed.columns,
        f"""CASE WHEN week_date IS NULL THEN 'bad_week'
                 WHEN period_date IS NULL THEN 'bad_period'
                 WHEN product_id IS NULL THEN 'no_product'
                 WHEN copies > 1 THEN 'repeated_key'
                 WHEN NOT {is_sunday("period_date")} THEN 'not_sunday' END AS fault""",
    )


def sales_input_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the sales rows that would fail a strict run or be silently ignored.

    Each row is written to exactly one table: ``<output_dir>/sales_quarantine``, with its raw values and
    validation error, or ``<output_dir>/sales_clean``, with parsed dates.
    """
    validated = _with_sales_validation_errors(read_sales_history(spark, data_dir))
    valid_rows = validated.filter("fault IS NULL").selectExpr(
        "product_id", "week_date AS week", "period_date AS period", "sales"
    )
    overwrite_table(valid_rows, output_path(spark, output_dir, "sales_clean"))
    invalid_rows = validated.filter("fault IS NOT NULL").drop(
        "week_date", "period_date"
    )
    return overwrite_table(
        invalid_rows, output_path(spark, output_dir, "sales_quarantine")
    )


def buy_box_input_check(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the feed and count its rows by marketplace, reporting range and ``verdict``.

    ``verdict`` is a row's first validation error, or ``ok``. Invalid rows go to ``<output_dir>/buy_box_quarantine``.
    Values are not trimmed, so a misspelled marketplace appears as a separate group.
    """
    buy_box = read_buy_box(spark, data_dir)
    raw = select_feed_columns(buy_box, with_load_time="loaded_at" in buy_box.columns)
    parsed = raw.withColumns(
        {
            "is_weekly": col("reporting_range") == run.reporting_range,
            "moment": parse_period_timestamp(raw, run),
            "share": expr(parse_measure("observed_buy_box")),
        }
    )
    validated = parsed.selectExpr(
        *raw.columns,
        f"""CASE WHEN moment IS NULL THEN 'bad_period'
                 WHEN moment <> CAST(moment AS DATE) THEN 'off_calendar'
                 WHEN is_weekly AND NOT {is_sunday("moment")} THEN 'off_calendar'
                 WHEN coalesce(string(product_code), '') = '' THEN 'no_product'
                 WHEN coalesce(buy_box_winning_seller, '') = '' THEN 'no_seller'
                 WHEN share IS NULL THEN 'no_share'
                 WHEN share NOT BETWEEN 0 AND 100 THEN 'share_out_of_range'
                 ELSE 'ok' END AS verdict""",
    )
    invalid_rows = filter_without_pushdown(validated, "verdict <> 'ok'")
    quarantine = overwrite_table(
        invalid_rows, output_path(spark, output_dir, "buy_box_quarantine")
    )
    # Count every row as ok, then reassign the quarantined counts to their verdicts, so the feed is parsed only once.
    group_columns = ("marketplace", "reporting_range")
    adjustments = quarantine.selectExpr(
        *group_columns, "stack(2, verdict, 1, 'ok', -1) AS (verdict, row_count)"
    )
    counts = raw.selectExpr(
        *group_columns, "'ok' AS verdict", "1 AS row_count"
    ).unionByName(adjustments)
    return (
        counts.groupBy(*group_columns, "verdict")
        .agg(*exprs("sum(row_count) AS row_count"))
        .filter("row_count > 0")
    )


def buy_box_share_audit(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the product-weeks whose raw shares would make the report overcount or undercount.

    A listing is returned if it has a duplicate seller, a share that is missing or outside 0 to 100, or
    shares that do not sum to 100 within tolerance.
    """
    buy_box = read_buy_box(spark, data_dir)
    shares_with_product = select_shares(buy_box, run).filter("product_id IS NOT NULL")
    shares = repartition_unless_skewed(
        shares_with_product,
        "product_id",
        has_hot_product(buy_box, run),
        estimate_share_partitions(buy_box, run),
    )
    listings = shares.groupBy("product_id", "period").agg(
        *exprs(
            "count(*) AS row_count",
            "count(*) - count(DISTINCT seller_name) - max(int(seller_name IS NULL)) AS surplus_rows",
            "count_if(buy_box_percent IS NULL) AS missing_shares",
            "count_if(buy_box_percent NOT BETWEEN 0 AND 100) AS out_of_range",
            f"{rounded_sum('buy_box_percent')} AS total_percent",
        )
    )
    return listings.filter(
        f"surplus_rows + missing_shares + out_of_range > 0 OR abs(total_percent - 100) > {TOTAL_TOLERANCE}"
    )


def monthly_share_reconciliation(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Reconcile the feed's monthly shares against the mean of its weekly shares.

    A seller's weekly mean uses a share of 0 for dates on which only other sellers are listed.
    """
    buy_box = read_buy_box(spark, data_dir)
    monthly_run = replace(run, reporting_range=MONTHLY_RANGE)
    is_skewed = has_hot_product(buy_box, run) or has_hot_product(buy_box, monthly_run)
    key_exprs = ("product_id", "seller_name", f"{month_start('period')} AS month")
    # Encode days of the month as a bitmask, so a product's distinct dates can be counted by ORing its sellers' masks.
    weekly = (
        current_shares(buy_box, run, is_skewed)
        .filter("buy_box_percent IS NOT NULL")
        .selectExpr(
            *key_exprs,
            "buy_box_percent AS weekly",
            "shiftleft(1L, day(period)) AS days",
        )
    )
    monthly = (
        current_shares(buy_box, monthly_run, is_skewed)
        .filter("buy_box_percent IS NOT NULL AND day(period) = 1")
        .selectExpr(*key_exprs, "buy_box_percent AS monthly")
    )
    seller_months = (
        weekly.unionByName(monthly, allowMissingColumns=True)
        .groupBy("product_id", "seller_name", "month")
        .agg(
            *exprs(
                "max(monthly) AS monthly_percent",
                "sum(weekly) AS weekly_total",
                "bit_or(days) AS days",
            )
        )
    )
    return with_group_aggregates(
        seller_months,
        ["product_id", "month"],
        {"listed_days": "bit_or(days)"},
        is_skewed,
    ).selectExpr(
        "product_id",
        "seller_name",
        "month",
        "monthly_percent",
        "weekly_total / bit_count(listed_days) AS weekly_mean",
        f"""CASE WHEN weekly_mean IS NULL THEN 'monthly_only'
                 WHEN monthly_percent IS NULL THEN 'weekly_only'
                 WHEN abs(monthly_percent - weekly_mean) > {MONTHLY_TOLERANCE} THEN 'differs'
                 ELSE 'agrees' END AS status""",
    )
