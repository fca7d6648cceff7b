"""Individual stages of the weekly pipeline, for tracing a reported value back to its inputs.

Each stage exposes the output of the operators that the pipeline uses. Stages are listed in execution order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salesgap.functions.dates import (
    add_weeks,
    date_literal,
    format_iso_date,
    parse_date,
)
from salesgap.operators import allocation
from salesgap.operators.series import OBSERVED_SALES, all_weeks, value_source
from salesgap.operators.shares import (
    filter_marketplace_rows,
    select_shares,
    parse_period_timestamp,
)
from salesgap.operators.snapshots import (
    require_parseable_dates,
    filter_snapshots,
    select_sales_columns,
    snapshot_weeks,
    parse_sales,
)
from salesgap.operators.strict import require_parseable
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.plans.publishing import adopt_published_report
from salesgap.plans.report import sales_baseline
from salesgap.plans.series import (
    forecast_horizons,
    latest_sales_snapshot,
    sales_series_filled,
)
from salesgap.publish import get_latest_batch
from salesgap.session import materialize
from salesgap.sources.inputs import (
    read_buy_box,
    read_report_batches,
    read_sales_history,
)
from salesgap.sources.report_table import ReportTable

# Reading the sales history


def scan_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of all snapshots after checking that the required columns exist."""
    return select_sales_columns(read_sales_history(spark, data_dir))


def date_parse_strict(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return raw and parsed sales dates. Values not in year-month-day format become null, or raise in strict mode."""
    sales_history = scan_sales_history(spark, data_dir)
    if run.strict:
        require_parseable_dates(sales_history)
    return sales_history.selectExpr(
        "* EXCEPT (sales)",
        f"{parse_date(sales_history, 'week')} AS week_date",
        f"{parse_date(sales_history, 'period')} AS period_date",
    )


def cast_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales rows with typed columns, casting sales to double and replacing NaN with null."""
    return parse_sales(read_sales_history(spark, data_dir))


def agg_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the latest snapshot."""
    return cast_measure(spark, data_dir).selectExpr("max(week) AS latest_week")


def filter_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the latest snapshot, before deduplication."""
    sales_history = read_sales_history(spark, data_dir)
    return filter_snapshots(sales_history, snapshot_weeks(sales_history)[-1:])


def project_series(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Select product, period and sales from the cleaned snapshot."""
    return latest_sales_snapshot(spark, data_dir, run).drop("week")


# Computing anchors from sales


def _load_forecasts(
    spark: SparkSession, data_dir: str, run: RunParameters
) -> DataFrame:
    return allocation.latest_forecasts(read_sales_history(spark, data_dir), run)


def agg_series_bounds(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return each product's first and last period."""
    return forecast_horizons(spark, data_dir, run).select(
        "product_id", "first_period", "last_period"
    )


def ts_weekly_calendar(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Generate a calendar of Sundays between each product's first and last period."""
    series = _load_forecasts(spark, data_dir, run)
    return series.selectExpr(
        "product_id",
        "explode(sequence(first_sunday, last_sunday, INTERVAL 7 DAYS)) AS period",
    )


def join_calendar_gap_fill(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Align observed sales to the weekly calendar. Missing weeks are null and non-Sunday periods are dropped."""
    weekly_sales = sales_series_filled(spark, data_dir, run)
    return weekly_sales.selectExpr("product_id", "period", f"{OBSERVED_SALES} AS sales")


def ts_future_calendar(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Generate the Sundays in each product's forecast horizon."""
    steps = _load_forecasts(spark, data_dir, run).selectExpr(
        "*", "explode(sequence(1, horizon)) AS step"
    )
    return steps.selectExpr(
        "product_id", f"{add_weeks('last_sunday', 'step')} AS period", "step"
    )


def union_history_forecast(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the union of gap-filled history and forecast. Only forecast rows have a moving average."""
    return all_weeks(_load_forecasts(spark, data_dir, run)).selectExpr(
        "product_id", "period", "sales", "moving_avg"
    )


def sort_series(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Sort history and forecast by product and week."""
    return union_history_forecast(spark, data_dir, run).orderBy("product_id", "period")


def filter_anchor_week(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the value and source of each series for the period that exactly matches the run's week."""
    anchors = all_weeks(_load_forecasts(spark, data_dir, run)).filter(
        f"period = {date_literal(run.start_date)}"
    )
    return anchors.selectExpr(
        "product_id",
        "period",
        "sales AS anchor",
        f"{value_source('sales', 'period')} AS source",
    )


def agg_weeks_available(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return each product's period count before gap filling."""
    return sales_baseline(spark, data_dir, run).select("product_id", "weeks_available")


def flag_short_history(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return a flag per product: 1 if its history is too short to be reliable, otherwise 0."""
    return sales_baseline(spark, data_dir, run).select(
        "product_id", "weeks_available", "flag"
    )


# Reading the share feed


def scan_buy_box(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the raw feed rows for the run's marketplace and reporting range."""
    return filter_marketplace_rows(read_buy_box(spark, data_dir), run)


def date_parse_inferred(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Parse each scanned feed row's period as a timestamp, in ISO or the run's format, keeping any time of day."""
    feed = scan_buy_box(spark, data_dir, replace(run, period_format=None, strict=False))
    if run.strict:
        require_parseable(
            feed, {"period": parse_period_timestamp(feed, run)}, "buy_box"
        )
    return feed.withColumn("moment", parse_period_timestamp(feed, run))


def filter_buy_box_week(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the raw feed rows for the run's week."""
    return filter_marketplace_rows(read_buy_box(spark, data_dir), run, [run.start_date])


def project_buy_box(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Select the shares for all weeks, using the report's column names."""
    return select_shares(read_buy_box(spark, data_dir), run)


def cast_key(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the product join keys of both inputs as strings, with the row count on each side."""
    sales_keys = cast_measure(spark, data_dir).selectExpr(
        "product_id", "1 AS sales_rows", "0 AS share_rows"
    )
    share_keys = project_buy_box(spark, data_dir, run).selectExpr(
        "product_id", "0 AS sales_rows", "1 AS share_rows"
    )
    return (
        sales_keys.unionByName(share_keys)
        .groupBy("product_id")
        .sum()
        .toDF(*sales_keys.columns)
    )


# Building the report from shares and anchors


def join_history_flag(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Join the week's shares to each product's anchor and flag. Both are null for products with no sales rows."""
    return allocation.join_week_anchors(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), run
    )


def join_anchor(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Join the week's shares to each product's anchor, before imputation."""
    return join_history_flag(spark, data_dir, run).drop("flag")


def agg_mean_anchor(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compute the mean used to impute the week's missing anchors."""
    return allocation.mean_anchors(join_anchor(spark, data_dir, run))


def join_impute_mean(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Impute missing anchors in the week's shares and mark the imputed rows."""
    return allocation.impute_anchors(materialize(join_anchor(spark, data_dir, run)))


def calc_lost_sales(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Calculate lost sales as each seller's share of the anchor, keeping the input columns."""
    return allocation.allocate_lost_sales(
        materialize(join_history_flag(spark, data_dir, run))
    )


def project_report(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Select the report columns in output order."""
    lost_sales = calc_lost_sales(spark, data_dir, run)
    return lost_sales.selectExpr(
        "product_id",
        "seller_name",
        "buy_box_percent",
        "period",
        "anchor",
        "lost_sales",
        "flag",
    )


def stamp_run_date(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Add the run date to the report. Dates are not yet formatted as strings."""
    return project_report(spark, data_dir, run).selectExpr(
        "*", f"{date_literal(run.as_of)} AS report_run_date"
    )


def date_format_iso(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the shares for all weeks with the period and run date as ISO strings, as stored in the report table."""
    return project_buy_box(spark, data_dir, run).selectExpr(
        "* EXCEPT (period)",
        f"{format_iso_date('period')} AS period",
        f"{format_iso_date(date_literal(run.as_of))} AS report_run_date",
    )


# Writing the report


def agg_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct weeks and products of the latest pending batch, which together define its overwrite scope."""
    batch = get_latest_batch(read_report_batches(spark, data_dir))
    keys = batch.selectExpr(
        "stack(2, 'period', period, 'product_id', product_id) AS (key_column, key_value)"
    )
    return keys.distinct()


def sink_create_if_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the report table from the published rows if it does not exist, then read it back from storage."""
    return ReportTable(
        spark, adopt_published_report(spark, data_dir, output_dir).path
    ).read()


def sink_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the latest pending batch to the report table, keeping all existing rows."""
    target = adopt_published_report(spark, data_dir, output_dir)
    target.append(get_latest_batch(read_report_batches(spark, data_dir)))
    return target.read()
