"""Lost sales allocation: join each share row to its product's expected sales and allocate them by share."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from salesgap.functions import exprs
from salesgap.functions.dates import (
    date_literal,
    is_sunday,
    format_iso_date,
    sunday_on_or_after,
    weeks_between,
)
from salesgap.functions.measures import lost_sales, short_history_flag
from salesgap.operators.series import (
    baseline,
    product_series,
    value_source,
    with_forecast,
)
from salesgap.operators.shares import select_shares
from salesgap.operators.skew import lookup_join
from salesgap.operators.snapshots import get_latest_snapshot
from salesgap.parameters import RunParameters
from salesgap.session import materialize


def week_baseline(sales_history: DataFrame, run: RunParameters) -> DataFrame:
    """Return each product's anchor, history length and flag for the run's week, using the latest snapshot."""
    return baseline(product_series(get_latest_snapshot(sales_history, run)), run).drop(
        "week"
    )


def join_week_anchors(
    buy_box: DataFrame, sales_history: DataFrame, run: RunParameters
) -> DataFrame:
    """Left join the share rows for the run's week to their product's ``anchor`` and ``flag``."""
    shares_df = select_shares(buy_box, run, [run.start_date])
    anchors_df = week_baseline(sales_history, run).selectExpr(
        "product_id", "anchor", "flag"
    )
    return lookup_join(shares_df, anchors_df, ["product_id"])


def latest_forecasts(sales_history: DataFrame, run: RunParameters) -> DataFrame:
    """Return the series and forecast for each product in the latest snapshot."""
    return with_forecast(product_series(get_latest_snapshot(sales_history, run)), run)


def expected_sales(sales_history: DataFrame, run: RunParameters) -> DataFrame:
    """Return one row per product with its flag and an array of weekly expected sales (history, then forecast)."""
    return latest_forecasts(sales_history, run).selectExpr(
        "product_id",
        f"{short_history_flag('weeks_available', run.short_history_weeks)} AS flag",
        "first_sunday",
        "last_sunday",
        "observed_weeks",
        "concat(history, forecast) AS expected",
    )


def _slice_expected_sales(
    expected_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Slice the ``expected_sales`` arrays to the date range to avoid storing or shuffling unused weeks."""
    start_week = (
        f"greatest(first_sunday, {sunday_on_or_after(date_literal(start_date))})"
    )
    in_range = f"day BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    num_weeks = (end_date - start_date).days // 7 + 1
    return expected_df.selectExpr(
        "* EXCEPT (first_sunday, observed_weeks, expected)",
        # Always keep the last observed week to distinguish forward-filled values from interpolated ones.
        f"filter(observed_weeks, day -> {in_range} OR day = element_at(observed_weeks, -1)) AS observed_weeks",
        f"slice(expected, {weeks_between('first_sunday', start_week)} + 1, {num_weeks}) AS expected",
        f"{start_week} AS first_sunday",
    )


def join_anchors(shares_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Add the product's ``anchor``, ``source`` and ``flag`` to share rows for any dates.

    A single join on the product covers all weeks because each row indexes the product's array by week.
    """
    anchor = f"CASE WHEN {is_sunday('period')} THEN get(expected, {weeks_between('first_sunday', 'period')}) END"
    return lookup_join(shares_df, expected_df, ["product_id"]).selectExpr(
        *shares_df.columns,
        f"{anchor} AS anchor",
        f"{value_source('anchor', 'period')} AS source",
        "flag",
    )


def mean_anchors(anchored_df: DataFrame) -> DataFrame:
    """Average the anchor over each date's share rows, so a product with three sellers counts three times."""
    return anchored_df.groupBy("period").agg(*exprs("avg(anchor) AS mean_anchor"))


def impute_anchors(
    anchored_df: DataFrame, means_df: DataFrame | None = None
) -> DataFrame:
    """Fill null anchors with their date's mean and mark them ``imputed``. Scans twice if ``means_df`` is omitted."""
    # Safe to broadcast: the means have only one row per date.
    joined_df = anchored_df.join(
        broadcast(mean_anchors(anchored_df) if means_df is None else means_df),
        "period",
        "left",
    )
    columns = [
        "coalesce(anchor, mean_anchor) AS anchor" if name == "anchor" else name
        for name in anchored_df.columns
    ]
    return joined_df.selectExpr(*columns, "anchor IS NULL AS imputed")


def allocate_lost_sales(
    anchored_df: DataFrame, means_df: DataFrame | None = None
) -> DataFrame:
    """Impute missing anchors and add ``lost_sales``. Shares are neither range-checked nor normalized."""
    return impute_anchors(anchored_df, means_df).selectExpr(
        "*", f"{lost_sales('anchor', 'buy_box_percent')} AS lost_sales"
    )


def format_report(allocated_df: DataFrame, run_date: str) -> DataFrame:
    """Project allocated rows to the report's eight columns. ``run_date`` is a date expression."""
    return allocated_df.selectExpr(
        "product_id",
        "seller_name",
        "buy_box_percent",
        f"{format_iso_date('period')} AS period",
        "anchor",
        "lost_sales",
        "CAST(flag AS DOUBLE) AS flag",
        f"{format_iso_date(run_date)} AS report_run_date",
    )


def week_report(
    buy_box: DataFrame, sales_history: DataFrame, run: RunParameters
) -> DataFrame:
    """Build the report for the run's week, with one row per share row, including duplicates and nulls."""
    anchored_df = materialize(join_week_anchors(buy_box, sales_history, run))
    return format_report(allocate_lost_sales(anchored_df), date_literal(run.as_of))


def allocate_weeks(
    buy_box: DataFrame,
    sales_history: DataFrame,
    run: RunParameters,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Apply ``allocate_lost_sales`` to the share rows for ``dates`` (default: all), imputing with per-date means."""
    shares_df = select_shares(buy_box, run, dates)
    expected_df = expected_sales(sales_history, run)
    if dates:
        expected_df = _slice_expected_sales(expected_df, min(dates), max(dates))
    expected_df = materialize(expected_df)
    # Compute the means from per-listing row counts so the full share rows are joined to the anchors only once.
    listings_df = join_anchors(
        shares_df.groupBy("product_id", "period").count(), expected_df
    ).filter("anchor IS NOT NULL")
    means_df = listings_df.groupBy("period").agg(
        *exprs("sum(anchor * count) / sum(count) AS mean_anchor")
    )
    return allocate_lost_sales(join_anchors(shares_df, expected_df), means_df)


def weeks_report(
    buy_box: DataFrame,
    sales_history: DataFrame,
    run: RunParameters,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Build the report for ``dates`` (default: all feed dates) in one pass over the sales history."""
    return format_report(
        allocate_weeks(buy_box, sales_history, run, dates), date_literal(run.as_of)
    )
