"""Weekly sales time series per product: cleaning, gap filling, forecasting, export, and gap and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgap.functions import exprs
from salesgap.functions.dates import add_weeks
from salesgap.operators.allocation import latest_forecasts
from salesgap.operators.backtest import with_trailing_total
from salesgap.operators.ordering import with_running_total
from salesgap.operators.series import (
    OBSERVED_SALES,
    PRODUCT_WEEK_WINDOW,
    all_weeks,
    forecast_weeks,
    history_weeks,
    product_series,
)
from salesgap.operators.snapshots import get_latest_snapshot, filter_observed_sales
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import output_path
from salesgap.sources.exports import export
from salesgap.sources.inputs import read_sales_history

OUTLIER_Z_SCORE = 3
OUTLIER_MIN_PRIOR_WEEKS = 13
OUTLIER_MIN_STDDEV = 0.001


def latest_sales_snapshot(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the latest sales snapshot with typed columns, deduplicated by product and period.

    Unparseable periods and NaN sales become null. Duplicate keys keep the maximum sales value.
    """
    return get_latest_snapshot(read_sales_history(spark, data_dir), run)


def _load_forecasts(
    spark: SparkSession, data_dir: str, run: RunParameters
) -> DataFrame:
    return latest_forecasts(read_sales_history(spark, data_dir), run)


def sales_series_filled(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return each product's weekly sales series with gaps filled by linear interpolation.

    One row per product and Sunday. ``source`` is ``observed``, ``interpolated``, ``carried`` (forward-filled
    after the last observation) or ``missing`` (before the first observation).
    """
    return history_weeks(product_series(latest_sales_snapshot(spark, data_dir, run)))


def sales_forecast(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Forecast each series past the run date using a recursive moving average.

    One row per product and step. A null in a product's last history window makes all of its
    forecasts null.
    """
    return forecast_weeks(_load_forecasts(spark, data_dir, run)).selectExpr(
        "* EXCEPT (week)", "sales AS moving_avg"
    )


def forecast_horizons(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return each product's history bounds and the forecast horizon needed to extend past the run date.

    One row per product. A product with no Sunday between its first and last period has no series, so its
    horizon is null.
    """
    return _load_forecasts(spark, data_dir, run).selectExpr(
        "product_id",
        "first_period",
        "last_period",
        "calendar_weeks",
        "last_sunday",
        "horizon",
        f"{add_weeks('last_sunday', 'horizon')} AS forecast_end",
    )


def sales_trailing_mean(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compute the trailing mean of sales for each product and historical week.

    The window ends at and includes the current week, and the mean is null if any value in it is null.
    The mean for a product's last week equals its first forecast.
    """
    weekly_sales = with_trailing_total(
        sales_series_filled(spark, data_dir, run), run.window
    )
    return weekly_sales.selectExpr(
        "product_id",
        "period",
        "sales",
        "weeks_used",
        "trailing_total / weeks_used AS trailing_mean",
    )


def sales_series_export(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write history and forecast to ``<output_dir>/sales_series``, indexed and sorted by product and week.

    The output is plain Parquet and is overwritten on each run. Products are sorted before their arrays
    are exploded, so the weekly rows are never shuffled.
    """
    series = _load_forecasts(spark, data_dir, run).filter("calendar_weeks > 0")
    projected = series.selectExpr(
        "product_id",
        "calendar_weeks",
        "first_sunday",
        "last_sunday",
        "history",
        "forecast",
    )
    length_expr = "calendar_weeks + size(forecast)"
    sorted_series = with_running_total(projected, length_expr, ["product_id"]).orderBy(
        "running_total"
    )
    weekly_sales = all_weeks(sorted_series).selectExpr(
        "product_id",
        "period",
        "sales",
        "moving_avg",
        f"running_total - ({length_expr}) + position AS row_index",
    )
    return export(weekly_sales, output_path(spark, output_dir, "sales_series"))


def sales_gap_runs(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the gaps in each product's observed sales, with the values just before and after each gap.

    One row per maximal run of consecutive Sundays with imputed or missing sales.
    """
    weekly_sales = sales_series_filled(spark, data_dir, run).selectExpr(
        "*", f"{OBSERVED_SALES} AS observed"
    )
    with_adjacent_sales = weekly_sales.selectExpr(
        "*",
        f"count(observed) OVER ({PRODUCT_WEEK_WINDOW}) AS observed_so_far",
        f"lag(observed) OVER ({PRODUCT_WEEK_WINDOW}) AS sales_before",
        f"lead(observed) OVER ({PRODUCT_WEEK_WINDOW}) AS sales_after",
    )
    gaps = with_adjacent_sales.filter("observed IS NULL").groupBy(
        "product_id", "observed_so_far", "source"
    )
    return gaps.agg(
        *exprs(
            "min(period) AS first_period",
            "max(period) AS last_period",
            "count(*) AS weeks",
            "max(sales_before) AS sales_before",
            "max(sales_after) AS sales_after",
        )
    ).selectExpr(
        "product_id",
        "first_period",
        "last_period",
        "weeks",
        "source",
        "sales_before",
        "sales_after",
    )


def sales_outlier_weeks(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Detect outliers in observed weekly sales by z-score against the observations in the preceding window.

    An outlier distorts the product's anchor, and its moving average for a full window afterwards.
    Weeks with too few prior observations or near-zero prior variance are excluded.
    """
    prior_window = f"({PRODUCT_WEEK_WINDOW} RANGE BETWEEN {7 * run.window} PRECEDING AND 7 PRECEDING)"
    with_prior_stats = filter_observed_sales(
        latest_sales_snapshot(spark, data_dir, run)
    ).selectExpr(
        "*",
        f"count(*) OVER {prior_window} AS prior_weeks",
        f"avg(sales) OVER {prior_window} AS prior_mean",
        f"stddev_samp(sales) OVER {prior_window} AS prior_stddev",
    )
    scored = with_prior_stats.selectExpr(
        "*", "try_divide(sales - prior_mean, prior_stddev) AS z_score"
    )
    return scored.filter(
        f"""prior_weeks >= {OUTLIER_MIN_PRIOR_WEEKS} AND prior_stddev > {OUTLIER_MIN_STDDEV}
            AND abs(z_score) > {OUTLIER_Z_SCORE}"""
    )
