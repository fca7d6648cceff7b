"""Accuracy of the moving-average forecast and linear interpolation, measured against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from salesgap.functions import exprs
from salesgap.functions.dates import weeks_between
from salesgap.operators.backtest import backtest_cases
from salesgap.operators.series import (
    PRODUCT_WEEK_WINDOW,
    forecast_weeks,
    history_weeks,
    product_series,
    with_forecast,
)
from salesgap.operators.skew import spread, estimate_partitions
from salesgap.operators.snapshots import (
    clean_snapshots,
    filter_observed_sales,
    snapshot_weeks,
)
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.plans.series import latest_sales_snapshot, sales_series_filled
from salesgap.sources.inputs import read_sales_history

# Relative error is not meaningful for forecasts below this threshold.
MIN_FORECAST = 0.001
# The relative rank error of approx_percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_CASES = "count(*) AS cases"
_MAE = "avg(abs(error)) AS mae"
_WAPE = "try_divide(sum(abs(error)), sum(abs(actual))) AS wape"


def forecast_backtest(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compute rolling-origin backtest metrics by forecast step, separately for short and long histories.

    Each observed week is an origin, and each later observed week within the minimum horizon is a test case.
    ``bias`` is positive if forecasts are too high, and ``wape`` is the absolute error relative to
    actual sales.
    """
    cases = backtest_cases(sales_series_filled(spark, data_dir, run), run).selectExpr(
        "*", "forecast - actual AS error"
    )
    return cases.groupBy("step", "short_history").agg(
        *exprs(
            _CASES,
            _MAE,
            "sqrt(avg(error * error)) AS rmse",
            "avg(error) AS bias",
            _WAPE,
        )
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compute an 80% prediction interval for each forecast from relative backtest errors at the same step.

    Actual-to-forecast ratios are pooled across all products, giving one pair of factors per step.
    Steps not covered by the backtest, and near-zero or negative forecasts, are excluded.
    """
    series = product_series(latest_sales_snapshot(spark, data_dir, run))
    interval_factors = (
        backtest_cases(history_weeks(series), run)
        .filter(f"forecast > {MIN_FORECAST}")
        .groupBy("step")
        .agg(
            *exprs(
                f"approx_percentile(actual / forecast, array(0.1, 0.9), {QUANTILE_ACCURACY}) AS factors"
            )
        )
    )
    forecasts = forecast_weeks(with_forecast(series, run)).filter(
        f"sales > {MIN_FORECAST}"
    )
    # Safe to broadcast: one row per step, bounded by the forecast horizon.
    return forecasts.join(broadcast(interval_factors), "step").selectExpr(
        "product_id",
        "period",
        "step",
        "sales AS forecast",
        "sales * factors[0] AS low",
        "sales * factors[1] AS high",
    )


def forecast_vs_later_actuals(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compare forecasts from older snapshots with actual sales in the latest snapshot.

    Each snapshot is gap-filled and forecast independently, as of its own date. Only observed sales
    are used for ``actual``.
    """
    sales_history = read_sales_history(spark, data_dir)
    weeks = snapshot_weeks(sales_history)
    prior_series = product_series(
        clean_snapshots(sales_history, weeks[:-1]), several=True
    )
    forecasts = forecast_weeks(
        with_forecast(prior_series, run, as_of="week")
    ).withColumnRenamed("sales", "forecast")
    actuals = filter_observed_sales(
        clean_snapshots(sales_history, weeks[-1:])
    ).withColumnRenamed("sales", "actual")
    join_keys = ["product_id", "period"]
    num_partitions = estimate_partitions(sales_history)
    joined = spread(
        forecasts.filter("forecast IS NOT NULL"), join_keys, num_partitions
    ).join(spread(actuals, join_keys, num_partitions), join_keys)
    return joined.selectExpr(*forecasts.columns, "actual")


def interpolation_holdout_error(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compute the leave-one-out error of linear interpolation over observed weeks, by gap width.

    ``span_weeks`` is the distance between the two observed weeks used for the interpolation.
    """
    with_neighbors = filter_observed_sales(
        latest_sales_snapshot(spark, data_dir, run)
    ).selectExpr(
        "period",
        "sales AS actual",
        f"lag(struct(period, sales)) OVER ({PRODUCT_WEEK_WINDOW}) AS earlier",
        f"lead(struct(period, sales)) OVER ({PRODUCT_WEEK_WINDOW}) AS later",
    )
    slope = "(later.sales - earlier.sales) / span_weeks"
    estimate = f"{slope} * {weeks_between('earlier.period', 'period')} + earlier.sales"
    cases = with_neighbors.filter(
        "earlier IS NOT NULL AND later IS NOT NULL"
    ).selectExpr(
        "actual",
        f"{weeks_between('earlier.period', 'later.period')} AS span_weeks",
        f"{estimate} - actual AS error",
    )
    return cases.groupBy("span_weeks").agg(*exprs(_CASES, _MAE, _WAPE))
