"""Weekly time series: each product's Sunday calendar, gap-filled history and forecast.

A series is one row per product, with arrays holding one value per Sunday. Its size depends only on
the date range (52 values a year), regardless of the input row count. Gap filling and forecasting
need no join or additional shuffle, and arrays are exploded only when a job returns weekly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgap.functions import exprs
from salesgap.functions.dates import (
    add_weeks,
    date_literal,
    is_sunday,
    sunday_on_or_after,
    sunday_on_or_before,
    weeks_between,
)
from salesgap.functions.measures import short_history_flag
from salesgap.functions.series import (
    fill_gaps,
    forecast_horizon,
    moving_average_forecast,
)
from salesgap.parameters import RunParameters

# Window specification that orders each product's weeks, for cleaned or gap-filled sales.
PRODUCT_WEEK_WINDOW = "PARTITION BY product_id ORDER BY period"
# Expression over ``history_weeks`` rows: sales for observed weeks, otherwise null.
OBSERVED_SALES = "if(source = 'observed', sales, NULL)"


def product_series(snapshots_df: DataFrame, several: bool = False) -> DataFrame:
    """Aggregate a cleaned snapshot to one row per product, or per product and snapshot if ``several`` is set.

    The calendar covers the Sundays between ``first_period`` and ``last_period``. Rows on other
    weekdays extend it and count towards ``weeks_available``, but their sales are ignored. ``history``
    has one value per Sunday, and ``observed_weeks`` lists the Sundays with observed sales.
    """
    observed_point = f"CASE WHEN {is_sunday('period')} AND sales IS NOT NULL THEN struct(period, sales) END"
    keys, extra_aggs = (
        (["product_id", "week"], [])
        if several
        else (["product_id"], ["max(week) AS week"])
    )
    summary_df = snapshots_df.groupBy(*keys).agg(
        *exprs(
            *extra_aggs,
            "min(period) AS first_period",
            "max(period) AS last_period",
            "count(period) AS weeks_available",
            f"sort_array(collect_list({observed_point})) AS points",
        )
    )
    calendar_df = summary_df.selectExpr(
        "*",
        f"{sunday_on_or_after('first_period')} AS first_sunday",
        f"coalesce({weeks_between('first_sunday', sunday_on_or_before('last_period'))} + 1, 0) AS calendar_weeks",
        f"CASE WHEN calendar_weeks > 0 THEN {sunday_on_or_before('last_period')} END AS last_sunday",
    )
    return calendar_df.selectExpr(
        "* EXCEPT (points)",
        "points.period AS observed_weeks",
        f"{fill_gaps('points', 'first_sunday', 'calendar_weeks')} AS history",
    )


def with_forecast(
    series_df: DataFrame, run: RunParameters, as_of: str | None = None
) -> DataFrame:
    """Add each product's ``horizon`` and its ``forecast`` for that many weeks.

    ``as_of`` is a date expression that overrides the run date when it varies by snapshot.
    """
    horizon = forecast_horizon(
        "last_sunday", as_of or date_literal(run.as_of), run.min_horizon
    )
    return series_df.selectExpr(
        "*",
        f"{horizon} AS horizon",
        f"{moving_average_forecast('history', 'horizon', run.window)} AS forecast",
    )


def value_source(value: str, period: str) -> str:
    """Return a SQL expression that classifies the source of a series row's ``value`` for ``period``."""
    return f"""CASE WHEN {value} IS NULL THEN 'missing'
                    WHEN {period} > last_sunday THEN 'forecast'
                    WHEN {period} > element_at(observed_weeks, -1) THEN 'carried'
                    WHEN array_contains(observed_weeks, {period}) THEN 'observed'
                    ELSE 'interpolated' END"""


def _explode_weeks(series_df: DataFrame, array_expr: str, first_week: str) -> DataFrame:
    # Use an outer explode: Spark adds a non-empty filter before an inner one, which would evaluate the array twice.
    exploded_df = series_df.filter("calendar_weeks > 0").selectExpr(
        "*", f"posexplode_outer({array_expr}) AS (position, sales)"
    )
    return exploded_df.selectExpr("*", f"{add_weeks(first_week, 'position')} AS period")


def history_weeks(series_df: DataFrame) -> DataFrame:
    """Explode the history to one row per product and Sunday, with gap-filled sales and their source."""
    weeks_df = _explode_weeks(series_df, "history", "first_sunday")
    return weeks_df.selectExpr(
        "product_id", "period", "sales", f"{value_source('sales', 'period')} AS source"
    )


def forecast_weeks(forecasts_df: DataFrame) -> DataFrame:
    """Explode the output of ``with_forecast`` to one row per snapshot, product and forecast step."""
    weeks_df = _explode_weeks(forecasts_df, "forecast", add_weeks("last_sunday", 1))
    return weeks_df.selectExpr(
        "week", "product_id", "period", "position + 1 AS step", "sales"
    )


def all_weeks(forecasts_df: DataFrame) -> DataFrame:
    """Explode the history and forecast to one row per week, keeping the ``with_forecast`` columns.

    ``position`` is the product's zero-based week index, and ``moving_avg`` is set on forecast weeks only.
    """
    weeks_df = _explode_weeks(forecasts_df, "concat(history, forecast)", "first_sunday")
    return weeks_df.selectExpr(
        "*", "CASE WHEN period > last_sunday THEN sales END AS moving_avg"
    )


def baseline(
    series_df: DataFrame,
    run: RunParameters,
    period: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Return each product's expected sales (``anchor``) for one week and its short-history ``flag``.

    The anchor is null unless the week is a Sunday within the product's history or horizon. Only
    products whose history ends earlier are forecast, and only up to that week. ``period`` and
    ``as_of`` are date expressions that override the run's dates when they vary by snapshot.
    """
    target_week_df = series_df.selectExpr(
        "*",
        f"{period or date_literal(run.start_date)} AS period",
        f"{weeks_between('last_sunday', 'period')} AS weeks_ahead",
        f"{forecast_horizon('last_sunday', as_of or date_literal(run.as_of), run.min_horizon)} AS horizon",
    )
    forecast = moving_average_forecast("history", "weeks_ahead", run.window)
    return target_week_df.selectExpr(
        "product_id",
        "week",
        "period",
        f"""CASE WHEN NOT {is_sunday("period")} THEN NULL
                 WHEN weeks_ahead <= 0 THEN get(history, calendar_weeks - 1 + weeks_ahead)
                 WHEN weeks_ahead <= horizon THEN element_at({forecast}, -1) END AS anchor""",
        "weeks_available",
        f"{short_history_flag('weeks_available', run.short_history_weeks)} AS flag",
    )
