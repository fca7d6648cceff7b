"""Per-product forecasting alternatives to the 26-week moving average."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesgap.functions import exprs
from salesgap.functions.dates import (
    add_weeks,
    is_sunday,
    sunday_on_or_before,
    weeks_between,
)
from salesgap.operators.series import OBSERVED_SALES, PRODUCT_WEEK_WINDOW
from salesgap.operators.snapshots import filter_observed_sales
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.plans.series import latest_sales_snapshot, sales_series_filled

WINDOWS = (4, 8, 13, 26, 52)
ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
MIN_CASES = 8
# Errors within this margin are tied, and ties go to the smaller parameter value.
TIE_MARGIN = 1e-6
SEASON_WEEKS = 52
_REFERENCE_SUNDAY = "DATE'2023-01-01'"


def _best_fit(metric: str) -> str:
    """Return SQL for the first of a product's ``fits`` whose ``metric`` is within ``TIE_MARGIN`` of the minimum."""
    return f"filter(fits, fit -> fit.{metric} - array_min(fits.{metric}) <= {TIE_MARGIN})[0]"


def forecast_window_selection(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Select the moving-average window with the lowest one-week-ahead error for each product.

    Windows are compared by their mean absolute error on the observed weeks that follow an observed
    week.
    """
    windows = sorted({*WINDOWS, run.window})
    weekly_sales = sales_series_filled(spark, data_dir, run).filter("sales IS NOT NULL")
    moving_averages = weekly_sales.selectExpr(
        "product_id",
        "period",
        f"if(source = 'observed', lead({OBSERVED_SALES}) OVER ({PRODUCT_WEEK_WINDOW}), NULL) AS actual",
        *(
            f"avg(sales) OVER ({PRODUCT_WEEK_WINDOW} ROWS {w - 1} PRECEDING) AS mean_{w}"
            for w in windows
        ),
    )
    fits = ", ".join(
        f"struct({w} AS length, avg(abs(mean_{w} - actual)) AS mae, max_by(mean_{w}, period) AS forecast)"
        for w in windows
    )
    products = moving_averages.groupBy("product_id").agg(
        *exprs("count(actual) AS cases", f"array({fits}) AS fits")
    )
    best_fits = products.filter(f"cases >= {MIN_CASES}").selectExpr(
        "*", f"{_best_fit('mae')} AS best"
    )
    return best_fits.selectExpr(
        "product_id",
        "cases",
        "best.length AS best_window",
        "best.mae AS best_mae",
        f"fits[{windows.index(run.window)}].mae AS standard_mae",
        "best.forecast AS next_forecast",
    )


def sales_smoothing_fit(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Fit simple exponential smoothing per product, which responds to changes faster than a moving average.

    Only observed values are used, and gaps are skipped. The selected ``alpha`` minimizes the
    one-step-ahead RMSE, and its final level is ``next_forecast``.
    """
    observed = filter_observed_sales(latest_sales_snapshot(spark, data_dir, run))
    # There is at most one value per Sunday, so collect_list is bounded by the number of weeks.
    products = observed.groupBy("product_id").agg(
        *exprs(
            "count(*) AS points",
            "sort_array(collect_list(struct(period, sales))).sales AS series",
        )
    )
    smoothing_expr = """aggregate(
        slice(series, 2, size(series)),
        struct(series[0] AS level, 0D AS squares),
        (state, sales) -> struct(state.level + alpha * (sales - state.level) AS level,
                                 state.squares + pow(sales - state.level, 2) AS squares),
        state -> struct(alpha AS alpha, sqrt(state.squares / (points - 1)) AS rmse, state.level AS next_forecast))"""
    alphas = ", ".join(f"{alpha}D" for alpha in ALPHAS)
    fitted = products.filter(f"points >= {MIN_CASES}").selectExpr(
        "*", f"transform(array({alphas}), alpha -> {smoothing_expr}) AS fits"
    )
    return fitted.selectExpr("*", f"{_best_fit('rmse')} AS best").selectExpr(
        "product_id", "points", "best.*"
    )


def _season_terms(period: str) -> list[str]:
    """Return the trend, sine and cosine terms. The time origin affects neither the fitted curve nor its slope."""
    weeks = weeks_between(_REFERENCE_SUNDAY, period)
    angle = f"2 * pi() * pmod({weeks}, {SEASON_WEEKS}) / {SEASON_WEEKS}"
    return [f"double({weeks})", f"sin({angle})", f"cos({angle})"]


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def seasonal_sales_forecast(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Forecast twelve weeks from a least-squares trend and annual seasonality, for products with a year of sales.

    A single aggregation computes each product's covariances, and Cramer's rule solves for the coefficients.
    """
    term_indices = range(3)
    observations = latest_sales_snapshot(spark, data_dir, run).selectExpr(
        "product_id",
        "period",
        f"if({is_sunday('period')}, sales, NULL) AS y",
        *(
            f"nvl2(y, {term}, NULL) AS x{i}"
            for i, term in enumerate(_season_terms("period"))
        ),
    )
    moments = observations.groupBy("product_id").agg(
        *exprs(
            f"{sunday_on_or_before('max(period)')} AS last_sunday",
            "count(y) AS points",
            "avg(y) AS mean_y",
            *(f"avg(x{i}) AS mean_x{i}" for i in term_indices),
            *(f"covar_pop(x{i}, y) AS x{i}_y" for i in term_indices),
            *(
                f"covar_pop(x{i}, x{j}) AS x{i}_x{j}"
                for i in term_indices
                for j in term_indices[i:]
            ),
        )
    )

    def determinant(replaced_column: int | None = None) -> str:
        return _determinant(
            [
                [
                    f"x{i}_y" if j == replaced_column else f"x{min(i, j)}_x{max(i, j)}"
                    for j in term_indices
                ]
                for i in term_indices
            ]
        )

    fitted = moments.filter(f"points >= {SEASON_WEEKS}").selectExpr(
        "*",
        *(
            f"try_divide({determinant(i)}, {determinant()}) AS slope_{i}"
            for i in term_indices
        ),
    )
    forecast_steps = fitted.selectExpr(
        "*", f"explode(sequence(1, {run.min_horizon})) AS step"
    )
    centred_forecast = " + ".join(
        f"slope_{i} * ({term} - mean_x{i})"
        for i, term in enumerate(_season_terms("period"))
    )
    return forecast_steps.selectExpr(
        "product_id",
        f"{add_weeks('last_sunday', 'step')} AS period",
        "step",
        "points",
        "slope_0 AS weekly_trend",
        f"mean_y + {centred_forecast} AS forecast",
    )
