"""Rolling-origin backtesting of the moving-average forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgap.operators.series import OBSERVED_SALES, PRODUCT_WEEK_WINDOW
from salesgap.parameters import RunParameters


def with_trailing_total(weeks_df: DataFrame, window_size: int) -> DataFrame:
    """Add a rolling count and sum over ``window_size`` gap-filled weeks. The sum is null if any value is null."""
    frame = f"({PRODUCT_WEEK_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return weeks_df.selectExpr(
        "*",
        f"int(count(*) OVER {frame}) AS weeks_used",
        f"if(count(sales) OVER {frame} = count(*) OVER {frame}, sum(sales) OVER {frame}, NULL) AS trailing_total",
    )


def backtest_cases(weeks_df: DataFrame, run: RunParameters) -> DataFrame:
    """Return one row per observed origin week and step that has both a ``forecast`` and an ``actual``.

    Each step updates the window total by adding the previous forecast and subtracting the oldest value.
    An origin therefore needs only one sum and a few lagged values instead of a copy of its history.
    """
    steps = range(1, run.min_horizon + 1)
    history_df = weeks_df.selectExpr(
        "product_id", "period", "sales", f"{OBSERVED_SALES} AS observed"
    )
    origins_df = (
        with_trailing_total(history_df, run.window)
        .selectExpr(
            "observed",
            "trailing_total AS total_1",
            f"row_number() OVER ({PRODUCT_WEEK_WINDOW}) AS history_weeks",
            *(
                f"lead(observed, {step}) OVER ({PRODUCT_WEEK_WINDOW}) AS actual_{step}"
                for step in steps
            ),
            *(
                f"lag(sales, {run.window - step}, 0) OVER ({PRODUCT_WEEK_WINDOW}) AS oldest_{step}"
                for step in steps
                if step <= run.window
            ),
        )
        .filter("observed IS NOT NULL AND total_1 IS NOT NULL")
    )
    forecast_exprs = []
    for step in steps:
        oldest_col = (
            f"oldest_{step}" if step <= run.window else f"forecast_{step - run.window}"
        )
        forecast_exprs.append(
            f"total_{step} / least(history_weeks + {step - 1}, {run.window}) AS forecast_{step}"
        )
        forecast_exprs.append(
            f"total_{step} + forecast_{step} - {oldest_col} AS total_{step + 1}"
        )
    stack_args = ", ".join(f"{step}, forecast_{step}, actual_{step}" for step in steps)
    cases_df = origins_df.selectExpr("*", *forecast_exprs).selectExpr(
        f"history_weeks < {run.short_history_weeks} AS short_history",
        f"stack({len(steps)}, {stack_args}) AS (step, forecast, actual)",
    )
    return cases_df.filter("actual IS NOT NULL")
