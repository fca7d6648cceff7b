"""Analyses that supplement the weekly report: unreported sales, forecast losses and buy-box lead recovery time."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, product

from salesgap.functions import exprs
from salesgap.functions.dates import is_sunday
from salesgap.functions.measures import total
from salesgap.operators.series import PRODUCT_WEEK_WINDOW
from salesgap.operators.shares import (
    HAS_POSITIVE_SHARE,
    get_positive_shares,
    last_loaded,
    compute_leaders,
    select_shares,
    select_shares_with_load_time,
)
from salesgap.operators.snapshots import filter_observed_sales
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.plans.series import latest_sales_snapshot, sales_forecast
from salesgap.sources.inputs import read_buy_box


def unreported_sales(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return weekly observed sales for products with no share rows, which the report silently omits.

    Includes every week with sales in the feed's date range, even weeks missing from the feed entirely.
    """
    shares = select_shares(read_buy_box(spark, data_dir), run)
    min_period, max_period = shares.selectExpr("min(period)", "max(period)").first()
    share_keys = shares.selectExpr("product_id", "period").distinct()
    observed_sales = filter_observed_sales(
        latest_sales_snapshot(spark, data_dir, run)
    ).filter(col("period").between(min_period, max_period))
    return (
        observed_sales.join(
            share_keys.selectExpr("*", "true AS is_listed"),
            ["product_id", "period"],
            "left",
        )
        .groupBy("period")
        .agg(
            *exprs(
                "count(*) AS products",
                "count_if(is_listed IS NULL) AS unreported_products",
                "sum(sales) AS sales",
                f"{total('sales', 'is_listed IS NULL')} AS unreported_sales",
            )
        )
    )


def leakage_outlook(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    recent_weeks: int = 4,
    weeks_ahead: int = 12,
) -> DataFrame:
    """Forecast each product's weekly lost sales, assuming rival sellers keep their recent share.

    ``rival_share`` is their fraction of the corrected shares over the ``recent_weeks`` ending with the run's week.
    All products are forecast for the same ``weeks_ahead`` Sundays after the run date, so weeks are comparable.
    """
    lookback_weeks = [
        run.start_date - timedelta(weeks=offset) for offset in range(recent_weeks)
    ]
    positive_shares = last_loaded(
        select_shares_with_load_time(read_buy_box(spark, data_dir), run, lookback_weeks)
    ).filter(HAS_POSITIVE_SHARE)
    rival_shares = (
        positive_shares.withColumn("is_rival", col("seller_name") != run.own_seller)
        .groupBy("product_id")
        .agg(
            *exprs(
                f"{total('buy_box_percent', 'is_rival')} / sum(buy_box_percent) AS rival_share"
            )
        )
    )
    horizon_end = run.as_of + timedelta(weeks=weeks_ahead)
    forecast = sales_forecast(spark, data_dir, replace(run, as_of=horizon_end))
    horizon_forecast = forecast.filter(
        (col("period") > run.as_of) & (col("period") <= horizon_end)
    )
    return horizon_forecast.join(rival_shares, "product_id").selectExpr(
        "product_id",
        "period",
        "sales AS forecast",
        "rival_share",
        "sales * rival_share AS sales_at_risk",
    )


def storefront_recovery_curve(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Estimate the probability that the brand storefront has not regained the buy-box lead, by weeks since losing it.

    Uses the Kaplan-Meier estimator. A loss is ``at_risk`` only in weeks present in the feed, so losses
    that are ongoing, or whose listing has a gap, are right-censored at their last observed week.
    """
    weekly_leaders = compute_leaders(
        get_positive_shares(read_buy_box(spark, data_dir), run).filter(
            is_sunday("period")
        )
    ).withColumns(
        {
            "is_own": col("leader") == run.own_seller,
            "was_own": col("previous_leader") == run.own_seller,
        }
    )
    # A streak without the lead starts after a week with the lead, or after a gap in the feed.
    streak_start_expr = f"max(if(was_own <=> false, NULL, struct(period, was_own))) OVER ({PRODUCT_WEEK_WINDOW})"
    at_risk_weeks = weekly_leaders.selectExpr(
        "*", f"{streak_start_expr} AS start"
    ).filter("NOT was_own AND start.was_own")
    recovery_counts = at_risk_weeks.groupBy(
        *exprs("int(datediff(period, start.period) / 7) AS weeks_since_loss")
    ).agg(*exprs("count(*) AS at_risk", "count_if(is_own) AS recovered"))
    # The unpartitioned window is safe: there is one row per elapsed week, so the date range bounds its size.
    cumulative_window = Window.orderBy("weeks_since_loss")
    return recovery_counts.withColumn(
        "still_lost", product(expr("1 - recovered / at_risk")).over(cumulative_window)
    )
