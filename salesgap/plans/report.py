"""The weekly lost-sales report, its two inputs, and its variants."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from salesgap.functions import exprs
from salesgap.functions.dates import add_weeks
from salesgap.operators.allocation import (
    allocate_lost_sales,
    format_report,
    impute_anchors,
    week_baseline,
    week_report,
)
from salesgap.operators.series import baseline, product_series
from salesgap.operators.shares import (
    HAS_POSITIVE_SHARE,
    last_loaded,
    select_shares,
    select_shares_with_load_time,
)
from salesgap.operators.skew import lookup_join, estimate_partitions
from salesgap.operators.snapshots import clean_snapshots, snapshot_weeks
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize
from salesgap.sources.inputs import read_buy_box, read_sales_history


def lost_sales_report(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Allocate each product's expected sales for one week to sellers by buy-box share.

    Returns one row per share row in the week, including duplicates and nulls. ``anchor`` is the product's
    expected sales, imputed with the mean over the week's rows when missing. ``lost_sales`` is the seller's
    share of the anchor.
    """
    return week_report(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), run
    )


def sales_baseline(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return each product's expected sales for one week, with its history length and a short-history flag.

    ``anchor`` is an observed, gap-filled or forecast value, or null if the product's series does not cover
    the week.
    """
    return week_baseline(read_sales_history(spark, data_dir), run)


def weekly_buy_box(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return one marketplace's seller shares for one week, including duplicates and corrections.

    Only periods at midnight on the start date match. Seller names and product codes are unchanged, and
    NaN is converted to null.
    """
    return select_shares(read_buy_box(spark, data_dir), run, [run.start_date])


def lost_sales_point_in_time(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compute the previous week's report as of each snapshot date, using only the data available on that date.

    Anchors come from that snapshot alone, and shares from rows loaded on or before its date. Later data
    never changes a past report, so use this report to audit past decisions.
    """
    sales_history = read_sales_history(spark, data_dir)
    snapshot_dates = snapshot_weeks(sales_history)
    series = product_series(
        clean_snapshots(sales_history, snapshot_dates), several=True
    )
    anchors = baseline(series, run, period=add_weeks("week", -1), as_of="week").drop(
        "week", "weeks_available"
    )

    as_of_expr = add_weeks("period", 1)
    reported_weeks = [
        snapshot_date - timedelta(weeks=1)
        for snapshot_date in snapshot_dates
        if snapshot_date.toordinal() > 7
    ]
    shares = select_shares(
        read_buy_box(spark, data_dir), run, reported_weeks, with_load_time=True
    )
    available_shares = shares.filter(f"CAST(loaded_at AS DATE) <= {as_of_expr}").drop(
        "loaded_at"
    )
    shares_with_anchors = lookup_join(
        available_shares,
        anchors,
        ["product_id", "period"],
        tasks=estimate_partitions(available_shares),
    )
    return format_report(
        allocate_lost_sales(materialize(shares_with_anchors)), as_of_expr
    )


def lost_sales_normalised(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Allocate each product's expected sales by corrected shares, normalised to sum to 1 to avoid double counting.

    Returns one row per product and seller with a positive buy-box share. A product's ``lost_sales`` sum to
    its anchor.
    """
    positive_shares = last_loaded(
        select_shares_with_load_time(
            read_buy_box(spark, data_dir), run, [run.start_date]
        )
    ).filter(HAS_POSITIVE_SHARE)
    share_totals = positive_shares.groupBy("product_id").agg(
        *exprs("sum(buy_box_percent) AS total_percent")
    )
    anchors = week_baseline(read_sales_history(spark, data_dir), run).selectExpr(
        "product_id", "anchor"
    )
    shares_with_anchors = lookup_join(
        positive_shares.drop("loaded_at"),
        share_totals.join(anchors, "product_id", "left"),
        ["product_id"],
    )
    return impute_anchors(materialize(shares_with_anchors)).selectExpr(
        "product_id",
        "seller_name",
        "buy_box_percent / total_percent AS share",
        "anchor",
        "imputed",
        "anchor * share AS lost_sales",
    )
