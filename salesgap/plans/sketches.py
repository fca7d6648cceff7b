"""Approximate aggregations that use fixed-size sketches where an exact result would need a full-table shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgap.functions import exprs
from salesgap.functions.dates import format_iso_date, month_start
from salesgap.operators.shares import (
    HAS_POSITIVE_SHARE,
    select_feed_columns,
    select_shares,
)
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize
from salesgap.sources.inputs import read_buy_box, read_published_report

# 2**14 registers give a standard error under 1%, and small sets are counted almost exactly.
REACH_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DOMINANT_SHARE = 0.005


def approx_seller_reach(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Estimate the number of distinct products for which each seller won the buy box, per month and overall.

    Builds one HyperLogLog sketch per seller and month. The row for month ``all`` uses their union.
    """
    wins = (
        select_shares(read_buy_box(spark, data_dir), run)
        .dropna(subset=["product_id", "seller_name"])
        .filter(HAS_POSITIVE_SHARE)
    )
    # Hash the IDs first because the sketch ignores empty strings.
    monthly_sketches = wins.groupBy(
        "seller_name", *exprs(f"{month_start('period')} AS first_day")
    ).agg(
        *exprs(
            "count(*) AS row_count",
            f"hll_sketch_agg(xxhash64(product_id), {REACH_REGISTER_BITS}) AS sketch",
        )
    )
    labelled = monthly_sketches.selectExpr(
        "*", f"explode(array(left({format_iso_date('first_day')}, 7), 'all')) AS month"
    )
    return labelled.groupBy("seller_name", "month").agg(
        *exprs(
            "sum(row_count) AS row_count",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS products",
        )
    )


def approx_lost_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``lost_sales`` quantiles per week and overall, for setting alert thresholds.

    Returns the median and the 90th and 99th percentiles. The row for period ``all`` covers the whole
    table.
    """
    report = read_published_report(spark, data_dir).filter("lost_sales IS NOT NULL")
    quantiles = report.rollup("period").agg(
        *exprs(
            "count(*) AS row_count",
            f"approx_percentile(lost_sales, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q",
        )
    )
    return quantiles.selectExpr(
        "coalesce(period, 'all') AS period",
        "row_count",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
    )


def approx_dominant_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers that account for at least 0.5% of the feed rows with a non-null seller.

    No sketch is needed: partial aggregation emits one count per seller per scan task, so the shuffle
    is already small and the counts are exact.
    """
    names = select_feed_columns(read_buy_box(spark, data_dir)).selectExpr(
        "buy_box_winning_seller AS seller_name"
    )
    seller_counts = materialize(
        names.dropna().groupBy("seller_name").agg(*exprs("count(*) AS estimated_rows"))
    )
    with_total = seller_counts.withColumn(
        "total_rows", seller_counts.selectExpr("sum(estimated_rows)").scalar()
    )
    return with_total.filter(f"estimated_rows >= {DOMINANT_SHARE} * total_rows")
