"""Dashboard aggregates of the published report: lost sales by seller and product, and drivers of change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from salesgap.functions import exprs
from salesgap.functions.dates import add_weeks, format_iso_date
from salesgap.functions.measures import rounded_sum
from salesgap.operators.ordering import with_running_total
from salesgap.operators.skew import lookup_join
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize
from salesgap.sources.inputs import read_published_report

_LOST_SALES = f"{rounded_sum('lost_sales')} AS lost_sales"


def _previous_week_expr(value_expr: str, partition_key: str) -> str:
    """Build a window expression for the key's value exactly seven days earlier. Assumes one row per key and week."""
    window_spec = f"PARTITION BY {partition_key} ORDER BY CAST(period AS DATE) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return f"first({value_expr}) OVER ({window_spec})"


def _with_own_seller_flag(report: DataFrame, run: RunParameters) -> DataFrame:
    return report.filter("product_id IS NOT NULL").withColumn(
        "is_own", col("seller_name").eqNullSafe(run.own_seller)
    )


def lost_sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by lost sales within each week, and include the previous week's total.

    Ties share a rank. ``previous_lost_sales`` is 0 if the seller was absent the previous week, and null if
    that week is not in the report.
    """
    seller_totals = materialize(
        read_published_report(spark, data_dir)
        .groupBy("period", "seller_name")
        .agg(
            *exprs(
                "count(DISTINCT product_id) AS products",
                _LOST_SALES,
                f"{rounded_sum('lost_sales', 'flag = 1')} AS short_history_lost_sales",
            )
        )
    )
    # Rank distinct amounts in parallel so that no single task holds all of a week's sellers or a large group of ties.
    amount_counts = seller_totals.groupBy("period", "lost_sales").agg(
        *exprs("count(*) AS sellers")
    )
    ranks = with_running_total(
        amount_counts, "sellers", [desc("lost_sales")], within=["period"]
    ).selectExpr("period", "lost_sales", "running_total - sellers + 1 AS seller_rank")
    next_week = format_iso_date(add_weeks("CAST(period AS DATE)", 1))
    previous_week_defaults = seller_totals.selectExpr(
        f"{next_week} AS period", "0D AS if_absent"
    ).distinct()
    with_previous_week = seller_totals.selectExpr(
        "*", f"{_previous_week_expr('lost_sales', 'seller_name')} AS earlier"
    )
    # Safe to broadcast: one row per published week.
    ranked = lookup_join(with_previous_week, ranks, ["period", "lost_sales"]).join(
        broadcast(previous_week_defaults), "period", "left"
    )
    return ranked.selectExpr(
        *seller_totals.columns,
        "seller_rank",
        "coalesce(earlier, if_absent) AS previous_lost_sales",
    )


def top_products_per_seller(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each seller's ``top`` products by lost sales.

    Each task applies the per-seller limit before the shuffle, so a large seller does not cause skew.
    """
    report = read_published_report(spark, data_dir).dropna(
        subset=["seller_name", "product_id", "lost_sales"]
    )
    product_totals = report.groupBy("seller_name", "product_id").agg(
        *exprs(_LOST_SALES, "count(DISTINCT period) AS weeks")
    )
    ranked = product_totals.selectExpr(
        "seller_name",
        "product_id",
        "row_number() OVER (PARTITION BY seller_name ORDER BY lost_sales DESC, product_id) AS product_rank",
        "lost_sales",
        "weeks",
    )
    return ranked.filter(col("product_rank") <= top)


def storefront_leakage(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compare sales retained by the brand's storefront with sales lost to other sellers.

    Returns one row per product across all weeks. ``cumulative_share`` is the running share of total
    leakage in descending order of loss, for Pareto analysis.
    """
    product_totals = (
        _with_own_seller_flag(read_published_report(spark, data_dir), run)
        .groupBy("product_id")
        .agg(
            *exprs(
                f"{rounded_sum('lost_sales', 'is_own')} AS kept_sales",
                f"{rounded_sum('lost_sales', 'NOT is_own')} AS leaked_sales",
            )
        )
    )
    # Sum whole cents to avoid floating-point error, so offsetting losses total exactly zero.
    cumulative = with_running_total(
        product_totals, "rint(leaked_sales * 100)", [desc("leaked_sales"), "product_id"]
    )
    return cumulative.selectExpr(
        *product_totals.columns,
        "try_divide(leaked_sales, kept_sales + leaked_sales) AS leak_rate",
        "try_divide(running_total, grand_total) AS cumulative_share",
    )


def lost_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published report by month and seller, with subtotals and a grand total.

    ``grain`` identifies the aggregation level, which distinguishes a subtotal from a null seller name.
    """
    report = read_published_report(spark, data_dir).selectExpr(
        "*", "left(period, 7) AS month"
    )
    totals = report.cube("month", "seller_name").agg(
        *exprs(
            "elt(int(grouping_id()) + 1, 'month_seller', 'month', 'seller', 'total') AS grain",
            "count(*) AS row_count",
            "count(DISTINCT product_id) AS products",
            _LOST_SALES,
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def leakage_change_drivers(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Decompose each product's week-over-week change in sales lost to other sellers into demand and share effects.

    The demand effect is the change in anchor at the previous competitor share, and the share effect is the
    change in competitor share at the current anchor. The two sum to the total change.
    """
    product_weeks = (
        _with_own_seller_flag(read_published_report(spark, data_dir), run)
        .groupBy("product_id", "period")
        .agg(
            *exprs(
                "max(anchor) AS anchor",
                f"{rounded_sum('buy_box_percent', 'NOT is_own')} AS rival_percent",
            )
        )
        .filter("anchor IS NOT NULL")
    )
    with_previous_week = product_weeks.selectExpr(
        "*",
        f"{_previous_week_expr('struct(anchor, rival_percent)', 'product_id')} AS earlier",
    ).filter("earlier IS NOT NULL")
    return with_previous_week.selectExpr(
        *product_weeks.columns,
        "(anchor - earlier.anchor) * earlier.rival_percent / 100 AS demand_effect",
        "anchor * (rival_percent - earlier.rival_percent) / 100 AS share_effect",
    )
