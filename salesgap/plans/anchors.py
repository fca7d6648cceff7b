"""Diagnostics for the report's anchors (baseline sales): sources, imputation sensitivity and unmatched products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgap.functions import exprs
from salesgap.functions.measures import total
from salesgap.functions.names import normalize_product_code
from salesgap.operators.allocation import allocate_weeks, week_baseline
from salesgap.operators.ordering import with_running_total
from salesgap.operators.shares import select_shares
from salesgap.operators.skew import lookup_join
from salesgap.operators.snapshots import parse_sales
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize
from salesgap.sources.inputs import read_buy_box, read_sales_history


def anchor_source_mix(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Break down weekly lost sales by anchor source: observed, gap-filled, forecast or imputed.

    Returns one row per date and source, for all dates in the feed. The report's flag does not capture
    the source, as it only reflects history length.
    """
    allocations = allocate_weeks(
        read_buy_box(spark, data_dir), read_sales_history(spark, data_dir), run
    ).selectExpr(
        "* EXCEPT (source)",
        "CASE WHEN anchor IS NULL THEN 'none' WHEN imputed THEN 'imputed' ELSE source END AS source",
    )
    return allocations.groupBy("period", "source").agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT product_id) AS products",
            "count_if(flag = 1) AS short_history_rows",
            f"{total('lost_sales')} AS lost_sales",
        )
    )


def _aggregate_shares_by_product(
    spark: SparkSession, data_dir: str, run: RunParameters
) -> DataFrame:
    shares = select_shares(read_buy_box(spark, data_dir), run, [run.start_date])
    return shares.groupBy("product_id").agg(
        *exprs("count(*) AS share_rows", "sum(buy_box_percent) AS total_percent")
    )


def imputation_sensitivity(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compute the week's lost sales under four anchor imputation methods: row mean, product mean, median and zero.

    The exact median is computed from a distributed running count, because Spark's ``median`` would
    collect all anchors in one task.
    """
    anchors = week_baseline(read_sales_history(spark, data_dir), run).select(
        "product_id", "anchor"
    )
    products = _aggregate_shares_by_product(spark, data_dir, run).join(
        anchors, "product_id", "left"
    )
    ranked = with_running_total(
        products, "int(anchor IS NOT NULL)", ["anchor", "product_id"]
    )
    summary = ranked.selectExpr(
        "sum(anchor * share_rows) / sum(share_rows) FILTER (WHERE anchor IS NOT NULL) AS row_mean",
        "avg(anchor) AS product_mean",
        "min(anchor) FILTER (WHERE 2 * running_total >= grand_total) AS lower_middle",
        "min(anchor) FILTER (WHERE 2 * running_total > grand_total) AS upper_middle",
        f"{total('share_rows', 'anchor IS NULL')} AS filled_rows",
        f"{total('total_percent', 'anchor IS NULL')} AS filled_percent",
        f"{total('anchor * total_percent / 100')} AS own_lost_sales",
    )
    methods = summary.selectExpr(
        "*",
        """stack(4, 'row_mean', row_mean, 'product_mean', product_mean,
                    'product_median', (lower_middle + upper_middle) / 2, 'zero', 0D) AS (method, fill_value)""",
    )
    return methods.selectExpr(
        "method",
        "fill_value",
        "filled_rows",
        "coalesce(fill_value * filled_percent / 100, 0) AS filled_lost_sales",
        "filled_lost_sales + own_lost_sales AS total_lost_sales",
    )


def unmatched_product_codes(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Classify listed products that have no matching anchor, and suggest corrections for malformed codes.

    Returns one row per unmatched code. ``reason`` is the first that applies: the series does not cover the week,
    the product is missing from the latest snapshot, the normalized code matches a product, or the code is unknown.
    """
    sales_history = read_sales_history(spark, data_dir)
    current_products = week_baseline(sales_history, run).selectExpr(
        "product_id", "anchor", "true AS is_current"
    )
    known_products = (
        parse_sales(sales_history)
        .filter("product_id IS NOT NULL")
        .select("product_id")
        .distinct()
    )
    catalogue = materialize(
        known_products.selectExpr("*", "true AS is_known").join(
            current_products, "product_id", "left"
        )
    )

    listed_products = _aggregate_shares_by_product(spark, data_dir, run).filter(
        "product_id IS NOT NULL"
    )
    unmatched = listed_products.join(catalogue, "product_id", "left").filter(
        "anchor IS NULL"
    )
    valid_codes = catalogue.filter("is_current").selectExpr(
        "product_id AS repaired", "true AS is_repairable"
    )
    normalized = unmatched.selectExpr(
        "*", f"{normalize_product_code('product_id')} AS repaired"
    )
    joined = lookup_join(normalized, valid_codes, ["repaired"])
    return joined.selectExpr(
        "product_id",
        "share_rows",
        """CASE WHEN is_current THEN 'no_value_for_week'
                WHEN is_known THEN 'not_in_newest_snapshot'
                WHEN is_repairable THEN 'code_format'
                ELSE 'unknown' END AS reason""",
        "CASE WHEN reason = 'code_format' THEN repaired END AS suggested_id",
    )
