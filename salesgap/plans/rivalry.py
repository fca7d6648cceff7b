"""Seller competition analysis: product overlap, seller networks, share transfers and removal planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesgap.functions import exprs
from salesgap.functions.dates import add_weeks
from salesgap.functions.sets import SET_HASH_COLUMNS, set_hash
from salesgap.operators.components import connected_components
from salesgap.operators.overlap import find_overlapping_sellers
from salesgap.operators.shares import (
    has_hot_product,
    get_positive_shares,
    estimate_share_partitions,
)
from salesgap.operators.skew import (
    has_hot_key,
    lookup_join,
    match_sides,
    with_group_aggregates,
)
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.plans.report import lost_sales_normalised
from salesgap.session import materialize
from salesgap.sources.inputs import read_buy_box

MIN_SHARED_PRODUCTS = 3
MIN_LINK_OVERLAP = 0.25


def _get_seller_products(
    spark: SparkSession, data_dir: str, run: RunParameters
) -> DataFrame:
    """Return the distinct seller-product pairs with a positive buy-box share in any period."""
    return materialize(
        get_positive_shares(read_buy_box(spark, data_dir), run)
        .select("seller_name", "product_id")
        .distinct()
    )


def seller_overlap_pairs(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return pairs of sellers that won buy-box share on at least three of the same products.

    The wins need not be in the same week. ``overlap`` is the Jaccard similarity of the two sellers'
    product sets.
    """
    return find_overlapping_sellers(
        _get_seller_products(spark, data_dir, run), MIN_SHARED_PRODUCTS
    )


def seller_networks(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Group sellers into connected components, where edges link sellers with similar product sets.

    Sellers with identical product sets form a clique, so they are deduplicated to one representative
    and counted rather than paired, regardless of group size. Sellers with too few products in common
    for an edge are not paired either.
    """
    seller_products = _get_seller_products(spark, data_dir, run)
    hash_exprs = (
        f"{aggregate} AS {name}" for name, aggregate in set_hash("product_id").items()
    )
    seller_hashes = seller_products.groupBy("seller_name").agg(
        *exprs("count(*) AS products", *hash_exprs)
    )
    seller_groups = materialize(
        with_group_aggregates(
            seller_hashes,
            SET_HASH_COLUMNS,
            {"stand_in": "min(seller_name)", "twins": "count(*)"},
        )
    )
    representatives = seller_groups.filter("seller_name = stand_in").selectExpr(
        "seller_name", "twins"
    )

    representative_products = lookup_join(
        seller_products, representatives, ["seller_name"], "left_semi"
    )
    pairs = find_overlapping_sellers(
        representative_products, MIN_SHARED_PRODUCTS, MIN_LINK_OVERLAP
    )
    edges = materialize(pairs.selectExpr("seller_a", "seller_b"))
    bidirectional_edges = edges.selectExpr(
        "stack(2, seller_a, seller_b, seller_b, seller_a) AS (stand_in, seller_name)"
    )
    representative_components = (
        lookup_join(bidirectional_edges, representatives, ["seller_name"])
        .groupBy("stand_in")
        .agg(*exprs("sum(twins) AS other_links"))
        .join(
            connected_components(edges).withColumnRenamed("member", "stand_in"),
            "stand_in",
            "left",
        )
    )
    members = lookup_join(
        seller_groups, representative_components, ["stand_in"]
    ).selectExpr(
        "seller_name",
        f"if(products < {MIN_SHARED_PRODUCTS}, seller_name, coalesce(root, stand_in)) AS network",
        f"if(products < {MIN_SHARED_PRODUCTS}, 0, twins - 1 + coalesce(other_links, 0)) AS links",
    )
    return with_group_aggregates(
        members, ["network"], {"network_size": "count(*)"}
    ).selectExpr("seller_name", "network", "network_size", "links")


def share_transfer_matrix(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Estimate week-over-week buy-box share transfers between sellers.

    Within each listing, lost share is allocated to the gaining sellers in proportion to their gains.
    Only loser-gainer pairs that contribute to the result are generated, and skewed listings are split into blocks.
    """
    buy_box = read_buy_box(spark, data_dir)
    is_skewed = has_hot_product(buy_box, run)
    num_partitions = estimate_share_partitions(buy_box, run)
    key_columns = ["product_id", "period"]
    # Add each share to its own week and subtract it from the next. If either week is missing, a listing has no pairs.
    signed_shares = get_positive_shares(buy_box, run, is_skewed).selectExpr(
        "product_id",
        "seller_name",
        f"stack(2, period, buy_box_percent, {add_weeks('period', 1)}, -buy_box_percent) AS (period, move)",
    )
    share_deltas = (
        signed_shares.groupBy(*key_columns, "seller_name")
        .agg(*exprs("sum(move) AS move"))
        .filter("move <> 0")
    )
    aggregates = {
        "left_rows": "count_if(move < 0)",
        "right_rows": "count_if(move > 0)",
        "total_loss": "sum(greatest(-move, 0))",
        "total_gain": "sum(greatest(move, 0))",
    }
    join_sides = with_group_aggregates(
        share_deltas, key_columns, aggregates, is_skewed
    ).selectExpr(
        "*",
        "if(move < 0, struct(seller_name, -move / greatest(total_loss, total_gain) AS part), NULL) AS left",
        "if(move > 0, struct(seller_name, move AS gain), NULL) AS right",
    )
    transfers = match_sides(join_sides, key_columns, tasks=num_partitions).selectExpr(
        "left.seller_name AS from_seller",
        "right.seller_name AS to_seller",
        "left.part * right.gain AS points",
    )
    return transfers.groupBy("from_seller", "to_seller").agg(
        *exprs("count(*) AS transitions", "sum(points) AS points")
    )


def seller_removal_plan(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    max_removals: int = 10,
) -> DataFrame:
    """Greedily select the sellers whose removal recovers the most sales for the brand storefront.

    A removed seller's share is redistributed pro rata among each product's remaining sellers. Each ``gain``
    therefore depends on earlier removals and may exceed earlier gains. Gains are compared to the nearest cent,
    with ties broken by seller name. ``own_sales`` is the storefront's total sales after each removal.
    """
    shares = lost_sales_normalised(spark, data_dir, run).filter("anchor > 0")
    flagged_shares = shares.withColumn("is_own", col("seller_name") == run.own_seller)
    is_skewed = has_hot_key(shares, "product_id")
    with_own_share = with_group_aggregates(
        flagged_shares,
        ["product_id"],
        {"own_share": "max(if(is_own, share, NULL))"},
        is_skewed,
    )
    remaining_shares = materialize(with_own_share.filter("own_share IS NOT NULL"))
    own_sales = (
        remaining_shares.filter("is_own").selectExpr("sum(anchor * share)").first()[0]
    )
    plan = []
    gain_expr = (
        "anchor * own_share * share / (field * greatest(field - share, own_share))"
    )
    for step in range(1, max_removals + 1):
        rival_shares = with_group_aggregates(
            remaining_shares, ["product_id"], {"field": "sum(share)"}, is_skewed
        ).filter("NOT is_own")
        gains = rival_shares.groupBy("seller_name").agg(
            *exprs("count(*) AS products", f"sum({gain_expr}) AS gain")
        )
        best_candidate = gains.orderBy(F.round("gain", 2).desc(), "seller_name").first()
        if best_candidate is None:
            break
        own_sales += best_candidate.gain
        plan.append((step, *best_candidate, own_sales))
        remaining_shares = remaining_shares.filter(
            col("seller_name") != best_candidate.seller_name
        )
    return spark.createDataFrame(
        plan,
        "pick int, seller_name string, products bigint, gain double, own_sales double",
    )
