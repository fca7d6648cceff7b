"""Set similarity join of sellers by shared products, avoiding a pair explosion on popular products.

When a match requires ``n`` shared products, up to ``n - 1`` of a seller's most popular products (its suffix)
are excluded from candidate generation. The least popular product shared by a matching pair is in both
prefixes, so no match is missed, and products that nearly everyone sells generate no candidates. This is the prefix
filter of Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning" (2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgap.functions import exprs
from salesgap.operators.skew import lookup_join, match_sides, with_group_aggregates
from salesgap.session import materialize

# Bucket products into levels by popularity in 10% steps, then by hash. The prefix filter excludes whole levels,
# so each seller's window runs over a bounded number of per-level counts instead of individual products.
_LEVEL = "int(log(1.1, popularity)) * 1024 + pmod(hash(product_id), 1024) AS level"


def _min_count(part: float, count_expr: str) -> str:
    """Return SQL for ``ceil(part * count_expr)``. The epsilon stops floating-point error from raising the threshold."""
    return f"ceil({part}D * {count_expr} - 1E-6)"


def _rank_products(
    offers_df: DataFrame, min_shared: int, min_overlap: float, part: float
) -> tuple[DataFrame, DataFrame]:
    """Return profiles of sellers with enough ``products``, and their multi-seller product rows with a ``level``.

    A seller's suffix starts at its ``cutoff`` level. The smaller seller in a pair must share a larger
    fraction of its products, so in that role its suffix starts at ``smaller_cutoff``.
    """

    def build_cutoff_expr(overlap: float) -> str:
        required_count = f"greatest({min_shared}, {_min_count(overlap, 'products')})"
        return f"coalesce(min(level) FILTER (WHERE from_top < {_min_count(part, required_count)}), max(level) + 1)"

    popularity_df = with_group_aggregates(
        offers_df, ["product_id"], {"popularity": "count(*)"}
    )
    bucketed_df = materialize(popularity_df.selectExpr("*", _LEVEL))
    level_counts_df = bucketed_df.groupBy("seller_name", "level").count()
    cumulative_df = level_counts_df.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY seller_name ORDER BY level DESC) AS from_top",
        "sum(count) OVER (PARTITION BY seller_name) AS products",
    )
    cutoffs = (
        f"{build_cutoff_expr(min_overlap)} AS cutoff",
        f"{build_cutoff_expr(2 * min_overlap / (1 + min_overlap))} AS smaller_cutoff",
    )
    eligible_df = cumulative_df.filter(f"products >= {min_shared}")
    profiles_df = materialize(
        eligible_df.groupBy("seller_name", "products").agg(*exprs(*cutoffs))
    )
    return profiles_df, lookup_join(
        bucketed_df.filter("popularity > 1"), profiles_df, ["seller_name"], "inner"
    )


def _join_on_blocking_keys(
    ranked_df: DataFrame, keys: list[str], min_overlap: float
) -> DataFrame:
    """Return one row per shared blocking key for each ``(smaller, larger)`` seller pair that passes the size filter."""
    sides_df = ranked_df.filter("level < cutoff").selectExpr(
        *keys,
        "struct(products, seller_name) AS right",
        "if(level < smaller_cutoff, right, NULL) AS left",
    )
    counts_df = with_group_aggregates(
        sides_df, keys, {"left_rows": "count(left)", "right_rows": "count(*)"}
    )
    pairs_df = match_sides(counts_df.filter("right_rows > 1"), keys)
    candidates_df = pairs_df.filter(
        f"left < right AND left.products >= {_min_count(min_overlap, 'right.products')}"
    )
    return candidates_df.selectExpr(
        "left.seller_name AS smaller", "right.seller_name AS larger"
    )


def generate_candidate_pairs(
    offers_df: DataFrame,
    blocking_keys_df: DataFrame,
    min_shared: int,
    min_overlap: float = 0.0,
    part: float = 1.0,
) -> DataFrame:
    """Return a superset of the overlapping pairs whose ``mark`` matches on a fraction ``part`` of shared products.

    ``blocking_keys_df`` provides ``mark`` values per ``seller_name``, or per seller and ``product_id``.
    """
    _, ranked_df = _rank_products(offers_df, min_shared, min_overlap, part)
    keyed_df = ranked_df.join(
        blocking_keys_df, [name for name in blocking_keys_df.columns if name != "mark"]
    )
    return _join_on_blocking_keys(
        keyed_df, ["product_id", "mark"], min_overlap
    ).distinct()


def find_overlapping_sellers(
    offers_df: DataFrame, min_shared: int, min_overlap: float = 0.0
) -> DataFrame:
    """Return seller pairs with at least ``min_shared`` shared products and ``min_overlap`` Jaccard similarity.

    ``offers_df`` must contain distinct ``(seller_name, product_id)`` rows and is read twice. All counts are exact.
    """
    if min_shared < 2:
        raise ValueError(f"min_shared must be at least 2, got {min_shared}")
    profiles_df, ranked_df = _rank_products(
        offers_df, min_shared, min_overlap, part=1.0
    )
    prefix_matches_df = _join_on_blocking_keys(ranked_df, ["product_id"], min_overlap)
    pairs_df = prefix_matches_df.groupBy("smaller", "larger").agg(
        *exprs("count(*) AS met_on")
    )
    for role, cutoff_col in (("smaller", "smaller_cutoff"), ("larger", "cutoff")):
        role_profiles_df = profiles_df.selectExpr(
            f"seller_name AS {role}", f"products AS {role}_products", cutoff_col
        )
        pairs_df = lookup_join(pairs_df, role_profiles_df, [role])

    # Matches below the lower cutoff are already counted. Look up that seller's suffix in the other seller's products.
    candidates_df = pairs_df.selectExpr(
        "*",
        "if(smaller_cutoff <= cutoff, smaller, larger) AS holder",
        "if(smaller_cutoff <= cutoff, larger, smaller) AS seller_name",
        "least(smaller_cutoff, cutoff) AS held_from",
    )
    by_cutoff_df = ranked_df.selectExpr(
        "*", "explode(array_distinct(array(smaller_cutoff, cutoff))) AS held_from"
    )
    suffix_df = by_cutoff_df.filter("level >= held_from").selectExpr(
        "seller_name AS holder", "held_from", "product_id"
    )
    probe_df = candidates_df.join(suffix_df, ["holder", "held_from"], "left")
    lookup_df = ranked_df.selectExpr("seller_name", "product_id", "true AS found")
    verified_df = lookup_join(probe_df, lookup_df, ["seller_name", "product_id"])
    shared_counts_df = verified_df.groupBy(
        *exprs(
            "least(smaller, larger) AS seller_a",
            "greatest(smaller, larger) AS seller_b",
            "if(smaller < larger, smaller_products, larger_products) AS products_a",
            "if(smaller < larger, larger_products, smaller_products) AS products_b",
        )
    ).agg(*exprs("max(met_on) + count(found) AS shared_products"))
    scored_df = shared_counts_df.selectExpr(
        "*", "shared_products / (products_a + products_b - shared_products) AS overlap"
    )
    return scored_df.filter(
        f"shared_products >= {min_shared} AND overlap >= {min_overlap}D"
    )
