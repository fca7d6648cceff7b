"""Rate sellers by buy-box performance, adjusted for the strength of their competitors.

Uses Luce's choice model: a seller's expected share of a listing is its rating divided by the total
rating of all sellers on that listing (``field``). It is fitted with the algorithm in Hunter, "MM
algorithms for generalized Bradley-Terry models" (2004).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from salesgap.functions import exprs
from salesgap.functions.sets import SET_HASH_COLUMNS, set_hash
from salesgap.operators.shares import has_hot_product, get_positive_shares
from salesgap.operators.skew import has_hot_key, lookup_join, with_group_aggregates
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import IterationCheckpointer, materialize
from salesgap.sources.inputs import read_buy_box

ITERATIONS = 20
CHECKPOINT_INTERVAL = 4
# Each rating row is two numbers, so this caps the broadcast at tens of megabytes.
MAX_BROADCAST_SELLERS = 1_000_000


def seller_strength_ratings(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return each seller's contest count, total share and rating. Ratings are positive and average 1."""
    return rate_sellers(read_buy_box(spark, data_dir), run)


def rate_sellers(
    buy_box: DataFrame,
    run: RunParameters,
    iterations: int = ITERATIONS,
    max_broadcast: int = MAX_BROADCAST_SELLERS,
) -> DataFrame:
    """Fit ratings to the corrected shares. A contest is a product and date with at least two sellers.

    For up to ``max_broadcast`` sellers, ratings are broadcast to pre-partitioned competitor sets. Above
    that, or if one set is too large for a task, each iteration shuffles instead, with the same result.
    """
    is_skewed = has_hot_product(buy_box, run)
    competitor_sets = materialize(
        _aggregate_by_competitor_set(
            get_positive_shares(buy_box, run, is_skewed), is_skewed
        )
    )
    sellers = materialize(
        competitor_sets.groupBy("seller_name")
        .agg(*exprs("sum(contests) AS contests", "sum(wins) AS wins"))
        .selectExpr("*", "monotonically_increasing_id() AS seller")
    )
    entries = lookup_join(
        competitor_sets, sellers.selectExpr("seller_name", "seller"), ["seller_name"]
    ).drop("seller_name")

    has_hot_competitor_set = is_skewed and has_hot_key(
        competitor_sets, SET_HASH_COLUMNS[0]
    )
    if sellers.count() <= max_broadcast and not has_hot_competitor_set:
        entries = (
            entries.repartition(*SET_HASH_COLUMNS)
            .sortWithinPartitions(*SET_HASH_COLUMNS)
            .persist()
        )
        try:
            ratings = _fit_ratings(
                entries, sellers, _with_rating_totals_local, iterations
            )
        finally:
            entries.unpersist()
    else:
        ratings = _fit_ratings(
            materialize(entries), sellers, _with_rating_totals_shuffled, iterations
        )

    mean_rating = ratings.selectExpr("avg(rating)").scalar()
    return (
        sellers.join(ratings, "seller")
        .withColumn("rating", col("rating") / mean_rating)
        .drop("seller")
    )


def _aggregate_by_competitor_set(shares: DataFrame, is_skewed: bool) -> DataFrame:
    """Return the contest count and total share per seller and distinct competitor set.

    Competitor sets repeat from week to week, so the iterations process far fewer rows than the feed has.
    """
    aggregates = {
        "sellers": "count(*)",
        "total_percent": "sum(buy_box_percent)",
        **set_hash("seller_name"),
    }
    contests = with_group_aggregates(
        shares, ["product_id", "period"], aggregates, is_skewed
    ).filter("sellers > 1")
    return contests.groupBy(*SET_HASH_COLUMNS, "seller_name").agg(
        *exprs("count(*) AS contests", "sum(buy_box_percent / total_percent) AS wins")
    )


def _fit_ratings(
    entries: DataFrame,
    sellers: DataFrame,
    with_rating_totals: Callable[[DataFrame, DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    ratings = sellers.selectExpr("seller", "1D AS rating")
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        entries_with_totals = with_rating_totals(entries, ratings)
        ratings = entries_with_totals.groupBy("seller").agg(
            *exprs("sum(wins) / sum(contests / field) AS rating")
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ratings = checkpointer.save(ratings)
    return ratings


def _with_rating_totals_local(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    rated_entries = entries.join(broadcast(ratings), "seller")
    return with_group_aggregates(
        rated_entries, SET_HASH_COLUMNS, {"field": "sum(rating)"}, hot=False
    )


def _with_rating_totals_shuffled(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    rating_totals = (
        lookup_join(entries, ratings, ["seller"])
        .groupBy(*SET_HASH_COLUMNS)
        .agg(*exprs("sum(rating) AS field"))
    )
    return lookup_join(entries, rating_totals, SET_HASH_COLUMNS)
