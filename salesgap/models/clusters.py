"""Cluster products by their recent demand profile, independent of sales volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession

from salesgap.functions import exprs
from salesgap.functions.dates import date_literal, is_sunday, weeks_between
from salesgap.functions.series import mean_of_last
from salesgap.operators.filters import filter_without_pushdown
from salesgap.operators.series import product_series
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.plans.series import latest_sales_snapshot
from salesgap.session import materialize

# Clustering has converged once at most this fraction of products is closer to another cluster's centroid.
MAX_MISPLACED = 0.01
MAX_REFINEMENTS = 100
# Below this mean, sales are too close to zero to give a meaningful profile.
MIN_MEAN_SALES = 0.001

Centres = Sequence[Sequence[float]]


def product_demand_clusters(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    clusters: int = 5,
) -> DataFrame:
    """Cluster products with k-means on mean-normalized sales over the window ending in the run's week.

    Clusters are numbered in order of their lowest product id. ``distance`` is to the cluster centroid.
    """
    profiles = materialize(
        _build_demand_profiles(
            product_series(latest_sales_snapshot(spark, data_dir, run)), run
        )
    )
    initial_centres = _fit_k_means(profiles, clusters)
    if not initial_centres:
        return profiles.selectExpr(
            "product_id", "mean_sales", "0 AS cluster", "0D AS distance"
        )

    centres, summaries = refine_centres(profiles, initial_centres, clusters)
    return _with_centroid_distances(profiles, centres, summaries).selectExpr(
        "product_id", "mean_sales", "cluster", "distances[cluster] AS distance"
    )


def _fit_k_means(profiles: DataFrame, clusters: int) -> Centres:
    """Fit centres with MLlib. It fails on identical initial centres, so profiles are deduplicated and weighted."""
    distinct_profiles = profiles.groupBy("profile").count()
    sample = distinct_profiles.take(clusters + 1)
    if len(sample) <= clusters:
        return [row.profile for row in sample]
    k_means = KMeans(
        k=clusters, weightCol="count", initMode="random", seed=1, maxIter=30, tol=0.02
    )
    model = k_means.fit(
        distinct_profiles.withColumn("features", array_to_vector("profile"))
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def refine_centres(
    profiles: DataFrame, centres: Centres, clusters: int
) -> tuple[Centres, list[Row]]:
    """Refine ``centres`` until there are no avoidable empty clusters and almost no misassigned products.

    MLlib guarantees neither, as it may leave a cluster empty or stop before convergence.
    Returns the centres and their cluster summaries.
    """
    for _ in range(MAX_REFINEMENTS):
        summaries = _summarize_clusters(profiles, centres)
        splittable = [
            summary for summary in summaries if summary.lowest != summary.highest
        ]
        if len(summaries) < clusters and splittable:
            largest = max(splittable, key=lambda summary: summary.members)
            centres = [
                largest.lowest,
                largest.highest,
                *(summary.mean for summary in summaries if summary is not largest),
            ]
            continue
        misassigned_rate = "avg(int(array_min(distances) < distances[cluster] - 1E-12))"
        if (
            _with_centroid_distances(profiles, centres, summaries)
            .selectExpr(misassigned_rate)
            .first()[0]
            <= MAX_MISPLACED
        ):
            return centres, summaries
        centres = [summary.mean for summary in summaries]
    raise RuntimeError(f"the clusters did not settle in {MAX_REFINEMENTS} refinements")


def _build_demand_profiles(series: DataFrame, run: RunParameters) -> DataFrame:
    window_end = date_literal(run.start_date)
    with_offsets = series.selectExpr(
        "*", f"{weeks_between('first_sunday', window_end)} + 1 AS weeks_to_end"
    )
    with_full_window = with_offsets.filter(
        f"{is_sunday(window_end)} AND weeks_to_end BETWEEN {run.window} AND calendar_weeks"
    )
    recent_sales = with_full_window.selectExpr(
        "product_id",
        f"slice(history, greatest(weeks_to_end - {run.window} + 1, 1), {run.window}) AS recent",
        f"{mean_of_last('recent', run.window)} AS mean_sales",
    )
    eligible = filter_without_pushdown(recent_sales, f"mean_sales > {MIN_MEAN_SALES}")
    return eligible.selectExpr(
        "product_id",
        "mean_sales",
        "transform(recent, sales -> sales / mean_sales) AS profile",
    )


def _distances(centres: Centres) -> str:
    centre_literals = ", ".join(
        "array(" + ", ".join(f"{value!r}D" for value in centre) + ")"
        for centre in centres
    )
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    return f"transform(array({centre_literals}), centre -> sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)))"


def _with_nearest_centre(profiles: DataFrame, centres: Centres) -> DataFrame:
    return profiles.selectExpr(
        "*",
        f"{_distances(centres)} AS to_centres",
        "array_position(to_centres, array_min(to_centres)) AS nearest",
    )


def _summarize_clusters(profiles: DataFrame, centres: Centres) -> list[Row]:
    """Collect one summary row per non-empty cluster, ordered by lowest product id."""
    weekly_means = ", ".join(f"avg(profile[{week}])" for week in range(len(centres[0])))
    summaries = (
        _with_nearest_centre(profiles, centres)
        .groupBy("nearest")
        .agg(
            *exprs(
                "count(*) AS members",
                "min(product_id) AS first_product",
                "min(profile) AS lowest",
                "max(profile) AS highest",
                f"array({weekly_means}) AS mean",
            )
        )
    )
    return sorted(summaries.collect(), key=lambda summary: summary.first_product)


def _with_centroid_distances(
    profiles: DataFrame, centres: Centres, summaries: Sequence[Row]
) -> DataFrame:
    """Add each product's ``cluster`` number and its ``distances`` to all cluster centroids."""
    cluster_order = ", ".join(str(summary.nearest) for summary in summaries)
    return _with_nearest_centre(profiles, centres).selectExpr(
        "*",
        f"int(array_position(array({cluster_order}), nearest)) - 1 AS cluster",
        f"{_distances([summary.mean for summary in summaries])} AS distances",
    )
