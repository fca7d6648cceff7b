"""Model tests covering brute-force reference comparisons, holdout accuracy and target leakage."""

import random
from collections import defaultdict
from datetime import timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from salesgap.models import predictors_sql, regression
from salesgap.models.aliases import seller_alias_resolution
from salesgap.models.clusters import product_demand_clusters, refine_centres
from salesgap.models.forecasters import sales_smoothing_fit, seasonal_sales_forecast
from salesgap.models.predictors import (
    anchor_imputation_model,
    buy_box_loss_risk,
    pooled_sales_model,
)
from salesgap.models.ratings import rate_sellers, seller_strength_ratings
from salesgap.parameters import DEFAULT_RUN
from salesgap.plans.report_sql import LOST_SALES_NORMALISED
from salesgap.plans.rivalry import seller_removal_plan
from salesgap.plans.sellers_sql import HELD_SHARES
from salesgap.plans.series_sql import SALES_SERIES_FILLED
from salesgap.sources.inputs import read_buy_box, read_input
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    OWN_SELLER,
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    sales_row,
    share,
    sunday,
    to_tuples,
    weekly_sales_rows,
)


def _load_filled_series(data_dir) -> dict[str, list[tuple]]:
    series = defaultdict(list)
    for product, *week in to_tuples(
        query_duckdb(data_dir, f"FROM ({SALES_SERIES_FILLED}) ORDER BY period")
    ):
        series[product].append(week)
    return series


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_smoothing_fits_constant_series_with_zero_error(spark, inputs):
    data_dir = inputs(
        sales_history=weekly_sales_rows("A", [0.7] * 8)
        + weekly_sales_rows("too short", [1] * 7)
    )
    assert_rows_equal(sales_smoothing_fit(spark, data_dir), [("A", 8, 0.1, 0, 0.7)])


def test_seasonal_forecast_matches_least_squares_fit(spark, data_dir):
    def build_features(t):
        return [1, t, np.sin(2 * np.pi * t / 52), np.cos(2 * np.pi * t / 52)]

    expected = []
    for product, weeks in _load_filled_series(data_dir).items():
        last_period = weeks[-1][0]
        points = {
            (period - last_period).days // 7: sales
            for period, sales, source in weeks
            if source == "observed"
        }
        if len(points) >= 52:
            coefs = np.linalg.lstsq(
                [build_features(t) for t in points], list(points.values()), rcond=None
            )[0]
            for step in range(1, 13):
                expected.append(
                    (
                        product,
                        last_period + timedelta(weeks=step),
                        step,
                        len(points),
                        coefs[1],
                        coefs @ build_features(step),
                    )
                )
    assert expected
    assert_rows_equal(seasonal_sales_forecast(spark, data_dir), expected)


def test_seasonal_forecast_extrapolates_linear_trend_with_very_old_observation(
    spark, inputs
):
    weeks = [-4000, *range(-60, 1)]
    forecast_df = seasonal_sales_forecast(
        spark, inputs(sales_history=[sales_row("A", sunday(t), 2 * t) for t in weeks])
    )
    assert_rows_equal(
        forecast_df,
        [("A", sunday(step), step, len(weeks), 2, 2 * step) for step in range(1, 13)],
    )


def test_pooled_model_outperforms_mean_and_last_value_baselines(spark, medium_dir):
    result_df = pooled_sales_model(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("predicted"), medium_dir, predictors_sql.SALES_TEST_WEEKS
    )
    pdf = result_df.toPandas()
    errors = (
        pdf[["predicted", "baseline", "last_sales"]]
        .sub(pdf.actual, axis=0)
        .abs()
        .sum(skipna=False)
    )
    assert errors.predicted < 0.95 * min(errors.baseline, errors.last_sales)


def test_pooled_model_has_no_lookahead_bias(spark, inputs, odd_dir):
    changed_week = sunday(-5)
    before_df = pooled_sales_model(spark, odd_dir)
    spikes = [
        sales_row(row.product_id, changed_week, 1e6)
        for row in before_df.where(f"period = '{changed_week}'").collect()
    ]
    after_df = pooled_sales_model(
        spark,
        inputs(sales_history=make_edge_case_tables(seed=7)["sales_history"] + spikes),
    )
    assert spikes
    assert_matches_sql(
        before_df.drop("predicted"), odd_dir, predictors_sql.SALES_TEST_WEEKS
    )
    assert np.isfinite(before_df.toPandas().predicted).all()
    assert_rows_equal(
        *(
            df.where(f"period <= '{changed_week}'").drop("actual")
            for df in (before_df, after_df)
        )
    )


def test_anchor_imputation_outperforms_median_baseline(spark, medium_dir):
    result_df = anchor_imputation_model(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("predicted"), medium_dir, predictors_sql.LISTED_ANCHORS
    )
    pdf = result_df.toPandas()
    assert np.isfinite(pdf.predicted).all()
    assert (pdf.predicted - pdf.anchor).abs().mean() < 0.95 * (
        pdf.anchor.median() - pdf.anchor
    ).abs().mean()


def test_anchor_imputation_has_no_target_leakage(spark, inputs):
    tables = make_edge_case_tables(seed=7)
    other_rows = [row for row in tables.pop("sales_history") if row[0] != "101"]
    without_sales, with_sales = (
        dict(
            anchor_imputation_model(
                spark, inputs(**tables, sales_history=other_rows + product_rows)
            )
            .drop("anchor")
            .collect()
        )
        for product_rows in ([], [sales_row("101", sunday(0), 1e7)])
    )
    assert without_sales["101"] == pytest.approx(with_sales["101"], rel=1e-9)
    assert without_sales != pytest.approx(with_sales)


def test_loss_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    result_df = buy_box_loss_risk(spark, medium_dir)
    assert_matches_sql(result_df.drop("risk"), medium_dir, predictors_sql.LOST_LEADS)
    pdf = result_df.where("lost IS NOT NULL").toPandas()
    positives = pdf.lost.sum()
    negatives = (~pdf.lost).sum()
    auc = (pdf.risk.rank()[pdf.lost].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc >= 0.75
    assert abs(pdf.risk.mean() - pdf.lost.mean()) < 0.05


def test_loss_risk_has_no_lookahead_bias(spark, inputs, odd_dir):
    new_seller_rows = [
        share(product, "newcomer", 500, sunday(-2)) for product in ("101", "102", "103")
    ]
    before_df = buy_box_loss_risk(spark, odd_dir)
    after_df = buy_box_loss_risk(
        spark,
        inputs(buy_box=make_edge_case_tables(seed=7)["buy_box"] + new_seller_rows),
    )
    assert_matches_sql(before_df.drop("risk"), odd_dir, predictors_sql.LOST_LEADS)
    assert before_df.toPandas().risk.between(0, 1).all()
    assert_rows_equal(
        *(
            df.where(f"period < '{sunday(-2)}'").drop("lost")
            for df in (before_df, after_df)
        )
    )


def test_models_predict_without_training_data(spark, inputs):
    data_dir = inputs(
        sales_history=weekly_sales_rows("A", [4, 6]), buy_box=[share("B", "s", 100)]
    )
    assert pooled_sales_model(spark, data_dir).first().predicted == 4
    assert anchor_imputation_model(spark, data_dir).first().predicted == 0
    assert buy_box_loss_risk(spark, data_dir).first().risk == 0.5


def test_clustering_converges_with_sequential_ids_and_correct_distances(
    spark, data_dir
):
    profiles = {}
    for product, weeks in _load_filled_series(data_dir).items():
        recent_sales = [
            sales
            for period, sales, _ in weeks
            if sunday(-25) <= period <= sunday(0) and sales is not None
        ]
        if len(recent_sales) == 26 and np.mean(recent_sales) > 0.001:
            profiles[product] = np.array(recent_sales)
    pdf = product_demand_clusters(spark, data_dir).toPandas().sort_values("product_id")
    assert list(pdf.product_id) == sorted(profiles)
    assert list(pdf.cluster.unique()) == list(range(min(5, len(profiles))))

    sales = np.array([profiles[product] for product in pdf.product_id])
    normalized_sales = sales / sales.mean(axis=1, keepdims=True)
    centroids = pd.DataFrame(normalized_sales).groupby(pdf.cluster.values).mean().values
    distances = np.linalg.norm(normalized_sales[:, None] - centroids, axis=2)
    assert pdf.mean_sales.values == pytest.approx(sales.mean(axis=1))
    assert pdf.distance.values == pytest.approx(distances[range(len(pdf)), pdf.cluster])
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.98


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, inputs):
    rising_sales = list(range(1, 27))
    rows = (
        weekly_sales_rows("a", [3] * 26)
        + weekly_sales_rows("b", rising_sales)
        + weekly_sales_rows("c", [8] * 26)
    )
    rows += weekly_sales_rows(
        "d", [2 * value for value in rising_sales]
    ) + weekly_sales_rows("idle", [0] * 26)
    clusters_df = product_demand_clusters(spark, inputs(sales_history=rows)).drop(
        "mean_sales"
    )
    assert_rows_equal(clusters_df, [("a", 0, 0), ("b", 1, 0), ("c", 0, 0), ("d", 1, 0)])


def test_refine_centres_fills_empty_clusters(spark):
    profiles_df = spark.range(9).selectExpr(
        "string(id) AS product_id", "array(double(id * id)) AS profile"
    )
    _, clusters = refine_centres(profiles_df, [[0.0], [1e6], [2e6]], clusters=3)
    assert len(clusters) == 3


def _reference_ratings(data_dir, iterations):
    listings = defaultdict(dict)
    shares = query_duckdb(
        data_dir, f"SELECT product_id, period, seller_name, share FROM ({HELD_SHARES})"
    )
    for product, period, seller, seller_share in to_tuples(shares):
        listings[product, period][seller] = seller_share
    contests = defaultdict(list)
    for listing in listings.values():
        for seller in listing if len(listing) > 1 else ():
            contests[seller].append(listing)
    wins = {
        seller: sum(contest[seller] for contest in seller_contests)
        for seller, seller_contests in contests.items()
    }
    ratings = dict.fromkeys(contests, 1.0)
    for _ in range(iterations):
        ratings = {
            seller: wins[seller]
            / sum(1 / sum(map(ratings.get, contest)) for contest in seller_contests)
            for seller, seller_contests in contests.items()
        }
    mean = np.mean(list(ratings.values()))
    return [
        (seller, len(seller_contests), wins[seller], ratings[seller] / mean)
        for seller, seller_contests in contests.items()
    ]


def test_ratings_match_reference_implementation(spark, data_dir):
    assert_rows_equal(
        seller_strength_ratings(spark, data_dir), _reference_ratings(data_dir, 20)
    )


def test_ratings_match_reference_above_broadcast_threshold(spark, odd_dir):
    ratings_df = rate_sellers(
        read_buy_box(spark, odd_dir), DEFAULT_RUN, iterations=6, max_broadcast=0
    )
    assert_rows_equal(ratings_df, _reference_ratings(odd_dir, 6))


def test_alias_resolution_links_known_aliases_but_not_competitors(spark, inputs):
    def make_share_rows(seller, products, first_week, last_week):
        weeks = [sunday(week) for week in range(first_week, last_week + 1)]
        return [
            share(str(product), seller, 10, week)
            for product in products
            for week in weeks
        ]

    # All seller names are fictional.
    rng = random.Random(3)
    rows = make_share_rows("Everything Outlet", range(60), -30, 0)
    for _ in range(40):
        name = "".join(rng.choices("abcdefghiklmnoprstuvz", k=9)) + " Outlet"
        for product in rng.sample(range(60), 6):
            rows += make_share_rows(
                name, [product], rng.randint(-30, -16), rng.randint(-15, 0)
            )
    rows += make_share_rows("Norvale Outlet", range(0, 6), -30, 0) + make_share_rows(
        "Norvale2 Outlet", range(1, 6), -30, 0
    )
    rows += make_share_rows("norvale  outlet", [40], -3, -3)
    rows += make_share_rows(
        "Quillon Outlet", range(10, 15), -30, -12
    ) + make_share_rows("Basktree Outlet", range(10, 15), -11, 0)
    rows += make_share_rows("Basktree's Outlet", [12, 13, 14, *range(50, 56)], -11, -6)
    rows += make_share_rows("Steady Rival", range(20, 26), -30, 0) + make_share_rows(
        "Other Contender", range(20, 26), -30, 0
    )
    rows += make_share_rows("Marlowe Outlet", range(30, 34), -30, 0) + make_share_rows(
        "Marlow Outlet", range(35, 39), -30, 0
    )
    rows += make_share_rows("Tarn Outlet", range(40, 48), -30, 0) + make_share_rows(
        "Barn Outlet", range(45, 55), -30, 0
    )

    aliases_df = seller_alias_resolution(spark, inputs(buy_box=rows))
    assert_rows_equal(
        aliases_df.where("names > 1").select(
            "seller_name", "business", "accounts", "names", "closest_account", "signs"
        ),
        [
            (
                "Norvale Outlet",
                "Norvale Outlet",
                2,
                3,
                "NORVALE2 OUTLET",
                "name, products",
            ),
            (
                "norvale  outlet",
                "Norvale Outlet",
                2,
                3,
                "NORVALE2 OUTLET",
                "name, products",
            ),
            (
                "Norvale2 Outlet",
                "Norvale Outlet",
                2,
                3,
                "NORVALE OUTLET",
                "name, products",
            ),
            (
                "Quillon Outlet",
                "Quillon Outlet",
                3,
                3,
                "BASKTREE OUTLET",
                "products, timing",
            ),
            (
                "Basktree Outlet",
                "Quillon Outlet",
                3,
                3,
                "QUILLON OUTLET",
                "products, timing",
            ),
            (
                "Basktree's Outlet",
                "Quillon Outlet",
                3,
                3,
                "BASKTREE OUTLET",
                "name, timing",
            ),
        ],
    )
    near_match_df = aliases_df.where(
        "seller_name = 'Tarn Outlet' AND name_overlap > 0.8"
    )
    evidence_df = near_match_df.drop("seller_name", "account", "name_overlap")
    assert_rows_equal(
        evidence_df, [("Tarn Outlet", 1, 1, "BARN OUTLET", "name", 3 / 15, 0)]
    )


@pytest.mark.parametrize("unrelated", [0, 6100])
def test_alias_group_resolves_to_one_business_regardless_of_size_or_competitor_count(
    spark, inputs, unrelated
):
    # All seller names are fictional.
    rng = random.Random(5)
    common_suffixes = ["Outlet", "Store", "Direct", "Trading", "Supply", "Depot"]

    def make_random_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuvz", k=12))

    alias_groups = {
        "Zorblat": common_suffixes[:5],
        "Quenmire": common_suffixes,
        "Halvrick": [make_random_word() for _ in range(50)],
    }
    rows = [
        share(f"{stem}{n}", f"{stem} {suffix}", 1)
        for stem, suffixes in alias_groups.items()
        for suffix in suffixes
        for n in range(4)
    ]
    # Competitors have the same product set as an alias group or as another competitor with the same name suffix.
    for i in range(unrelated):
        name, product_prefix = f"{make_random_word()} {common_suffixes[i // 2 % 6]}", (
            "Zorblat" if i < 3 else f"{i // 2}-"
        )
        rows += [share(f"{product_prefix}{n}", name, 1) for n in range(4)]
    aliases_df = seller_alias_resolution(spark, inputs(buy_box=rows)).where(
        "accounts > 1"
    )
    businesses_df = aliases_df.selectExpr(
        "split(business, ' ')[0]", "accounts"
    ).distinct()
    assert_rows_equal(
        businesses_df,
        [(stem, len(suffixes)) for stem, suffixes in alias_groups.items()],
    )


def test_alias_precision_and_recall_against_manual_reviews(spark, medium_dir):
    aliases_df = seller_alias_resolution(spark, medium_dir, feed="watchlist_buy_box")
    business_by_seller = dict(aliases_df.select("seller_name", "business").collect())
    predictions_and_labels = [
        (
            business_by_seller[pair.seller_a] == business_by_seller[pair.seller_b],
            pair.same_owner,
        )
        for pair in read_input(spark, medium_dir, "seller_reviews")
        .where("same_owner IS NOT NULL")
        .collect()
        if pair.seller_a in business_by_seller and pair.seller_b in business_by_seller
    ]
    tp, fp, fn = (
        predictions_and_labels.count(case)
        for case in [(True, True), (True, False), (False, True)]
    )
    assert tp >= 0.9 * (tp + fp) and tp >= 0.8 * (tp + fn), (tp, fp, fn)


def test_every_winning_seller_maps_to_canonical_business(spark, odd_dir):
    rows = seller_alias_resolution(spark, odd_dir).collect()
    business_by_seller = {row.seller_name: row.business for row in rows}
    assert len(business_by_seller) == len(rows) == 10
    assert all(
        business_by_seller[business] == business
        for business in business_by_seller.values()
    )
    assert business_by_seller["Straße"] == business_by_seller["STRASSE"]


@pytest.mark.parametrize(
    ("job", "column"), [(buy_box_loss_risk, "risk"), (pooled_sales_model, "predicted")]
)
def test_predictions_are_stable_under_tighter_tolerance(spark, small_dir, job, column):
    def fit_and_predict(**options):
        with mock.patch.object(
            regression, "cross_products", wraps=regression.cross_products
        ) as spy:
            result = (
                job(spark, small_dir, **options)
                .orderBy("product_id", "period")
                .toArrow()
            )
        return spy.call_count, result[column].to_numpy()

    (iterations, predictions), (tight_iterations, tight_predictions) = (
        fit_and_predict(),
        fit_and_predict(tolerance=1e-11 if column == "risk" else 2e-5),
    )
    assert tight_iterations > iterations > 3
    assert predictions == pytest.approx(
        tight_predictions, rel=1e-3, abs=1e-4 * np.abs(predictions).mean()
    )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regression, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        regression.fit_logistic(
            spark.range(10), ["1", "id"], "id > 4", ridge=0.1, tolerance=1e-9
        )


def test_removal_plan_matches_naive_greedy_search(spark, small_dir):
    listings, anchors = defaultdict(dict), {}
    for product, seller, seller_share, anchor, *_ in to_tuples(
        query_duckdb(small_dir, LOST_SALES_NORMALISED)
    ):
        listings[product][seller], anchors[product] = seller_share, anchor
    listings = {
        product: shares
        for product, shares in listings.items()
        if OWN_SELLER in shares and anchors[product] > 0
    }

    def compute_own_sales(removed) -> float:
        return sum(
            anchors[product]
            * shares[OWN_SELLER]
            / sum(
                seller_share
                for seller, seller_share in shares.items()
                if seller not in removed
            )
            for product, shares in listings.items()
        )

    removed, expected = [], []
    for step in range(1, 11):
        candidates, sales_before = set().union(*listings.values()) - {
            OWN_SELLER,
            *removed,
        }, compute_own_sales(removed)
        removed.append(
            min(
                candidates,
                key=lambda seller: (
                    -round(compute_own_sales([*removed, seller]) - sales_before, 2),
                    seller,
                ),
            )
        )
        product_count = sum(removed[-1] in shares for shares in listings.values())
        expected.append(
            (
                step,
                removed[-1],
                product_count,
                compute_own_sales(removed) - sales_before,
                compute_own_sales(removed),
            )
        )
    assert_rows_equal(seller_removal_plan(spark, small_dir), expected)
