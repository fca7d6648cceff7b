"""Models pooled across products: next-week sales, anchor imputation, buy-box loss risk and the storefront effect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesgap.functions import exprs
from salesgap.functions.dates import date_literal
from salesgap.models.regression import (
    cross_products,
    fit_logistic,
    fit_median,
    solve_least_squares,
)
from salesgap.operators.allocation import week_baseline
from salesgap.operators.series import PRODUCT_WEEK_WINDOW
from salesgap.operators.shares import (
    get_positive_shares,
    last_loaded,
    compute_leaders,
    select_shares,
    select_shares_with_load_time,
)
from salesgap.operators.snapshots import filter_observed_sales
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.plans.series import latest_sales_snapshot
from salesgap.session import materialize
from salesgap.sources.inputs import read_buy_box, read_sales_history

# Train/test cutoff: weeks before this date form the training set, and the rest form the test set.
FIRST_TEST_WEEK = date(2025, 1, 12)
FOLDS = 10
# An iterative fit has converged once no coefficient changes by more than this.
TOLERANCE = 1e-4


def _trimmed_mean(window_size: int) -> str:
    """Return SQL for the mean of a product's previous observations, dropping the min and max to ignore one spike."""
    frame = f"OVER ({PRODUCT_WEEK_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    trimmed = f"(sum(sales) {frame} - max(sales) {frame} - min(sales) {frame}) / (count(*) {frame} - 2)"
    return f"if(count(*) {frame} > 2, {trimmed}, try_divide(sum(sales) {frame}, count(*) {frame}))"


def pooled_sales_model(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    first_test_week: date = FIRST_TEST_WEEK,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit a pooled next-week sales model and return test predictions with moving-average and last-value baselines.

    The model learns a correction to a recent trimmed mean from shorter and longer averages. Features
    and labels are scaled by sales volume, so large and small products share the same coefficients.
    The fit minimizes absolute error, which makes it robust to spikes.
    """
    trailing_window = f"OVER ({PRODUCT_WEEK_WINDOW} RANGE BETWEEN {7 * run.window} PRECEDING AND 7 PRECEDING)"
    weekly_features = filter_observed_sales(
        latest_sales_snapshot(spark, data_dir, run)
    ).selectExpr(
        "product_id",
        "period",
        "sales AS actual",
        f"avg(sales) {trailing_window} AS baseline",
        f"lag(sales) OVER ({PRODUCT_WEEK_WINDOW}) AS last_sales",
        f"{_trimmed_mean(3)} AS short_level",
        f"{_trimmed_mean(5)} AS level",
        f"{_trimmed_mean(10)} AS long_level",
    )
    examples = materialize(weekly_features.filter("baseline IS NOT NULL"))
    scale = "(1 + abs(level) + abs(baseline))"
    features = [
        f"({name} - level) / {scale}"
        for name in ("last_sales", "short_level", "long_level", "baseline", "0")
    ]
    is_test = f"period >= {date_literal(first_test_week)}"
    training = examples.filter(f"NOT {is_test}")
    label = f"(actual - level) / {scale}"
    correction = fit_median(
        training, features, label, floor=0.02, ridge=1.0, tolerance=tolerance
    )
    return examples.filter(is_test).selectExpr(
        "product_id",
        "period",
        "actual",
        "baseline",
        "last_sales",
        f"level + {scale} * {correction} AS predicted",
    )


def anchor_imputation_model(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Predict an anchor for every listed product using only its listing's competition features.

    Products that sell more attract more sellers. The model is linear in the log of the anchor, so
    it predicts typical rather than mean sales. Products are split into folds by a hash of their id,
    and predictions are out-of-fold, so a product's own sales never leak into its prediction.
    """
    shares = select_shares(read_buy_box(spark, data_dir), run).filter(
        "product_id IS NOT NULL"
    )
    flagged_shares = shares.withColumn(
        "is_own", col("seller_name").eqNullSafe(run.own_seller)
    ).selectExpr(
        "*", "if(buy_box_percent BETWEEN 0 AND 100, buy_box_percent / 100, 0) AS share"
    )
    listings = flagged_shares.groupBy("product_id").agg(
        *exprs(
            f"any(period = {date_literal(run.start_date)}) AS is_listed",
            "ln(count(*) / greatest(sum(share), 1)) AS sellers_per_week",
            "ln(1 + count(DISTINCT seller_name)) AS sellers_ever",
            "ln(count(*)) AS activity",
            "coalesce(try_divide(sum(share * share), sum(share)), 1) AS concentration",
            "avg(int(is_own)) AS own_presence",
        )
    )
    anchors = week_baseline(read_sales_history(spark, data_dir), run).select(
        "product_id", "anchor"
    )
    products = materialize(
        listings.filter("is_listed").join(anchors, "product_id", "left")
    )

    features = [
        "1",
        "sellers_per_week",
        "sellers_ever",
        "activity",
        "concentration",
        "own_presence",
    ]
    fold = f"int(pmod(xxhash64(product_id), {FOLDS}))"
    fold_stats = cross_products(
        products.filter("anchor IS NOT NULL"),
        features,
        "log1p(greatest(anchor, 0))",
        fold=fold,
        folds=FOLDS,
    )
    models = [
        solve_least_squares(
            sum(fold_stats[i] for i in range(FOLDS) if i != holdout_fold),
            features,
            ridge=0.01,
        )
        for holdout_fold in range(FOLDS)
    ]
    # The upper bound only prevents the exponential from overflowing a double.
    predicted = f"expm1(least(greatest(array({', '.join(models)})[{fold}], 0), 700))"
    return products.selectExpr("product_id", "anchor", f"{predicted} AS predicted")


def buy_box_loss_risk(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    first_test_week: date = FIRST_TEST_WEEK,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the probability that a product's leading seller loses the lead next week, with the actual outcome.

    Fits a logistic regression on the strength of the lead, the historical leader churn rate, and the
    fraction of weeks this seller has led.
    """
    next_week_window = (
        f"({PRODUCT_WEEK_WINDOW} RANGE BETWEEN 7 FOLLOWING AND 7 FOLLOWING)"
    )
    running_window = f"OVER ({PRODUCT_WEEK_WINDOW})"
    weeks_led = "row_number() OVER (PARTITION BY product_id, leader ORDER BY period)"
    features = {
        "lead": "least(leader_percent, 100) / 100",
        "focus": "coalesce(concentration, 1)",
        "crowd": "ln(sellers)",
        "is_new": "coalesce(int(leader <> previous_leader), 0)",
        "churn": f"(count_if(leader <> previous_leader) {running_window} + 1) / (count(previous_leader) {running_window} + 4)",
        "habit": f"{weeks_led} / (row_number() {running_window} + 1)",
    }
    examples = materialize(
        compute_leaders(
            get_positive_shares(read_buy_box(spark, data_dir), run)
        ).selectExpr(
            "product_id",
            "period",
            "leader",
            f"leader <> first(leader) OVER {next_week_window} AS lost",
            *(f"{expression} AS {name}" for name, expression in features.items()),
        )
    )
    is_test = f"period >= {date_literal(first_test_week)}"
    training = examples.filter(f"NOT {is_test} AND lost IS NOT NULL")
    risk = fit_logistic(
        training, ["1", *features], "lost", ridge=0.1, tolerance=tolerance
    )
    return examples.filter(is_test).selectExpr(
        "product_id", "period", "leader", "lost", f"{risk} AS risk"
    )


def storefront_share_effect(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Regress log sales on the brand storefront's buy-box share, with product fixed effects.

    Returns one row. The fixed effects control for each product's sales volume. ``slope`` is the change
    in log sales from 0% to 100% buy-box share; the report assumes that it is 0.
    """
    share_loads = select_shares_with_load_time(read_buy_box(spark, data_dir), run)
    own_shares = last_loaded(share_loads.filter(col("seller_name") == run.own_seller))
    sales = filter_observed_sales(latest_sales_snapshot(spark, data_dir, run))
    observations = (
        own_shares.join(sales, ["product_id", "period"])
        .filter("buy_box_percent BETWEEN 0 AND 100 AND sales > 0")
        .selectExpr("product_id", "buy_box_percent / 100 AS x", "ln(sales) AS y")
    )
    product_stats = observations.groupBy("product_id").agg(
        *exprs(
            "count(*) AS n",
            "regr_sxx(y, x) AS xx",
            "regr_sxy(y, x) AS xy",
            "regr_syy(y, x) AS yy",
        )
    )
    totals = product_stats.filter("n >= 2").selectExpr(
        "count(*) AS products",
        "coalesce(sum(n), 0) AS points",
        "sum(xx) AS xx",
        "sum(xy) AS xy",
        "sum(yy) AS yy",
    )
    return totals.selectExpr(
        "products",
        "points",
        "if(xx >= 1E-9, xy / xx, NULL) AS slope",
        "if(yy >= 1E-9, slope * slope * xx / yy, NULL) AS r_squared",
    )
