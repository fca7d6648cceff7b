"""Hand-calculated boundary cases for each job. Expected values are independent of the SQL statements."""

import math
from datetime import date, datetime

from salesgap.models import forecasters, predictors
from salesgap.plans import (
    accuracy,
    anchors,
    audits,
    dashboards,
    outlook,
    report,
    rivalry,
    sellers,
    series,
    snapshots,
)
from salesgap.plans.inputs import (
    buy_box_share_audit,
    monthly_share_reconciliation,
    sales_table_profile,
)
from tests.support import (
    LATEST_SNAPSHOT_WEEK,
    OWN_SELLER,
    WEEK,
    assert_rows_equal,
    sales_row,
    share,
    report_row,
    sunday,
    weekly_sales_rows,
)

PREVIOUS_WEEK = str(sunday(-1))
LATER_LOADED_AT = datetime(2025, 4, 3)

# Audits


def test_integrity_audit(spark, inputs):
    rows = [
        report_row("A", None),
        report_row("A", None),
        report_row("A", "s", percent=0.5, lost=0.505),
    ]
    rows += [report_row("B", "s", percent=100.51, lost=100.52, run="2025-04-03")]
    rows += [
        report_row(None, "s", percent=200, lost=None),
        report_row("nan", "s", anchor=None, lost=None),
    ]
    assert_rows_equal(
        audits.report_integrity_audit(spark, inputs(published_report=rows)),
        [(WEEK, 6, 2, 1, 2, 2, 2, 1)],
    )


def test_restatement(spark, inputs):
    rows = [
        report_row("A", "s"),
        report_row("B", "s", lost=49.99),
        report_row("gone", "s", lost=None),
        report_row(None, "s"),
    ]
    data_dir = inputs(
        published_report=rows,
        sales_history=[sales_row("A", WEEK, 100)],
        buy_box=[
            *(share(product, "s", 50) for product in ("A", "B", "C", None)),
            share("A", "s", 50, PREVIOUS_WEEK),
        ],
    )
    expected = [
        ("A", 1, 1, 50, 50, "same"),
        ("B", 1, 1, 49.99, 50, "restated"),
        ("C", 0, 1, 0, 50, "new"),
    ]
    expected += [("gone", 1, 0, 0, 0, "orphaned"), (None, 1, 1, 50, 50, "same")]
    assert_rows_equal(
        audits.report_restatement(spark, data_dir), [(WEEK, *row) for row in expected]
    )


def test_share_is_late_if_loaded_after_last_run_date(spark, inputs):
    shares = [
        share("A", "s", 1, loaded=datetime(2025, 4, 2, 23, 59)),
        share("A", "s", 1, loaded=None),
    ]
    shares += [share(None, "s", 1, loaded=LATER_LOADED_AT)] * 2 + [
        share("B", "s", 1, loaded=LATER_LOADED_AT)
    ]
    data_dir = inputs(
        published_report=[
            report_row("A", "s", run="2025-04-01"),
            report_row(None, "s"),
        ],
        buy_box=shares,
    )
    expected = [
        (WEEK, None, date(2025, 4, 2), 2, LATER_LOADED_AT, 1),
        (WEEK, "B", date(2025, 4, 2), 1, LATER_LOADED_AT, 0),
    ]
    assert_rows_equal(audits.late_share_rerun_list(spark, data_dir), expected)


def test_replace_preview_shows_rows_deleted_without_replacement(spark, inputs):
    data_dir = inputs(
        published_report=[
            report_row("A", "s"),
            report_row("A", "t"),
            report_row(None, "s"),
            report_row("B", "s"),
        ],
        report_batches=[
            (1, *report_row("A", "u")),
            (1, *report_row(None, "u", PREVIOUS_WEEK)),
            (2, *report_row("B", "u")),
        ],
    )
    expected = [
        (1, WEEK, 1, 1, 3, 1, 1),
        (1, PREVIOUS_WEEK, 1, 1, 0, 0, 0),
        (2, WEEK, 1, 1, 1, 0, 3),
    ]
    assert_rows_equal(audits.report_replace_preview(spark, data_dir), expected)


# Dashboards


def test_tied_sellers_have_same_rank(spark, inputs):
    rows = [
        report_row("A", "s", lost=6, flag=1.0),
        report_row(None, "s", lost=4.004),
        report_row("A", None, lost=10),
    ]
    rows += [
        report_row("A", "t", lost=None),
        report_row("A", None, PREVIOUS_WEEK, lost=7),
    ]
    expected = [
        (WEEK, "s", 1, 10, 6, 1, 0),
        (WEEK, None, 1, 10, 0, 1, 7),
        (WEEK, "t", 1, 0, 0, 3, 0),
    ]
    expected += [(PREVIOUS_WEEK, None, 1, 7, 0, 1, None)]
    assert_rows_equal(
        dashboards.lost_sales_by_seller(spark, inputs(published_report=rows)), expected
    )


def test_top_products_limits_to_ten_and_breaks_ties_by_id(spark, inputs):
    rows = [report_row(product, "s", lost=1) for product in "aKJIHGFEDCB"]
    rows += [
        report_row("K", "s", PREVIOUS_WEEK, lost=1),
        report_row("A", "s", lost=None),
        report_row(None, "s"),
        report_row("A", None),
    ]
    expected = [
        ("s", "K", 1, 2, 2),
        *(("s", product, rank, 1, 1) for rank, product in enumerate("BCDEFGHIJ", 2)),
    ]
    assert_rows_equal(
        dashboards.top_products_per_seller(spark, inputs(published_report=rows)),
        expected,
    )


def test_leakage_counts_null_sellers_as_others(spark, inputs):
    rows = [
        report_row("A", OWN_SELLER, lost=30),
        report_row("A", None, lost=10),
        report_row("B", OWN_SELLER.lower(), lost=10),
    ]
    rows += [
        report_row("C", "s", lost=20),
        report_row("D", "s", lost=None),
        report_row(None, "s"),
    ]
    expected = [
        ("C", 0, 20, 1, 0.5),
        ("A", 30, 10, 0.25, 0.75),
        ("B", 0, 10, 1, 1),
        ("D", 0, 0, None, 1),
    ]
    assert_rows_equal(
        dashboards.storefront_leakage(spark, inputs(published_report=rows)), expected
    )


def test_rollup_distinguishes_null_seller_from_subtotal(spark, inputs):
    rows = [
        report_row("A", None, lost=1),
        report_row("A", "s", lost=2),
        report_row(None, "s", LATEST_SNAPSHOT_WEEK, lost=None),
    ]
    expected = [
        ("month_seller", "2025-03", None, 1, 1, 1),
        ("month_seller", "2025-03", "s", 1, 1, 2),
        ("month_seller", "2025-04", "s", 1, 0, 0),
        ("month", "2025-03", None, 2, 1, 3),
        ("month", "2025-04", None, 1, 0, 0),
        ("seller", None, None, 1, 1, 1),
        ("seller", None, "s", 2, 1, 2),
        ("total", None, None, 3, 1, 3),
    ]
    assert_rows_equal(
        dashboards.lost_sales_rollup(spark, inputs(published_report=rows)), expected
    )


def test_leakage_change_decomposes_into_demand_and_share_effects(spark, inputs):
    rows = [
        report_row("A", "s", PREVIOUS_WEEK, percent=20),
        report_row("A", None, percent=50, anchor=200),
    ]
    rows += [
        report_row("A", OWN_SELLER, anchor=150),
        report_row("B", "s", sunday(-2)),
        report_row("B", "s"),
    ]
    assert_rows_equal(
        dashboards.leakage_change_drivers(spark, inputs(published_report=rows)),
        [("A", WEEK, 200, 50, 20, 60)],
    )


# Outlook


def test_week_missing_from_feed_counts_as_unreported(spark, inputs):
    data_dir = inputs(
        sales_history=weekly_sales_rows("A", [1, 2, 3, 4, 5], last=1)
        + [sales_row("B", WEEK, 10)],
        buy_box=[share("A", "s", 1, sunday(-2)), share("A", "s", 1)],
    )
    expected = [
        (sunday(-2), 1, 0, 2, 0),
        (sunday(-1), 1, 1, 3, 3),
        (sunday(0), 2, 1, 14, 10),
    ]
    assert_rows_equal(outlook.unreported_sales(spark, data_dir), expected)


def test_outlook_covers_same_weeks_for_every_product(spark, inputs):
    data_dir = inputs(
        sales_history=[
            sales_row("current", sunday(1), 100),
            sales_row("stale", sunday(-30), 40),
        ],
        buy_box=[
            share("current", OWN_SELLER, 75),
            share("current", "s", 25),
            share("stale", "s", 5, sunday(-3)),
        ]
        + [share("stale", OWN_SELLER, 95, sunday(-4))],
    )
    products = [("current", 100, 0.25, 25), ("stale", 40, 1, 40)]
    expected = [
        (product, sunday(week_offset), *metrics)
        for product, *metrics in products
        for week_offset in range(2, 14)
    ]
    assert_rows_equal(outlook.leakage_outlook(spark, data_dir), expected)


def test_recovery_curve_counts_censored_losses_at_risk_while_observed(spark, inputs):
    leaders_by_product = {
        "A": [OWN_SELLER, "s", OWN_SELLER],
        "B": [OWN_SELLER, "s", "s", OWN_SELLER],
        "C": [OWN_SELLER, "s", "s"],
        "never led": ["s", "s", OWN_SELLER],
    }
    shares = [
        share(product, seller, 9, sunday(week_offset))
        for product, leaders in leaders_by_product.items()
        for week_offset, seller in enumerate(leaders)
    ]
    assert_rows_equal(
        outlook.storefront_recovery_curve(spark, inputs(buy_box=shares)),
        [(1, 3, 1, 2 / 3), (2, 1, 1, 0)],
    )


# Inputs, snapshots and anchors


def test_point_in_time_report_ignores_later_snapshots_and_loads(spark, inputs):
    loaded_at_by_seller = {
        "in time": datetime(2025, 3, 30, 23, 59),
        "late": datetime(2025, 3, 31),
        "unknown": None,
    }
    data_dir = inputs(
        sales_history=[
            sales_row("A", PREVIOUS_WEEK, 100, week=WEEK),
            sales_row("A", PREVIOUS_WEEK, 999),
        ],
        buy_box=[
            share("A", seller, 10, PREVIOUS_WEEK, loaded=loaded_at)
            for seller, loaded_at in loaded_at_by_seller.items()
        ],
    )
    assert_rows_equal(
        report.lost_sales_point_in_time(spark, data_dir),
        [("A", "in time", 10, PREVIOUS_WEEK, 100, 10, 1, WEEK)],
    )


def test_sales_profile_counts_only_valid_values(spark, inputs):
    rows = [
        sales_row("", "2025-02-30", math.nan, "2025-4-6"),
        sales_row(None, WEEK, 0),
        sales_row("A", None, None, "n/a"),
    ]
    assert_rows_equal(
        sales_table_profile(spark, inputs(sales_history=rows)),
        [(3, 2, 2, 1, 1, 1, sunday(1))],
    )


def test_share_audit_allows_half_percentage_point_tolerance(spark, inputs):
    totals = {"A": 99.5, "B": 99.49, "C": 100.5, "D": 100.51}
    rows = [
        share(product, seller, total / 2)
        for product, total in totals.items()
        for seller in "st"
    ]
    rows += [
        share("E", None, 101),
        share("E", None, -1),
        share("E", "s", math.nan),
        share(None, "s", 1),
    ]
    expected = [
        ("B", 2, 0, 0, 0, 99.49),
        ("D", 2, 0, 0, 0, 100.51),
        ("E", 3, 1, 1, 2, 100),
    ]
    assert_rows_equal(
        buy_box_share_audit(spark, inputs(buy_box=rows)).drop("period"), expected
    )


def test_weekly_mean_includes_weeks_when_seller_is_absent(spark, inputs):
    rows = [
        share("A", "s", 40, PREVIOUS_WEEK),
        share("A", "t", 60),
        share("A", "u", 10),
        share("A", "u", None, sunday(-2)),
    ]
    monthly_shares = [
        ("s", 21, "2025-03-01"),
        ("t", 31.01, "2025-03-01"),
        ("u", 5, "2025-03-02"),
        ("v", 1, "2025-03-01"),
    ]
    rows += [share("A", *row, reporting_range="Monthly") for row in monthly_shares]
    expected = [
        ("s", 21, 20, "agrees"),
        ("t", 31.01, 30, "differs"),
        ("u", None, 5, "weekly_only"),
    ]
    result_df = monthly_share_reconciliation(spark, inputs(buy_box=rows)).drop(
        "product_id", "month"
    )
    assert_rows_equal(result_df, [*expected, ("v", 1, None, "monthly_only")])


def test_revisions_use_null_safe_equality(spark, inputs):
    previous_sales = {"null": None, "filled": None, "same": 2, "gone": 3}
    current_sales = {"null": math.nan, "filled": 0, "same": 2, "new": 4}
    rows = [
        sales_row(product, PREVIOUS_WEEK, sales, WEEK)
        for product, sales in previous_sales.items()
    ] + [sales_row("same", PREVIOUS_WEEK, 1)]
    rows += [
        sales_row(product, PREVIOUS_WEEK, sales)
        for product, sales in current_sales.items()
    ]
    changes = [
        ("filled", "revised", None, 0),
        ("gone", "removed", 3, None),
        ("new", "added", None, 4),
    ]
    expected = [
        (sunday(1), product, sunday(-1), sunday(0), *change)
        for product, *change in changes
    ]
    assert_rows_equal(
        snapshots.snapshot_revisions(spark, inputs(sales_history=rows)), expected
    )


def test_each_imputation_method_fills_missing_anchors(spark, inputs):
    data_dir = inputs(
        sales_history=[
            sales_row(product, WEEK, sales)
            for product, sales in zip("ABCD", (10, 20, 40, 130))
        ],
        buy_box=[share(product, "s", 50) for product in "AABCDX"]
        + [share("Y", "s", None)],
    )
    fill_values = {"row_mean": 42, "product_mean": 50, "product_median": 30, "zero": 0}
    expected = [
        (method, fill_value, 2, fill_value / 2, 105 + fill_value / 2)
        for method, fill_value in fill_values.items()
    ]
    assert_rows_equal(anchors.imputation_sensitivity(spark, data_dir), expected)


def test_unmatched_codes_report_first_applicable_reason(spark, inputs):
    data_dir = inputs(
        sales_history=[
            sales_row("1", WEEK, 5),
            sales_row("2", LATEST_SNAPSHOT_WEEK, 5),
            sales_row("01", PREVIOUS_WEEK, 5, WEEK),
        ],
        buy_box=[
            share(code, "s", 1)
            for code in ("1", "2", "01", " 001.0 ", " 001.0 ", "1.0.0", None)
        ],
    )
    expected = [
        ("2", 1, "no_value_for_week", None),
        ("01", 1, "not_in_newest_snapshot", None),
    ]
    expected += [(" 001.0 ", 2, "code_format", "1"), ("1.0.0", 1, "unknown", None)]
    assert_rows_equal(anchors.unmatched_product_codes(spark, data_dir), expected)


# Time series and forecasts


def test_trailing_mean_is_null_while_26_week_window_contains_leading_gap(spark, inputs):
    means_df = series.sales_trailing_mean(
        spark, inputs(sales_history=weekly_sales_rows("A", [None, *range(1, 28)]))
    )
    expected = [
        (None, 1, None),
        *((n, n + 1, None) for n in range(1, 26)),
        (26, 26, 13.5),
        (27, 26, 14.5),
    ]
    assert_rows_equal(means_df.drop("product_id", "period"), expected)


def test_detects_leading_interior_and_trailing_gaps(spark, inputs):
    gaps_df = series.sales_gap_runs(
        spark,
        inputs(sales_history=weekly_sales_rows("A", [None, 0, None, None, 6, None])),
    )
    expected = [
        ("A", sunday(-5), sunday(-5), 1, "missing", None, 0),
        ("A", sunday(-3), sunday(-2), 2, "interpolated", 0, 6),
        ("A", sunday(0), sunday(0), 1, "carried", 6, None),
    ]
    assert_rows_equal(gaps_df, expected)


def test_outlier_detection_requires_13_prior_weeks_with_nonzero_variance(spark, inputs):
    baseline_sales = [9, 11] * 6
    recent_sales_by_product = {"low": [10, 6], "within": [10, 12.9], "too soon": [99]}
    rows = [
        row
        for product, recent_sales in recent_sales_by_product.items()
        for row in weekly_sales_rows(product, baseline_sales + recent_sales)
    ]
    outliers_df = series.sales_outlier_weeks(
        spark, inputs(sales_history=rows + weekly_sales_rows("flat", [5] * 13 + [99]))
    )
    assert_rows_equal(outliers_df, [("low", sunday(0), 6, 13, 10, 1, -4)])


def test_actuals_include_only_later_observed_sales(spark, inputs):
    rows = weekly_sales_rows(
        "A", [10, 20], last=-2, week=PREVIOUS_WEEK
    ) + weekly_sales_rows("A", [99, 99, 30, None, 50], last=1)
    expected = [
        (sunday(-1), "A", sunday(-1), 1, 15, 30),
        (sunday(-1), "A", sunday(1), 3, 15, 50),
    ]
    assert_rows_equal(
        accuracy.forecast_vs_later_actuals(spark, inputs(sales_history=rows)), expected
    )


def test_interpolation_holdout_error_by_span(spark, inputs):
    errors_df = accuracy.interpolation_holdout_error(
        spark, inputs(sales_history=weekly_sales_rows("A", [2, 0, 10, None, 12]))
    )
    assert_rows_equal(errors_df, [(2, 1, 6, None), (3, 1, 6, 0.6)])


def test_window_selection_prefers_shorter_window_and_ignores_spike_outside_window(
    spark, inputs
):
    rows = (
        weekly_sales_rows("flat", [5] * 9)
        + weekly_sales_rows("few", [5] * 8)
        + weekly_sales_rows("rising", range(9))
    )
    rows += weekly_sales_rows("spike", [1e18] + [12.5] * 80)
    best_windows_df = forecasters.forecast_window_selection(
        spark, inputs(sales_history=rows)
    )
    assert_rows_equal(
        best_windows_df.filter("cases = 8"),
        [("flat", 8, 4, 0, 0, 5), ("rising", 8, 4, 17 / 8, 22 / 8, 6.5)],
    )
    assert_rows_equal(
        best_windows_df.filter("cases <> 8").select(
            "product_id", "best_window", "next_forecast"
        ),
        [("spike", 4, 12.5)],
    )


def test_storefront_effect_uses_within_product_variation(spark, inputs):
    sales = (
        weekly_sales_rows("A", [1, math.e, 0])
        + weekly_sales_rows("B", [50, 50 * math.e**3, 7])
        + [sales_row("C", WEEK, 3)]
    )
    shares = [
        share(product, OWN_SELLER, percent, sunday(week_offset))
        for product in "AB"
        for week_offset, percent in ((-2, 0), (-1, 100))
    ]
    shares += [
        share("A", OWN_SELLER, 5),
        share("B", OWN_SELLER, 101),
        share("B", "s", 5),
        share("C", OWN_SELLER, 5),
    ]
    effect_df = predictors.storefront_share_effect(
        spark, inputs(sales_history=sales, buy_box=shares)
    )
    assert_rows_equal(effect_df, [(2, 4, 2, 0.8)])


# Sellers


def test_leader_ties_break_by_seller_name_after_corrections(spark, inputs):
    rows = [
        share("A", "a", 7, PREVIOUS_WEEK),
        share("A", "a", 90),
        share("A", "a", 30, loaded=LATER_LOADED_AT),
    ]
    rows += [share("A", "B", 30), share("A", "none", 0), share("A", "B", 1, sunday(2))]
    expected = [
        (sunday(-1), 1, "a", 7, 1, None, None),
        (sunday(0), 2, "B", 30, 0.5, "a", True),
    ]
    expected += [(sunday(2), 1, "B", 1, 1, None, None)]
    assert_rows_equal(
        sellers.buy_box_leaders(spark, inputs(buy_box=rows)).drop("product_id"),
        expected,
    )


def test_zero_share_week_ends_tenure_spell(spark, inputs):
    rows = [
        share("A", "s", percent, sunday(week_offset))
        for week_offset, percent in enumerate([10, 20, 0, 40], -3)
    ]
    spells_df = sellers.seller_tenure_spells(
        spark, inputs(buy_box=[*rows, share("A", "s", 9, "2025-03-31")])
    )
    expected = [
        ("A", "s", sunday(-3), sunday(-2), 2, 15, False),
        ("A", "s", sunday(0), sunday(0), 1, 40, True),
    ]
    assert_rows_equal(spells_df, expected)


def test_marketplaces_use_exact_string_matching(spark, inputs):
    rows = [
        share("A", "s", 1),
        share("A", "s", 1),
        share("B", "s", 1),
        share("C", "s", 0),
    ]
    rows += [share(product, "s", 1, marketplace="main") for product in "AAC"]
    rows += [
        share("A", "t", 1, marketplace="Other"),
        share("B", "t", math.nan, marketplace="Other"),
    ]
    presence_df = sellers.seller_marketplace_presence(spark, inputs(buy_box=rows))
    assert_rows_equal(presence_df, [("s", "main", 2, 2, 1), ("t", "Other", 1, 0, 0)])


def test_transfers_are_scaled_by_max_of_loss_and_gain(spark, inputs):
    rows = [
        share("A", "left", 60, PREVIOUS_WEEK),
        share("A", "steady", 5, PREVIOUS_WEEK),
        share("A", "grew", 10, PREVIOUS_WEEK),
    ]
    rows += [
        share("A", "steady", 5),
        share("A", "grew", 20),
        share("A", "came", 30),
        share("A", "later", 9, sunday(2)),
    ]
    transfers_df = rivalry.share_transfer_matrix(spark, inputs(buy_box=rows))
    assert_rows_equal(transfers_df, [("left", "grew", 1, 10), ("left", "came", 1, 30)])


def test_removal_plan_allows_increasing_marginal_gain_and_breaks_ties_by_name(
    spark, inputs
):
    sales = [
        sales_row("A", WEEK, 120),
        sales_row("B", WEEK, 38),
        sales_row("no own row", WEEK, 999),
        sales_row("unsold", WEEK, 0),
    ]
    shares = [share("A", seller, 10) for seller in (OWN_SELLER, "y", "x", "x")] + [
        share("B", OWN_SELLER, 50),
        share("B", "z", 50),
    ]
    shares += [
        share("no own row", "z", 100),
        share("unsold", OWN_SELLER, 50),
        share("unsold", "w", 50),
    ]
    removal_plan_df = rivalry.seller_removal_plan(
        spark, inputs(sales_history=sales, buy_box=shares)
    )
    assert_rows_equal(
        removal_plan_df,
        [(1, "x", 1, 20, 79), (2, "y", 1, 60, 139), (3, "z", 1, 19, 158)],
    )
