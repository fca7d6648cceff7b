"""Tests for the weekly report against hand-calculated expected values."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from salesgap import (
    DirtyInputError,
    RunParameters,
    SchemaError,
    week_report,
    weeks_report,
)
from salesgap.operators.allocation import allocate_weeks
from salesgap.parameters import DEFAULT_RUN
from salesgap.plans.report import (
    lost_sales_normalised,
    lost_sales_report,
    sales_baseline,
    weekly_buy_box,
)
from salesgap.plans.report_sql import REPORT_FOR_ALL_WEEKS
from salesgap.sources.inputs import read_buy_box, read_sales_history
from tests.support import (
    WEEK,
    assert_rows_equal,
    query_duckdb,
    sales_row,
    share,
    sunday,
    to_tuples,
    weekly_sales_rows,
)

SALES = [
    sales_row("A", WEEK, 999, week="2025-03-30"),
    sales_row("only in an old snapshot", WEEK, 500, week="2025-03-30"),
    *weekly_sales_rows("A", [80, 100]),
    sales_row("B", sunday(-2), 10),
    sales_row("B", sunday(1), 40),
    *weekly_sales_rows("C", range(1, 27), last=-2),
    *weekly_sales_rows("D", [10, 20], last=-3),
    sales_row("not listed", WEEK, 1000),
    sales_row("starts later", sunday(1), 50),
]
SHARES = [
    share("A", "s1", 60),
    share("A", "s2", 40),
    share("B", "s1", 50),
    share("C", "s1", 100),
    share("D", "s3", None),
    share("only in an old snapshot", "s1", 25),
    share("starts later", "s2", 10),
    share("A", "s9", 70, marketplace="Other"),
    share("A", "s9", 70, reporting_range="Monthly"),
    share("A", "s9", 70, period=sunday(-1)),
]


def test_observed_interpolated_forecast_and_imputed_anchors(spark, inputs):
    second_step_forecast = (350 + 13.5) / 26
    mean_anchor = (100 + 100 + 30 + second_step_forecast + 15) / 5
    expected = [
        ("A", "s1", 60, WEEK, 100, 60.00, 1),
        ("A", "s2", 40, WEEK, 100, 40.00, 1),
        ("B", "s1", 50, WEEK, 30, 15.00, 1),
        ("C", "s1", 100, WEEK, second_step_forecast, 13.98, 0),
        ("D", "s3", None, WEEK, 15, None, 1),
        ("only in an old snapshot", "s1", 25, WEEK, mean_anchor, 12.95, None),
        ("starts later", "s2", 10, WEEK, mean_anchor, 5.18, 1),
    ]
    report_df = lost_sales_report(spark, inputs(sales_history=SALES, buy_box=SHARES))
    assert_rows_equal(report_df, [(*row, "2025-04-09") for row in expected])


def test_rounding_to_cents_uses_binary_float_value(spark, inputs):
    cases = {0.125: 0.12, 0.375: 0.38, 0.545: 0.55, 1.015: 1.01}
    data_dir = inputs(
        sales_history=[sales_row(str(anchor), WEEK, anchor) for anchor in cases],
        buy_box=[share(str(anchor), "s", 100) for anchor in cases],
    )
    assert {
        row.anchor: row.lost_sales
        for row in lost_sales_report(spark, data_dir).collect()
    } == cases


def test_non_sunday_start_date_keeps_rows_with_null_anchors(spark, inputs):
    data_dir = inputs(
        sales_history=[*SALES, sales_row("A", "2025-03-31", 5)],
        buy_box=[share("A", "s", 50, "2025-03-31")],
    )
    report_df = lost_sales_report(
        spark, data_dir, replace(DEFAULT_RUN, start_date="2025-03-31")
    )
    assert_rows_equal(
        report_df, [("A", "s", 50, "2025-03-31", None, None, 1, "2025-04-09")]
    )


def test_join_keys_match_as_exact_strings_and_nulls_never_match(spark, inputs):
    data_dir = inputs(
        sales_history=[sales_row("7", WEEK, 10), sales_row(None, WEEK, 999)],
        buy_box=[share(code, "s", 100) for code in ("7", " 7", "7.0", None)],
    )
    report_df = lost_sales_report(spark, data_dir).select(
        "product_id", "anchor", "flag"
    )
    assert_rows_equal(
        report_df, [("7", 10, 1), (" 7", 10, None), ("7.0", 10, None), (None, 10, None)]
    )


def test_flag_counts_distinct_input_periods_on_any_weekday(spark, inputs):
    rows = [
        *weekly_sales_rows("25", [1] * 25),
        *weekly_sales_rows("26", [1] * 24 + [None]),
        sales_row("26", "2025-03-05", 1),
    ]
    rows += [
        sales_row("filled", sunday(-40), 1),
        sales_row("filled", WEEK, 1),
        sales_row("filled", WEEK, 1),
        sales_row("undated", None, 1),
    ]
    baseline_df = sales_baseline(spark, inputs(sales_history=rows)).select(
        "product_id", "weeks_available", "flag"
    )
    assert_rows_equal(
        baseline_df, [("25", 25, 1), ("26", 26, 0), ("filled", 2, 1), ("undated", 0, 1)]
    )


def test_anchor_is_null_beyond_forecast_horizon(spark, inputs):
    data_dir = inputs(sales_history=[sales_row("A", WEEK, 10)])
    runs = [
        replace(DEFAULT_RUN, start_date=sunday(weeks_ahead)) for weeks_ahead in (12, 13)
    ]
    anchors = [sales_baseline(spark, data_dir, run).first().anchor for run in runs]
    assert anchors == [10, None]


def test_period_filter_matches_only_midnight_on_start_date(spark, inputs):
    matching = ["2025-03-30", "2025-3-30", "2025-03-30 00:00:00", "2025-3-30T00:00:00"]
    non_matching = [
        "2025-03-30 06:30:00",
        "2025-03-30 ",
        "2025-03-30T00:00",
        "03/30/2025",
        None,
    ]
    data_dir = inputs(
        buy_box=[
            share("A", str(period), 1, period) for period in matching + non_matching
        ]
    )
    assert sorted(
        row.seller_name for row in weekly_buy_box(spark, data_dir).collect()
    ) == sorted(matching)


def test_parses_periods_with_custom_format(spark, inputs):
    data_dir = inputs(
        buy_box=[
            share("A", "s", 1, "03/30/2025"),
            share("B", "s", 1, "3/23/2025"),
            share("C", "s", 1),
        ]
    )
    run = replace(DEFAULT_RUN, period_format="M/d/yyyy")
    assert_rows_equal(weekly_buy_box(spark, data_dir, run), [("A", "s", 1, sunday(0))])
    with pytest.raises(DirtyInputError, match=WEEK):
        weekly_buy_box(spark, data_dir, replace(run, strict=True))


def test_marketplace_filter_is_safe_from_sql_injection(spark, inputs):
    payload = "it's' OR '1'='1"
    data_dir = inputs(
        buy_box=[share("A", "s", 1, marketplace=payload), share("B", "s", 1)]
    )
    shares_df = weekly_buy_box(
        spark, data_dir, replace(DEFAULT_RUN, marketplace=payload)
    )
    assert [row.product_id for row in shares_df.collect()] == ["A"]


@pytest.mark.parametrize(
    ("sales", "sales_type"), [("12.5", "string"), (Decimal("12.5"), "decimal(9, 2)")]
)
def test_typed_inputs_with_extra_columns(spark, sales, sales_type):
    sales_history_df = spark.createDataFrame(
        [(123, sunday(1), sunday(0), sales, "x")],
        f"product_id int, week date, period date, sales {sales_type}, note string",
    )
    buy_box_df = spark.createDataFrame(
        [
            ("123", "s", 50, datetime(2025, 3, 30, hour), "Main", "Weekly")
            for hour in (0, 6)
        ],
        """product_code string, Buy_box_winning_seller string, observed_buy_box int, period timestamp_ntz,
           marketplace string, reporting_range string""",
    )
    assert_rows_equal(
        week_report(buy_box_df, sales_history_df, DEFAULT_RUN),
        [("123", "s", 50, WEEK, 12.5, 6.25, 1, "2025-04-09")],
    )


@pytest.mark.parametrize(
    "days",
    [[sunday(-16)], [date(2025, 3, 24), sunday(0)], [sunday(1), sunday(-14)], []],
)
def test_selected_weeks_match_all_weeks_report(spark, odd_dir, days):
    report_df = weeks_report(
        read_buy_box(spark, odd_dir),
        read_sales_history(spark, odd_dir),
        DEFAULT_RUN,
        days,
    )
    all_weeks = to_tuples(query_duckdb(odd_dir, REPORT_FOR_ALL_WEEKS))
    assert_rows_equal(
        report_df, [row for row in all_weeks if date.fromisoformat(row[3]) in days]
    )


def test_allocation_includes_anchor_source(spark, inputs):
    sales = SALES + weekly_sales_rows("fading", [7, None])
    data_dir = inputs(
        sales_history=sales,
        buy_box=[share(product, "s", 1) for product in ("A", "B", "C", "fading")],
    )
    allocated_df = allocate_weeks(
        read_buy_box(spark, data_dir),
        read_sales_history(spark, data_dir),
        DEFAULT_RUN,
        [sunday(0)],
    )
    assert_rows_equal(
        allocated_df.select("product_id", "source"),
        [
            ("A", "observed"),
            ("B", "interpolated"),
            ("C", "forecast"),
            ("fading", "carried"),
        ],
    )


def test_report_is_independent_of_session_time_zone(spark, odd_dir, settings):
    expected = lost_sales_report(spark, odd_dir).collect()
    with settings(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        }
    ):
        assert_rows_equal(lost_sales_report(spark, odd_dir), expected)


def test_schema_error_names_missing_column(spark, odd_dir):
    buy_box_df = read_buy_box(spark, odd_dir)
    sales_history_df = read_sales_history(spark, odd_dir)
    with pytest.raises(SchemaError, match="buy_box.*observed_buy_box"):
        week_report(buy_box_df.drop("observed_buy_box"), sales_history_df, DEFAULT_RUN)
    with pytest.raises(SchemaError, match="sales_history.*week"):
        week_report(buy_box_df, sales_history_df.drop("week"), DEFAULT_RUN)


@pytest.mark.parametrize(
    ("more_sales", "more_shares", "message"),
    [
        (
            [sales_row("A", "2025-02-30", 1, week="2025-03-30")],
            [],
            "sales_history has an unreadable date",
        ),
        ([sales_row("A", "2025-3-30", 1)], [], "sales_history has a repeated key"),
        ([], [share("A", "s", 1, period="n/a")], "buy_box has an unreadable date"),
    ],
)
def test_strict_mode_rejects_invalid_dates_and_duplicate_keys(
    spark, inputs, more_sales, more_shares, message
):
    data_dir = inputs(sales_history=SALES + more_sales, buy_box=SHARES + more_shares)
    with pytest.raises(DirtyInputError, match=message):
        lost_sales_report(spark, data_dir, replace(DEFAULT_RUN, strict=True))


def test_strict_mode_accepts_valid_rows_and_nulls(spark, inputs):
    data_dir = inputs(
        sales_history=[*SALES, sales_row("A", None, 1)],
        buy_box=[*SHARES, share("A", "s", 1, period=None)],
    )
    assert (
        lost_sales_report(spark, data_dir, replace(DEFAULT_RUN, strict=True)).count()
        == 7
    )


@pytest.mark.parametrize(
    "start_date",
    [None, "", "last week", "2025-02-30", 20250330, datetime(2025, 3, 30, 6)],
)
def test_rejects_invalid_start_date(start_date):
    with pytest.raises(ValueError, match="start_date"):
        RunParameters(start_date)


def test_as_of_date_defaults_to_today():
    assert RunParameters(WEEK).as_of == date.today()


def test_normalised_lost_sales_sum_to_anchor(spark, odd_dir):
    normalised_df = lost_sales_normalised(spark, odd_dir)
    product_totals = (
        normalised_df.groupBy("product_id", "anchor")
        .sum("share", "lost_sales")
        .collect()
    )
    assert product_totals
    for _, anchor, total_share, total_lost_sales in product_totals:
        assert (total_share, total_lost_sales) == pytest.approx((1, anchor))
