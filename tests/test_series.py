"""Tests for gap filling and forecasting against hand-calculated values and a week-by-week reference implementation."""

from dataclasses import replace
from datetime import date, timedelta
from statistics import fmean
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesgap.operators.backtest import backtest_cases
from salesgap.parameters import DEFAULT_RUN
from salesgap.plans.report import sales_baseline
from salesgap.plans.series import (
    forecast_horizons,
    sales_forecast,
    sales_series_export,
    sales_series_filled,
)
from salesgap.plans.stages import sort_series, union_history_forecast
from tests.support import assert_rows_equal, sales_row, sunday, weekly_sales_rows


def test_calendar_and_gap_filling_rules(spark, inputs):
    rows = [
        sales_row("midweek", sunday(0), 10),
        sales_row("midweek", "2025-04-02", 99),
        sales_row("midweek", sunday(2), 30),
    ]
    rows += [
        sales_row("no sunday", "2025-03-04", 5),
        sales_row("no sunday", "2025-03-05", 6),
        sales_row("no period", None, 5),
    ]
    rows += weekly_sales_rows("open ends", [None, 0, float("nan")])
    rows += [sales_row("twice", sunday(0), 1), sales_row("twice", sunday(0), 2)]
    expected = [
        ("midweek", sunday(0), 10, "observed"),
        ("midweek", sunday(1), 20, "interpolated"),
        ("midweek", sunday(2), 30, "observed"),
        ("open ends", sunday(-2), None, "missing"),
        ("open ends", sunday(-1), 0, "observed"),
        ("open ends", sunday(0), 0, "carried"),
        ("twice", sunday(0), 2, "observed"),
    ]
    assert_rows_equal(sales_series_filled(spark, inputs(sales_history=rows)), expected)


def test_short_series_forecast_is_constant_until_first_value_leaves_window(
    spark, inputs
):
    data_dir = inputs(sales_history=weekly_sales_rows("A", [10, 20]))
    forecast_df = sales_forecast(
        spark, data_dir, replace(DEFAULT_RUN, min_horizon=26)
    ).select("step", "sales")
    assert_rows_equal(
        forecast_df, [*((step, 15) for step in range(1, 26)), (26, 395 / 26)]
    )


def test_null_in_window_propagates_to_all_forecast_steps(spark, inputs):
    rows = weekly_sales_rows("inside", [None] + [1] * 25) + weekly_sales_rows(
        "outside", [None] + [1] * 26
    )
    forecast_df = sales_forecast(spark, inputs(sales_history=rows)).select(
        "product_id", "sales"
    )
    assert_rows_equal(forecast_df, [("inside", None), ("outside", 1)] * 12)


@pytest.mark.parametrize("as_of", ["2025-04-06", "2025-04-12"])
def test_horizon_extends_past_as_of_date(spark, inputs, as_of):
    data_dir = inputs(
        sales_history=[
            sales_row("stale", "2024-12-29", 1),
            sales_row("ahead", "2025-05-04", 1),
        ]
    )
    horizons_df = forecast_horizons(spark, data_dir, replace(DEFAULT_RUN, as_of=as_of))
    assert_rows_equal(
        horizons_df.select("horizon", "forecast_end"),
        [(15, date(2025, 4, 13)), (12, date(2025, 7, 27))],
    )


def test_baseline_handles_long_series_from_outlier_dates(spark, inputs):
    rows = [
        sales_row("early", "0202-03-07", 0),
        sales_row("early", sunday(-1), 5),
        sales_row("stale", "0202-03-07", 7),
    ]
    anchors = dict(
        sales_baseline(spark, inputs(sales_history=rows))
        .select("product_id", "anchor")
        .collect()
    )
    assert anchors == pytest.approx({"early": 5, "stale": 7}, rel=1e-3)


def _extend_with_forecast(values: list, steps: int, window: int) -> list:
    values = list(values)
    for _ in range(steps):
        values.append(None if None in values[-window:] else fmean(values[-window:]))
    return values


def _reference_series(history: dict[date, float | None], window: int) -> list[tuple]:
    days = [
        min(history) + timedelta(n)
        for n in range((max(history) - min(history)).days + 1)
    ]
    sundays = [day for day in days if day.isoweekday() == 7]
    if not sundays:
        return []
    observed = {
        i: history[day] for i, day in enumerate(sundays) if history.get(day) is not None
    }
    filled = [
        (
            float(np.interp(i, list(observed), list(observed.values())))
            if observed and i >= min(observed)
            else None
        )
        for i in range(len(sundays))
    ]
    steps = max(12, (DEFAULT_RUN.as_of - sundays[-1]).days // 7 + 1)
    return [
        (sundays[0] + timedelta(weeks=i), value)
        for i, value in enumerate(_extend_with_forecast(filled, steps, window))
    ]


_WEEKDAYS = st.sampled_from([0, 0, 0, 4])
_DAYS = st.builds(
    lambda week, weekday: sunday(week) + timedelta(weekday),
    st.integers(-45, 2),
    _WEEKDAYS,
)
_HISTORIES = st.dictionaries(
    _DAYS, st.none() | st.floats(-100, 1000), min_size=1, max_size=30
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    histories=st.lists(_HISTORIES, min_size=10, max_size=15),
    window=st.sampled_from([26, 3]),
)
def test_series_and_anchors_match_reference_implementation(
    spark, inputs, histories, window
):
    rows = [
        sales_row(str(n), day, sales)
        for n, history in enumerate(histories)
        for day, sales in history.items()
    ]
    data_dir = inputs(sales_history=rows)
    run = replace(DEFAULT_RUN, window=window)
    expected = {
        str(n): dict(_reference_series(history, window))
        for n, history in enumerate(histories)
    }

    series_df = union_history_forecast(spark, data_dir, run).drop("moving_avg")
    assert_rows_equal(
        series_df,
        [
            (product, *week)
            for product, weeks in expected.items()
            for week in weeks.items()
        ],
    )
    anchors_df = sales_baseline(spark, data_dir, run).select("product_id", "anchor")
    assert_rows_equal(
        anchors_df,
        [(product, weeks.get(run.start_date)) for product, weeks in expected.items()],
    )


@pytest.mark.parametrize("window", [26, 4])
def test_backtest_matches_reference_forecast(spark, inputs, window):
    values = [float(n * n % 17) for n in range(45)]
    filled_df = sales_series_filled(
        spark, inputs(sales_history=weekly_sales_rows("A", values))
    )
    expected = [
        (
            length < 26,
            step,
            _extend_with_forecast(values[:length], step, window)[-1],
            values[length + step - 1],
        )
        for length in range(1, len(values))
        for step in range(1, min(12, len(values) - length) + 1)
    ]
    assert_rows_equal(
        backtest_cases(filled_df, replace(DEFAULT_RUN, window=window)), expected
    )


def test_export_is_sorted_across_files_and_overwritten_on_rerun(
    spark, small_dir, odd_dir, tmp_path, settings
):
    sales_series_export(spark, odd_dir, output_dir=str(tmp_path))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_df = sales_series_export(spark, small_dir, output_dir=str(tmp_path))
    files = sorted(urlparse(file).path for file in export_df.inputFiles())
    indexes = [
        index
        for file in files
        for index in pq.read_table(file)["row_index"].to_pylist()
    ]
    assert len(files) > 1
    assert indexes == list(range(union_history_forecast(spark, small_dir).count()))
    assert pq.read_table(tmp_path / "sales_series")["row_index"].to_pylist() == indexes
    assert spark.read.parquet(str(tmp_path / "sales_series")).count() == len(indexes)


def test_export_does_not_overwrite_directory_with_unrelated_files(
    spark, empty_dir, tmp_path
):
    (tmp_path / "sales_series").mkdir()
    (tmp_path / "sales_series/notes.txt").touch()
    with pytest.raises(FileExistsError):
        sales_series_export(spark, empty_dir, output_dir=str(tmp_path))
    assert (tmp_path / "sales_series/notes.txt").exists()


def test_series_is_sorted_across_partitions(spark, small_dir, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            sort_series(spark, small_dir)
            .selectExpr("product_id", "period", "spark_partition_id()")
            .collect()
        )
    assert len({row[2] for row in rows}) > 1
    assert rows == sorted(rows)
