"""Tests that sketch estimates and forecast intervals are within their error bounds of the exact values."""

import math

import pytest

from salesgap.plans import sketches, sketches_sql
from salesgap.plans.accuracy import forecast_intervals
from salesgap.plans.accuracy_sql import BACKTEST_CASES
from salesgap.plans.series_sql import SALES_FORECAST
from tests.support import assert_rows_equal, query_duckdb, share, report_row, to_tuples


@pytest.fixture(scope="module")
def long_tail_dir(inputs):
    """Create inputs with more distinct sellers, products and amounts than the sketches can track exactly."""
    sellers = [
        "large" if n % 3 == 0 else f"medium {n % 7}" if n % 11 == 0 else str(n)
        for n in range(60_000)
    ]
    return inputs(
        buy_box=[share(str(n), seller, 1) for n, seller in enumerate(sellers)],
        published_report=[
            report_row("A", "s", lost=n * 7919 % 30011 - 50) for n in range(60_000)
        ],
    )


@pytest.fixture(params=["medium_dir", "odd_dir", "long_tail_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _quantile_bounds(sorted_values, quantile, rank_error):
    count = len(sorted_values)
    ranks = math.floor((quantile - rank_error) * count - 1), math.ceil(
        (quantile + rank_error) * count + 1
    )
    return [sorted_values[min(max(rank, 1), count) - 1] for rank in ranks]


def test_seller_reach(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in to_tuples(query_duckdb(data_dir, sketches_sql.EXACT_SELLER_REACH))
    }
    estimates = to_tuples(sketches.approx_seller_reach(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    assert all(
        abs(row[3] - exact[row[:3]]) <= max(0.05 * exact[row[:3]], 2)
        for row in estimates
    )


def test_lost_sales_quantiles(spark, data_dir):
    amounts_by_period = dict(
        to_tuples(query_duckdb(data_dir, sketches_sql.SORTED_LOST_SALES))
    )
    rows = sketches.approx_lost_sales_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(period, len(values)) for period, values in amounts_by_period.items()],
    )
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            low, high = _quantile_bounds(amounts_by_period[row.period], quantile, 0.002)
            assert low <= estimate <= high


def test_dominant_sellers(spark, data_dir):
    exact = dict(to_tuples(query_duckdb(data_dir, sketches_sql.EXACT_SELLER_ROWS)))
    total = sum(exact.values())
    rows = sketches.approx_dominant_sellers(spark, data_dir).collect()
    assert {row.seller_name for row in rows} >= {
        seller for seller, count in exact.items() if count >= 0.005 * total
    }
    for seller, estimate, total_rows in rows:
        assert total_rows == total
        assert exact[seller] >= 0.004 * total
        assert abs(estimate - exact[seller]) <= 0.001 * total


@pytest.mark.parametrize("data_dir", ["medium_dir", "odd_dir"], indirect=True)
def test_forecast_intervals(spark, data_dir):
    valid_cases_sql = f"({BACKTEST_CASES}) WHERE forecast > 0.001"
    ratios_sql = f"SELECT step, list_sort(list(actual / forecast)) FROM {valid_cases_sql} GROUP BY step"
    ratios_by_step = dict(to_tuples(query_duckdb(data_dir, ratios_sql)))
    forecasts = [
        row[:4]
        for row in to_tuples(query_duckdb(data_dir, SALES_FORECAST))
        if (row[3] or 0) > 0.001
    ]
    rows = forecast_intervals(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [row for row in forecasts if row[2] in ratios_by_step],
    )
    for row in rows:
        for quantile, bound in ((0.1, row.low), (0.9, row.high)):
            low, high = _quantile_bounds(ratios_by_step[row.step], quantile, 0.005)
            assert low - 1e-9 <= bound / row.forecast <= high + 1e-9
