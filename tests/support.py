"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from salesgap.sources.table import StoredTable

_TEXT, _NUMBER, _MOMENT = pa.string(), pa.float64(), pa.timestamp("us")
_REPORT_FIELDS = {
    "product_id": _TEXT,
    "seller_name": _TEXT,
    "buy_box_percent": _NUMBER,
    "period": _TEXT,
    "anchor": _NUMBER,
    "lost_sales": _NUMBER,
    "flag": _NUMBER,
    "report_run_date": _TEXT,
}
SCHEMAS = {
    "sales_history": pa.schema(
        {"product_id": _TEXT, "week": _TEXT, "period": _TEXT, "sales": _NUMBER}
    ),
    "buy_box": pa.schema(
        {
            "product_code": _TEXT,
            "buy_box_winning_seller": _TEXT,
            "observed_buy_box": _NUMBER,
            "period": _TEXT,
            "marketplace": _TEXT,
            "reporting_range": _TEXT,
            "loaded_at": _MOMENT,
        }
    ),
    "published_report": pa.schema(_REPORT_FIELDS),
    "report_batches": pa.schema({"batch_id": pa.int64(), **_REPORT_FIELDS}),
    "run_requests": pa.schema(
        {"request_id": pa.int64(), "received_at": _MOMENT, "body": _TEXT}
    ),
}

WEEK = "2025-03-30"
LATEST_SNAPSHOT_WEEK = "2025-04-06"
OWN_SELLER = "Brand Storefront"
LOADED_AT = datetime(2025, 4, 1, 8)


def sunday(weeks_after: int) -> date:
    """Return the Sunday ``weeks_after`` weeks after the reporting week."""
    return date.fromisoformat(WEEK) + timedelta(weeks=weeks_after)


def sales_row(product, period, sales, week=LATEST_SNAPSHOT_WEEK) -> tuple:
    return product, week, period and str(period), sales


def weekly_sales_rows(
    product, values: Sequence, last: int = 0, week=LATEST_SNAPSHOT_WEEK
) -> list[tuple]:
    """Build one sales row per value on consecutive Sundays, ending on ``sunday(last)``."""
    return [
        sales_row(product, sunday(last - len(values) + 1 + i), value, week)
        for i, value in enumerate(values)
    ]


def share(
    product,
    seller,
    percent,
    period=WEEK,
    marketplace="Main",
    reporting_range="Weekly",
    loaded=LOADED_AT,
) -> tuple:
    return (
        product,
        seller,
        percent,
        period and str(period),
        marketplace,
        reporting_range,
        loaded,
    )


def report_row(
    product,
    seller,
    period=WEEK,
    lost=50.0,
    percent=50.0,
    anchor=100.0,
    flag=0.0,
    run="2025-04-02",
) -> tuple:
    return product, seller, percent, period and str(period), anchor, lost, flag, run


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_input_file(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"load-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    """Return a key that compares non-numeric values first, so floating-point error rarely changes the order."""
    numeric = [value for value in row if isinstance(value, (int, float))]
    non_numeric = [
        "" if isinstance(value, (int, float)) else repr(value) for value in row
    ]
    return non_numeric, [
        math.inf if math.isnan(value) else float(f"{value:.9g}") for value in numeric
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, (int, float)) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match within floating-point tolerance, counting duplicates and ignoring order."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match those of a DuckDB query over the same inputs."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_rows_equal(actual, expected)


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_commit(table_name: str, after: int = 0, committed: bool = False):
    """Allow ``after`` writes to the table, then raise ``Stopped`` before the next commit (after it if ``committed``)."""
    original_commit, write_count = StoredTable.commit, 0

    def commit_or_stop(table, *staged, **kwargs):
        nonlocal write_count
        is_target_write = any(staged) and table.path.endswith(f"/{table_name}")
        should_stop = is_target_write and write_count == after
        write_count += is_target_write
        if committed or not should_stop:
            original_commit(table, *staged, **kwargs)
        if should_stop:
            raise Stopped

    with mock.patch.object(StoredTable, "commit", commit_or_stop):
        yield
