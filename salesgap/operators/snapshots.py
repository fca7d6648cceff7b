"""Typing and cleaning the sales history, which is a pile of full snapshots dated by ``week``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesgap.functions import exprs
from salesgap.functions.dates import date_literal, is_date_in, is_sunday, parse_date
from salesgap.functions.measures import parse_measure
from salesgap.operators.filters import filter_without_pushdown
from salesgap.operators.skew import (
    repartition_unless_skewed,
    has_hot_key,
    reduce_hot_keys,
    estimate_partitions,
)
from salesgap.operators.strict import require_parseable, require_unique
from salesgap.parameters import RunParameters
from salesgap.sources.schemas import SALES_HISTORY_SCHEMA, require_columns


def select_sales_columns(sales_history: DataFrame) -> DataFrame:
    """The four required columns, as stored."""
    return require_columns(sales_history, SALES_HISTORY_SCHEMA.names, "sales_history")


def parse_sales(sales_history: DataFrame) -> DataFrame:
    """Every row with a text id, two dates and double sales. What cannot be read becomes null."""
    rows = select_sales_columns(sales_history)
    return rows.selectExpr(
        "CAST(product_id AS STRING) AS product_id",
        f"{parse_date(rows, 'week')} AS week",
        f"{parse_date(rows, 'period')} AS period",
        f"{parse_measure('sales')} AS sales",
    )


def snapshot_weeks(sales_history: DataFrame) -> list[date]:
    """The dates of all snapshots, oldest first. This scans one column and parses only its distinct values."""
    spellings = select_sales_columns(sales_history).selectExpr("week").distinct()
    weeks = filter_without_pushdown(
        spellings.selectExpr(f"{parse_date(spellings, 'week')} AS week"),
        "week IS NOT NULL",
    )
    return sorted({week for (week,) in weeks.collect()})


def filter_snapshots(sales_history: DataFrame, weeks: Iterable[date]) -> DataFrame:
    """The stored rows of the given snapshots. The scan skips the others."""
    rows = select_sales_columns(sales_history)
    return rows.filter(is_date_in(rows, "week", weeks))


def parse_snapshots(sales_history: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """The typed rows of the given snapshots that name a product, repeats included."""
    rows = parse_sales(filter_snapshots(sales_history, weeks)).filter(
        "product_id IS NOT NULL"
    )
    return (
        rows.withColumn("week", expr(date_literal(weeks[0])))
        if len(weeks) == 1
        else rows
    )


def merge_repeated_sales(sales: DataFrame) -> DataFrame:
    """One row per snapshot, product and period, keeping the greatest sales.

    Afterwards a product has at most one row per snapshot and day, which bounds every later per-product step.
    """
    return sales.groupBy("product_id", "week", "period").agg(
        *exprs("max(sales) AS sales")
    )


def clean_snapshots(
    sales_history: DataFrame, weeks: Sequence[date], hot: bool | None = None
) -> DataFrame:
    """The given snapshots, typed, with one row per snapshot, product and period. Pass ``hot`` if it is known.

    A product's rows lie together, in as many partitions as the number of rows calls for.
    """
    rows = parse_snapshots(sales_history, weeks)
    hot = has_hot_key(rows, "product_id") if hot is None else hot
    if hot:
        rows = reduce_hot_keys(rows, "product_id", merge_repeated_sales)
    tasks = estimate_partitions(filter_snapshots(sales_history, weeks))
    return merge_repeated_sales(
        repartition_unless_skewed(rows, "product_id", hot=False, tasks=tasks)
    )


def get_latest_snapshot(sales_history: DataFrame, run: RunParameters) -> DataFrame:
    """The newest snapshot of the whole table, cleaned. Products found only in older ones are absent.

    In a strict run, an unreadable date anywhere or a repeated key in that snapshot raises ``DirtyInputError``.
    """
    newest = [run.snapshot] if run.snapshot else snapshot_weeks(sales_history)[-1:]
    if run.strict:
        require_parseable_dates(sales_history)
        require_unique(
            parse_snapshots(sales_history, newest),
            ["product_id", "period"],
            "sales_history",
        )
    return clean_snapshots(sales_history, newest, run.hot_product)


def require_parseable_dates(sales_history: DataFrame) -> None:
    """Raise ``DirtyInputError`` if a snapshot date or a period is present but unreadable."""
    rows = select_sales_columns(sales_history)
    require_parseable(
        rows,
        {column: expr(parse_date(rows, column)) for column in ("week", "period")},
        "sales_history",
    )


def filter_observed_sales(snapshot: DataFrame) -> DataFrame:
    """The Sundays on which a cleaned snapshot really knows a product's sales."""
    return snapshot.filter(f"{is_sunday('period')} AND sales IS NOT NULL").drop("week")
