"""Data quality checks for strict mode, which fails on invalid input that normal runs tolerate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull


class DirtyInputError(ValueError):
    """Raised in strict mode when the input has an unparseable date or a duplicate key."""


def require_parseable(
    rows: DataFrame, parse_exprs: Mapping[str, Column], table_name: str
) -> None:
    """Raise ``DirtyInputError`` if a column's expression in ``parse_exprs`` returns null for a non-null value."""
    if rows.isStreaming:
        raise ValueError(
            "a stream cannot be strict, as one bad row would stop it for good"
        )
    is_unparseable = reduce(
        or_,
        (isnotnull(column) & parsed.isNull() for column, parsed in parse_exprs.items()),
    )
    invalid_row = rows.filter(is_unparseable).select(*parse_exprs).first()
    if invalid_row:
        raise DirtyInputError(
            f"{table_name} has an unreadable date, for example in {invalid_row.asDict()}"
        )


def require_unique(rows: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``DirtyInputError`` if the rows are not unique on ``keys``."""
    duplicate_key = (
        rows.groupBy(*keys).count().filter("count > 1").drop("count").first()
    )
    if duplicate_key:
        raise DirtyInputError(
            f"{table_name} has a repeated key, for example {duplicate_key.asDict()}"
        )
