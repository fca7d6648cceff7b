"""SQL expressions for date parsing and week arithmetic. Each week is identified by its Sunday."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

# Validate the format first: Spark's cast also accepts "2025", surrounding whitespace and trailing characters.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIME_PATTERN = r"(?:[ T]\d{2}:\d{2}:\d{2})?"
_MIDNIGHT_PATTERN = r"(?:[ T]00:00:00)?"
_MIDNIGHT_SUFFIXES = ("", " 00:00:00", "T00:00:00")


def _is_date_or_timestamp(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] in ("date", "timestamp", "timestamp_ntz")


def _parse(column: str, pattern: str, type_name: str) -> str:
    return rf"CASE WHEN {column} RLIKE r'\A{pattern}\z' THEN try_cast(string({column}) AS {type_name}) END"


def parse_date(df: DataFrame, column: str) -> str:
    """Parse the column as a date. Strings must be year-month-day (zero padding optional); others become null."""
    return (
        f"CAST({column} AS DATE)"
        if _is_date_or_timestamp(df, column)
        else _parse(column, _DATE_PATTERN, "DATE")
    )


def parse_timestamp(df: DataFrame, column: str) -> str:
    """Parse the column as TIMESTAMP_NTZ. Strings must be a date, optionally followed by a space or T and HH:MM:SS."""
    if _is_date_or_timestamp(df, column):
        return f"CAST({column} AS TIMESTAMP_NTZ)"
    return _parse(column, _DATE_PATTERN + _TIME_PATTERN, "TIMESTAMP_NTZ")


def parse_midnight_date(df: DataFrame, column: str) -> str:
    """Parse the column as a date, returning null if it has a time component other than midnight."""
    if _is_date_or_timestamp(df, column):
        return f"CASE WHEN {column} = CAST({column} AS DATE) THEN CAST({column} AS DATE) END"
    return _parse(column, _DATE_PATTERN + _MIDNIGHT_PATTERN, "DATE")


def _is_in(column: str, literals: Iterable[str]) -> str:
    in_list = ", ".join(sorted(set(literals)))
    return f"{column} IN ({in_list})" if in_list else "false"


def _date_string_literals(
    dates: Iterable[date], suffixes: Iterable[str] = ("",)
) -> list[str]:
    return [
        f"'{day.year:04}-{day.month:0{month_width}}-{day.day:0{day_width}}{suffix}'"
        for day in dates
        for month_width in (1, 2)
        for day_width in (1, 2)
        for suffix in suffixes
    ]


def is_date_in(df: DataFrame, column: str, dates: Iterable[date]) -> str:
    """Build a predicate that is true where ``parse_date`` yields one of ``dates``.

    Strings are compared with every accepted format of those dates instead of being parsed, which
    enables predicate pushdown, partition pruning and row group skipping.
    """
    if _is_date_or_timestamp(df, column):
        return _is_in(f"CAST({column} AS DATE)", map(date_literal, dates))
    return _is_in(column, _date_string_literals(dates))


def is_midnight_in(df: DataFrame, column: str, dates: Iterable[date]) -> str:
    """Check whether ``parse_midnight_date`` yields one of ``dates``. Supports pushdown like ``is_date_in``."""
    if _is_date_or_timestamp(df, column):
        return _is_in(column, map(date_literal, dates))
    return _is_in(column, _date_string_literals(dates, _MIDNIGHT_SUFFIXES))


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def format_iso_date(day: str) -> str:
    """Format a date as ``YYYY-MM-DD``."""
    return f"CAST({day} AS STRING)"


def month_start(day: str) -> str:
    return f"trunc({day}, 'month')"


def is_sunday(day: str) -> str:
    return f"(dayofweek({day}) = 1)"


def sunday_on_or_after(day: str) -> str:
    return f"next_day(date_sub({day}, 1), 'SUN')"


def sunday_on_or_before(day: str) -> str:
    return f"date_sub({day}, dayofweek({day}) - 1)"


def add_weeks(day: str, weeks: str | int) -> str:
    return f"date_add({day}, 7 * ({weeks}))"


def weeks_between(start: str, end: str) -> str:
    """Count the whole weeks from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"int(datediff({end}, {start}) DIV 7)"
