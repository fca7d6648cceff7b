"""Change detection between consecutive sales snapshots, and snapshot compaction."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, DoubleType, StringType

from salesgap.functions import exprs
from salesgap.functions.dates import date_literal, month_start
from salesgap.operators.filters import filter_without_pushdown
from salesgap.operators.snapshots import (
    clean_snapshots,
    snapshot_weeks,
    parse_snapshots,
)
from salesgap.session import output_path
from salesgap.sources.inputs import read_sales_history
from salesgap.sources.schemas import build_schema
from salesgap.sources.table import StoredTable, overwrite_table

# Each window partition has one row per snapshot that contains the (product_id, period) key.
_KEY_HISTORY_WINDOW = "PARTITION BY product_id, period ORDER BY week"

_MONTH = month_start("period")
_LAST_KNOWN_SALES_SCHEMA = build_schema(
    product_id=StringType(),
    period=DateType(),
    sales=DoubleType(),
    source_week=DateType(),
    first_week=DateType(),
    last_week=DateType(),
)


def _with_adjacent_snapshots(sales_history: DataFrame) -> DataFrame:
    """Return the cleaned rows with columns for comparing each key against the previous and next snapshots."""
    weeks = snapshot_weeks(sales_history)
    weeks_array = f"CAST(array({', '.join(map(date_literal, weeks))}) AS ARRAY<DATE>)"
    cleaned = filter_without_pushdown(
        clean_snapshots(sales_history, weeks), "period IS NOT NULL"
    )
    with_adjacent_weeks = cleaned.selectExpr(
        "*",
        f"get({weeks_array}, int(array_position({weeks_array}, week)) - 2) AS previous_week",
        f"get({weeks_array}, int(array_position({weeks_array}, week))) AS next_week",
    )
    return with_adjacent_weeks.selectExpr(
        "*",
        f"coalesce(lag(week) OVER ({_KEY_HISTORY_WINDOW}) = previous_week, false) AS in_previous",
        f"coalesce(lead(week) OVER ({_KEY_HISTORY_WINDOW}) = next_week, false) AS in_next",
        f"lag(sales) OVER ({_KEY_HISTORY_WINDOW}) AS earlier_sales",
        f"lead(sales) OVER ({_KEY_HISTORY_WINDOW}) AS later_sales",
    )


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows each snapshot added, removed or revised, to identify the affected report weeks.

    One row per snapshot, product and period that differs from the previous snapshot. The comparison is
    null-safe.
    """
    classified = _with_adjacent_snapshots(
        read_sales_history(spark, data_dir)
    ).selectExpr(
        "*",
        """CASE WHEN previous_week IS NOT NULL AND NOT in_previous THEN 'added'
                WHEN in_previous AND NOT (sales <=> earlier_sales) THEN 'revised' END AS on_arrival""",
        "CASE WHEN next_week IS NOT NULL AND NOT in_next THEN 'removed' END AS afterwards",
    )
    changes = classified.filter(
        "on_arrival IS NOT NULL OR afterwards IS NOT NULL"
    ).selectExpr(
        """stack(2, week, product_id, period, previous_week, on_arrival, if(in_previous, earlier_sales, NULL), sales,
                    next_week, product_id, period, week, afterwards, sales, NULL)
           AS (week, product_id, period, previous_week, change, old_sales, new_sales)"""
    )
    return changes.filter("change IS NOT NULL")


def sales_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the snapshots into an SCD Type 2 table at ``<output_dir>/sales_versions``.

    To restore any snapshot, select the versions with ``valid_from`` on or before its date and
    ``valid_to`` null or after it.
    """
    version_start = (
        "CASE WHEN NOT (in_previous AND sales <=> earlier_sales) THEN week END"
    )
    with_valid_from = _with_adjacent_snapshots(
        read_sales_history(spark, data_dir)
    ).selectExpr(
        "*", f"max({version_start}) OVER ({_KEY_HISTORY_WINDOW}) AS valid_from"
    )
    versions = with_valid_from.filter(
        "NOT (in_next AND sales <=> later_sales)"
    ).selectExpr("product_id", "period", "valid_from", "next_week AS valid_to", "sales")
    return overwrite_table(versions, output_path(spark, output_dir, "sales_versions"))


def _merge_last_known_sales(df: DataFrame, week: date) -> DataFrame:
    """Merge stored rows and the snapshot for ``week`` into one row per key, keeping the latest non-null sales."""
    is_incoming = f"source_week = {date_literal(week)}"
    return df.groupBy("product_id", "period").agg(
        *exprs(
            f"""if(max(source_week) = {date_literal(week)},
                   max(sales) FILTER (WHERE {is_incoming}), max(sales) FILTER (WHERE NOT {is_incoming})) AS sales""",
            "max(source_week) AS source_week",
            "min(first_week) AS first_week",
            "max(last_week) AS last_week",
        )
    )


def _get_dated_snapshot_rows(
    sales_history: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    return filter_without_pushdown(
        parse_snapshots(sales_history, weeks), "period IS NOT NULL"
    )


def _compute_snapshot_digests(sales_history: DataFrame) -> dict[date, dict[str, str]]:
    """Compute a digest per snapshot and sales month. The date range bounds the number of rows collected."""
    digest_expr = "concat(count(*), '/', sum(CAST(xxhash64(product_id, period, sales) AS DECIMAL(20))))"
    grouped = _get_dated_snapshot_rows(
        sales_history, snapshot_weeks(sales_history)
    ).groupBy("week", *exprs(f"string({_MONTH})"))
    digests = defaultdict(dict)
    for week, month, digest in sorted(grouped.agg(*exprs(digest_expr)).collect()):
        digests[week][month] = digest
    return digests


def sales_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clear_superseded: bool = False,
) -> DataFrame:
    """Upsert the snapshots, one at a time, into ``<output_dir>/last_known_sales``. No key is ever deleted.

    The table is partitioned by month and stores a digest per snapshot and month in its metadata, so a
    restart skips completed work and late-arriving data rewrites only the affected partitions.
    ``clear_superseded`` deletes the intermediate files that this run wrote and then replaced.
    """
    sales_history = read_sales_history(spark, data_dir)
    path = output_path(spark, output_dir, "last_known_sales")
    table = StoredTable(spark, path, _LAST_KNOWN_SALES_SCHEMA, _MONTH, clear_superseded)
    for week, digests in _compute_snapshot_digests(sales_history).items():
        changed_months = [
            month
            for month, digest in digests.items()
            if table.notes.get(f"{week} on {month}") != digest
        ]
        if not changed_months:
            continue
        updates = _get_dated_snapshot_rows(sales_history, [week]).filter(
            expr(f"string({_MONTH})").isin(changed_months)
        )
        incoming = updates.selectExpr(
            "* EXCEPT (week)",
            "nvl2(sales, week, NULL) AS source_week",
            "week AS first_week",
            "week AS last_week",
        )
        merged = _merge_last_known_sales(
            table.read(changed_months).unionByName(incoming), week
        )
        table.replace(
            merged,
            changed_months,
            {f"{week} on {month}": digests[month] for month in changed_months},
        )
    return table.read()
