"""Append-only revision logs, where a higher revision replaces all rows for a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from salesgap.functions import exprs
from salesgap.operators.skew import lookup_join

# Table metadata entry that identifies a revision log and names its key column.
REVISION_KEY_NOTE = "revised by"


def with_revision_fields(schema: StructType) -> StructType:
    return StructType(
        [
            *schema.fields,
            StructField("revision", LongType()),
            StructField("is_marker", BooleanType()),
        ]
    )


def to_revision_entries(
    df: DataFrame, revision: int, keys_df: DataFrame | None = None
) -> DataFrame:
    """Convert ``df`` to revision log entries.

    Each key in ``keys_df`` gets a tombstone marker that supersedes its earlier rows, even if it has no new rows.
    """
    entries_df = df.selectExpr("*", f"{revision}L AS revision", "false AS is_marker")
    if keys_df is None:
        return entries_df
    markers_df = keys_df.selectExpr(
        "*", f"{revision}L AS revision", "true AS is_marker"
    )
    return entries_df.unionByName(markers_df, allowMissingColumns=True)


def get_current_rows(log_df: DataFrame, key: str) -> DataFrame:
    """Return the rows not superseded by a tombstone marker. Only the markers are aggregated."""
    latest_df = (
        log_df.filter("is_marker").groupBy(key).agg(*exprs("max(revision) AS latest"))
    )
    joined_df = lookup_join(log_df.filter("NOT is_marker"), latest_df, [key])
    return joined_df.filter("latest IS NULL OR revision = latest").drop(
        "revision", "is_marker", "latest"
    )
