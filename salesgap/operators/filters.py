"""Filtering without predicate pushdown."""

from pyspark.sql import DataFrame


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Spark pushes a regular filter down and evaluates those columns again for the predicate.
    Expressing the filter as an explode of zero or one elements prevents the pushdown.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")
