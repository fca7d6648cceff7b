"""Global running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from salesgap.operators.skew import lookup_join
from salesgap.session import materialize


def with_running_total(
    df: DataFrame,
    value_expr: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_expr``, and ``grand_total``.

    Rows are range-partitioned by the sort key. Each partition is summed independently, then offset by
    the total of the preceding partitions. ``order_by`` must have no ties. ``within`` resets the totals
    per group and is intended for a few large groups, such as weeks.
    """
    # Range boundaries are sampled, so materialize to ensure both branches see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).selectExpr(
            "*", f"{value_expr} AS _value", "spark_partition_id() AS _range"
        )
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    # One row per shuffle partition and group, regardless of input size.
    offsets_df = (
        partitioned_df.groupBy(*within, "_range")
        .agg(expr("sum(_value) AS _subtotal"))
        .selectExpr(
            *within,
            "_range",
            f"sum(_subtotal) OVER ({partition_clause} ORDER BY _range) - _subtotal AS _offset",
            f"sum(_subtotal) OVER ({partition_clause}) AS grand_total",
        )
    )
    running_window = (
        Window.partitionBy(*within, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = partitioned_df.withColumn(
        "_so_far", F.sum("_value").over(running_window)
    )
    joined_df = lookup_join(partial_sums_df, broadcast(offsets_df), [*within, "_range"])
    return joined_df.selectExpr(
        *df.columns, "_offset + _so_far AS running_total", "grand_total"
    )
