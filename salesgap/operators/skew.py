"""Skew-aware partitioning, aggregation and join operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from salesgap.functions import exprs

SAMPLE_FRACTION = 0.01
# A key is hot if it fills this fraction of an average shuffle partition and has at least MIN_SAMPLED_ROWS in the sample.
HOT_PARTITION_SHARE = 0.5
MIN_SAMPLED_ROWS = 10
BLOCK_ROWS = 512
# Target rows per task. Aggregating and sorting this many rows uses a few hundred megabytes.
TASK_ROWS = 500_000


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_default_parallelism(rows: DataFrame, tasks: int) -> bool:
    """Return whether a default shuffle yields at least ``tasks`` partitions. AQE may coalesce to one per core."""
    return tasks <= min(
        _get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def estimate_partitions(rows: DataFrame) -> int:
    """Return the partitions needed at ``TASK_ROWS`` rows each. Triggers a count, so call before expensive parsing."""
    return math.ceil(rows.count() / TASK_ROWS)


def _sample_key_counts(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.selectExpr(key)
        .sample(fraction=SAMPLE_FRACTION, seed=1)
        .groupBy(key)
        .count()
    )


def _get_hot_key_threshold(rows: DataFrame, sample_size: int) -> float:
    return max(
        MIN_SAMPLED_ROWS,
        HOT_PARTITION_SHARE * sample_size / _get_shuffle_partitions(rows),
    )


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Sample the ``key`` column and return whether any key has too many rows for one task.

    This is only used to choose between equivalent plans, so sampling error does not affect results.
    """
    key_counts = _sample_key_counts(rows, key)
    max_count, sample_size = key_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    return max_count >= _get_hot_key_threshold(rows, sample_size)


def reduce_hot_keys(
    rows: DataFrame, key: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` only to rows with hot keys. There are at most two hot keys per shuffle partition."""
    key_counts = _sample_key_counts(rows, key)
    (sample_size,) = key_counts.selectExpr("coalesce(sum(count), 0)").first()
    hot_keys = [
        row[key]
        for row in key_counts.filter(
            col("count") >= _get_hot_key_threshold(rows, sample_size)
        ).collect()
    ]
    is_hot = col(key).isin(hot_keys).eqNullSafe(True)
    return rows.filter(~is_hot).unionByName(reduce_fn(rows.filter(is_hot)))


def spread(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Hash-partition by ``keys`` into at least ``tasks`` partitions.

    AQE never adds partitions for an aggregation, and coalesces them by compressed size, which is much
    smaller than their in-memory size. The partition count is therefore left to Spark only when safe.
    """
    # AQE only coalesces when no partition count is given. At one partition per core, coalescing would leave cores idle.
    shuffle_partitions = _get_shuffle_partitions(rows)
    if (
        shuffle_partitions > rows.sparkSession.sparkContext.defaultParallelism
        and _fits_default_parallelism(rows, tasks)
    ):
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, shuffle_partitions), *keys)


def repartition_unless_skewed(
    rows: DataFrame, key: str, hot: bool, tasks: int = 1
) -> DataFrame:
    """Repartition by ``key`` with ``spread`` so downstream aggregations and windows that include it avoid a shuffle.

    If ``hot`` is true, return the input unchanged. Each downstream aggregation then partially
    aggregates before its own shuffle, which moves more data but never overloads a task.
    """
    return rows if hot else spread(rows, [key], tasks)


def range_partition_unless_skewed(
    rows: DataFrame, keys: Sequence[str], hot: bool, tasks: int
) -> DataFrame:
    """Range-partition by ``keys`` so an aggregation and a write partitioned by the first key share one shuffle.

    If ``hot`` is true, return the input unchanged, as in ``repartition_unless_skewed``.
    """
    if hot:
        return rows
    return (
        rows.repartitionByRange(*keys)
        if _fits_default_parallelism(rows, tasks)
        else rows.repartitionByRange(tasks, *keys)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    tasks: int = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew join optimization requires both sides to read directly from a shuffle, which is not
    the case for a plain join to an aggregate on the same keys. The null-safe condition forces a
    separate shuffle for the join. Two lookups on the same keys would share it, so combine them first.

    If ``tasks`` exceeds Spark's default and no key is hot, both sides are repartitioned into at least that many partitions.
    """
    if not _fits_default_parallelism(rows, tasks):
        # Struct equality is null-safe for its fields. Cast both sides to the same type to avoid another shuffle.
        join_key = struct(*keys).cast(rows.select(*keys).schema.simpleString())
        left, right = (
            side.withColumn("_lookup_key", join_key) for side in (rows, lookup)
        )
        if not has_hot_key(left, "_lookup_key"):
            left, right = (
                spread(side, ["_lookup_key"], tasks)
                for side in (left, right.drop(*keys))
            )
            return left.join(right, "_lookup_key", how).drop("_lookup_key")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    hot: bool = True,
) -> DataFrame:
    """Add the named group-level aggregates to each row.

    By default they are computed separately and joined back, so no task holds an entire group. A window
    is cheaper, but is only used when the caller has checked for skew and passes ``hot=False``.
    """
    if not hot:
        over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
        return rows.selectExpr(
            "*",
            *(
                f"{agg_expr} {over_clause} AS {name}"
                for name, agg_expr in aggregates.items()
            ),
        )
    aggregated = rows.groupBy(*keys).agg(
        *exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in aggregates.items()))
    )
    return lookup_join(rows, aggregated, keys)


def match_sides(
    rows: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS, tasks: int = 1
) -> DataFrame:
    """Return the Cartesian product of the non-null ``left`` and ``right`` values within each key.

    The input must include ``left_rows`` and ``right_rows``, upper bounds on each side's row count for
    the key. Each side is hashed into blocks of about ``block_rows`` distinct values, and each pair of
    blocks forms a tile with its own shuffle key. A hot key is therefore distributed across the cluster
    in arrays of bounded size, while a small key fits in a single tile and is not replicated.
    Tiles are shuffled into at least ``tasks`` partitions.
    """

    def block_count_expr(side: str) -> str:
        return f"int(ceil({side}_rows / {block_rows}))"

    stacked = rows.selectExpr(
        *keys,
        f"""stack(2, left, NULL, {block_count_expr("left")}, {block_count_expr("right")}, NULL, right, {block_count_expr("right")}, {block_count_expr("left")})
            AS (left, right, own_blocks, other_blocks)""",
    ).filter("(left IS NOT NULL OR right IS NOT NULL) AND other_blocks > 0")
    replicated = stacked.selectExpr(
        "*",
        "pmod(hash(left, right), own_blocks) AS own",
        "explode(sequence(0, other_blocks - 1)) AS other",
    )
    tile_assignments = replicated.selectExpr(
        *keys,
        "left",
        "right",
        "nvl2(left, own, other) AS tile_row",
        "nvl2(left, other, own) AS tile_column",
    )
    tile_keys = [*keys, "tile_row", "tile_column"]
    # Set the partition count explicitly: AQE sizes partitions by input, which is a poor estimate of the exploded output.
    tiles = (
        tile_assignments.repartition(
            max(tasks, _get_shuffle_partitions(rows)), *tile_keys
        )
        .groupBy(*tile_keys)
        .agg(*exprs("collect_list(left) AS lefts", "collect_list(right) AS rights"))
    )
    return tiles.selectExpr("explode(lefts) AS left", "rights").selectExpr(
        "left", "explode(rights) AS right"
    )
