"""Tests comparing the generic operators with brute-force results on inputs that exercise their large-data code paths."""

import random
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from salesgap.operators.components import connected_components
from salesgap.operators.ordering import with_running_total
from salesgap.operators.overlap import find_overlapping_sellers
from salesgap.operators.skew import match_sides
from salesgap.session import materialize
from tests.support import assert_rows_equal


def test_skew_join_emits_each_pair_once_and_spreads_hot_key_across_partitions(spark):
    sizes = {"crowded": (50, 70), "small": (2, 1), "one-sided": (3, 0)}
    rows = [
        (key, f"{key} {n}" if n < left else None, n if n < right else None, left, right)
        for key, (left, right) in sizes.items()
        for n in range(max(left, right))
    ]
    schema = "key string, left string, right int, left_rows int, right_rows int"
    joined_df = match_sides(spark.createDataFrame(rows, schema), ["key"], block_rows=8)
    assert_rows_equal(
        joined_df,
        [
            (f"{key} {a}", b)
            for key, size in sizes.items()
            for a, b in product(*map(range, size))
        ],
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 50 * 70 / 3


def test_running_totals_span_range_partitions_and_reset_per_group(spark, settings):
    rng = random.Random(1)
    values_by_group = {
        group: [rng.randint(-5, 20) for _ in range(size)]
        for group, size in [("a", 400), (None, 90)]
    }
    df = spark.createDataFrame(
        [
            (group, -n, value)
            for group, values in values_by_group.items()
            for n, value in enumerate(values)
        ],
        "g string, n int, value int",
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_running_total(df, "value", [desc("n")], within=["g"]).drop(
            "value"
        )
    expected = [
        (group, -n, total, sum(values))
        for group, values in values_by_group.items()
        for n, total in enumerate(accumulate(values))
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_overlaps_are_exact_with_skewed_products(spark, min_shared):
    rng = random.Random(min_shared)
    items_by_seller = {
        f"s{n:02}": {
            "everywhere",
            *(str(int(rng.paretovariate(0.6))) for _ in range(n % 13)),
        }
        for n in range(70)
    }
    rows = [
        (seller, item) for seller, items in items_by_seller.items() for item in items
    ]
    df = spark.createDataFrame(rows, ["seller_name", "product_id"])
    expected = [
        (
            a,
            b,
            len(items_a),
            len(items_b),
            len(items_a & items_b),
            len(items_a & items_b) / len(items_a | items_b),
        )
        for (a, items_a), (b, items_b) in combinations(items_by_seller.items(), 2)
        if len(items_a & items_b) >= min_shared
    ]
    assert expected
    assert_rows_equal(find_overlapping_sellers(materialize(df), min_shared), expected)
    similar_pairs = [pair for pair in expected if pair[-1] >= 0.4]
    assert 0 < len(similar_pairs) < len(expected)
    assert_rows_equal(
        find_overlapping_sellers(materialize(df), min_shared, min_overlap=0.4),
        similar_pairs,
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(1).sample(range(300), 300)
    cycle_edges = [(501, 502), (502, 500), (500, 501), (501, 500)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((450, n) for n in range(400, 450)),
        *cycle_edges,
    ]
    expected = [
        (n, root)
        for root, end in [(0, 300), (400, 451), (500, 503)]
        for n in range(root + 1, end)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )
