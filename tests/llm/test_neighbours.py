import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesgap.llm import queries
from salesgap.llm.binary_codes import BinaryQuantizer, HammingBall, MultiIndex
from salesgap.llm.neighbours import nearest_neighbours
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours, vectors: np.ndarray, query_ids) -> float:
    """Verify every cosine score and return recall@5 against exact search. IDs are row indices into ``vectors``."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(neighbours) == 5 * len(query_ids)
    assert all(
        row.score
        == pytest.approx(normalized[row.query_id] @ normalized[row.vec_id], abs=1e-12)
        for row in neighbours
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-normalized @ normalized[query_id])[1:6]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


def test_probing_finds_exactly_the_codes_within_each_hamming_radius():
    codes = np.random.default_rng(0).integers(0, 2**8, (3000, 4), np.uint16)
    index = MultiIndex(codes, 8)
    for step in (1, 3):
        ball = HammingBall(index, codes[step])
        matches = []
        distances = np.bitwise_count(codes ^ codes[step]).sum(axis=1)
        for radius in range(0, 33, step):
            matches += ball.widen(radius)[0].tolist()
            assert sorted(matches) == np.flatnonzero(distances <= radius).tolist()
    assert len(index.probe(codes[0], -1, 3)) < 100


def test_learned_rotation_fits_better_than_random_rotation():
    rng = np.random.default_rng(0)
    rotated_vertices = (
        rng.choice([-1.0, 1.0], (2000, 8)) @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
    )
    planes = BinaryQuantizer.fit(rotated_vertices, 1, 8, seed=1).planes
    assert planes.T @ planes == pytest.approx(np.eye(8))
    assert (
        np.abs(rotated_vertices @ planes).mean()
        > np.abs(rotated_vertices).mean() + 0.03
    )


def test_query_meets_recall_target(spark, medium_dir):
    vectors = np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            queries.embedding_neighbours(spark, medium_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0.3, 100])
def test_recall_over_many_shards_and_blocks_with_and_without_clusters(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 48))[np.arange(6000) % 60] + spread * rng.normal(
        size=(6000, 48)
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(6000), "embedding": vectors.tolist()})
    )
    neighbours = nearest_neighbours(
        df.filter("vec_id < 1100"), df, shard_values=48_000
    ).collect()
    assert recall(neighbours, vectors, range(1100)) >= 0.95


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-1e-300, 0.0]),
    ] + [(5, [3.0, 4.0])] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])], SCHEMA
    )
    df = df.selectExpr("*", "1 AS shard", "2 AS block", "3 AS score")
    neighbours = nearest_neighbours(df.filter("vec_id = 1 OR vec_id >= 10"), df)
    assert_rows_equal(
        neighbours, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 5, 0.6), (1, 4, 4, -1.0)]
    )


def test_duplicate_vectors_return_smallest_ids(spark):
    df = spark.range(5000).selectExpr(
        "id AS vec_id", "array(0.1F, 0.7F, 0.3F) AS embedding"
    )
    neighbours = (
        nearest_neighbours(df.filter("vec_id = 2"), df).orderBy("rank").collect()
    )
    assert [row.vec_id for row in neighbours] == [0, 1, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
