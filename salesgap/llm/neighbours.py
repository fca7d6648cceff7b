"""Approximate nearest neighbours by cosine similarity, using multi-index hashing and exact reranking.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew.
Each pair of query block and shard is searched in one task, which returns only its top k per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, size, xxhash64

from salesgap.functions import exprs
from salesgap.llm.binary_codes import BinaryQuantizer, HammingBall, MultiIndex
from salesgap.llm.tasks import ship_library, shuffle_partitions

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
                AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# Split tables with few shards further, down to this shard size, so that they still use several cores.
_FEW_SHARDS, _SMALL_SHARD = 6, 2048


class _Vectors:
    """Double-precision vectors, each scaled by a power of two. This is exact and prevents overflow when squaring."""

    def __init__(self, table: pa.Table):
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )
        self.ids = table["vec_id"].to_numpy()
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1], out=values
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def _search(
    queries: _Vectors,
    shard: _Vectors,
    quantizer: BinaryQuantizer,
    k: int,
    margin: float,
) -> list[dict]:
    index = MultiIndex(quantizer.encode(shard.units()), quantizer.substring_bits)
    results = []
    for query_id, query, norm, code in zip(
        queries.ids, queries.values, queries.norms, quantizer.encode(queries.units())
    ):
        ball, top_k, target_radius = HammingBall(index, code), [], index.bits
        while ball.radius < target_radius:
            rows, distances = ball.widen(min(target_radius, ball.radius + len(code)))
            ids, scores = shard.ids[rows], (shard.values[rows] * query).sum(axis=1) / (
                shard.norms[rows] * norm
            )
            top_indices = [
                i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
            ]
            top_k = sorted(
                [
                    *top_k,
                    *zip(
                        -scores[top_indices], ids[top_indices], distances[top_indices]
                    ),
                ]
            )[:k]
            if len(top_k) == k:
                max_distance = max(distance for _, _, distance in top_k)
                stddev = math.sqrt(
                    max(max_distance * (1 - max_distance / index.bits), 1)
                )
                target_radius = min(
                    index.bits, math.ceil(max_distance + margin * stddev)
                )
        results += [
            {"query_id": query_id, "vec_id": vec_id, "score": -neg_score}
            for neg_score, vec_id, _ in top_k
        ]
    return results


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _IS_VALID_VECTOR
    )


def _partition_and_replicate(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate by id, hash each id into ``bucket_col``, and replicate each row for every ``replica_col`` value."""
    deduplicated = vectors.groupBy("vec_id").agg(*exprs("min(embedding) AS embedding"))
    replicated = deduplicated.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {bucket_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )
    # Fix the partition count: Spark sizes partitions by bytes, which is a poor estimate of the search cost.
    return replicated.repartition(shuffle_partitions(vectors), "shard", "block")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    code_bits: int = 256,
    margin: float = 1.25,
    max_training_rows: int = 10_000,
    shard_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact cosine ``score``. A query never matches its own id, and ties go to the
    smaller id. Rows are dropped if their id or vector is null, or the vector is zero, has a null or
    non-finite component, or differs from the most common dimension. Duplicate ids keep their
    lexicographically smallest vector.

    Args:
        code_bits: Minimum binary code length. Each substring has about log2(rows per shard) bits.
        margin: The search radius grows until it exceeds the largest Hamming distance in the top ``k`` by
            this many standard deviations. All candidates within it are reranked. Higher values improve recall.
        max_training_rows: Maximum sample size for training the quantizer. All rows are still indexed.
        shard_values: Average number of vector components per shard and per query block.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    ship_library(vectors.sparkSession)
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimension"))
        .count()
    )
    dimension, num_rows = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (0, 0)
    queries, vectors = (
        _filter_valid_vectors(df).filter(f"size(embedding) = {dimension}")
        for df in (queries, vectors)
    )
    num_blocks = math.ceil(queries.count() * dimension / shard_values)
    if not num_blocks:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    num_shards = max(
        math.ceil(num_rows * dimension / shard_values),
        min(_FEW_SHARDS, math.ceil(num_rows / _SMALL_SHARD)),
    )
    substring_bits = min(max(round(math.log2(num_rows / num_shards)), 8), 16)
    sample = (
        vectors.orderBy(xxhash64(lit(seed), "vec_id", "embedding"))
        .limit(max_training_rows)
        .toArrow()
    )
    quantizer = BinaryQuantizer.fit(
        _Vectors(sample).units(),
        math.ceil(code_bits / substring_bits),
        substring_bits,
        seed,
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            _search(_Vectors(block), _Vectors(shard), quantizer, k, margin)
            if len(block) and len(shard)
            else []
        )
        return pa.Table.from_pylist(
            results,
            pa.schema({"query_id": "int64", "vec_id": "int64", "score": "float64"}),
        )

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    vector_groups = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    shard_top_k = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return shard_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )
