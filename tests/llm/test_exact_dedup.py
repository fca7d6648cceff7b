from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesgap.llm import queries, queries_sql
from salesgap.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    find_heavy_hitters,
)
from salesgap.llm.frequent import MisraGries
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, query_documents
from tests.support import assert_rows_equal


@given(st.lists(st.lists(st.integers(0, 12))), st.integers(1, 6))
def test_misra_gries_respects_capacity_and_error_bound(batches, capacity):
    sketch = MisraGries(capacity)
    exact_counts = Counter(key for batch in batches for key in batch)
    for batch in batches:
        sketch.add(np.array(batch, np.int64))
    estimates = dict(zip(sketch.keys, sketch.counts))
    assert len(estimates) <= capacity
    assert all(
        0 <= count - estimates.get(key, 0) <= exact_counts.total() / (capacity + 1)
        for key, count in exact_counts.items()
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_rows_equal(
        queries.exact_copies(spark, medium_dir),
        query_documents(medium_dir, queries_sql.EXACT_DUPLICATES),
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = spark.range(1, 3001, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, id) AS digest", "id AS claim"
    )
    assert sort_rows(find_heavy_hitters(digests, counters=8).collect()) == [
        (0, 1000, 3)
    ]


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_edge_cases_and_ties_give_same_groups_for_any_sketch_capacity(spark, counters):
    duplicates = [(100 + i, "same text") for i in range(8)]
    duplicates += [(201, "sa me  text"), (200, "same\n text "), (None, " same  text")]
    docs = documents(spark, EDGE_CASE_ROWS + duplicates + [(300, "Same text")])
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (4, 6, 6, None, -7, 2**62, 300)
    ]
    empty_text_group = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    duplicate_group = [(doc_id, 200, 11, doc_id == 200) for doc_id, _ in duplicates]
    expected = [
        *singletons,
        *empty_text_group,
        *duplicate_group,
        (5, 5, 2, True),
        (5, 5, 2, False),
    ]
    assert sort_rows(
        find_duplicate_groups(docs, counters).drop("digest").collect()
    ) == sort_rows(expected)

    deduplicated = drop_exact_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    expected_retained = [
        (doc_id, "extra") for doc_id, _, _, is_retained in expected if is_retained
    ]
    assert sort_rows(deduplicated.select("doc_id", "digest").collect()) == sort_rows(
        expected_retained
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
