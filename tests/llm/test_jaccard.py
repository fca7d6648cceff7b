import random
from dataclasses import replace
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesgap.llm import jaccard, queries, queries_sql, shingles
from salesgap.llm.arrays import lengths_to_offsets
from salesgap.llm.bloom import BloomFilter
from salesgap.llm.jaccard import (
    JoinOptions,
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from salesgap.llm.set_join import SetJoin
from salesgap.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    query_documents,
    prose,
)
from tests.support import assert_rows_equal

SMALL_TASK_OPTIONS = JoinOptions(shard_shingles=2000, block_sets=8)


def reference_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        if words
        else frozenset()
    )


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def make_near_duplicate_rows():
    """Generate a cluster near the threshold, a transitive chain, exact duplicates, and pairs at and below the threshold."""
    rng = random.Random(3)
    base_words = prose(0, 90).split()
    texts = []
    for _ in range(200):
        words = list(base_words)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = [rng.choice("abc")]
        texts.append(" ".join(words))
    texts += [make_numbered_words(start, start + 44) for start in range(0, 100, 5)] + [
        make_numbered_words(500, 530)
    ] * 70
    texts += [
        make_numbered_words(500, 531),
        make_numbered_words(1000, 1044),
        make_numbered_words(1000, 1034),
    ]
    texts += [make_numbered_words(2000, 2044), make_numbered_words(2000, 2033)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def reference_similar_pairs(rows, threshold=0.75):
    sets = {doc_id: reference_shingles(text) for doc_id, text in rows}
    pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [pair for pair in pairs if pair[2] >= threshold]


def make_set_join(sets, threshold=Fraction(3, 4)):
    sizes = np.array([len(members) for members in sets])
    return SetJoin(
        np.concatenate([sorted(members) for members in sets]),
        lengths_to_offsets(sizes),
        sizes,
        threshold,
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbé É\t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts):
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    hash_sets = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert np.diff(offsets).tolist() == [
        len(reference_shingles(text)) for text in texts
    ]
    assert [len(hash_set & hash_sets[0]) for hash_set in hash_sets] == [
        len(reference_shingles(text) & reference_shingles(texts[0])) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_local_set_join_matches_brute_force(sets, threshold_tenths):
    results = list(make_set_join(sets, Fraction(threshold_tenths, 10)).answers())
    assert sorted(i for i, _, _ in results) == list(range(len(sets)))
    for i, matches, overlaps in results:
        all_overlaps = {
            j: len(sets[i] & other) for j, other in enumerate(sets) if j != i
        }
        expected = {
            j: n
            for j, n in all_overlaps.items()
            if 10 * n >= threshold_tenths * len(sets[i] | sets[j])
        }
        assert dict(zip(matches, overlaps)) == expected


def test_set_join_applies_positional_filter_and_skips_redundant_probes():
    late_overlap_set = {0, 1, 10, *range(30, 35)}
    assert make_set_join([set(range(10, 18)), late_overlap_set]).candidates(
        0
    ).tolist() == [0]
    cluster_join = make_set_join([{i, *range(100, 120)} for i in range(50)])
    with mock.patch.object(
        cluster_join, "candidates", wraps=cluster_join.candidates
    ) as candidates_spy:
        assert all(len(matches) == 49 for _, matches, _ in cluster_join.answers())
    assert candidates_spy.call_count == 1


def test_query_matches_reference_sql(spark, medium_dir):
    assert_rows_equal(
        queries.near_copy_classes(spark, medium_dir),
        query_documents(medium_dir, queries_sql.NEAR_DUPLICATE_GROUPS),
    )


def test_groups_across_many_tiles_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id, _ in reference_similar_pairs(rows):
        groups |= dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
    expected = [
        (
            doc_id,
            len(reference_shingles(text)),
            min(groups[doc_id]),
            len(groups[doc_id]),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), SMALL_TASK_OPTIONS), expected
    )


@pytest.mark.parametrize("threshold", [0.125, 0.75, 0.9])
def test_pairs_across_many_tiles_match_brute_force(spark, threshold):
    rows = make_near_duplicate_rows()
    first_doc_by_shingles = {
        reference_shingles(text): (doc_id, text) for doc_id, text in reversed(rows)
    }
    pairs = find_similar_pairs(
        documents(spark, rows), replace(SMALL_TASK_OPTIONS, threshold=threshold)
    )
    assert_rows_equal(
        pairs, reference_similar_pairs(first_doc_by_shingles.values(), threshold)
    )


@pytest.mark.parametrize("filter_sets", [0, 100])
def test_only_candidate_sets_have_all_shingles_counted(spark, filter_sets):
    footer = make_numbered_words(0, 20)
    unrelated = [
        (i, f"{make_numbered_words(1000 * i, 1000 * i + 500)} {footer}")
        for i in range(1, 100)
    ]
    rows = [*unrelated, (100, unrelated[0][1] + " more"), (101, unrelated[1][1])]
    with mock.patch.object(
        shingles, "_shared_tokens", wraps=shingles._shared_tokens
    ) as shared_tokens_spy:
        groups = find_near_duplicate_groups(
            documents(spark, rows), JoinOptions(filter_sets=filter_sets)
        ).collect()
    assert {
        row.doc_id: row.component_id for row in groups if row.doc_id != row.component_id
    } == {100: 1, 101: 2}
    texts = shared_tokens_spy.call_args.args[0].toArrow()
    candidate_filter = shared_tokens_spy.call_args.args[1]
    assert set(
        texts["doc_id"].to_numpy()[candidate_filter.holds(texts["row_hash"].to_numpy())]
    ) == {1, 100}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id < 20000 AS is_given", "xxhash64(id) AS key"
    )
    is_inserted, keys = (column.to_numpy() for column in keys_df.toArrow().columns)
    might_contain = BloomFilter.of(keys_df.filter("is_given"), "key", 20_000).holds(
        keys
    )
    assert (
        might_contain[is_inserted].all() and might_contain[~is_inserted].mean() < 0.01
    )


def test_pair_at_threshold_is_retained_when_prefilter_samples_all_differing_shingles(
    spark,
):
    short_text = make_numbered_words(0, 13)
    shared_hashes = shingle_sets(pa.array([short_text]), 5)[0]

    def get_max_unshared_hash(text):
        return np.setdiff1d(shingle_sets(pa.array([text]), 5)[0], shared_hashes).max()

    long_text = min(
        (f"{short_text} x{i} y z" for i in range(1000)), key=get_max_unshared_hash
    )
    assert get_max_unshared_hash(long_text) < -(2**62)
    assert_rows_equal(
        find_similar_pairs(documents(spark, [(1, short_text), (2, long_text)])),
        [(1, 2, 0.75)],
    )


def test_shuffle_replication_is_bounded_for_near_duplicates_and_templated_pages(spark):
    near_duplicates = [(i, f"{make_numbered_words(0, 60)} own{i}") for i in range(3000)]
    templated = [
        (
            i,
            f"{make_numbered_words(100, 144)} {make_numbered_words(10 * i, 10 * i + 10)}",
        )
        for i in range(3000, 6000)
    ]
    with mock.patch.object(
        jaccard, "_join_tiles", wraps=jaccard._join_tiles
    ) as join_tiles_spy:
        groups = find_near_duplicate_groups(
            documents(spark, near_duplicates + templated), JoinOptions(block_sets=64)
        ).collect()
    assert {row.component_id for row in groups} == {0, *range(3000, 6000)}
    assert sum(
        row.host_blocks
        for call in join_tiles_spy.call_args_list
        for row in call.args[1].collect()
    ) < 3 * len(near_duplicates)


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[3][1]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, long_text[:-3000]),
            (21, "A  ROW without\nany id"),
            (22, "a b"),
            (23, "a b c"),
        ],
    )
    rows = find_near_duplicate_groups(docs).collect()
    expected = {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        20: 4,
        5: 5,
        6: 6,
        None: 21,
        21: 21,
        -7: -7,
        2**62: 2**62,
        22: 22,
        23: 23,
    }
    assert (
        len(rows) == 15 and {row.doc_id: row.component_id for row in rows} == expected
    )
    assert {row.doc_id: row.n_shingles for row in rows}.items() >= {
        1: 0,
        3: 0,
        22: 1,
        4: len(reference_shingles(long_text)),
    }.items()
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(
        docs.filter("doc_id <> 20").distinct().collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
