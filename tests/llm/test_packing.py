import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from salesgap.llm import queries
from salesgap.llm.packing import CREDIT_UNIT, RoundRobin, assemble_windows, pack_mixture
from salesgap.llm.queries import WORD_VOCABULARY
from salesgap.llm.tokens import vocabulary_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    reference_token_ids,
    prose,
    unpack_token_ids,
)

MIXED_SOURCE_DOCS = [
    (i, prose(i, 20 + i % 90), ["web", "web", "web", "code", "books", "code"][i % 6])
    for i in range(120)
]


def pack(spark, rows, **options):
    return pack_mixture(
        documents(spark, rows), vocabulary_file(WORD_VOCABULARY), **options
    )


def count_window_tokens_by_source(pieces, window_size: int) -> list[Counter]:
    """Count tokens by source per window, asserting that windows have no gaps and all but the last are full."""
    mixtures = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == mixtures[piece.sequence_id].total() and piece.length > 0
        mixtures[piece.sequence_id][piece.source] += piece.length
    assert list(mixtures) == list(range(len(mixtures)))
    *full_sizes, last_size = (mixture.total() for mixture in mixtures.values())
    assert set(full_sizes) <= {window_size} and last_size <= window_size
    return list(mixtures.values())


@search(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.floats(0.001, 1)), min_size=1, max_size=5
    ),
    st.integers(1, 64),
)
def test_schedule_matches_sequential_deficit_round_robin(queues, window_size):
    sizes, weights = (dict(enumerate(column)) for column in zip(*queues))
    schedule = RoundRobin(sizes, weights, window_size)
    pending = dict(sizes)
    deficits = Counter()
    expected_positions = defaultdict(list)
    for window_index in range(schedule.windows):
        free_slots = capacity = min(window_size, sum(pending.values()))
        later_queues = list(schedule.turns)
        for queue, (share, _, _) in schedule.turns.items():
            later_queues.remove(queue)
            deficits[queue] += free_slots * share
            min_required = free_slots - sum(pending[other] for other in later_queues)
            allocated = min(
                max(deficits[queue] // CREDIT_UNIT, min_required), pending[queue]
            )
            expected_positions[queue] += [
                (window_index, capacity - free_slots + i) for i in range(allocated)
            ]
            deficits[queue] -= allocated * CREDIT_UNIT
            pending[queue] -= allocated
            free_slots -= allocated
        assert free_slots == 0
    for queue, size in sizes.items():
        for start in (0, size // 2):
            _, windows, offsets = schedule.cut(queue, np.arange(start, size + 1))
            assert list(zip(windows, offsets)) == expected_positions[queue][start:]


def test_each_packed_window_matches_corpus_source_proportions(spark, small_dir):
    totals = Counter()
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        totals[row["source"]] += (
            len(reference_token_ids(WORD_VOCABULARY, row["text"])) + 1
        )
    mixtures = count_window_tokens_by_source(
        queries.packed_pieces(spark, small_dir).collect(), 4096
    )
    assert sum(mixtures, Counter()) == totals
    # A queue's error is bounded by its own deficit (under one token) plus its share of earlier queues' deficits.
    tolerance = 1 + math.log(len(totals))
    for mixture in mixtures:
        assert all(
            abs(mixture[source] - mixture.total() * n / totals.total()) < tolerance
            for source, n in totals.items()
        )


def test_target_shares_hold_until_queue_is_exhausted(spark):
    pieces = pack(
        spark,
        MIXED_SOURCE_DOCS,
        window=100,
        shares={"web": 0.2, "code": 0.3, "books": 0.5},
    ).collect()
    mixtures = count_window_tokens_by_source(pieces, 100)
    exhausted_at = next(i for i, mixture in enumerate(mixtures) if not mixture["books"])
    assert exhausted_at > 20
    assert all(
        mixture == pytest.approx({"web": 20, "code": 30, "books": 50}, abs=1)
        for mixture in mixtures[: exhausted_at - 1]
    )
    assert mixtures[exhausted_at] == pytest.approx({"web": 40, "code": 60}, abs=1)


def test_packing_is_independent_of_partition_count(spark, settings):
    results = []
    for partitions in ("1", "7"):
        overrides = {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(overrides):
            results.append(
                sort_rows(pack(spark, MIXED_SOURCE_DOCS, window=64).collect())
            )
    assert results[0] == results[1]


def test_shared_queue_packs_each_edge_case_token_exactly_once(spark):
    pieces = pack(spark, EDGE_CASE_ROWS, window=512, max_queues=1).collect()
    count_window_tokens_by_source(pieces, 512)
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    encoded = (
        (doc_id, [*reference_token_ids(WORD_VOCABULARY, text), 2])
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert packed == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0)])
def test_partial_window_is_padded_unless_length_is_power_of_two(spark, words, padding):
    text = "a " * words
    windows = (
        assemble_windows(pack(spark, [(1, text)], window=8), window=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert unpack_token_ids(b"".join(row.ids for row in windows)) == [
        *reference_token_ids(WORD_VOCABULARY, text),
        2,
        *[9] * padding,
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(spark, []).collect() == []
