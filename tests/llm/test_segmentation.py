import math
import struct
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from salesgap.llm import queries
from salesgap.llm.lattice import PieceModel
from salesgap.llm.segmentation import decode_pieces, sample_segmentations
from salesgap.llm.tokens import vocabulary_file
from salesgap.sources.inputs import read_input
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, prose


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_file(queries.PIECE_MODEL)


def all_segmentations(model_file: str, text: str, alpha: float) -> dict[tuple, float]:
    """Return the probability of each segmentation of ``text``. All its characters must be in the vocabulary."""
    processor = SentencePieceProcessor(model_file=model_file)
    log_weights = PieceModel(model_file, alpha).log_weights

    def segment(suffix: str) -> list[tuple]:
        if not suffix:
            return [()]
        splits = (
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        return [
            (piece_id, *ids)
            for piece_id, tail in splits
            if piece_id != processor.unk_id()
            for ids in segment(tail)
        ]

    weights = {
        ids: math.exp(log_weights[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with synthetic pieces and byte fallback in the protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback_field = b"\x98\x02\x01"
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    return b"".join(pieces) + encode_field(2, byte_fallback_field)


@pytest.mark.parametrize("text", ["abab ba", "ab 漢ab"])
def test_unigram_segmentations_and_probabilities_match_sentencepiece(
    spark, tmp_path, text
):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        unigram_model(
            {"▁": -2.25, "a": -1.5, "b": -1.75, "ab": -2.5, "ba": -3.125, "▁a": -2.75}
        )
    )
    processor = SentencePieceProcessor(model_file=str(path))
    weights = {
        tuple(ids): math.exp(sum(map(processor.get_score, ids)))
        for ids in processor.nbest_encode_as_ids(text, 100)
    }
    rows = sample_segmentations(
        documents(spark, [(1, text)]), str(path), samples=100
    ).collect()
    assert 1 < len(rows) == len(weights) < 100
    expected_probs = {
        ids: weight / sum(weights.values()) for ids, weight in weights.items()
    }
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected_probs
    )


def test_excess_sample_count_returns_each_segmentation_once(spark, model_file):
    true_probs = all_segmentations(model_file, "there is", 1.0)
    rows = sample_segmentations(
        documents(spark, [(1, "there is")]), model_file, len(true_probs) + 5
    ).collect()
    assert len(rows) == len(true_probs) > 50
    assert {tuple(row.ids): row.log_prob for row in rows} == pytest.approx(
        {ids: math.log(p) for ids, p in true_probs.items()}
    )
    assert [row.perturbed for row in rows] == sorted(
        (row.perturbed for row in rows), reverse=True
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(spark, model_file):
    n_trials = 20_000
    true_probs = all_segmentations(model_file, "an it", 0.1)
    docs_df = spark.range(n_trials).selectExpr("id AS doc_id", "'an it' AS text")
    counts, estimates = Counter(), Counter()
    for row in (
        sample_segmentations(docs_df, model_file, samples=3, alpha=0.1)
        .toArrow()
        .to_pylist()
    ):
        counts[row["sample"], tuple(row["ids"])] += 1
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / n_trials
        )
    for ids, prob in true_probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for first_ids, p in true_probs.items()
            if first_ids != ids
        )
        for sample, expected in ((1, prob), (2, second_draw_prob)):
            assert counts[sample, ids] == pytest.approx(
                n_trials * expected, abs=4.5 * math.sqrt(n_trials * expected)
            )
    assert estimates == pytest.approx(true_probs, abs=0.01)


def test_samples_depend_on_doc_id_and_seed_but_not_other_rows(spark, model_file):
    def collect_samples(rows, seed=0):
        sampled = sample_segmentations(
            documents(spark, rows), model_file, seed=seed
        ).collect()
        return {(row.doc_id, row.sample): row.ids for row in sampled}

    text = prose(1, 100)
    batch_samples = collect_samples(
        [*((i, prose(i, 30)) for i in range(3, 60)), (1, text), (2, text)]
    )
    assert collect_samples([(1, text)]).items() <= batch_samples.items()
    assert batch_samples[1, 1] not in (
        batch_samples[2, 1],
        collect_samples([(1, text)], seed=1)[1, 1],
    )


def test_query_returns_distinct_samples_decodable_by_sentencepiece(
    spark, small_dir, model_file
):
    processor = SentencePieceProcessor(model_file=model_file)
    samples_by_doc = defaultdict(set)
    texts = dict(
        read_input(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.sampled_segmentations(spark, small_dir).collect():
        assert row.round_trip and processor.decode(row.ids) == texts[row.doc_id]
        assert -math.inf < row.log_inclusion <= 0
        samples_by_doc[row.doc_id].add(tuple(row.ids))
    assert {
        doc_id: len(samples) for doc_id, samples in samples_by_doc.items()
    } == dict.fromkeys(texts, 2)


def test_edge_case_rows_round_trip(spark, model_file):
    decoded = decode_pieces(
        sample_segmentations(documents(spark, EDGE_CASE_ROWS), model_file), model_file
    ).collect()
    assert all(row.round_trip for row in decoded)
    first_samples = ((row.doc_id, row.text) for row in decoded if row.sample == 1)
    assert sort_rows(first_samples) == sort_rows(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert [(row.ids, row.log_prob) for row in decoded if row.doc_id == 1] == [([], 0)]


def test_empty_input_returns_no_rows(spark, model_file):
    assert sample_segmentations(documents(spark, []), model_file).collect() == []
