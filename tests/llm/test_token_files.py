import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import settings as search
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from salesgap.llm import pfor, queries
from salesgap.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from salesgap.llm.token_files import TokenFile, read_token_files, write_token_files
from salesgap.llm.tokens import Encoder, load_encoder, vocabulary_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    reference_token_ids,
    prose,
    unpack_token_ids,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "́",
    "'s",
    "'",
    "a",
    "É",
    "Σ",
    "1",
    ".",
]
FRAGMENTS += ["\r", "\x0b", "'ll", "<|endoftext|>", " İs", " word", " ΟΔΟΣ"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@search(deadline=None, max_examples=300)
@example(texts=["ends in white space\n\n", "next"])
@example(texts=["lower case splits İstanbul into three words"])
@given(texts=st.lists(st.none() | TEXTS, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = load_encoder(vocabulary_file(name))
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("remembered_words", [1, 7, 4096])
def test_word_cache_handles_collisions_and_oversized_words(remembered_words):
    encoder = Encoder(vocabulary_file(BYTE_VOCABULARY), remembered_words)
    texts = [
        char * length + suffix
        for char in ("a", "\x00", "ж")
        for length in range(36)
        for suffix in ("", "b")
    ]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
            assert token_ids.tolist() == reference_token_ids(BYTE_VOCABULARY, text)


def test_full_word_cache_admits_new_words():
    encoder = Encoder(vocabulary_file(BYTE_VOCABULARY), remembered_words=64)
    encoder.encode(pa.array([prose(0, 5000)]))
    with mock.patch.object(encoder, "tokenizer", wraps=encoder.tokenizer) as tokenizer:
        for _ in range(3):
            assert encoder.encode(pa.array(["слово"]))[
                0
            ].tolist() == reference_token_ids(BYTE_VOCABULARY, "слово")
    assert tokenizer.encode_batch_fast.call_count == 1


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(f"{tmp_path}/other.json")
    encoder = Encoder(f"{tmp_path}/other.json")
    assert not encoder.by_word
    assert (
        encoder.encode(pa.array(["one two"]))[0].tolist()
        == tokenizer.encode("one two").ids
    )


@search(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(length, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(length)
    bits = np.where(rng.random(length) < 0.07, outlier_bits, typical_bits)
    values = rng.integers(0, 2**bits, length, np.uint32)
    data, offsets = pfor.encode(values, percentile)
    assert pfor.decode(data, offsets[:-1])[:length].tolist() == values.tolist()


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] = 2**32 - 1
    data, _ = pfor.encode(values)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE)[0].tolist() == (
        1_000_000,
        3,
        2,
        4,
    )
    assert len(data) == 7 + 3 * 16 + 2 * (1 + 4)


def test_stored_token_ids_match_reference_tokenizer(spark, small_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*reference_token_ids(BYTE_VOCABULARY, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(queries.stored_token_ids(spark, small_dir).collect()) == sort_rows(
        expected
    )


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        f"{tmp_path}/ids",
        vocabulary_file(BYTE_VOCABULARY),
    )
    rows = sorted(
        read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [-7, 1, 2, 3, 4, 5, 5, 6, 6, 2**62, None]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows]
    )[:-1].tolist()
    expected = (
        (doc_id, [*reference_token_ids(BYTE_VOCABULARY, text), 2])
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in rows
    ) == sort_rows(expected)


def test_files_roll_over_and_support_random_access_and_orphans_are_ignored(
    spark, settings, tmp_path
):
    text = prose(1, 50_000)
    output_dir = tmp_path / "ids"
    docs_df = documents(spark, [(i, text) for i in range(10)])
    ids = [*reference_token_ids(BYTE_VOCABULARY, text), 2]
    with settings({"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df,
            str(output_dir),
            vocabulary_file(BYTE_VOCABULARY),
            tokens_per_file=1000,
        )
    first_path, _ = sorted(output_dir.glob("*.pfor"))
    with first_path.open("rb") as file:
        assert (
            TokenFile(file).read(len(ids) + 1000, len(ids) + 1300).tolist()
            == ids[1000:1300]
        )

    orphan_path = output_dir / "tokens-9999999-00000.pfor"
    orphan_path.write_bytes(first_path.read_bytes()[:-5])
    with orphan_path.open("rb") as file, pytest.raises(ValueError, match="cut off"):
        TokenFile(file)
    rows = read_token_files(spark, str(output_dir)).select("doc_id", "start").collect()
    assert sort_rows(rows) == [(i, i * len(ids)) for i in range(10)]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), vocabulary_file(BYTE_VOCABULARY))


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/ids", vocabulary_file(BYTE_VOCABULARY)
    )
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
