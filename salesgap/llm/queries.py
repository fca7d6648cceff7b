"""Run the corpus operators on the tables in an input directory, with digests for comparing runs.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from salesgap.llm.chat import (
    MAX_TURNS,
    format_conversations,
    find_long_conversations,
    decode_conversations,
)
from salesgap.llm.convnet import ByteConvNet
from salesgap.llm.exact_dedup import find_duplicate_groups
from salesgap.llm.jaccard import find_near_duplicate_groups
from salesgap.llm.line_dedup import drop_repeated_lines
from salesgap.llm.neighbours import nearest_neighbours
from salesgap.llm.packing import pack_mixture
from salesgap.llm.quality import THRESHOLD, fit_quality_model, score_quality
from salesgap.llm.secret_scan import BASE_RULES, find_secrets
from salesgap.llm.segmentation import sample_segmentations
from salesgap.llm.tasks import Batches, Columns, map_batches
from salesgap.llm.token_files import read_token_files, write_token_files
from salesgap.llm.tokens import vocabulary_file
from salesgap.session import output_path
from salesgap.sources.inputs import read_input

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 <=> 1"
_CONVERSATION_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
                           formatted_chars long"""


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ByteConvNet:
    """Train the quality classifier on two thirds of ``labels``, holding out the rest for evaluation."""
    return fit_quality_model(
        docs, read_input(spark, data_dir, "labels").filter(f"NOT ({_IS_HELD_OUT})")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted class and a holdout flag."""
    docs = read_input(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(spark, docs, data_dir)).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def conversation_digests(
    conversations: DataFrame,
    tokenizer_dir: str | None = None,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format conversations, decode them from token ids and loss mask, and hash each one's turns and loss text."""

    def iter_digests(batches: Batches) -> Iterator[tuple]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            turns_hash = sha256()
            loss_hash = sha256()
            num_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in conv_parts:
                turns_hash.update(
                    "".join(
                        f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                    ).encode()
                )
                loss_hash.update(part["loss_text"].encode())
                num_turns += len(part["turns"])
                loss_chars += len(part["loss_text"])
                formatted_chars += part["formatted_chars"]
            yield conv_id, num_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def iter_digest_batches(batches: Batches) -> Iterator[Columns]:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, 10_000)):
            yield map(list, zip(*batch_rows))

    tokenizer_file = vocabulary_file(BYTE_VOCABULARY, tokenizer_dir)
    decoded = decode_conversations(
        format_conversations(conversations, tokenizer_file, max_turns), tokenizer_file
    )
    if not find_long_conversations(conversations, max_turns).isEmpty():
        # Partial SHA-256 digests cannot be merged, so hash the parts of a long conversation in order in one partition.
        decoded = decoded.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(decoded, iter_digest_batches, _CONVERSATION_DIGESTS_SCHEMA)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with their scores and a round-trip check."""
    return sample_segmentations(
        read_input(spark, data_dir, "documents"),
        vocabulary_file(PIECE_MODEL, tokenizer_dir),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ``<output_dir>/token_ids``, read them back, and return each document's offset and checksum."""
    token_dir = output_path(spark, output_dir, "token_ids")
    write_token_files(
        read_input(spark, data_dir, "documents"),
        token_dir,
        vocabulary_file(BYTE_VOCABULARY, tokenizer_dir),
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts and digest for the base rules, plus all ``spans`` as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_secrets(read_input(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in BASE_RULES
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.rule < {len(BASE_RULES)})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's original line count, number of duplicate lines dropped, and digest of the remaining text."""
    deduplicated = drop_repeated_lines(read_input(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical document and shared digest of its exact-duplicate group."""
    groups = find_duplicate_groups(read_input(spark, data_dir, "documents"))
    return groups.selectExpr("* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into windows matching the corpus's source mixture, and checksum each piece's token ids."""
    return pack_mixture(
        docs, vocabulary_file(WORD_VOCABULARY, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece after packing into 4096-token windows."""
    return pack_with_checksums(
        read_input(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by ``every``."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter(col("vec_id") % every == 0), embeddings)


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_input(spark, data_dir, "documents"))
