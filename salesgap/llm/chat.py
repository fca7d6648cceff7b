"""Chat templating and tokenization for supervised fine-tuning.

Each turn's content is wrapped in opening and closing control tokens::

    [SYS]be brief[/SYS][INST]hello[/INST][REPLY]hi</s>[ROLE]tool[TEXT]42[/ROLE]

Each content segment is encoded separately and control tokens are inserted as ids beyond the vocabulary,
so content cannot produce a control token and no token spans a turn boundary. Control strings within
content, including already escaped ones, are escaped with a backslash after their first character.
Escaping is reversible and keeps the decoded text unambiguous too.

Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text becomes an empty
string, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salesgap.functions import exprs
from salesgap.llm.arrays import from_lists, lengths_to_offsets, run_offsets, to_lists
from salesgap.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    materialize_step,
)
from salesgap.llm.tokens import load_encoder
from salesgap.operators.ordering import with_running_total
from salesgap.operators.skew import lookup_join

LOSS_ROLE = "assistant"
MAX_TURNS = 4096

# Delimiters for the known roles, then the fallback for other roles. Token ids are assigned in this order.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    LOSS_ROLE: ("[REPLY]", "</s>"),
}
_ROLE, _TEXT, _END = "[ROLE]", "[TEXT]", "[/ROLE]"
CONTROL_STRINGS = (
    *(marker for markers in _ROLE_DELIMITERS.values() for marker in markers),
    _ROLE,
    _TEXT,
    _END,
)

_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
# Match the position after the first character of a control string, at any level of escaping.
_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(marker[0])})(?=\\*{re.escape(marker[1:])})"
    for marker in CONTROL_STRINGS
)
_PLAIN = re.compile(rf"([\[<])(?:{_ESCAPE_POSITION_PATTERN})")
_ESCAPED = re.compile(rf"([\[<])(?:{_ESCAPE_POSITION_PATTERN})\\")

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def escape(content: str) -> str:
    return _PLAIN.sub(r"\1\\", content)


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"\1", content)


def _turn_segments(role: str, text: str) -> list[tuple[str, str]]:
    """Split a turn into (control string, escaped content) pairs."""
    if role in _ROLE_DELIMITERS:
        opening, closing = _ROLE_DELIMITERS[role]
        return [(opening, escape(text)), (closing, "")]
    return [(_ROLE, escape(role)), (_TEXT, escape(text)), (_END, "")]


def _encode_conversations(
    conversations: list[list[dict]], tokenizer_file: str
) -> Columns:
    encoder = load_encoder(tokenizer_file)
    segments_by_row = [
        [segment for turn in turns for segment in _turn_segments(**turn)]
        for turns in conversations
    ]
    markers, contents = zip(
        *(segment for segments in segments_by_row for segment in segments)
    )
    control_indices = np.array([CONTROL_STRINGS.index(marker) for marker in markers])
    content_ids, offsets = encoder.encode(pa.array(contents, pa.string()))
    ids = np.insert(
        content_ids.astype(np.int32),
        offsets[:-1],
        encoder.tokenizer.get_vocab_size() + control_indices,
    )

    # The loss mask excludes a reply's opening token but includes its closing token, so the model learns to stop.
    segment_offsets = lengths_to_offsets(np.diff(offsets) + 1)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    for marker, delta in zip(_ROLE_DELIMITERS[LOSS_ROLE], (1, -1)):
        mask_deltas[
            segment_offsets[:-1][control_indices == CONTROL_STRINGS.index(marker)] + 1
        ] = delta
    row_offsets = segment_offsets[
        lengths_to_offsets([len(segments) for segments in segments_by_row])
    ]
    texts = [
        "".join(marker + content for marker, content in segments)
        for segments in segments_by_row
    ]
    return (
        to_lists(ids, row_offsets),
        to_lists(np.cumsum(mask_deltas[:-1]) > 0, row_offsets),
        texts,
    )


def _batch_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES))


def find_long_conversations(
    conversations: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Return the ``conv_id`` of every conversation that exceeds ``max_turns`` and must be split into parts."""
    turn_counts = (
        conversations.selectExpr("bigint(conv_id) AS conv_id")
        .groupBy("conv_id")
        .count()
    )
    return turn_counts.filter(f"count > {max_turns}").select("conv_id")


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column. Turns of long conversations are numbered across tasks, so no task collects them all."""
    single_part = turns.selectExpr("*", "0L AS part")
    long_ids = materialize_step(find_long_conversations(turns, max_turns))
    if long_ids.isEmpty():
        return single_part
    numbered = with_running_total(
        lookup_join(turns, long_ids, ["conv_id"], "left_semi"),
        "1",
        ["said"],
        ["conv_id"],
    )
    multi_part = numbered.selectExpr(
        *turns.columns, f"(running_total - 1) DIV {max_turns} AS part"
    )
    return lookup_join(single_part, long_ids, ["conv_id"], "left_anti").unionByName(
        multi_part
    )


def format_conversations(
    conversations: DataFrame, tokenizer_file: str, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Build each conversation's ``ids``, ``loss_mask`` and ``text`` from rows of conv_id, turn, role and text.

    The loss mask covers each assistant turn's content and closing token. Conversations with more than
    ``max_turns`` turns are split into multiple rows, numbered by ``part`` from 0. Decoding the ids
    requires a lossless tokenizer, such as a byte-level one.
    """

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_start, row_end in _batch_bounds(batch["size"].to_numpy()):
                rows = batch[row_start:row_end]
                yield rows["conv_id"], rows["part"], *_encode_conversations(
                    rows["turns"].to_pylist(), tokenizer_file
                )

    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        """struct(turn IS NULL AS is_last, bigint(turn) AS turn, coalesce(role, '') AS role, coalesce(text, '') AS text)
           AS said""",
    )
    grouped_turns = _assign_parts(turns, max_turns).groupBy("conv_id", "part")
    sorted_turns = grouped_turns.agg(
        *exprs(
            "transform(sort_array(collect_list(said)), said -> struct(said.role, said.text)) AS turns",
            "sum(octet_length(said.text) + 16) AS size",
        )
    )
    schema = (
        "conv_id long, part long, ids array<int>, loss_mask array<boolean>, text string"
    )
    return map_batches(sorted_turns, encode_batches, schema)


def _decode_segments(
    ids: np.ndarray, tokenizer: Tokenizer, first_control_id: int
) -> tuple[list[str], list[str]]:
    """Return the control strings in ``ids`` and the unescaped content before, between and after them."""
    control_positions = np.flatnonzero(ids >= first_control_id).tolist()
    id_list = ids.tolist()
    spans = [
        id_list[previous + 1 : end]
        for previous, end in pairwise([-1, *control_positions, len(ids)])
    ]
    contents = [
        unescape(tokenizer.decode(span, skip_special_tokens=False)) if span else ""
        for span in spans
    ]
    return [
        CONTROL_STRINGS[id_list[position] - first_control_id]
        for position in control_positions
    ], contents


def decode_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Invert ``format_conversations`` using only the token ids and loss mask, preserving row order.

    Each output row has ``turns``, ``loss_text`` (text covered by the mask) and ``formatted_chars`` (text length).
    """

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        tokenizer = load_encoder(tokenizer_file).tokenizer
        first_control_id = tokenizer.get_vocab_size()
        for batch in batches:
            for row_start, row_end in _batch_bounds(
                batch["formatted_chars"].to_numpy()
            ):
                rows = batch[row_start:row_end]
                turns = []
                loss_texts = []
                ids, offsets = from_lists(rows["ids"])
                ids = ids.to_numpy()
                mask = rows["loss_mask"].flatten().to_numpy(zero_copy_only=False)
                for start, stop in pairwise(offsets):
                    markers, contents = _decode_segments(
                        ids[start:stop], tokenizer, first_control_id
                    )
                    opening_indices = (
                        i
                        for i, marker in enumerate(markers)
                        if marker == _TEXT or marker in _ROLE_BY_OPENING_DELIMITER
                    )
                    turns.append(
                        [
                            (
                                _ROLE_BY_OPENING_DELIMITER.get(markers[i], contents[i]),
                                contents[i + 1],
                            )
                            for i in opening_indices
                        ]
                    )
                    _, loss_contents = _decode_segments(
                        ids[start:stop][mask[start:stop]], tokenizer, first_control_id
                    )
                    loss_texts.append("".join(loss_contents))
                yield rows["conv_id"], rows["part"], turns, loss_texts, rows[
                    "formatted_chars"
                ]

    projected = formatted.selectExpr(
        "conv_id", "part", "ids", "loss_mask", "bigint(length(text)) AS formatted_chars"
    )
    return map_batches(
        projected,
        decode_batches,
        f"conv_id long, part long, turns {_TURNS_SCHEMA}, loss_text string, formatted_chars long",
    )
