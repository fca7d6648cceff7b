"""Batch text encoding with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesgap.llm.arrays import from_binary, lengths_to_offsets, mix64, to_binary

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
END_ID = 2

_WORD_CACHE_SIZE = 1 << 20
# Cache slot widths for a word's bytes and its token ids. The last element of each stores the length.
_WORD_ROOM, _ID_ROOM = 32, 16
_TEXTS_PER_CALL, _WORDS_PER_PHRASE = 256, 32
# The character that represents a space in byte-level vocabularies.
_SPACE = "Ġ"
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Tokenizer steps that never cross the boundaries found by ``_find_word_boundaries``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder`` (default ``$TOKENIZER_DIR``). The path must also exist on executors."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _component_steps(component, field: str) -> list[dict]:
    config = json.loads(component.__getstate__()) if component else {field: []}
    return config.get(field, [config])


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    splitter = next(
        iter(_component_steps(tokenizer.pre_tokenizer, "pretokenizers")), {}
    )
    keeps_spaces, drops_spaces = (
        splitter == splitter | supported for supported in _WORD_SPLITTERS
    )
    normalizers = _component_steps(tokenizer.normalizer, "normalizers")
    return (keeps_spaces and not normalizers) or (
        drops_spaces and all(x in _WORD_NORMALIZERS for x in normalizers)
    )


def _word_boundary_flags(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray] | None:
    """Return word-start and word-end flags indexed by token id, or None if a word could have neither marker."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    is_byte_level = (
        _component_steps(tokenizer.pre_tokenizer, "pretokenizers")[-1]["type"]
        == "ByteLevel"
    )
    if not is_byte_level or not all(
        byte + suffix in vocabulary for byte in ByteLevel.alphabet()
    ):
        return None
    starts_word, ends_word = np.zeros((2, max(vocabulary.values()) + 1), bool)
    if suffix:
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    else:
        starts_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE)
            ]
        ] = True
    return starts_word, ends_word


def _find_word_boundaries(data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where texts can be split without changing their ids, using ASCII rules only.

    Boundaries fall between a letter and a following non-letter, and before the last character of a whitespace
    run. There is also one after that character, unless it is a space, which belongs to the next word.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] - np.uint8(ord("\t")) < 5)
    )
    last_spaces = spaces[~_MAY_START_SPACE[data[spaces + 1]] & ~starts_text[spaces + 1]]
    is_boundary[last_spaces] = is_boundary[
        last_spaces[data[last_spaces] != ord(" ")] + 1
    ] = True
    return is_boundary


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Pad or truncate rows to ``width``. The last element stores the row's length, or ``width`` if it does not fit."""
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows


def _interleave_rows(
    mask: np.ndarray, true_rows: pa.Array, false_rows: pa.Array
) -> pa.Array:
    """Merge rows that were split by ``mask`` back into their original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_rows) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_rows, false_rows]).take(indices)


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for recently seen words.

    A new word evicts the entry in its hash slot, so the cache adapts when the source or language changes.
    Words are compared in full, and those too long for a slot are never cached.
    """

    def __init__(self, num_slots: int):
        self._words = np.zeros((num_slots, _WORD_ROOM // 8), np.uint64)
        self._ids = np.zeros((num_slots, _ID_ROOM), TOKEN_ID_DTYPE)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words`` as a binary column. Only cache misses are passed to ``encode``."""
        keys = _pad_rows(*from_binary(words), _WORD_ROOM).view(np.uint64)
        hashes = reduce(lambda acc, x: mix64(acc + x), keys.T, np.uint64(0))
        slots = (hashes % np.uint64(len(self._words))).astype(np.int64)
        is_hit = (self._words.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        entries = self._ids.take(slots[hits], axis=0)
        cached = to_binary(
            entries[np.arange(_ID_ROOM, dtype=TOKEN_ID_DTYPE) < entries[:, -1:]],
            lengths_to_offsets(entries[:, -1]),
        )
        encoded = encode(words.take(misses))
        self._remember(
            slots[misses],
            keys[misses],
            _pad_rows(*from_binary(encoded, TOKEN_ID_DTYPE), _ID_ROOM),
        )
        return _interleave_rows(is_hit, cached, encoded)

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _WORD_ROOM) & (ids[:, -1] < _ID_ROOM)
        )
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._words[unique_slots], self._ids[unique_slots] = (
            keys[cacheable[first_indices]],
            ids[cacheable[first_indices]],
        )


class Encoder:
    """Produces the same ids as ``tokenizers``, adding no special tokens and encoding their strings as plain text.

    Most words in a corpus are repeats. If the tokenizer is known to encode each word independently,
    texts are split into words and only cache misses are tokenized. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str, remembered_words: int = _WORD_CACHE_SIZE):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _encodes_word_by_word(self.tokenizer)
        self._marks = _word_boundary_flags(self.tokenizer) if self.by_word else None
        self._memory = _WordCache(remembered_words)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and row offsets, appending ``end_id`` to each text if given. Nulls are treated as empty."""
        data, offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.by_word:
            is_boundary[:-1] |= _find_word_boundaries(data, starts_text=is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        encoded = self._memory.ids_of(words.dictionary, self._encode_new)
        ids, word_offsets = from_binary(encoded.take(words.indices), TOKEN_ID_DTYPE)
        offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), lengths_to_offsets(
            np.diff(offsets) + 1
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        if not self._marks:
            return self._encode_each(texts)
        is_plain = np.array(
            [text[0] == " " and text[1:].isalpha() for text in texts], bool
        )
        plain_words = list(compress(texts, is_plain))
        other_words = list(compress(texts, ~is_plain))
        return _interleave_rows(
            is_plain,
            self._encode_as_phrases(plain_words),
            self._encode_each(other_words),
        )

    def _encode_as_phrases(self, words: list[str]) -> pa.Array:
        """Encode concatenated words and split the ids at word boundaries, as per-text overhead costs as much as a word."""
        phrases = [
            "".join(words[start : start + _WORDS_PER_PHRASE])
            for start in range(0, len(words), _WORDS_PER_PHRASE)
        ]
        ids, _ = from_binary(self._encode_each(phrases), TOKEN_ID_DTYPE)
        starts_word, ends_word = self._marks
        offsets = np.flatnonzero(
            np.append(starts_word[ids], True) | np.append(True, ends_word[ids])
        )
        # Normalisation can split a word and add boundaries. If so, fall back to encoding each word separately.
        return (
            to_binary(ids, offsets)
            if len(offsets) == len(words) + 1
            else self._encode_each(words)
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        ids, offsets = array("I"), [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return to_binary(np.array(ids, TOKEN_ID_DTYPE), offsets)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load and cache one encoder per Python worker. It is single-threaded, as Spark already runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
