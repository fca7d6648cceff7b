"""Convert texts to sets of word shingles and prune sets that cannot be similar to any other.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size
produces a single shingle, and a text with no words produces none. Shingles are compared by 64-bit hash,
and sets with the same size and 64-bit digest are treated as equal.

A set cannot reach similarity ``t`` with another if more than ``1 - t`` of its shingles are unique to it.
Counting slightly more than that fraction of the hash range is enough to prove this. The prefilter therefore
prunes most sets with no false negatives, and only the remaining sets have all their shingles counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, sort_array
from xxhash import xxh3_64_intdigest

from salesgap.functions import exprs
from salesgap.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    mix64,
    to_binary,
    to_lists,
)
from salesgap.llm.bloom import MATCH_ALL_FILTER, BloomFilter
from salesgap.llm.frequent import MisraGries, merge_summaries
from salesgap.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    shuffle_partitions,
    slice_batches,
    iter_sorted_groups,
    materialize_step,
)

SET_KEY_COLUMNS = ["digest", "size"]
# A token identifies a shared shingle. Bits from this position up hold the log2 of the shingle's frequency.
RARITY_SHIFT = 56

_ENTRY_DTYPE = np.dtype([("digest", "<i8"), ("size", "<i4"), ("count", "<i4")])
_BUNDLES_SCHEMA = "shard int, entries binary, values binary"
_PROFILES_SCHEMA = "doc_id long, row_hash long, sieved long, digest long, size long"
_SHARED_COUNTS_SCHEMA = "digest long, size long, shared long"
_SETS_SCHEMA = "digest long, size long, tokens array<long>"
# Extra fraction of the hash range that the prefilter covers, beyond the minimum needed to prune a set.
_PREFILTER_MARGIN = Fraction(1, 8)
_TASKS_PER_PARTITION = 2
_COUNTERS_PER_PARTITION = 64
_MIN_HOT_COUNT = 64
_MAX_HASH = 2**63 - 1


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the row offsets."""
    words, offsets = from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[offsets])
    encoded = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(counts + words_per_shingle)
    padded = np.zeros(starts[-1] + words_per_shingle, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(words_per_shingle):
        hashes = mix64(hashes + padded[position : position + len(hashes)])
    counts = np.maximum(counts - words_per_shingle + 1, counts > 0)
    hashes = hashes[concat_ranges(starts[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, wrapping on overflow. The sum of a set's hashes is its digest."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _distinct_set_indices(digests: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    order = np.lexsort((sizes, digests))
    return order[run_offsets(digests[order], sizes[order])[:-1]]


@dataclass(frozen=True)
class _LookupTable:
    """A key-value lookup table of bounded size, sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame) -> _LookupTable:
        return cls(
            *(
                column.to_numpy()
                for column in df.toArrow().sort_by(df.columns[0]).columns
            )
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` that are present, and their positions in the table."""
        present = np.flatnonzero(
            pc.is_in(keys, pa.array(self.keys)).to_numpy(zero_copy_only=False)
        )
        return present, np.searchsorted(self.keys, keys[present])


def _pack_bundles(
    values: np.ndarray,
    set_ids: np.ndarray,
    shard_keys: np.ndarray,
    shards: int,
    set_keys: Sequence,
) -> Columns:
    """Pack ``values`` into one row (a bundle) per shard, with an entry for each set that they belong to."""
    shard_ids = (shard_keys.view(np.uint64) % np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_ids, set_ids = shard_ids[order], set_ids[order]
    runs = run_offsets(shard_ids, set_ids)
    entries = np.rec.fromarrays(
        [*(key[set_ids[runs[:-1]]] for key in set_keys), np.diff(runs)], _ENTRY_DTYPE
    )
    bundle_offsets = run_offsets(shard_ids[runs[:-1]])
    return (
        shard_ids[runs[bundle_offsets[:-1]]],
        to_binary(entries, bundle_offsets),
        to_binary(values[order], runs[bundle_offsets]),
    )


def _unpack_bundles(bundles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_binary(bundles["entries"], _ENTRY_DTYPE)[0],
        from_binary(bundles["values"], np.int64)[0],
    )


def _select_entries(
    entries: np.ndarray, values: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        entries[indices],
        values[
            concat_ranges(
                lengths_to_offsets(entries["count"])[indices], entries["count"][indices]
            )
        ],
    )


def _partition_shingles(
    batch: pa.RecordBatch,
    words: int,
    last_hash: int,
    shards: int,
    hot: _LookupTable,
    representatives: _LookupTable,
) -> Columns:
    """Hash-partition the shingles up to ``last_hash``. Heavily duplicated sets are emitted by one representative row."""
    hashes, offsets = shingle_sets(batch["text"], words)
    digests = _row_sums(hashes, offsets)
    sizes = np.diff(offsets)
    duplicate_rows, positions = representatives.find(digests)
    is_redundant = (
        batch["row_hash"].to_numpy()[duplicate_rows]
        != representatives.values[positions]
    )
    rows = np.delete(np.arange(len(sizes)), duplicate_rows[is_redundant])
    rows = rows[_distinct_set_indices(digests[rows], sizes[rows])]
    counts = _row_sums(hashes <= last_hash, offsets)[rows]
    hashes = hashes[concat_ranges(offsets[rows], counts)]
    rows = np.repeat(rows, counts)

    # Hot shingles are already known to be shared, so partition them by set digest to avoid skew.
    shard_keys = hashes.copy()
    hot_indices = hot.find(hashes)[0]
    shard_keys[hot_indices] = digests[rows[hot_indices]]
    return _pack_bundles(hashes, rows, shard_keys, shards, (digests, sizes))


def _emit_shared_tokens(
    bundles: pa.RecordBatch, shards: int, hot: _LookupTable
) -> Columns:
    """Count one shard's shingles and emit tokens for the shared ones, partitioned by set digest."""
    entries, hashes = _unpack_bundles(bundles)
    entries, hashes = _select_entries(
        entries, hashes, _distinct_set_indices(entries["digest"], entries["size"])
    )
    unique_hashes, inverse, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    shingle_ids = (
        np.cumsum(frequencies > 1) * (shards + 1) + bundles["shard"][0].as_py()
    )
    hot_indices, positions = hot.find(unique_hashes)
    frequencies[hot_indices], shingle_ids[hot_indices] = (
        hot.values[positions],
        positions * (shards + 1) + shards,
    )

    is_shared = (frequencies > 1)[inverse]
    shared_indices = inverse[is_shared]
    set_ids = offsets_to_row_indices(lengths_to_offsets(entries["count"]))[is_shared]
    tokens = (
        np.log2(frequencies[shared_indices]).astype(np.int64) << RARITY_SHIFT
        | shingle_ids[shared_indices]
    )
    return _pack_bundles(
        tokens,
        set_ids,
        entries["digest"][set_ids],
        shards,
        (entries["digest"], entries["size"]),
    )


def _count_shared(bundles: pa.RecordBatch) -> Columns:
    """Count the shared tokens of each set in one shard."""
    entries = from_binary(bundles["entries"], _ENTRY_DTYPE)[0]
    entries = entries[np.lexsort((entries["size"], entries["digest"]))]
    runs = run_offsets(entries["digest"], entries["size"])
    return *(
        entries[name][runs[:-1]].astype(np.int64) for name in SET_KEY_COLUMNS
    ), _row_sums(entries["count"], runs)


def _gather_sets(bundles: pa.RecordBatch, threshold: Fraction) -> Columns:
    """Group one shard's tokens by set, keeping sets that share at least ``threshold`` of their shingles."""
    entries, tokens = _unpack_bundles(bundles)
    entries, tokens = _select_entries(
        entries, tokens, np.lexsort((entries["size"], entries["digest"]))
    )
    runs = run_offsets(entries["digest"], entries["size"])
    digests, sizes = (
        entries[name][runs[:-1]].astype(np.int64) for name in SET_KEY_COLUMNS
    )
    offsets = lengths_to_offsets(entries["count"])[runs]
    meets_threshold = (
        np.diff(offsets) * threshold.denominator >= sizes * threshold.numerator
    )
    return (
        digests[meets_threshold],
        sizes[meets_threshold],
        to_lists(tokens, offsets).filter(meets_threshold),
    )


def _map_shards(
    bundles: DataFrame,
    shards: int,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard. Shards are assigned to partitions round-robin, as hashing their ids causes skew."""
    num_partitions = min(shards, _TASKS_PER_PARTITION * shuffle_partitions(bundles))
    partitioned_df = bundles.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard")
    return map_batches(
        partitioned_df,
        lambda batches: map(func, iter_sorted_groups(batches, "shard")),
        schema,
    )


def _profile_texts(
    texts: DataFrame, words_per_shingle: int, max_prefilter_hash: int, capacity: int
) -> tuple[DataFrame, _LookupTable]:
    """Return each row's set key and prefilter shingle count (``sieved``), and up to ``capacity`` hot shingles."""

    def profile_partition(batches: Batches) -> Iterator[Columns]:
        summary = MisraGries(capacity)
        for batch in slice_batches(batches, "text"):
            hashes, offsets = shingle_sets(batch["text"], words_per_shingle)
            summary.add(hashes)
            prefilter_counts = _row_sums(hashes <= max_prefilter_hash, offsets)
            yield batch["doc_id"], batch["row_hash"], prefilter_counts, _row_sums(
                hashes, offsets
            ), np.diff(offsets)
        # Emit the summary in the same output, as rows with a null row hash.
        yield *[[None] * len(summary.keys)] * 3, summary.keys, summary.counts

    profiles_df = materialize_step(
        map_batches(texts, profile_partition, _PROFILES_SCHEMA)
    )
    summaries_df = profiles_df.filter("row_hash IS NULL").selectExpr(
        "digest AS key", "size AS count"
    )
    hot_shingles_df = merge_summaries(summaries_df, capacity).filter(
        f"count >= {_MIN_HOT_COUNT}"
    )
    return profiles_df.filter("row_hash IS NOT NULL"), _LookupTable.collect(
        hot_shingles_df
    )


def _shared_tokens(
    texts: DataFrame,
    senders: BloomFilter,
    words: int,
    last_hash: int,
    shards: int,
    known: Broadcast,
) -> DataFrame:
    """For rows matching ``senders``, return tokens of shingles up to ``last_hash`` found in multiple sets, bundled by set."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(senders)

    def emit_shingles(batches: Batches) -> Iterator[Columns]:
        filtered = (
            batch.filter(broadcast_filter.value.holds(batch["row_hash"].to_numpy()))
            for batch in batches
        )
        for batch in slice_batches(filtered, "text"):
            yield _partition_shingles(batch, words, last_hash, shards, *known.value)

    bundles_df = map_batches(texts, emit_shingles, _BUNDLES_SCHEMA)
    return _map_shards(
        bundles_df,
        shards,
        lambda bundles: _emit_shared_tokens(bundles, shards, known.value[0]),
        _BUNDLES_SCHEMA,
    )


def build_profiles_and_candidate_sets(
    texts: DataFrame,
    words_per_shingle: int,
    threshold: Fraction,
    shard_shingles: int,
    filter_sets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest`` and ``size``, and the distinct sets sharing at least ``threshold`` of their shingles.

    Only these sets can reach that similarity with a different set. Each lists its shared shingles in ``tokens``,
    rarest first; unshared shingles only need to be counted. ``texts`` must have ``doc_id``, ``row_hash`` and
    ``text``, and is scanned three times. The first pass finds hot shingles and sets, which would cause skew.
    The second prefilters the sets, and the third shuffles all shingles of one row per remaining set. The last
    two passes count in shards of about ``shard_shingles`` shingles. If at most ``filter_sets`` rows remain, they
    are selected with a Bloom filter to avoid shuffling text; false positives only affect run time.
    """
    capacity = _COUNTERS_PER_PARTITION * shuffle_partitions(texts)
    max_prefilter_hash = _MAX_HASH - int(max(threshold - _PREFILTER_MARGIN, 0) * 2**64)
    profiles_df, hot = _profile_texts(
        texts, words_per_shingle, max_prefilter_hash, capacity
    )
    distinct_sets_df = profiles_df.groupBy(*SET_KEY_COLUMNS, "sieved").agg(
        *exprs("count(*) AS count", "min(row_hash) AS row_hash")
    )
    hot_sets_df = (
        distinct_sets_df.filter(f"count >= {_MIN_HOT_COUNT}")
        .orderBy(desc("count"), "digest")
        .limit(capacity)
    )
    lookups = texts.sparkSession.sparkContext.broadcast(
        (hot, _LookupTable.collect(hot_sets_df.select("digest", "row_hash")))
    )

    shards = (
        profiles_df.selectExpr("sum(sieved)").first()[0] or 0
    ) // shard_shingles + 1
    entries_df = _shared_tokens(
        texts, MATCH_ALL_FILTER, words_per_shingle, max_prefilter_hash, shards, lookups
    ).drop("values")
    counts_df = distinct_sets_df.join(
        _map_shards(entries_df, shards, _count_shared, _SHARED_COUNTS_SCHEMA),
        SET_KEY_COLUMNS,
        "left",
    )
    can_reach_threshold = f"(size - sieved + coalesce(shared, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    candidates_df = materialize_step(
        counts_df.filter(f"size > 0 AND {can_reach_threshold}").select(
            "row_hash", "size"
        )
    )

    num_candidates, num_shingles = candidates_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    if num_candidates <= filter_sets:
        row_filter = BloomFilter.of(candidates_df, "row_hash", num_candidates)
    else:
        texts = texts.join(candidates_df, "row_hash", "left_semi")
        row_filter = MATCH_ALL_FILTER
    shards = num_shingles // shard_shingles + 1
    shared_tokens_df = _shared_tokens(
        texts, row_filter, words_per_shingle, _MAX_HASH, shards, lookups
    )
    sets_df = _map_shards(
        shared_tokens_df,
        shards,
        partial(_gather_sets, threshold=threshold),
        _SETS_SCHEMA,
    )
    return profiles_df.drop("sieved"), sets_df.withColumn(
        "tokens", sort_array("tokens")
    )
