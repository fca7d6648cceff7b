"""Remove boilerplate lines repeated across documents, such as menus and licence notices.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's key is the line with
leading and trailing ASCII whitespace stripped and A-Z lowercased. If a key meets the minimum length and
document frequency, its lines are dropped from every document except its owner, the one with the largest
``doc_id``. Rows with the same id count as one document, and null is treated as the smallest id.

The distinct 128-bit key hashes are partitioned into shards. Each shard is a minimal perfect hash into
arrays of fingerprints and counts, about seven bytes per key, and stores neither lines nor full hashes.
Each document's lines are looked up in this index. A small index is loaded by every task, so no text is
shuffled. For a larger index, batches of hashes are shuffled to their shards, and only the line numbers
to drop are joined back.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from xxhash import xxh3_128_digest

from salesgap.functions import exprs
from salesgap.llm.arrays import from_binary, run_offsets, mix64, to_binary
from salesgap.llm.perfect_hash import PerfectHash
from salesgap.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    open_store,
    slice_batches,
    spread,
    materialize_step,
)
from salesgap.operators.skew import lookup_join
from salesgap.session import create_scratch_dir
from salesgap.sources.folders import Folder

_MAX_COUNT = np.iinfo(np.uint16).max
_BYTES_PER_KEY, _BYTES_PER_OWNER = 7, 12
# Owners are stored only for keys that occur in multiple documents; ``shared`` lists their slots in sorted order.
_ARRAY_DTYPES = {
    "bits": "<u8",
    "levels": "<i8",
    "fingerprints": "<u4",
    "counts": "<u2",
    "shared": "<u4",
    "owners": "<i8",
}
_INDEX_SCHEMA = ", ".join(
    ["shard long, copies long", *(f"{name} binary" for name in _ARRAY_DTYPES)]
)
# Number of probes each shard replica handles, as a multiple of the average number of keys per shard.
_PROBES_PER_KEY = 4
_PROBE_DTYPE = np.dtype(
    [("key", "<u8", 2), ("holder", "<i8"), ("text_hash", "<i8"), ("line", "<i8")]
)
_RESULT_SCHEMA = "doc_id long, text string, n_lines long, n_dropped long"


class _Shard:
    """One deserialised shard of the line index."""

    def __init__(self, serialised: Mapping[str, bytes]):
        self.arrays = {
            name: np.frombuffer(serialised[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self.hash = PerfectHash(self.arrays["bits"], self.arrays["levels"])

    def must_go(self, probes: np.ndarray, min_documents: int) -> np.ndarray:
        """Return a mask of lines to drop: those in at least ``min_documents`` documents and owned by another one."""
        slots = self.hash.slots(probes["key"])
        is_known = (slots >= 0) & (
            self.arrays["fingerprints"][slots] == probes["key"][:, 1].astype(np.uint32)
        )
        should_drop = is_known & (self.arrays["counts"][slots] >= min_documents)
        owners = self.arrays["owners"][
            np.searchsorted(self.arrays["shared"], slots[should_drop].astype(np.uint32))
        ]
        should_drop[should_drop] = owners != probes["holder"][should_drop]
        return should_drop


def _build_shard(key_stats: pa.Table, probes_per_replica: int) -> pa.Table:
    keys = np.column_stack([key_stats["high"], key_stats["low"]]).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(key_stats["documents"].to_numpy()[slot_order], _MAX_COUNT)
    shared_slots = np.flatnonzero(counts > 1)
    owners = key_stats["owner"].to_numpy()[slot_order[shared_slots]]
    arrays = (
        perfect_hash.bits,
        perfect_hash.levels,
        keys[slot_order, 1],
        counts,
        shared_slots,
        owners,
    )
    serialised = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays)
    }
    num_replicas = key_stats["lines"].to_numpy().sum() // probes_per_replica + 1
    return pa.table(
        {"shard": key_stats["shard"][:1], "copies": [num_replicas], **serialised}
    )


def _split_lines(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [text.split(b"\n") for text in batch["text"].cast(pa.binary()).to_pylist()]


def _build_probes(
    batch: pa.RecordBatch, texts: list[list[bytes]], min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a probe for each line whose key meets ``min_length``, and each probe's source row index."""
    positions, hashes = [], []
    for row, lines in enumerate(texts):
        for line_number, line in enumerate(lines):
            key = line.strip().lower()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                positions.append((row, line_number))
                hashes.append(xxh3_128_digest(key))
    probes = np.empty(len(positions), _PROBE_DTYPE)
    row_idx, probes["line"] = np.array(positions, np.int64).reshape(-1, 2).T
    probes["key"] = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)
    for name in ("holder", "text_hash"):
        probes[name] = batch[name].to_numpy()[row_idx]
    return probes, row_idx


def _shard_ids(probes: np.ndarray, num_shards: int) -> np.ndarray:
    return probes["key"][:, 0].astype(np.int64) % num_shards


def _group_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``values``, the distinct values, and the offsets of their groups."""
    order = np.argsort(values)
    offsets = run_offsets(values[order])
    return order, values[order[offsets[:-1]]], offsets


def _remove_lines(
    batch: pa.RecordBatch, texts: list[list[bytes]], lines_to_drop: Sequence[set[int]]
) -> Columns:
    cleaned = [
        b"\n".join(
            [
                line
                for line_number, line in enumerate(lines)
                if line_number not in excluded
            ]
        )
        for lines, excluded in zip(texts, lines_to_drop)
    ]
    return (
        batch["doc_id"],
        pa.array(cleaned).view(pa.string()),
        list(map(len, texts)),
        list(map(len, lines_to_drop)),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keys_per_shard: int = 1 << 18,
    max_local_bytes: int = 128 << 20,
) -> DataFrame:
    """Drop repeated lines, returning each row's ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    Args:
        min_length: Minimum key length in code points. Lines with shorter keys are always kept.
        min_documents: Minimum number of documents a key must occur in to count as repeated.
        keys_per_shard: Average number of keys per shard. Each shard is built in memory by one task.
        max_local_bytes: Maximum index size to load in every task. Affects the query plan, never the result.
    """
    if not 2 <= min_documents <= _MAX_COUNT:
        raise ValueError(
            f"min_documents must be between 2 and {_MAX_COUNT}, got {min_documents}"
        )
    rows = spread(select_id_and_text(docs)).withColumns(
        {"holder": coalesce("doc_id", lit(-(2**63))), "text_hash": xxhash64("text")}
    )
    key_stats = _count_keys(rows, min_length)
    num_keys, num_shared = key_stats.selectExpr(
        "count(*)", "count_if(documents > 1)"
    ).first()
    num_shards = num_keys // keys_per_shard + 1
    keys_by_shard = key_stats.withColumn(
        "shard", pmod("high", lit(num_shards))
    ).groupBy("shard")
    index = keys_by_shard.applyInArrow(
        lambda table: _build_shard(table, _PROBES_PER_KEY * keys_per_shard),
        _INDEX_SCHEMA,
    )
    folder = Folder(
        docs.sparkSession, create_scratch_dir(docs.sparkSession, "line-index")
    )
    index.write.mode("append").parquet(folder.path)

    if (
        _BYTES_PER_KEY * num_keys + _BYTES_PER_OWNER * num_shared <= max_local_bytes
        and _is_store_accessible(folder.uri)
    ):
        return _probe_locally(rows, folder.uri, num_shards, min_length, min_documents)
    stored_index = docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(folder.path)
    return _probe_with_shuffle(
        rows, stored_index, num_shards, min_length, min_documents
    )


def _count_keys(rows: DataFrame, min_length: int) -> DataFrame:
    """Return the ``lines`` count, ``documents`` count and ``owner`` for each distinct key hash (``high``, ``low``)."""

    def hash_lines(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            probes, _ = _build_probes(batch, _split_lines(batch), min_length)
            yield *probes["key"].T.astype(np.int64), probes["holder"].copy()

    line_hashes = map_batches(rows, hash_lines, "high long, low long, holder long")
    aggregates = exprs(
        "count(*) AS lines",
        "count(DISTINCT holder) AS documents",
        "max(holder) AS owner",
    )
    return materialize_step(line_hashes.groupBy("high", "low").agg(*aggregates))


def _is_store_accessible(location: str) -> bool:
    try:
        store, path = open_store(location)
        return store.get_file_info(path).type == pa.fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


@lru_cache(maxsize=1)
def _open_index(location: str) -> dict[int, _Shard]:
    store, path = open_store(location)
    return {
        record["shard"]: _Shard(record)
        for record in pq.read_table(path, filesystem=store).to_pylist()
    }


def _probe_locally(
    rows: DataFrame, location: str, num_shards: int, min_length: int, min_documents: int
) -> DataFrame:
    def clean_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            texts = _split_lines(batch)
            probes, row_idx = _build_probes(batch, texts, min_length)
            order, shard_ids, offsets = _group_indices(_shard_ids(probes, num_shards))
            lines_to_drop = [set() for _ in texts]
            for shard_id, (start, end) in zip(shard_ids, pairwise(offsets)):
                probe_idx = order[start:end]
                drop_idx = probe_idx[
                    _open_index(location)[shard_id].must_go(
                        probes[probe_idx], min_documents
                    )
                ]
                for row, line_number in zip(
                    row_idx[drop_idx].tolist(), probes["line"][drop_idx].tolist()
                ):
                    lines_to_drop[row].add(line_number)
            yield _remove_lines(batch, texts, lines_to_drop)

    return map_batches(rows, clean_partition, _RESULT_SCHEMA)


def _probe_with_shuffle(
    rows: DataFrame,
    index: DataFrame,
    num_shards: int,
    min_length: int,
    min_documents: int,
) -> DataFrame:
    # Shards with hot keys are replicated, and their probes are salted across the replicas.
    # This collects at most one count per shard to the driver.
    replica_counts = np.ones(num_shards, np.int64)
    for shard_id, count in (
        index.filter("copies > 1").select("shard", "copies").collect()
    ):
        replica_counts[shard_id] = count

    def pack_probes(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            probes, _ = _build_probes(batch, _split_lines(batch), min_length)
            shard_ids = _shard_ids(probes, num_shards)
            salt = mix64(
                (probes["holder"] + probes["text_hash"] + probes["line"]).view(
                    np.uint64
                )
            ).view(np.int64)
            order, targets, offsets = _group_indices(
                shard_ids + num_shards * (salt % replica_counts[shard_ids])
            )
            yield targets, to_binary(probes[order], offsets)

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        probes, _ = from_binary(probe_table["probes"], _PROBE_DTYPE)
        duplicates = probes[
            _Shard(shard_table.to_pylist()[0]).must_go(probes, min_documents)
        ]
        return pa.table(
            {name: duplicates[name].copy() for name in ("holder", "text_hash", "line")}
        )

    def clean_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield _remove_lines(
                batch,
                _split_lines(batch),
                [set(lines or ()) for lines in batch["lines"].to_pylist()],
            )

    packed_probes = map_batches(rows, pack_probes, "target long, probes binary")
    replicas = index.selectExpr(
        "*",
        f"explode(sequence(shard, shard + {num_shards} * (copies - 1), {num_shards})) AS target",
    )
    cogrouped = packed_probes.groupBy("target").cogroup(replicas.groupBy("target"))
    duplicate_lines = cogrouped.applyInArrow(
        probe_shard, "holder long, text_hash long, line long"
    )
    lines_to_drop = duplicate_lines.groupBy("holder", "text_hash").agg(
        *exprs("collect_set(line) AS lines")
    )
    return map_batches(
        lookup_join(rows, lines_to_drop, ["holder", "text_hash"]),
        clean_partition,
        _RESULT_SCHEMA,
    )
