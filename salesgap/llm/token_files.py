"""Store token ids in compact, random-access binary files for a training job's data loader.

A corpus is a folder with ``tokens-*.pfor`` files and a Parquet table ``manifest``. Only files listed in the
manifest belong to the corpus, and Spark commits it last, so failed or retried tasks do not affect readers.
File names sort in document order. Each file has the following little-endian layout::

    blocks      the concatenated token ids of its documents, encoded with ``pfor``
    index       int64 byte offset of each block, plus a final end offset
    documents   per document: int64 id, int64 number of tokens, and a byte that is 1 if the id is null
    footer      int64 number of blocks, int64 number of documents, and the 8 magic bytes ``PFORIDS1``
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, xxhash64

from salesgap.llm import pfor
from salesgap.llm.arrays import lengths_to_offsets, run_offsets, to_binary
from salesgap.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    open_store,
    shuffle_partitions,
    slice_batches,
    materialize_step,
)
from salesgap.llm.tokens import END_ID, load_encoder
from salesgap.operators.ordering import with_running_total
from salesgap.sources.folders import Folder

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("lacks_id", "?")])
_TOKENS_PER_READ = 1 << 20


class TokenFile:
    """Reader for an open, seekable token file. Does not require a Spark session."""

    def __init__(self, source):
        self._source = source
        source.seek(0, 2)
        footer_start = source.tell() - _FOOTER.size
        num_blocks, num_docs, magic = (
            _FOOTER.unpack(self._bytes(footer_start, _FOOTER.size))
            if footer_start >= 0
            else (0, 0, b"")
        )
        if magic != _MAGIC:
            raise ValueError("not a token file, or one that was cut off")
        index_size = 8 * (num_blocks + 1)
        documents_size = _DOCUMENT_DTYPE.itemsize * num_docs
        self.block_starts = np.frombuffer(
            self._bytes(footer_start - documents_size - index_size, index_size), "<i8"
        )
        self.documents = np.frombuffer(
            self._bytes(footer_start - documents_size, documents_size), _DOCUMENT_DTYPE
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block = start // pfor.BLOCK
        bounds = self.block_starts[first_block : -(-stop // pfor.BLOCK) + 1]
        data = np.frombuffer(self._bytes(bounds[0], bounds[-1] - bounds[0]), np.uint8)
        return pfor.decode(data, bounds[:-1] - bounds[0])[
            start - first_block * pfor.BLOCK : stop - first_block * pfor.BLOCK
        ]

    def _bytes(self, start: int, size: int) -> bytes:
        self._source.seek(int(start))
        return self._source.read(int(size))


def _write_file(
    sink,
    batches: Batches,
    tokenizer_file: str,
    end_id: int,
    percentile: float,
    target_tokens: int,
) -> int:
    """Write batches until the file has at least ``target_tokens`` tokens or the input ends. Return the token count."""
    block_sizes = []
    documents = []
    buffered_ids = np.empty(0, np.uint32)
    num_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = pfor.encode(ids, percentile)
        sink.write(data)
        block_sizes.append(np.diff(offsets))

    for batch in batches:
        ids, offsets = load_encoder(tokenizer_file).encode(batch["text"], end_id)
        doc_ids = batch["doc_id"]
        documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0), np.diff(offsets), doc_ids.is_null()],
                _DOCUMENT_DTYPE,
            )
        )
        buffered_ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) // pfor.BLOCK * pfor.BLOCK]
        )
        write_blocks(full_blocks)
        num_tokens += len(ids)
        if num_tokens >= target_tokens:
            break
    write_blocks(buffered_ids)
    index = lengths_to_offsets(np.concatenate(block_sizes))
    doc_table = np.concatenate(documents)
    sink.write(
        index.astype("<i8").tobytes()
        + doc_table.tobytes()
        + _FOOTER.pack(len(index) - 1, len(doc_table), _MAGIC)
    )
    return num_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    percentile: float = 90,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Encode every ``text``, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Every row is written: rows with duplicate ids are
    adjacent, and null ids sort last. Tasks write their files through Arrow, so the folder
    must be on a shared mount, HDFS, S3 or GCS.
    """
    target = Folder(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(
            f"{folder} already holds files; token files need a folder of their own"
        )
    target_uri = target.uri

    def write_partition(batches: Batches) -> Iterator[Columns]:
        filesystem, path = open_store(target_uri)
        filesystem.create_dir(path)
        batch_iter = iter(slice_batches(batches, "text"))
        for file_index, first_batch in enumerate(batch_iter):
            name = f"tokens-{TaskContext.get().partitionId():07}-{file_index:05}.pfor"
            temp_name = f"_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(f"{path}/{temp_name}") as sink:
                file_batches = chain([first_batch], batch_iter)
                num_tokens = _write_file(
                    sink,
                    file_batches,
                    tokenizer_file,
                    end_id,
                    percentile,
                    tokens_per_file,
                )
            # Every task attempt writes identical bytes, so overwriting another attempt's file is safe.
            filesystem.move(f"{path}/{temp_name}", f"{path}/{name}")
            yield [name], [num_tokens]

    sort_keys = [asc_nulls_last("doc_id"), asc("tie")]
    texts_df = select_id_and_text(docs).withColumn("tie", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = materialize_step(
        map_batches(sorted_df, write_partition, "file string, n_tokens long")
    )
    manifest_df = with_running_total(files_df, "n_tokens", ["file"])
    manifest_df.selectExpr(
        "file", "n_tokens", "running_total - n_tokens AS start"
    ).write.parquet((target / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens``, and ``ids`` as packed 32-bit integers."""
    source = Folder(spark, folder)
    source_uri = source.uri

    def read_partition(batches: Batches) -> Iterator[Columns]:
        filesystem, path = open_store(source_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                reader = TokenFile(stream)
                offsets = lengths_to_offsets(reader.documents["n_tokens"])
                for start, end in pairwise(
                    run_offsets(offsets[:-1] // _TOKENS_PER_READ)
                ):
                    documents, bounds = (
                        reader.documents[start:end],
                        offsets[start : end + 1],
                    )
                    yield (
                        pa.array(
                            documents["doc_id"].copy(),
                            mask=documents["lacks_id"].copy(),
                        ),
                        entry["start"] + bounds[:-1],
                        np.diff(bounds),
                        to_binary(
                            reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    )

    manifest_df = spark.read.parquet((source / "manifest").path)
    files_df = manifest_df.repartitionByRange(shuffle_partitions(manifest_df), "file")
    return map_batches(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
