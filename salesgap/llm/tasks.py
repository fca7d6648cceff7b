"""Helpers for processing size-bounded Arrow batches in Spark tasks and materializing the results."""

from __future__ import annotations

import io
import re
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesgap.llm.arrays import lengths_to_offsets, run_offsets
from salesgap.session import materialize, create_scratch_dir
from salesgap.sources.folders import Folder

Batches = Iterable[pa.RecordBatch]
# One output batch from a task function: its columns as arrays or lists, in schema order.
Columns = Sequence

SLICE_BYTES = 2 << 20
# Spark does not split files below this size, so less input per core leaves cores idle.
_BYTES_PER_CORE = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library = weakref.WeakSet()
_ship_library_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors. No-op if it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        folder.add_bytes("salesgap-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/salesgap-tasks.zip")
        _contexts_with_library.add(spark.sparkContext)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Larger inputs are returned as is, since the scan splits them."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _BYTES_PER_CORE
        else df
    )


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_exprs``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_exprs
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_bounds(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges with about ``target_bytes`` of string data each. A single row is never split."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    return pairwise(
        run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes).tolist()
    )


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches by the byte size of ``column``, so memory use per batch does not depend on text length."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], target_bytes):
            yield batch[start:end]


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same numeric ``key``. The caller must bound the group size."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    for _, group in groupby(runs, lambda run: run[key][0].as_py()):
        yield pa.concat_batches(list(group))


def materialize_step(
    df: DataFrame, save: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Write ``df`` to shared storage with ``save`` and clean up its shuffle files, which are not read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return save(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path, so tasks can access it directly."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
