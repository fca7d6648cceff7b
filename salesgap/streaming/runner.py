"""Helpers for reading input tables as file streams and processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesgap.operators.revisions import with_revision_fields
from salesgap.sources.inputs import input_location
from salesgap.sources.keyed_table import KeyedTable
from salesgap.sources.table import CommitMetadata, StoredTable

_LAST_BATCH_KEY = "last micro-batch"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and storage options for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_seconds: Trigger interval for a long-running stream. If unset, stop after processing the available files.
        buckets: Number of hash partitions for tables keyed by product. Fixed at table creation.
        compact_every: Number of micro-batches between compactions of keyed tables, which otherwise only append changes.
        clear_superseded: Delete files that were both written and superseded during this run of the stream.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    buckets: int = 16
    compact_every: int = 50
    clear_superseded: bool = False

    @property
    def product_bucket(self) -> str:
        return f"pmod(xxhash64(product_id), {self.buckets})"

    def table(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> StoredTable:
        return StoredTable(spark, path, schema, partition_by, self.clear_superseded)

    def product_table(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> KeyedTable:
        changelog = self.table(
            spark, path, with_revision_fields(schema), self.product_bucket
        )
        return KeyedTable(changelog, "product_id", self.compact_every)


DEFAULT_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class MicroBatch:
    """The rows and batch ID of one micro-batch.

    Spark replays the last batch after a restart. Non-idempotent writes must commit ``notes``
    with their data, so that ``pending`` returns False for that table on replay.
    """

    rows: DataFrame
    number: int

    @property
    def notes(self) -> CommitMetadata:
        return {_LAST_BATCH_KEY: self.number}

    def pending(self, table: StoredTable) -> bool:
        return table.notes.get(_LAST_BATCH_KEY, -1) < self.number


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    options: StreamOptions,
) -> DataFrame:
    """Read an input table as a Parquet file stream with an explicit schema."""
    location = input_location(spark, data_dir, table)
    if not location.exists():
        raise FileNotFoundError(location.path)
    reader = spark.readStream.schema(schema)
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    if location.is_file():
        # A literal path must be a directory, but a glob can match a single file. The braces make the name a glob.
        return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
    return reader.parquet(location.path)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    stream_dir: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, checkpointing progress under ``stream_dir``."""
    trigger = (
        {"processingTime": f"{options.poll_seconds} seconds"}
        if options.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(MicroBatch(batch_df, batch_id))
        )
        .option("checkpointLocation", f"{stream_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
