"""A crash-safe Parquet output table with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones are complete. Instead, each write
is staged in a new directory and becomes visible only once a manifest file references it::

    <table>/data/<write>/part=2025-03-30/*.parquet
    <table>/versions/0000000007.json

The manifest also stores commit metadata (``notes``), such as the last completed batch, so data and
progress stay consistent after a restart. Files from earlier runs are never deleted; ``unused_folders``
lists the directories that a retention policy may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesgap.operators.revisions import REVISION_KEY_NOTE, get_current_rows
from salesgap.session import materialize
from salesgap.sources.folders import Folder
from salesgap.sources.schemas import SchemaError, conform_to_schema, build_empty_query

CommitMetadata = Mapping[str, int | str]
# Maps each partition to its newly written, uncommitted directory.
StagedPartitions = Mapping[str, str]

NAME_METADATA_KEY = "name"
_UNPARTITIONED_KEY = "all"
# Up to this many partitions, each task may write one file per partition. Above it, rows are rebalanced first.
_SMALL_PARTITION_COUNT = 4


class StoredTable:
    """A versioned table at ``path``, created empty if it does not exist.

    An instance sees a snapshot of the table as of opening, plus its own writes. If another writer has
    committed since, the instance's next write raises ``FileExistsError`` and leaves the table unchanged.

    Args:
        partition_by: Low-cardinality SQL expression, such as a week or a hash bucket. Writes touch
            only the affected partitions. Partition names are the values cast to strings.
        clear_superseded: After each write, delete superseded directories that this instance wrote.
            Reads that started before that write may then fail.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        clear_superseded: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self._root = Folder(spark, path)
        self._clears_superseded = clear_superseded
        self._own_folders = set()
        self._label = (
            partition_by and f"coalesce(CAST({partition_by} AS STRING), 'null')"
        )
        self._layout = {"schema": schema.simpleString(), "partition_by": partition_by}
        manifest = _read_latest_commit(self._root) or {
            "version": -1,
            "layout": self._layout,
            "folders": {},
            "notes": {},
        }
        if manifest["layout"] != self._layout:
            raise SchemaError(f"{path} holds {manifest['layout']}, not {self._layout}")
        self._version: int = manifest["version"]
        self._folders: dict[str, list[str]] = manifest["folders"]
        self.notes: CommitMetadata = manifest["notes"]
        if self._version < 0:
            if set(self._root.names()) - {"versions"}:
                raise FileExistsError(
                    f"{path} already holds other files; a new table needs a folder of its own"
                )
            self.commit()

    @property
    def path(self) -> str:
        return self._root.path

    @property
    def partitions(self) -> list[str]:
        """The sorted names of the partitions that contain data."""
        return sorted(self._folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        if not self._label:
            return [_UNPARTITIONED_KEY]
        return sorted(row[0] for row in df.selectExpr(self._label).distinct().collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        selected = self.partitions if partitions is None else sorted(set(partitions))
        return self._read_folders(
            folder
            for partition in selected
            for folder in self._folders.get(partition, [])
        )

    def read_staged(self, staged: StagedPartitions) -> DataFrame:
        return self._read_folders(staged.values())

    def append(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        clustered: bool = False,
    ) -> None:
        self.commit(self.stage(df, clustered=clustered), notes=notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions, or the entire table by default, with ``df``."""
        replacing = self.partitions if partitions is None else partitions
        self.commit(self.stage(df, partitions or ()), replacing=replacing, notes=notes)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
        clustered: bool = False,
    ) -> list[str]:
        """Merge ``df`` into the affected partitions and return their names.

        ``merge_fn`` is applied to the union of their existing rows and ``df``.
        ``clustered`` describes the output of ``merge_fn``; see ``stage``.
        """
        if self._folders and self._label:
            df = materialize(df)
        affected_partitions = self.partitions_of(df) if self._folders else []
        staged = self.stage(
            merge_fn(self.read(affected_partitions).unionByName(df)),
            affected_partitions,
            clustered,
        )
        self.commit(staged, replacing=affected_partitions, notes=notes)
        return sorted({*affected_partitions, *staged})

    def stage(
        self,
        df: DataFrame,
        expected_partitions: Collection[str] = (),
        clustered: bool = False,
    ) -> StagedPartitions:
        """Write ``df`` without making it visible to readers, and return the new directory for each partition.

        The shuffle is skipped if ``expected_partitions`` lists only a few partitions, or if ``clustered``
        is set, meaning that each task already holds rows for only a few partitions.
        """
        df = conform_to_schema(df, self.schema)
        write_dir = f"data/{uuid.uuid4().hex}"
        target = self._root / write_dir
        if not self._label:
            df.write.parquet(target.path)
            self._own_folders.add(write_dir)
            return {_UNPARTITIONED_KEY: write_dir}
        output_df = df.selectExpr("*", f"{self._label} AS part")
        if not clustered and not 0 < len(expected_partitions) <= _SMALL_PARTITION_COUNT:
            # Rebalancing coalesces small partitions into fewer files and splits large ones across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(target.path)
        partition_dirs = [name for name in target.names() if name.startswith("part=")]
        self._own_folders.update(f"{write_dir}/{name}" for name in partition_dirs)
        return {
            unquote(name.removeprefix("part=")): f"{write_dir}/{name}"
            for name in partition_dirs
        }

    def commit(
        self,
        *staged_writes: StagedPartitions,
        replacing: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing``, add the staged directories and update the metadata."""
        dropped_partitions = set(replacing)
        folders = {
            partition: paths
            for partition, paths in self._folders.items()
            if partition not in dropped_partitions
        }
        for staged in staged_writes:
            for partition, folder in staged.items():
                folders[partition] = [*folders.get(partition, []), folder]
        notes = {**self.notes, **(notes or {})}
        version = self._version + 1
        manifest = {
            "version": version,
            "layout": self._layout,
            "folders": folders,
            "notes": notes,
        }
        (self._root / "versions").add_text(
            f"{version:010}.json", json.dumps(manifest, indent=1, sort_keys=True)
        )
        superseded = {
            folder
            for partition in dropped_partitions
            for folder in self._folders.get(partition, [])
        }
        self._version, self._folders, self.notes = version, folders, notes
        self._point_view()
        if self._clears_superseded:
            for folder in self._own_folders & superseded:
                (self._root / folder).remove()

    def expose(self, view_name: str) -> None:
        """Register the table as a catalog view for SQL readers. The view is updated after every commit."""
        if self.notes.get(NAME_METADATA_KEY) == view_name:
            return
        if NAME_METADATA_KEY in self.notes or self.spark.catalog.tableExists(view_name):
            raise ValueError(
                f"cannot name {self.path} {view_name}: it has another name, or this one is taken"
            )
        self.commit(notes={NAME_METADATA_KEY: view_name})

    def _point_view(self) -> None:
        """Atomically point the catalog view, if any, at the current data directories."""
        if NAME_METADATA_KEY not in self.notes:
            return
        folders = ",".join(
            folder
            for partition in self.partitions
            for folder in self._folders[partition]
        )
        source = f"parquet.`{self._root.uri}/{{{folders}}}`"
        query = (
            f"SELECT {', '.join(self.schema.names)} FROM {source}"
            if folders
            else build_empty_query(self.schema)
        )
        view_name = self.notes[NAME_METADATA_KEY]
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
        )

    def unused_folders(self) -> list[str]:
        """List directories this version does not reference. They can be deleted once no job reads or writes them."""
        data_dir = self._root / "data"
        active_write_ids = {
            folder.split("/")[1]
            for folders in self._folders.values()
            for folder in folders
        }
        return [
            (data_dir / name).path
            for name in data_dir.names()
            if name not in active_write_ids
        ]

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.sql(build_empty_query(self.schema))
        return self.spark.read.schema(self.schema).parquet(*paths)


def _read_latest_commit(root: Folder) -> dict | None:
    versions_dir = root / "versions"
    manifest_names = [name for name in versions_dir.names() if name.endswith(".json")]
    return (
        json.loads(versions_dir.read_text(manifest_names[-1]))
        if manifest_names
        else None
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any stored table, using the schema in its latest manifest."""
    manifest = _read_latest_commit(Folder(spark, path))
    if manifest is None:
        raise FileNotFoundError(f"no stored table at {path}")
    layout = manifest["layout"]
    table = StoredTable(
        spark, path, StructType.fromDDL(layout["schema"]), layout["partition_by"]
    )
    return (
        get_current_rows(table.read(), table.notes[REVISION_KEY_NOTE])
        if REVISION_KEY_NOTE in table.notes
        else table.read()
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, preserving row order, and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
