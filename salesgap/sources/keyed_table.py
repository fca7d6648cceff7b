"""A merge-on-read table whose write cost scales with the changed data rather than the table size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgap.operators.revisions import (
    REVISION_KEY_NOTE,
    to_revision_entries,
    get_current_rows,
)
from salesgap.operators.skew import lookup_join
from salesgap.sources.table import CommitMetadata, StoredTable


class KeyedTable:
    """Appends the new rows of changed keys to ``log`` and compacts it every ``compact_every`` revisions."""

    def __init__(self, log: StoredTable, key: str, compact_every: int):
        self._log = log
        self._key = key
        self._compact_every = compact_every

    @property
    def notes(self) -> CommitMetadata:
        return self._log.notes

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        log_df = self._log.read()
        if keys_df is not None:
            log_df = lookup_join(
                log_df, keys_df.select(self._key).distinct(), [self._key], "left_semi"
            )
        return get_current_rows(log_df, self._key)

    def put(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows for the keys in ``keys_df``."""
        if not self._log.partitions:
            self.replace(df)
            return
        revision = self.notes["revision"] + 1
        self._log.append(
            to_revision_entries(df, revision, keys_df.select(self._key).distinct()),
            {"revision": revision},
        )
        if revision >= self._compact_every:
            self.replace(self.read())

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._log.replace(
            to_revision_entries(df, 0),
            notes={**(notes or {}), REVISION_KEY_NOTE: self._key, "revision": 0},
        )
