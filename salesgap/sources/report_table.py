"""The report table, partitioned by week, and its overwrite semantics for reruns."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesgap.operators.skew import lookup_join
from salesgap.sources.schemas import REPORT_SCHEMA, SchemaError
from salesgap.sources.table import CommitMetadata, StagedPartitions, StoredTable


def _is_iso_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


class ReportTable(StoredTable):
    """The eight-column report table. Each write rewrites only the week partitions present in its batch."""

    def __init__(self, spark: SparkSession, path: str, clear_superseded: bool = False):
        super().__init__(spark, path, REPORT_SCHEMA, "period", clear_superseded)
        # The previous writer may have failed after committing but before updating the catalog view.
        self._point_view()

    def stage(
        self,
        df: DataFrame,
        expected_partitions: Collection[str] = (),
        clustered: bool = False,
    ) -> StagedPartitions:
        staged = super().stage(df, expected_partitions, clustered)
        for period in staged:
            if not _is_iso_date(period):
                raise SchemaError(
                    f"period must be a real day written YYYY-MM-DD, got {period!r}"
                )
        return staged

    def replace_batch(
        self,
        batch_df: DataFrame,
        weeks: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Replace the existing rows for the batch's weeks and products, and return the loaded rows.

        An existing row is deleted if its week and its product each appear anywhere in the batch, regardless
        of seller or run date. A seller missing from the batch is therefore removed, while a missing product
        keeps its old rows. Passing the batch's ``weeks``, if known, can avoid a shuffle.
        """
        return self._replace(batch_df, ["product_id"], weeks, notes)

    def replace_each_week(
        self,
        batch_df: DataFrame,
        weeks: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Apply ``replace_batch`` semantics to each week of the batch separately, in a single commit."""
        return self._replace(batch_df, ["period", "product_id"], weeks, notes)

    def withdraw(self, batch_df: DataFrame) -> None:
        """Delete the rows that ``replace_batch`` would replace, without inserting the batch."""
        weeks = self.partitions_of(batch_df)
        self.commit(
            self._stage_survivors(weeks, batch_df, ["product_id"]), replacing=weeks
        )

    def _replace(
        self,
        batch_df: DataFrame,
        join_keys: list[str],
        weeks: Collection[str],
        notes: CommitMetadata | None,
    ) -> DataFrame:
        # Read the keys to replace back from the staged files so the batch is computed only once.
        staged = self.stage(batch_df, weeks)
        loaded_df = self.read_staged(staged)
        self.commit(
            staged,
            self._stage_survivors(staged, loaded_df, join_keys),
            replacing=staged,
            notes=notes,
        )
        return loaded_df

    def _stage_survivors(
        self, weeks: Collection[str], batch_df: DataFrame, join_keys: list[str]
    ) -> StagedPartitions:
        stored_weeks = [week for week in self.partitions if week in weeks]
        if not stored_weeks:
            return {}
        retained_df = lookup_join(
            self.read(stored_weeks),
            batch_df.selectExpr(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        return self.stage(retained_df, stored_weeks)
