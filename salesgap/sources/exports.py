"""Plain Parquet exports that external tools can read without this library."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salesgap.sources.folders import Folder

_MARKER = "_EXPORT"


def export(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet export at ``path`` with ``df``, preserving row order, and read it back.

    Data is staged under ``<path>.other`` and then swapped in. The previous export is moved there rather than
    deleted, so an interruption never loses data. A non-empty directory without the export marker is rejected.
    """
    spark = df.sparkSession
    target = Folder(spark, path)
    if target.names() and _MARKER not in target.names():
        raise FileExistsError(
            f"{path} already holds other files; an export needs a folder of its own"
        )
    work_dir = Folder(spark, f"{target.path}.other")
    write_id = uuid.uuid4().hex
    staging_dir = work_dir / f"draft-{write_id}"
    df.write.parquet(staging_dir.path)
    staging_dir.add_text(_MARKER, "")
    if target.exists():
        target.move_to(work_dir / f"superseded-{write_id}")
    staging_dir.move_to(target)
    return spark.read.schema(df.schema).parquet(target.path)
