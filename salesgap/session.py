"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesgap.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session configured for salesgap jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("salesgap").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset: on a cluster a temporary folder would be private to
    one machine and vanish with it.
    """
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory in shared storage that is deleted on application exit."""
    scratch_dir = (
        Folder(spark, shared_folder(spark)) / f"salesgap-{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_for_this_run()
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to shared storage as Parquet and reading it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Materializes each iteration of a loop, deleting the previous checkpoint once the next is written."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, Folder(
            rows.sparkSession, create_scratch_dir(rows.sparkSession, "pass")
        )
        checkpointed_df = _write_and_read_back(rows, self._folder.path)
        if previous_dir:
            previous_dir.remove()
        return checkpointed_df


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for table ``name`` under ``output_dir``, or under a new scratch directory if unset."""
    return f"{output_dir or create_scratch_dir(spark, 'trial')}/{name}"
