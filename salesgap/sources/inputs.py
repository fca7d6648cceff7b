"""Readers for the input tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salesgap.sources.folders import Folder
from salesgap.sources.schemas import (
    REPORT_SCHEMA,
    REPORT_BATCHES_SCHEMA,
    require_columns,
)

INPUT_TABLES = (
    "buy_box",
    "sales_history",
    "published_report",
    "report_batches",
    "run_requests",
    "watchlist_buy_box",
    "seller_reviews",
)


def input_location(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    return Folder(spark, data_dir) / f"{table_name}.parquet"


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return input_location(spark, data_dir, table_name).exists()


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as stored. Each operator validates its own required columns."""
    return spark.read.parquet(input_location(spark, data_dir, table_name).path)


def read_buy_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "buy_box")


def read_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sales_history")


def read_published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        read_input(spark, data_dir, "published_report"),
        REPORT_SCHEMA.names,
        "published_report",
    )


def read_report_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        read_input(spark, data_dir, "report_batches"),
        REPORT_BATCHES_SCHEMA.names,
        "report_batches",
    )


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_requests")


def query_inputs(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement as is in a new session with the same config and the input tables as temp views.

    ``:name`` markers are bound to ``parameters`` as values, so quotes need no escaping. An invalid
    statement or a missing table raises Spark's ``AnalysisException``.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    for table_name in INPUT_TABLES:
        if has_input(spark, data_dir, table_name):
            read_input(session, data_dir, table_name).createTempView(table_name)
    return session.sql(statement, args=dict(parameters or {}))
