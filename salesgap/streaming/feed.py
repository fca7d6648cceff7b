"""Streaming ingestion and data quality monitoring for the buy box feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesgap.functions import exprs
from salesgap.functions.dates import month_start
from salesgap.operators.filters import filter_without_pushdown
from salesgap.operators.shares import (
    SHARE_KEY,
    has_hot_offer,
    parse_period_timestamp,
    parse_feed,
)
from salesgap.operators.skew import (
    range_partition_unless_skewed,
    lookup_join,
    estimate_partitions,
)
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import output_path
from salesgap.sources.schemas import BUY_BOX_SCHEMA
from salesgap.streaming.runner import (
    DEFAULT_OPTIONS,
    MicroBatch,
    StreamOptions,
    read_input_stream,
    run_stream,
)

LATE_AFTER_DAYS = 7


def _parse_valid_feed_rows(buy_box: DataFrame, run: RunParameters) -> DataFrame:
    """Return parsed rows with a valid period. Drop ``loaded_at``, which differs between duplicate deliveries."""
    return filter_without_pushdown(
        parse_feed(buy_box, run).drop("loaded_at"), "period IS NOT NULL"
    )


def stream_buy_box_ingest(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Parse the incoming feed, deduplicate across all batches, and quarantine rows with an invalid period.

    Writes the ``shares`` and ``quarantine`` tables under ``<output_dir>/buy_box_ingest``.
    """
    stream_dir = output_path(spark, output_dir, "buy_box_ingest")
    feed = read_input_stream(spark, data_dir, "buy_box", BUY_BOX_SCHEMA, options)
    shares = options.table(
        spark,
        f"{stream_dir}/shares",
        _parse_valid_feed_rows(feed, run).schema,
        month_start("period"),
    )
    quarantine = options.table(spark, f"{stream_dir}/quarantine", BUY_BOX_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if batch.pending(quarantine):
            quarantine.append(
                batch.rows.filter(parse_period_timestamp(batch.rows, run).isNull()),
                batch.notes,
            )
        if batch.pending(shares):
            incoming = _parse_valid_feed_rows(batch.rows, run)
            existing = shares.read(
                shares.partitions_of(incoming) if shares.partitions else []
            )
            unmatched = lookup_join(incoming, existing, incoming.columns, "left_anti")
            is_skewed = has_hot_offer(batch.rows)
            new_rows = range_partition_unless_skewed(
                unmatched, SHARE_KEY, is_skewed, estimate_partitions(batch.rows)
            ).distinct()
            shares.append(new_rows, batch.notes, clustered=not is_skewed)

    run_stream(feed, process_batch, stream_dir, options)
    return shares.read()


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain daily counts of total, invalid and late feed rows in ``<output_dir>/feed_monitor/counts``.

    There are only a few counters per day, so they all fit in Spark's state store. The store writes files
    for each shuffle partition, so start this stream with a low shuffle partition count.
    """
    stream_dir = output_path(spark, output_dir, "feed_monitor")
    feed = (
        parse_feed(
            read_input_stream(spark, data_dir, "buy_box", BUY_BOX_SCHEMA, options), run
        )
        .withColumn("is_weekly", col("reporting_range") == run.reporting_range)
        .selectExpr(
            "*",
            "CAST(loaded_at AS DATE) AS load_day",
            "datediff(load_day, CAST(period AS DATE)) AS lag_days",
        )
    )
    daily_metrics = feed.groupBy("load_day", "marketplace", "reporting_range").agg(
        *exprs(
            "count(*) AS row_count",
            "count_if(period IS NULL) AS bad_periods",
            "count_if(buy_box_percent IS NULL) AS missing_shares",
            f"count_if(is_weekly AND lag_days > {LATE_AFTER_DAYS}) AS late_rows",
            "max(lag_days) AS max_lag_days",
        )
    )
    counts = options.table(spark, f"{stream_dir}/counts", daily_metrics.schema)
    run_stream(
        daily_metrics,
        lambda batch: counts.replace(batch.rows),
        stream_dir,
        options,
        output_mode="complete",
    )
    return counts.read()
