"""Streaming jobs that incrementally update the anchors, seller totals and report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from salesgap.functions import exprs
from salesgap.functions.dates import month_start
from salesgap.functions.measures import lost_sales_cents, total
from salesgap.operators.allocation import join_anchors, expected_sales
from salesgap.operators.series import baseline, product_series
from salesgap.operators.shares import select_shares
from salesgap.operators.skew import with_group_aggregates
from salesgap.operators.snapshots import (
    merge_repeated_sales,
    snapshot_weeks,
    parse_sales,
    parse_snapshots,
)
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize, output_path
from salesgap.sources.inputs import has_input, read_published_report, read_sales_history
from salesgap.sources.schemas import (
    BUY_BOX_SCHEMA,
    REPORT_BATCHES_SCHEMA,
    SALES_HISTORY_SCHEMA,
    build_empty_query,
)
from salesgap.streaming.runner import (
    DEFAULT_OPTIONS,
    MicroBatch,
    StreamOptions,
    read_input_stream,
    run_stream,
)

_PARTIAL_AGG_KEY = ("period", "seller_name", "imputed_percent")
_PARTIAL_SUM_COLUMNS = (
    "anchored_rows",
    "anchor_total",
    "anchored_cents",
    "imputed_rows",
)


def _build_partial_aggregates(shares: DataFrame, expected: DataFrame) -> DataFrame:
    """Compute each share row's contribution to its seller's weekly totals.

    Lost sales are computed immediately for a row with its own anchor. For an imputed row, the rounded amount
    depends on a running mean, so the row is only counted by percent and its amount is recomputed when its week changes.
    """
    return join_anchors(shares, expected).selectExpr(
        "period",
        "seller_name",
        "if(anchor IS NULL, buy_box_percent, NULL) AS imputed_percent",
        "bigint(anchor IS NOT NULL) AS anchored_rows",
        "anchor AS anchor_total",
        f"{lost_sales_cents('anchor', 'buy_box_percent')} AS anchored_cents",
        "bigint(anchor IS NULL) AS imputed_rows",
    )


def _merge_partial_aggregates(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_PARTIAL_AGG_KEY).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _PARTIAL_SUM_COLUMNS))
    )


def _compute_seller_totals(tallies: DataFrame) -> DataFrame:
    mean_anchors = tallies.groupBy("period").agg(
        *exprs("try_divide(sum(anchor_total), sum(anchored_rows)) AS mean_anchor")
    )
    imputed_cents = (
        f"imputed_rows * {lost_sales_cents('mean_anchor', 'imputed_percent')}"
    )
    # Safe to broadcast: there is only one row per date.
    return (
        tallies.join(broadcast(mean_anchors), "period")
        .groupBy("period", "seller_name")
        .agg(
            *exprs(
                "sum(anchored_rows + imputed_rows) AS row_count",
                "sum(imputed_rows) AS imputed_rows",
                f"({total('anchored_cents')} + {total(imputed_cents)}) / 100 AS lost_sales",
            )
        )
    )


def stream_lost_sales(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Update weekly lost sales per seller in ``<output_dir>/seller_totals/totals`` as share rows arrive.

    The sales history is treated as static. After a new sales snapshot, rerun with a new ``output_dir``.
    """
    stream_dir = output_path(spark, output_dir, "seller_totals")
    expected = materialize(expected_sales(read_sales_history(spark, data_dir), run))
    shares = select_shares(
        read_input_stream(spark, data_dir, "buy_box", BUY_BOX_SCHEMA, options), run
    )
    empty_partials = _build_partial_aggregates(
        spark.sql(build_empty_query(shares.schema)), expected
    )
    partials = options.table(
        spark, f"{stream_dir}/tallies", empty_partials.schema, month_start("period")
    )
    totals = options.table(
        spark,
        f"{stream_dir}/totals",
        _compute_seller_totals(empty_partials).schema,
        month_start("period"),
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.pending(partials):
            months = partials.merge(
                _build_partial_aggregates(batch.rows, expected),
                _merge_partial_aggregates,
                batch.notes,
            )
        else:
            months = partials.partitions_of(batch.rows)
        totals.replace(_compute_seller_totals(partials.read(months)), months)

    run_stream(shares, process_batch, stream_dir, options)
    return totals.read()


def stream_sales_baseline(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Update the latest week's anchors in ``<output_dir>/sales_baseline/anchors`` as sales snapshots arrive.

    Partial loads of the latest snapshot are merged, a newer snapshot replaces it, and older ones are ignored.
    A partial load recomputes and writes only the products it contains.
    """
    stream_dir = output_path(spark, output_dir, "sales_baseline")
    sales = read_input_stream(
        spark, data_dir, "sales_history", SALES_HISTORY_SCHEMA, options
    )

    def compute_anchors(rows: DataFrame) -> DataFrame:
        return baseline(product_series(rows), run).drop("period")

    empty_sales = spark.sql(build_empty_query(parse_sales(sales).schema))
    snapshot = options.product_table(
        spark, f"{stream_dir}/snapshot", empty_sales.schema
    )
    anchors = options.product_table(
        spark, f"{stream_dir}/anchors", compute_anchors(empty_sales).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        # Each table records its snapshot week in its commit metadata. Replaying a batch is idempotent.
        latest_weeks = snapshot_weeks(batch.rows)[-1:]
        if not latest_weeks or (
            week := latest_weeks[0].isoformat()
        ) < snapshot.notes.get("week", ""):
            return
        updates = merge_repeated_sales(parse_snapshots(batch.rows, latest_weeks))
        if snapshot.notes.get("week") == week:
            updates = materialize(updates)
            merged = materialize(
                merge_repeated_sales(snapshot.read(updates).unionByName(updates))
            )
            snapshot.put(updates, merged)
            if anchors.notes.get("week") == week:
                anchors.put(updates, compute_anchors(merged))
        else:
            snapshot.replace(updates, {"week": week})
        if anchors.notes.get("week") != week:
            anchors.replace(compute_anchors(snapshot.read()), {"week": week})

    run_stream(sales, process_batch, stream_dir, options)
    return anchors.read()


def _get_latest_runs(rows: DataFrame) -> DataFrame:
    """Return the rows with the highest ``batch_id`` per week and product. A null ``batch_id`` counts as the oldest."""
    with_latest_batch = with_group_aggregates(
        rows, ["period", "product_id"], {"latest_batch": "max(batch_id)"}
    )
    return with_latest_batch.filter("batch_id <=> latest_batch").drop("latest_batch")


def stream_report_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert incoming batches into the report, keeping the latest run for each week and product.

    The table at ``<output_dir>/report_upsert/report`` is seeded from the published report. It stores
    each row's ``batch_id``, so batches may arrive in parts and out of order.
    """
    stream_dir = output_path(spark, output_dir, "report_upsert")
    report = options.table(
        spark, f"{stream_dir}/report", REPORT_BATCHES_SCHEMA, partition_by="period"
    )
    if not report.notes and has_input(spark, data_dir, "published_report"):
        published = read_published_report(spark, data_dir).selectExpr(
            "*", "NULL AS batch_id"
        )
        report.append(published, notes={"adopted": "published_report"})

    def process_batch(batch: MicroBatch) -> None:
        if batch.pending(report):
            report.merge(batch.rows, _get_latest_runs, batch.notes)

    run_stream(
        read_input_stream(
            spark, data_dir, "report_batches", REPORT_BATCHES_SCHEMA, options
        ),
        process_batch,
        stream_dir,
        options,
    )
    return report.read()
