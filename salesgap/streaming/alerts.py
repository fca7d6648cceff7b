"""Share feed alerts. Active alerts are stored in a table, so late-arriving rows can add, update or retract them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesgap.functions import exprs
from salesgap.operators.shares import (
    HAS_PRODUCT_AND_SELLER,
    HAS_POSITIVE_SHARE,
    last_loaded,
    compute_leaders,
    select_shares,
    select_shares_with_load_time,
)
from salesgap.operators.skew import with_group_aggregates
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize, output_path
from salesgap.sources.schemas import BUY_BOX_SCHEMA
from salesgap.streaming.runner import (
    DEFAULT_OPTIONS,
    MicroBatch,
    StreamOptions,
    read_input_stream,
    run_stream,
)


def _get_first_wins(wins_df: DataFrame) -> DataFrame:
    """Return the earliest win per product and seller, breaking ties by highest percent."""
    earliest_df = wins_df.groupBy("product_id", "seller_name").agg(
        *exprs("min(struct(first_period, -first_percent AS negated)) AS win")
    )
    return earliest_df.selectExpr(
        "product_id", "seller_name", "win.first_period", "-win.negated AS first_percent"
    )


def _find_new_sellers(first_wins_df: DataFrame) -> DataFrame:
    with_min_period_df = with_group_aggregates(
        first_wins_df, ["product_id"], {"opened": "min(first_period)"}
    )
    return with_min_period_df.filter("first_period > opened").drop("opened")


def stream_new_seller_alerts(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Alert when a seller first wins buy box share on a product that other sellers won earlier.

    Alerts are stored in ``<output_dir>/new_sellers/alerts``. Each micro-batch recomputes and writes only
    the products it contains.
    """
    job_dir = output_path(spark, output_dir, "new_sellers")
    shares_df = select_shares(
        read_input_stream(spark, data_dir, "buy_box", BUY_BOX_SCHEMA, options), run
    )
    wins_df = shares_df.filter(
        f"{HAS_PRODUCT_AND_SELLER} AND {HAS_POSITIVE_SHARE}"
    ).selectExpr(
        "product_id",
        "seller_name",
        "period AS first_period",
        "buy_box_percent AS first_percent",
    )
    first_wins_table = options.product_table(
        spark, f"{job_dir}/first_wins", wins_df.schema
    )
    alerts_table = options.product_table(spark, f"{job_dir}/alerts", wins_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        # Both upserts are idempotent, so replaying a batch is safe.
        incoming_df = materialize(_get_first_wins(batch.rows))
        merged_df = materialize(
            _get_first_wins(first_wins_table.read(incoming_df).unionByName(incoming_df))
        )
        first_wins_table.put(incoming_df, merged_df)
        alerts_table.put(incoming_df, _find_new_sellers(merged_df))

    run_stream(wins_df, process_batch, job_dir, options)
    return alerts_table.read()


def _find_lead_losses(shares_df: DataFrame, own_seller: str) -> DataFrame:
    """Return the products and periods where ``own_seller`` lost the lead it held the previous week."""
    leader_changes_df = compute_leaders(shares_df.filter(HAS_POSITIVE_SHARE)).filter(
        "leader <> previous_leader"
    )
    losses_df = leader_changes_df.filter(col("previous_leader") == own_seller)
    own_shares_df = shares_df.filter(col("seller_name") == own_seller)
    return losses_df.join(own_shares_df, ["product_id", "period"], "left").selectExpr(
        "product_id",
        "period",
        "leader AS new_leader",
        "leader_percent AS new_leader_percent",
        "previous_leader_percent AS own_percent_before",
        "coalesce(buy_box_percent, 0) AS own_percent_now",
    )


def _include_shifted_periods(periods: Iterable[str], offset_days: int) -> set[str]:
    shifted_days = (
        date.fromisoformat(period).toordinal() + offset_days for period in periods
    )
    return {
        *periods,
        *(
            date.fromordinal(day).isoformat()
            for day in shifted_days
            if 1 <= day <= date.max.toordinal()
        ),
    }


def stream_storefront_loss_alerts(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Alert when the brand's storefront loses the lead on a product. Later corrections can retract an alert.

    Alerts are stored in ``<output_dir>/storefront_losses/alerts``.
    """
    job_dir = output_path(spark, output_dir, "storefront_losses")
    shares_df = select_shares_with_load_time(
        read_input_stream(spark, data_dir, "buy_box", BUY_BOX_SCHEMA, options), run
    )
    shares_table = options.table(
        spark, f"{job_dir}/current_shares", shares_df.schema, partition_by="period"
    )
    alerts_table = options.table(
        spark,
        f"{job_dir}/alerts",
        _find_lead_losses(shares_table.read([]), run.own_seller).schema,
        "period",
    )

    def process_batch(batch: MicroBatch) -> None:
        # A week's shares affect the alerts for that week and the next. This update is idempotent.
        affected_periods = _include_shifted_periods(
            shares_table.merge(batch.rows, last_loaded), 7
        )
        losses_df = _find_lead_losses(
            shares_table.read(_include_shifted_periods(affected_periods, -7)),
            run.own_seller,
        )
        alerts_table.replace(
            losses_df.filter(col("period").cast("string").isin(*affected_periods)),
            affected_periods,
        )

    run_stream(shares_df, process_batch, job_dir, options)
    return alerts_table.read()
