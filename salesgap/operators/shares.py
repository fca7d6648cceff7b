"""Buy-box feed transformations: select a marketplace's weekly shares, deduplicate corrections and find leaders."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)

from salesgap.functions import exprs
from salesgap.functions.dates import (
    is_midnight_in,
    parse_midnight_date,
    parse_timestamp,
)
from salesgap.functions.measures import parse_measure
from salesgap.operators.filters import filter_without_pushdown
from salesgap.operators.skew import (
    repartition_unless_skewed,
    has_hot_key,
    estimate_partitions,
)
from salesgap.operators.strict import require_parseable
from salesgap.parameters import RunParameters
from salesgap.sources.schemas import BUY_BOX_SCHEMA, require_columns

HAS_PRODUCT_AND_SELLER = "product_id <> '' AND seller_name <> ''"
HAS_POSITIVE_SHARE = "buy_box_percent > 0"
# The date comes first because it is the partition column for stored shares.
SHARE_KEY = ("period", "product_id", "seller_name")

# Window over the same product's row exactly seven days earlier. Assumes one row per product and date.
PREVIOUS_WEEK_WINDOW = (
    "PARTITION BY product_id ORDER BY period RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
)

_SHARE_COLUMNS = (
    "CAST(product_code AS STRING) AS product_id",
    "CAST(buy_box_winning_seller AS STRING) AS seller_name",
    f"{parse_measure('observed_buy_box')} AS buy_box_percent",
)
_LOADED_AT = "CAST(loaded_at AS TIMESTAMP_NTZ) AS loaded_at"


def select_feed_columns(buy_box: DataFrame, with_load_time: bool = False) -> DataFrame:
    """Select the required raw columns. Only jobs that use load times need ``loaded_at``."""
    required_cols = [
        name for name in BUY_BOX_SCHEMA.names if with_load_time or name != "loaded_at"
    ]
    return require_columns(buy_box, required_cols, "buy_box")


def parse_period_timestamp(df: DataFrame, run: RunParameters) -> Column:
    """Parse the feed's ``period`` as a timestamp, returning null if it is unparseable."""
    if not run.period_format:
        return expr(parse_timestamp(df, "period"))
    pattern = lit(run.period_format)
    return when(
        try_to_timestamp("period", pattern).isNotNull(),
        to_timestamp_ntz("period", pattern),
    )


def _filter_by_dates(
    df: DataFrame, run: RunParameters, dates: Iterable[date] | None
) -> DataFrame:
    """Filter to midnight on ``dates``, if given. With a custom period format, first parse ``period`` as a timestamp."""
    if run.period_format:
        df = df.withColumn("period", parse_period_timestamp(df, run))
    return df if dates is None else df.filter(is_midnight_in(df, "period", dates))


def parse_feed(
    buy_box: DataFrame, run: RunParameters, dates: Iterable[date] | None = None
) -> DataFrame:
    """Parse rows for all marketplaces and ranges, using report column names and a nullable timestamp ``period``."""
    feed_df = _filter_by_dates(
        select_feed_columns(buy_box, with_load_time=True), run, dates
    )
    period = f"{parse_timestamp(feed_df, 'period')} AS period"
    return feed_df.selectExpr(
        *_SHARE_COLUMNS, period, "marketplace", "reporting_range", _LOADED_AT
    )


def filter_marketplace_rows(
    buy_box: DataFrame,
    run: RunParameters,
    dates: Iterable[date] | None = None,
    with_load_time: bool = False,
) -> DataFrame:
    """Filter raw rows to the run's marketplace and reporting range, and optionally to midnight on ``dates``.

    All three filters are pushed down to the scan. In strict mode, an unparseable period raises ``DirtyInputError``.
    """
    feed_df = select_feed_columns(buy_box, with_load_time).filter(
        (col("marketplace") == run.marketplace)
        & (col("reporting_range") == run.reporting_range)
    )
    if run.strict:
        require_parseable(
            feed_df, {"period": parse_period_timestamp(feed_df, run)}, "buy_box"
        )
    return _filter_by_dates(feed_df, run, dates)


def select_shares(
    buy_box: DataFrame,
    run: RunParameters,
    dates: Iterable[date] | None = None,
    with_load_time: bool = False,
) -> DataFrame:
    """Select product, seller, percent and date from the midnight rows of ``filter_marketplace_rows``.

    Duplicates and corrections are retained.
    """
    feed_df = filter_marketplace_rows(buy_box, run, dates, with_load_time)
    columns = [*_SHARE_COLUMNS, f"{parse_midnight_date(feed_df, 'period')} AS period"]
    shares_df = (
        feed_df.selectExpr(*columns, _LOADED_AT)
        if with_load_time
        else feed_df.selectExpr(*columns)
    )
    return (
        filter_without_pushdown(shares_df, "period IS NOT NULL")
        if dates is None
        else shares_df
    )


def select_shares_with_load_time(
    buy_box: DataFrame, run: RunParameters, dates: Iterable[date] | None = None
) -> DataFrame:
    """Select shares with a non-empty product and seller, including their load timestamp."""
    return select_shares(buy_box, run, dates, with_load_time=True).filter(
        HAS_PRODUCT_AND_SELLER
    )


def last_loaded(loads: DataFrame) -> DataFrame:
    """Deduplicate to the most recently loaded row per product, seller and date.

    The highest percent breaks ties, and nulls rank lowest in both fields. As a ``max`` aggregation,
    this is order-independent and idempotent.
    """
    latest_df = loads.groupBy("product_id", "period", "seller_name").agg(
        *exprs("max(struct(loaded_at, buy_box_percent)) AS latest")
    )
    return latest_df.selectExpr(
        "product_id",
        "seller_name",
        "period",
        "latest.buy_box_percent",
        "latest.loaded_at",
    )


def has_hot_product(buy_box: DataFrame, run: RunParameters) -> bool:
    """Return whether any product in the run's marketplace has too many rows for a single task."""
    return has_hot_key(
        filter_marketplace_rows(buy_box, replace(run, strict=False)), "product_code"
    )


def estimate_share_partitions(buy_box: DataFrame, run: RunParameters) -> int:
    """Estimate the number of partitions needed for the run's marketplace rows."""
    return estimate_partitions(
        filter_marketplace_rows(buy_box, replace(run, strict=False))
    )


def has_hot_offer(feed_df: DataFrame) -> bool:
    """Return whether any product-seller pair has too many raw feed rows for a single task."""
    return has_hot_key(
        feed_df.selectExpr("xxhash64(product_code, buy_box_winning_seller) AS offer"),
        "offer",
    )


def current_shares(
    buy_box: DataFrame, run: RunParameters, is_skewed: bool | None = None
) -> DataFrame:
    """Return the latest share per product, seller and date. Pass ``is_skewed``, if known, to skip skew detection."""
    is_skewed = has_hot_product(buy_box, run) if is_skewed is None else is_skewed
    return last_loaded(
        repartition_unless_skewed(
            select_shares_with_load_time(buy_box, run),
            "product_id",
            is_skewed,
            estimate_share_partitions(buy_box, run),
        )
    )


def get_positive_shares(
    buy_box: DataFrame, run: RunParameters, is_skewed: bool | None = None
) -> DataFrame:
    """Return the deduplicated shares with a positive buy-box percent."""
    return (
        current_shares(buy_box, run, is_skewed)
        .filter(HAS_POSITIVE_SHARE)
        .drop("loaded_at")
    )


def compute_leaders(positive_shares_df: DataFrame) -> DataFrame:
    """Compute the leader, share concentration and previous week's leader for each product and date.

    Sellers are aggregated first, so each product's window has only one row per date.
    """
    listings_df = positive_shares_df.groupBy("product_id", "period").agg(
        *exprs(
            "count(*) AS sellers",
            "min_by(seller_name, struct(-buy_box_percent, seller_name)) AS leader",
            "max(buy_box_percent) AS leader_percent",
            "try_divide(sum(pow(buy_box_percent, 2)), pow(sum(buy_box_percent), 2)) AS concentration",
        )
    )
    return listings_df.selectExpr(
        "*",
        f"first(leader) OVER ({PREVIOUS_WEEK_WINDOW}) AS previous_leader",
        f"first(leader_percent) OVER ({PREVIOUS_WEEK_WINDOW}) AS previous_leader_percent",
    )
