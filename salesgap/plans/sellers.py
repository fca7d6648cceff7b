"""Buy box seller analysis: current shares, leaders, tenure, name variants and marketplace presence."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesgap.functions import exprs
from salesgap.functions.dates import add_weeks, date_literal, is_sunday
from salesgap.functions.names import normalize_name
from salesgap.operators.shares import (
    HAS_POSITIVE_SHARE,
    SHARE_KEY,
    select_feed_columns,
    has_hot_offer,
    get_positive_shares,
    last_loaded,
    compute_leaders,
    filter_marketplace_rows,
    select_shares_with_load_time,
    parse_feed,
)
from salesgap.operators.skew import (
    range_partition_unless_skewed,
    lookup_join,
    estimate_partitions,
    with_group_aggregates,
)
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize, output_path
from salesgap.sources.inputs import read_buy_box
from salesgap.sources.table import StoredTable


def buy_box_current_shares(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    output_dir: str | None = None,
    first_load_before: date = date(2025, 3, 1),
) -> DataFrame:
    """Upsert duplicate, late and corrected shares into ``<output_dir>/current_shares``, keeping one row per key.

    A new table is initialized from the rows loaded before ``first_load_before``. All other rows are
    merged in, rewriting only the affected weekly partitions. The merge is idempotent.
    """
    buy_box = read_buy_box(spark, data_dir)
    shares = select_shares_with_load_time(buy_box, run)
    path = output_path(spark, output_dir, "current_shares")
    table = StoredTable(spark, path, last_loaded(shares).schema, partition_by="period")
    feed = filter_marketplace_rows(buy_box, replace(run, strict=False))
    is_skewed = has_hot_offer(feed)
    num_partitions = estimate_partitions(feed) + estimate_partitions(table.read())

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_loaded(
            range_partition_unless_skewed(df, SHARE_KEY, is_skewed, num_partitions)
        )

    if "first load before" not in table.notes:
        initial_load = shares.filter(f"loaded_at < {date_literal(first_load_before)}")
        table.merge(
            initial_load,
            deduplicate,
            notes={"first load before": first_load_before.isoformat()},
            clustered=not is_skewed,
        )
    cutoff = date_literal(date.fromisoformat(table.notes["first load before"]))
    table.merge(
        shares.filter(f"loaded_at >= {cutoff} OR loaded_at IS NULL"),
        deduplicate,
        clustered=not is_skewed,
    )
    return table.read()


def buy_box_leaders(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the buy box leader, share concentration and leader change flag for each product and week.

    The leader has the highest corrected share, with ties broken by ascending seller name. ``concentration``
    is the sum of squared shares (Herfindahl-Hirschman index), which is 1 for a single seller.
    """
    return compute_leaders(
        get_positive_shares(read_buy_box(spark, data_dir), run)
    ).selectExpr(
        "product_id",
        "period",
        "sellers",
        "leader",
        "leader_percent",
        "concentration",
        "previous_leader",
        "leader <> previous_leader AS changed",
    )


def seller_tenure_spells(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Return the spells of consecutive weeks in which a seller had a positive share of a product's buy box.

    One row per spell of consecutive Sundays. A spell is ``ongoing`` if it ends on the latest Sunday
    with a positive share in the feed.
    """
    positive_shares = get_positive_shares(read_buy_box(spark, data_dir), run).filter(
        is_sunday("period")
    )
    # Gaps and islands: the period minus row_number weeks is constant across consecutive weeks.
    row_number_expr = (
        "row_number() OVER (PARTITION BY product_id, seller_name ORDER BY period)"
    )
    spells = materialize(
        positive_shares.selectExpr(
            "*", f"{add_weeks('period', f'-{row_number_expr}')} AS spell"
        )
        .groupBy("product_id", "seller_name", "spell")
        .agg(
            *exprs(
                "min(period) AS first_period",
                "max(period) AS last_period",
                "count(*) AS weeks",
                "avg(buy_box_percent) AS mean_percent",
            )
        )
        .drop("spell")
    )
    latest_period = spells.selectExpr("max(last_period)").scalar()
    return spells.withColumn("ongoing", col("last_period") == latest_period)


def seller_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each seller name to its most frequent variant, so that totals are not split across variants.

    One row per distinct name in the feed. Variants differ only in case, spacing or Unicode normalization
    form; accents and punctuation are significant.
    """
    names = select_feed_columns(read_buy_box(spark, data_dir)).selectExpr(
        "buy_box_winning_seller AS seller_name"
    )
    name_counts = (
        names.filter("seller_name IS NOT NULL")
        .groupBy("seller_name")
        .agg(*exprs("count(*) AS row_count"))
    )
    return with_group_aggregates(
        name_counts.withColumn("spelling", normalize_name("seller_name")),
        ["spelling"],
        {
            "canonical_name": "min_by(seller_name, struct(-row_count, seller_name))",
            "variants": "count(*)",
        },
    ).drop("spelling")


def seller_marketplace_presence(
    spark: SparkSession, data_dir: str, run: RunParameters = DEFAULT_RUN
) -> DataFrame:
    """Compare the products each seller wins on the main marketplace and on others in the run's week.

    One row per seller and non-main marketplace, with distinct product counts for that marketplace, the
    main marketplace and their intersection.
    """
    feed = parse_feed(read_buy_box(spark, data_dir), run, [run.start_date])
    week_feed = feed.filter(col("reporting_range") == run.reporting_range)
    wins = week_feed.dropna(subset=["product_id", "seller_name", "marketplace"]).filter(
        HAS_POSITIVE_SHARE
    )
    listings = materialize(
        wins.selectExpr("seller_name", "product_id", "marketplace").distinct()
    )

    is_main = col("marketplace") == run.marketplace
    main_listings = listings.filter(is_main).selectExpr(
        "seller_name", "product_id", "true AS on_main"
    )
    non_main_counts = (
        lookup_join(
            listings.filter(~is_main), main_listings, ["seller_name", "product_id"]
        )
        .groupBy("seller_name", "marketplace")
        .agg(*exprs("count(*) AS products", "count(on_main) AS common_products"))
    )
    main_counts = main_listings.groupBy("seller_name").agg(
        *exprs("count(*) AS main_products")
    )
    return lookup_join(non_main_counts, main_counts, ["seller_name"]).selectExpr(
        "seller_name",
        "marketplace",
        "products",
        "coalesce(main_products, 0) AS main_products",
        "common_products",
    )
