"""What keeps the jobs fast on large data: pushed filters, few shuffles, and plans that split a hot key."""

import re
from dataclasses import replace
from pathlib import Path, PurePath
from unittest import mock
from urllib.parse import urlparse

import pytest

from salesgap import session
from salesgap.models.aliases import seller_alias_resolution
from salesgap.operators import overlap
from salesgap.operators.allocation import weeks_report
from salesgap.operators.shares import has_hot_product
from salesgap.parameters import DEFAULT_RUN
from salesgap.plans import (
    accuracy,
    dashboards,
    inputs,
    report,
    rivalry,
    sellers,
    series,
    snapshots,
    stages,
)
from salesgap.sources.inputs import read_buy_box, read_sales_history
from salesgap.streaming.reports import stream_sales_baseline
from tests.odd_rows import make_edge_case_tables
from tests.statements import REFERENCE_SQL_BY_JOB
from tests.support import (
    SCHEMAS,
    add_input_file,
    assert_matches_sql,
    assert_rows_equal,
    sales_row,
    share,
    sunday,
)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """The odd rows plus one product with over a third of all rows and hundreds of sellers, in several files."""
    folder = tmp_path_factory.mktemp("hot")
    tables = make_edge_case_tables(seed=5)
    for table in SCHEMAS:
        add_input_file(folder, table, tables[table])
    for part in range(4):
        numbers = range(part, 8000, 4)
        add_input_file(
            folder,
            "buy_box",
            [
                share("101", f"s{n % 401}", n * 37 % 101, sunday(-(n % 3)))
                for n in numbers
            ],
        )
        add_input_file(
            folder,
            "sales_history",
            [sales_row("101", sunday(-2 * (n % 40)), n) for n in numbers],
        )
    return str(folder)


@pytest.fixture(scope="module")
def partitioned_dir(spark, small_dir, tmp_path_factory):
    """The sample sales, laid out with one folder per snapshot date."""
    folder = tmp_path_factory.mktemp("partitioned")
    read_sales_history(spark, small_dir).write.partitionBy("week").parquet(
        f"{folder}/sales_history.parquet"
    )
    return str(folder)


def get_executed_plan(rows) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_week_and_snapshot_filters_reach_the_scan(spark, small_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        shares = get_executed_plan(report.weekly_buy_box(spark, small_dir))
        sales = get_executed_plan(series.latest_sales_snapshot(spark, small_dir))
    assert all(
        pushed in shares
        for pushed in ("EqualTo(marketplace,Main)", "In(period, [2025-03-30,")
    )
    assert "loaded_at" not in shares
    assert "In(week, [2025-04-06," in sales


def test_older_snapshot_folders_are_skipped(spark, partitioned_dir):
    assert re.search(
        r"PartitionFilters: \[week#\d+ IN",
        get_executed_plan(report.sales_baseline(spark, partitioned_dir)),
    )


@pytest.mark.parametrize("job", [report.sales_baseline, stream_sales_baseline])
def test_partitioned_input_gives_the_same_results(
    spark, small_dir, partitioned_dir, job
):
    assert_matches_sql(
        job(spark, partitioned_dir), small_dir, REFERENCE_SQL_BY_JOB[job]
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (report.weekly_buy_box, 0),
        (report.sales_baseline, 1),
        (series.sales_forecast, 1),
        (series.sales_trailing_mean, 1),
        (series.sales_gap_runs, 1),
        (snapshots.snapshot_revisions, 1),
        (sellers.buy_box_leaders, 1),
        (accuracy.forecast_backtest, 2),
    ],
)
def test_rows_are_shuffled_once_and_never_leave_the_jvm(
    spark, small_dir, job, expected
):
    plan = get_executed_plan(job(spark, small_dir))
    assert len(re.findall(r"\bExchange ", plan)) == expected, plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_a_hot_product_is_reduced_before_it_is_brought_together(
    spark, hot_dir, medium_dir
):
    assert not has_hot_product(read_buy_box(spark, medium_dir), DEFAULT_RUN)
    assert has_hot_product(read_buy_box(spark, hot_dir), DEFAULT_RUN)
    for job in (report.sales_baseline, sellers.buy_box_leaders):
        plan = get_executed_plan(job(spark, hot_dir))
        assert "partial_max" in plan[plan.rindex("Exchange ") :]


@pytest.mark.parametrize(
    "job",
    [
        report.lost_sales_report,
        report.lost_sales_point_in_time,
        inputs.buy_box_share_audit,
        inputs.monthly_share_reconciliation,
        snapshots.snapshot_revisions,
        sellers.buy_box_leaders,
        sellers.seller_tenure_spells,
        rivalry.seller_overlap_pairs,
        rivalry.share_transfer_matrix,
    ],
)
def test_the_plans_for_a_hot_product_give_the_same_results(
    spark, hot_dir, settings, job
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(job(spark, hot_dir), hot_dir, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job", [report.lost_sales_report, inputs.monthly_share_reconciliation]
)
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_results_do_not_depend_on_how_partitions_are_merged(
    spark, odd_dir, settings, job, adaptive
):
    partitions = str(3 * spark.sparkContext.defaultParallelism)
    with settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": adaptive,
        }
    ):
        assert_matches_sql(job(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_JOB[job])


def test_a_crowd_of_identical_sellers_is_grouped_without_being_paired(spark, inputs):
    crowd = 30_000
    names = sorted(f"twin {n * 2654435761 % 16**8:08x}" for n in range(crowd))
    rows = [share(product, name, 1) for name in names for product in "ABC"]
    data_dir = inputs(
        buy_box=rows + [share(product, "wider", 1, sunday(-9)) for product in "ABCD"]
    )
    networks = rivalry.seller_networks(spark, data_dir).drop("seller_name").distinct()
    assert_rows_equal(networks, [(names[0], crowd + 1, crowd)])
    businesses = (
        seller_alias_resolution(spark, data_dir)
        .select("business", "accounts")
        .distinct()
    )
    assert_rows_equal(businesses, [(names[0], crowd), ("wider", 1)])


@pytest.mark.parametrize("own_products", [5, 10])
def test_sellers_that_share_only_a_few_common_products_are_never_paired(
    spark, own_products
):
    crowd = 30_000
    # The first 200 sellers have their own products two by two, and so form 100 links.
    owner = "CASE WHEN n <= 3 THEN -1 WHEN id < 200 THEN id DIV 2 ELSE id END"
    numbered = spark.range(crowd).selectExpr(
        "id", f"explode(sequence(1, {3 + own_products})) AS n"
    )
    ranges = numbered.selectExpr(
        "string(id) AS seller_name", f"concat(n, '/', {owner}) AS product_id"
    )
    with mock.patch.object(
        overlap, "match_sides", wraps=overlap.match_sides
    ) as pairing:
        assert (
            overlap.find_overlapping_sellers(
                ranges, rivalry.MIN_SHARED_PRODUCTS, rivalry.MIN_LINK_OVERLAP
            ).count()
            == 100
        )
    assert overlap.match_sides(*pairing.call_args.args).count() < crowd


def test_sellers_that_only_joined_common_products_together_are_not_compared_as_aliases(
    spark, inputs
):
    names = [f"{number * 2654435761 % 10**9} Outlet" for number in range(3000)]
    rows = [share(f"{name}/{own}", name, 1) for name in names for own in range(10)]
    rows += [share(common, name, 1) for name in names for common in "ABC"]
    data_dir = inputs(
        buy_box=rows + [share(common, "first", 1, sunday(-9)) for common in "ABC"]
    )
    with mock.patch.object(
        overlap, "match_sides", wraps=overlap.match_sides
    ) as pairing:
        assert seller_alias_resolution(spark, data_dir).filter("accounts > 1").isEmpty()
    assert all(
        overlap.match_sides(*call.args).count() <= len(rows)
        for call in pairing.call_args_list
    )


def test_the_mean_anchors_of_a_backfill_join_counts_instead_of_share_rows(
    spark, small_dir, settings
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = weeks_report(
            read_buy_box(spark, small_dir),
            read_sales_history(spark, small_dir),
            DEFAULT_RUN,
        )
        _, means = get_executed_plan(rows).split("BroadcastExchange")
    assert re.search(
        r"Join.*HashAggregate\(keys=\[product_id#\d+, period#\d+\], functions=\[count",
        means,
        re.DOTALL,
    )


def test_a_run_that_names_its_snapshot_and_skew_scans_for_neither(spark, small_dir):
    run = replace(DEFAULT_RUN, snapshot="2025-04-06", hot_product=False)
    with mock.patch.multiple(
        "salesgap.operators.snapshots", snapshot_weeks=None, has_hot_key=None
    ):
        assert_matches_sql(
            report.sales_baseline(spark, small_dir, run),
            small_dir,
            REFERENCE_SQL_BY_JOB[report.sales_baseline],
        )


def test_a_loop_keeps_only_its_last_pass(spark):
    state = session.IterationCheckpointer()
    first = state.save(spark.range(3))
    files = [Path(urlparse(file).path) for file in first.inputFiles()]
    assert state.save(first.filter("id > 0")).count() == 2
    assert files and not any(file.exists() for file in files)


def test_anchors_too_large_to_broadcast_are_joined_with_the_hot_product_split(
    spark, hot_dir, settings
):
    scaled_down = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with settings(scaled_down):
        assert "skew=true" in get_executed_plan(stages.join_anchor(spark, hot_dir))


def test_a_sellers_top_products_are_cut_before_the_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(dashboards.top_products_per_seller(spark, small_dir)),
    )


def test_intermediate_results_go_to_the_shared_folder(spark):
    shared = urlparse(session.shared_folder(spark)).path
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(
        PurePath(urlparse(file).path).is_relative_to(shared) for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2, 1, 1024]"]
)
def test_a_cluster_must_name_its_shared_folder(master):
    cluster = mock.Mock(conf={"spark.master": master})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(cluster)
    cluster.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert session.shared_folder(cluster) == "hdfs:///shared"
