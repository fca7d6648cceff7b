"""Tests for request validation, ad-hoc SQL, input quarantine and incremental merges."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from salesgap import DirtyInputError
from salesgap.parameters import DEFAULT_RUN
from salesgap.plans import sellers_sql, snapshots_sql
from salesgap.plans.inputs import (
    buy_box_input_check,
    sales_input_quarantine,
    sql_source_query,
)
from salesgap.plans.publishing import run_request_validation
from salesgap.plans.sellers import buy_box_current_shares, seller_name_variants
from salesgap.plans.series_sql import CLEAN_SNAPSHOTS
from salesgap.plans.snapshots import sales_snapshot_merge, sales_version_history
from salesgap.plans.stages import date_parse_inferred
from salesgap.sources.inputs import read_sales_history
from salesgap.sources.table import read_stored
from tests.odd_rows import SNAPSHOTS, make_edge_case_tables
from tests.support import (
    Stopped,
    add_input_file,
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    sales_row,
    share,
    stopping_at_commit,
    sunday,
)

DAY = date(2025, 3, 30)
VALID_BODY = '{"projectId": "p", "startDate": "2025-03-30"}'
BAD_BODY_RESULT = (None, None, "bad_body")

# Synthetic request bodies, many of them intentionally malformed.
EXPECTED_BY_BODY = {
    VALID_BODY: ("p", DAY, "accepted"),
    f" \n{VALID_BODY}\t": ("p", DAY, "accepted"),
    '{"projectId": "a", "projectId": "b", "startDate": 1, "startDate": "2025-03-30"}': (
        "b",
        DAY,
        "accepted",
    ),
    '{"project\\u0049d": "\\u00e9", "startDate": "2025-03-30", "x": {"a": 1, "a": [2]}}': (
        "é",
        DAY,
        "accepted",
    ),
    '{"projectId": "41", "startDate": "2025-03-30", "body": 1, "_corrupt_record": "x"}': (
        "41",
        DAY,
        "accepted",
    ),
    '{"projectId": 41, "startDate": "2025-03-30"}': (None, DAY, "no_project"),
    '{"projectId": "p", "projectId": null}': (None, None, "no_project"),
    '{"projectId": "", "startDate": "x"}': (None, None, "no_project"),
    '{"projectid": "p", "inner": {"projectId": "p"}}': (None, None, "no_project"),
    '{"projectId": "p", "startDate": null}': ("p", None, "no_start_date"),
    '{"projectId": "p", "StartDate": "2025-03-30"}': ("p", None, "no_start_date"),
    '{"projectId": "p", "startDate": ""}': ("p", None, "bad_start_date"),
    '{"projectId": "p", "startDate": "2025-3-30"}': ("p", None, "bad_start_date"),
    '{"projectId": "p", "startDate": "2025-03-30\\n"}': ("p", None, "bad_start_date"),
    '{"projectId": "p", "startDate": "2025-02-30"}': ("p", None, "bad_start_date"),
    '{"projectId": "p", "startDate": {"a": 1, "a": 2}}': ("p", None, "bad_start_date"),
    '{"projectId": "p", "startDate": ["2025-03-30"]}': ("p", None, "bad_start_date"),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
        ],
        BAD_BODY_RESULT,
    ),
    **dict.fromkeys(
        [
            VALID_BODY + suffix
            for suffix in (" x", "}", "]", ",", ", {}", ', "x": 1', VALID_BODY)
        ],
        BAD_BODY_RESULT,
    ),
    **dict.fromkeys(
        [
            VALID_BODY[:-1] + suffix
            for suffix in (",}", ', "x": NaN}', ', "x": 01}', ', "x": "\n"}')
        ],
        BAD_BODY_RESULT,
    ),
}


def test_request_body_validation(spark, inputs):
    data_dir = inputs(
        run_requests=[
            (request_id, datetime(2025, 4, 1), body)
            for request_id, body in enumerate(EXPECTED_BY_BODY)
        ]
    )
    results = {
        row.request_id: tuple(row[1:])
        for row in run_request_validation(spark, data_dir).collect()
    }
    assert {
        body: results[request_id] for request_id, body in enumerate(EXPECTED_BY_BODY)
    } == EXPECTED_BY_BODY


def test_parameter_binding_prevents_sql_injection(spark, inputs):
    name = "x' OR 'a' = 'a"
    data_dir = inputs(buy_box=[share("A", name, 1), share("B", "other", 1)])
    statement = "SELECT product_code FROM buy_box ANTI JOIN sales_history WHERE buy_box_winning_seller = :name"
    assert_rows_equal(
        sql_source_query(
            spark, data_dir, statement=statement, parameters={"name": name}
        ),
        [("A",)],
    )


@pytest.mark.parametrize(
    ("statement", "rows"),
    [
        ("SELECT * FROM IDENTIFIER(:t)", 2),
        ("DESCRIBE buy_box", 7),
        ("EXPLAIN SELECT * FROM buy_box", 1),
        ("SELECT * FROM buy_box; -- note", 2),
    ],
)
def test_sql_resolves_input_tables_without_leaking_temp_views(
    spark, inputs, statement, rows
):
    data_dir = inputs(buy_box=[share("A", "s", 1), share("B", "s", 1)])
    result = sql_source_query(
        spark, data_dir, statement=statement, parameters={"t": "buy_box"}
    ).collect()
    assert len(result) == rows and "Exception" not in str(result)
    assert not spark.catalog.tableExists("buy_box")


def test_strict_mode_rejects_unparseable_share_period(spark, inputs):
    strict_run = replace(DEFAULT_RUN, strict=True, period_format="M/d/yyyy")
    assert (
        date_parse_inferred(
            spark, inputs(buy_box=[share("A", "s", 1, "3/30/2025")]), strict_run
        ).count()
        == 1
    )
    with pytest.raises(DirtyInputError, match="n/a"):
        date_parse_inferred(
            spark, inputs(buy_box=[share("A", "s", 1, "n/a")]), strict_run
        )


@pytest.mark.parametrize("statement", ["SELEC 1", "SELECT * FROM no_such_table"])
def test_invalid_sql_raises_analysis_exception(spark, odd_dir, statement):
    with pytest.raises(AnalysisException):
        sql_source_query(spark, odd_dir, statement=statement)


def test_each_sales_row_is_either_clean_or_quarantined(spark, odd_dir, tmp_path):
    invalid_df = sales_input_quarantine(spark, odd_dir, str(tmp_path))
    clean_df = read_stored(spark, str(tmp_path / "sales_clean"))
    assert_rows_equal(
        read_stored(spark, str(tmp_path / "sales_quarantine")), invalid_df
    )
    assert (
        clean_df.count() + invalid_df.count()
        == read_sales_history(spark, odd_dir).count()
    )
    assert clean_df.dtypes == [
        ("product_id", "string"),
        ("week", "date"),
        ("period", "date"),
        ("sales", "double"),
    ]
    assert (
        clean_df.drop("sales")
        .dropna()
        .filter("dayofweek(period) = 1")
        .distinct()
        .count()
        == clean_df.count()
    )


def test_invalid_share_rows_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    counts_df = buy_box_input_check(spark, odd_dir, output_dir=str(tmp_path))
    quarantine_df = read_stored(spark, str(tmp_path / "buy_box_quarantine"))
    quarantine_counts_df = quarantine_df.groupBy(
        "marketplace", "reporting_range", "verdict"
    ).count()
    assert_rows_equal(quarantine_counts_df, counts_df.filter("verdict <> 'ok'"))


def test_version_history_reconstructs_every_snapshot(spark, odd_dir):
    versions_df = sales_version_history(spark, odd_dir)
    for week in SNAPSHOTS:
        snapshot_df = versions_df.filter(
            f"valid_from <= '{week}' AND (valid_to IS NULL OR valid_to > '{week}')"
        )
        expected_sql = f"SELECT * EXCLUDE (week) FROM ({CLEAN_SNAPSHOTS}) WHERE week = '{week}' AND period IS NOT NULL"
        assert_rows_equal(
            snapshot_df.select("product_id", "period", "sales"),
            query_duckdb(odd_dir, expected_sql),
        )


def test_snapshot_merge_resumes_after_interruption(spark, odd_dir, tmp_path):
    with pytest.raises(Stopped), stopping_at_commit("last_known_sales", after=2):
        sales_snapshot_merge(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        sales_snapshot_merge(spark, odd_dir, str(tmp_path)),
        odd_dir,
        snapshots_sql.SALES_SNAPSHOT_MERGE,
    )


def test_snapshot_merge_handles_out_of_order_snapshots(spark, inputs, tmp_path):
    rows = make_edge_case_tables(seed=3)["sales_history"]
    latest_rows = [row for row in rows if row[1] in ("2025-04-06", "2025-4-6")]
    sales_snapshot_merge(spark, inputs(sales_history=latest_rows), str(tmp_path))
    data_dir = inputs(sales_history=rows)
    merged_df = sales_snapshot_merge(spark, data_dir, str(tmp_path))
    assert_matches_sql(merged_df, data_dir, snapshots_sql.SALES_SNAPSHOT_MERGE)


def test_merging_late_snapshot_rows_rewrites_only_affected_month(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        sales_history=[sales_row("A", sunday(-20), 1), sales_row("A", sunday(0), 2)]
    )
    files_before = set(
        sales_snapshot_merge(spark, data_dir, str(tmp_path)).inputFiles()
    )
    add_input_file(data_dir, "sales_history", [sales_row("B", sunday(0), 3)])
    merged_df = sales_snapshot_merge(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        merged_df.select("product_id", "sales"), [("A", 1), ("A", 2), ("B", 3)]
    )
    assert len(files_before & set(merged_df.inputFiles())) == 1
    assert set(
        sales_snapshot_merge(spark, data_dir, str(tmp_path)).inputFiles()
    ) == set(merged_df.inputFiles())


def test_share_merge_is_idempotent(spark, odd_dir, tmp_path):
    buy_box_current_shares(
        spark, odd_dir, output_dir=str(tmp_path), first_load_before=date(2025, 1, 15)
    )
    shares_df = buy_box_current_shares(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(shares_df, odd_dir, sellers_sql.BUY_BOX_CURRENT_SHARES)


def test_name_variants_normalize_only_case_spaces_and_unicode_form(spark, inputs):
    names = ["Größe Co", "Größe Co", " GRÖSSE  CO ", "Grosse Co", "Größe Co", "", " "]
    variants_df = seller_name_variants(
        spark, inputs(buy_box=[share("A", name, 1) for name in names])
    )
    assert_rows_equal(
        variants_df.drop("row_count"),
        [
            (names[0], names[0], 2),
            (names[2], names[0], 2),
            (names[3], names[3], 1),
            (names[4], names[4], 1),
        ]
        + [("", "", 2), (" ", "", 2)],
    )
