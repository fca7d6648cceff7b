import json

import pytest

from salesgap.cli import main
from tests.support import WEEK, assert_rows_equal, sales_row, share, report_row, sunday


@pytest.fixture
def data_dir(spark, inputs):
    return inputs(
        sales_history=[sales_row("A", sunday(-1), 10), sales_row("A", WEEK, 20)],
        buy_box=[
            share("A", "s", 50),
            share("A", "s", 50, sunday(-1)),
            share("A", "t", 25, marketplace="Outlet"),
        ],
        published_report=[report_row("A", "old", sunday(-1))],
        report_batches=[(1, *report_row("B", "s"))],
        run_requests=[(1, None, json.dumps({"projectId": "p", "startDate": WEEK}))],
    )


def test_report_commands_end_to_end(spark, data_dir, tmp_path, capsys):
    def run_cli(*command):
        main(
            [
                *command,
                "--data",
                data_dir,
                "--target",
                str(tmp_path / "report"),
                "--as-of",
                "2025-04-09",
            ]
        )
        return json.loads(capsys.readouterr().out)

    assert [run_cli("adopt"), run_cli("adopt")] == [
        {"adopted": True},
        {"adopted": False},
    ]
    assert run_cli("publish", "--start-date", str(sunday(-1))) == {
        "status": "published",
        "rows_loaded": 1,
    }
    assert run_cli("catch-up") == {"weeks": [WEEK]}
    assert run_cli("backfill") == {"weeks": [str(sunday(-1)), WEEK]}
    assert run_cli("requests", "--log", str(tmp_path / "log")) == {
        "rows_loaded": {WEEK: 1}
    }
    assert run_cli("refresh") == {"rows_loaded": {}}
    assert run_cli("replay") == {"batches": [1]}
    main(
        [
            "export",
            "--target",
            str(tmp_path / "report"),
            "--start-date",
            WEEK,
            "--result",
            str(tmp_path / "copy"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "copy")).select("product_id", "lost_sales"),
        [("A", 10), ("B", 50)],
    )


def test_publishes_from_catalog_tables_to_view(spark, data_dir, tmp_path):
    for table in ("buy_box", "sales_history"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").createOrReplaceGlobalTempView(
            table
        )
    command = [
        "publish",
        "--database",
        "global_temp",
        "--target",
        str(tmp_path),
        "--view",
        "lost_sales",
    ]
    for week, expected in [
        (sunday(-9), []),
        (sunday(0), [(10,)]),
        (sunday(-1), [(10,), (5,)]),
    ]:
        main([*command, "--start-date", str(week)])
        assert_rows_equal(spark.sql("SELECT lost_sales FROM lost_sales"), expected)


def test_run_defaults_to_last_full_week(spark, data_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--as-of",
        "2025-04-06",
        "--marketplace",
        "Outlet",
        "--result",
        result_path,
        "--format",
        "csv",
    ]
    main(["run", "weekly_buy_box", "--data", data_dir, *options])
    assert_rows_equal(
        spark.read.csv(result_path, header=True), [("A", "t", "25.0", WEEK)]
    )


def test_sql_binds_named_parameter(data_dir, capsys):
    statement = "SELECT count(*) * 1000 FROM buy_box WHERE marketplace = :name"
    main(["sql", statement, "--data", data_dir, "--parameter", "name", "Main"])
    assert "2000" in capsys.readouterr().out


@pytest.mark.parametrize(
    "start_date", [[], ["--start-date", "2025-02-30"], ["--start-date", ""]]
)
def test_missing_or_invalid_start_date_exits_before_writing(tmp_path, start_date):
    with pytest.raises(SystemExit):
        main(
            [
                "publish",
                "--data",
                "/nowhere",
                "--target",
                str(tmp_path / "report"),
                *start_date,
            ]
        )
    assert not (tmp_path / "report").exists()


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"lost_sales_report", "stream_lost_sales", "pooled_sales_model"} <= set(
        job_descriptions
    )
    assert "adopt_published_report" not in job_descriptions


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["run", "publish_lost_sales", "--data", "/nowhere"])
    assert "needs --output-dir" in capsys.readouterr().err
