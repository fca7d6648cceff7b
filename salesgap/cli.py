"""Command-line interface for publishing reports and running jobs by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from salesgap import publish
from salesgap.jobs import all_jobs
from salesgap.parameters import RunParameters, parse_date_parameter
from salesgap.session import build_session
from salesgap.sources.inputs import query_inputs, read_input
from salesgap.sources.report_table import ReportTable
from salesgap.sources.table import read_stored
from salesgap.streaming.runner import StreamOptions

_RUN_OPTIONS = ("marketplace", "reporting_range", "own_seller")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Arguments are validated before Spark starts, and any summary is printed as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        run = _build_run_parameters(args)
        if (
            args.command == "run"
            and not args.output_dir
            and _accepts_parameter(all_jobs()[args.job], "output_dir")
        ):
            raise ValueError(f"{args.job} keeps tables, so it needs --output-dir")
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesgap").setLevel(logging.INFO)
    spark = build_session()
    if args.view:
        ReportTable(spark, args.target).expose(args.view)
    summary = args.action(spark, args, run)
    if summary is not None:
        print(json.dumps(summary, sort_keys=True))


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _build_run_parameters(args: argparse.Namespace) -> RunParameters:
    as_of = (
        date.today()
        if args.as_of is None
        else parse_date_parameter(args.as_of, "as_of")
    )
    last_full_week = as_of - timedelta(days=as_of.isoweekday() % 7 + 7)
    overrides = {
        name: getattr(args, name)
        for name in _RUN_OPTIONS
        if getattr(args, name) is not None
    }
    start_date = last_full_week if args.start_date is None else args.start_date
    overrides |= {
        "period_format": args.period_format,
        "strict": args.strict,
        "snapshot": args.snapshot,
    }
    return RunParameters(start_date, as_of, **overrides)


def _read_inputs(
    spark: SparkSession, args: argparse.Namespace, *tables: str
) -> list[DataFrame]:
    if args.database:
        return [spark.table(f"{args.database}.{table}") for table in tables]
    return [read_input(spark, args.data, table) for table in tables]


def _adopt(spark: SparkSession, args: argparse.Namespace, run: RunParameters) -> dict:
    (published,) = _read_inputs(spark, args, "published_report")
    return {"adopted": publish.adopt(published, ReportTable(spark, args.target))}


def _publish(spark: SparkSession, args: argparse.Namespace, run: RunParameters) -> dict:
    inputs = _read_inputs(spark, args, "buy_box", "sales_history")
    return asdict(publish.publish_week(*inputs, ReportTable(spark, args.target), run))


def _backfill(
    spark: SparkSession, args: argparse.Namespace, run: RunParameters
) -> dict:
    inputs = _read_inputs(spark, args, "buy_box", "sales_history")
    return {
        "weeks": publish.publish_all_weeks(
            *inputs, ReportTable(spark, args.target), run
        )
    }


def _catch_up(
    spark: SparkSession, args: argparse.Namespace, run: RunParameters
) -> dict:
    inputs = _read_inputs(spark, args, "buy_box", "sales_history")
    return {"weeks": publish.catch_up(*inputs, ReportTable(spark, args.target), run)}


def _refresh(spark: SparkSession, args: argparse.Namespace, run: RunParameters) -> dict:
    inputs = _read_inputs(spark, args, "buy_box", "sales_history")
    return {
        "rows_loaded": publish.refresh(*inputs, ReportTable(spark, args.target), run)
    }


def _serve_requests(
    spark: SparkSession, args: argparse.Namespace, run: RunParameters
) -> dict:
    inputs = _read_inputs(spark, args, "run_requests", "buy_box", "sales_history")
    request_log = publish.open_request_log(spark, args.log)
    return {
        "rows_loaded": publish.serve_requests(
            *inputs, ReportTable(spark, args.target), request_log, run
        )
    }


def _replay(spark: SparkSession, args: argparse.Namespace, run: RunParameters) -> dict:
    (batches,) = _read_inputs(spark, args, "report_batches")
    return {"batches": publish.replay_batches(batches, ReportTable(spark, args.target))}


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        result.write.format(args.format).option("header", True).save(args.result)
    else:
        result.show()


def _export(spark: SparkSession, args: argparse.Namespace, run: RunParameters) -> None:
    report = read_stored(spark, args.target)
    _output_result(
        (
            report.filter(report.period == run.start_date.isoformat())
            if args.start_date
            else report
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace, run: RunParameters) -> None:
    _output_result(
        query_inputs(spark, args.data, args.statement, dict(args.parameter)), args
    )


def _run_job(spark: SparkSession, args: argparse.Namespace, run: RunParameters) -> None:
    job = all_jobs()[args.job]
    options = StreamOptions(
        args.files_per_batch, args.poll_seconds, clear_superseded=args.clear_superseded
    )
    kwargs = {
        "run": run,
        "output_dir": args.output_dir,
        "options": options,
        "clear_superseded": args.clear_superseded,
    }
    accepted_kwargs = {
        name: value for name, value in kwargs.items() if _accepts_parameter(job, name)
    }
    _output_result(job(spark, args.data, **accepted_kwargs), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesgap", description="Weekly lost sales per buy-box seller, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' accepts")

    def add_command(
        name: str, action: Callable, help_text: str, needs_week: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(action=action, view=None)
        sub.add_argument(
            "--start-date",
            required=needs_week,
            help="the Sunday of the week to report, as YYYY-MM-DD",
        )
        sub.add_argument("--as-of", help="the day of the run (default: today)")
        sub.add_argument(
            "--snapshot",
            help="the date of the newest sales snapshot (default: look it up)",
        )
        for option in _RUN_OPTIONS:
            sub.add_argument(
                f"--{option.replace('_', '-')}",
                help=f"default: {getattr(RunParameters, option)}",
            )
        sub.add_argument(
            "--period-format",
            help="Spark date pattern of the feed's periods (default: ISO)",
        )
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on unreadable dates and repeated sales keys",
        )
        return sub

    def add_write_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="folder of the input tables")
        source.add_argument("--database", help="catalog database of the input tables")
        sub.add_argument("--target", required=True, help="folder of the report table")
        sub.add_argument(
            "--view",
            help="catalog name under which this and all later writes are visible",
        )
        return sub

    def add_result_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--result",
            help="new folder for the whole result (default: print its first rows)",
        )
        sub.add_argument(
            "--format",
            default="parquet",
            help="file format of the result (default: parquet)",
        )
        return sub

    add_write_args(
        add_command(
            "adopt", _adopt, "start a new report table from the published_report input"
        )
    )
    add_write_args(
        add_command(
            "publish", _publish, "compute one week and store it", needs_week=True
        )
    )
    add_write_args(
        add_command("backfill", _backfill, "rebuild every week of the share feed")
    )
    add_write_args(
        add_command(
            "catch-up", _catch_up, "publish the weeks that the report table lacks"
        )
    )
    add_write_args(
        add_command(
            "refresh", _refresh, "publish again the weeks whose shares arrived late"
        )
    )
    add_write_args(add_command("replay", _replay, "apply the waiting batches in order"))
    requests = add_write_args(
        add_command(
            "requests",
            _serve_requests,
            "publish the weeks that new run requests ask for",
        )
    )
    requests.add_argument(
        "--log", required=True, help="folder of the table of served requests"
    )

    export = add_result_args(
        add_command(
            "export",
            _export,
            "copy the report table, or one week of it, to plain files",
        )
    )
    export.add_argument("--target", required=True, help="folder of the report table")

    sql = add_result_args(
        add_command("sql", _run_sql, "run a SQL statement over the input tables")
    )
    sql.add_argument("statement")
    sql.add_argument("--data", required=True, help="folder of the input tables")
    sql.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    job = add_result_args(
        add_command("run", _run_job, "run one job, by default for the last full week")
    )
    job.add_argument("job", choices=all_jobs(), metavar="job")
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument(
        "--output-dir", help="folder for the job's tables; required if it keeps any"
    )
    job.add_argument(
        "--clear-superseded",
        action="store_true",
        help="delete files that this run wrote and replaced",
    )
    job.add_argument(
        "--files-per-batch", type=int, help="streams: the most files in one micro-batch"
    )
    job.add_argument(
        "--poll-seconds",
        type=int,
        help="streams: keep running and look for files this often",
    )
    return parser
