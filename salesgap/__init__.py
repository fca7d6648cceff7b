"""Estimate, on Spark, how much of each product's weekly sales went to each seller that held its buy box."""

from salesgap.operators.allocation import week_baseline, week_report, weeks_report
from salesgap.operators.strict import DirtyInputError
from salesgap.parameters import RunParameters
from salesgap.publish import (
    adopt,
    catch_up,
    publish_all_weeks,
    publish_week,
    publish_weeks,
    refresh,
    replay_batches,
    serve_requests,
)
from salesgap.session import build_session
from salesgap.sources.report_table import ReportTable
from salesgap.sources.schemas import SchemaError
from salesgap.sources.table import read_stored

__all__ = [
    "DirtyInputError",
    "ReportTable",
    "RunParameters",
    "SchemaError",
    "adopt",
    "build_session",
    "catch_up",
    "publish_all_weeks",
    "publish_week",
    "publish_weeks",
    "read_stored",
    "refresh",
    "replay_batches",
    "serve_requests",
    "week_baseline",
    "week_report",
    "weeks_report",
]
