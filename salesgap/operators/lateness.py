"""Detection of late-arriving shares, loaded after their week was reported."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from salesgap.functions import exprs
from salesgap.operators.shares import select_shares
from salesgap.parameters import RunParameters


def reported_weeks(report_df: DataFrame) -> list[date]:
    """Return the distinct weeks in a report, oldest first."""
    return sorted(
        date.fromisoformat(period)
        for (period,) in report_df.selectExpr("period").distinct().collect()
    )


def find_late_arriving_shares(
    buy_box: DataFrame, report_df: DataFrame, run: RunParameters
) -> DataFrame:
    """Return share rows for reported weeks whose load date is after the week's ``last_run``."""
    runs_df = report_df.selectExpr(
        "CAST(period AS DATE) AS period", "CAST(report_run_date AS DATE) AS run_date"
    )
    last_runs_df = runs_df.groupBy("period").agg(*exprs("max(run_date) AS last_run"))
    shares_df = select_shares(
        buy_box, run, reported_weeks(report_df), with_load_time=True
    )
    # Safe to broadcast: there is only one row per reported week.
    return shares_df.join(broadcast(last_runs_df), "period").filter(
        "CAST(loaded_at AS DATE) > last_run"
    )
