"""Compare each job's output with its reference SQL on sample, edge-case and empty tables.

Jobs with no SQL equivalent are tested separately; this module only checks that they return no rows for empty input.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesgap.jobs import all_jobs
from tests.statements import REFERENCE_SQL_BY_JOB
from tests.support import assert_matches_sql

CASES = [
    (job, tables) for job in REFERENCE_SQL_BY_JOB for tables in ("small_dir", "odd_dir")
]
CASES += [(job, "empty_dir") for job in all_jobs().values()]


def _assert_job_output(spark, job, data_dir):
    result_df = job(spark, data_dir)
    if job in REFERENCE_SQL_BY_JOB:
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL_BY_JOB[job])
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently and yield their futures. Running serially would leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                _assert_job_output,
                spark,
                case["job"],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_returns_expected_rows(checks, job, tables):
    checks[job, tables].result()
