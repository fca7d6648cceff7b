"""Verify that results are unchanged when Spark recomputes shuffle output after an executor is lost."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from salesgap.llm import queries
from salesgap.sources.inputs import read_input
from tests.llm.support import sort_rows

# Use more partitions than cores so the loss occurs when only some of a stage's tasks have fetched their input.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "11",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_with_shuffle_loss(spark, action, max_retried_stages: int = 3):
    """Run ``action`` while dropping all shuffle output mid-stage, and return its result and the retried stage IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    disrupted_jobs, retried_stages = set(), set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while (
            wait([future], timeout=0.002).not_done
            and len(retried_stages) < max_retried_stages
        ):
            for job in filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            ):
                stage = status_tracker.getStageInfo(max(job.stageIds, default=-1))
                if stage and stage.currentAttemptId:
                    retried_stages.add(stage.stageId)
                elif (
                    stage and len(job.stageIds) > 1 and job.jobId not in disrupted_jobs
                ):
                    disrupted_jobs.add(job.jobId)
                    map_output_tracker.removeOutputsOnExecutor(
                        spark._jsc.sc().env().executorId()
                    )
    return future.result(), retried_stages


def formatted_conversations(spark, data_dir):
    return queries.conversation_digests(
        read_input(spark, data_dir, "conversations"), max_turns=3
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        formatted_conversations,
        queries.sampled_segmentations,
        queries.stored_token_ids,
        queries.secret_findings,
        queries.deduplicated_lines,
        queries.exact_copies,
        queries.packed_pieces,
        queries.embedding_neighbours,
        queries.near_copy_classes,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, settings, small_dir, query):
    expected = sort_rows(query(spark, small_dir).collect())
    with settings(MANY_PARTITIONS_CONF):
        rows, retried_stages = run_with_shuffle_loss(
            spark, lambda: query(spark, small_dir).collect()
        )
    assert sort_rows(rows) == expected
    if not retried_stages:
        pytest.skip("every stage had fetched its input before the loss")
