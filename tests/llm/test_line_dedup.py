import numpy as np
import pytest

from salesgap.llm import queries, queries_sql
from salesgap.llm.line_dedup import drop_repeated_lines
from salesgap.llm.perfect_hash import PerfectHash
from salesgap.sources.inputs import read_input
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, query_documents
from tests.support import assert_rows_equal

PARAMETRIZE_PLANS = pytest.mark.parametrize("max_local_bytes", [0, 1 << 20])


@pytest.mark.parametrize("size", [1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.bits) <= 3.5 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_query_and_large_index_plan_match_reference_sql(spark, medium_dir):
    expected = query_documents(medium_dir, queries_sql.DEDUPLICATED_LINES)
    result = queries.deduplicated_lines(spark, medium_dir)
    assert_rows_equal(result, expected)
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()
    large_index_result = drop_repeated_lines(
        read_input(spark, medium_dir, "documents"), keys_per_shard=50, max_local_bytes=0
    )
    assert_rows_equal(
        large_index_result.selectExpr(
            "doc_id", "n_lines", "n_dropped", "sha2(text, 256)"
        ),
        expected,
    )


@PARAMETRIZE_PLANS
def test_line_dedup_handles_threshold_boundaries_and_edge_cases(spark, max_local_bytes):
    common = "twenty characters éé"
    short = "nineteen letters éé"
    infrequent = "a line in only two documents"
    rows = [
        (10, f"{common}\n{short}\n{infrequent}\n{infrequent}\n{common}"),
        (11, f"\t TWENTY characters éé\r\n{short}\n{infrequent}\n"),
        (12, f"{common}\n{short}\n{common}"),
        (13, "twenty characters ÉÉ\na row that is there twice over"),
        (None, common),
        *((-100 - i, common) for i in range(40)),
    ]
    expected = [
        (10, f"{short}\n{infrequent}\n{infrequent}", 5, 2),
        (11, f"{short}\n{infrequent}\n", 4, 1),
        (*rows[2], 3, 0),
        (*rows[3], 2, 0),
        *((doc_id, "", 1, 1) for doc_id, _ in rows[4:]),
        *(
            (doc_id, text or "", (text or "").count("\n") + 1, 0)
            for doc_id, text, _ in EDGE_CASE_ROWS
        ),
    ]
    result = drop_repeated_lines(
        documents(spark, rows + EDGE_CASE_ROWS),
        keys_per_shard=2,
        max_local_bytes=max_local_bytes,
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


@PARAMETRIZE_PLANS
@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_empty_input_or_index_drops_no_lines(spark, max_local_bytes, rows):
    result = drop_repeated_lines(
        documents(spark, rows), max_local_bytes=max_local_bytes - 1
    )
    assert sort_rows(result.collect()) == [(*row, 1, 0) for row in rows]
