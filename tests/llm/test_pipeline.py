import re
from unittest import mock

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salesgap import session
from salesgap.llm.queries import WORD_VOCABULARY
from salesgap.llm.queries_sql import EXACT_DUPLICATES, NEAR_DUPLICATE_GROUPS
from salesgap.sources.inputs import read_input
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    query_documents,
    reference_token_ids,
    unpack_token_ids,
)


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, tmp_path):
    data_dirs = [medium_dir]
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, read_input(spark, data_dirs[-1], "documents"), medium_dir
        )
        result_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        data_dirs.append(f"{tmp_path}/{name}")
    *document_dfs, pieces_df = (
        read_input(spark, data_dir, "documents") for data_dir in data_dirs
    )
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    _, filtered, exact_deduped, near_deduped, redacted = (
        {row.doc_id: row for row in df.collect()} for df in document_dfs
    )

    labels = read_input(spark, medium_dir, "labels").collect()
    assert sum(
        (label.doc_id in filtered) == bool(label.quality) for label in labels
    ) >= 0.98 * len(labels)
    assert (
        set(exact_deduped)
        == set(query_documents(data_dirs[1], EXACT_DUPLICATES)["keep_id"].to_pylist())
        < set(filtered)
    )
    assert (
        set(near_deduped)
        == set(
            query_documents(data_dirs[2], NEAR_DUPLICATE_GROUPS)[
                "component_id"
            ].to_pylist()
        )
        < set(exact_deduped)
    )

    secret_pattern = re.compile("[0-9a-f]{32}")
    assert any(secret_pattern.search(row.text) for row in near_deduped.values())
    for doc_id, row in near_deduped.items():
        assert (redacted[doc_id] != row) == bool(secret_pattern.search(row.text))
        assert not secret_pattern.search(redacted[doc_id].text) and redacted[
            doc_id
        ].n_chars == len(redacted[doc_id].text)

    packed_ids = {doc_id: [] for doc_id in redacted}
    for piece in pieces_df.orderBy("start").collect():
        packed_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert packed_ids == {
        doc_id: [*reference_token_ids(WORD_VOCABULARY, row.text), 2]
        for doc_id, row in redacted.items()
    }


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, [-7, 3, 4, 2**62, 5, 6, 6, None]), ([], [])]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, kept):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    first_pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    )
    assert sorted((piece.doc_id for piece in first_pieces), key=str) == kept


def test_pipeline_cleans_up_intermediate_text_copies(spark, small_dir, tmp_path):
    with mock.patch.object(session, "shared_folder", return_value=str(tmp_path)):
        pieces_df = corpus_pipeline.run(spark, small_dir)
    columns_per_file = [
        pq.read_schema(path).names for path in tmp_path.rglob("*.parquet")
    ]
    assert pieces_df.columns in columns_per_file and not any(
        "text" in columns for columns in columns_per_file
    )
    assert pieces_df.count() > 0
