import numpy as np
import pyarrow as pa
import pytest

from salesgap.llm import convnet, queries
from salesgap.llm.quality import drop_low_quality, fit_quality_model, score_quality
from salesgap.sources.inputs import read_input
from tests.llm.support import EDGE_CASE_ROWS, documents, prose

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(100 + i, (prose if i % 2 else junk)(i, 60)) for i in range(60)]
    labels = [(100 + i, i % 2) for i in range(60)] + [
        (1, None),
        (None, 1),
        (2, 7),
        (5, 1),
        (5, 1),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        steps=80,
    )


def test_chunks_overlap_and_cover_every_byte():
    for length in (1, 127, 128, 129, 248, 249, 1000):
        text = (
            np.random.default_rng(length).integers(0, 250, length, np.uint8).tobytes()
        )
        chunks = [chunk.tobytes() for chunk in convnet.chunk_texts(pa.array([text]))[0]]
        windows = (
            text[offset : offset + convnet.FILTER_BYTES] for offset in range(length)
        )
        assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_layer_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = vars(convnet.ByteConvNet.untrained(rng))
    weights = {
        name: layer + rng.normal(0, 0.2, layer.shape)
        for name, layer in initial_weights.items()
    }
    chunks = rng.integers(0, 256, (8, convnet.CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1, 1, 0])
    loss, gradient = convnet.ByteConvNet(**weights).gradient(chunks, labels)
    for name, layer in weights.items():
        step = rng.normal(0, 1e-8, layer.shape)
        perturbed_loss, _ = convnet.ByteConvNet(
            **weights | {name: layer + step}
        ).gradient(chunks, labels)
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_rows = (
        scores_df.filter("held_out")
        .join(read_input(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flip_label_expr = (
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality) AS quality"
    )
    read_input(spark, small_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_input(spark, small_dir, "documents")
    base_model, flipped_model = (
        queries.train_quality_model(spark, docs_df, path)
        for path in (small_dir, str(tmp_path))
    )
    assert np.array_equal(base_model.filters, flipped_model.filters)


def test_end_of_long_text_affects_score(model):
    prefix = prose(1, 3000)
    clean_score, corrupted_score = model.probabilities(
        pa.array([prefix, prefix + junk(2, 20_000)])
    )
    assert corrupted_score < 0.5 < clean_score


def test_scores_all_edge_case_rows_and_treats_null_as_empty(spark, model):
    rows = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert dict(rows)[1] == pytest.approx(dict(rows)[2], abs=1e-6)


def test_drops_low_quality_rows_and_preserves_columns(spark, model):
    docs_df = documents(spark, [(1, prose(1, 80)), (2, junk(2, 80))])
    assert (
        drop_low_quality(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_quality_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert untrained_model.probabilities(pa.array(["", "text"])).tolist() == [0.5, 0.5]
    assert score_quality(empty_df, untrained_model).collect() == []
