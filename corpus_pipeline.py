"""Corpus pipeline: filter, deduplicate, redact and pack raw documents into training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from salesgap.llm.exact_dedup import drop_exact_duplicates
from salesgap.llm.jaccard import drop_near_duplicates
from salesgap.llm.quality import drop_low_quality
from salesgap.llm.queries import pack_with_checksums, train_quality_model
from salesgap.llm.secret_scan import redact_secrets
from salesgap.llm.tasks import materialize_step
from salesgap.session import IterationCheckpointer
from salesgap.sources.inputs import read_input


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table in ``sf_dir`` and drop the documents it rejects."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates (shingle Jaccard threshold 0.75)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present. No documents are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token windows that each preserve the source mix. Return the segments and their ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet.

    Each checkpoint is released once the next is written, so copies of the corpus do not accumulate.
    """
    docs = read_input(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir), checkpointer.save)
    return docs
