"""Synthetic test documents and the reference tokenizer used to verify results."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesgap.llm.tokens import vocabulary_file

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "digest",
    "claim",
    "place",
    "score",
    "block",
    "bit",
    "spans",
    "size",
    "row_hash",
    "queue",
    "key",
)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "ou", "ing", "es", "re", "on", "é", "ch", "st", "ly"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


# Nulls in every column, empty and very long texts, unusual characters, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, prose(4, 60_000), "books"),
    (5, "a row that is there twice over", "web"),
    (5, "a row that is there twice over", "web"),
    (6, "one id with two texts", "web"),
    (6, "is the second of them", ""),
    (None, "a row without any id", "books"),
    (-7, "﻿😀 İß \x00 ▁ 漢字  ́e  two  spaces <|endoftext|> it's\n", "web"),
    (2**62, "x" * 3000, "web"),
]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "web"))) for row in rows], schema
    )
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def query_documents(data_dir: str, query: str):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
