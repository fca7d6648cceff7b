"""Exact deduplication that resolves the largest duplicate groups before the shuffle to avoid skew.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
Each group keeps the row with the longest original text, breaking ties by smallest ``doc_id``, nulls
last. Identical rows also count as duplicates, so exactly one row per group is kept.

A Misra-Gries summary finds candidate heavy hitters, and an exact aggregation verifies them and selects
the row to keep for each. The result is broadcast, so their duplicates are resolved map-side. Every other
digest accounts for at most ``1 / (counters + 1)`` of the rows and goes through a regular shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from salesgap.functions import exprs
from salesgap.llm.frequent import MisraGries, merge_summaries
from salesgap.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    shuffle_partitions,
    spread,
    materialize_step,
)

_DIGEST = r"unhex(sha2(regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]+', ''), 256)) AS digest"
# Each group keeps the row with the smallest rank key (the ``claim`` column).
_RANK_KEY = """struct(-length(coalesce(text, '')) AS shortness, doc_id IS NULL AS lacks_id, bigint(doc_id) AS doc_id)
            AS claim"""
_COUNTERS_PER_PARTITION = 16


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the exact ``group_size`` and minimum rank key (``winner``) of each heavy-hitter digest.

    A heavy hitter is a duplicated digest with more than ``1 / (counters + 1)`` of the rows, so there are at
    most ``counters`` of them. The default threshold is one sixteenth of a shuffle partition. ``digests``
    must have ``digest`` and ``claim`` columns, which are scanned twice.
    """
    counters = counters or _COUNTERS_PER_PARTITION * shuffle_partitions(digests)

    def summarise_partition(batches: Batches) -> Iterator[Columns]:
        summary = MisraGries(counters)
        for batch in batches:
            summary.add(batch["key"].to_numpy())
        yield summary.keys, summary.counts

    keyed = digests.selectExpr("*", "xxhash64(digest) AS key")
    candidates = merge_summaries(
        map_batches(keyed.select("key"), summarise_partition, "key long, count long"),
        counters,
    )
    candidate_stats = (
        keyed.join(broadcast(materialize_step(candidates)), "key", "left_semi")
        .groupBy("digest")
        .agg(*exprs("count(*) AS group_size", "min(claim) AS winner"))
    )
    return materialize_step(
        candidate_stats.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def find_duplicate_groups(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` of ``text`` for each row."""
    # The row id breaks ties between identical rows. It is materialized so that task retries see the same ids.
    digests = materialize_step(
        spread(docs.select("doc_id", "text"))
        .selectExpr(_DIGEST, _RANK_KEY)
        .withColumn(
            "claim", col("claim").withField("row", monotonically_increasing_id())
        )
    )
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    non_skewed = digests.join(heavy_hitters, "digest", "left_anti").selectExpr(
        "*",
        "count(*) OVER (PARTITION BY digest) AS group_size",
        "min(claim) OVER (PARTITION BY digest) AS winner",
    )
    return non_skewed.unionByName(digests.join(heavy_hitters, "digest")).selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim.row = winner.row AS kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns. Lower-ranked rows of heavy hitters are dropped before the shuffle."""
    rows = spread(docs).selectExpr("struct(*) AS doc", _DIGEST, _RANK_KEY)
    heavy_hitters = find_heavy_hitters(materialize_step(rows.drop("doc")), counters)
    candidates = rows.join(broadcast(heavy_hitters), "digest", "left").filter(
        "winner IS NULL OR claim <=> winner"
    )
    ranked = candidates.selectExpr(
        "doc", "row_number() OVER (PARTITION BY digest ORDER BY claim) AS place"
    )
    return ranked.filter("place = 1").select("doc.*")
