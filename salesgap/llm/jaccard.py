"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical sets are deduplicated, and sets with too few shared shingles are pruned (``shingles``). The
rest are grouped by a common prefix token, and large groups are split into blocks. A set is shuffled
only to groups where it has a candidate match after prefix and positional filtering. Each pair of blocks
forms a tile of bounded size that one task joins (``set_join``), so candidate pairs are never
materialized as rows.

Rows are compared by text only, and identical rows count as duplicates. A row with a null id matches
normally but never supplies its component's id. Null texts and texts without words match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from salesgap.functions import exprs
from salesgap.llm.arrays import from_lists
from salesgap.llm.set_join import SetJoin
from salesgap.llm.shingles import (
    RARITY_SHIFT,
    SET_KEY_COLUMNS,
    build_profiles_and_candidate_sets,
)
from salesgap.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    iter_sorted_groups,
    spread,
    materialize_step,
)
from salesgap.operators.components import connected_components
from salesgap.operators.skew import lookup_join, with_group_aggregates

_ROW_HASH = "xxhash64(bigint(doc_id), coalesce(text, '')) AS row_hash"
_ROWS_PER_BATCH = 100_000


@dataclass(frozen=True)
class JoinOptions:
    """Similarity settings and per-task size limits. The limits affect the query plan, never the result.

    Attributes:
        words_per_shingle: Number of words in a shingle.
        threshold: Minimum Jaccard similarity for two documents to match.
        shard_shingles: Average number of shingles counted per task.
        block_tokens: Upper bound on the average number of tokens per block.
        block_sets: Upper bound on the average number of sets per block.
        filter_sets: Maximum number of sets in a broadcast filter, at two bytes each. Above this, a join is used.
    """

    words_per_shingle: int = 5
    threshold: float = 0.75
    shard_shingles: int = 1 << 21
    block_tokens: int = 1 << 19
    block_sets: int = 1024
    filter_sets: int = 1 << 24

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words_per_shingle < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


DEFAULT_OPTIONS = JoinOptions()


def _build_profiles_and_sets(
    docs: DataFrame, options: JoinOptions
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set profile, and the distinct candidate sets with their ``prefix`` and ``group``."""
    texts = spread(select_id_and_text(docs, _ROW_HASH))
    ratio = options.ratio
    profiles, sets = build_profiles_and_candidate_sets(
        texts,
        options.words_per_shingle,
        ratio,
        options.shard_shingles,
        options.filter_sets,
    )
    min_overlap = (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    rarity = (
        f"shiftleft(shiftright(element_at(prefix, -1), {RARITY_SHIFT}), {RARITY_SHIFT})"
    )
    # Near duplicates differ in their rarest tokens, but usually share the first token that is as
    # frequent as the last token of their prefix.
    grouped = (
        sets.selectExpr(
            "*", f"slice(tokens, 1, int(size(tokens) - {min_overlap} + 1)) AS prefix"
        )
        .selectExpr(
            "*", f"{rarity} AS rarity", "monotonically_increasing_id() AS set_id"
        )
        .selectExpr("*", "filter(prefix, token -> token >= rarity)[0] AS group")
    )
    return profiles, materialize_step(grouped)


def _assign_blocks(sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Assign each set a ``block``, add its group's block count as ``blocks``, and drop the tokens."""
    num_blocks = f"int(ceil(greatest(sum(size) / {options.block_tokens}, count(*) / {options.block_sets})))"
    counted = with_group_aggregates(
        sets.select("set_id", *SET_KEY_COLUMNS, "prefix", "group"),
        ["group"],
        {"blocks": num_blocks},
    )
    return counted.selectExpr("*", "int(pmod(digest, blocks)) AS block")


def _assign_candidate_groups(
    blocked_sets: DataFrame, options: JoinOptions
) -> DataFrame:
    """Pair each set with every group (``host``) that may contain a match. Groups with negative ids skip self-joins."""
    numerator = options.ratio.numerator
    denominator = options.ratio.denominator
    # Positional filter: if this is the first token two sets share, they can match only if the other
    # set has at most ``reach`` shingles.
    remaining_tokens = (
        f"(size * {numerator} + {denominator - 1}) DIV {denominator} + from_end"
    )
    postings = blocked_sets.selectExpr(
        "* EXCEPT (prefix)", "posexplode(reverse(prefix)) AS (from_end, token)"
    ).selectExpr(
        "*",
        f"({remaining_tokens}) * {numerator + denominator} DIV {numerator} - size AS reach",
    )
    group_stats = postings.groupBy(
        "token", *exprs("group AS host", "blocks AS host_blocks")
    ).agg(
        *exprs(
            "count(*) AS members", "min(size) AS least_size", "max(reach) AS most_reach"
        )
    )
    candidates = lookup_join(postings, group_stats, ["token"], "inner").filter(
        "least_size <= reach AND size <= most_reach AND (host <> group OR members > 1 AND group >= 0)"
    )
    return candidates.select(
        "set_id", "group", "block", "host", "host_blocks"
    ).distinct()


def _join_tiles(
    sets: DataFrame,
    visits: DataFrame,
    options: JoinOptions,
    results: Callable[[pa.RecordBatch, SetJoin], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Join each set with the first ``host_blocks`` blocks of each of its candidate groups.

    ``visits`` maps sets to candidate groups. The ``results`` callback produces the output rows for each tile.
    """

    def join_partition(batches: Batches) -> Iterator[Columns]:
        buffer, buffered_rows = [], 0
        for tile in iter_sorted_groups(batches, "tile"):
            tokens, offsets = from_lists(tile["tokens"])
            for columns in results(
                tile,
                SetJoin(
                    tokens.to_numpy(), offsets, tile["size"].to_numpy(), options.ratio
                ),
            ):
                buffer.append(columns)
                buffered_rows += len(columns[0]) + 1
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield map(np.concatenate, zip(*buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield map(np.concatenate, zip(*buffer))

    source_block = "array(group, block)"
    target_block = "array(host, host_block)"
    tile_assignments = visits.selectExpr(
        "*", "explode(sequence(0, host_blocks - 1)) AS host_block"
    ).selectExpr(
        "set_id",
        f"xxhash64(least({source_block}, {target_block}), greatest({source_block}, {target_block})) AS tile",
        f"int({source_block} > {target_block}) - int({source_block} < {target_block}) AS side",
    )
    members = lookup_join(
        tile_assignments, sets.select("set_id", "size", "tokens"), ["set_id"], "inner"
    )
    return map_batches(
        members.repartition("tile").sortWithinPartitions("tile", "set_id"),
        join_partition,
        schema,
    )


def _find_all_edges(tile: pa.RecordBatch, join: SetJoin) -> Iterator[Columns]:
    """Yield the edges between the tile's two blocks, or all edges if it is a self-join of one block."""
    ids, sizes, sides = (tile[name].to_numpy() for name in ("set_id", "size", "side"))
    for row, matches, overlaps in join.answers():
        in_tile = (matches > row) & (sides[matches] == -sides[row])
        matches = matches[in_tile]
        overlaps = overlaps[in_tile]
        yield np.full(len(matches), ids[row]), ids[matches], overlaps / (
            sizes[row] + sizes[matches] - overlaps
        )


def _find_spanning_edges(tile: pa.RecordBatch, join: SetJoin) -> Iterator[Columns]:
    """Yield one edge from each non-root set to its root, the first set of its connected component in this tile."""
    ids = tile["set_id"].to_numpy()
    roots = np.arange(len(tile))
    for row, matches, _ in join.answers():
        if (roots[matches] != roots[row]).any():
            should_merge = np.zeros(len(roots), bool)
            should_merge[roots[matches]] = should_merge[roots[row]] = True
            roots[should_merge[roots]] = should_merge.argmax()
    is_non_root = ids[roots] != ids
    yield ids[is_non_root], ids[roots[is_non_root]]


def _find_component_roots(sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Map each non-root ``set_id`` to its ``root``, the smallest id in its connected component.

    The first pass compares each set only with the first block of each candidate group, which connects a
    large cluster of near duplicates in linear time. The second pass regroups the remaining blocks by
    component, so large components are compared only with other components.
    """

    def compute_edges(visits: DataFrame) -> DataFrame:
        return materialize_step(
            _join_tiles(
                sets, visits, options, _find_spanning_edges, "set_id long, root long"
            )
        )

    blocked_sets = materialize_step(_assign_blocks(sets, options))
    initial_candidates = _assign_candidate_groups(blocked_sets, options).withColumn(
        "host_blocks", expr("if(block = 0, host_blocks, 1)")
    )
    roots = connected_components(compute_edges(initial_candidates)).toDF(
        "set_id", "root"
    )
    remaining_sets = blocked_sets.filter("block > 0")
    if remaining_sets.isEmpty():
        return roots
    sets_with_roots = lookup_join(remaining_sets, roots, ["set_id"]).withColumn(
        "root", coalesce("root", "set_id")
    )
    regrouped = with_group_aggregates(
        sets_with_roots, ["root"], {"classmates": "count(*)"}
    ).withColumn(
        "group",
        expr(f"if(classmates > {max(options.block_sets // 32, 1)}, -1 - root, group)"),
    )
    new_edges = compute_edges(
        _assign_candidate_groups(
            materialize_step(_assign_blocks(regrouped, options)), options
        )
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(roots.union(new_edges)).toDF("set_id", "root")
    )


def _assign_components(docs: DataFrame, options: JoinOptions) -> DataFrame:
    profiles, sets = _build_profiles_and_sets(docs, options)
    set_roots = sets.join(
        _find_component_roots(sets, options), "set_id", "left"
    ).selectExpr(*SET_KEY_COLUMNS, "coalesce(root, set_id) AS root")
    members = lookup_join(profiles, set_roots, SET_KEY_COLUMNS).selectExpr(
        "*",
        """CASE WHEN size = 0 THEN array(0, doc_id, row_hash)
                WHEN root IS NULL THEN array(size, digest) ELSE array(root) END AS class""",
    )
    representative = "min(struct(doc_id IS NULL AS lacks_id, doc_id, row_hash))"
    return with_group_aggregates(
        members, ["class"], {"first": representative, "component_size": "count(*)"}
    )


def find_near_duplicate_groups(
    docs: DataFrame, options: JoinOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, with the smallest id and size of its connected component."""
    return _assign_components(docs, options).selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each connected component, preserving all columns."""
    key_exprs = ["coalesce(bigint(doc_id), 0) AS row_id", "row_hash"]
    keys_to_keep = (
        _assign_components(docs, options)
        .filter("doc_id <=> first.doc_id AND row_hash = first.row_hash")
        .selectExpr(*key_exprs)
    )
    rows = docs.selectExpr("struct(*) AS doc", "doc_id", _ROW_HASH).selectExpr(
        "doc", *key_exprs
    )
    ranked = rows.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY row_id, row_hash ORDER BY row_id) AS repeat",
    )
    return (
        ranked.filter("repeat = 1")
        .join(keys_to_keep, ["row_id", "row_hash"], "left_semi")
        .select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame, options: JoinOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row of ``doc_id``, ``other_id`` and ``similarity`` per matching pair of distinct sets.

    Documents with the same set are represented by their smallest id. The number of pairs is quadratic in
    the size of a near-duplicate cluster, so prefer ``find_near_duplicate_groups`` unless you need the pairs.
    """
    profiles, sets = _build_profiles_and_sets(docs, options)
    candidate_groups = _assign_candidate_groups(
        materialize_step(_assign_blocks(sets, options)), options
    )
    pairs = _join_tiles(
        sets,
        candidate_groups,
        options,
        _find_all_edges,
        "one long, other long, similarity double",
    )
    representatives = (
        profiles.groupBy(*SET_KEY_COLUMNS)
        .agg(*exprs("min(doc_id) AS doc_id"))
        .join(sets, SET_KEY_COLUMNS)
    )
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs,
            representatives.selectExpr(f"set_id AS {side}", f"doc_id AS {side}_id"),
            [side],
        )
    sorted_ids = "array_sort(array(one_id, other_id))"
    return pairs.selectExpr(
        f"{sorted_ids}[0] AS doc_id", f"{sorted_ids}[1] AS other_id", "similarity"
    )
