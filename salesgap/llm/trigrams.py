"""Build an inverted index of byte trigrams and convert regular expressions to Boolean trigram queries.

Based on Cox, "Regular expression matching with a trigram index" (2012). The index and queries are
case-insensitive. A query has no false negatives and usually few false positives.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, try_element_at

from salesgap.functions import exprs

# A posting list is stored as one 64-bit bitmap per block of ids. Rows that share an id share a bit.
BLOCK = "shiftright(coalesce(bigint(doc_id), 0), 6)"
BIT = "shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))"

# Expansion limits: larger character classes are treated as wildcards, and larger string sets stop expanding.
_MAX_CLASS, _MAX_SPELLINGS = 8, 16
# Unicode case folding, comments, and intersected or nested classes.
_INCOMPATIBLE_SYNTAX = re.compile(r"\(\?[a-zA-Z-]*[uUx]|&&|\[[^\]]*\[")


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: tuple[Query | str, ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of matching documents in a block, given its trigram-to-bitmap map."""
        bitmaps = (
            (
                coalesce(try_element_at(postings, lit(term)), lit(0))
                if isinstance(term, str)
                else term.bitmap(postings)
            )
            for term in self.terms
        )
        return reduce(
            lambda acc, bitmap: (
                acc.bitwiseAND(bitmap) if self.needs_all else acc.bitwiseOR(bitmap)
            ),
            bitmaps,
        )


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _contains_any(substrings: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(substrings)
    )


def _cross_concat(prefixes: set[str], suffixes: set[str]) -> set[str]:
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_element(opcode, argument) -> set[str] | None:
    """Return all strings a regex element matches, lowercased, or None unless they are few and printable ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if 0x20 <= argument < 0x7F else None
    if opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_CLASS:
        return _expand_element(
            syntax.IN,
            [(syntax.LITERAL, code) for code in range(argument[0], argument[1] + 1)],
        )
    if opcode is syntax.IN:
        options = [_expand_element(*member) for member in argument]
        limit = _MAX_CLASS
    elif opcode is syntax.BRANCH:
        options = [_expand_sequence(branch) for branch in argument[1]]
        limit = _MAX_SPELLINGS
    elif opcode is syntax.SUBPATTERN:
        options = [_expand_sequence(argument[3])]
        limit = _MAX_SPELLINGS
    elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and argument[1] <= 3:
        repeats = range(argument[0], argument[1] + 1)
        options = [_expand_sequence(list(argument[2]) * count) for count in repeats]
        limit = _MAX_SPELLINGS
    else:
        return {""} if opcode is syntax.AT else None
    return (
        expansions
        if None not in options and len(expansions := set().union(*options)) <= limit
        else None
    )


def _expand_sequence(elements) -> set[str] | None:
    expansions = {""}
    for element in elements:
        suffixes = _expand_element(*element)
        if (
            suffixes is None
            or len(expansions := _cross_concat(expansions, suffixes)) > _MAX_SPELLINGS
        ):
            return None
    return expansions


def _element_query(opcode, argument) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(argument[3])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, argument[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        return _sequence_query(list(argument[2]) * min(argument[0], 3))
    return MATCH_ALL


def _sequence_query(elements) -> Query:
    """Build a query that requires one expansion from each run of adjacent expandable elements."""
    terms, expansions = [], {""}
    for element in elements:
        suffixes = _expand_element(*element)
        if suffixes is None:
            terms += [_contains_any(expansions), _element_query(*element)]
            expansions = {""}
        elif len(expansions := _cross_concat(expansions, suffixes)) > _MAX_SPELLINGS:
            terms.append(_contains_any(expansions))
            expansions = {text[-2:] for text in expansions}
    return _all_of([*terms, _contains_any(expansions)])


def regex_to_query(pattern: str) -> Query:
    """Convert a Java regex to a trigram query, returning ``MATCH_ALL`` if no trigram is required.

    Uses Python's regex parser. Syntax that Python lacks or might parse differently falls back to ``MATCH_ALL``.
    """
    if _INCOMPATIBLE_SYNTAX.search(re.sub(r"\\.", "_", pattern)):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists as one ``bitmap`` per ``trigram`` and id ``block``, optionally limited to ``trigrams``.

    Each block has at most one row per trigram, so a trigram found in every document does not become a hot key.
    """
    texts = docs.selectExpr(
        f"{BLOCK} AS block",
        f"{BIT} AS bit",
        "binary(lower(coalesce(text, ''))) AS bytes",
    )
    # Generate byte offsets in chunks of 1,000 to avoid a huge array for very long documents.
    postings = (
        texts.selectExpr(
            "*",
            "explode_outer(sequence(1, greatest(length(bytes) - 2, 1), 1000)) AS first",
        )
        .selectExpr("block", "bit", "substring(bytes, first, 1002) AS bytes")
        .selectExpr(
            "*", "explode_outer(sequence(1, greatest(length(bytes) - 2, 1))) AS place"
        )
        .selectExpr("block", "bit", "string(substring(bytes, place, 3)) AS trigram")
    )
    trigram_filter = (
        octet_length("trigram") == 3
        if trigrams is None
        else col("trigram").isin(sorted(trigrams))
    )
    return (
        postings.filter(trigram_filter)
        .groupBy("trigram", "block")
        .agg(*exprs("bit_or(bit) AS bitmap"))
    )


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return one row per ``block`` that has candidate documents, with a bitmap column for each named query."""
    postings = index.filter(
        col("trigram").isin(
            sorted(set().union(*(query.trigrams for query in queries.values())))
        )
    )
    blocks = postings.groupBy("block").agg(
        *exprs("map_from_entries(collect_list(struct(trigram, bitmap))) AS postings")
    )
    bitmaps = blocks.select(
        "block",
        *(query.bitmap(col("postings")).alias(name) for name, query in queries.items()),
    )
    return bitmaps.filter(" OR ".join(f"{name} <> 0" for name in queries))
