"""Detect and redact credentials using only Spark's built-in functions.

Each rule's pattern is converted to a Boolean trigram query. Intersecting the posting lists gives the
candidate documents, and the pattern runs only on those. A rule with no required trigrams needs a full scan.

Every input row produces one output row, including duplicates and rows with a null id. Null text has no matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from salesgap.llm import trigrams
from salesgap.llm.tasks import spread, materialize_step


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret, using the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. The secret is capture group ``value_group``, which must
    end where the match ends. A match whose secret is shorter than ``min_length`` characters is dropped,
    and its text is not rescanned.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus the published formats of common tokens and keys.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        value_group=1,
        min_length=32,
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule(
        "url_password", r"://[^\s:/@]+:([^\s:/@\[]+)(?=@)", value_group=1, min_length=4
    ),
)

# Broadcast up to this many candidate blocks of 64 ids (tens of megabytes). Above that, use a shuffle join.
MAX_BROADCAST_BLOCKS = 250_000
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, even inside a lambda."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers.

    Uses stride doubling, because appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
    )


def _find_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the spans of ``text`` that match ``rule``.

    Spark cannot return all match offsets, so they are derived from the lengths of the matches and gaps.
    """

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def build_spans(lengths: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - lengths["matches"][i]).alias("start"),
                lit(rule_index).alias("rule"),
                end.alias("end"),
                lit(rule.kind).alias("kind"),
                (end - lengths["secrets"][i]).alias("secret_start"),
            )

        end_deltas = transform(
            lengths["matches"], lambda length, i: lengths["gaps"][i] + length
        )
        return transform(_prefix_scan(end_deltas, lambda a, b: a + b), build_span)

    segment_lengths = struct(
        get_lengths(split(text, rule.pattern)).alias("gaps"),
        get_lengths(regexp_extract_all(text, lit(rule.pattern), 0)).alias("matches"),
        get_lengths(
            regexp_extract_all(text, lit(rule.pattern), rule.value_group)
        ).alias("secrets"),
    )
    return F.filter(
        _let(segment_lengths, build_spans),
        lambda span: span["end"] - span["secret_start"] >= rule.min_length,
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``doc`` struct, together with its matching ``spans``."""
    docs = spread(docs)
    rule_queries = {
        f"rule_{rule_index}": trigrams.regex_to_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    prefilters = {
        name: query
        for name, query in rule_queries.items()
        if query != trigrams.MATCH_ALL
    }
    keyed_docs = docs.selectExpr(
        "struct(*) AS doc", f"{trigrams.BLOCK} AS block", f"{trigrams.BIT} AS bit"
    )
    if prefilters:
        if index is None:
            index = trigrams.build_trigram_index(
                docs, set().union(*(query.trigrams for query in prefilters.values()))
            )
        blocks = materialize_step(trigrams.candidates(index, prefilters))
        keyed_docs = keyed_docs.join(
            broadcast(blocks) if blocks.count() <= MAX_BROADCAST_BLOCKS else blocks,
            "block",
            "left",
        )

    text = col("doc.text").cast("string")
    spans_by_rule = []
    for rule_index, (name, rule) in enumerate(zip(rule_queries, rules)):
        is_candidate = expr(f"{name} & bit <> 0" if name in prefilters else "true")
        spans_by_rule.append(
            when(
                is_candidate,
                when(text.rlike(rule.pattern), _find_spans(text, rule, rule_index)),
            )
        )
    return keyed_docs.select(
        "doc", sort_array(flatten(array_compact(array(*spans_by_rule)))).alias("spans")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the secret ``spans`` in its ``text``, ordered by start and then by rule.

    A span contains its ``kind``, its ``rule`` index, the match's ``start`` and exclusive ``end``, and
    ``secret_start``. Positions are 0-based code point offsets into the text. Spans of different kinds may overlap.
    An ``index`` precomputed by ``build_trigram_index`` on the same documents can be reused with any rules.
    If it is omitted, only the trigrams that these rules need are indexed.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "doc.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in ``text`` with a single ``placeholder``.

    All rows and columns are preserved, as is context such as ``token =``. Null texts and texts without
    secrets are unchanged.
    """

    def redact(context: Column) -> Column:
        # UTF-32 allows constant-time indexing by code point. Decoding strips one byte order mark.
        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = substring(context["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded_slice), "UTF-32")

        def redact_segment(start: Column, i: Column) -> Column:
            prev_end = coalesce(get(context["covered"], i - 1), lit(0))
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), lit(placeholder))
            )

        suffix = slice_text(element_at(context["covered"], -1), F.length(text))
        return concat(
            array_join(transform(context["starts"], redact_segment), ""), suffix
        )

    text = col("doc.text").cast("string")
    secret_spans = expr(
        "sort_array(transform(spans, span -> struct(span.secret_start, span.end)))"
    )
    redaction_context = struct(
        encode(text, "UTF-32").alias("wide"),
        secret_spans["secret_start"].alias("starts"),
        _prefix_scan(secret_spans["end"], greatest).alias("covered"),
    )
    redacted = when(size("spans") > 0, _let(redaction_context, redact)).otherwise(text)
    return (
        _scan_documents(docs, rules, index)
        .select(col("doc").withField("text", redacted).alias("doc"))
        .select("doc.*")
    )
