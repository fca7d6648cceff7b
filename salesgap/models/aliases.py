"""Entity resolution for differently named seller accounts run by the same business.

Spelling variants of a name are first normalized to one account. Pairs of accounts with enough
shared products are then scored on three match signals:

- *name*: a highly weighted token in both names matches exactly, with a typo, or as part of a compound;
- *products*: their product sets largely overlap;
- *timing*: on most shared products, one entered or exited within a week of the other.

Any single signal also occurs between real competitors, so a match requires two. Each connected
component of matched accounts is one business. Every match has the name or timing signal, so blocking
uses only those two, and sellers that merely stock the same popular products are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgap.functions import exprs
from salesgap.functions.dates import weeks_between
from salesgap.functions.names import normalize_name
from salesgap.functions.sets import SET_HASH_COLUMNS, set_hash
from salesgap.operators.components import connected_components
from salesgap.operators.overlap import generate_candidate_pairs
from salesgap.operators.shares import (
    HAS_PRODUCT_AND_SELLER,
    HAS_POSITIVE_SHARE,
    select_shares,
)
from salesgap.operators.skew import lookup_join, with_group_aggregates
from salesgap.parameters import DEFAULT_RUN, RunParameters
from salesgap.session import materialize
from salesgap.sources.inputs import read_input

MIN_SHARED_PRODUCTS = 3
MIN_NAME_OVERLAP = 0.25
MIN_PRODUCT_OVERLAP = 0.35
MIN_COMMON_MOVES = 3
MIN_TIMING_AGREEMENT = 0.6
# Minimum token length for fuzzy matching (one typo), and the prefix length on which longer tokens also match.
MIN_MISSPELT_LETTERS = 4
STEM_LETTERS = 8

_FIRST_SUNDAY = "DATE'0001-01-07'"
_MATCH_SIGNALS = {
    "name": f"name_overlap >= {MIN_NAME_OVERLAP}",
    "products": f"product_overlap >= {MIN_PRODUCT_OVERLAP}",
    "timing": f"common_moves >= {MIN_COMMON_MOVES} AND timing_agreement >= {MIN_TIMING_AGREEMENT}",
}


def seller_alias_resolution(
    spark: SparkSession,
    data_dir: str,
    run: RunParameters = DEFAULT_RUN,
    feed: str = "buy_box",
) -> DataFrame:
    """Map every seller name that has won a buy box to its business.

    ``business`` is that business's most frequent name, and ``accounts`` and ``names`` count its
    accounts and name variants. ``closest_account`` is the candidate with the most match signals, if
    any. Its scores are included so that matches and near misses can be reviewed manually.
    ``feed`` may name another input with the share feed's schema, such as ``watchlist_buy_box``.
    """
    wins = select_shares(read_input(spark, data_dir, feed), run).filter(
        f"{HAS_PRODUCT_AND_SELLER} AND {HAS_POSITIVE_SHARE}"
    )
    listings = materialize(
        wins.groupBy("seller_name", "product_id").agg(
            *exprs("min(period) AS entry", "max(period) AS exit", "count(*) AS wins")
        )
    )
    win_counts = listings.groupBy("seller_name").agg(*exprs("sum(wins) AS wins"))
    names = materialize(win_counts.withColumn("account", normalize_name("seller_name")))
    tenures = materialize(_build_tenures(listings, names))
    accounts = materialize(_summarize_accounts(tenures))
    name_keys = materialize(_build_name_blocking_keys(tenures, accounts))
    scored_pairs = materialize(
        _score_pairs(
            materialize(_generate_candidate_pairs(tenures, accounts, name_keys)),
            accounts,
            tenures,
            name_keys,
        )
    )

    components = connected_components(
        scored_pairs.filter("size(signs) >= 2").selectExpr("account", "other")
    ).toDF("account", "root")
    resolved_names = lookup_join(
        names,
        _select_best_matches(scored_pairs).join(components, "account", "left"),
        ["account"],
    )
    aggregates = {
        "business": "min_by(seller_name, struct(-wins, seller_name))",
        "accounts": "count(DISTINCT account)",
        "names": "count(*)",
    }
    businesses = with_group_aggregates(
        resolved_names.selectExpr("*", "coalesce(root, account) AS owner"),
        ["owner"],
        aggregates,
    )
    return businesses.selectExpr("seller_name", "account", *aggregates, "closest.*")


def _build_tenures(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``moves`` per account and product: the indexes of the entry week and the first week after exit.

    A handover between two accounts therefore also counts as a common move. Entries at the start of
    the listing and exits at its end are excluded.
    """
    spans = (
        lookup_join(
            listings, names.selectExpr("seller_name", "account"), ["seller_name"]
        )
        .groupBy("account", "product_id")
        .agg(*exprs("min(entry) AS entry", "max(exit) AS exit"))
    )
    entry_week, exit_week = (
        weeks_between(_FIRST_SUNDAY, day)
        for day in ("nullif(entry, opened)", "nullif(exit, closed)")
    )
    return with_group_aggregates(
        spans, ["product_id"], {"opened": "min(entry)", "closed": "max(exit)"}
    ).selectExpr(
        "account",
        "product_id",
        f"array_compact(array({entry_week}, {exit_week} + 1)) AS moves",
    )


def _summarize_accounts(tenures: DataFrame) -> DataFrame:
    """Return the product count and representative (``stand_in``) of each account with enough products to compare.

    Accounts with identical products and moves, and enough of both, are guaranteed to match. The
    first one represents the rest, which avoids pairwise comparison within large groups of duplicates.
    """
    hashes = (
        f"{aggregate} AS {name}"
        for name, aggregate in set_hash("struct(product_id, moves)").items()
    )
    self_match_scores = (
        "sum(size(moves)) AS common_moves",
        "avg(int(size(moves) > 0)) AS timing_agreement",
    )
    account_stats = tenures.groupBy("account").agg(
        *exprs("count(*) AS products", *self_match_scores, *hashes)
    )
    eligible = account_stats.filter(f"products >= {MIN_SHARED_PRODUCTS}")
    return with_group_aggregates(
        eligible, SET_HASH_COLUMNS, {"first_copy": "min(account)"}
    ).selectExpr(
        "account",
        "products",
        f"if({_MATCH_SIGNALS['timing']}, first_copy, account) AS stand_in",
    )


def _weight_name_words(tenures: DataFrame) -> DataFrame:
    """Tokenize account names and compute each token's fraction (``part``) of its name's total weight.

    A token's weight is the inverse of the number of independent accounts using it, estimated as the mean
    fraction of its accounts present on one of their products. "Outlet", used by unrelated sellers, gets a low
    weight. A token whose accounts all sell the same products is weighted like a unique one, whatever their number.
    """
    product_tokens = tenures.selectExpr(
        "account",
        "product_id",
        r"explode(array_distinct(regexp_extract_all(account, r'\p{L}+|\p{N}+', 0))) AS word",
    )
    account_tokens = product_tokens.select("account", "word").distinct()
    cooccurrences = product_tokens.groupBy("word", "product_id").count()
    mean_cooccurrence = cooccurrences.groupBy("word").agg(
        *exprs("sum(pow(count, 2)) / sum(count) AS company")
    )
    weights = mean_cooccurrence.join(
        account_tokens.groupBy("word").count(), "word"
    ).selectExpr("word", "company / count AS weight")
    # Window partitions stay small: one row per token in the account name.
    return lookup_join(account_tokens, weights, ["word"]).selectExpr(
        "account",
        "word",
        "round(weight / sum(weight) OVER (PARTITION BY account), 9) AS part",
    )


def _build_name_blocking_keys(tenures: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the blocking keys (``mark``) and weights (``part``) of each account's highly weighted tokens.

    A representative also inherits the tokens of its duplicates. ``own_part`` excludes inherited tokens.
    """
    deletion_hashes = "transform(sequence(1, length(word) + 1), place -> xxhash64(overlay(word, '', place, 1)))"
    keys_expr = rf"""if(word RLIKE r'^\p{{L}}{{{MIN_MISSPELT_LETTERS}}}',
                    array_append({deletion_hashes}, xxhash64(left(word, {STEM_LETTERS}))), array(xxhash64(word)))"""
    distinctive_tokens = (
        _weight_name_words(tenures)
        .filter(f"part >= {MIN_NAME_OVERLAP}")
        .join(accounts, "account")
    )
    token_keys = distinctive_tokens.selectExpr("*", f"explode({keys_expr}) AS mark")
    account_keys = token_keys.selectExpr(
        "stack(2, account, part, stand_in, 0D) AS (account, own_part)", "mark", "part"
    )
    return account_keys.groupBy("account", "mark").agg(
        *exprs("max(part) AS part", "max(own_part) AS own_part")
    )


def _generate_candidate_pairs(
    tenures: DataFrame, accounts: DataFrame, name_keys: DataFrame
) -> DataFrame:
    """Pair duplicates with their representative, and representatives that may match on name or both other signals."""
    representatives = accounts.filter("stand_in = account").select("account")
    representative_tenures = lookup_join(
        tenures, representatives, ["account"], "left_semi"
    ).withColumnRenamed("account", "seller_name")
    seller_products = representative_tenures.select("seller_name", "product_id")
    name_pairs = generate_candidate_pairs(
        seller_products,
        name_keys.selectExpr("account AS seller_name", "mark"),
        MIN_SHARED_PRODUCTS,
    )
    # Two moves at most a week apart share a blocking key.
    timing_keys = representative_tenures.selectExpr(
        *seller_products.columns,
        "explode(array_union(moves, transform(moves, week -> week + 1))) AS mark",
    )
    timing_pairs = generate_candidate_pairs(
        seller_products,
        timing_keys,
        MIN_SHARED_PRODUCTS,
        MIN_PRODUCT_OVERLAP,
        MIN_TIMING_AGREEMENT,
    )
    duplicate_pairs = accounts.filter("stand_in <> account").selectExpr(
        "account", "stand_in AS other", "true AS is_copy"
    )
    return duplicate_pairs.union(
        name_pairs.union(timing_pairs).distinct().selectExpr("*", "false")
    )


def _score_pairs(
    candidate_pairs: DataFrame,
    accounts: DataFrame,
    tenures: DataFrame,
    name_keys: DataFrame,
) -> DataFrame:
    """Return similarity scores and match signals (``signs``) for candidate pairs that share enough products.

    The first account of a pair is never the larger, so its tokens and products are looked up in the other's.
    """
    other_name_keys = name_keys.toDF("other", "mark", "other_part", "other_own_part")
    name_scores = (
        lookup_join(
            candidate_pairs.join(name_keys, "account"),
            other_name_keys,
            ["other", "mark"],
            "inner",
        )
        .groupBy("account", "other")
        .agg(
            *exprs(
                "max(least(part, if(is_copy, other_own_part, other_part))) AS name_overlap"
            )
        )
    )
    pairs = candidate_pairs.join(name_scores, ["account", "other"], "left").fillna(
        {"name_overlap": 0}
    )
    for side in ("account", "other"):
        pairs = lookup_join(
            pairs,
            accounts.selectExpr(f"account AS {side}", f"products AS {side}_products"),
            [side],
        )
    other_tenures = tenures.toDF("other", "product_id", "other_moves")
    shared_products = lookup_join(
        tenures.join(pairs, "account"), other_tenures, ["other", "product_id"], "inner"
    )
    match_template = (
        "size(filter({}, week -> exists({}, near -> abs(week - near) <= 1)))"
    )
    common_moves = f"least({match_template.format('moves', 'other_moves')}, {match_template.format('other_moves', 'moves')})"
    scored_pairs = shared_products.groupBy(*pairs.columns).agg(
        *exprs(
            "count(*) AS shared_products",
            "count(*) / (account_products + other_products - count(*)) AS product_overlap",
            f"sum({common_moves}) AS common_moves",
            f"count_if({common_moves} > 0) / count(*) AS timing_agreement",
        )
    )
    signals = ", ".join(
        f"if({condition}, '{signal}', NULL)"
        for signal, condition in _MATCH_SIGNALS.items()
    )
    eligible_pairs = scored_pairs.filter(f"shared_products >= {MIN_SHARED_PRODUCTS}")
    return eligible_pairs.selectExpr("*", f"array_compact(array({signals})) AS signs")


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    symmetric_pairs = scored_pairs.selectExpr(
        "* EXCEPT (account, other)",
        "stack(2, account, other, other, account) AS (account, closest_account)",
    )
    match_fields = "closest_account, array_join(signs, ', ') AS signs, name_overlap, product_overlap, timing_agreement"
    ranking_key = "size(signs), product_overlap + timing_agreement, closest_account"
    return symmetric_pairs.groupBy("account").agg(
        *exprs(f"max_by(struct({match_fields}), struct({ranking_key})) AS closest")
    )
