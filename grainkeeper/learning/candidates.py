"""Candidate pair generation for contact matching, without a full self-join within each block.

Contacts are blocked by account, email domain and mailbox. Each block is reduced to its distinct
names, which are joined only on keys that tolerate typos and short forms. Every name is considered
regardless of block size, and the pair count scales with the number of similar names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.learning.people import typo_blocking_keys, is_within_one_edit
from grainkeeper.plans.frames import Store, union_all
from grainkeeper.plans.skew import expand, skew_aware_lookup

BLOCKING_KEYS = ("account", "domain", "mailbox")

_BLOCK_NAME_COLUMNS = ["block", "given", "family"]


def generate_candidate_pairs(profiles: DataFrame, store: Store) -> DataFrame:
    """Return distinct (``contact_id_a``, ``contact_id_b``) pairs that may be the same person."""
    blocks = F.array(*(F.concat(F.lit(f"{key}:"), key) for key in BLOCKING_KEYS))
    named_profiles = profiles.filter("given IS NOT NULL").fillna({"family": ""})
    members = named_profiles.select(
        "*", F.explode(F.array_compact(blocks)).alias("block")
    )
    members = members.select("contact_id", *_BLOCK_NAME_COLUMNS)
    agg_exprs = F.min("contact_id").alias("bearer"), (F.count("*") > 1).alias(
        "repeated"
    )
    names = store(members.groupBy(*_BLOCK_NAME_COLUMNS).agg(*agg_exprs))
    same_given, same_family = (
        _filter_shared_name_part(names, part, store) for part in ("given", "family")
    )
    pair_dfs = [
        skew_aware_lookup(
            members, names.filter("repeated"), _BLOCK_NAME_COLUMNS, "inner"
        ).select("contact_id", "bearer"),
        _find_typo_pairs(same_given, "family", same="given"),
        _find_typo_pairs(same_family, "given", same="family"),
        _find_short_name_pairs(same_family, store),
        _find_missing_name_pairs(profiles),
    ]
    pairs = union_all(df.toDF("a", "b") for df in pair_dfs).filter("a != b")
    ordered = pairs.selectExpr(
        "least(a, b) AS contact_id_a", "greatest(a, b) AS contact_id_b"
    )
    return ordered.distinct()


def _filter_shared_name_part(names: DataFrame, part: str, store: Store) -> DataFrame:
    """Keep names that share the value of ``part`` with another name in the same block.

    Only these names can match, so filter before exploding each name into its join keys. Parts are
    counted by hash: a collision can keep an extra name, but never drops a candidate.
    """
    hashed = names.select(
        *_BLOCK_NAME_COLUMNS, "bearer", F.xxhash64("block", part).alias("shared")
    )
    shared_hashes = store(
        hashed.groupBy("shared").count().filter("count > 1").select("shared")
    )
    return store(
        skew_aware_lookup(hashed, shared_hashes, ["shared"], "left_semi").drop("shared")
    )


def _find_typo_pairs(names: DataFrame, part: str, same: str) -> DataFrame:
    """Pair ids of names in a block that match on ``same`` and are within one edit on ``part``."""
    keyed = names.select(
        "bearer", part, "block", same, F.explode(typo_blocking_keys(F.col(part)))
    )
    left, right = (
        keyed.toDF(side, f"{side}_name", "block", same, "key") for side in "ab"
    )
    joined = expand(left, right, ["block", same, "key"], "inner")
    is_similar = is_within_one_edit(F.col("a_name"), F.col("b_name"))
    return joined.filter((F.col("a") < F.col("b")) & is_similar).select("a", "b")


def _find_short_name_pairs(names: DataFrame, store: Store) -> DataFrame:
    """Pair ids where a short given name is a prefix of exactly one full name in its block."""

    def given_name_prefix(length: Column) -> Column:
        return F.left("given", length)

    prefixes = F.transform(
        F.sequence(F.lit(0), F.length("given") - 1), given_name_prefix
    )
    exploded = names.select("block", F.explode(prefixes), "family", "bearer").toDF(
        *_BLOCK_NAME_COLUMNS, "longer"
    )
    matches = store(
        skew_aware_lookup(exploded, names, _BLOCK_NAME_COLUMNS, "inner").select(
            "block", "bearer", "longer"
        )
    )
    short_name_ids = matches.selectExpr("block", "bearer AS longer").distinct()
    full_name_matches = matches.join(
        short_name_ids, ["block", "longer"], "left_anti"
    ).groupBy("block", "bearer")
    unique_match = F.when(F.count("*") == 1, F.min("longer")).alias("longer")
    return full_name_matches.agg(unique_match).dropna().select("bearer", "longer")


def _find_missing_name_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each unnamed contact with a named one by email, if the email maps to a single name."""
    email_columns = ["mailbox", "domain"]
    name = F.struct("given", "family")
    owner_id = F.when(F.min(name) == F.max(name), F.min("contact_id")).alias("owner")
    owners = (
        profiles.filter("given IS NOT NULL")
        .groupBy(*email_columns)
        .agg(owner_id)
        .dropna()
    )
    unnamed = profiles.filter("given IS NULL")
    return skew_aware_lookup(unnamed, owners, email_columns, "inner").select(
        "contact_id", "owner"
    )
