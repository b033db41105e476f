"""Contact normalization and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.text import normalize_case_and_accents, words
from grainkeeper.plans.skew import skew_aware_lookup

# In shorter names, a single edit is as likely to indicate a different name as a typo.
MIN_LETTERS_FOR_TYPO = 5


def build_contact_profiles(contacts: DataFrame) -> DataFrame:
    """Extract each contact's ``account``, ``given`` and ``family`` name, ``mailbox`` and ``domain``.

    Case, accents and "Family, Given" order are normalized. A mailbox of the form ``given.family``
    fills in a missing name and expands an abbreviated one. Unknown fields are null.

    Args:
        contacts: One row per ``contact_id``, with ``account_id``, ``contact_name`` and ``email``.
    """
    normalized_name = F.regexp_replace(
        normalize_case_and_accents("contact_name"), "(?s)^([^,]*),(.*)$", "$2 $1"
    )
    email = F.trim(normalize_case_and_accents("email"))
    parsed = contacts.select(
        "contact_id",
        F.expr("nullif(trim(account_id), '') AS account"),
        words(normalized_name).alias("name"),
        F.nullif(F.split_part(email, F.lit("@"), F.lit(1)), F.lit("")).alias("mailbox"),
        F.nullif(F.split_part(email, F.lit("@"), F.lit(2)), F.lit("")).alias("domain"),
    ).withColumn("box", words("mailbox"))
    return parsed.selectExpr(
        "contact_id",
        "account",
        """if(size(box) = 2 AND startswith(box[0], coalesce(get(name, 0), '')),
              box[0], get(name, 0)) AS given""",
        """CASE WHEN size(name) > 1 THEN element_at(name, -1)
                WHEN size(box) = 2 THEN box[1] END AS family""",
        "mailbox",
        "domain",
    )


def with_domain_account_count(profiles: DataFrame) -> DataFrame:
    """Add ``domain_accounts``, the number of distinct accounts using a contact's email domain."""
    account_counts = profiles.groupBy("domain").agg(
        F.count_distinct("account").alias("domain_accounts")
    )
    return skew_aware_lookup(profiles, account_counts, ["domain"]).select(
        *profiles.columns, "domain_accounts"
    )


def with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the profiles of ``contact_id_a`` and ``contact_id_b`` as structs ``a`` and ``b``."""
    profile = F.struct(*profiles.columns[1:])
    enriched = pairs
    for side in ("a", "b"):
        join_key = f"contact_id_{side}"
        side_profiles = profiles.select(
            F.col("contact_id").alias(join_key), profile.alias(side)
        )
        enriched = skew_aware_lookup(
            enriched, side_profiles, [join_key], rows_like=pairs
        )
    return enriched


def is_within_one_edit(left: Column, right: Column) -> Column:
    """Return whether two names differ by at most one edit, or null if either is null.

    An edit deletes, inserts or substitutes one letter, or swaps two.
    """
    edit_distance = F.levenshtein(left, right)
    same_letters = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    long_enough = F.greatest(F.length(left), F.length(right)) >= MIN_LETTERS_FOR_TYPO
    return (left == right) | (
        long_enough & ((edit_distance == 1) | ((edit_distance == 2) & same_letters))
    )


def typo_blocking_keys(name: Column) -> Column:
    """Hash a name and its single-letter deletions, so names one typo apart share a blocking key."""

    def hash_with_deletion(index: Column) -> Column:
        return F.xxhash64(F.concat(F.left(name, index), F.substr(name, index + 2)))

    length = F.length(name)
    start_index = F.when(length >= MIN_LETTERS_FOR_TYPO, 0).otherwise(length)
    return F.array_distinct(
        F.transform(F.sequence(start_index, length), hash_with_deletion)
    )


def is_short_name_match(left: Column, right: Column) -> Column:
    """Return whether either name equals or is a prefix of the other, or null if either is null."""
    return left.startswith(right) | right.startswith(left)
