"""Quality filters and boilerplate removal based on each line's document frequency per host.

Menus, notices and footers repeat across a site. Each line is normalized and hashed, the distinct
documents containing that hash are counted per host, and lines above the host's threshold are
removed. Documents that are mostly boilerplate, too short or too repetitive are rejected.

Evaluation scans the text once and shuffles only hashes and counts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import key_hash, evaluate_once
from grainkeeper.llm.rows import PassthroughFrame, row_key
from grainkeeper.llm.words import (
    WordBatch,
    byte_lookup_table,
    to_list_array,
    sizes_to_offsets,
    text_udf,
)
from grainkeeper.plans.frames import materialize, scratch
from grainkeeper.plans.sizes import repartition_small_scan
from grainkeeper.plans.skew import skew_aware_lookup

REPEATED_NGRAM_SIZE = 3
# Lines shorter than this after normalization, such as "Yes.", repeat by chance and are not counted.
MIN_LINE_BYTES = 4

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_DIGITS_AS_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_LINE_BYTES = (string.punctuation + " \t\v\f\r").encode()
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = f"""struct<
    {", ".join(f"{name}: long" for name in _COUNT_COLUMNS)},
    size: long, lines: array<struct<number: int, size: int, hash: long>>
>"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for document filtering and boilerplate removal.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.
        host_share: Lines in more than this share of a host's documents are removed.
        always_allowed: Lines in at most this many documents are kept, regardless of host size.
        never_allowed: Lines in more than this many documents are removed, regardless of host size.
        max_removed_share: Documents that lose a larger share of their text are marked ``depleted``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    host_share: float = 0.01
    always_allowed: int = 5
    never_allowed: int = 1000
    max_removed_share: float = 0.5


def evaluate_line_rules(
    documents: DataFrame, host: str | Column = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Profile each document, detect its boilerplate lines and flag whether it is ``kept``.

    Returns one row per input row, with its ``row_key``, its ``doc_id`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line)
      and ``n_repeat_words`` (words in repeated trigrams), all computed on the original text;
    - ``base_failed``, true if the document is too short or too repetitive;
    - ``removed_lines`` (zero-based), their ``removed_share`` of the text, and ``depleted``.

    Line comparison ignores case, whitespace and punctuation, and treats all digits as equal.
    Duplicate texts and rows are not evidence of boilerplate, so they count as one document and get
    the same result. A count equal to its threshold passes. Null text is treated as empty and fails,
    null is treated as a regular host, and null IDs are allowed. Other columns are ignored. Empty
    input produces empty output.
    """
    spark = documents.sparkSession
    profile = text_udf(spark, _profile_texts, _PROFILE_SCHEMA)("text").alias("profile")
    keyed_profiles = repartition_small_scan(documents).select(
        row_key(host).alias("row_key"), key_hash([host]).alias("host"), profile
    )
    with scratch(spark) as store:
        profiles = store(keyed_profiles.select("row_key", "host", "profile.*"))
        lines = profiles.select("row_key", "host", F.inline("lines"))
        frequent_lines = store(_find_boilerplate_lines(profiles, lines, rules))
        boilerplate = skew_aware_lookup(
            lines, frequent_lines, ["host", "hash"], "left_semi"
        )
        removed_lines = F.sort_array(F.collect_set(F.struct("number", "size"))).alias(
            "removed"
        )
        removals = boilerplate.groupBy("row_key").agg(removed_lines)
        return materialize(
            _evaluate_profiles(profiles.join(removals, "row_key", "left"), rules)
        )


def apply_line_rules(
    documents: DataFrame, host: str | Column = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Return documents that pass ``evaluate_line_rules``, with boilerplate removed from ``text``.

    The remaining text and all other columns are unchanged.
    """
    results = evaluate_line_rules(documents, host, rules).select(
        "row_key", "kept", "removed_lines"
    )
    changes = results.filter("NOT kept OR size(removed_lines) > 0").distinct()
    passthrough = PassthroughFrame(documents, row_key=row_key(host))
    filtered = passthrough.rows.join(changes, "row_key", "left").filter(
        "kept IS NOT FALSE"
    )

    def remove_boilerplate(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    text = passthrough.column("text")
    cleaned_text = F.when(
        F.col("kept"), evaluate_once(F.split(text, "\n"), remove_boilerplate)
    ).otherwise(text)
    return passthrough.restore(filtered, text=cleaned_text)


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, rules: LineRules
) -> DataFrame:
    """Return ``host`` and ``hash`` for lines whose document frequency exceeds the host threshold."""
    by_host = profiles.select("host", "row_key.content").distinct().groupBy("host")
    threshold = F.least(F.count("*") * rules.host_share, F.lit(rules.never_allowed))
    by_line = (
        lines.select("host", "hash", "row_key.content")
        .distinct()
        .groupBy("host", "hash")
    )
    candidates = by_line.count().filter(F.col("count") > rules.always_allowed)
    with_thresholds = skew_aware_lookup(
        candidates, by_host.agg(threshold.alias("most")), ["host"], rows_like=profiles
    )
    return with_thresholds.filter("count > most").select("host", "hash")


def _evaluate_profiles(profiles: DataFrame, rules: LineRules) -> DataFrame:
    word_count = F.col("n_words")
    removed_lines = F.coalesce("removed", F.array())
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | is_repetitive
    removed_size = F.aggregate(
        removed_lines["size"], F.lit(0.0), lambda acc, size: acc + size
    )
    removed_share = removed_size / F.greatest("size", F.lit(1))
    exceeds_removal_limit = removed_share > rules.max_removed_share
    return profiles.select(
        "row_key",
        "row_key.doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        removed_lines["number"].alias("removed_lines"),
        removed_share.alias("removed_share"),
        exceeds_removal_limit.alias("depleted"),
    )


def _profile_texts(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    continuation_bytes = words.count_bytes((words.data & 0xC0) == 0x80)
    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    normalized_texts = [_normalize_lines(text) for text in raw_texts]
    columns = {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths) - continuation_bytes,
        "n_symbols": words.count_bytes(_SYMBOLS.take(words.data)),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, raw_texts), np.int64),
        "n_repeat_words": _count_repeated_words(words),
        "size": np.fromiter(
            (sum(map(len, lines)) for lines in normalized_texts), np.int64
        ),
        "lines": _hash_lines(normalized_texts),
    }
    return pa.record_batch(columns).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    hashes, ngram_starts = words.grams(REPEATED_NGRAM_SIZE)
    per_text_hashes = hashes + words.owners[ngram_starts].view(np.uint64)
    order = np.argsort(per_text_hashes)
    duplicate_indices = np.flatnonzero(np.diff(per_text_hashes[order]) == 0)
    repeated_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEATED_NGRAM_SIZE)] = True
    return words.total(is_repeated)


def _normalize_lines(text: bytes) -> list[bytes]:
    lowercased = text.decode(errors="replace").lower().encode()
    return lowercased.translate(_DIGITS_AS_ZERO, _IGNORED_LINE_BYTES).split(b"\n")


def _hash_lines(texts: list[list[bytes]]) -> pa.ListArray:
    lines = [line for text in texts for line in text]
    line_counts = np.fromiter(map(len, texts), np.int64)
    offsets = sizes_to_offsets(line_counts)
    sizes = np.fromiter(map(len, lines), np.int32)
    columns = {
        "number": (np.arange(len(lines)) - np.repeat(offsets[:-1], line_counts)).astype(
            np.int32
        ),
        "size": sizes,
        "hash": np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64).view(
            np.int64
        ),
    }
    eligible_indices = np.flatnonzero(sizes >= MIN_LINE_BYTES)
    entries = pa.record_batch(columns).take(eligible_indices).to_struct_array()
    return to_list_array(np.searchsorted(eligible_indices, offsets), entries)
