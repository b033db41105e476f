"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each n-gram of ``gram`` tokens gets a Karp-Rabin rolling hash. The minimum of every ``window``
consecutive hashes (the rightmost on ties) is selected and stored with its position as a mark. Two
texts that share ``gram + window - 1`` consecutive tokens are therefore guaranteed to share a mark
within that passage, while only about ``2 / (window + 1)`` of the hashes are retained.

The implementation uses only per-row column expressions, so it needs no shuffle and its cost is
linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import as_column, evaluate_once

# Base and prime modulus of the polynomial rolling hash.
HASH_BASE = 1_000_003
HASH_MODULUS = 2**31 - 1

_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters. Fingerprints are comparable only if built with the same parameters.

    Attributes:
        gram: Tokens per n-gram. Shorter matches are treated as noise and never detected.
        window: Hashes per window.
        token_pattern: Regex matching one token in the lowercased text, by default a word. Use
            ``\\S`` to tokenize by character for scripts written without spaces.
    """

    gram: int = 4
    window: int = 8
    token_pattern: str = r"\S+"

    def __post_init__(self) -> None:
        if self.gram < 1 or self.window < 1:
            raise ValueError("gram and window must be positive")

    @property
    def guarantee(self) -> int:
        """The minimum length, in tokens, at which a shared passage is always detected."""
        return self.gram + self.window - 1

    def marks(self, text: str | Column) -> Column:
        """Return a text's fingerprint as an array of (``hash``, ``position``) structs in text order.

        The upper 32 bits of each hash hold the rolling hash used for selection. The lower 32 bits
        hold a second hash of the same tokens, which keeps collisions rare in a large corpus.

        Null, empty or blank text has no marks. Text shorter than a full n-gram or window is treated
        as a single n-gram or window, so it has exactly one mark.
        """
        lowercased = F.lower(F.coalesce(as_column(text), F.lit("")))
        tokens = F.regexp_extract_all(lowercased, F.lit(self.token_pattern), 0)
        return evaluate_once(
            F.transform(tokens, lambda token: F.xxhash64(token)), self._marks_of_tokens
        )

    def _marks_of_tokens(self, token_hashes: Column) -> Column:
        def combine_hashes(left: Column, right: Column, right_length: int) -> Column:
            return (
                left * pow(HASH_BASE, right_length, HASH_MODULUS)
                + F.coalesce(right, F.lit(0))
            ) % HASH_MODULUS

        def build_mark(rank: Column) -> Column:
            position = (_POSITION_MASK - rank.bitwiseAND(_POSITION_MASK)).cast("int")
            secondary_hash = F.xxhash64(
                *(F.get(token_hashes, position + offset) for offset in range(self.gram))
            )
            combined_hash = rank.bitwiseAND(
                ~_POSITION_MASK
            ) + secondary_hash.bitwiseAND(_POSITION_MASK)
            return F.struct(combined_hash.alias("hash"), position.alias("position"))

        hashes = _rolling_reduce(
            F.transform(token_hashes, lambda h: F.shiftrightunsigned(h, 33)),
            self.gram,
            combine_hashes,
        )
        # Pack the inverted position into the low bits so the lowest rank is the rightmost minimum.
        ranks = F.transform(
            hashes, lambda value, i: F.shiftleft(value, 32) + (_POSITION_MASK - i)
        )
        window_minima = _rolling_reduce(
            ranks, self.window, lambda left, right, _: F.least(left, right)
        )
        return F.transform(F.array_distinct(window_minima), build_mark)


def _rolling_reduce(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values, or the whole array if it is shorter.

    All windows are computed together, doubling in length with each pass over the array. ``combine``
    receives a window's aggregate, the aggregate of the adjacent window to its right (null past the
    end of the array) and the length of that right window.
    """

    def merge_windows(
        left_aggs: Column, left_length: int, right_aggs: Column, right_length: int
    ) -> Column:
        shifted = F.slice(right_aggs, left_length + 1, F.size(right_aggs))
        return F.zip_with(
            left_aggs, shifted, lambda left, right: combine(left, right, right_length)
        )

    def reduce_windows(elements: Column, length: int) -> Column:
        if length == 1:
            return elements
        if length % 2:
            return merge_windows(
                reduce_windows(elements, length - 1), length - 1, elements, 1
            )
        half = length // 2
        return evaluate_once(
            reduce_windows(elements, half),
            lambda aggs: merge_windows(aggs, half, aggs, half),
        )

    def reduce_full_windows(elements: Column) -> Column:
        return F.slice(
            reduce_windows(elements, width),
            1,
            F.greatest(F.size(elements) - width + 1, F.lit(1)),
        )

    return evaluate_once(values, reduce_full_windows)


def fingerprint_documents(
    df: DataFrame,
    text_column: str = "text",
    output_column: str = "marks",
    method: Winnowing = Winnowing(),
) -> DataFrame:
    """Add each document's full-text fingerprint as ``output_column``, replacing it if it exists.

    All rows are preserved, including duplicates, and empty input gives empty output. Identical
    texts get identical fingerprints; see ``Winnowing.marks`` for null and short texts.
    """
    return df.withColumn(output_column, method.marks(text_column))


def jaccard_similarity(marks: Column, other_marks: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(marks["hash"], other_marks["hash"]))
    union_size = F.size(F.array_union(marks["hash"], other_marks["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(marks: Column, other_marks: Column) -> Column:
    """Return the ascending positions of the ``marks`` whose hash also occurs in ``other_marks``."""

    def build_mark(hash_value: Column, position: Column) -> Column:
        return F.struct(hash_value.alias("hash"), position.alias("position"))

    # After sorting, the marks for each shared hash lie between a start and an end sentinel.
    def sort_with_sentinels(shared_hashes: Column) -> Column:
        start_sentinels = F.transform(
            shared_hashes, lambda value: build_mark(value, F.lit(-1))
        )
        end_sentinels = F.transform(
            shared_hashes, lambda value: build_mark(value, F.lit(2**31 - 1))
        )
        return F.sort_array(F.concat(start_sentinels, marks, end_sentinels))["position"]

    def extract_matches(positions: Column) -> Column:
        def find_indices(sentinel: int) -> Column:
            return F.array_compact(
                F.transform(positions, lambda p, i: F.when(p == sentinel, i))
            )

        index_ranges = F.zip_with(
            find_indices(-1),
            find_indices(2**31 - 1),
            lambda a, b: F.sequence(a + 1, b - 1),
        )
        return F.sort_array(
            F.transform(F.flatten(index_ranges), lambda i: positions[i])
        )

    return evaluate_once(
        evaluate_once(
            F.array_intersect(marks["hash"], other_marks["hash"]), sort_with_sentinels
        ),
        extract_matches,
    )


def as_text(marks: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` entries with hexadecimal hashes."""
    entries = F.transform(
        marks, lambda mark: F.concat(F.hex(mark["hash"]), F.lit("@"), mark["position"])
    )
    return F.array_join(entries, " ")
