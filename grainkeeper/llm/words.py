"""Vectorized word tokenization and hashing, applied directly to the UTF-8 bytes of a text batch.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from grainkeeper.plans.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Process text in slices of about this size to bound memory use and fit in the CPU cache.
SLICE_BYTES = 512 * 1024

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-bounded slices of its text columns."""
    ship_package(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        spans = slice_by_size(sum(byte_lengths(column) for column in columns))
        return pa.concat_arrays(
            [kernel(*(column[span] for column in columns)) for span in spans]
        )

    return F.arrow_udf(apply, return_type)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices. A slice may exceed ``limit``, but by less than its last row's size."""
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating null as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch:
    """A tokenized batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self,
        texts: pa.Array,
        fold_case: bool = False,
        separators: np.ndarray | None = None,
    ) -> None:
        """Tokenize the texts into words.

        Args:
            fold_case: Whether to lowercase ASCII letters.
            separators: A ``byte_lookup_table`` of word delimiters to use instead of whitespace.
        """
        data, self.offsets = to_utf8_buffers(texts)
        self.data = (
            data | (((data - ord("A")) < 26).view(np.uint8) * 32) if fold_case else data
        )
        if separators is None:
            in_word = (data != 0x20) & ((data - 0x09) > 4)
        else:
            in_word = ~separators.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, stable across batches and processes."""
        return self._hashes(self.lengths)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each word."""
        return self._hashes(np.minimum(self.lengths, prefix_length))

    def _hashes(self, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return splitmix64(blocks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, tail_block_counts)
        tail_starts = sizes_to_offsets(tail_block_counts)[:-1]
        byte_offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(tail_starts, tail_block_counts) + 1
        )
        tail_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, tail_starts)
        return hashes

    def grams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of every word n-gram within each text.

        A text with fewer than ``ngram_size`` words forms a single n-gram, or none if it has no words.
        """
        num_words = len(self.starts)
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(num_words)
        padded_hashes = np.concatenate([self.hashes, np.zeros(ngram_size, np.uint64)])
        hashes = self.hashes
        for offset in range(1, ngram_size):
            hashes = hashes * _GOLDEN_RATIO + padded_hashes[
                offset : offset + num_words
            ] * (remaining_words > offset)
        is_ngram_start = remaining_words >= ngram_size
        is_ngram_start[self.bounds[:-1][self.counts > 0]] = True
        ngram_starts = np.flatnonzero(is_ngram_start)
        return splitmix64(hashes[ngram_starts]), ngram_starts

    def gram_sets(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes in ascending order, and the per-text offsets."""
        hashes, ngram_starts = self.grams(ngram_size)
        bounds = np.searchsorted(ngram_starts, self.bounds)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[bounds] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)
