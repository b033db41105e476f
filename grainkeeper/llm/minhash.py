"""MinHash sketches of word shingles and similarity checks for near-duplicate candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from grainkeeper.llm.words import WordBatch, to_list_array, splitmix64

SKETCH_TYPE = (
    "struct<size: long, digest: binary, signature: binary, buckets: array<long>>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, or the whole text
    if it is shorter, with ASCII letters lowercased. Sets are compared by 64-bit shingle hashes.

    Attributes:
        threshold_percent: Minimum Jaccard similarity for a near-duplicate pair.
        bands: Number of LSH bands, of ``rows`` values each, used to find candidates. With the
            defaults, a pair shares no band with probability 3e-6 at 80 percent similarity and
            7e-9 at 85 percent.
        batch: Number of signature values compared before each pruning check.
        miss_probability: Error budget split across all pruning checks. A candidate is pruned once
            its probability of reaching the threshold falls below the per-check share.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows, self.batch) < 1:
            raise ValueError("shingle_words, bands, rows and batch must be positive")
        if not (0 < self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must be proper fractions"
            )

    @cached_property
    def required_matches(self) -> dict[int, int]:
        """Minimum matches needed to avoid pruning, keyed by the number of values compared.

        After ``m`` matches in ``n`` comparisons, a uniform prior gives the similarity a
        Beta(m + 1, n - m + 1) posterior. The probability that it reaches ``t`` equals that of at
        most ``m`` successes in ``n + 1`` trials with success probability ``t``
        (Satuluri and Parthasarathy, VLDB 2012).
        """
        num_hashes = self.bands * self.rows
        t = self.threshold_percent / 100
        batch_ends = [*range(self.batch, num_hashes, self.batch), num_hashes]

        def compute_min_matches(n: int) -> int:
            log_pmf = (
                math.log(math.comb(n + 1, m))
                + m * math.log(t)
                + (n + 1 - m) * math.log(1 - t)
                for m in range(n + 1)
            )
            cdf = accumulate(map(math.exp, log_pmf))
            return sum(
                probability < self.miss_probability / len(batch_ends)
                for probability in cdf
            )

        return {n: compute_min_matches(n) for n in batch_ends}

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each shingle set's size, digest (null if empty), signature and LSH buckets."""
        shingles, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        num_hashes = self.bands * self.rows
        starts = offsets[:-1][sizes > 0]
        # Shingle hashes are already random, so odd multipliers are sufficient to permute them.
        seeds = splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
        odd_hashes = shingles.astype(np.uint32) | 1
        min_hashes = np.zeros((num_hashes, len(texts)), np.uint64)
        multipliers = seeds.astype(np.uint32) | 1
        min_hashes[:, sizes > 0] = [
            np.minimum.reduceat(odd_hashes * factor, starts) for factor in multipliers
        ]
        signatures = splitmix64(min_hashes.T + seeds)
        buckets = (
            signatures.reshape(len(texts), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        columns = {
            "size": sizes,
            "digest": pa.array(digests, pa.binary(), mask=sizes == 0),
            # Truncate each value to one byte. Collisions only add matches, so they never prune a pair.
            "signature": pa.array(
                [row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()
            ),
            "buckets": to_list_array(
                np.arange(len(texts) + 1) * self.bands, buckets.ravel()
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the full set of shingle hashes for each text."""
        shingles, offsets = self._sets(texts)
        return to_list_array(offsets, shingles.view(np.int64))

    def may_be_similar(
        self, left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        """Compare signature pairs in batches, pruning those unlikely to reach the threshold."""
        shape = len(left_signatures), self.bands * self.rows
        left, right = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(shape)
            for side in (left_signatures, right_signatures)
        )
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        start = 0
        for end, required in self.required_matches.items():
            matches += (
                left[candidates, start:end] == right[candidates, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= required]
            matches = matches[matches >= required]
            start = end
        return pa.array(np.isin(np.arange(len(left)), candidates))

    def are_similar(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair's exact Jaccard similarity meets the threshold."""
        (left, left_offsets), (right, right_offsets) = self._sets(
            left_texts
        ), self._sets(right_texts)
        set_pairs = zip(
            np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
        )
        union_sizes = (
            np.diff(left_offsets) + np.diff(right_offsets) - intersection_sizes
        )
        return pa.array(
            (100 * intersection_sizes >= self.threshold_percent * union_sizes)
            & (union_sizes > 0)
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return WordBatch(texts, fold_case=True).gram_sets(self.shingle_words)
