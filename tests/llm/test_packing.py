"""Tests for sequence packing: the Sum-of-Squares heuristic and exactly-once token coverage."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grainkeeper.llm import jobs
from grainkeeper.llm.packing import (
    TOKEN_ID_BYTES,
    OpenBins,
    DocumentChunk,
    pack_bins,
    pack_sequences,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, stored_rows
from tests.support import physical_plan


def document(number, length):
    return DocumentChunk(number, length, 0, bytes(length * TOKEN_ID_BYTES))


def reference_token_ids(rows):
    tokenizer = Tokenizer.from_str(jobs.load_training_tokenizer().definition)
    return [(row[0], [*tokenizer.encode(row[1] or "").ids, 1]) for row in rows]


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_chunk_placement_minimizes_sum_of_squared_counts(lengths):
    bins = OpenBins(12)

    def score_placement(level, length):
        counts = bins.counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:12] ** 2).sum()

    for length in lengths:
        feasible_levels = [
            level for level in range(13 - length) if level == 0 or bins.counts[level]
        ]
        expected = min(
            reversed(feasible_levels), key=lambda level: score_placement(level, length)
        )
        assert bins.best_level(length) == expected
        bins.place(document(0, length))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=60), st.integers(0, 16), st.integers(1, 20)
)
def test_chunks_cover_each_document_once_within_bin_capacity(
    lengths, max_padding, max_open
):
    bins = list(pack_bins(map(document, range(99), lengths), 16, max_padding, max_open))
    assert all(
        0 < b.level == sum(chunk.length for chunk in b.pieces) <= 16 for b in bins
    )
    chunks = [chunk for packed_bin in bins for chunk in packed_bin.pieces]
    covered = [
        (c.doc_id, i) for c in chunks for i in range(c.start, c.start + c.length)
    ]
    assert sorted(covered) == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]


def test_heuristic_alone_fills_bins_without_splitting_short_documents():
    rng = random.Random(0)
    lengths = [rng.randint(10, 120) for _ in range(5000)]
    bins = list(pack_bins(map(document, range(5000), lengths), 200, 200, 4096))
    assert sum(len(packed_bin.pieces) for packed_bin in bins) == len(lengths)
    assert sum(lengths) / (200 * len(bins)) > 0.99


def test_packing_preserves_tokens_and_pads_sequences_on_edge_cases(spark):
    rows = edge_case_rows() + [(20 + i, random_text(i, i), "a") for i in range(60)]
    df = documents(spark, rows)
    packed_tokens = Counter()
    sequences = pack_sequences(
        df, jobs.load_training_tokenizer(), 256, pad_id=9
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids, n_tokens = (
            np.frombuffer(sequence.token_ids, "<u4").tolist(),
            sequence.n_tokens,
        )
        assert ids[n_tokens:] == [9] * sequence.padding
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 256)
        for chunk in sequence.pieces:
            packed_tokens.update(
                (chunk.doc_id, chunk.start + i, ids[chunk.offset + i])
                for i in range(chunk.length)
            )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, ids in reference_token_ids(rows)
        for token in enumerate(ids)
    )
    assert (
        pack_sequences(documents(spark, []), jobs.load_training_tokenizer()).collect()
        == []
    )


def test_job_packs_densely_without_shuffle(spark, sample):
    result = jobs.pack_documents(spark, sample)
    assert "Exchange" not in physical_plan(result)
    expected = dict(
        reference_token_ids(stored_rows(sample, "documents", "doc_id", "text"))
    )
    document_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for chunk in result.collect():
        ids = np.array(expected[chunk.doc_id], "<u4")
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[chunk.start : chunk.start + chunk.length]),
        )
        document_spans[chunk.doc_id].append((chunk.start, chunk.length))
        sequence_spans[chunk.sequence_id].append((chunk.offset, chunk.length))

    def sum_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans))
        assert starts == tuple(accumulate(lengths[:-1], initial=0))
        return sum(lengths)

    assert all(
        sum_contiguous_spans(document_spans[doc_id]) == len(ids)
        for doc_id, ids in expected.items()
    )
    fill_levels = [sum_contiguous_spans(spans) for spans in sequence_spans.values()]
    assert max(fill_levels) == 2048 and sum(fill_levels) / len(
        fill_levels
    ) == pytest.approx(2048, rel=0.01)
