"""Tests for the batch kernels against Python reference implementations. All text is synthetic."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grainkeeper.llm import tokenizing
from grainkeeper.llm.tokenizing import TokenizerSpec
from grainkeeper.llm.words import WordBatch, slice_by_size
from tests.llm.corpus import random_text, split_words

TEXT_FRAGMENTS = [
    *"aB1.,'~é世😀\u0301\u00a0\u2003\x1c\x00\t\r\v",
    " ",
    " ",
    "\n",
    "\n",
    "'s",
    "longerword",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_and_hashes_them_consistently(texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert batch.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = batch.hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_set_sizes_and_overlaps_match_reference(texts, size):
    hashes, offsets = WordBatch(pa.array(texts, pa.string()), fold_case=True).gram_sets(
        size
    )
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    word_lists = [split_words((text or "").replace("B", "b")) for text in texts]
    expected = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size, 0) + 1) if w}
        for w in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_by_size_covers_all_rows_and_splits_after_oversized_row():
    assert list(slice_by_size(np.array([4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size(np.array([], int))) == [slice(0, 0)]


def encode_texts(tokenizer_spec, texts):
    batches = tokenizer_spec.encode(pa.array(texts, pa.string()))
    return [ids for _, token_lists in batches for ids in token_lists.to_pylist()]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_fragment_encoding_matches_full_text_encoding(file, specials_as_text):
    tokenizer_spec = TokenizerSpec.load(file, 7, specials_as_text)
    reference_tokenizer = Tokenizer.from_str(tokenizer_spec.definition)
    reference_tokenizer.encode_special_tokens = specials_as_text

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert encode_texts(tokenizer_spec, texts) == expected

    assert_matches_reference()


def test_fragment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "BYTES_PER_STEP", 2000)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 8000)
    tokenizer_spec = TokenizerSpec.load("byte_bpe_50k.json")
    texts = [random_text(i % 9) for i in range(40)]
    reference_tokenizer = Tokenizer.from_str(tokenizer_spec.definition)
    assert encode_texts(tokenizer_spec, texts) == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_incompatible_pre_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(TokenizerSpec.load("byte_bpe_50k.json").definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_spec = TokenizerSpec(json.dumps(definition))
    text = "First, a line.\nThen another."
    assert encode_texts(tokenizer_spec, [text]) == [
        Tokenizer.from_str(tokenizer_spec.definition).encode(text).ids
    ]
