"""Tests for winnowing: equivalence to the reference algorithm and the detection guarantee."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grainkeeper.llm import winnowing
from grainkeeper.llm.winnowing import (
    HASH_BASE,
    HASH_MODULUS,
    Winnowing,
    fingerprint_documents,
)
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import create_df, physical_plan


def reference_fingerprints(token_hashes, ngram_size, window_size):
    """Compute rolling n-gram hashes and select the rightmost minimum in each window."""
    tokens = [value % 2**64 >> 33 for value in token_hashes]
    tokens += [0] * (ngram_size - len(tokens)) if tokens else []
    hashes, rolling_hash = [], 0
    for i, token in enumerate(tokens):
        outgoing_term = (
            tokens[i - ngram_size] * HASH_BASE**ngram_size if i >= ngram_size else 0
        )
        rolling_hash = (rolling_hash * HASH_BASE + token - outgoing_term) % HASH_MODULUS
        hashes.append(rolling_hash)
    hashes = hashes[ngram_size - 1 :]
    starts = range(max(len(hashes) - window_size, 0) + 1) if hashes else []
    windows = (range(start, min(start + window_size, len(hashes))) for start in starts)
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[position], position) for position in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(4, 8), (1, 1), (5, 3), (3, 7)])
def test_fingerprints_match_reference_algorithm(spark, gram, window):
    tied_rows = [(20, "la " * 40, ""), (21, "tick tock " * 30, "")]
    short_rows = [
        (30 + length, random_text(length, length), "") for length in range(14)
    ]
    df = documents(spark, edge_case_rows() + tied_rows + short_rows)
    token_hashes_col = F.expr(
        r"transform(regexp_extract_all(lower(text), r'\S+', 0), t -> xxhash64(t))"
    )
    fingerprinted_df = fingerprint_documents(df, method=Winnowing(gram, window))
    assert fingerprinted_df.columns == df.columns
    for token_hashes, fingerprints in fingerprinted_df.select(
        token_hashes_col, "marks"
    ).collect():
        actual = [
            (fingerprint.hash >> 32, fingerprint.position)
            for fingerprint in fingerprints
        ]
        assert actual == reference_fingerprints(token_hashes or [], gram, window)


def test_detects_passage_of_guaranteed_length_at_correct_position(spark):
    method = Winnowing()
    passages = [random_text(f"passage {i}", method.guarantee) for i in range(60)]
    rows = [
        (
            i,
            f"{random_text(i, i)} {passage} {random_text(99 + i)}",
            f"{random_text(f'a{i}')} {passage} the end",
        )
        for i, passage in enumerate(passages)
    ]
    positions_col = winnowing.matching_positions(
        method.marks("one"), method.marks("other")
    )
    for start, positions in (
        create_df(spark, "i int, one string, other string", rows)
        .select("i", positions_col)
        .collect()
    ):
        assert positions and all(
            start <= position < start + method.window for position in positions
        )


def test_jaccard_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    text = random_text(1, 200)
    rows = [(text, text.upper()), (None, ""), (text, random_text(2)), (text, None)]
    rows.append((f"{text} {random_text(3, 200)}", text))
    fingerprint_cols = [Winnowing().marks(side) for side in "ab"]
    pairs_df = create_df(spark, "a string, b string", rows)
    actual = pairs_df.select(
        winnowing.jaccard_similarity(*fingerprint_cols),
        *map(winnowing.as_text, fingerprint_cols),
    ).collect()
    assert [row[0] for row in actual] == [1, 1, 0, 0, pytest.approx(0.5, abs=0.1)]
    assert [row[1] == row[2] for row in actual] == [True, True, False, False, False]


def test_fingerprinting_avoids_shuffle_and_python_udfs_and_handles_empty_input(
    spark, sample
):
    plan = physical_plan(
        fingerprint_documents(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert fingerprint_documents(documents(spark, [])).collect() == []
