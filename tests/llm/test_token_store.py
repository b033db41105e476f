"""Tests for token store round trips, selective reads and Parquet file layout."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from grainkeeper.llm import jobs
from grainkeeper.llm.token_store import StorageLayout, TokenStore
from grainkeeper.llm.tokenizing import TokenizerSpec
from tests.llm.corpus import documents, edge_case_rows, random_text, stored_rows
from tests.support import assert_rows, physical_plan, settings

ROWS = edge_case_rows() + [(1000 - 3 * i, random_text(i), "a") for i in range(400)]


@pytest.fixture(scope="module")
def vocabulary():
    return TokenizerSpec.load("word_bpe_49k.json", end_id=2)


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for text in texts
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(spark, vocabulary, tmp_path_factory, request):
    layout = StorageLayout(request.param, row_group_bytes=16_384, page_rows=4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store_dir = str(tmp_path_factory.mktemp(request.param))
        return TokenStore.write(documents(spark, ROWS), vocabulary, store_dir, layout)


def test_rows_round_trip_in_id_order_with_contiguous_offsets(store, vocabulary):
    rows = store.read().orderBy("start").collect()
    doc_ids, texts, _ = zip(*ROWS)
    expected = zip(doc_ids, reference_token_ids(vocabulary, texts))
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == Counter(expected)
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert store.shards().count() > 4


def test_read_range_returns_requested_token_slice(store):
    all_tokens = [
        token for row in store.read().orderBy("start").collect() for token in row.ids
    ]
    for start, end in [
        (0, 1),
        (777, 780),
        (5_000, len(all_tokens) - 9),
        (9, 9),
        (len(all_tokens) - 3, 10**9),
    ]:
        rows = store.read_range(start, end).orderBy("start").collect()
        assert [token for row in rows for token in row.ids] == all_tokens[start:end]


def test_files_have_configured_encoding_small_row_groups_and_page_indexes(store):
    footers = [
        pq.read_metadata(file)
        for file in Path(store.folder, "documents").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers)
    doc_id_chunks, token_chunks = (
        [group.column(i) for group in row_groups] for i in (1, 4)
    )
    assert all(
        chunk.has_column_index and chunk.has_offset_index
        for chunk in doc_id_chunks + token_chunks
    )
    assert all("DELTA_BINARY_PACKED" in chunk.encodings for chunk in doc_id_chunks)
    assert any(chunk.has_dictionary_page for chunk in token_chunks) == (
        "dictionary" in store.folder
    )


def test_metadata_read_prunes_token_column_and_pushes_down_filter(spark, store):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            store.read().filter("doc_id = 400").select("start", "n_tokens")
        )
    assert "EqualTo(doc_id,400)" in plan and "ids:array" not in plan


def test_empty_input_produces_empty_store(spark, vocabulary, tmp_path):
    store = TokenStore.write(documents(spark, []), vocabulary, str(tmp_path))
    assert store.read().collect() == store.read_range(0, 5).collect() == []


def test_job_matches_reference_tokenizer(spark, sample, vocabulary):
    doc_ids, texts = zip(*sorted(stored_rows(sample, "documents", "doc_id", "text")))
    token_lists = reference_token_ids(vocabulary, texts)
    offsets = accumulate(map(len, token_lists), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_lists)
    assert_rows(
        jobs.store_token_ids(spark, sample),
        zip(doc_ids, offsets, map(len, token_lists), checksums),
    )
