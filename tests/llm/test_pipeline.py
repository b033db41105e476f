"""End-to-end tests of the five pipeline stages on the sample corpus plus synthetic documents."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from grainkeeper.llm import jobs
from grainkeeper.plans.frames import materialize
from tests.llm.corpus import (
    edge_case_rows,
    split_words,
    stored_rows,
    with_colliding_columns,
)


def write_corpus(sample, output_dir, transform):
    for name in ("documents", "labels"):
        table = pq.read_table(sample / f"{name}.parquet")
        pq.write_table(
            transform(table) if name == "documents" else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, sample, tmp_path):
    labels = {
        row[0]: row[1:]
        for row in stored_rows(sample, "labels", "doc_id", "quality", "toxic")
    }
    texts = dict(stored_rows(sample, "documents", "doc_id", "text"))
    clean_ids = [
        i
        for i, label in labels.items()
        if label == (1, 0) and len(split_words(texts[i])) > 99
    ]
    synthetic_rows = [
        (i and 5000 + i, text, source) for i, text, source in edge_case_rows()
    ]
    synthetic_rows += [
        (6000 + i, f"{texts[i]}\nFollow us for more", "mirror") for i in clean_ids[:8]
    ]
    records = [dict(zip(["doc_id", "text", "source"], row)) for row in synthetic_rows]

    def append_synthetic_rows(table):
        return pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)])

    corpus_dir = write_corpus(sample, tmp_path, append_synthetic_rows)
    outputs = []
    docs_df = input_df = with_colliding_columns(
        jobs.read_table(spark, corpus_dir, "documents")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        outputs.append(docs_df.collect())
    filtered, classified, deduplicated, mixed = (
        Counter(row.doc_id for row in rows) for rows in outputs[:4]
    )

    assert all(
        row.n_chars == len(row.text) and "Follow us" not in row.text
        for row in outputs[0]
    )
    assert sum(i in classified for i in clean_ids) >= 0.98 * len(clean_ids)
    before, after = (
        Counter(labels[i] for i in ids if i in labels) for ids in (filtered, classified)
    )
    assert (
        before[0, 0] > after[0, 0] + after[0, 1] == 0
        and after[1, 1] <= 0.25 * before[1, 1]
    )
    assert deduplicated <= classified <= filtered
    assert all(
        6000 + i in classified and 6000 + i not in deduplicated for i in clean_ids[:8]
    )
    assert len({row.text for row in outputs[2]}) == len(outputs[2])
    assert set(mixed) < set(deduplicated) and max(mixed[i] for i in texts) in (2, 3)
    packed_doc_ids = (
        piece.doc_id for row in outputs[4] for piece in row.pieces if piece.start == 0
    )
    assert Counter(packed_doc_ids) == mixed


def test_empty_corpus_produces_no_sequences(spark, sample, tmp_path):
    corpus_dir = write_corpus(sample, tmp_path, lambda table: table.slice(0, 0))
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
