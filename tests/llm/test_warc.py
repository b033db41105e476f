"""Tests for WARC archive format, indexing and round trips. All pages are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from grainkeeper.llm import jobs, plain_sql
from grainkeeper.llm.warc import WarcArchive, coalesce_ranges
from tests.llm.corpus import random_text, with_colliding_columns
from tests.support import assert_matches_sql, assert_rows, create_df

SCHEMA = "page_id long, url string, html string"
FORGED_WARC_HEADER = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (1, "http://a.test/ü b\r\nWARC-Type: revisit", FORGED_WARC_HEADER),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.test/long", random_text(4, 150_000)),
    *(
        (i, f"http://a.test/{i}", f"<p>{i}</p>" if i % 3 else "<p>same</p>")
        for i in range(10, 70)
    ),
]
EDGE_CASE_PAGES = [
    *PAGES,
    PAGES[0],
    PAGES[-1],
    (None, "http://a.test/", "<p>same</p>"),
    (None, None, "?"),
]


def pages(spark, rows):
    return with_colliding_columns(create_df(spark, SCHEMA, rows))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("an archive"))
    captured_at = datetime(2025, 3, 4, tzinfo=UTC)
    return WarcArchive.write(
        pages(spark, EDGE_CASE_PAGES),
        archive_dir,
        captured_at=captured_at,
        max_file_bytes=2000,
    )


def read_warc_sequentially(path):
    """Yield each record's headers by scanning a WARC file without using the index."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            stream.read(int(headers["Content-Length"]))
            assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
            yield headers


def test_pages_round_trip_with_and_without_filter(archive):
    expected = [(page_id, url, html or "") for page_id, url, html in EDGE_CASE_PAGES]
    assert_rows(archive.pages(), expected)
    assert_rows(
        archive.pages("page_id IN (11, 12)"),
        [row for row in expected if row[0] in (11, 12)],
    )


def test_files_are_valid_warc_and_revisits_reference_responses(archive):
    files = [
        list(read_warc_sequentially(path))
        for path in Path(archive.folder, "records").iterdir()
    ]
    assert len(files) > 8 and all(
        records[0]["WARC-Type"] == "warcinfo" for records in files
    )
    records = [record for records in files for record in records[1:]]
    assert Counter(record["WARC-Type"] for record in records) == {
        "response": 47,
        "revisit": 21,
    }
    responses = {
        r["WARC-Record-ID"]: r["Page-ID"]
        for r in records
        if r["WARC-Type"] == "response"
    }
    assert {responses[r["WARC-Refers-To"]] for r in records if "WARC-Profile" in r} == {
        "3",
        "69",
    }
    assert {record["WARC-Date"] for record in records} == {"2025-03-04T00:00:00Z"}


def test_read_fails_on_digest_mismatch(archive):
    # The digests are deliberately corrupted for this test.
    corrupt_index_df = archive.index().withColumn("payload_digest", F.lit("A" * 32))
    with pytest.raises(PythonException, match="differs from its index"):
        archive.records(corrupt_index_df).collect()


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        WarcArchive.write(pages(spark, PAGES), archive.folder)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, None, "ab"), (2, None, "ab"), (3, None, "éb"), (4, None, "éb")]
    records_df = WarcArchive.write(
        pages(spark, rows), str(tmp_path), min_revisit_bytes=3
    ).records()
    assert_rows(
        records_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, 4), (4, None)],
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_read=40)
    assert [[e["offset"] for e in group] for group in groups] == [
        [0, 10, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


@pytest.mark.parametrize("rows", [PAGES, []], ids=["hot payload", "empty"])
def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path, no_broadcasts, rows):
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        jobs.archive_pages(spark, tmp_path), plain_sql.ARCHIVE_RECORDS_SQL, tmp_path
    )


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        jobs.archive_pages(spark, sample), plain_sql.ARCHIVE_RECORDS_SQL, sample
    )
