"""Indexed reads and writes of WARC web archives.

Writing an archive also writes a Parquet index with each record's file, offset, length, URL and
digest. Readers query the index with ordinary filters and joins before opening any archive file. The
selected byte ranges are then sorted, and nearby ranges are coalesced into a few large reads. This
lets a file be split across any number of tasks, even though gzip itself is not splittable.

The index also acts as the commit manifest. Each task attempt writes uniquely named files, and the
index lists only the files of attempts that Spark commits, so it never references partial output
from a lost executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainkeeper.functions.columns import key_to_json
from grainkeeper.llm import warc_format
from grainkeeper.llm.warc_format import CorruptRecordError, WarcRecord
from grainkeeper.llm.words import byte_lengths, slice_by_size
from grainkeeper.plans.frames import collect_aggregates, scratch
from grainkeeper.plans.shipping import ship_package
from grainkeeper.plans.skew import skew_aware_lookup
from grainkeeper.sources.files import qualify_path

RESPONSE, REVISIT = "response", "revisit"
MAX_FILE_BYTES = 1024**3
# Coalesce ranges within this distance: seeking past a small gap costs more than reading it.
MAX_GAP_BYTES = 256 * 1024
MAX_READ_BYTES = 8 * 1024**2
READ_BYTES_PER_TASK = 64 * 1024**2
BATCH_BYTES, BATCH_ROWS = 8 * 1024**2, 2048

_INDEX_SCHEMA = """
    file string, offset long, length long, record_id string, record_type string, page_id long,
    url string, payload_digest string, payload_bytes long, response_id string
"""
_RECORD_SCHEMA = """
    record_id string, record_type string, page_id long, url string, payload binary,
    payload_digest string, response_id string, refers_to long
"""


@dataclass(frozen=True)
class WarcArchive:
    """An archive of ``.warc.gz`` files in ``folder/records``, indexed in ``folder/index``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages_df: DataFrame,
        folder: str,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> WarcArchive:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        written as a response, and the rest as revisits that reference it and omit the payload.

        Null html becomes an empty payload, and large payloads are never truncated. A null URL is
        written as ``about:blank``, while the index stores every URL unchanged. Null ids sort first,
        and ties are broken by record id. Duplicate rows produce duplicate records with the same
        record id. Other columns are ignored, and empty input produces an empty archive. An existing
        archive is never overwritten.

        Args:
            captured_at: Capture timestamp for all records. Defaults to the current time.
        """
        archive = cls(pages_df.sparkSession, folder)
        records_uri = archive._records_uri()
        schema = StructType.fromDDL(_INDEX_SCHEMA)
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                b[span]
                for b in batches
                for span in slice_by_size(byte_lengths(b["payload"]))
            )
            rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
            return _iter_record_batches(
                _written(rows, records_uri, warc_date, max_file_bytes), schema
            )

        ship_package(archive.spark)
        captures_df = _prepare_captures(pages_df)
        with scratch(archive.spark) as checkpoint:
            eligible_df = captures_df.where(F.length("payload") >= min_revisit_bytes)
            metadata_df = checkpoint(eligible_df.drop("payload"))
            original = F.max(F.struct("page_id", "record_id", "url")).alias("original")
            groups_df = metadata_df.groupBy("content").agg(
                original, F.count("*").alias("copies")
            )
            originals_df = checkpoint(groups_df.where("copies > 1").drop("copies"))
            joined_df = skew_aware_lookup(
                captures_df, originals_df, ["content"], rows_like=metadata_df
            )
            joined_df.mapInArrow(write_records, schema).write.parquet(f"{folder}/index")
        return archive

    def index(self) -> DataFrame:
        """Return one row per record. ``response_id`` identifies the record storing its payload."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read records as stored for the given index rows, or for the whole index by default.

        A revisit has a null ``payload``, and its ``refers_to`` is the page id of its response. The
        read fails with ``CorruptRecordError`` if a record or its payload does not match the index.
        """
        records_uri = self._records_uri()
        schema = StructType.fromDDL(_RECORD_SCHEMA)

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            return _iter_record_batches(_read(entries, records_uri), schema)

        ship_package(self.spark)
        entries_df = (self.index() if index_df is None else index_df).select(
            "file", "offset", "length", "record_id", "payload_digest"
        )
        # Size partitions by the bytes to read, since index rows are far smaller than their records.
        total_bytes = collect_aggregates(entries_df, size=F.sum("length")).size or 0
        num_partitions = max(
            total_bytes // READ_BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        ranges_df = entries_df.repartitionByRange(num_partitions, "file", "offset")
        return ranges_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_records, schema
        )

    def pages(self, condition: Column | str = "true") -> DataFrame:
        """Reconstruct ``page_id``, ``url`` and ``html`` for the index rows matching ``condition``.

        Each payload is read once, regardless of how many selected pages reference it.
        """
        selected_df = (
            self.index().where(condition).select("page_id", "url", "response_id")
        )
        responses_df = self.index().where(F.col("record_type") == RESPONSE)
        referenced_df = responses_df.join(
            selected_df.select("response_id").distinct(), "response_id", "left_semi"
        )
        payloads_df = self.records(referenced_df.dropDuplicates(["response_id"]))
        html_df = payloads_df.select(
            "response_id", F.col("payload").cast("string").alias("html")
        )
        # Force a sort-merge join: Spark estimates page size from the index and could broadcast them.
        return selected_df.join(html_df.hint("merge"), "response_id").select(
            "page_id", "url", "html"
        )

    def _records_uri(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/records")


def coalesce_ranges(
    entries: Iterable[dict],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[dict]]:
    """Split one file's offset-sorted index entries into groups that each take a single read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _prepare_captures(pages_df: DataFrame) -> DataFrame:
    """Return pages with a ``payload``, its ``content`` hash and a deterministic ``record_id``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    columns = [
        F.col("page_id").cast("long"),
        "url",
        payload,
        F.unhex(F.sha2(payload, 256)),
    ]
    captures_df = pages_df.select(*columns).toDF("page_id", "url", "payload", "content")
    return captures_df.withColumn(
        "record_id", F.unhex(F.md5(key_to_json(["page_id", "url", "content"])))
    )


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=3).urn}>"


def _build_page_record(page: dict, warc_date: str) -> WarcRecord:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc_format.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": warc_format.HTTP_RESPONSE_CONTENT_TYPE,
        "Page-ID": page["page_id"],
    }
    http_headers = warc_format.build_http_headers(len(payload))
    if original is None or original["record_id"] == page["record_id"]:
        return WarcRecord(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _format_urn(original["record_id"]),
        "WARC-Refers-To-Target-URI": warc_format.encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return WarcRecord(fields | revisit_fields, http_headers)


def _build_warcinfo_record(filename: str, warc_date: str) -> WarcRecord:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(
        fields, b"software: grainkeeper\r\nformat: WARC File Format 1.1\r\n"
    )


def _parse_record_metadata(record: WarcRecord) -> dict:
    """Extract metadata from the header fields of a page record."""
    fields = record.fields
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": None if page_id is None else int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "response_id": fields.get("WARC-Refers-To", fields["WARC-Record-ID"]),
        "refers_to": None if refers_to is None else int(refers_to),
    }


def _written(
    pages: Iterator[dict], uri: str, warc_date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write pages to new files, rolling over at ``max_file_bytes``, and yield their index entries."""
    file_system, folder = FileSystem.from_uri(uri)
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        file_system.create_dir(folder)
        path = f"{folder}/{filename}"
        with file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(_build_warcinfo_record(filename, warc_date).encode())
            for page in chain([first_page], pages):
                record = _build_page_record(page, warc_date)
                location = {
                    "file": filename,
                    "offset": offset,
                    "length": file.write(record.encode()),
                }
                source_fields = {
                    "url": page["url"],
                    "payload_bytes": len(page["payload"]),
                }
                yield _parse_record_metadata(record) | location | source_fields
                if (offset := _end_offset(location)) >= max_file_bytes:
                    break


def _read(entries: Iterator[dict], uri: str) -> Iterator[dict]:
    file_system, folder = FileSystem.from_uri(uri)
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{folder}/{filename}") as file:
            for group in coalesce_ranges(file_entries):
                start = group[0]["offset"]
                buffer = file.read_at(_end_offset(group[-1]) - start, start)
                for entry in group:
                    yield _parse_and_validate_record(
                        buffer[entry["offset"] - start : _end_offset(entry) - start],
                        entry,
                    )


def _parse_and_validate_record(gzip_member: bytes, entry: dict) -> dict:
    record = WarcRecord.decode(gzip_member)
    parsed = _parse_record_metadata(record)
    if parsed["record_type"] == RESPONSE:
        payload = record.payload
        parsed |= {"payload": payload, "payload_digest": warc_format.digest(payload)}
    if any(parsed[name] != entry[name] for name in ("record_id", "payload_digest")):
        raise CorruptRecordError(
            f"{entry['file']} differs from its index at offset {entry['offset']}"
        )
    return parsed


def _iter_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Yield rows as Arrow record batches, bounded by both row count and total payload size."""
    arrow_schema = to_arrow_schema(schema)
    batch = []
    batch_bytes = 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if batch_bytes >= BATCH_BYTES or len(batch) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, arrow_schema)
