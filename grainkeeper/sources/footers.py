"""Per-file validation of Parquet extracts against their declared schemas.

Spark infers a table's schema from one file and reads columns missing from other files as nulls.
To catch this, executors read each file's footer, which costs one small read per file and scans no
data. PyArrow reads all footers in a single job. For file systems that PyArrow can't access, such
as ``s3a://`` or ``viewfs://``, validation falls back to reading each file's schema with Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType, TimestampType

from grainkeeper.plans.shipping import ship_package
from grainkeeper.session import run_concurrently
from grainkeeper.sources.files import qualify_path

BatchHandler = Callable[[DataFrame, int], None]

# Stream reader option that tells ``with_schema_validation`` which folder to validate.
_FOLDER_OPTION = "grainkeeper.guarded"

# Files validated by the Spark fallback (path, mtime and size), keyed by folder and schema.
_validated_files: dict[tuple[str, str], set[Row]] = {}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has a different type."""


def describe_schema_mismatch(
    name: str, actual: StructType, expected: StructType
) -> str | None:
    """Return a message listing all missing or mistyped columns, or None if there are none."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    return (
        f"{name} does not match its declared schema: {'; '.join(errors)}"
        if errors
        else None
    )


def find_folder_schema_mismatch(
    spark: SparkSession, folder: str, expected: StructType
) -> str | None:
    """Return the schema mismatch message for the first invalid file in a folder, if any."""

    def find_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mismatch in _iter_schema_mismatches(batches, expected):
            yield pa.record_batch({"problem": [mismatch]})

    if not _is_accessible_to_pyarrow(spark, folder):
        return _find_mismatch_with_spark(spark, folder, expected)
    ship_package(spark)
    files_df = spark.read.format("binaryFile").load(folder)
    errors_df = files_df.select("_metadata.file_path").mapInArrow(
        find_mismatches, "problem string"
    )
    return errors_df.selectExpr("min(problem)").first()[0]


def read_validated_stream(
    reader: DataStreamReader, pattern: str, folder: str
) -> DataFrame:
    """Stream a folder's files, failing a micro-batch before it commits on a schema mismatch.

    If PyArrow can't access the folder, existing files are validated immediately and files that
    arrive later are validated by ``with_schema_validation``.
    """
    stream = reader.parquet(pattern)
    spark = stream.sparkSession
    expected = stream.schema

    def validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if mismatch := next(_iter_schema_mismatches(batches, expected), None):
            raise SchemaMismatch(mismatch)
        return iter(())

    if not _is_accessible_to_pyarrow(spark, folder):
        _validate_folder_schema(spark, folder, expected)
        return reader.option(_FOLDER_OPTION, folder).parquet(pattern)
    ship_package(spark)
    files_df = stream.where("_metadata.row_index = 0").select("_metadata.file_path")
    return stream.union(files_df.mapInArrow(validate_files, expected))


def with_schema_validation(stream: DataFrame, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to first validate new files from sources that lack in-task validation."""
    leaves = stream._jdf.queryExecution().analyzed().collectLeaves()
    folder_schemas = [
        (folder.get(), StructType.fromDDL(leaf.schema().toDDL()))
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "StreamingRelation"
        and (folder := leaf.dataSource().options().get(_FOLDER_OPTION)).isDefined()
    ]

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        for path, expected in folder_schemas:
            _validate_folder_schema(stream.sparkSession, path, expected)
        handler(batch_df, batch_id)

    return validate_and_process


def _validate_folder_schema(
    spark: SparkSession, folder: str, expected: StructType
) -> None:
    if mismatch := _find_mismatch_with_spark(spark, folder, expected):
        raise SchemaMismatch(mismatch)


def _is_accessible_to_pyarrow(spark: SparkSession, folder: str) -> bool:
    """Check if PyArrow can access a folder without Spark's connectors, mounts or credentials."""
    uri = qualify_path(spark, folder)
    try:
        file_system, path = FileSystem.from_uri(uri)
        return file_system.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _find_mismatch_with_spark(
    spark: SparkSession, folder: str, expected: StructType
) -> str | None:
    """Return the first schema mismatch found by Spark's reader, if any.

    Each file costs a small Spark job, so validated files are only reread if they change.
    """

    def check_file(file: Row) -> str | None:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.file_path))
        actual = spark.read.parquet(escaped_path).schema
        return describe_schema_mismatch(
            file.file_path, actual, _drop_partition_fields(expected, file.file_path)
        )

    metadata_df = spark.read.format("binaryFile").load(folder).select("_metadata.*")
    files = set(
        metadata_df.select("file_path", "file_modification_time", "file_size").collect()
    )
    cache_key = folder, expected.simpleString()
    errors = run_concurrently(
        spark, check_file, files - _validated_files.get(cache_key, set())
    )
    if not any(errors):
        _validated_files[cache_key] = files
    return min(filter(None, errors), default=None)


def _drop_partition_fields(schema: StructType, uri: str) -> StructType:
    """Return the schema without partition columns encoded in the path, e.g. day=2025-01-01."""
    return StructType([field for field in schema if f"/{field.name}=" not in uri])


def _iter_schema_mismatches(
    batches: Iterator[pa.RecordBatch], expected: StructType
) -> Iterator[str]:
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            data_schema = _drop_partition_fields(expected, uri)
            if mismatch := describe_schema_mismatch(
                uri, _read_footer_schema(uri, data_schema.names), data_schema
            ):
                yield mismatch


def _read_footer_schema(uri: str, column_names: list[str]) -> StructType:
    """Return the Spark schema of the requested columns that are present in a Parquet file."""
    file_system, path = FileSystem.from_uri(uri)
    parquet_schema = pq.read_metadata(path, filesystem=file_system).schema
    int96_columns = {
        column.path for column in parquet_schema if column.physical_type == "INT96"
    }
    spark_schema = StructType()
    for field in parquet_schema.to_arrow_schema():
        if field.name in int96_columns:
            spark_schema.add(field.name, TimestampType())
        elif field.name in column_names:
            spark_schema.add(
                field.name, from_arrow_type(field.type, prefer_timestamp_ntz=True)
            )
    return spark_schema
