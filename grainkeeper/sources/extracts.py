"""Batch and streaming reads of raw extracts, validated against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainkeeper.sources.files import get_mtime_and_size, is_folder
from grainkeeper.sources.footers import (
    SchemaMismatch,
    read_validated_stream,
    describe_schema_mismatch,
    find_folder_schema_mismatch,
)
from grainkeeper.sources.schemas import SCHEMAS

# Maximum input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 1024**3
# By default, Spark skips late-arriving files whose timestamp is a week older than the newest file.
MAX_FILE_AGE = "36500d"


@lru_cache(maxsize=256)
def _read_schema_at_version(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema


def _get_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return the Parquet footer schema, cached by modification time and size when available."""
    stamp = get_mtime_and_size(spark, path)
    return (
        _read_schema_at_version(spark, path, stamp)
        if stamp
        else spark.read.parquet(path).schema
    )


class Extracts:
    """Reader for a folder of extracts, each a Parquet file or folder named ``<name>.parquet``.

    Spark reads a missing column as nulls, which an audit would report as one heavily duplicated
    key. To prevent this, each file is validated against its declared schema before it is read,
    raising ``SchemaMismatch`` on failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType] = SCHEMAS,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.schemas = schemas
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Read an extract as a batch DataFrame."""
        if name not in self._tables:
            path = self._path(name)
            schema = self._checked_schema(name)
            if is_folder(self.spark, path):
                if mismatch := find_folder_schema_mismatch(self.spark, path, schema):
                    raise SchemaMismatch(mismatch)
            self._tables[name] = self.spark.read.schema(schema).parquet(path)
        return self._tables[name]

    def stream(
        self, name: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read an extract as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(self._checked_schema(name))
        # A glob matches either a single file or a folder, whereas a plain path must be a folder.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        limits = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": MAX_FILE_AGE}
        reader = reader.options(**limits)
        if is_folder(self.spark, self._path(name)):
            return read_validated_stream(reader, pattern, self._path(name))
        return reader.parquet(pattern)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _checked_schema(self, name: str) -> StructType:
        """Return the declared schema after validating Spark's inferred schema against it."""
        schema = self.schemas[name]
        if mismatch := describe_schema_mismatch(
            name, _get_parquet_schema(self.spark, self._path(name)), schema
        ):
            raise SchemaMismatch(mismatch)
        return schema
