"""Helpers for building and materializing DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainkeeper.session import new_folder
from grainkeeper.sources.files import temporary_folder

Store = Callable[[DataFrame], DataFrame]


def union_all(frames: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, fill missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), frames
    )


def local_frame(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with a size known to the optimizer."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(parsed_schema)), parsed_schema
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins to it can be pruned."""
    return local_frame(spark, [], schema)


def union_or_empty(frames: Iterable[DataFrame], schema: StructType | str) -> DataFrame:
    """Union DataFrames, or return an empty DataFrame with ``schema`` if there are none."""
    frames = list(frames)
    return union_all(frames) if frames else empty_frame(SparkSession.active(), schema)


def prepend_labels(frame: DataFrame, **labels: str | None) -> DataFrame:
    """Prepend literal string columns to a DataFrame."""
    literals = [F.lit(text).cast("string").alias(name) for name, text in labels.items()]
    return frame.select(*literals, "*")


def aggregate_to_rows(frame: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return frame.agg(F.array(*structs).alias("_report")).select(F.inline("_report"))


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the shared folder.

    The copy survives executor loss. Unlike a checkpoint, it supports column pruning and has
    accurate size statistics for planning downstream joins.
    """
    return write_and_read(frame, new_folder(frame.sparkSession, "scratch"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes intermediate results, which are deleted on exit."""
    with temporary_folder(spark) as folder:
        yield lambda frame: write_and_read(frame, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Cache a DataFrame within a block. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a report into a local DataFrame. It must be small regardless of the input size."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def collect_aggregates(frame: DataFrame, **aggregates: Column) -> Row:
    """Collect global aggregates of a DataFrame as a single row."""
    (row,) = frame.agg(
        *(value.alias(name) for name, value in aggregates.items())
    ).collect()
    return row
