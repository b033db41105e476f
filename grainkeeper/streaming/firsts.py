"""Streaming row deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grainkeeper.functions.columns import content_digest
from grainkeeper.plans.shipping import ship_package


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how late they arrive.

    The state store holds a 32-byte digest instead of the full row. Spark's streaming deduplication
    has no map-side step, so each task deduplicates locally before the shuffle. This prevents a
    burst of replayed rows from overloading a single task.
    """
    ship_package(stream.sparkSession)
    hashed_df = stream.withColumn("_digest", content_digest(stream.schema))
    locally_deduped_df = hashed_df.mapInArrow(_deduplicate_batches, hashed_df.schema)
    return locally_deduped_df.dropDuplicates(["_digest"]).drop("_digest")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["_digest"].dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(codes, return_index=True)[1])
