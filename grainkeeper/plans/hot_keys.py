"""Detect keys with too many rows for one task. Detection affects partitioning, never results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import all_of, quote_identifiers, as_column
from grainkeeper.plans.frames import local_frame
from grainkeeper.plans.sizes import input_bytes, is_small, get_scan_identity
from grainkeeper.session import shuffle_partitions

# A hot key is split into salt buckets of at most a quarter of an average shuffle partition.
PARTS_PER_PARTITION = 4
SAMPLE_BYTES_PER_PARTITION = 64 * 1024
# Keys with fewer sampled rows than this are treated as sampling noise.
MIN_SAMPLED_ROWS = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns.

    Attributes:
        listed: One row per hot key, with the key struct ``_hot``, estimated row count ``_rows`` and
            salt bucket count ``_parts``; None if there are no hot keys. Its size is bounded by the
            total bucket count regardless of table size. It is materialized so that retried tasks
            see the same keys.
    """

    columns: tuple[str, ...]
    listed: DataFrame | None = None

    def holds_for_row(self) -> Column:
        """Return the null-safe join condition that matches a row to its entry in ``listed``."""
        return all_of(
            as_column(key).eqNullSafe(F.col("_hot")[key]) for key in self.columns
        )

    def with_null(self, like: DataFrame) -> HotKeys:
        """Return a copy that includes the null key, which an outer join can make heavily skewed."""
        schema = (
            _select_key_struct(like, self.columns)
            .selectExpr("*", "0D AS _rows", "0 AS _parts")
            .schema
        )
        entry = {
            "_hot": dict.fromkeys(self.columns),
            "_rows": 1.0,
            "_parts": _get_slot_count(like),
        }
        null_key = local_frame(like.sparkSession, [entry], schema.toNullable())
        return HotKeys(
            self.columns,
            null_key if self.listed is None else self.listed.union(null_key),
        )


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], joined_hot_keys: Sequence[HotKeys] = ()
) -> HotKeys:
    """Find hot keys by sampling. Unweighted results are cached per table scan and key columns.

    Args:
        joined_hot_keys: Hot keys of the tables that ``frame`` is joined to. Matching rows are
            weighted by the join's fanout, so skew can be estimated without running the join.
    """
    if multipliers := [hot for hot in joined_hot_keys if hot.listed is not None]:
        return _sample(frame, keys, multipliers)
    cache_entry = _get_cache_entry(
        get_scan_identity(frame.select(*quote_identifiers(keys))),
        _get_slot_count(frame),
    )
    with cache_entry.lock:
        cache_entry.found = cache_entry.found or _sample(frame, keys, [])
    return cache_entry.found


def split_by_hot_keys(
    frame: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows with regular keys and rows with hot keys."""
    hot = HotKeys(tuple(keys)) if is_small(frame) else find_hot_keys(frame, keys)
    if hot.listed is None:
        return frame, frame.filter(F.lit(False))
    lookup = F.broadcast(hot.listed)
    condition = hot.holds_for_row()
    return frame.join(lookup, condition, "left_anti"), frame.join(
        lookup, condition, "left_semi"
    )


@dataclass
class _HotKeyCacheEntry:
    lock: Lock = field(default_factory=Lock)
    found: HotKeys | None = None


@lru_cache(maxsize=64)
def _get_cache_entry(identity: tuple, slots: int) -> _HotKeyCacheEntry:
    return _HotKeyCacheEntry()


def _get_slot_count(frame: DataFrame) -> int:
    return shuffle_partitions(frame.sparkSession) * PARTS_PER_PARTITION


def _select_key_struct(
    frame: DataFrame, keys: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return frame.select(
        F.struct(*quote_identifiers(keys)).alias("_hot"), *extra_columns
    )


def _sample(
    frame: DataFrame, keys: Sequence[str], multipliers: Sequence[HotKeys]
) -> HotKeys:
    spark = frame.sparkSession
    size = input_bytes(frame)
    target_bytes = shuffle_partitions(spark) * SAMPLE_BYTES_PER_PARTITION
    fraction = min(target_bytes / size, 1.0) if size else 1.0
    fanout = F.col("_times")
    rows = frame.select(
        *quote_identifiers([*keys, *(c for hot in multipliers for c in hot.columns)])
    )
    rows = rows.withColumn("_times", F.lit(1.0))
    for hot in multipliers:
        rows = rows.join(F.broadcast(hot.listed), hot.holds_for_row(), "left")
        rows = rows.withColumn("_times", fanout * F.coalesce("_rows", F.lit(1.0)))
        rows = rows.drop(*hot.listed.columns)

    # Rows that fan out may be rare, so always include them in the sample.
    weight = F.when(fanout > 1, fanout).otherwise(1 / fraction).alias("_rows")
    sample = _select_key_struct(
        rows.filter((fanout > 1) | (F.rand(0) < fraction)), keys, weight
    )
    counts = sample.groupBy("_hot").agg(F.sum("_rows").alias("_rows"))
    num_buckets = F.ceil(
        F.col("_rows") * _get_slot_count(frame) / counts.agg(F.sum("_rows")).scalar()
    )
    frequent_keys = counts.filter(F.col("_rows") * fraction > MIN_SAMPLED_ROWS - 0.5)
    hot = frequent_keys.withColumn("_parts", num_buckets.cast("int")).filter(
        "_parts > 1"
    )
    collected = hot.toArrow()
    lookup = spark.createDataFrame(collected, hot.schema) if len(collected) else None
    return HotKeys(tuple(keys), lookup)
