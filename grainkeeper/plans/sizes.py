"""Inspect a DataFrame's input through its query plan and metadata, without reading rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TREE_PATTERNS = "org.apache.spark.sql.catalyst.trees.TreePattern"


def input_bytes(frame: DataFrame) -> int | None:
    """Return the total size of a DataFrame's sources in bytes, or None if any size is unknown."""
    scans = frame._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))
    return size if size < frame.sparkSession._jconf.defaultSizeInBytes() else None


def get_scan_identity(frame: DataFrame) -> tuple:
    """Return a cache key shared by DataFrames computing the same columns from one ``spark.read``."""
    plan = frame._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    # Each read assigns new expression IDs to its columns, which appear in their string form.
    columns = tuple(scans.apply(i).output().toString() for i in range(scans.size()))
    return frame.sparkSession, plan.semanticHash(), columns, frame.schema.simpleString()


def is_small(frame: DataFrame) -> bool:
    """Return whether the input fits the broadcast threshold and is not exploded, ruling out skew."""
    size = input_bytes(frame)
    if size is None or size > frame.sparkSession._jconf.autoBroadcastJoinThreshold():
        return False
    generate_pattern = getattr(frame.sparkSession._jvm, _TREE_PATTERNS).GENERATE()
    return not frame._jdf.queryExecution().analyzed().containsPattern(generate_pattern)


def will_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    estimated_bytes = int(
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()


def prevent_oversized_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a materialized table is too large to broadcast uncompressed."""
    uncompressed_bytes = frame.count() * frame._jdf.schema().defaultSize()
    can_broadcast = (
        uncompressed_bytes <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return frame if can_broadcast else frame.hint("merge")


def has_deterministic_order(frame: DataFrame) -> bool:
    """Return whether the plan only filters and projects a file scan, so retries keep row order."""
    plan = frame._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias", "View"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and (
        plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def file_position_hash(frame: DataFrame) -> Column | None:
    """Hash each row's file name and row index; return None unless a direct scan provides them."""
    if not has_deterministic_order(frame):
        return None
    try:
        metadata = frame.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in frame.select(metadata).schema[0].dataType.names:
        return None
    return F.hash(metadata["file_name"], metadata["row_index"])


def repartition_small_scan(frame: DataFrame) -> DataFrame:
    """Repartition a file scan before expensive work if it is too small to use all cores."""
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = input_bytes(frame)
    min_bytes = cores * spark._jconf.filesOpenCostInBytes()
    if size is not None and size < min_bytes and has_deterministic_order(frame):
        return frame.repartition(cores, F.monotonically_increasing_id())
    return frame
