"""Streaming deduplication and rollups that preserve a table's grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null, as_column
from grainkeeper.operators.counts import Table, as_dataframe
from grainkeeper.operators.dedup import keep_latest
from grainkeeper.plans.frames import materialize
from grainkeeper.streaming.firsts import deduplicate_stream
from grainkeeper.streaming.runner import LiveTable, Sink


def append_deduplicated(
    stream: DataFrame, columns: Sequence[str], sink: Sink
) -> LiveTable:
    """Append each distinct combination of ``columns`` once, however late duplicates arrive."""
    df = stream.select(*quote_identifiers(columns))
    table = sink.table(df)
    return sink.live(
        sink.on_changes(deduplicate_stream(df), table, table.append), table.read
    )


def track_latest(
    stream: DataFrame, keys: Sequence[str], by: Sequence[str], sink: Sink
) -> LiveTable:
    """Upsert the latest record per key, equivalent to ``keep_latest`` over all rows so far."""
    latest_df = keep_latest(stream, keys, by)
    table = sink.table(latest_df, list(keys))
    return sink.live(sink.on_changes(latest_df, table, table.upsert), table.read)


def track_rollup(
    parent: Table,
    children: DataFrame,
    keys: Sequence[str],
    child_id: str,
    latest_column: str,
    sink: Sink,
) -> LiveTable:
    """Maintain ``child_count`` and ``latest_value`` for each distinct key of a static parent table.

    The output is initialized with a zero-count row per parent. Children with no matching parent
    are ignored. Parent keys are materialized once per run.
    """
    rollup_df = (
        children.filter(~any_null(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.count(as_column(child_id)).alias("child_count"),
            F.max(as_column(latest_column)).alias("latest_value"),
        )
    )
    table = sink.table(rollup_df, list(keys))
    parents_df = materialize(
        as_dataframe(parent).select(*quote_identifiers(keys)).distinct()
    )
    if not table.commits():
        typed_null = F.lit(None).cast(rollup_df.schema["latest_value"].dataType)
        table.replace(
            parents_df.withColumns(
                {"child_count": F.expr("0L"), "latest_value": typed_null}
            )
        )
    matched_df = rollup_df.join(parents_df, list(keys), "left_semi")
    return sink.live(sink.on_changes(matched_df, table, table.upsert), table.read)
