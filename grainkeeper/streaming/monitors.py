"""Streaming monitors for duplicate keys and key fanout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.functions.numbers import percent
from grainkeeper.operators.checks import DEFAULT_MAX_RATIO
from grainkeeper.operators.diagnostics import (
    DEFAULT_EXAMPLES,
    order_by_size_desc,
    fanout_result_columns,
)
from grainkeeper.operators.history import sync_date
from grainkeeper.operators.sketches import daily_key_sketches
from grainkeeper.plans.frames import union_all
from grainkeeper.streaming.firsts import deduplicate_stream
from grainkeeper.streaming.runner import LiveTable, Sink


def _daily_counts(
    stream: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return a running ``_count`` per date and key, plus daily totals flagged by ``_is_day``."""
    is_day = F.explode(F.lit([False, True])).alias("_is_day")
    exploded_df = stream.select(
        sync_date(time_column), *quote_identifiers(keys), is_day
    )
    group_keys = [F.when(~F.col("_is_day"), as_column(key)).alias(key) for key in keys]
    return exploded_df.groupBy("sync_date", "_is_day", *group_keys).agg(
        F.count("*").alias("_count")
    )


def monitor_key_fanout(
    stream: DataFrame,
    keys: Sequence[str],
    time_column: str,
    sink: Sink,
    max_ratio: float = DEFAULT_MAX_RATIO,
) -> LiveTable:
    """Maintain the row count, exact distinct key count and fanout check result for each date.

    Streaming aggregations do not support exact distinct counts, so keys are deduplicated per date
    and then counted.
    """
    keys_df = stream.select(sync_date(time_column), *quote_identifiers(keys))
    distinct_keys_df = deduplicate_stream(keys_df).selectExpr("sync_date", "1 AS _new")
    fanout_df = (
        union_all(
            [keys_df.selectExpr("sync_date", "1 AS _any"), distinct_keys_df], pad=True
        )
        .groupBy("sync_date")
        .agg(
            F.count("_any").alias("total_rows"),
            F.count("_new").alias("distinct_groups"),
        )
        .select("*", *fanout_result_columns(max_ratio))
    )
    table = sink.table(fanout_df, ["sync_date"])
    return sink.live(sink.on_changes(fanout_df, table, table.upsert), table.read)


def monitor_heavy_groups(
    stream: DataFrame,
    keys: Sequence[str],
    time_column: str,
    sink: Sink,
    k: int = DEFAULT_EXAMPLES,
) -> LiveTable:
    """Maintain the top ``k`` duplicate keys per date, with their percentage of its ``total_rows``.

    Counts only increase, so the new top ``k`` can be computed from the previous top ``k`` and the
    keys updated in the current micro-batch.
    """
    counts_df = _daily_counts(stream, keys, time_column).filter("_is_day OR _count > 1")
    changes_df = counts_df.selectExpr(
        "sync_date",
        *quote_identifiers(keys),
        "if(_is_day, NULL, _count) AS group_row_count",
        "if(_is_day, _count, NULL) AS total_rows",
    )
    percent_of_total = percent("group_row_count", "total_rows").alias(
        "percent_of_total"
    )
    table = sink.table(changes_df.select("*", percent_of_total))
    date_window = Window.partitionBy("sync_date")
    order = order_by_size_desc(keys, "group_row_count")

    def get_top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
        ranked_df = df.withColumn(
            "_rank", F.row_number().over(date_window.orderBy(*order))
        )
        return ranked_df.filter(F.col("_rank") <= n).drop("_rank")

    def update_top_keys(batch_df: DataFrame, batch_id: int) -> None:
        totals_and_top_keys_df = get_top_n(
            batch_df, k + 1, F.desc_nulls_last("total_rows"), *order
        )
        candidates_df = (
            union_all([totals_and_top_keys_df, table.read()], pad=True)
            .withColumn("total_rows", F.max("total_rows").over(date_window))
            .filter("group_row_count IS NOT NULL")
            .groupBy("sync_date", *quote_identifiers(keys))
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in ("group_row_count", "total_rows")
                )
            )
        )
        table.replace(
            get_top_n(candidates_df, k, *order).select("*", percent_of_total), batch_id
        )

    return sink.live(sink.on_changes(changes_df, table, update_top_keys), table.read)


def collect_daily_sketches(
    stream: DataFrame, keys: Sequence[str], time_column: str, sink: Sink
) -> LiveTable:
    """Append the ``daily_key_sketches`` of each micro-batch, so each row is read only once.

    Late-arriving rows add another sketch for their date, which ``rolling_fanout`` merges with the
    existing ones.
    """
    table = sink.table(daily_key_sketches(stream, keys, time_column))

    def append_sketches(batch_df: DataFrame, batch_id: int) -> None:
        table.append(daily_key_sketches(batch_df, keys, time_column), batch_id)

    projected_df = stream.select(*quote_identifiers([*keys, time_column]))
    return sink.live(sink.on_rows(projected_df, append_sketches), table.read)


def alert_on_duplicates(
    stream: DataFrame, keys: Sequence[str], time_column: str, sink: Sink
) -> LiveTable:
    """Maintain one alert per duplicate key.

    ``duplicated_at`` is the key's second-earliest event time, which late data can move earlier.
    The state therefore holds each key's count, latest timestamp and two earliest timestamps, all
    partially aggregated before the shuffle. A micro-batch only accesses state for its own keys.
    """
    event_time = as_column(time_column)
    key_stats_df = stream.groupBy(*quote_identifiers(keys)).agg(
        F.count("*").alias("occurrences"),
        InternalFunction.collect_top_k(event_time, 2, reverse=True).alias("_earliest"),
        F.max(event_time).alias("last_seen_at"),
    )
    duplicates_df = key_stats_df.filter("occurrences > 1").select(
        *quote_identifiers(keys),
        "occurrences",
        F.array_min("_earliest").alias("first_seen_at"),
        F.array_max("_earliest").alias("duplicated_at"),
        "last_seen_at",
    )
    alerts = sink.table(duplicates_df, list(keys))
    return sink.live(sink.on_changes(duplicates_df, alerts, alerts.upsert), alerts.read)
