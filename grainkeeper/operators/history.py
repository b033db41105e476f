"""Fanout metrics over time.

Rows are aggregated by day before any window is applied, so the date range bounds each window's size.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null, as_column
from grainkeeper.functions.dates import MICROS_PER_HOUR, epoch_micros
from grainkeeper.functions.numbers import array_median, safe_divide, total
from grainkeeper.operators.counts import (
    Keys,
    Table,
    as_dataframe,
    key_counts,
    key_counts_by_table,
    normalize_keys,
)
from grainkeeper.operators.diagnostics import (
    DEFAULT_TOLERANCE,
    size_aggregates,
    fanout_result_columns,
)
from grainkeeper.plans.chain import ROWS
from grainkeeper.plans.frames import aggregate_to_rows, union_all

BASELINE_DAYS = 28
SPIKE_FACTOR = 1.05


def sync_date(time_column: str) -> Column:
    """Cast a time column to a date, aliased as ``sync_date`` for daily reports."""
    return as_column(time_column).cast("date").alias("sync_date")


def daily_fanout(table: Table, keys: Keys, time_column: str) -> DataFrame:
    """Return the row count, distinct key count and fanout ratio for each date that has rows."""
    counts_df = key_counts(table, [sync_date(time_column), *normalize_keys(keys)])
    daily_df = counts_df.groupBy("sync_date").agg(*size_aggregates())
    return daily_df.withColumn(
        "fanout_ratio", safe_divide("total_rows", "distinct_groups")
    )


def flag_spikes(
    daily_df: DataFrame,
    series_column: str,
    baseline_days: int = BASELINE_DAYS,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Flag days whose fanout ratio exceeds ``factor`` times the median of the preceding days.

    Args:
        daily_df: ``daily_fanout`` results, with each series identified by ``series_column``.
        baseline_days: Lookback for the median, in calendar days. Days without rows are skipped.
    """
    date_window = Window.partitionBy(series_column).orderBy(F.unix_date("sync_date"))
    recent_ratios = F.collect_list("fanout_ratio").over(
        date_window.rangeBetween(-baseline_days, -1)
    )
    is_spike = F.col("fanout_ratio") > F.col("baseline_ratio") * factor
    return (
        daily_df.withColumn("_recent", recent_ratios)
        .withColumn("baseline_ratio", array_median(F.col("_recent")))
        .withColumn("is_spike", F.coalesce(is_spike, F.lit(False)))
        .drop("_recent")
    )


def join_history(
    parent: Table, child: Table, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Compute the size of a left join as of the end of each date on which either side received rows.

    No historical joins are executed. Each key's join size is derived from its running counts on
    both sides, and the history is the cumulative sum of the deltas in those sizes.
    """
    daily_keys = [*keys, sync_date(time_column)]
    daily_counts_df = key_counts_by_table(
        {"_parents": (parent, daily_keys), "_children": (child, daily_keys)}
    )
    running_window = Window.orderBy("sync_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_window = running_window.partitionBy(*quote_identifiers(keys))
    running_parents = F.sum("_parents").over(key_window)
    running_children = F.sum("_children").over(key_window)

    def compute_join_size(num_parents: Column, num_children: Column) -> Column:
        return num_parents * F.when(any_null(keys), 1).otherwise(
            F.greatest(num_children, F.lit(1))
        )

    previous_size = compute_join_size(
        running_parents - F.col("_parents"), running_children - F.col("_children")
    )
    is_new_parent = (running_parents > 0) & (running_parents == F.col("_parents"))
    deltas_df = daily_counts_df.select(
        "sync_date",
        F.col("_parents").alias("parent_rows"),
        is_new_parent.cast("long").alias("distinct_parents"),
        (compute_join_size(running_parents, running_children) - previous_size).alias(
            "joined_rows"
        ),
    )
    measures = deltas_df.columns[1:]
    return (
        deltas_df.groupBy("sync_date")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            "sync_date",
            *(
                F.sum(measure).over(running_window).alias(measure)
                for measure in measures
            ),
        )
        .withColumn("fanout_ratio", safe_divide("joined_rows", "distinct_parents"))
    )


def fanout_as_of(
    table: Table,
    keys: Keys,
    time_column: str,
    dates: Sequence[datetime.date],
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return one fanout summary row per given date, covering all rows up to and including it.

    Each key counts from its first-seen date, so a single shuffle of the keys serves all dates.
    """
    df = as_dataframe(table)
    row_date = as_column(time_column).cast("date")
    first_seen_df = df.groupBy(*map(as_column, normalize_keys(keys))).agg(
        F.min(row_date).alias("_day")
    )
    new_keys_df = first_seen_df.groupBy("_day").agg(F.count("*").alias("_keys"))
    new_rows_df = df.groupBy(row_date.alias("_day")).agg(F.count("*").alias("_added"))

    def aggregate_as_of(date: datetime.date) -> Column:
        is_included = F.col("_day") <= F.lit(date)
        return F.struct(
            F.lit(date).alias("as_of_date"),
            total(F.when(is_included, F.col("_added"))).alias("total_rows"),
            total(F.when(is_included, F.col("_keys"))).alias("distinct_groups"),
        )

    snapshots_df = aggregate_to_rows(
        union_all([new_rows_df, new_keys_df], pad=True), map(aggregate_as_of, dates)
    )
    return snapshots_df.select("*", *fanout_result_columns(tolerance))


def evaluate_dedup_ttls(
    table: Table, keys: Sequence[str], time_column: str, ttl_hours: Sequence[int]
) -> DataFrame:
    """Return one row per state TTL, counting the duplicates deduplication would catch and miss.

    A key's state expires once more than the TTL has passed without an event. A duplicate is
    therefore caught if the previous event, caught or not, is within the TTL. Rows with a null in
    the key or time column are excluded.

    Events are first aggregated into hourly buckets. No gap within a bucket exceeds an hour, so only
    gaps between buckets need a window, whose size the time range bounds even for a hot key.
    """
    df = as_dataframe(table).filter(~any_null([*keys, time_column]))
    event_micros = epoch_micros(df.schema[time_column]).alias("_time")
    hour_bucket = F.col("_time") - F.pmod("_time", F.lit(MICROS_PER_HOUR))
    hourly_groups = key_counts(df, [*keys, event_micros]).groupBy(
        *quote_identifiers(keys), hour_bucket
    )
    key_window = Window.partitionBy(*quote_identifiers(keys)).orderBy(F.min("_time"))
    previous_event_micros = F.lag(F.max("_time")).over(key_window)
    gaps_df = hourly_groups.agg(
        F.sum(F.col(ROWS) - 1).alias("_at_once"),
        (F.count("*") - 1).alias("_in_hour"),
        (F.min("_time") - previous_event_micros).alias("_gap"),
    )

    def evaluate_ttl(ttl: int) -> Column:
        num_duplicates = total("_at_once") + total("_in_hour") + F.count("_gap")
        num_caught = total("_at_once") + F.count_if(
            F.col("_gap") <= ttl * MICROS_PER_HOUR
        )
        num_caught += total("_in_hour") if ttl else 0
        return F.struct(
            F.lit(ttl).alias("horizon_hours"),
            num_caught.alias("repeats_caught"),
            (num_duplicates - num_caught).alias("repeats_missed"),
        )

    return aggregate_to_rows(gaps_df, map(evaluate_ttl, ttl_hours))
