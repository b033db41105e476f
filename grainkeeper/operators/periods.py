"""Validity period operators: build periods, detect overlaps and join to periods without fanout.

A period is the half-open interval [``valid_from``, ``valid_to``), where a null ``valid_to`` means
open-ended. A standard range join compares every row of a key with every period of that key. These
operators avoid that per-key cross product, so they tolerate heavy key skew on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null, as_column
from grainkeeper.functions.dates import epoch_seconds
from grainkeeper.operators.counts import Table, as_dataframe
from grainkeeper.plans.frames import materialize, union_all
from grainkeeper.plans.skew import expand, skew_aware_lookup

# The offset keeps day numbers positive. The open-end sentinel is greater than any valid date.
_DAY_OFFSET = 2**31
_OPEN_END_DAY = 2**32

# Each key's readings are split into time buckets of this width, and one task sorts each bucket.
TIME_BUCKET_SECONDS = 60


def _day_number(date: str | Column) -> Column:
    return F.unix_date(as_column(date)).cast("long") + _DAY_OFFSET


def _to_day_intervals(periods: Table, key: str, *columns: str | Column) -> DataFrame:
    """Convert period bounds to day numbers, dropping null keys and periods that cover no days."""
    intervals = as_dataframe(periods).select(
        as_column(key).alias("_key"),
        _day_number("valid_from").alias("_from"),
        F.coalesce(_day_number("valid_to"), F.lit(_OPEN_END_DAY)).alias("_to"),
        *columns,
    )
    return intervals.filter("_key IS NOT NULL AND _from < _to")


def _with_key_and_day(df: DataFrame, key: str, date: str) -> DataFrame:
    return df.withColumns({"_key": as_column(key), "_day": _day_number(date)})


def join_effective_period(
    rows: Table,
    periods: Table,
    key: str,
    date: str,
    columns: Sequence[str],
    *,
    rows_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the single period that is effective for its key on its ``date``.

    ``matching_periods`` counts the periods that cover the date. ``columns`` come from the one with
    the latest start, with ties broken by the greatest ``columns``, and are null if none match.

    Each period is split at the coarsest power-of-two boundary it crosses, as in a relational
    interval tree (Kriegel, Poetke and Seidl, VLDB 2000). All halves on the same side of a boundary
    are nested, so a running aggregate towards the boundary finds those that cover a given day.

    Args:
        rows_like: A DataFrame that is cheaper to compute and contains every (``key``, ``date``)
            pair in ``rows``.
    """
    rows = as_dataframe(rows)
    intervals = _to_day_intervals(
        periods, key, F.struct("valid_from", *quote_identifiers(columns)).alias("_best")
    )
    intervals = intervals.withColumn("_level", F.expr("length(bin(_from ^ _to)) - 1"))
    first_half = F.expr("struct(shiftright(_from, _level) AS _block, _from AS _step)")
    second_half = F.expr("struct(shiftright(_to, _level) AS _block, 1 - _to AS _step)")
    half_intervals = (
        intervals.select(
            "_key", "_level", "_best", F.inline(F.array(first_half, second_half))
        )
        .groupBy("_key", "_level", "_block", "_step")
        .agg(F.count("*").alias("_periods"), F.max("_best").alias("_best"))
    )

    lookup_keys = _with_key_and_day(
        rows if rows_like is None else rows_like, key, date
    ).select("_key", "_day")
    probes = (
        lookup_keys.dropna()
        .distinct()
        .join(intervals.select("_key", "_level").distinct(), "_key")
        .withColumn("_block", F.expr("shiftright(_day, _level)"))
        .withColumn("_step", F.expr("if(_block & 1 = 0, _day, -_day)"))
    )
    block_window = Window.partitionBy("_key", "_level", "_block").orderBy("_step")
    matches = (
        union_all([half_intervals, probes], pad=True)
        .select(
            "_key",
            "_day",
            F.sum("_periods").over(block_window).alias("_periods"),
            F.max("_best").over(block_window).alias("_best"),
        )
        .filter("_day IS NOT NULL AND _periods > 0")
        .groupBy("_key", "_day")
        .agg(F.sum("_periods").alias("_periods"), F.max("_best").alias("_best"))
    )
    return skew_aware_lookup(
        _with_key_and_day(rows, key, date),
        matches,
        ["_key", "_day"],
        rows_like=lookup_keys,
    ).select(
        *quote_identifiers(rows.columns),
        F.zeroifnull("_periods").alias("matching_periods"),
        *(F.col("_best")[column].alias(column) for column in columns),
    )


def flatten_periods(periods: Table, key: str, columns: Sequence[str]) -> DataFrame:
    """Resolve overlaps between each key's periods, keeping the effective period for each day.

    A period that is interrupted by a later one resumes after it. The result can be range-joined by
    any tool without fanout.
    """
    boundary_date = F.explode(F.array("valid_from", "valid_to")).alias("_change")
    boundaries = as_dataframe(periods).select(as_column(key), boundary_date).dropna()
    effective_periods = join_effective_period(
        boundaries.distinct(), periods, key, "_change", columns, rows_like=boundaries
    )
    effective_values = F.when(
        F.col("matching_periods") > 0, F.struct(*quote_identifiers(columns))
    )
    key_window = Window.partitionBy(as_column(key)).orderBy("_change")
    return (
        effective_periods.withColumns(
            {
                "_winner": effective_values,
                "_before": F.lag(effective_values).over(key_window),
            }
        )
        .filter("_winner IS DISTINCT FROM _before")
        .withColumn("valid_to", F.lead("_change").over(key_window))
        .filter("_winner IS NOT NULL")
        .select(
            *quote_identifiers([key, *columns]),
            F.col("_change").alias("valid_from"),
            "valid_to",
        )
    )


def find_overlapping_periods(
    periods: Table, key: str, period_id: str, events: Table, event_date: str
) -> DataFrame:
    """Return each pair of overlapping periods for a key, with the number of events in the overlap.

    ``event_rows`` counts the events that a date range join would duplicate. Two periods overlap
    when one starts inside the other, so each period is joined only to the start dates it covers,
    and cost scales with the number of overlaps. Event counts are differences of running totals.
    """
    intervals = _to_day_intervals(
        periods, key, as_column(period_id).alias("_id"), "valid_from", "valid_to"
    )
    timeline_parts = [
        intervals.selectExpr("_key", "_from AS _day", "1 AS _starts"),
        intervals.selectExpr("_key", "_to AS _day"),
        _with_key_and_day(as_dataframe(events), key, event_date).selectExpr(
            "_key", "_day", "1 AS _events"
        ),
    ]
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = (
        union_all(timeline_parts, pad=True)
        .filter("_key IS NOT NULL AND _day IS NOT NULL")
        .groupBy("_key", "_day")
        .agg(F.max("_starts").alias("_starts"), F.sum("_events").alias("_events"))
        .select(
            "_key",
            "_day",
            F.count("_starts").over(preceding_window).alias("_rank"),
            F.zeroifnull(F.sum("_events").over(preceding_window)).alias("_events"),
        )
    )
    ranked_intervals = intervals
    for endpoint in ("_from", "_to"):
        endpoint_totals = timeline.toDF(
            "_key", endpoint, f"{endpoint}_rank", f"{endpoint}_events"
        )
        ranked_intervals = skew_aware_lookup(
            ranked_intervals,
            endpoint_totals,
            ["_key", endpoint],
            "inner",
            rows_like=intervals,
        )
    ranked_intervals = materialize(ranked_intervals)

    covered_ranks = F.explode(F.sequence("_from_rank", F.col("_to_rank") - 1)).alias(
        "_rank"
    )
    active_periods = ranked_intervals.select(
        "_key", F.struct("*").alias("a"), covered_ranks
    )
    starting_periods = ranked_intervals.select(
        "_key", F.struct("*").alias("b"), F.col("_from_rank").alias("_rank")
    )
    return (
        expand(active_periods, starting_periods, ["_key", "_rank"], "inner")
        .filter("a._from < b._from OR a._id < b._id")
        .select(
            F.col("_key").alias(key),
            F.least("a._id", "b._id").alias(f"{period_id}_a"),
            F.greatest("a._id", "b._id").alias(f"{period_id}_b"),
            F.col("b.valid_from").alias("overlap_from"),
            F.least("a.valid_to", "b.valid_to").alias("overlap_to"),
            F.expr("least(a._to_events, b._to_events) - b._from_events AS event_rows"),
        )
    )


def _with_time_bucket(
    df: DataFrame, keys: Sequence[str], time_column: str, bucket_seconds: int
) -> DataFrame:
    """Add the key struct ``_key``, the timestamp ``_time`` and its time bucket ``_slice``."""
    return df.withColumns(
        {
            "_key": F.struct(*quote_identifiers(keys)),
            "_slice": F.floor(epoch_seconds(df.schema[time_column]) / bucket_seconds),
            "_time": as_column(time_column),
        }
    )


def join_as_of(
    rows: Table,
    readings: Table,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    slice_seconds: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``columns`` from the latest reading with the same key at or before each row's time.

    ``read_at`` is the time of that reading. All added columns are null if there is none. As in
    ``build_version_periods``, values are forward-filled within time buckets and then across them.
    """
    rows = as_dataframe(rows)
    bucketed_rows = _with_time_bucket(rows, keys, time_column, slice_seconds)
    valid_readings = as_dataframe(readings).filter(~any_null([*keys, time_column]))
    state = F.struct(
        F.col("_time").alias("read_at"), *quote_identifiers(columns)
    ).alias("_state")
    join_keys = ["_key", "_slice", "_time"]
    events = [
        _with_time_bucket(valid_readings, keys, time_column, slice_seconds).select(
            *join_keys, state
        )
    ]
    timeline = (
        union_all([*events, bucketed_rows.select(*join_keys)], pad=True)
        .groupBy(*join_keys)
        .agg(F.max("_state").alias("_state"))
    )
    bucket_window = Window.partitionBy("_key", "_slice").orderBy("_time")
    key_window = Window.partitionBy("_key").orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_bucket_states = (
        timeline.groupBy("_key", "_slice")
        .agg(F.max("_state").alias("_state"))
        .select(
            "_key", "_slice", F.max("_state").over(preceding_window).alias("_carried")
        )
    )
    filled_states = timeline.join(prior_bucket_states, ["_key", "_slice"]).select(
        *join_keys,
        F.coalesce(F.max("_state").over(bucket_window), "_carried").alias("_state"),
    )
    return skew_aware_lookup(bucketed_rows, filled_states, join_keys).select(
        *quote_identifiers(rows.columns), "_state.*"
    )


def build_version_periods(
    table: Table,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    time_column: str,
    slice_seconds: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Build numbered SCD Type 2 periods, with no gaps or overlaps, from a record's readings.

    A period starts at a key's first reading and whenever any of ``tracked_columns`` changes.
    Readings are sorted within short time buckets, which are then merged using one summary row per
    bucket, so a hot key is not sorted by a single task.
    """
    state = F.struct(*quote_identifiers(tracked_columns)).alias("_state")
    readings = (
        _with_time_bucket(as_dataframe(table), keys, time_column, slice_seconds)
        .select("_key", "_slice", F.col("_time").alias("valid_from"), state)
        .distinct()
    )

    bucket_window = Window.partitionBy("_key", "_slice").orderBy("valid_from", "_state")
    candidate_starts = (
        readings.withColumn("_before", F.lag("_state").over(bucket_window))
        .filter("_state IS DISTINCT FROM _before")
        .withColumns(
            {
                "_number": F.row_number().over(bucket_window),
                "_next": F.lead("valid_from").over(bucket_window),
            }
        )
    )

    # A bucket's first reading is not a new version if the previous bucket ended in the same state.
    key_window = Window.partitionBy("_key").orderBy("_slice")
    is_continuation = F.col("_first").eqNullSafe(F.lag("_last").over(key_window))
    new_version_count = F.col("_starts") - F.col("_continues").cast("long")
    next_version_start = F.expr(
        "lead(if(_continues, _second_at, _first_at)) IGNORE NULLS"
        " OVER (PARTITION BY _key ORDER BY _slice)"
    )
    bucket_summaries = (
        candidate_starts.groupBy("_key", "_slice")
        .agg(
            F.count("*").alias("_starts"),
            F.min_by("_state", "_number").alias("_first"),
            F.max_by("_state", "_number").alias("_last"),
            F.min("valid_from").alias("_first_at"),
            F.min("_next").alias("_second_at"),
        )
        .withColumn("_continues", is_continuation)
        .select(
            "_key",
            "_slice",
            "_continues",
            (F.sum(new_version_count).over(key_window) - F.col("_starts")).alias(
                "_offset"
            ),
            next_version_start.alias("_next_opening"),
        )
    )
    return (
        candidate_starts.join(bucket_summaries, ["_key", "_slice"])
        .filter("_number > 1 OR NOT _continues")
        .select(
            "_key.*",
            F.expr("CAST(_offset + _number AS INT) AS version_number"),
            "_state.*",
            "valid_from",
            F.coalesce("_next", "_next_opening").alias("valid_to"),
        )
    )
