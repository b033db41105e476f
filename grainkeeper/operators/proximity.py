"""Compute the cardinality of a join on key and time proximity without running the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.functions.columns import any_null, as_column
from grainkeeper.functions.dates import MICROS_PER_HOUR, epoch_micros
from grainkeeper.functions.numbers import total
from grainkeeper.operators.counts import Table, as_dataframe
from grainkeeper.operators.links import Link
from grainkeeper.plans.chain import join_columns
from grainkeeper.plans.frames import aggregate_to_rows, materialize, union_all
from grainkeeper.plans.hot_keys import find_hot_keys
from grainkeeper.plans.ranges import KeyRanges, add_exclusive_prefix_sums
from grainkeeper.plans.sizes import has_deterministic_order

_SIDES = ("left", "right")


def time_bound_sizes(
    link: Link, time_column: str, bound_hours: Sequence[int]
) -> DataFrame:
    """Return one row per bound with the size of a join on equal keys and times within that bound.

    Reports the exact ``joined_rows``, the unmatched row count for each side, and ``max_matches``,
    the most matches for any left row. Rows with a null key or time never match.

    When sorted by key and time, the rows in a time window are contiguous, so their count is the
    difference of two running counts. Cost is therefore linear regardless of the number of pairs.
    Non-hot keys are shuffled once for all bounds; hot keys are range-partitioned across tasks.
    """
    key_times = _union_key_times(link, time_column)
    bounds = sorted(set(bound_hours))
    keys = [column for column in key_times.columns if column not in ("time", *_SIDES)]
    has_null = any_null([*keys, "time"])
    regular_rows, parts = key_times.filter(~has_null), [key_times.filter(has_null)]
    hot_keys = find_hot_keys(regular_rows, keys)
    if hot_keys.listed is not None:
        hot_rows, regular_rows = [
            regular_rows.join(
                F.broadcast(hot_keys.listed), hot_keys.holds_for_row(), how
            )
            for how in ("left_semi", "left_anti")
        ]
        parts.append(_add_window_counts_by_range(hot_rows, keys, bounds))
    parts.append(_add_window_counts_by_key(regular_rows, keys, bounds))

    def build_join_stats(hours: int) -> Column:
        left_in_window, right_in_window = (
            F.zeroifnull(f"{side}_within_{hours}") for side in _SIDES
        )
        left_count, right_count = map(F.col, _SIDES)
        return F.struct(
            F.lit(hours).alias("bound_hours"),
            total(left_count.cast("decimal(19,0)") * right_in_window)
            .cast("decimal(38,0)")
            .alias("joined_rows"),
            total(F.when(right_in_window == 0, left_count)).alias(
                "unmatched_left_rows"
            ),
            total(F.when(left_in_window == 0, right_count)).alias(
                "unmatched_right_rows"
            ),
            F.zeroifnull(F.max(F.when(left_count > 0, right_in_window))).alias(
                "max_matches"
            ),
        )

    return aggregate_to_rows(
        union_all(parts, pad=True), map(build_join_stats, bound_hours)
    )


def _union_key_times(link: Link, time_column: str) -> DataFrame:
    """Union both tables' keys and ``time``, with 0/1 source flags ``left`` and ``right``."""

    def select_key_times(table: Table, keys: Sequence[str], *sides: str) -> DataFrame:
        df = as_dataframe(table)
        key_times = df.select(
            *(as_column(key).alias(f"key_{i}") for i, key in enumerate(keys)),
            epoch_micros(df.schema[time_column]).alias("time"),
            *(F.lit(int(side in sides)).alias(side) for side in _SIDES),
        )
        # The result is read several times, so materialize it unless the input is a simple scan.
        return key_times if has_deterministic_order(df) else materialize(key_times)

    right_keys = list(join_columns(link.on).values())
    if link.left is link.right and link.keys == right_keys:
        return select_key_times(link.left, link.keys, *_SIDES)
    return select_key_times(link.left, link.keys, "left").union(
        select_key_times(link.right, right_keys, "right")
    )


def _add_window_counts_by_key(
    key_times: DataFrame, keys: Sequence[str], bounds: Sequence[int]
) -> DataFrame:
    """Add per-side row counts within each bound of a row's time, for keys that fit in one task."""
    key_window = Window.partitionBy(*keys).orderBy("time")

    # Spark updates an expanding frame incrementally but recomputes a sliding frame for every row.
    def count_within(side: str, bound_micros: int) -> Column:
        count_through_end, count_before_start = (
            F.sum(side).over(
                key_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
            for frame_end in (bound_micros, -bound_micros - 1)
        )
        return count_through_end - F.zeroifnull(count_before_start)

    window_counts = [
        count_within(side, hours * MICROS_PER_HOUR).alias(f"{side}_within_{hours}")
        for hours in bounds
        for side in _SIDES
    ]
    return key_times.select("*", *window_counts)


def _add_window_counts_by_range(
    key_times: DataFrame, keys: Sequence[str], bounds: Sequence[int]
) -> DataFrame:
    """Add window counts for keys of any size: aggregate by key and time, then range-partition."""
    key_time_counts = materialize(
        key_times.groupBy(*keys, "time").agg(*(F.sum(s).alias(s) for s in _SIDES))
    )

    def build_sort_key(time_column: str) -> Column:
        return F.struct(*keys, F.col(time_column).alias("time"))

    # Emit each row at its own time, plus probes for the running counts at both ends of each window.
    offsets = [(0, 0), *((hours, sign) for hours in bounds for sign in (-1, 1))]
    offset_array = F.array(
        *(F.struct(F.lit(h).alias("hours"), F.lit(s).alias("sign")) for h, s in offsets)
    )
    offset_micros = F.col("sign") * F.col("hours").cast("long") * MICROS_PER_HOUR
    events = key_time_counts.select("*", F.inline(offset_array)).withColumn(
        "place", F.col("time") + offset_micros
    )
    events = KeyRanges.of(key_time_counts, build_sort_key("time")).with_index(
        events, build_sort_key("place"), "range"
    )
    increments = {
        f"{side}_before": F.expr(f"if(sign = 0, `{side}`, 0)") for side in _SIDES
    }
    prefix_sums = add_exclusive_prefix_sums(
        events, [], F.col("range"), [*keys, "place", "sign"], **increments
    )
    window_counts = [
        F.expr(
            f"sum(if(hours = {hours}, sign * {side}_before, 0)) AS {side}_within_{hours}"
        )
        for hours in bounds
        for side in _SIDES
    ]
    return prefix_sums.groupBy(*keys, "time", *_SIDES).agg(*window_counts)
