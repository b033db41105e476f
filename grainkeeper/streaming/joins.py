"""Streaming joins that monitor or limit fanout."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null, as_column
from grainkeeper.functions.dates import epoch_seconds
from grainkeeper.operators.counts import Table, as_dataframe, key_counts
from grainkeeper.operators.history import sync_date
from grainkeeper.plans.chain import ROWS, JoinChain
from grainkeeper.plans.frames import empty_frame, materialize, union_all
from grainkeeper.plans.sizes import has_deterministic_order
from grainkeeper.plans.skew import expand, skew_aware_lookup
from grainkeeper.sources.tables import PartitionedTable, StoredTable
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.streaming.runner import LiveTable, Sink

# Stored join inputs are partitioned into time buckets of at least one day.
MIN_TIME_BUCKET_SECONDS = 86_400


def join_and_count(
    stream: DataFrame, table: Table, keys: Sequence[str], time_column: str, sink: Sink
) -> LiveTable:
    """Left-join a stream to a static table and maintain daily input and output row counts.

    Joined rows are appended to ``<name>_rows``. The counts reveal fanout caused by duplicate
    ``keys`` in the static table, which is counted and sampled once per run.
    """
    table = as_dataframe(table)
    table = table if has_deterministic_order(table) else materialize(table)
    match_counts_df = materialize(
        key_counts(table, keys).withColumnRenamed(ROWS, "_matches")
    )

    def compute_daily_counts(df: DataFrame, *previous_counts: DataFrame) -> DataFrame:
        # Aggregation leaves one row per key and date, so even hot keys need no salting.
        per_key_df = key_counts(df, [sync_date(time_column), *keys])
        per_key_df = per_key_df.join(match_counts_df, list(keys), "left")
        counts_df = per_key_df.selectExpr(
            "sync_date",
            f"{ROWS} AS rows_in",
            f"{ROWS} * coalesce(_matches, 1) AS rows_out",
            f"if(_matches IS NULL, {ROWS}, 0) AS unmatched_rows",
            f"if(_matches > 1, {ROWS}, 0) AS multiplied_rows",
        )
        return (
            union_all([counts_df, *previous_counts], pad=True)
            .groupBy("sync_date")
            .agg(*(F.sum(column).alias(column) for column in counts_df.columns[1:]))
            .selectExpr("*", "rows_out > rows_in AS has_fanout")
        )

    def join_static_table(df: DataFrame) -> DataFrame:
        return JoinChain.of(df).left_join(table, keys).rows()

    empty_df = empty_frame(stream.sparkSession, stream.schema)
    output_table = sink.warehouse.table(f"{sink.name}_rows")
    counts_table = sink.table(compute_daily_counts(empty_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.append(join_static_table(batch_df), batch_id)
        counts_table.replace(
            compute_daily_counts(batch_df, counts_table.read()), batch_id
        )

    return sink.live(sink.on_rows(stream, process_batch), counts_table.read)


@dataclass(frozen=True)
class TimeBound:
    """An interval join condition: equal ``keys`` and times within ``gap`` in either direction."""

    keys: Sequence[str]
    parent_time: str
    child_time: str
    gap: datetime.timedelta

    @property
    def reach(self) -> int:
        """The gap rounded up to whole seconds, with a minimum of one."""
        return math.ceil(self.gap.total_seconds()) or 1

    def pairs(self, parents: DataFrame, children: DataFrame) -> DataFrame:
        """Inner-join on the keys and a time bucket, so only rows close in time are compared."""
        gap_secs = self.reach
        parent_ts = epoch_seconds(parents.schema[self.parent_time])
        child_ts = epoch_seconds(children.schema[self.child_time])
        first, last = (
            F.floor((parent_ts + offset) / (2 * gap_secs))
            for offset in (-gap_secs, gap_secs)
        )
        candidates_df = expand(
            parents.withColumn("_period", F.explode(F.sequence(first, last))),
            children.withColumn("_period", F.floor(child_ts / (2 * gap_secs))),
            [*self.keys, "_period"],
            "inner",
        )
        time_diff = F.abs(as_column(self.child_time) - as_column(self.parent_time))
        return candidates_df.filter(time_diff <= F.lit(self.gap)).drop("_period")

    def unpaired(self, parents: DataFrame, matched_df: DataFrame) -> DataFrame:
        """Return the parent rows that do not appear in ``matched_df``."""
        join_keys = [*self.keys, self.parent_time]
        matched_keys_df = matched_df.select(*quote_identifiers(join_keys)).distinct()
        return skew_aware_lookup(parents, matched_keys_df, join_keys, "left_anti")

    def era(self, df: DataFrame, time_column: str) -> Column:
        """Return each row's time bucket. Rows can only match in the same or adjacent buckets."""
        bucket_secs = max(self.reach, MIN_TIME_BUCKET_SECONDS)
        return F.zeroifnull(
            F.floor(epoch_seconds(df.schema[time_column]) / bucket_secs)
        )


def join_within(
    parents: DataFrame, children: DataFrame, bound: TimeBound, sink: Sink
) -> LiveTable:
    """Incrementally maintain a time-bounded left join of two streams.

    Spark's stream-stream outer join drops late rows, delays unmatched rows until the watermark
    passes, and processes all rows for a key in one task. This join instead stores its input in
    ``<name>_arrivals``, partitioned by time bucket. Each micro-batch reads only the buckets its
    rows can match, however late they arrive, and appends only new matches. Unmatched parents
    appear immediately with null child columns, and those rows are hidden if a match arrives later.

    Apart from the join keys, the two streams must not share column names.
    """
    tagged_streams = [
        df.withColumns(
            {"_is_parent": F.lit(df is parents), "_era": bound.era(df, time_column)}
        )
        for df, time_column in (
            (parents, bound.parent_time),
            (children.filter(~any_null(bound.keys)), bound.child_time),
        )
    ]
    combined_df = union_all(tagged_streams, pad=True)
    columns = quote_identifiers([*parents.columns, *children.columns])
    arrivals = PartitionedTable(sink.table(combined_df, part="arrivals"), "_era")
    matched_table = sink.table(
        combined_df.select(*columns, F.lit(False).alias("_ends_padding"))
    )
    unmatched_table = sink.table(parents, part="padded")

    def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            df.filter("_is_parent").select(*quote_identifiers(parents.columns)),
            df.filter("NOT _is_parent").select(*quote_identifiers(children.columns)),
        )

    def join_sides(
        left: DataFrame, right: DataFrame, retracts_unmatched: bool = False
    ) -> DataFrame:
        return bound.pairs(left, right).select(
            *columns, F.lit(retracts_unmatched).alias("_ends_padding")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = {bucket for (bucket,) in batch_df.select("_era").distinct().collect()}
        arrivals.append(batch_df, batch_id)
        new_parents, new_children = split_sides(
            arrivals.read(buckets, range(batch_id, batch_id + 1))
        )
        if batch_id == 0:
            matched_df = join_sides(new_parents, new_children)
        else:
            nearby_buckets = {
                bucket + offset for bucket in buckets for offset in (-1, 0, 1)
            }
            old_parents, old_children = split_sides(
                arrivals.read(nearby_buckets, range(batch_id))
            )
            matched_df = join_sides(
                new_parents, new_children.unionByName(old_children)
            ).unionByName(
                join_sides(old_parents, new_children, retracts_unmatched=True)
            )
        matched_table.append(matched_df, batch_id)
        unmatched_table.append(
            bound.unpaired(new_parents, matched_table.read_batch(batch_id)), batch_id
        )

    return sink.live(
        sink.on_rows(combined_df, process_batch),
        lambda: _left_join(matched_table, unmatched_table, bound),
    )


def read_join_within(warehouse: Warehouse, name: str, bound: TimeBound) -> DataFrame:
    """Read the output of ``join_within`` from another application."""
    return _left_join(warehouse.table(name), warehouse.table(f"{name}_padded"), bound)


def _left_join(
    matched_table: StoredTable, unmatched_table: StoredTable, bound: TimeBound
) -> DataFrame:
    """Union matches and still-unmatched parents as of the last batch committed to both tables."""
    next_batch_id = max(unmatched_table.batches(), default=-1) + 1
    matched_df = matched_table.read(before=next_batch_id)
    unmatched_df = bound.unpaired(
        unmatched_table.read(before=next_batch_id), matched_df.filter("_ends_padding")
    )
    return union_all([matched_df, unmatched_df], pad=True).drop("_ends_padding")
