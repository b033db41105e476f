"""Incremental refresh of a mart built from left joins.

Appending each load's join result would leave stale and null-padded rows behind as fanout, so rows
carry a signed count instead. Joins distribute over these counts, and the delta of a left join is

    parent delta LEFT JOIN previous children  +  current parents JOIN child delta,

where the child delta includes a null-padded row for each key that gains its first child or loses
its last (Griffin and Kumar, SIGMOD Record 1998). Every join has a load's delta on one side, and a
load writes only the rows it changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null
from grainkeeper.operators.dedup import keep_latest
from grainkeeper.plans.frames import Store, empty_frame, scratch, union_all
from grainkeeper.plans.skew import expand
from grainkeeper.session import run_concurrently
from grainkeeper.sources.tables import StoredTable
from grainkeeper.sources.warehouse import Warehouse

# Signed row count column: positive for inserted copies of a row, negative for deleted ones.
CHANGE = "row_change"


@dataclass(frozen=True)
class Feed:
    """An incrementally loaded source of a mart.

    Attributes:
        loads: DataFrames keyed by load number. All feeds of a mart have the same load numbers.
        columns: Columns to include in the mart, including the join keys in ``on``.
        versioned_by: Optional ID and timestamp columns, used to keep only the latest row per ID.
    """

    name: str
    loads: Mapping[int, DataFrame]
    columns: Sequence[str]
    on: Sequence[str] = ()
    versioned_by: tuple[str, str] | None = None


def refresh_mart(warehouse: Warehouse, name: str, feeds: Sequence[Feed]) -> DataFrame:
    """Apply pending loads in order to the left join of the feeds, and return the full changelog.

    The mart is stored as ``name``, with each distinct row once and its count in ``copies``. The
    changelog is stored as ``<name>_changes``, by ``load_number``. Writes are idempotent per load,
    so an interrupted refresh can safely be rerun.
    """
    if not feeds or not feeds[0].loads:
        raise ValueError("There is no load to apply")
    columns = list(dict.fromkeys(column for feed in feeds for column in feed.columns))
    mart = warehouse.table(name, keys=columns)
    changelog = warehouse.table(f"{name}_changes")
    for load_number in sorted(feeds[0].loads.keys() - mart.batches()):
        changes = _apply_load(warehouse, name, feeds, load_number).select(
            *quote_identifiers(columns), CHANGE
        )
        changelog.append(
            changes.select(F.lit(load_number).alias("load_number"), "*"), load_number
        )
        totals = changelog.read_batch(load_number).drop("load_number")
        with scratch(warehouse.spark) as store:
            if mart.commits():
                totals = _running_totals(
                    totals,
                    changelog.read(before=load_number).drop("load_number"),
                    store,
                )
            mart.upsert(totals.withColumnRenamed(CHANGE, "copies"), load_number)
    warehouse.show(name, mart.read().filter("copies > 0"))
    return warehouse.show(f"{name}_changes", changelog.read())


def _apply_load(
    warehouse: Warehouse, name: str, feeds: Sequence[Feed], load_number: int
) -> DataFrame:
    """Append a load's changes to each join input's changelog, and return the final join's delta."""

    def append_changelog(suffix: str, changes: DataFrame) -> StoredTable:
        table = warehouse.table(f"{name}_{suffix}", changes.schema)
        table.append(changes, load_number)
        return table

    def write_feed_changes(feed: Feed) -> StoredTable:
        with scratch(warehouse.spark) as store:
            changes = _feed_changes(
                warehouse, f"{name}_{feed.name}", feed, load_number, store
            )
            return append_changelog(feed.name, changes)

    parent_log, *child_logs = run_concurrently(
        warehouse.spark, write_feed_changes, feeds
    )
    if not child_logs:
        return parent_log.read_batch(load_number)
    for feed, child_log in zip(feeds[1:-1], child_logs):
        parent_log = append_changelog(
            f"with_{feed.name}",
            _join_changes(parent_log, child_log, feed.on, load_number),
        )
    return _join_changes(parent_log, child_logs[-1], feeds[-1].on, load_number)


def _running_totals(changes: DataFrame, history: DataFrame, store: Store) -> DataFrame:
    """Return the cumulative signed count of each row in a load's net changes.

    Rows are wide and mostly new, so only their hashes are shuffled to find candidate matches in
    the history. Only those candidates are aggregated, grouped by their full values.
    """
    columns = quote_identifiers(
        column for column in changes.columns if column != CHANGE
    )
    changes, history = (
        df.withColumn("_hash", F.xxhash64(*columns)) for df in (changes, history)
    )
    shared_hashes = store(changes.select("_hash").intersect(history.select("_hash")))
    candidates = changes.unionByName(history).join(shared_hashes, "_hash", "left_semi")
    totals = candidates.groupBy(*columns).agg(F.sum(CHANGE).alias(CHANGE))
    return totals.unionByName(
        changes.join(shared_hashes, "_hash", "left_anti").drop("_hash")
    )


def _compute_net_changes(*deltas: DataFrame) -> DataFrame:
    """Sum the signed counts of identical rows, and drop rows that net to zero."""
    changes = union_all(deltas, pad=True)
    columns = quote_identifiers(
        column for column in changes.columns if column != CHANGE
    )
    return (
        changes.groupBy(*columns)
        .agg(F.sum(CHANGE).alias(CHANGE))
        .filter(F.col(CHANGE) != 0)
    )


def _feed_changes(
    warehouse: Warehouse, name: str, feed: Feed, load_number: int, store: Store
) -> DataFrame:
    """Compute a feed's net changes for one load, reading the source only once."""

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*quote_identifiers(feed.columns), F.lit(sign).alias(CHANGE))

    if feed.versioned_by is None:
        return _compute_net_changes(with_sign(feed.loads[load_number], 1))
    id_column, time_column = feed.versioned_by
    load_df = feed.loads[load_number].select(
        *quote_identifiers([id_column, time_column, *feed.columns])
    )
    current_table = warehouse.table(f"{name}_current", load_df.schema, [id_column])
    if current_table.commits():
        load_df = store(load_df)
        previous_df = store(current_table.read_matching(load_df, before=load_number))
    else:
        previous_df = empty_frame(warehouse.spark, load_df.schema)
    current_table.upsert(
        keep_latest(load_df.unionByName(previous_df), id_column, time_column),
        load_number,
    )
    return _compute_net_changes(
        with_sign(current_table.read_batch(load_number), 1), with_sign(previous_df, -1)
    )


def _join_changes(
    parent_log: StoredTable,
    child_log: StoredTable,
    keys: Sequence[str],
    load_number: int,
) -> DataFrame:
    """Compute a left join's delta for one load from the changelogs of both sides.

    The changelogs are joined and sampled as stored, and netted only after the join.
    """

    def count_children(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter(~any_null(keys))
            .groupBy(*quote_identifiers(keys))
            .agg(F.sum(CHANGE).alias(alias))
        )

    def join_deltas(
        left: DataFrame, how: str, child_df: DataFrame, *padding: DataFrame
    ) -> DataFrame:
        right = union_all([child_df, *padding], pad=True).withColumnRenamed(
            CHANGE, "_times"
        )
        joined = expand(left, right, keys, how, children_like=child_df)
        return joined.withColumn(
            CHANGE, F.expr(f"{CHANGE} * coalesce(_times, 1)")
        ).drop("_times")

    child_history = child_log.read(before=load_number)
    child_delta = child_log.read_batch(load_number)
    if parent_log.batches() == child_log.batches() == {load_number}:
        # The initial load has no retractions, and joining its distinct rows yields distinct rows.
        return join_deltas(parent_log.read_batch(load_number), "left", child_delta)

    history_counts = count_children(child_history, "_had")
    # Deleted children still match their parent in the changelog, so the join would not null-pad it.
    childless_padding = history_counts.filter("_had = 0").select(
        *quote_identifiers(keys), F.lit(1).alias(CHANGE)
    )
    child_counts = count_children(child_delta, "_added").join(
        history_counts, list(keys), "left"
    )
    previous_count = F.zeroifnull("_had")
    padding_change = (previous_count + F.col("_added") == 0).cast("long") - (
        previous_count == 0
    ).cast("long")
    padding = child_counts.select(
        *quote_identifiers(keys), padding_change.alias(CHANGE)
    ).filter(F.col(CHANGE) != 0)
    return _compute_net_changes(
        join_deltas(
            parent_log.read_batch(load_number), "left", child_history, childless_padding
        ),
        join_deltas(parent_log.read(), "inner", child_delta, padding),
    )
