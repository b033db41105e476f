"""Incremental table loads.

Each load writes only the rows it changes. All writes skip work that is already committed, so an
interrupted job can safely be rerun.
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null, as_column
from grainkeeper.functions.numbers import total
from grainkeeper.operators.history import fanout_as_of
from grainkeeper.plans.frames import union_all
from grainkeeper.session import run_concurrently
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.publishing import require_unique
from grainkeeper.workflows.suites import ModelSpec


def split_into_loads(
    table: DataFrame, time_column: str, cutoffs: Sequence[datetime.date]
) -> dict[int, DataFrame]:
    """Split a table into loads numbered from 1. Each cutoff is the first day of the next load."""
    event_time = as_column(time_column)
    time_type = table.schema[time_column].dataType
    boundaries = [F.lit(cutoff).cast(time_type) for cutoff in cutoffs]
    loads = {}
    for load_id, (start, end) in enumerate(
        itertools.pairwise([None, *boundaries, None]), 1
    ):
        load_df = table if start is None else table.filter(event_time >= start)
        loads[load_id] = load_df if end is None else load_df.filter(event_time < end)
    return loads


def upsert_latest(
    warehouse: Warehouse,
    name: str,
    loads: Mapping[int, DataFrame],
    keys: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Upsert the latest record per key, equivalent to ``keep_latest`` over all loads so far.

    A late-arriving older record does not overwrite a newer one. ``inserted_load`` is the first load
    that contained the key, and ``updated_load`` is the first that contained its current record. A
    load is committed only after the resulting table passes a uniqueness check.
    """
    if not loads:
        raise ValueError("There is no load to apply")
    columns = next(iter(loads.values())).columns
    value_cols = [column for column in columns if column not in keys]
    sort_key = F.struct(
        *quote_identifiers([*by, *value_cols]), -F.col("updated_load"), "updated_load"
    )
    latest = F.col("_best")

    for load_id, load_df in sorted(loads.items()):
        incoming_df = load_df.withColumns(
            {"inserted_load": F.lit(load_id), "updated_load": F.lit(load_id)}
        )
        table = warehouse.table(name, incoming_df.schema, keys)
        if load_id in table.batches():
            continue
        merged_df = (
            incoming_df.unionByName(table.read_matching(load_df))
            .groupBy(*quote_identifiers(keys))
            .agg(
                F.max(sort_key).alias("_best"),
                F.min("inserted_load").alias("inserted_load"),
            )
            .withColumns(
                {column: latest[column] for column in [*value_cols, "updated_load"]}
            )
        )
        changes_df = merged_df.filter(f"{load_id} IN (inserted_load, updated_load)")
        check_unique = partial(require_unique, name, keys=keys)
        table.upsert(
            changes_df.select(*quote_identifiers(incoming_df.columns)),
            load_id,
            check_unique,
        )
    return warehouse.show(name, table.read())


@dataclass(frozen=True)
class RollupSpec:
    """Configuration for rolling up child rows to their parents.

    Attributes:
        keys: The join columns, which must have the same names on both sides.
        parent_columns: The columns to select from the parent row with the highest
            ``parent_version``.
        child_id: The column whose distinct non-null values are counted as children.
        latest_column: The child column whose maximum becomes ``latest_value``.
    """

    keys: Sequence[str]
    parent_columns: Sequence[str]
    parent_version: str
    child_id: str
    latest_column: str


def merge_rollup(
    warehouse: Warehouse,
    name: str,
    loads: Mapping[int, tuple[DataFrame, DataFrame]],
    spec: RollupSpec,
) -> DataFrame:
    """Merge parent and child loads into a ``child_count`` and ``latest_value`` per parent.

    A ledger table tracks the children already counted, so redelivered rows are not double-counted.
    Children that arrive before their parent are still aggregated, and appear in the output once
    the parent arrives.
    """
    if not loads:
        raise ValueError("There is no load to apply")
    keys = quote_identifiers(spec.keys)
    dedup_keys = [*spec.keys, spec.child_id]
    parent_struct = F.struct(
        *quote_identifiers([spec.parent_version, *spec.parent_columns])
    ).alias("parent")

    def aggregate_by_parent(dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            union_all(dfs, pad=True)
            .groupBy(*keys)
            .agg(
                F.max("parent").alias("parent"),
                total("child_count").alias("child_count"),
                F.max("latest_value").alias("latest_value"),
            )
        )

    for load_id, (parents_df, children_df) in sorted(loads.items()):
        children_df = children_df.filter(~any_null(spec.keys))
        latest_value = as_column(spec.latest_column).alias("latest_value")
        incoming_dfs = [
            parents_df.select(*keys, parent_struct),
            children_df.select(*keys, F.expr("0L AS child_count"), latest_value),
        ]
        rollup = warehouse.table(
            name, aggregate_by_parent(incoming_dfs).schema, spec.keys
        )
        if load_id in rollup.batches():
            continue
        child_keys_df = (
            children_df.select(*quote_identifiers(dedup_keys)).dropna().distinct()
        )
        ledger = warehouse.table(f"{name}_ledger", child_keys_df.schema)
        ledger.append(
            child_keys_df.join(ledger.read(), dedup_keys, "left_anti"), load_id
        )
        new_children_df = ledger.read_batch(load_id).select(
            *keys, F.expr("1L AS child_count")
        )
        existing_df = rollup.read_matching(union_all(incoming_dfs, pad=True))
        rollup.upsert(
            aggregate_by_parent([*incoming_dfs, new_children_df, existing_df]), load_id
        )

    parent_cols = [
        F.col("parent")[column].alias(column) for column in spec.parent_columns
    ]
    matched_df = rollup.read().filter("parent IS NOT NULL")
    return warehouse.show(
        name, matched_df.select(*keys, *parent_cols, "child_count", "latest_value")
    )


def backfill_audits(
    warehouse: Warehouse,
    name: str,
    specs: Sequence[ModelSpec],
    time_column: str,
    dates: Sequence[datetime.date],
) -> DataFrame:
    """Backfill and return the audit history for every model as of every date.

    Only missing audits are computed. Each model's results are appended as soon as they are ready.
    """
    if not specs or not dates:
        raise ValueError("A backfill needs at least one model and one date")

    def compute_audits(
        spec: ModelSpec, as_of_dates: Sequence[datetime.date]
    ) -> DataFrame:
        audits_df = fanout_as_of(spec.table, spec.keys, time_column, as_of_dates)
        return audits_df.select(F.lit(spec.name).alias("table_name"), "*")

    history = warehouse.table(name, compute_audits(specs[0], dates[:1]).schema)
    in_scope = F.col("table_name").isin([s.name for s in specs]) & F.col(
        "as_of_date"
    ).isin(*dates)
    existing = set(
        history.read().filter(in_scope).select("table_name", "as_of_date").collect()
    )

    def backfill_model(spec: ModelSpec) -> None:
        if missing := sorted(
            date for date in set(dates) if (spec.name, date) not in existing
        ):
            history.append(compute_audits(spec, missing))

    run_concurrently(warehouse.spark, backfill_model, specs)
    return warehouse.show(name, history.read())
