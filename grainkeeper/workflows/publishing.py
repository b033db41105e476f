"""Audited writes: post-write audits, write-audit-publish and row quarantine."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.operators.checks import DEFAULT_MAX_RATIO, check_key_fanout
from grainkeeper.operators.counts import Keys, Table, as_dataframe, row_counts_by_table
from grainkeeper.operators.dedup import keep_latest, surplus_rows
from grainkeeper.operators.diagnostics import key_fanout, row_counts
from grainkeeper.operators.rollups import lookup_without_fanout
from grainkeeper.plans.chain import On
from grainkeeper.plans.frames import materialize_report, union_or_empty
from grainkeeper.session import run_concurrently
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.suites import ModelSpec, analyze_models

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


class GrainViolation(RuntimeError):
    """Raised when a job's output violates a uniqueness or row count guarantee."""


def require_unique(name: str, table: Table, keys: Keys) -> None:
    """Raise ``GrainViolation`` if the table has duplicate keys."""
    if failures := check_key_fanout(table, keys, max_ratio=1).collect():
        num_rows = failures[0].row_count
        num_keys = failures[0].unique_combinations
        raise GrainViolation(
            f"{name} has {num_rows} rows for {num_keys} values of {keys}"
        )


def require_all_rows(source: Table, outputs: Mapping[str, Table]) -> None:
    """Raise ``GrainViolation`` unless the output row counts sum to the source row count."""
    ((expected, *counts),) = row_counts_by_table(
        {"_source": source, **outputs}
    ).collect()
    if sum(counts) != expected:
        raise GrainViolation(
            f"{dict(zip(outputs, counts))} should add up to {expected} rows"
        )


def store_all(
    warehouse: Warehouse, models: Mapping[str, Table]
) -> dict[str, DataFrame]:
    """Write independent models concurrently and return the stored DataFrames by name."""

    def store_model(name: str) -> DataFrame:
        return warehouse.store(name, as_dataframe(models[name]))

    return dict(zip(models, run_concurrently(warehouse.spark, store_model, models)))


def store_unique(
    warehouse: Warehouse, name: str, table: Table, keys: Keys
) -> DataFrame:
    """Stage a model and publish it if unique on ``keys``; otherwise raise ``GrainViolation``."""
    staged = warehouse.table(name).stage(as_dataframe(table))
    require_unique(name, staged.rows, keys)
    return warehouse.publish(name, staged)


def write_and_audit(
    warehouse: Warehouse, name: str, table: Table, keys: Keys
) -> DataFrame:
    """Write a model and return the stored table's ``key_fanout``. Fanout is logged, not raised."""
    stored_df = warehouse.store(name, as_dataframe(table))
    return analyze_models([ModelSpec(name, stored_df, keys=keys)]).drop(
        "model_name", "key_columns"
    )


def stage_counts(table: Table, transform: Transform) -> DataFrame:
    """Return the row counts ``before`` and ``after`` a transformation, one row each."""
    stages = {"before": table, "after": transform(as_dataframe(table))}
    return row_counts(stages).withColumnRenamed("model_name", "stage")


def write_with_counts(
    warehouse: Warehouse, name: str, table: Table, transform: Transform
) -> DataFrame:
    """Write a transformed table, then log and return its ``stage_counts``.

    Counts are read from the input and the written files, because metrics collected during
    execution would double-count rows if a stage is recomputed.
    """
    counts_df = materialize_report(
        stage_counts(table, lambda df: warehouse.store(name, transform(df)))
    )
    counts = dict(counts_df.collect())
    log.info("%s: %d rows before, %d after", name, counts["before"], counts["after"])
    return counts_df


def publish_passing(
    warehouse: Warehouse,
    specs: Sequence[ModelSpec],
    max_ratio: float = DEFAULT_MAX_RATIO,
    prefix: str = "",
) -> DataFrame:
    """Stage each model, audit the staged rows, and publish it only if it passes.

    If a model fails, its previous version stays published. ``live_rows`` is the number of rows
    visible to readers afterwards.

    Args:
        prefix: Prepended to each model's name to form its table name.
    """

    def stage_audit_publish(spec: ModelSpec) -> DataFrame:
        staged = warehouse.table(prefix + spec.name).stage(as_dataframe(spec.table))
        (audit,) = key_fanout(staged.rows, spec.keys).collect()
        passed = audit.fanout_ratio <= max_ratio
        if passed:
            warehouse.publish(prefix + spec.name, staged)
        else:
            log.warning(
                "%s is held back: %.4f rows per key", spec.name, audit.fanout_ratio
            )
        published_df = warehouse.published(prefix + spec.name)
        return (staged.rows.limit(0) if published_df is None else published_df).agg(
            F.lit(spec.name).alias("model_name"),
            F.lit(audit.total_rows).cast("long").alias("staged_rows"),
            F.lit(audit.fanout_ratio).alias("fanout_ratio"),
            F.lit(passed).alias("published"),
            F.count("*").alias("live_rows"),
        )

    return union_or_empty(
        run_concurrently(warehouse.spark, stage_audit_publish, specs),
        "model_name string, staged_rows bigint, fanout_ratio double, published boolean,"
        " live_rows bigint",
    )


def load_with_quarantine(
    warehouse: Warehouse,
    name: str,
    table: Table,
    keys: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Write the latest row per key to ``<name>_clean`` and all others to ``<name>_quarantine``.

    Neither table is published unless their row counts sum to the input row count. Returns all rows
    with their ``disposition``: ``kept``, ``superseded`` or ``copy``.
    """
    df = as_dataframe(table)
    clean_name = f"{name}_clean"
    quarantine_name = f"{name}_quarantine"
    latest = warehouse.table(clean_name).stage(keep_latest(df, keys, by))
    duplicates = warehouse.table(quarantine_name).stage(surplus_rows(df, latest.rows))
    require_all_rows(df, {clean_name: latest.rows, quarantine_name: duplicates.rows})
    warehouse.publish(quarantine_name, duplicates)
    warehouse.publish(clean_name, latest)
    return latest.rows.withColumn("disposition", F.lit("kept")).unionByName(
        duplicates.rows
    )


def lookup_with_quarantine(
    warehouse: Warehouse,
    name: str,
    source: Table,
    table: Table,
    on: On,
    columns: Sequence[str],
) -> DataFrame:
    """Write a ``lookup_without_fanout`` result and copy ambiguous rows to ``<name>_quarantine``.

    Neither table is published unless the result has the same row count as ``source``.
    """
    staged = warehouse.table(name).stage(
        lookup_without_fanout(source, table, on, columns)
    )
    require_all_rows(source, {name: staged.rows})
    warehouse.store(
        f"{name}_quarantine", staged.rows.filter("match_state = 'ambiguous'")
    )
    return warehouse.publish(name, staged)
