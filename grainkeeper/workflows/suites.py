"""Audit multiple models in one run. Detected fanout is logged and reported, never raised."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainkeeper.functions.columns import key_to_json, key_to_string
from grainkeeper.functions.numbers import percent
from grainkeeper.operators.checks import (
    DEFAULT_MAX_RATIO,
    check_join_growth,
    row_growth,
)
from grainkeeper.operators.counts import Keys, Table, key_counts, key_names
from grainkeeper.operators.diagnostics import (
    key_fanout,
    order_by_size_desc,
    most_repeated,
    build_repair_worklist,
    summarize_ids,
    summarize_keys,
)
from grainkeeper.operators.sketches import screen_key_fanout
from grainkeeper.plans.chain import ROWS, JoinChain
from grainkeeper.plans.frames import (
    cached,
    materialize_report,
    prepend_labels,
    union_all,
    union_or_empty,
)
from grainkeeper.session import run_concurrently

log = logging.getLogger(__name__)

_GROWTH_REPORT = (
    "model_name string, base_count bigint, model_count bigint, row_increase bigint,"
    " has_fanout boolean"
)
_DETAIL_REPORT = (
    "model_name string, key_column string, key_value string, group_row_count bigint,"
    " percent_of_total double"
)
_WORKLIST = (
    "model_name string, offender_rank bigint, key_value string, group_row_count bigint,"
    " running_surplus bigint, ratio_after double, must_fix boolean"
)
_SCREEN_REPORT = (
    "model_name string, total_rows bigint, approx_ratio double, verdict string"
)
_KEY_REPORT = (
    "model_name string, key_columns string, total_rows bigint, distinct_groups bigint,"
    " fanout_ratio double, fanout_pct double, has_fanout boolean"
)


@dataclass(frozen=True)
class ModelSpec:
    """A model to audit.

    Attributes:
        base: The table whose row count the model should not exceed.
        keys: The columns that the model should be unique on.
    """

    name: str
    table: Table
    base: Table | None = None
    keys: Keys | None = None

    @property
    def has_keys(self) -> bool:
        return isinstance(self.keys, Column) or bool(self.keys)

    def key_counts(self) -> DataFrame:
        if not self.has_keys:
            raise ValueError(f"Model {self.name} has no keys to audit")
        return key_counts(self.table, self.keys)


def growth_suite(specs: Sequence[ModelSpec]) -> DataFrame:
    """Return one row per model comparing its row count to its base. Skip models with no base."""
    reports = [
        prepend_labels(row_growth(spec.table, spec.base), model_name=spec.name)
        for spec in specs
        if spec.base is not None
    ]
    return union_or_empty(reports, _GROWTH_REPORT)


def _find_models_with_growth(specs: Sequence[ModelSpec]) -> list[tuple[ModelSpec, int]]:
    """Return the spec and row count of each keyed model with more rows than its base."""
    keyed_specs = [spec for spec in specs if spec.has_keys]
    growth_by_model = {
        row.model_name: row
        for row in growth_suite(keyed_specs).filter("has_fanout").collect()
    }
    for name, growth in growth_by_model.items():
        log.warning("%s has %d rows more than its base", name, growth.row_increase)
    return [
        (spec, growth_by_model[spec.name].model_count)
        for spec in keyed_specs
        if spec.name in growth_by_model
    ]


def growth_suite_details(
    specs: Sequence[ModelSpec], worst_first: bool = False
) -> DataFrame:
    """Return all duplicate keys of each keyed model with more rows than its base.

    Row counts are compared first, so the per-key aggregation runs only for models that grew.

    Args:
        worst_first: Sort by model, then by descending group size. Requires an extra shuffle.
    """

    def build_details(spec: ModelSpec, total_rows: int) -> DataFrame:
        counts = spec.key_counts()
        key_columns = key_names(counts)
        duplicates = counts.filter(F.col(ROWS) > 1).select(
            key_to_string(key_columns).alias("key_value"),
            F.col(ROWS).alias("group_row_count"),
            percent(ROWS, F.lit(total_rows)).alias("percent_of_total"),
        )
        return prepend_labels(
            duplicates, model_name=spec.name, key_column="/".join(key_columns)
        )

    report = union_or_empty(
        (build_details(*model) for model in _find_models_with_growth(specs)),
        _DETAIL_REPORT,
    )
    sort_order = order_by_size_desc(["key_value"], "group_row_count")
    return report.orderBy("model_name", *sort_order) if worst_first else report


def growth_suite_worklist(
    specs: Sequence[ModelSpec], max_ratio: float = DEFAULT_MAX_RATIO
) -> DataFrame:
    """Run ``build_repair_worklist`` for each keyed model larger than its base, sorted by rank."""

    def build_model_worklist(spec: ModelSpec) -> DataFrame:
        ranked = build_repair_worklist(spec.table, spec.keys, max_ratio)
        rank_column, *key_columns = ranked.columns[:-4]
        worklist = ranked.select(
            rank_column,
            key_to_string(key_columns).alias("key_value"),
            *ranked.columns[-4:],
        )
        return prepend_labels(worklist, model_name=spec.name)

    worklists = run_concurrently(
        SparkSession.active(),
        build_model_worklist,
        [spec for spec, _ in _find_models_with_growth(specs)],
    )
    return union_or_empty(worklists, _WORKLIST).orderBy("model_name", "offender_rank")


def _key_report(name: str, counts: DataFrame) -> DataFrame:
    key_columns = "/".join(key_names(counts))
    return prepend_labels(
        summarize_keys(counts), model_name=name, key_columns=key_columns
    )


def key_fanout_many(specs: Sequence[ModelSpec]) -> DataFrame:
    """Return one ``key_fanout`` row per model, as a single lazy query."""
    return union_or_empty(
        (_key_report(spec.name, spec.key_counts()) for spec in specs), _KEY_REPORT
    )


def screen_and_check(
    specs: Sequence[ModelSpec], max_ratio: float = DEFAULT_MAX_RATIO
) -> DataFrame:
    """Return a ``check_key_fanout`` verdict per model, using exact counts only in borderline cases.

    ``decided_by`` is ``sketch`` when ``fanout_ratio`` is an estimate, and ``count`` when exact.
    """
    sketch_reports = [
        screen_key_fanout(spec.table, spec.keys, max_ratio).select(
            F.lit(spec.name).alias("model_name"),
            "total_rows",
            "approx_ratio",
            "verdict",
        )
        for spec in specs
    ]
    screened = materialize_report(union_or_empty(sketch_reports, _SCREEN_REPORT))
    models_to_recheck = {
        row.model_name for row in screened.filter("verdict = 'recheck'").collect()
    }
    conclusive = screened.filter("verdict != 'recheck'").selectExpr(
        "model_name",
        "'sketch' AS decided_by",
        "total_rows",
        "approx_ratio AS fanout_ratio",
    )
    exact_reports = [
        prepend_labels(
            key_fanout(spec.table, spec.keys), model_name=spec.name, decided_by="count"
        )
        for spec in specs
        if spec.name in models_to_recheck
    ]
    verdicts = union_all(
        report.select(conclusive.columns) for report in [conclusive, *exact_reports]
    )
    return verdicts.withColumn("passed", F.col("fanout_ratio") <= max_ratio)


def _run_and_log(
    name: str,
    table: Table,
    counts: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute a one-row summary of a table's key counts, and log it with the top duplicate keys.

    For a plain table, both queries reuse the same shuffle. Adaptive query execution may plan a
    ``JoinChain`` differently for each query, so its counts are cached temporarily.
    """
    example = F.struct(
        F.col(ROWS).alias("rows"), key_to_json(key_names(counts)).alias("key")
    )
    with cached(counts) if isinstance(table, JoinChain) else nullcontext():
        examples = most_repeated(counts).agg(F.collect_list(example))
        report = materialize_report(
            summarize(counts).withColumn("examples", examples.scalar())
        )
    (summary,) = report.collect()
    stats_text = f"{summary.total_rows} rows, {summary.fanout_ratio:.4f} per key"
    if summary.has_fanout:
        top_duplicates = sorted(summary.examples, key=lambda group: -group.rows)
        duplicates_text = ", ".join(
            f"{group.key} x{group.rows}" for group in top_duplicates
        )
        log.warning(
            "Fanout in %s: %s. Most repeated: %s", name, stats_text, duplicates_text
        )
    else:
        log.info("No fanout in %s: %s", name, stats_text)
    return report.drop("examples")


def analyze_models(specs: Sequence[ModelSpec]) -> DataFrame:
    """Run ``key_fanout_many`` eagerly, and log the top duplicate keys of each model with fanout."""

    def analyze(spec: ModelSpec) -> DataFrame:
        summarize = partial(_key_report, spec.name)
        return _run_and_log(spec.name, spec.table, spec.key_counts(), summarize)

    return union_or_empty(
        run_concurrently(SparkSession.active(), analyze, specs), _KEY_REPORT
    )


def analyze_ids(name: str, table: Table, id_column: str | Column) -> DataFrame:
    """Run ``id_fanout`` eagerly, and log the top duplicate IDs if there is fanout."""
    return _run_and_log(name, table, key_counts(table, id_column), summarize_ids)


def analyze_join_growth(
    model: tuple[str, Table], base: tuple[str, Table], join_key: str
) -> DataFrame:
    """Run ``check_join_growth`` eagerly, and log both tables' names and row counts if it fails."""
    (model_name, model_table), (base_name, base_table) = model, base
    failures = materialize_report(check_join_growth(model_table, base_table, join_key))
    if failure := failures.first():
        log_args = (
            model_name,
            failure.model_count,
            base_name,
            failure.base_model_count,
        )
        log.warning("Fanout on %s: %s has %d rows but %s has %d", join_key, *log_args)
    return failures
