"""Declarative data quality checks, defined in code or in a table and run together."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grainkeeper.functions.columns import any_null, key_to_json
from grainkeeper.functions.numbers import safe_divide
from grainkeeper.operators.checks import DEFAULT_MAX_RATIO, check_not_null
from grainkeeper.operators.counts import (
    Table,
    as_chain,
    as_dataframe,
    key_counts,
    normalize_keys,
    row_count,
)
from grainkeeper.plans.chain import ROWS, JoinChain
from grainkeeper.plans.frames import (
    aggregate_to_rows,
    local_frame,
    union_all,
    union_or_empty,
)
from grainkeeper.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Check names supported in a bindings table.
KEY_FANOUT = "detect_fanout"
ROW_GROWTH = "no_fanout"
NOT_NULL = "not_null"

_CHECK_LABELS = "check_number int, model_name string, check_name string, target string"
# Exceptions raised when a check references an unknown table, column or argument.
_DECLARATION_ERRORS = (AnalysisException, TypeError, ValueError)


@dataclass(frozen=True)
class CheckSpec:
    """A check bound to a model.

    Attributes:
        check: A function that takes the table and ``args`` and returns the failing rows.
        label: The check's name in reports. Defaults to the function's name.
    """

    name: str
    table: Table
    check: Callable[..., DataFrame]
    args: Mapping[str, Any] = field(default_factory=dict)
    label: str | None = None

    @property
    def target(self) -> str | None:
        """The columns under test, or None for a table-level check."""
        columns = self.args.get("keys", self.args.get("columns"))
        if columns is None:
            return None
        try:
            names = [
                (
                    c
                    if isinstance(c, str)
                    else as_dataframe(self.table).select(c).columns[0]
                )
                for c in normalize_keys(columns)
            ]
        except _DECLARATION_ERRORS:
            return None
        return "/".join(names)

    def labels(self, check_number: int) -> list[Column]:
        """Return the literal columns that identify this check in a report."""
        check_name = self.label or self.check.__name__
        values = {
            "model_name": self.name,
            "check_name": check_name,
            "target": self.target,
        }
        columns = (
            F.lit(value).cast("string").alias(name) for name, value in values.items()
        )
        return [F.lit(check_number).alias("check_number"), *columns]


def failing_rows(specs: Sequence[CheckSpec]) -> DataFrame:
    """Return the failing rows of all checks, serialized as JSON in ``failing_row``.

    A misconfigured check fails with a single row containing the ``error``.
    """

    def get_failures(check_number: int, spec: CheckSpec) -> DataFrame:
        try:
            df = spec.check(spec.table, **spec.args)
        except _DECLARATION_ERRORS as error:
            error_rows = [
                {"failing_row": json.dumps({"error": str(error).partition("\n")[0]})}
            ]
            df = local_frame(SparkSession.active(), error_rows, "failing_row string")
            return df.select(*spec.labels(check_number), "failing_row")
        return df.select(
            *spec.labels(check_number), key_to_json(df.columns).alias("failing_row")
        )

    failure_dfs = (
        get_failures(check_number, spec) for check_number, spec in enumerate(specs, 1)
    )
    return union_or_empty(failure_dfs, f"{_CHECK_LABELS}, failing_row string")


def run_checks(
    specs: Sequence[CheckSpec], failures: DataFrame | None = None
) -> DataFrame:
    """Return one outcome per check. Failed or misconfigured checks do not stop the others.

    Args:
        failures: The precomputed result of ``failing_rows``, if available.
    """
    failures = failing_rows(specs) if failures is None else failures
    tables = {id(spec.table): spec.table for spec in specs}

    def count_rows(table: Table) -> DataFrame:
        """Count a table once and return a row per check. The count is null for a missing table."""
        checks = [
            F.struct(*s.labels(n)) for n, s in enumerate(specs, 1) if s.table is table
        ]
        try:
            count_df = row_count(table)
        except AnalysisException:
            count_df = local_frame(failures.sparkSession, [{}], "row_count bigint")
        return count_df.select(F.inline(F.array(*checks)), "row_count")

    return (
        union_or_empty(
            map(count_rows, tables.values()), f"{_CHECK_LABELS}, row_count bigint"
        )
        .unionByName(
            failures.withColumn("failing_row", F.lit(1)), allowMissingColumns=True
        )
        .groupBy("check_number", "model_name", "check_name", "target")
        .agg(
            F.max("row_count").alias("model_rows"),
            F.count("failing_row").alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
        .drop("check_number")
    )


def run_and_record_checks(
    warehouse: Warehouse, specs: Sequence[CheckSpec]
) -> DataFrame:
    """Run checks eagerly, write ``check_failures`` and ``check_outcomes``, and log each outcome."""
    failures_df = warehouse.store("check_failures", failing_rows(specs))
    outcomes_df = warehouse.store("check_outcomes", run_checks(specs, failures_df))
    for row in outcomes_df.collect():
        check = f"{row.check_name}({row.target or ''}) on {row.model_name}"
        if row.passed:
            log.info("%s passed", check)
        else:
            log.warning(
                "%s failed; see its %d rows in check_failures", check, row.failures
            )
    return outcomes_df


def run_bindings(bindings: DataFrame, tables: Mapping[str, Table]) -> DataFrame:
    """Run the checks in a bindings table and report ``pass``, ``fail`` or ``invalid`` for each.

    ``detect_fanout`` measures rows per distinct ``key_columns`` and fails above ``max_ratio``.
    ``no_fanout`` counts rows in excess of ``base_model``, and ``not_null`` counts rows with a null
    in ``key_columns``; both fail above zero. A binding is invalid if it names an unknown check, or
    if a required table or column is missing or unknown.

    Only distinct, valid metric definitions are collected to build the query. Each metric is
    computed once, regardless of how many bindings use it.

    Args:
        tables: The models a binding can reference: DataFrames, catalog tables or unevaluated
            join chains.
    """
    declared_df = bindings.withColumn("_measure", _measure(tables))
    valid_df = declared_df.filter("_measure IS NOT NULL").select(
        "_measure.*", F.to_json("_measure")
    )
    metrics = valid_df.toDF("model", "check", "operands", "id").distinct().collect()
    metric_dfs = [
        df
        for name in tables
        for df in _compute_table_metrics(name, tables[name], metrics)
    ]
    observed_df = union_or_empty(metric_dfs, "_id string, observed double")
    observed_df = observed_df.groupBy("_id").agg(F.sum("observed").alias("observed"))

    allowed_ratio = F.coalesce("max_ratio", F.lit(DEFAULT_MAX_RATIO))
    threshold = F.when(F.col("check_name") == KEY_FANOUT, allowed_ratio).otherwise(0)
    outcome = (
        F.when(F.col("observed").isNull(), "invalid")
        .when(F.col("observed") > threshold, "fail")
        .otherwise("pass")
    )
    return (
        declared_df.withColumn("_id", F.to_json("_measure"))
        .join(observed_df, "_id", "left")
        .select(
            "binding_id",
            "model_name",
            "check_name",
            "observed",
            outcome.alias("outcome"),
        )
    )


def trace_bindings(
    bindings: DataFrame,
    tables: Mapping[str, Table],
    sources: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run each declared check on its source table and on every downstream mart.

    Returns one row per binding and ``mart_name``. If a check fails on the mart but its
    ``source_outcome`` is a pass, the mart's joins introduced the failure.

    Args:
        tables: The marts and their sources, as for ``run_bindings``.
        sources: The names of each mart's upstream tables.
    """
    model = F.col("model_name")
    marts = F.array(
        *(F.when(model.isin(*names), mart) for mart, names in sources.items())
    )
    lineage_df = bindings.withColumn("mart_name", F.explode(F.array_compact(marts)))
    combined_df = union_all(
        [lineage_df, lineage_df.withColumn("model_name", F.col("mart_name"))]
    )
    keyed_df = combined_df.withColumn("binding_id", F.struct("binding_id", "mart_name"))
    outcomes_df = run_bindings(keyed_df, tables)
    is_mart = model == F.col("mart_name")
    return (
        outcomes_df.select("binding_id.*", *outcomes_df.columns[1:])
        .groupBy("binding_id", "mart_name")
        .agg(
            F.max(F.when(~is_mart, model)).alias("model_name"),
            F.max("check_name").alias("check_name"),
            *(
                F.max(F.when(is_mart, F.col(name))).alias(name)
                for name in ("observed", "outcome")
            ),
            F.max(F.when(~is_mart, F.col("outcome"))).alias("source_outcome"),
        )
    )


def _measure(tables: Mapping[str, Table]) -> Column:
    """Return a binding's normalized metric definition, or null if the binding is invalid."""
    check = F.col("check_name")
    columns = F.sort_array(F.array_distinct("key_columns"))
    entries = ((name, as_chain(table).columns) for name, table in tables.items())
    schemas = F.create_map(*(F.lit(item) for entry in entries for item in entry))
    model_columns = F.try_element_at(schemas, "model_name")
    has_columns = (F.size(columns) > 0) & (
        F.size(F.array_except(columns, model_columns)) == 0
    )
    has_base = model_columns.isNotNull() & F.col("base_model").isin(*tables)
    operands = F.when(check.isin(KEY_FANOUT, NOT_NULL) & has_columns, columns).when(
        (check == ROW_GROWTH) & has_base, F.array("base_model")
    )
    metric = F.struct("model_name", "check_name", operands.alias("operands"))
    return F.when(operands.isNotNull(), metric)


def _compute_table_metrics(
    name: str, table: Table, metrics: Sequence[Row]
) -> list[DataFrame]:
    """Compute one table's contribution to each metric.

    A DataFrame's row and null counts are computed in a single scan.
    """
    metric_dfs, count_specs = [], []
    for metric in metrics:
        if metric.check == ROW_GROWTH and metric.operands == [name]:
            count_specs.append((metric.id, -1.0, None))
        if metric.model != name:
            continue
        if metric.check == KEY_FANOUT:
            keys_df = key_counts(table, metric.operands)
            metric_dfs.append(
                keys_df.agg(F.lit(metric.id), safe_divide(F.sum(ROWS), F.count("*")))
            )
        else:
            not_null_cols = metric.operands if metric.check == NOT_NULL else None
            count_specs.append((metric.id, 1.0, not_null_cols))
    if isinstance(table, JoinChain):
        for metric_id, sign, not_null_cols in count_specs:
            count_df = row_count(
                check_not_null(table, not_null_cols) if not_null_cols else table
            )
            metric_dfs.append(
                count_df.select(F.lit(metric_id), sign * F.col("row_count"))
            )
    elif count_specs:
        aggregations = [
            F.struct(
                F.lit(i),
                sign
                * (
                    F.count_if(any_null(not_null_cols))
                    if not_null_cols
                    else F.count("*")
                ),
            )
            for i, sign, not_null_cols in count_specs
        ]
        metric_dfs.append(aggregate_to_rows(as_dataframe(table), aggregations))
    return [df.toDF("_id", "observed") for df in metric_dfs]
