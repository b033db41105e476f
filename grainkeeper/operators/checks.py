"""Data quality checks. Each returns its failing rows, so an empty result means the table passed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import any_null, as_column
from grainkeeper.operators.counts import (
    Keys,
    Table,
    as_dataframe,
    is_chain_with_named_keys,
    normalize_keys,
    row_counts_by_table,
)
from grainkeeper.operators.diagnostics import key_fanout

# Default threshold for rows per distinct key, allowing 5 percent overhead.
DEFAULT_MAX_RATIO = 1.05

# Failure messages reported in check results.
FANOUT_DETECTED = "Fanout detected"
POTENTIAL_FANOUT = "Potential fanout detected"


def check_key_fanout(
    table: Table, keys: Keys, max_ratio: float = DEFAULT_MAX_RATIO
) -> DataFrame:
    """Return one failure row if the table has more than ``max_ratio`` rows per distinct key.

    Null counts as a key value. An empty table passes, as does a ratio equal to the threshold.
    """
    threshold = F.lit(float(max_ratio))
    return (
        key_fanout(table, keys)
        .filter(F.col("fanout_ratio") > threshold)
        .select(
            F.lit(FANOUT_DETECTED).alias("failure_reason"),
            F.col("total_rows").alias("row_count"),
            F.col("distinct_groups").alias("unique_combinations"),
            "fanout_ratio",
            threshold.alias("max_allowed_ratio"),
            (F.col("fanout_ratio") - threshold).alias("excess_ratio"),
        )
    )


def row_growth(table: Table, base: Table) -> DataFrame:
    """Return one row comparing the row counts of a table and its base, whether or not it grew.

    Only net growth is reported: unmatched rows from an outer join add to it and dropped rows offset
    it. Use ``per_key_growth`` or ``growth_breakdown`` to separate these effects.
    """
    increase = F.col("model_count") - F.col("base_count")
    counts_df = row_counts_by_table({"base_count": base, "model_count": table})
    return counts_df.select(
        "*", increase.alias("row_increase"), (increase > 0).alias("has_fanout")
    )


def check_row_growth(table: Table, reference: Table) -> DataFrame:
    """Return one failure row if the table has more rows than the reference table."""
    failures_df = row_growth(table, reference).filter("has_fanout")
    return failures_df.select(
        F.lit(POTENTIAL_FANOUT).alias("error_message"),
        F.col("model_count").alias("model_rows"),
        F.col("base_count").alias("compare_model_rows"),
        F.col("row_increase").alias("difference"),
    )


def check_base_growth(table: Table, base: Table) -> DataFrame:
    """Return one failure row if the table has more rows than the base it was built from."""
    failures_df = row_growth(table, base).filter("has_fanout")
    return failures_df.select(
        F.lit(FANOUT_DETECTED).alias("issue"),
        "base_count",
        "model_count",
        F.col("row_increase").alias("row_difference"),
    )


def check_join_growth(table: Table, base: Table, join_key: str) -> DataFrame:
    """Return one failure row, labelled with ``join_key``, if a join has more rows than its base."""
    failures_df = row_growth(table, base).filter("has_fanout")
    return failures_df.select(
        F.lit(join_key).alias("join_key"),
        "model_count",
        F.col("base_count").alias("base_model_count"),
        F.lit(FANOUT_DETECTED).alias("issue"),
    )


def check_growth_many(
    models: Mapping[str, Table], baseline: tuple[str, Table], context: tuple[str, Table]
) -> DataFrame:
    """Return one failure row per model that has more rows than a shared baseline.

    Args:
        models: The tables to check, keyed by the issue message to report on failure.
        baseline: The (name, table) to compare with. Its row count is reported as ``<name>_count``.
        context: An additional (name, table) whose row count is reported but not checked.
    """
    if not models:
        raise ValueError("Name at least one model to check")
    reference_tables = {f"{name}_count": table for name, table in (context, baseline)}
    model_tables = {f"_model_{i}": table for i, table in enumerate(models.values())}
    model_structs = [
        F.struct(F.lit(issue).alias("issue"), F.col(column).alias("model_count"))
        for issue, column in zip(models, model_tables)
    ]
    return (
        row_counts_by_table(reference_tables | model_tables)
        .select("*", F.inline(F.array(*model_structs)))
        .filter(F.col("model_count") > as_column(f"{baseline[0]}_count"))
        .select("issue", *map(as_column, reference_tables), "model_count")
    )


def check_not_null(table: Table, columns: Keys) -> DataFrame:
    """Return every row with a null in any of the given columns. Empty strings are not null."""
    columns = normalize_keys(columns)
    if is_chain_with_named_keys(table, columns):
        return table.rows_with_null(columns)
    return as_dataframe(table).filter(any_null(columns))
