"""Reports that measure fanout and identify the keys causing it. Findings never fail a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.functions.numbers import percent, safe_divide, total
from grainkeeper.operators.counts import (
    Keys,
    Table,
    key_counts,
    normalize_keys,
    key_names,
    row_count,
)
from grainkeeper.operators.rollups import rollup_children
from grainkeeper.plans.chain import ROWS, On
from grainkeeper.plans.frames import (
    prepend_labels,
    materialize,
    collect_aggregates,
    union_or_empty,
)
from grainkeeper.plans.ranges import KeyRanges, add_exclusive_prefix_sums

# Maximum rows-per-key ratio that is not reported as fanout.
DEFAULT_TOLERANCE = 1.001
# Number of duplicate keys listed in a report.
DEFAULT_EXAMPLES = 5


def size_aggregates() -> list[Column]:
    """Return aggregates that compute ``total_rows`` and ``distinct_groups`` from key counts."""
    return [total(ROWS).alias("total_rows"), F.count("*").alias("distinct_groups")]


def fanout_result_columns(tolerance: float = DEFAULT_TOLERANCE) -> list[Column]:
    """Derive ``fanout_ratio`` and ``has_fanout`` from ``total_rows`` and ``distinct_groups``."""
    rows_per_key = safe_divide("total_rows", "distinct_groups")
    return [
        rows_per_key.alias("fanout_ratio"),
        (rows_per_key > tolerance).alias("has_fanout"),
    ]


def summarize_keys(
    counts: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Build the ``key_fanout`` report from precomputed key counts."""
    overhead_pct = percent(
        F.col("total_rows") - F.col("distinct_groups"), "distinct_groups"
    )
    return (
        counts.agg(*size_aggregates())
        .select("*", *fanout_result_columns(tolerance))
        .select(
            "total_rows",
            "distinct_groups",
            "fanout_ratio",
            F.when(F.col("has_fanout"), overhead_pct).alias("fanout_pct"),
            "has_fanout",
        )
    )


def summarize_ids(counts: DataFrame) -> DataFrame:
    """Build the ``id_fanout`` report from precomputed key counts."""
    (id_column,) = key_names(counts)
    rows_per_id = safe_divide("total_rows", "distinct_ids")
    return counts.agg(
        total(ROWS).alias("total_rows"),
        F.count(as_column(id_column)).alias("distinct_ids"),
    ).select(
        "*", rows_per_id.alias("fanout_ratio"), (rows_per_id > 1).alias("has_fanout")
    )


def order_by_size_desc(
    key_columns: Sequence[str], size_column: str = ROWS
) -> list[Column]:
    """Return the report sort order: group size descending, then key ascending with nulls last."""
    return [
        F.desc(size_column),
        *(as_column(name).asc_nulls_last() for name in key_columns),
    ]


def most_repeated(counts: DataFrame, k: int = DEFAULT_EXAMPLES) -> DataFrame:
    """Return the ``k`` most frequent duplicate keys from precomputed key counts."""
    return (
        counts.filter(F.col(ROWS) > 1)
        .orderBy(*order_by_size_desc(key_names(counts)))
        .limit(k)
    )


def key_fanout(
    table: Table, keys: Keys, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return a single-row summary of rows per distinct key. Null counts as a key value.

    ``fanout_pct`` is the percentage overhead, or null unless the ratio exceeds ``tolerance``.
    """
    return summarize_keys(key_counts(table, keys), tolerance)


def id_fanout(table: Table, id_column: str | Column) -> DataFrame:
    """Return a single-row uniqueness report for one id column, with no tolerance.

    Unlike in ``key_fanout``, null is not a distinct value: null ids only increase the ratio.
    """
    return summarize_ids(key_counts(table, id_column))


def top_duplicate_ids(
    table: Table, id_column: str | Column, k: int = DEFAULT_EXAMPLES
) -> DataFrame:
    """Return the top ``k`` duplicate ids with their ``occurrences``. May include null."""
    counts_df = key_counts(table, id_column, reserved=["occurrences"])
    return most_repeated(counts_df, k).withColumnRenamed(ROWS, "occurrences")


def top_duplicate_keys(
    table: Table, keys: Keys, k: int = DEFAULT_EXAMPLES
) -> DataFrame:
    """Return the top ``k`` duplicate keys with their ``row_count``. The result is deterministic."""
    counts_df = key_counts(table, keys, reserved=["row_count"])
    return most_repeated(counts_df, k).withColumnRenamed(ROWS, "row_count")


def heavy_groups(table: Table, keys: Keys, count_threshold: int = 1) -> DataFrame:
    """Return keys with over ``count_threshold`` rows and their share of all rows, largest first."""
    counts_df = key_counts(
        table, keys, reserved=["group_row_count", "percent_of_total"]
    )
    return (
        counts_df.filter(F.col(ROWS) > count_threshold)
        .orderBy(*order_by_size_desc(key_names(counts_df)))
        .withColumn(
            "percent_of_total", percent(ROWS, counts_df.agg(F.sum(ROWS)).scalar())
        )
        .withColumnRenamed(ROWS, "group_row_count")
    )


def build_repair_worklist(table: Table, keys: Keys, max_ratio: float) -> DataFrame:
    """Rank duplicate keys, largest first, and flag the fewest to deduplicate to meet ``max_ratio``.

    ``running_surplus`` is the cumulative surplus row count, and ``ratio_after`` is the fanout ratio
    with those rows removed. The ranking is range-partitioned, so no task receives all the keys.
    """
    counts_df = materialize(key_counts(table, keys))
    key_columns = key_names(counts_df)
    group_size = F.col(ROWS)
    num_rows, num_groups = collect_aggregates(
        counts_df, rows=total(ROWS), groups=F.greatest(F.count("*"), F.lit(1))
    )
    tie_breakers = [
        expr
        for name in key_columns
        for expr in (as_column(name).isNull(), as_column(name))
    ]
    sort_key = F.struct(
        *(expr.alias(f"_{i}") for i, expr in enumerate([-group_size, *tie_breakers]))
    )
    duplicate_keys_df = counts_df.filter(group_size > 1)
    range_index = KeyRanges.of(duplicate_keys_df, sort_key).index(sort_key)
    ranked_df = add_exclusive_prefix_sums(
        duplicate_keys_df,
        [],
        range_index,
        [sort_key],
        _keys=F.lit(1),
        _surplus=group_size - 1,
    )
    running_surplus = F.col("_surplus") + group_size - 1
    return ranked_df.select(
        (F.col("_keys") + 1).alias("offender_rank"),
        *quote_identifiers(key_columns),
        group_size.alias("group_row_count"),
        running_surplus.alias("running_surplus"),
        ((num_rows - running_surplus) / num_groups).alias("ratio_after"),
        ((num_rows - F.col("_surplus")) / num_groups > max_ratio).alias("must_fix"),
    )


def _histogram_with_shares(
    buckets_df: DataFrame, value_column: str, share_column: str
) -> DataFrame:
    """Sort a group-size histogram and add each bucket's percentage of the total in a single scan.

    Collecting it into one row is safe: ``n`` rows have at most about ``sqrt(2n)`` distinct sizes.
    """
    collected_df = buckets_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("_buckets"),
        F.sum(value_column).alias("_all"),
    )
    exploded_df = collected_df.select(F.inline("_buckets"), "_all")
    return exploded_df.withColumn(share_column, percent(value_column, "_all")).drop(
        "_all"
    )


def surplus_concentration(table: Table, keys: Keys) -> DataFrame:
    """Report whether fanout is widespread or caused by a few hot keys, as the fixes differ.

    Returns one row per group-size bucket (1, 2-3, 4-7 rows and so on), identified by ``min_rows``.
    ``surplus_rows`` counts the rows beyond the first for each key.
    """
    size_bucket = F.expr(f"shiftleft(1L, length(bin({ROWS})) - 1) AS min_rows")
    buckets_df = (
        key_counts(table, keys)
        .groupBy(size_bucket)
        .agg(
            F.count("*").alias("key_count"),
            F.sum(F.col(ROWS) - 1).alias("surplus_rows"),
        )
    )
    return _histogram_with_shares(buckets_df, "surplus_rows", "percent_of_surplus")


def child_distribution(
    parent: Table, child: Table, on: On, group_columns: Sequence[str], child_id: str
) -> DataFrame:
    """Return a histogram of child counts per parent, including parents with no children.

    A parent is a distinct combination of ``group_columns``, counted as in ``rollup_children``.
    """
    parents_df = rollup_children(parent, child, on, group_columns, child_id)
    buckets_df = parents_df.groupBy("child_count").agg(
        F.count("*").alias("parent_count")
    )
    return _histogram_with_shares(buckets_df, "parent_count", "percent_of_total")


def fanout_by_slice(
    table: Table,
    slice_columns: Sequence[str],
    keys: Keys,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute rows per key separately for each combination of ``slice_columns`` values."""
    counts_df = key_counts(table, [*slice_columns, *normalize_keys(keys)])
    sizes_df = counts_df.groupBy(*quote_identifiers(slice_columns)).agg(
        *size_aggregates()
    )
    return sizes_df.select("*", *fanout_result_columns(tolerance))


def row_counts(tables: Mapping[str, Table]) -> DataFrame:
    """Return one row per table with its name and row count."""
    return union_or_empty(
        (
            prepend_labels(row_count(table), model_name=name)
            for name, table in tables.items()
        ),
        "model_name string, row_count bigint",
    )
