"""Parent-child joins, and rollups that preserve the parent's grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import (
    quote_identifiers,
    any_null,
    as_column,
    key_hash,
)
from grainkeeper.functions.numbers import total
from grainkeeper.operators.counts import (
    Table,
    as_chain,
    as_dataframe,
    key_counts,
    weighted_keys,
)
from grainkeeper.operators.dedup import keep_latest
from grainkeeper.plans.chain import ROWS, On, join_columns
from grainkeeper.plans.frames import union_all
from grainkeeper.plans.skew import expand, skew_aware_lookup


def join_children(
    parent: Table,
    steps: Sequence[tuple[Table, On]],
    columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Left-join child tables to a parent in order, salting hot keys. Rows are not deduplicated.

    Args:
        steps: Pairs of child table and join keys. The keys may come from any earlier table.
        columns: Columns to select from the result. Defaults to all columns.
    """
    chain = as_chain(parent)
    for child, on in steps:
        chain = chain.left_join(as_dataframe(child), on)
    return chain.rows().select(*map(as_column, columns or chain.columns))


def _select_joinable_children(
    child: Table, on: Mapping[str, str], *columns: str | Column
) -> DataFrame:
    """Select child rows with non-null join keys, aliasing the keys to the parent's column names."""
    keys = [
        as_column(child_key).alias(parent_key) for parent_key, child_key in on.items()
    ]
    return (
        as_dataframe(child)
        .filter(~any_null(on.values()))
        .select(*keys, *map(as_column, columns))
    )


def _distinct_parents(parent: Table, keys: Sequence[str]) -> DataFrame:
    return key_counts(parent, keys).drop(ROWS)


def rollup_children(
    parent: Table,
    child: Table,
    on: On,
    group_columns: Sequence[str],
    child_id: str,
    latest_column: str | None = None,
) -> DataFrame:
    """Aggregate child rows into a ``child_count`` and optional ``latest_value`` per parent group.

    Equivalent to a left join grouped by ``group_columns``, but each side is aggregated before the
    join. As in that query, children with a null ``child_id`` are not counted, and two parent rows
    with the same ``group_columns`` merge into one with twice the count.
    """
    on = join_columns(on)
    keys = list(on)
    value_columns = (
        []
        if latest_column is None
        else [as_column(latest_column).alias("latest_value")]
    )
    latest_aggs = [F.max("latest_value").alias("latest_value") for _ in value_columns]
    child_stats = (
        _select_joinable_children(
            child, on, as_column(child_id).alias("_child_id"), *value_columns
        )
        .groupBy(*quote_identifiers(keys))
        .agg(F.count("_child_id").alias("child_count"), *latest_aggs)
    )
    stat_columns = child_stats.columns[len(keys) :]
    joined = (
        as_chain(parent)
        .enriched(child_stats, keys)
        .tally([*group_columns, *stat_columns])
    )
    joined = joined.withColumn("child_count", F.col(ROWS) * F.zeroifnull("child_count"))
    if set(keys) <= set(group_columns):
        return joined.drop(ROWS)
    grouped = joined.groupBy(*quote_identifiers(group_columns))
    return grouped.agg(F.sum("child_count").alias("child_count"), *latest_aggs)


def rollup_distinct_children(
    parent: Table, child: Table, on: On, child_id: str, latest_column: str
) -> DataFrame:
    """Add a ``child_count`` and a ``latest_value`` to a parent that is unique on the join key.

    Counts distinct non-null ``child_id`` values, so duplicate child rows do not affect the result.
    """
    on = join_columns(on)
    keys = quote_identifiers(on)
    child_stats = (
        _select_joinable_children(
            child, on, as_column(child_id).alias("_child_id"), latest_column
        )
        .groupBy(*keys)
        .agg(
            F.count_distinct("_child_id").alias("child_count"),
            F.max(as_column(latest_column)).alias("latest_value"),
        )
    )
    return (
        as_dataframe(parent)
        .join(child_stats, list(on), "left")
        .fillna({"child_count": 0})
    )


def sum_children(
    parent: Table, keys: Sequence[str], children: Sequence[DataFrame]
) -> DataFrame:
    """Add the sums of the child tables' non-key columns to a parent that is unique on ``keys``.

    The child tables are unioned rather than joined to each other, so fanout cannot inflate the
    sums. A parent without children gets 0.
    """
    all_children = union_all(children, pad=True)
    amount_columns = [column for column in all_children.columns if column not in keys]
    sums = all_children.groupBy(*quote_identifiers(keys)).agg(
        *(total(name).alias(name) for name in amount_columns)
    )
    joined = as_dataframe(parent).join(sums, list(keys), "left")
    return joined.withColumns(
        {name: F.zeroifnull(as_column(name)) for name in amount_columns}
    )


def count_children(
    parent: Table, keys: Sequence[str], children: Mapping[str, Table]
) -> DataFrame:
    """Add a per-parent row count column named after each child table, using ``sum_children``."""
    child_counts = [
        weighted_keys(child, keys).toDF(*keys, name) for name, child in children.items()
    ]
    return sum_children(parent, keys, child_counts)


def attach_latest_child(
    parent: Table, child: Table, on: On, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each distinct parent key with ``columns`` from its latest child, ordered by ``by``."""
    on = join_columns(on)
    children = _select_joinable_children(child, on, *dict.fromkeys([*by, *columns]))
    latest = keep_latest(children, list(on), by, columns)
    return _distinct_parents(parent, list(on)).join(latest, list(on), "left")


def _with_child_list(parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    children = F.coalesce("children", F.array())
    child_count = F.size(children).cast("long").alias("child_count")
    return parents.select(
        *quote_identifiers(keys), child_count, children.alias("children")
    )


def _collect_sorted_children(columns: Sequence[str]) -> Column:
    return F.sort_array(F.collect_list(F.struct(*quote_identifiers(columns)))).alias(
        "children"
    )


def nest_children(
    parent: Table, child: Table, on: On, columns: Sequence[str]
) -> DataFrame:
    """Return one row per distinct parent key, with its children in an array sorted by ``columns``.

    All children of a parent must fit in a single row. If that is not guaranteed, use
    ``nest_children_in_pages``.
    """
    on = join_columns(on)
    keys = list(on)
    children = _select_joinable_children(child, on, *columns)
    child_arrays = children.groupBy(*quote_identifiers(keys)).agg(
        _collect_sorted_children(columns)
    )
    return _with_child_list(
        _distinct_parents(parent, keys).join(child_arrays, keys, "left"), keys
    )


def nest_children_in_pages(
    parent: Table, child: Table, on: On, columns: Sequence[str], page_size: int
) -> DataFrame:
    """Nest children like ``nest_children``, but paginate large arrays across multiple rows.

    Child rows should be distinct. They are hash-partitioned into pages of up to ``page_size`` rows
    on average. ``page_number`` starts at 1, and a parent without children has one empty page.
    """
    on = join_columns(on)
    keys = list(on)
    children = _select_joinable_children(child, on, *columns)
    multi_page_keys = key_counts(children, keys).filter(F.col(ROWS) > page_size)
    page_number = (
        F.zeroifnull(F.pmod(key_hash(columns), F.ceil(F.col(ROWS) / page_size))) + 1
    )
    child_arrays = (
        skew_aware_lookup(children, multi_page_keys, keys)
        .groupBy(*quote_identifiers(keys), page_number.alias("page_number"))
        .agg(_collect_sorted_children(columns))
    )
    pages = expand(
        _distinct_parents(parent, keys), child_arrays, keys, children_like=children
    )
    return _with_child_list(pages.fillna({"page_number": 1}), [*keys, "page_number"])


def lookup_without_fanout(
    rows: Table, lookup_table: Table, on: On, columns: Sequence[str]
) -> DataFrame:
    """Look up ``columns`` in a table that may have duplicate keys, without adding or dropping rows.

    A row's candidates are the distinct combinations of ``columns`` for its key. ``match_state`` is
    ``missing``, ``matched`` or ``ambiguous`` for zero, one or multiple candidates, and the columns
    are populated only when it is ``matched``.
    """
    on = join_columns(on)
    keys = list(on)
    is_unique = F.count("*") == 1
    candidates = (
        _select_joinable_children(lookup_table, on, *columns)
        .distinct()
        .groupBy(*quote_identifiers(keys))
        .agg(
            *(
                F.when(is_unique, F.max(as_column(column))).alias(column)
                for column in columns
            ),
            F.count("*").alias("candidate_count"),
        )
    )
    rows = as_dataframe(rows)
    candidate_count = F.zeroifnull("candidate_count")
    match_state = (
        F.when(candidate_count == 0, "missing")
        .when(candidate_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return skew_aware_lookup(rows, candidates, keys).select(
        *quote_identifiers([*rows.columns, *columns]),
        candidate_count.alias("candidate_count"),
        match_state.alias("match_state"),
    )
