"""Find the columns whose values vary across rows with a duplicate key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import (
    quote_identifiers,
    any_null,
    to_lossless_string,
)
from grainkeeper.functions.numbers import safe_divide
from grainkeeper.operators.counts import Table, as_chain
from grainkeeper.operators.dedup import keep_first
from grainkeeper.plans.chain import ROWS, JoinChain, ChainTable
from grainkeeper.plans.frames import aggregate_to_rows, materialize, union_all
from grainkeeper.plans.hot_keys import split_by_hot_keys
from grainkeeper.plans.skew import expand, skew_aware_lookup


def varying_columns(
    table: Table, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per column, reporting how much of the fanout on ``keys`` it explains.

    ``varying_keys`` counts the keys whose rows differ in the column, and ``ratio_with_column`` is
    the rows per key once the column is added to the key. Null counts as a distinct value. For a
    chain, parent and child columns are analyzed in their source tables, without the full join.
    """
    chain = as_chain(table)
    join_keys = _get_root_join_keys(chain, keys)
    parent_columns = [
        column for column in columns if join_keys and chain.position_of(column) == 0
    ]
    child_columns = {
        child: names
        for child in _get_tables_joined_on_key(chain, keys)
        if (names := [column for column in columns if column in child.columns])
    }
    covered = {
        *parent_columns,
        *(name for names in child_columns.values() for name in names),
    }
    remaining = [column for column in columns if column not in covered]
    row_counts = chain.tally([*keys, *join_keys, *remaining])
    if len(chain.members) > 1:
        row_counts = materialize(row_counts)

    results = [
        (names, _count_child_values(row_counts, m.table, keys, names))
        for m, names in child_columns.items()
    ]
    if parent_columns:
        parents = chain.members[0].table
        results.append(
            (
                parent_columns,
                _count_parent_values(
                    row_counts, parents, join_keys, keys, parent_columns
                ),
            )
        )
    if remaining:
        # Row counts for a single table are not materialized, so hot key sampling would recompute them.
        get_distinct = (
            _distinct_values_after_shuffle
            if len(chain.members) > 1
            else _distinct_values
        )
        results.append(
            (
                remaining,
                _count_values(
                    get_distinct(row_counts, keys, remaining), keys, remaining
                ),
            )
        )
    summaries = union_all(_summarize_values(names, counts) for names, counts in results)
    rows_per_group = safe_divide(
        row_counts.agg(F.sum(ROWS)).scalar(), "groups_with_column"
    )
    return summaries.withColumn("ratio_with_column", rows_per_group)


def _get_root_join_keys(chain: JoinChain, keys: Sequence[str]) -> Sequence[str]:
    """Return the join keys from the root table to the subtree containing all ``keys``, or ``()``."""
    positions = [chain.position_of(key) for key in keys]
    for child in chain.children_of(0):
        if all(child in chain.path_to(position) for position in positions):
            return chain.members[child].keys
    return ()


def _get_tables_joined_on_key(
    chain: JoinChain, keys: Sequence[str]
) -> list[ChainTable]:
    """Return the tables whose join keys are exactly ``keys``."""
    return [member for member in chain.members[1:] if set(member.keys) == set(keys)]


def _count_column_names(columns: Sequence[str]) -> list[str]:
    return [f"_values_{i}" for i in range(len(columns))]


def _unpivot_values(
    frame: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    values = F.array(*(to_lossless_string(frame.schema[column]) for column in columns))
    return frame.select(
        *quote_identifiers(by), F.posexplode(values).alias("_column", "_value")
    )


def _distinct_values(
    frame: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the distinct combinations of ``by``, column index and column value."""
    return _unpivot_values(frame, by, columns).distinct()


def _distinct_values_after_shuffle(
    frame: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``_distinct_values``, but repartition before unpivoting.

    Each key is shuffled once per row, and its values land in one partition, where sort-based
    deduplication uses less memory than ``distinct``. Hot keys are still shuffled by value.
    """
    regular_rows, hot_rows = split_by_hot_keys(frame, by)
    unpivoted = _unpivot_values(
        regular_rows.repartition(*quote_identifiers(by)), by, columns
    )
    deduplicated = keep_first(unpivoted, unpivoted.columns, order_by="_column")
    return deduplicated.unionByName(_distinct_values(hot_rows, by, columns))


def _count_values(
    values: DataFrame, by: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    counts = [
        F.expr(f"count_if(_column = {i}) AS {n}")
        for i, n in enumerate(_count_column_names(columns))
    ]
    return values.groupBy(*quote_identifiers(by)).agg(*counts, *extra_aggs)


def _summarize_values(columns: Sequence[str], counts: DataFrame) -> DataFrame:
    """Aggregate per-key distinct counts into one summary row per column."""
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.expr(f"count_if({count_column} > 1) AS varying_keys"),
            F.expr(f"zeroifnull(sum({count_column})) AS groups_with_column"),
        )
        for column, count_column in zip(columns, _count_column_names(columns))
    ]
    return aggregate_to_rows(counts, summaries)


def _count_child_values(
    row_counts: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Count distinct child values per key. A key without children has one value: null."""
    values = _distinct_values_after_shuffle(children, keys, columns).filter(
        ~any_null(keys)
    )
    known_keys = row_counts.select(
        *quote_identifiers(keys), F.lit(True).alias("_known")
    )
    is_known = F.bool_or("_known").alias("_known")
    counts = _count_values(
        union_all([values, known_keys], pad=True), keys, columns, is_known
    )
    clamped_counts = {
        name: F.greatest(name, F.lit(1)) for name in _count_column_names(columns)
    }
    return counts.filter("_known").withColumns(clamped_counts)


def _count_parent_values(
    row_counts: DataFrame,
    parents: DataFrame,
    join_keys: Sequence[str],
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Count distinct parent values per key, matching parents on ``join_keys``.

    A direct join would pair every version of a parent with each of its keys. To avoid that fanout,
    each key reuses the counts of its anchor, the parent with the most distinct values. Only the
    values of its other parents are expanded, and those missing from the anchor are added.
    """
    count_columns = _count_column_names(columns)
    join_key_struct = F.struct(*quote_identifiers(join_keys)).alias("_link")
    parents = parents.select("*", join_key_struct)
    values = materialize(_distinct_values_after_shuffle(parents, ["_link"], columns))
    key_pairs = row_counts.select(
        F.struct(*quote_identifiers(keys)).alias("_key"), join_key_struct
    )

    ranking = F.struct(
        F.expr(" + ".join(count_columns)),
        F.col("_link").alias("_anchor"),
        *count_columns,
    )
    anchors = (
        skew_aware_lookup(
            key_pairs, _count_values(values, ["_link"], columns), ["_link"], "inner"
        )
        .groupBy("_key")
        .agg(
            F.max(ranking).alias("_best"), F.expr("min(_link) != max(_link) AS _shared")
        )
        .select(
            "_key",
            "_shared",
            "_best._anchor",
            *(f"_best.{name}" for name in count_columns),
        )
    )
    anchors = materialize(anchors)
    multi_parent_keys = anchors.filter("_shared").select("_key", "_anchor")
    other_parents = (
        skew_aware_lookup(key_pairs, multi_parent_keys, ["_key"], "inner")
        .filter("_link != _anchor")
        .distinct()
    )
    candidates = expand(
        other_parents,
        values,
        ["_link"],
        "inner",
        parents_like=key_pairs,
        children_like=parents,
    )
    candidates = candidates.selectExpr(
        "_key", "_anchor AS _link", "_column", "_value"
    ).distinct()
    entry = F.struct("_link", "_column", "_value").alias("_entry")
    candidates = materialize(candidates.select("_key", "_column", entry))
    new_values = skew_aware_lookup(
        candidates, values.select(entry), ["_entry"], "left_anti"
    )
    partial_counts = anchors.select("_key", *count_columns).unionByName(
        _count_values(new_values, ["_key"], columns)
    )
    return partial_counts.groupBy("_key").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
