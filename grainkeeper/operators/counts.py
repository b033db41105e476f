"""Row counts and per-key counts, the building blocks of nearly every operator.

All counts are sums, so each task aggregates partially before the shuffle and a hot key shuffles
only one row per task. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.functions.numbers import total
from grainkeeper.plans.chain import ROWS, JoinChain
from grainkeeper.plans.frames import union_all

# A DataFrame, a catalog table name, or an unevaluated join chain.
Table = DataFrame | str | JoinChain

# One or more column names or aliased expressions.
Keys = str | Column | Sequence[str | Column]


def as_dataframe(table: Table) -> DataFrame:
    """Resolve a table to a DataFrame."""
    if isinstance(table, str):
        return SparkSession.active().table(table)
    return table.rows() if isinstance(table, JoinChain) else table


def as_chain(table: Table) -> JoinChain:
    """Wrap a table in a single-table join chain, or return an existing chain unchanged."""
    return table if isinstance(table, JoinChain) else JoinChain.of(as_dataframe(table))


def normalize_keys(keys: Keys) -> list[str | Column]:
    """Return the key columns as a list, with duplicate names removed."""
    key_list = [keys] if isinstance(keys, str | Column) else list(keys)
    if not key_list:
        raise ValueError("A key needs at least one column")
    return list(
        {key if isinstance(key, str) else id(key): key for key in key_list}.values()
    )


def key_names(counts_df: DataFrame) -> list[str]:
    """Return the key column names of a ``key_counts`` result."""
    return [column for column in counts_df.columns if column != ROWS]


def is_chain_with_named_keys(table: Table, keys: Sequence[str | Column]) -> bool:
    """Check for a join chain keyed only by column names, which can be counted without running it."""
    return isinstance(table, JoinChain) and all(isinstance(key, str) for key in keys)


def weighted_keys(table: Table, keys: Sequence[str | Column]) -> DataFrame:
    """Return the key columns with a row-count weight in ``ROWS``. Keys are not necessarily unique."""
    if is_chain_with_named_keys(table, keys):
        return table.tally(keys)
    return as_dataframe(table).select(*map(as_column, keys), F.expr(f"1L AS {ROWS}"))


def key_counts(table: Table, keys: Keys, reserved: Iterable[str] = ()) -> DataFrame:
    """Return one row per distinct key, with its row count in ``ROWS``.

    Args:
        reserved: The caller's output column names, which key names must not collide with.
    """
    keys = normalize_keys(keys)
    weighted_df = weighted_keys(table, keys)
    key_columns = weighted_df.columns[:-1]
    if collisions := {name.lower() for name in key_columns} & {ROWS, *reserved}:
        raise ValueError(
            f"Alias the key {sorted(collisions)}: the result has a column of that name"
        )
    if is_chain_with_named_keys(table, keys):
        return weighted_df
    return weighted_df.groupBy(*quote_identifiers(key_columns)).agg(
        F.count("*").alias(ROWS)
    )


def row_count(table: Table, name: str = "row_count") -> DataFrame:
    """Return the table's row count as a single-row DataFrame."""
    if isinstance(table, JoinChain):
        return table.tally().select(F.zeroifnull(ROWS).alias(name))
    return as_dataframe(table).agg(F.count("*").alias(name))


def row_counts_by_table(tables: Mapping[str, Table]) -> DataFrame:
    """Return a single row with one row-count column per table, named after its mapping key."""
    union_df = union_all(
        (row_count(table, name) for name, table in tables.items()), pad=True
    )
    return union_df.agg(*(total(name).alias(name) for name in tables))


def key_counts_by_table(sides: Mapping[str, tuple[Table, Keys]]) -> DataFrame:
    """Return one row per key found on any side, with each side's row count (0 if absent).

    Replaces a full outer join of the per-side key counts with a single shuffle. Key column names
    come from the first side.
    """
    weighted_dfs = {
        side: weighted_keys(table, normalize_keys(keys))
        for side, (table, keys) in sides.items()
    }
    key_columns = key_names(next(iter(weighted_dfs.values())))
    union_df = union_all(
        (df.toDF(*key_columns, side) for side, df in weighted_dfs.items()), pad=True
    )
    return union_df.groupBy(*quote_identifiers(key_columns)).agg(
        *(total(side).alias(side) for side in sides)
    )
