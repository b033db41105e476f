"""Operators for deduplicating a table to one row per key. All treat null as a regular key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.functions.text import is_not_blank
from grainkeeper.operators.counts import (
    Keys,
    Table,
    as_dataframe,
    key_counts_by_table,
    normalize_keys,
)
from grainkeeper.plans.skew import skew_aware_lookup
from grainkeeper.session import shuffle_partitions

# Maximum number of copies of a row that a task generates per chunk.
COPIES_PER_CHUNK = 100_000


def keep_first(table: Table, keys: Keys, order_by: Keys) -> DataFrame:
    """Keep the first row per key in the given order. Column names sort ascending, nulls last.

    Spark keeps only the first row per key in each task before the shuffle, so hot keys do not cause
    skew. Pass a total ordering for deterministic results.
    """
    sort_columns = [
        as_column(c).asc_nulls_last() if isinstance(c, str) else c
        for c in normalize_keys(order_by)
    ]
    key_window = Window.partitionBy(*map(as_column, normalize_keys(keys))).orderBy(
        *sort_columns
    )
    ranked_df = as_dataframe(table).withColumn("_rank", F.row_number().over(key_window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def keep_latest(
    table: Table,
    keys: str | Sequence[str],
    by: str | Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``by`` values for each key. Nulls sort lowest.

    Ties are broken by the greatest values in the other columns, so the result is independent of row
    order. This is a single aggregation, combined map-side, so it also works on streams.

    Args:
        columns: Non-key columns to keep. Defaults to all columns.
    """
    df, keys = as_dataframe(table), normalize_keys(keys)
    output_columns = df.columns if columns is None else [*keys, *columns]
    sort_columns = quote_identifiers(
        [
            *normalize_keys(by),
            *(column for column in output_columns if column not in keys),
        ]
    )
    latest_df = df.groupBy(*quote_identifiers(keys)).agg(
        F.max(F.struct(*sort_columns)).alias("_best")
    )
    latest_row = F.col("_best")
    return latest_df.select(
        *(as_column(c) if c in keys else latest_row[c].alias(c) for c in output_columns)
    )


def merge_fields(
    table: Table,
    keys: Sequence[str],
    by: Sequence[str],
    fields: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Merge each key's records into one row, taking the latest non-blank value of each string field.

    Args:
        by: Columns that order the records by recency, as in ``keep_latest``.
        aggregates: Additional per-key aggregates. Exact duplicates are counted once.
    """
    distinct_df = (
        as_dataframe(table).select(*quote_identifiers([*keys, *by, *fields])).distinct()
    )

    def get_latest_non_blank(field: str) -> Column:
        sortable_value = F.struct(
            *quote_identifiers(by), as_column(field).alias("_value")
        )
        return F.max(F.when(is_not_blank(field), sortable_value))["_value"].alias(field)

    return distinct_df.groupBy(*quote_identifiers(keys)).agg(
        *map(get_latest_non_blank, fields),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def find_content_duplicates(
    table: Table, id_column: str, content_columns: Sequence[str]
) -> DataFrame:
    """Find records with identical ``content_columns`` but different ids, which key checks miss.

    ``original_id`` is the smallest id with the same content. Comparison is null-safe.
    """
    records_df = as_dataframe(table).select(
        as_column(id_column).alias("_id"),
        F.struct(*quote_identifiers(content_columns)).alias("_content"),
    )
    originals_df = (
        records_df.groupBy("_content")
        .agg(F.min("_id").alias("original_id"), F.max("_id").alias("_last"))
        .filter("original_id != _last")
    )
    duplicates_df = skew_aware_lookup(
        records_df, originals_df, ["_content"], "inner"
    ).filter("_id != original_id")
    return duplicates_df.select(
        F.col("_id").alias(id_column), "original_id", "_content.*"
    ).distinct()


def surplus_rows(table: Table, deduplicated_df: DataFrame) -> DataFrame:
    """Return the rows dropped from ``table`` to produce ``deduplicated_df``, with a ``disposition``.

    Among identical rows, all but one are labeled ``copy``. The remaining row is ``superseded``
    unless it was kept. Duplicates are shuffled as a count and exploded again in chunks, so a very
    large group is spread across tasks.
    """
    df = as_dataframe(table)
    columns = df.columns
    counts_df = key_counts_by_table(
        {"_read": (df, columns), "_kept": (deduplicated_df, columns)}
    )
    first_index = F.col("_kept") + 1
    last_index = F.col("_read")
    chunk_end = F.least(F.col("_chunk") + COPIES_PER_CHUNK - 1, last_index)
    disposition = F.when(F.col("_copy") == 1, "superseded").otherwise("copy")
    return (
        counts_df.filter(first_index <= last_index)
        .withColumn(
            "_chunk",
            F.explode(F.sequence(first_index, last_index, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(
            shuffle_partitions(df.sparkSession), *quote_identifiers(columns), "_chunk"
        )
        .withColumn("_copy", F.explode(F.sequence("_chunk", chunk_end)))
        .select(*quote_identifiers(columns), disposition.alias("disposition"))
    )
