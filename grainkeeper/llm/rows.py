"""Helpers for row keys and for passing input columns through operators without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import key_hash


def row_key(*extra_cols: str | Column) -> Column:
    """Build an (id, content hash) key that distinguishes documents with null or duplicate ids.

    Operators shuffle this key instead of the text. It is never null, and identical texts with
    different ids get different keys, so they do not cause join skew.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        key_hash(["text", *extra_cols]).alias("content"),
    )


class PassthroughFrame:
    """Wraps a DataFrame, aliasing its columns to internal names and adding working columns."""

    def __init__(self, table: DataFrame, /, **inputs: Column) -> None:
        self._names = {f"_carried_{i}": name for i, name in enumerate(table.columns)}
        self.rows = table.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def column(self, name: str) -> Column:
        """Look up a passthrough column in ``rows`` by its lowercased original name."""
        return F.col(
            next(
                alias
                for alias, original in self._names.items()
                if original.lower() == name
            )
        )

    def restore(self, rows: DataFrame, /, **results: Column) -> DataFrame:
        """Restore the original columns and append ``results``, replacing any of the same name."""
        result_cols = {
            name.lower(): value.alias(name) for name, value in results.items()
        }
        restored_cols = [
            result_cols.pop(name.lower(), F.col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return rows.select(*restored_cols, *result_cols.values())
