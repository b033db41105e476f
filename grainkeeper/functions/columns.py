"""Helpers for referencing, comparing and hashing sets of columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, TimestampType

# JSON options that preserve null fields and microsecond timestamp precision.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Deduplicate and quote identifiers, preserving order."""
    return [quote_identifier(name) for name in dict.fromkeys(names)]


def as_column(column: str | Column) -> Column:
    """Return a Column unchanged, or resolve a string as a literal top-level column name."""
    return F.expr(quote_identifier(column)) if isinstance(column, str) else column


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` uses it, even within a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_null(columns: Iterable[str | Column]) -> Column:
    """Return true where at least one of the columns is null."""
    return any_of(as_column(column).isNull() for column in columns)


def key_hash(columns: Iterable[str | Column]) -> Column:
    """Return a null-safe 64-bit hash of the key columns.

    Spark's hash skips nulls, so ``(null, 'a')`` and ``('a', null)`` would collide without the
    null flags.
    """
    key_columns = [as_column(column) for column in columns]
    return F.xxhash64(*key_columns, *(column.isNull() for column in key_columns))


def key_to_json(names: Iterable[str]) -> Column:
    """Serialize a key as a JSON object so that reports on different keys can share one column."""
    return F.to_json(F.struct(*quote_identifiers(names)), _LOSSLESS_JSON_OPTIONS)


def key_to_string(names: list[str]) -> Column:
    """Cast a single-column key to a string, or serialize a composite key as a JSON object."""
    return as_column(names[0]).cast("string") if len(names) == 1 else key_to_json(names)


def to_lossless_string(field: StructField) -> Column:
    """Serialize a column of any type so that distinct values produce distinct strings."""
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, TimestampType
    ):
        return as_column(field.name).cast("string")
    return key_to_json([field.name])


def content_digest(fields: Iterable[StructField]) -> Column:
    """Return a 32-byte SHA-256 digest of the full column values, for comparing wide rows.

    Each value is length-prefixed to keep column boundaries unambiguous and to distinguish null
    from the empty string.
    """
    serialized = [to_lossless_string(field) for field in fields]
    prefixed = [
        F.coalesce(F.concat(F.octet_length(s), F.lit(":"), s), F.lit("-"))
        for s in serialized
    ]
    return F.unhex(F.sha2(F.concat(*prefixed), 256))
