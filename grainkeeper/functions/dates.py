"""Date parsing and epoch conversion helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from grainkeeper.functions.columns import as_column

# Strict YYYY-MM-DD. Year 0000 is rejected because it is a placeholder, not a calendar year.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_HOUR = 3_600_000_000


def parse_iso_date(text: str | Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for invalid input.

    A plain cast would also accept padding, single digits and trailing times.
    """
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def epoch_micros(field: StructField) -> Column:
    """Convert a time column to epoch microseconds, unaffected by DST in the session time zone."""
    time_column = as_column(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(time_column)
    return (_wall_clock_seconds(time_column) * 1_000_000).cast("long")


def epoch_seconds(field: StructField) -> Column:
    """Convert a time column to whole epoch seconds, unaffected by DST in the session time zone."""
    time_column = as_column(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.unix_seconds(time_column)
    return F.floor(_wall_clock_seconds(time_column)).cast("long")


def _wall_clock_seconds(time_column: Column) -> Column:
    elapsed = time_column.cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return elapsed.cast("decimal(18,6)")
