"""Ratios, percentages and sums that handle rounding, division by zero and empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainkeeper.functions.columns import as_column, quote_identifier


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two counts as doubles, returning 0 for a zero denominator or null input."""
    quotient = F.try_divide(as_column(numerator).cast("double"), as_column(denominator))
    return F.zeroifnull(quotient)


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimal places.

    Returns null for a zero or null denominator. Integer division avoids floating-point error:
    with doubles, 201 out of 20,000 evaluates to just under 1.005.
    """
    numerator = as_column(numerator).cast("decimal(32,0)")
    denominator = as_column(denominator).cast("decimal(32,0)")
    basis_points = F.call_function(
        "div", numerator * 20000 + denominator, F.nullifzero(denominator) * 2
    )
    return basis_points / 100.0


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.zeroifnull(F.sum(as_column(column)))


def sum_expressions(**exprs: str) -> list[Column]:
    """Sum each SQL expression like ``total``, aliasing the result to its keyword name."""
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {quote_identifier(name)}")
        for name, expr in exprs.items()
    ]


def array_median(values: Column) -> Column:
    """Return a small array's median (mean of the middle two for even sizes), or null if empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.floor((size - 1) / 2).cast("int"))
    upper = F.get(sorted_values, F.floor(size / 2).cast("int"))
    return (lower + upper) / 2


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
