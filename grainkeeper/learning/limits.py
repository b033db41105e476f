"""Alert limits learned from each table's history instead of hard-coded thresholds.

The fit uses medians, so outliers such as initial loads and replays do not widen the limits meant to
detect them. The input has one row per table and day, so the date range bounds every window's size.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.functions.numbers import safe_divide

# Number of standard deviations from the baseline that triggers an alert.
ALERT_DEVIATIONS = 4.0
# Converts the median absolute deviation of a normal distribution to its standard deviation.
_MAD_TO_STDDEV = 1.4826
# Standard deviation of the square root of a count due to Poisson sampling noise alone.
_SAMPLING_STDDEV = 0.5


def learn_alert_limits(
    daily_stats: DataFrame,
    series: str,
    holdout_start: datetime.date,
    num_stddevs: float = ALERT_DEVIATIONS,
) -> DataFrame:
    """Return expected values, alert limits and alert flags for each series and calendar day.

    Volume and the share of surplus rows are each modeled as level, trend and weekday effect, with
    limits ``num_stddevs`` standard deviations away. The standard deviation is estimated relative to
    the expected count and floored at the sampling noise, so ``max_ratio`` is higher on low-volume
    days. Missing days count as volume 0. A series with no training data gets null limits.

    Args:
        daily_stats: Output of ``daily_fanout``, with each series identified by the ``series`` column.
        holdout_start: Days on or after this date are ``held_out``: scored, but not used for training.
    """
    is_holdout = F.col("sync_date") >= F.lit(holdout_start)
    df = _fill_missing_dates(daily_stats, series).withColumn("held_out", is_holdout)
    total_rows = F.col("total_rows")
    surplus = total_rows - F.col("distinct_groups")

    df = _with_baseline(df, series, F.log1p(total_rows))
    df = df.withColumn(
        "expected_rows", F.greatest(F.expm1("_normal"), F.col("_normal") * 0)
    )
    df = _with_baseline(df, series, F.try_divide(surplus, total_rows))
    expected_share = F.when(F.col("_normal") < 0, 0.0).otherwise(F.col("_normal"))

    def compute_limit(observed: Column, expected: Column, direction: int) -> Column:
        sqrt_expected = F.sqrt(expected)
        relative_error = F.abs(F.try_divide(F.sqrt(observed), sqrt_expected) - 1)
        stddev = (
            _training_median(relative_error, series) * _MAD_TO_STDDEV * sqrt_expected
        )
        sqrt_limit = sqrt_expected + direction * num_stddevs * F.greatest(
            stddev, F.lit(_SAMPLING_STDDEV)
        )
        return F.when(sqrt_limit < 0, 0.0).otherwise(sqrt_limit * sqrt_limit)

    def to_fanout_ratio(surplus_rows: Column) -> Column:
        key_count = total_rows - surplus_rows
        return total_rows / F.when(key_count < 1, 1.0).otherwise(key_count)

    limits = df.select(
        series,
        "sync_date",
        "held_out",
        "total_rows",
        "expected_rows",
        F.floor(compute_limit(total_rows, F.col("expected_rows"), -1)).alias(
            "min_rows"
        ),
        F.ceil(compute_limit(total_rows, F.col("expected_rows"), 1)).alias("max_rows"),
        safe_divide("total_rows", "distinct_groups").alias("fanout_ratio"),
        to_fanout_ratio(expected_share * total_rows).alias("expected_ratio"),
        to_fanout_ratio(compute_limit(surplus, expected_share * total_rows, 1)).alias(
            "max_ratio"
        ),
    )
    return limits.selectExpr(
        "*",
        "coalesce(total_rows NOT BETWEEN min_rows AND max_rows, false) AS volume_alert",
        "coalesce(fanout_ratio > max_ratio, false) AS fanout_alert",
    )


def _fill_missing_dates(df: DataFrame, series: str) -> DataFrame:
    """Fill date gaps in each series with zero counts."""
    next_date = F.lead("sync_date").over(
        Window.partitionBy(series).orderBy("sync_date")
    )
    end_date = F.coalesce(F.date_sub(next_date, 1), "sync_date")
    count_columns = ["total_rows", "distinct_groups"]
    return (
        df.withColumn("_span", F.sequence("sync_date", end_date))
        .select(
            series, *count_columns, F.posexplode("_span").alias("_gap", "sync_date")
        )
        .select(
            series,
            "sync_date",
            *(F.expr(f"if(_gap = 0, {c}, 0) AS {c}") for c in count_columns),
        )
    )


def _training_median(value: Column, *partition_by: str) -> Column:
    return F.median(F.when(~F.col("held_out"), value)).over(
        Window.partitionBy(*partition_by)
    )


def _with_baseline(df: DataFrame, series: str, value: Column) -> DataFrame:
    """Add the ``_normal`` baseline: a robust linear fit of ``value`` with per-weekday intercepts.

    The slope is estimated from the medians of the first and second halves of the training period.
    """
    epoch_day = F.unix_date("sync_date").cast("double")
    df = df.withColumns({"_value": value, "_weekday": F.weekday("sync_date")})
    df = df.withColumns(
        {
            "_time": epoch_day - _training_median(epoch_day, series),
            "_even": F.col("_value")
            - _training_median(F.col("_value"), series, "_weekday"),
        }
    )
    time = F.col("_time")

    def median_delta(column: Column) -> Column:
        second_half, first_half = (
            F.when(in_half, column) for in_half in (time > 0, time < 0)
        )
        return _training_median(second_half, series) - _training_median(
            first_half, series
        )

    df = df.withColumn(
        "_trend", F.zeroifnull(median_delta(F.col("_even")) / median_delta(time)) * time
    )
    detrended = F.col("_value") - F.col("_trend")
    level = F.coalesce(
        _training_median(detrended, series, "_weekday"),
        _training_median(detrended, series),
    )
    return df.withColumn("_normal", level + F.col("_trend"))
