"""Find human-readable rules for the slices of a table where surplus rows are concentrated."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from grainkeeper.functions.columns import all_of, quote_identifiers, as_column
from grainkeeper.functions.numbers import percent, safe_divide, total
from grainkeeper.operators.counts import Table, key_counts
from grainkeeper.plans.chain import ROWS
from grainkeeper.plans.frames import local_frame, materialize, collect_aggregates

# Minimum score gain required for each condition in a rule, per surplus row in the table.
MIN_GAIN_PER_CONDITION = 0.002
# Minimum share of the total surplus that a slice needs to be reported as a rule.
MIN_SURPLUS_SHARE = 0.01


def explain_surplus(
    table: Table,
    keys: Sequence[str],
    attributes: Sequence[str],
    max_rules: int = 5,
    max_conditions: int = 2,
) -> DataFrame:
    """Return rules over ``attributes`` that describe slices with an above-average surplus rate.

    Surplus rows are those beyond the first for each key. Rules are chosen greedily: among rows not
    yet covered, each selects the slice whose surplus is least likely at the table-wide rate (the
    expectation-based Poisson scan statistic; Neill, Moore, Sabhnani and Daniel, KDD 2005). The
    slices are therefore disjoint and their percentages are additive. ``lift`` is the ratio of a
    slice's surplus per key to the table-wide rate.
    """
    attribute_counts = materialize(_aggregate_by_attributes(table, keys, attributes))
    totals = collect_aggregates(
        attribute_counts, key_count=total("_keys"), surplus=total("_surplus")
    )
    rules = []
    while len(rules) < max_rules and totals.surplus > 0:
        best_slice = _find_best_slice(
            attribute_counts, attributes, max_conditions, totals
        )
        if best_slice is None:
            break
        conditions = dict(best_slice.conditions)
        rules.append(
            {
                "rule_number": len(rules) + 1,
                "rule": " and ".join(
                    _format_condition(*condition) for condition in conditions.items()
                ),
                "key_count": best_slice.key_count,
                "surplus_rows": best_slice.surplus,
            }
        )
        attribute_counts = attribute_counts.filter(
            ~all_of(as_column(n).eqNullSafe(v) for n, v in conditions.items())
        )

    schema = "rule_number int, rule string, key_count bigint, surplus_rows bigint"
    total_keys = F.lit(totals.key_count)
    total_surplus = F.lit(totals.surplus)
    return local_frame(attribute_counts.sparkSession, rules, schema).select(
        "*",
        percent("key_count", total_keys).alias("percent_of_keys"),
        percent("surplus_rows", total_surplus).alias("percent_of_surplus"),
        safe_divide(
            safe_divide("surplus_rows", total_surplus),
            safe_divide("key_count", total_keys),
        ).alias("lift"),
    )


def _format_condition(name: str, value: str | None) -> str:
    return f"{name} is null" if value is None else f"{name} = {value!r}"


def _aggregate_by_attributes(
    table: Table, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Count keys and surplus rows per attribute combination.

    Each key is counted under its most frequent combination.
    """
    attribute_columns = quote_identifiers(attributes)
    counts = key_counts(table, [*keys, *attributes])
    mode_per_key = counts.groupBy(*quote_identifiers(keys)).agg(
        F.max(F.struct(ROWS, *attribute_columns)).alias("_home")
    )
    return (
        counts.selectExpr(*attribute_columns, "0L AS _keys", f"{ROWS} AS _surplus")
        .union(
            mode_per_key.select("_home.*").selectExpr(*attribute_columns, "1L", "-1L")
        )
        .groupBy(*(as_column(name).cast("string").alias(name) for name in attributes))
        .agg(F.sum("_keys").alias("_keys"), F.sum("_surplus").alias("_surplus"))
    )


def _find_best_slice(
    attribute_counts: DataFrame,
    attributes: Sequence[str],
    max_conditions: int,
    totals: Row,
) -> Row | None:
    """Return the highest-scoring slice that meets the gain and surplus thresholds, if any."""
    conditions = [
        F.struct(F.lit(name), as_column(name).alias("value")) for name in attributes
    ]
    slices = [
        F.array(*combination)
        for size in range(1, max_conditions + 1)
        for combination in itertools.combinations(conditions, size)
    ]
    baseline_rate = totals.surplus / totals.key_count
    observed = F.col("surplus")
    expected = F.greatest("key_count", F.lit(1)) * baseline_rate
    log_likelihood_ratio = F.when(
        observed > expected,
        observed * F.log(observed / expected) - (observed - expected),
    )
    gain = (
        log_likelihood_ratio
        - F.size("conditions") * MIN_GAIN_PER_CONDITION * totals.surplus
    )
    return (
        attribute_counts.select(
            F.explode(F.array(*slices)).alias("conditions"), "_keys", "_surplus"
        )
        .groupBy("conditions")
        .agg(F.sum("_keys").alias("key_count"), F.sum("_surplus").alias("surplus"))
        .filter((gain > 0) & (observed >= MIN_SURPLUS_SHARE * totals.surplus))
        .orderBy(gain.desc(), "conditions")
        .first()
    )
