"""Exact join statistics, computed from each side's per-key counts.

The join itself is never executed. The cost is one shuffle of the distinct keys, even if the join
output would be too large for the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import all_of, any_null, as_column, key_to_string
from grainkeeper.functions.numbers import percent, sum_expressions
from grainkeeper.functions.text import trimmed_lower
from grainkeeper.operators.counts import Keys, Table, key_counts_by_table
from grainkeeper.operators.diagnostics import order_by_size_desc
from grainkeeper.plans.chain import On, join_columns
from grainkeeper.plans.frames import prepend_labels, union_all

# Normalization rules for string join keys, from strictest to loosest.
CLEANUP_RULES: Mapping[str, Callable[[Column], Column]] = {
    "exact": lambda key: key,
    "trimmed": F.trim,
    "trimmed_lower": trimmed_lower,
}

# Inner join row count per key. Uses a decimal because a hot key can overflow a bigint.
_JOIN_ROWS_EXPR = "CAST(left_rows AS DECIMAL(19, 0)) * right_rows"


class Link(NamedTuple):
    """Two tables and their join keys. In a parent-child join, the parent is on the left."""

    left: Table
    right: Table
    on: On

    @property
    def keys(self) -> list[str]:
        """The join key column names in the left table."""
        return list(join_columns(self.on))

    def counts(self) -> DataFrame:
        """Return ``left_rows``, ``right_rows`` and ``_matched`` for each key on either side."""
        right_keys = list(join_columns(self.on).values())
        sides = {
            "left_rows": (self.left, self.keys),
            "right_rows": (self.right, right_keys),
        }
        if self.left is self.right and self.keys == right_keys:
            counts_df = key_counts_by_table({"left_rows": sides["left_rows"]})
            return _mark_matches(
                counts_df.selectExpr("*", "left_rows AS right_rows"), self.keys
            )
        return _mark_matches(key_counts_by_table(sides), self.keys)


def _mark_matches(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Flag the keys present on both sides. Null keys never match."""
    on_both_sides = F.expr("left_rows > 0 AND right_rows > 0")
    return counts_df.withColumn("_matched", on_both_sides & ~any_null(keys))


def report_per_join(
    report_fn: Callable[[Link], DataFrame],
    links: Mapping[str, Link],
    label: str = "link",
) -> DataFrame:
    """Run a report on several joins as one query, with each join's name in the ``label`` column."""
    return union_all(
        prepend_labels(report_fn(link), **{label: name}) for name, link in links.items()
    )


def forecast_join_size(link: Link, size_type: str = "bigint") -> DataFrame:
    """Return a single row with the exact row counts of the inner, left and full outer joins.

    Args:
        size_type: SQL type of the counts. Use ``decimal(38,0)`` if they could overflow a bigint.
    """
    sum_exprs = sum_expressions(
        left_rows="left_rows",
        right_rows="right_rows",
        pairs=f"if(_matched, {_JOIN_ROWS_EXPR}, 0)",
        left_only="if(_matched, 0, left_rows)",
        right_only="if(_matched, 0, right_rows)",
    )
    totals_df = link.counts().agg(*sum_exprs)
    return totals_df.selectExpr(
        "left_rows",
        "right_rows",
        f"CAST(pairs AS {size_type}) AS inner_rows",
        f"CAST(pairs + left_only AS {size_type}) AS left_join_rows",
        f"CAST(pairs + left_only + right_only AS {size_type}) AS full_join_rows",
    )


def join_cardinality(link: Link) -> DataFrame:
    """Return a single row classifying the join's cardinality (e.g. one-to-many) over matched keys."""
    matched_df = link.counts().filter("_matched")
    return matched_df.selectExpr(
        "count(*) AS matched_keys",
        "coalesce(max(left_rows), 0) AS max_left_rows",
        "coalesce(max(right_rows), 0) AS max_right_rows",
        "count_if(left_rows > 1 AND right_rows > 1) AS many_to_many_keys",
        """if(count(*) = 0, 'none', concat(
               if(max(left_rows) > 1, 'many', 'one'), '_to_', if(max(right_rows) > 1, 'many', 'one')
           )) AS relationship""",
    )


def find_explosion_keys(link: Link, k: int, size_type: str = "bigint") -> DataFrame:
    """Return the top ``k`` keys by inner join row count, with their share of the join output."""
    matched_df = (
        link.counts()
        .filter("_matched")
        .withColumn("joined_rows", F.expr(_JOIN_ROWS_EXPR))
    )
    percent_of_join = percent(
        "joined_rows", matched_df.agg(F.sum("joined_rows")).scalar()
    )
    return (
        matched_df.orderBy(*order_by_size_desc(link.keys, "joined_rows"))
        .limit(k)
        .withColumn("percent_of_join", percent_of_join)
        .withColumn("joined_rows", F.col("joined_rows").cast(size_type))
        .drop("_matched")
    )


def orphans(link: Link) -> DataFrame:
    """Return child keys with no parent, including null, as strings with their ``child_rows``."""
    unmatched_df = link.counts().filter("right_rows > 0 AND NOT _matched")
    return unmatched_df.select(
        key_to_string(link.keys).alias("key_value"),
        F.col("right_rows").alias("child_rows"),
    )


def children_per_parent(link: Link) -> DataFrame:
    """Return a single row of exact statistics on the child row count per distinct parent key.

    The percentiles keep one counter per distinct child count, and ``n`` children produce fewer than
    ``sqrt(2n) + 1`` distinct counts.
    """
    parents_df = link.counts().filter((F.col("left_rows") > 0) & ~any_null(link.keys))
    return parents_df.agg(
        F.count("*").alias("parents"),
        F.count_if(F.col("right_rows") == 0).alias("childless_parents"),
        F.avg("right_rows").alias("mean_children"),
        *(
            F.expr(
                f"percentile_disc({percentile / 100}) WITHIN GROUP (ORDER BY right_rows)"
            )
            .cast("long")
            .alias(f"p{percentile}_children")
            for percentile in (50, 99)
        ),
        F.max("right_rows").alias("max_children"),
    )


def growth_breakdown(link: Link) -> DataFrame:
    """Return a single row reconciling the left join's row count with that of ``right``.

    ``model_rows = base_rows - lost_rows + extra_copies + padded_rows``. Only ``extra_copies`` is
    fanout: lost rows have no parent, and padded rows are parents without children.
    """
    sum_exprs = sum_expressions(
        base_rows="right_rows",
        lost_rows="if(_matched, 0, right_rows)",
        extra_copies="if(_matched, right_rows * (left_rows - 1), 0)",
        padded_rows="if(_matched, 0, left_rows)",
    )
    totals_df = link.counts().agg(*sum_exprs)
    return totals_df.selectExpr(
        "*", "base_rows - lost_rows + extra_copies + padded_rows AS model_rows"
    )


def key_cleanup_effect(
    link: Link, rules: Mapping[str, Callable[[Column], Column]] = CLEANUP_RULES
) -> DataFrame:
    """Return one row per join key normalization rule, showing its effect on child row matching.

    ``unmatched_rows`` still have no parent. ``ambiguous_rows`` match parents whose keys differed
    before normalization, which introduces new fanout.
    """
    counts_df = link.counts()

    def evaluate_rule(normalize: Callable[[Column], Column]) -> DataFrame:
        normalized_df = counts_df.groupBy(
            *(normalize(as_column(key)).alias(key) for key in link.keys)
        ).agg(
            *sum_expressions(
                left_rows="left_rows",
                right_rows="right_rows",
                spellings="int(left_rows > 0)",
            )
        )
        return _mark_matches(normalized_df, link.keys).agg(
            *sum_expressions(
                unmatched_rows="if(_matched, 0, right_rows)",
                ambiguous_rows="if(_matched AND spellings > 1, right_rows, 0)",
                joined_rows="if(_matched, left_rows * right_rows, 0)",
            )
        )

    return union_all(
        prepend_labels(evaluate_rule(normalize), match_rule=name)
        for name, normalize in rules.items()
    )


def find_sibling_explosions(
    parent: tuple[str, Table], children: Mapping[str, Table], keys: Keys
) -> DataFrame:
    """Find parent keys with multiple rows in every child table, which a combined join multiplies.

    Each table's row count is reported under its given name, and ``joined_rows`` is their product.
    Null keys never match.
    """
    parent_name, parent_table = parent
    sides = {
        side: (table, keys)
        for side, table in {parent_name: parent_table, **children}.items()
    }
    joined_rows = as_column(parent_name)
    for child in children:
        joined_rows = joined_rows * as_column(child)
    has_explosion = (as_column(parent_name) > 0) & all_of(
        as_column(child) > 1 for child in children
    )
    counts_df = key_counts_by_table(sides)
    has_non_null_key = ~any_null(
        column for column in counts_df.columns if column not in sides
    )
    return counts_df.filter(has_non_null_key & has_explosion).withColumn(
        "joined_rows", joined_rows
    )


def per_key_growth(table: Table, base: Table, keys: Keys) -> DataFrame:
    """Return the keys whose row counts differ between ``table`` and ``base``, including null keys."""
    change_kind = (
        F.when(F.col("model_rows") == 0, "lost")
        .when(F.col("base_rows") == 0, "new")
        .when(F.col("row_difference") > 0, "grew")
        .otherwise("shrank")
    )
    return (
        key_counts_by_table({"base_rows": (base, keys), "model_rows": (table, keys)})
        .selectExpr("*", "model_rows - base_rows AS row_difference")
        .filter("row_difference != 0")
        .withColumn("change_kind", change_kind)
    )


def find_merge_conflicts(batch: Table, target: Table, keys: Keys) -> DataFrame:
    """Find the batch keys that would be duplicated if the batch were appended to the target.

    ``already_stored`` keys are safe to upsert. Any other ``collision`` also makes a merge ambiguous.
    """
    has_batch_duplicates = F.col("batch_rows") > 1
    has_target_duplicates = F.col("target_rows") > 1
    collision = (
        F.when(has_batch_duplicates & has_target_duplicates, "both_repeat")
        .when(has_batch_duplicates, "batch_repeats")
        .when(has_target_duplicates, "target_repeats")
        .otherwise("already_stored")
    )
    return (
        key_counts_by_table(
            {"batch_rows": (batch, keys), "target_rows": (target, keys)}
        )
        .filter("batch_rows > 0 AND batch_rows + target_rows > 1")
        .withColumn("collision", collision)
    )
