"""Root cause reports that attribute fanout to a join step, a duplicate type or a rollup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.functions.columns import (
    quote_identifiers,
    any_null,
    as_column,
    content_digest,
)
from grainkeeper.functions.numbers import safe_divide, total, sum_expressions
from grainkeeper.operators.counts import Table, as_dataframe, key_counts, weighted_keys
from grainkeeper.plans.chain import ROWS, JoinChain, Scenario
from grainkeeper.plans.frames import union_all
from grainkeeper.plans.hot_keys import split_by_hot_keys


def chain_attribution(chain: JoinChain) -> DataFrame:
    """Return one row per join in the chain, with its input and output row counts.

    ``unmatched_rows`` counts input rows with no match, and ``multiplied_rows`` those with multiple
    matches. All metrics are computed as scenarios of one aggregation, so each table is read once.
    """
    steps = range(1, len(chain.members))
    if not steps:
        raise ValueError("The chain has no join to report on")

    def build_prefix_scenario(step: int) -> Scenario:
        return {later_step: "1" for later_step in steps if later_step > step}

    scenarios = {"_out_0": build_prefix_scenario(0)}
    for step in steps:
        scenarios[f"_out_{step}"] = build_prefix_scenario(step)
        scenarios[f"_none_{step}"] = {
            **build_prefix_scenario(step),
            step: "int({matches} = 0)",
        }
        scenarios[f"_many_{step}"] = {
            **build_prefix_scenario(step),
            step: "int({matches} > 1)",
        }

    def build_step_metrics(step: int) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(chain.members[step].name).alias("joined_table"),
            F.zeroifnull(f"_out_{step - 1}").alias("rows_in"),
            F.zeroifnull(f"_out_{step}").alias("rows_out"),
            F.zeroifnull(f"_none_{step}").alias("unmatched_rows"),
            F.zeroifnull(f"_many_{step}").alias("multiplied_rows"),
        )

    metrics_df = chain.tally(scenarios=scenarios).select(
        F.inline(F.array(*map(build_step_metrics, steps)))
    )
    return metrics_df.withColumn("growth_factor", safe_divide("rows_out", "rows_in"))


def classify_duplicates(table: Table, id_column: str, read_at_column: str) -> DataFrame:
    """Return a one-row breakdown of a table's duplicate rows by the repair they need.

    ``exact_copies`` duplicate an entire row, ``unchanged_rereads`` differ only in
    ``read_at_column``, and ``conflicting_versions`` differ in content. Rows with a null id are
    counted but not classified. Content is shuffled as a SHA-256 digest rather than as text, and
    only once unless sampling identifies its id as a hot key.
    """
    df = as_dataframe(table)
    content_fields = [
        field for field in df.schema if field.name not in (id_column, read_at_column)
    ]
    digest = content_digest(content_fields) if content_fields else F.lit(0)
    columns = (
        as_column(id_column).alias("id"),
        digest.alias("content"),
        as_column(read_at_column).alias("at"),
    )
    regular_df, hot_df = (
        split_df.select(*columns) for split_df in split_by_hot_keys(df, [id_column])
    )
    counts_df = _count_in_order(regular_df).unionByName(
        _count_duplicates_in_stages(hot_df)
    )
    return counts_df.agg(
        *sum_expressions(
            total_rows="rows",
            null_id_rows="if(id IS NULL, rows, 0)",
            distinct_ids="if(id IS NULL, 0, ids)",
            exact_copies="if(id IS NULL, 0, rows - reads)",
            unchanged_rereads="if(id IS NULL, 0, reads - kinds)",
            conflicting_versions="if(id IS NULL, 0, kinds - ids)",
        )
    )


def _count_in_order(reads: DataFrame) -> DataFrame:
    """Flag the first row of each read, content version and id using ``lag``. Shuffles once, by id."""
    window = Window.partitionBy("id").orderBy("content", "at")
    previous_content = F.lag("content").over(window)
    is_new_content = ~previous_content.eqNullSafe(F.col("content"))
    is_new_timestamp = ~F.lag("at").over(window).eqNullSafe(F.col("at"))
    return reads.select(
        "id",
        F.lit(1).alias("rows"),
        (is_new_content | is_new_timestamp).cast("int").alias("reads"),
        is_new_content.cast("int").alias("kinds"),
        previous_content.isNull().cast("int").alias("ids"),
    )


def _count_duplicates_in_stages(reads: DataFrame) -> DataFrame:
    """Compute duplicate counts in three shuffles to avoid sending all of an id's rows to one task."""
    return (
        reads.groupBy("id", "content", "at")
        .agg(F.count("*").alias("rows"))
        .groupBy("id", "content")
        .agg(*sum_expressions(rows="rows", reads="1"))
        .groupBy("id")
        .agg(
            *sum_expressions(rows="rows", reads="reads", kinds="1"),
            F.lit(1).alias("ids"),
        )
    )


def reconcile_rollup(
    joined_parents: Table,
    parents: Table,
    child: Table,
    keys: Sequence[str],
    child_id_column: str,
) -> DataFrame:
    """Return the parent keys whose rollup count differs from their distinct child count.

    Args:
        joined_parents: The parent rows that the rollup joined the children to. Each one counts
            every matching child row with a non-null ``child_id_column``.
        parents: The reference table that defines the valid parent keys.
    """
    valid_children_df = as_dataframe(child).filter(~any_null([*keys, child_id_column]))
    child_counts_df = key_counts(valid_children_df, [*keys, child_id_column])
    count_dfs = [
        weighted_keys(parents, keys).withColumnRenamed(ROWS, "_known"),
        weighted_keys(joined_parents, keys).withColumnRenamed(ROWS, "_joined"),
        child_counts_df.selectExpr(
            *quote_identifiers(keys), f"{ROWS} AS _delivered", "1L AS true_count"
        ),
    ]
    return (
        union_all(count_dfs, pad=True)
        .groupBy(*quote_identifiers(keys))
        .agg(
            (total("_joined") * total("_delivered")).alias("reported_count"),
            total("true_count").alias("true_count"),
            F.count("_known").alias("_known"),
        )
        .filter("_known > 0 AND reported_count != true_count")
        .withColumn("count_difference", F.col("reported_count") - F.col("true_count"))
        .drop("_known")
    )
