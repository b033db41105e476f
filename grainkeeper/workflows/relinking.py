"""Repair mistyped foreign keys where doing so cannot introduce fanout."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.functions.text import trimmed_lower
from grainkeeper.operators.counts import Table, as_dataframe
from grainkeeper.operators.links import Link
from grainkeeper.plans.frames import prepend_labels, scratch, union_all
from grainkeeper.plans.skew import skew_aware_lookup
from grainkeeper.session import run_concurrently
from grainkeeper.sources.tables import StagedWrite
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.publishing import require_all_rows

Cleanup = Callable[[Column], Column]

# Normalizers for matching an orphaned key to parent IDs, from strictest to loosest.
CLEANUPS: Sequence[Cleanup] = (F.trim, trimmed_lower)


class ChildTable(NamedTuple):
    """A child table with foreign keys to repair.

    Attributes:
        links: Maps each link name to its parent table and the join key column they share.
        shown: Columns to include in the report for each orphaned row.
    """

    table: Table
    links: Mapping[str, tuple[Table, str]]
    shown: Sequence[str | Column] = ()


def find_key_repairs(
    parent: Table, child: Table, key: str, normalizers: Sequence[Cleanup] = CLEANUPS
) -> DataFrame:
    """Return one row per non-null orphaned child key (``old_key``), with its repair ``outcome``.

    Candidates are the distinct parent IDs matched by the first normalizer that finds any. A key
    with exactly one is ``repaired`` to ``new_key``; otherwise it is ``ambiguous`` or ``unmatched``.
    """
    counts = (
        Link(parent, child, key).counts().withColumnRenamed(key, "old_key").dropna()
    )
    parent_ids = counts.filter("left_rows > 0")
    orphans = counts.filter("left_rows = 0").select("old_key")
    raw_key = F.col("old_key")
    match_columns = [f"_found_{i}" for i in range(len(normalizers))]
    match_stats = F.struct(F.count("*").alias("count"), F.min(raw_key).alias("first"))
    for normalize, name in zip(normalizers, match_columns):
        candidates = parent_ids.groupBy(normalize(raw_key).alias("_clean")).agg(
            match_stats.alias(name)
        )
        orphans = orphans.withColumn("_clean", normalize(raw_key)).join(
            candidates, "_clean", "left"
        )
    best_match = F.coalesce(*match_columns)
    count = F.zeroifnull(best_match["count"])
    outcome = (
        F.when(count == 0, "unmatched")
        .when(count == 1, "repaired")
        .otherwise("ambiguous")
    )
    return orphans.select(
        "old_key",
        F.when(count == 1, best_match["first"]).alias("new_key"),
        count.alias("candidate_count"),
        outcome.alias("outcome"),
    )


def repair_links(
    warehouse: Warehouse, name: str, children: Mapping[str, ChildTable]
) -> DataFrame:
    """Repair foreign keys where possible, and store each full child table under its given name.

    Returns a report with one row per broken link per child row, and stores it as ``name``.
    Unrepaired links are also written to ``<name>_quarantine``. Nothing is published unless every
    repaired table has the same row count as its source.
    """
    with scratch(warehouse.spark) as store:

        def repair_table(table_name: str) -> tuple[StagedWrite, DataFrame]:
            child = children[table_name]
            repaired_df = source_df = as_dataframe(child.table)
            reports = []
            for link, (parent, key) in child.links.items():
                repairs = store(find_key_repairs(parent, source_df, key))
                child_df = source_df.select(
                    *map(as_column, child.shown), as_column(key).alias("old_key")
                )
                orphans = skew_aware_lookup(child_df, repairs, ["old_key"], "inner")
                link_report = orphans.select(
                    *quote_identifiers([*child_df.columns, *repairs.columns])
                )
                reports.append(prepend_labels(link_report, link=link))
                key_mapping = (
                    repairs.select("old_key", "new_key").dropna().toDF(key, "_new")
                )
                repaired_df = skew_aware_lookup(
                    repaired_df, key_mapping, [key], rows_like=source_df
                )
                repaired_df = repaired_df.withColumn(
                    key, F.coalesce("_new", as_column(key))
                ).drop("_new")
            staged = warehouse.table(table_name).stage(
                repaired_df.select(*quote_identifiers(source_df.columns))
            )
            require_all_rows(source_df, {table_name: staged.rows})
            return staged, union_all(reports)

        staged_writes, reports = zip(
            *run_concurrently(warehouse.spark, repair_table, children)
        )
        report = warehouse.store(name, union_all(reports))
    warehouse.store(f"{name}_quarantine", report.filter("outcome != 'repaired'"))
    for table_name, staged in zip(children, staged_writes):
        warehouse.publish(table_name, staged)
    return report
