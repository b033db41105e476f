"""Infer a table's grain by searching for minimal candidate keys."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, key_hash
from grainkeeper.functions.numbers import total
from grainkeeper.operators.counts import Table, as_dataframe, key_counts
from grainkeeper.operators.diagnostics import DEFAULT_TOLERANCE
from grainkeeper.plans.chain import ROWS
from grainkeeper.plans.frames import Store, local_frame, collect_aggregates, scratch
from grainkeeper.plans.sizes import has_deterministic_order
from grainkeeper.plans.skew import skew_aware_lookup
from grainkeeper.session import run_concurrently

ColumnSet = frozenset[str]

# Number of hash buckets for sampling. One bucket is checked before counting all of a candidate's keys.
KEY_SLICES = 32


def find_minimal_keys(
    table: Table, columns: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Find every minimal subset of ``columns`` on which the table has no fanout.

    Candidates are tested smallest first, and only if none of their subsets is a key. Three exact
    pruning rules avoid a full-table shuffle for most of them:

    - A candidate's group count cannot exceed the product of its columns' cardinalities.
    - It is not a key if one hash bucket has more surplus rows than the whole table is allowed.
    - A row that is unique on a column set is unique on its supersets. Once a set has been counted,
      its supersets are therefore counted only on its rows with duplicate keys.
    """
    if not columns:
        raise ValueError("Give at least one candidate column")
    df = as_dataframe(table).select(*quote_identifiers(columns))
    spark, minimal_keys = df.sparkSession, {}
    with scratch(spark) as store:
        search = _KeySearch(
            df if has_deterministic_order(df) else store(df), tolerance, store
        )
        candidates = [frozenset([column]) for column in df.columns]
        while candidates:
            group_counts = dict(
                zip(
                    candidates,
                    run_concurrently(spark, search.groups_if_key, candidates),
                )
            )
            minimal_keys |= {
                key: num_groups
                for key, num_groups in group_counts.items()
                if num_groups is not None
            }
            candidates = _generate_next_candidates(
                group_counts.keys() - minimal_keys.keys(), df.columns
            )

    report_rows = [
        {
            "key_columns": "/".join(column for column in df.columns if column in key),
            "column_count": len(key),
            "distinct_groups": num_groups,
            "fanout_ratio": search.rows / max(num_groups, 1),
        }
        for key, num_groups in minimal_keys.items()
    ]
    schema = "key_columns string, column_count int, distinct_groups bigint, fanout_ratio double"
    return local_frame(spark, report_rows, schema)


def _generate_next_candidates(
    non_keys: Collection[ColumnSet], columns: Sequence[str]
) -> list[ColumnSet]:
    """Return the sets one column larger whose immediate subsets are all in ``non_keys``."""
    supersets = {
        subset | {column}
        for subset in non_keys
        for column in columns
        if column not in subset
    }
    return sorted(
        (s for s in supersets if all(s - {column} in non_keys for column in s)),
        key=sorted,
    )


class _DuplicateRows(NamedTuple):
    """The rows that are not unique on a column set, and their count."""

    size: int
    rows: DataFrame


class _KeySearch:
    """Evaluates candidate keys and caches results that make their supersets cheaper to check."""

    def __init__(self, df: DataFrame, tolerance: float, store: Store) -> None:
        self.rows = df.count()
        self._frame = df
        self._tolerance = tolerance
        self._store = store
        self._values: dict[str, int] = {}
        self._remainders: dict[ColumnSet, _DuplicateRows] = {}

    def groups_if_key(self, candidate: ColumnSet) -> int | None:
        """Return a key's exact group count, or None for a non-key. Evaluate single columns first."""
        num_groups = self._most_groups(candidate)
        return num_groups if self._is_enough(num_groups) else None

    def _is_enough(self, num_groups: int) -> bool:
        return self.rows / max(num_groups, 1) <= self._tolerance

    def _most_groups(self, candidate: ColumnSet) -> int:
        """Return an upper bound on the group count, which is exact if it meets the tolerance."""
        columns = sorted(candidate)
        if len(columns) == 1:
            return self._values.setdefault(
                columns[0], self._groups_given(self._frame, columns)
            )
        if not self._is_enough(
            upper_bound := math.prod(self._values[column] for column in columns)
        ):
            return upper_bound
        cached_duplicates = [
            entry
            for subset, entry in self._remainders.copy().items()
            if subset < candidate
        ]
        if cached_duplicates:
            return self._groups_given(
                min(cached_duplicates, key=lambda entry: entry.size).rows, columns
            )
        sample_df = self._frame.filter(
            F.pmod(key_hash(columns), F.lit(KEY_SLICES)) == 0
        )
        if not self._is_enough(upper_bound := self._groups_given(sample_df, columns)):
            return upper_bound
        return self._count_and_keep_remainder(candidate)

    def _groups_given(self, subset_df: DataFrame, columns: Sequence[str]) -> int:
        """Return the table's group count, assuming all its surplus rows are in ``subset_df``."""
        (num_surplus_rows,) = collect_aggregates(
            key_counts(subset_df, columns), surplus=total(F.col(ROWS) - 1)
        )
        return self.rows - num_surplus_rows

    def _count_and_keep_remainder(self, candidate: ColumnSet) -> int:
        columns = sorted(candidate)
        key = F.struct(*quote_identifiers(columns)).alias("_key")
        duplicate_keys_df = self._store(
            key_counts(self._frame, columns).filter(F.col(ROWS) > 1)
        )
        num_duplicate_rows, num_duplicate_keys = collect_aggregates(
            duplicate_keys_df, size=total(ROWS), keys=F.count("*")
        )
        num_groups = self.rows - num_duplicate_rows + num_duplicate_keys
        if not self._is_enough(num_groups):
            duplicates_df = skew_aware_lookup(
                self._frame.select("*", key),
                duplicate_keys_df.select(key),
                ["_key"],
                "left_semi",
            )
            self._remainders[candidate] = _DuplicateRows(
                num_duplicate_rows, self._store(duplicates_df.drop("_key"))
            )
        return num_groups
