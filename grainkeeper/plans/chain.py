"""Chains of left joins whose rows can be counted without running the full joins.

Running a join just to detect fanout is most expensive when it does fan out. A ``JoinChain``
declares the tables and their join keys once. ``rows`` runs the joins; ``tally`` gives the same
counts by pre-aggregating every table to one weighted row per key and multiplying the weights
(eager aggregation; Yan and Larson, VLDB 1995).
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, any_null, as_column
from grainkeeper.plans.frames import union_all
from grainkeeper.plans.hot_keys import HotKeys, find_hot_keys
from grainkeeper.plans.sizes import is_small, file_position_hash
from grainkeeper.plans.skew import SALT_SOURCE, expand, skew_aware_lookup

# The weight column: the number of rows that an aggregated row represents.
ROWS = "_rows"

# Join keys: one name, several names, or a mapping from parent to child column names.
On = str | Sequence[str] | Mapping[str, str]

# A what-if variant of a chain. Maps table positions to SQL expressions for the output rows per
# input row, with ``{matches}`` as a placeholder for the match count. "1" skips a table.
Scenario = Mapping[int, str]


def join_columns(on: On) -> dict[str, str]:
    """Normalize a join condition to a mapping from left to right column names."""
    names = [on] if isinstance(on, str) else on
    columns = (
        dict(names) if isinstance(names, Mapping) else {name: name for name in names}
    )
    if not columns:
        raise ValueError("A join needs at least one column")
    return columns


@dataclass(frozen=True)
class ChainTable:
    """A table in a join chain.

    Attributes:
        keys: The join keys, as they are named in the chain.
        parent: The position of the table that supplies the join keys; None for the root table.
        like: A cheaper DataFrame with the same join key values, used to sample for hot keys.
    """

    name: str
    table: DataFrame
    keys: tuple[str, ...] = ()
    parent: int | None = None
    like: DataFrame | None = None

    def sampled(self, keys: Sequence[str]) -> DataFrame:
        """Return the DataFrame to sample for hot values of ``keys``."""
        use_proxy = self.like is not None and set(keys) <= set(self.like.columns)
        return self.like if use_proxy else self.table

    @property
    def columns(self) -> list[str]:
        """The columns that the table adds to the chain."""
        return [column for column in self.table.columns if column not in self.keys]


@dataclass(frozen=True)
class JoinChain:
    """A root table followed by a sequence of left joins.

    Every check and diagnostic accepts a chain in place of a table::

        model = JoinChain.of(accounts).left_join(cases, "account_id")
        key_fanout(model, ["case_id"])
    """

    members: tuple[ChainTable, ...]

    @classmethod
    def of(cls, table: DataFrame, name: str = "table_0") -> JoinChain:
        """Create a chain with ``table`` as its root."""
        return cls((ChainTable(name, table),))

    def left_join(self, child: DataFrame, on: On, name: str | None = None) -> JoinChain:
        """Add a table. Apart from join keys, its column names must not already be in the chain."""
        on = join_columns(on)
        name = name or f"table_{len(self.members)}"
        conflicts = [c for c in child.columns if c in self.columns and on.get(c) != c]
        if conflicts:
            raise ValueError(
                f"Rename or drop {conflicts} in {name}: the chain has them already"
            )
        parents = {self.position_of(column) for column in on}
        if len(parents) > 1:
            joined_name = "+".join(member.name for member in self.members)
            return JoinChain.of(self.rows(), joined_name).left_join(child, on, name)
        aliases = {
            left: as_column(right) for left, right in on.items() if left != right
        }
        table = child.withColumns(aliases) if aliases else child
        return JoinChain(
            (*self.members, ChainTable(name, table, tuple(on), parents.pop()))
        )

    def enriched(self, lookup: DataFrame, keys: Sequence[str]) -> JoinChain:
        """Left-join a lookup table, unique on ``keys``, directly to the table that supplies them."""
        *members, added = self.left_join(lookup, keys).members
        base_table = members[added.parent].table
        enriched_table = skew_aware_lookup(base_table, lookup, keys)
        return JoinChain(tuple(members)).with_table(
            added.parent, enriched_table, like=base_table
        )

    @property
    def columns(self) -> list[str]:
        """The columns of the join result."""
        return [column for member in self.members for column in member.columns]

    def position_of(self, column: str) -> int:
        """Return the position of the table that a column comes from."""
        for position, member in enumerate(self.members):
            if column in member.columns:
                return position
        raise ValueError(f"The chain has no column {column!r}; it has {self.columns}")

    def children_of(self, position: int) -> list[int]:
        """Return the positions of the tables joined directly to the given table."""
        return [i for i, member in enumerate(self.members) if member.parent == position]

    def path_to(self, position: int) -> list[int]:
        """Return the positions on the join path from the root to the given table, inclusive."""
        parent = self.members[position].parent
        return [position] if parent is None else [*self.path_to(parent), position]

    def with_table(
        self, position: int, table: DataFrame, like: DataFrame | None = None
    ) -> JoinChain:
        """Return a copy of the chain with one table replaced by another with the same join keys."""
        members = list(self.members)
        members[position] = replace(members[position], table=table, like=like)
        return JoinChain(tuple(members))

    def without(self, position: int) -> JoinChain:
        """Return a copy of the chain without the given joined table, which must be a leaf."""
        if position == 0 or self.children_of(position):
            raise ValueError(
                f"The rest of the chain depends on {self.members[position].name}"
            )
        reindexed = [
            (
                replace(member, parent=member.parent - 1)
                if member.parent > position
                else member
            )
            for member in self.members[position + 1 :]
        ]
        return JoinChain((*self.members[:position], *reindexed))

    def rows(self) -> DataFrame:
        """Apply the joins and return the joined rows."""
        joined = self._ticketed(0)
        for position, member in enumerate(self.members[1:], 1):
            get_hot_keys = partial(self._hot_before, position)
            joined = expand(
                joined, self._ticketed(position), member.keys, parents_like=get_hot_keys
            )
        return joined.select(*quote_identifiers(self.columns))

    def _ticketed(self, position: int) -> DataFrame:
        """Return a table, adding a file position hash if a later join may need it for salting."""
        table = self.members[position].table
        has_later_join = max(position, 1) < len(self.members) - 1
        if not has_later_join or all(is_small(member.table) for member in self.members):
            return table
        position_hashes = [
            file_position_hash(member.table) for member in self.members[:-1]
        ]
        if any(position_hash is None for position_hash in position_hashes):
            return table
        return table.withColumn(f"{SALT_SOURCE}_{position}", position_hashes[position])

    def _hot_before(self, position: int) -> HotKeys:
        """Estimate the hot keys on the left side of a join without running the preceding joins.

        Rows of the table that supplies the keys are multiplied both by its upstream joins and by
        the earlier joins to its other children.
        """
        keys = self.members[position].keys
        parent = self.members[position].parent
        siblings = [
            self.members[other]
            for other in self.children_of(parent)
            if other < position
        ]
        multipliers = [
            find_hot_keys(sibling.sampled(sibling.keys), sibling.keys)
            for sibling in siblings
        ]
        if parent:
            multipliers.append(self._hot_before(parent))
        table = self.members[parent].sampled(
            [*keys, *(c for hot in multipliers for c in hot.columns)]
        )
        hot = find_hot_keys(table, keys, multipliers)
        return hot.with_null(table) if parent else hot

    def rows_with_null(self, columns: Sequence[str]) -> DataFrame:
        """Return the joined rows with a null in any of ``columns``.

        If all the columns come from one joined table, its non-null rows only serve to mark a parent
        as matched. They are reduced to one placeholder row per key to avoid fanout.
        """
        position, *other_positions = {self.position_of(column) for column in columns}
        has_null = any_null(columns)
        member = self.members[position]
        if other_positions or position == 0:
            return self.rows().filter(has_null)
        placeholders = (
            member.table.filter(~has_null)
            .select(*quote_identifiers(member.keys))
            .distinct()
        )
        frames = [
            member.table.filter(has_null),
            placeholders.withColumn("_stand_in", F.lit(True)),
        ]
        rows = self.with_table(position, union_all(frames, pad=True)).rows()
        return rows.filter(has_null & F.isnull("_stand_in")).drop("_stand_in")

    def tally(
        self,
        columns: Sequence[str] = (),
        scenarios: Mapping[str, Scenario] | None = None,
    ) -> DataFrame:
        """Count the joined rows grouped by ``columns``, without running the full joins.

        The count is in the column ``ROWS``, or in one column per scenario. Without ``columns``
        the result is a single row, whose counts are null if the root table is empty.
        """
        for column in columns:
            self.position_of(column)
        scenarios = scenarios or {ROWS: {}}
        return self._fold(0, columns, scenarios).select(
            *quote_identifiers([*columns, *scenarios])
        )

    def _fold(
        self,
        position: int,
        group_by: Sequence[str],
        scenarios: Mapping[str, Scenario],
        allow_duplicates: bool = False,
    ) -> DataFrame:
        """Count the rows of a table joined to its descendants, by its join keys and ``group_by``.

        Args:
            allow_duplicates: Skip the final aggregation if it drops no columns. Set this when the
                caller aggregates the result anyway.
        """
        member = self.members[position]
        children = self.children_of(position)
        own_columns = [column for column in member.columns if column in group_by]
        child_keys = [key for child in children for key in self.members[child].keys]
        keys_to_drop = set(child_keys) - {*member.keys, *own_columns}
        unit_weights = [f"1L AS {name}" for name in scenarios]
        frame = member.table.selectExpr(
            *quote_identifiers([*member.keys, *own_columns, *child_keys]), *unit_weights
        )

        is_aggregated = False
        for child in children:
            keys = self.members[child].keys
            adds_columns = any(
                child in self.path_to(self.position_of(c)) for c in group_by
            )
            has_only_keys = set(frame.columns) == {*keys, *scenarios}
            # Pre-aggregating by the join key needs no extra shuffle, and is required before fanout.
            if not is_aggregated and (has_only_keys or adds_columns):
                frame = _sum_weights(frame, scenarios)
                is_aggregated = True
            defer_aggregation = adds_columns and has_only_keys and bool(keys_to_drop)
            child_counts = self._fold(child, group_by, scenarios, defer_aggregation)
            child_counts = child_counts.withColumnsRenamed(
                {name: f"{name}_below" for name in scenarios}
            )
            parent_proxy = member.sampled(keys)
            child_proxy = self.members[child].sampled(keys)
            if adds_columns:
                frame = expand(
                    frame,
                    child_counts,
                    keys,
                    parents_like=parent_proxy,
                    children_like=child_proxy,
                )
                is_aggregated = not defer_aggregation
            elif has_only_keys:
                frame = frame.join(child_counts, list(keys), "left")
            else:
                frame = skew_aware_lookup(
                    frame, child_counts, keys, rows_like=parent_proxy
                )
            frame = self._multiply_weights(frame, child, scenarios)
        if not keys_to_drop and (is_aggregated or allow_duplicates):
            return frame
        return _sum_weights(frame, scenarios, without=keys_to_drop)

    def _multiply_weights(
        self, joined: DataFrame, child: int, scenarios: Mapping[str, Scenario]
    ) -> DataFrame:
        """Multiply each weight by a child's fanout, using its already joined counts."""
        products = {
            name: F.expr(f"{name} * {self._yield(child, scenario, f'{name}_below')}")
            for name, scenario in scenarios.items()
        }
        return joined.withColumns(products).drop(
            *(f"{name}_below" for name in scenarios)
        )

    def _yield(self, position: int, scenario: Scenario, matches: str) -> str:
        """Build the SQL for a join's output rows per input row; ``matches`` is null if unmatched."""
        if position in scenario:
            return (
                "(" + scenario[position].format(matches=f"coalesce({matches}, 0)") + ")"
            )
        unmatched_fanouts = [
            self._yield(child, scenario, "NULL") for child in self.children_of(position)
        ]
        return f"coalesce({matches}, {' * '.join(['1', *unmatched_fanouts])})"


def _sum_weights(
    frame: DataFrame, weights: Collection[str], without: Collection[str] = ()
) -> DataFrame:
    """Sum the weight columns, grouping by all other columns except those in ``without``."""
    group_by = [
        column
        for column in frame.columns
        if column not in weights and column not in without
    ]
    return frame.groupBy(*quote_identifiers(group_by)).agg(
        *(F.expr(f"sum({w}) AS {w}") for w in weights)
    )
