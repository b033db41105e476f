"""Skew-aware equi-joins that stay balanced when one key has a large share of the rows.

Adaptive query execution cannot split the right side of a left join, nor a join that reads directly
from an aggregate, and this library relies on both. Instead, hot keys are detected by sampling and
salted: their rows are spread across buckets, and matching rows on the other side are replicated to
every bucket. Sampling affects only partitioning, never the join result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from grainkeeper.functions.columns import quote_identifiers, any_null, quote_identifier
from grainkeeper.plans.frames import union_all
from grainkeeper.plans.hot_keys import HotKeys, find_hot_keys
from grainkeeper.plans.sizes import (
    has_deterministic_order,
    is_small,
    file_position_hash,
    will_broadcast,
)

# Name prefix of the columns that identify rows and are hashed to compute the salt.
SALT_SOURCE = "_ticket"

_SIDES = ("left", "right")


def skew_aware_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with at most one row per key.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        rows_like: A DataFrame to sample instead when ``rows`` is expensive to compute. It should
            have the same hot keys, such as the source table of an aggregate.
    """
    if is_small(rows) or will_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    hot = find_hot_keys(rows if rows_like is None else rows_like, keys)
    return _salted_join(rows, lookup, how, hot, HotKeys(hot.columns))


def expand(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    parents_like: DataFrame | Callable[[], HotKeys] | None = None,
    children_like: DataFrame | None = None,
) -> DataFrame:
    """Join parents to their children, allowing duplicate and hot keys on both sides.

    Args:
        how: ``left`` or ``inner``.
        parents_like: A DataFrame to sample instead of ``parents``, or a callable that returns
            their hot keys.
        children_like: A DataFrame to read instead of ``children`` when only their keys are needed.
            It must have exactly the same distinct keys.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A one-to-many join is 'left' or 'inner', not {how!r}")
    if is_small(parents) and is_small(children):
        # Broadcasting the children would put all the output in the parents' one or two partitions.
        return parents.join(children.hint("merge"), list(keys), how)
    child_keys = (children if children_like is None else children_like).select(
        *quote_identifiers(keys)
    )
    if will_broadcast(parents):
        # A left join cannot broadcast its left side, so inner join and add the unmatched parents.
        matched = parents.join(children, list(keys))
        unmatched = parents.join(child_keys.distinct(), list(keys), "left_anti")
        return matched if how == "inner" else union_all([matched, unmatched], pad=True)
    if will_broadcast(children):
        return parents.join(children, list(keys), how)
    source = parents if parents_like is None else parents_like
    parent_hot_keys = (
        find_hot_keys(source, keys) if isinstance(source, DataFrame) else source()
    )
    return _salted_join(
        parents, children, how, parent_hot_keys, find_hot_keys(child_keys, keys)
    )


def _deterministic_salt_source(frame: DataFrame) -> Column:
    """Return a per-row hash for salting that is stable across task retries.

    File position is preferred: it distinguishes exact duplicates, reads no data columns and allows
    predicate pushdown. If it is unavailable and a shuffle may reorder rows, the row's values and
    partition ID are hashed instead.
    """
    if salt_columns := [
        column for column in frame.columns if column.startswith(SALT_SOURCE)
    ]:
        return F.hash(*salt_columns)
    if (position_hash := file_position_hash(frame)) is not None:
        return position_hash
    if has_deterministic_order(frame):
        return F.hash(F.monotonically_increasing_id())
    atomic_columns = [
        quote_identifier(field.name)
        for field in frame.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.hash(F.spark_partition_id(), *atomic_columns)


def _add_salt_columns(frame: DataFrame, hot: HotKeys, side: str) -> DataFrame:
    """Assign each hot-key row a salt bucket and replicate it across the other side's buckets."""
    other_side = _SIDES[1 - _SIDES.index(side)]
    salt = F.zeroifnull(F.pmod(f"_{side}_salt", f"_{side}_parts"))
    other_salts = F.sequence(F.lit(0), F.zeroifnull(F.col(f"_{other_side}_parts") - 1))
    return (
        frame.withColumn(f"_{side}_salt", _deterministic_salt_source(frame))
        .join(F.broadcast(hot.listed), hot.holds_for_row(), "left")
        .withColumn(f"_{side}_salt", salt)
        .withColumn(f"_{other_side}_salt", F.explode(other_salts))
        .drop("_hot", "_left_parts")
    )


def _salted_join(
    left: DataFrame, right: DataFrame, how: str, *hot_keys: HotKeys
) -> DataFrame:
    keys = hot_keys[0].columns
    hot_key_frames = [
        hot.listed.withColumn("_side", F.lit(side))
        for side, hot in zip(_SIDES, hot_keys)
        if hot.listed is not None
    ]
    if not hot_key_frames:
        return left.join(right, list(keys), how)
    bucket_counts = (
        F.expr(f"max(if(_side = '{s}', _parts, NULL)) AS _{s}_parts") for s in _SIDES
    )
    hot = HotKeys(
        keys, union_all(hot_key_frames).coalesce(1).groupBy("_hot").agg(*bucket_counts)
    )
    right = _add_salt_columns(right.filter(~any_null(keys)), hot, "right").drop(
        "_right_parts"
    )
    joined = _add_salt_columns(left, hot, "left").join(
        right.withColumn("_matched", F.lit(True)),
        [*keys, "_left_salt", "_right_salt"],
        how,
    )
    if how == "left" and hot_keys[1].listed is not None:
        # A replicated left row matches in at least one bucket, so drop its unmatched replicas.
        # Null keys never match, so keep only their first replica.
        keep_unmatched = F.col("_right_parts").isNull() | (
            any_null(keys) & (F.col("_right_salt") == 0)
        )
        joined = joined.filter(F.col("_matched") | keep_unmatched)
    return joined.drop("_left_salt", "_right_salt", "_right_parts", "_matched")
