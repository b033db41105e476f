"""Work in sort order without sending a table, or one group of it, through a single task.

The order is cut into numbered ranges. A window then runs within each range, and whatever must
cross from one range to the next travels in a table that has one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.plans.frames import collect_aggregates
from grainkeeper.session import shuffle_partitions

# Ranges reach tasks by hash, so it takes several for each task to even them out.
RANGES_PER_PARTITION = 4
SAMPLED_KEYS_PER_RANGE = 16


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive ranges of keys. Range ``i`` ends with ``ends[i]``, and one more follows them."""

    ends: Column
    count: int

    @classmethod
    def of(cls, frame: DataFrame, key: Column) -> KeyRanges:
        """Ranges of about equally many rows, for a key that seldom repeats. Each end is a real key.

        The ends come from a sample whose size follows the number of shuffle partitions. They are
        fetched once, so that every later use and every retried task sees the same ones.
        """
        wanted = shuffle_partitions(frame.sparkSession) * RANGES_PER_PARTITION
        keys = frame.select(key.alias("key")).dropna()
        stride = max(keys.count() // (wanted * SAMPLED_KEYS_PER_RANGE), 1)
        sample = keys.filter(F.pmod(F.xxhash64("key"), F.lit(stride)) == 0)
        ends = F.filter(
            F.sort_array(F.collect_set("key")),
            lambda _, i: (i + 1) % SAMPLED_KEYS_PER_RANGE == 0,
        )
        found = collect_aggregates(sample, ends=F.to_json(ends), size=F.size(ends))
        array_type = f"array<{keys.schema['key'].dataType.simpleString()}>"
        return cls(F.from_json(F.lit(found.ends), array_type), found.size + 1)

    def index(self, key: Column) -> Column:
        """The number of the range that holds a key, by binary search; 0 for null."""
        steps = [1 << power for power in reversed(range(self.count.bit_length()))]

        def advance(passed: Column, step: Column) -> Column:
            beyond = F.get(self.ends, passed + step - 1) < key
            return F.when(beyond, passed + step).otherwise(passed)

        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def with_index(self, frame: DataFrame, key: Column, name: str) -> DataFrame:
        """Add ``index`` as a column. A projection per step is compiled, which a lambda is not."""
        frame = frame.withColumns({"_sought": key, name: F.lit(0)})
        passed = F.col(name)
        for power in reversed(range(self.count.bit_length())):
            step = 1 << power
            beyond = F.get(self.ends, passed + step - 1) < F.col("_sought")
            frame = frame.withColumn(name, passed + F.when(beyond, step).otherwise(0))
        return frame.drop("_sought")


def hash_range_index(frame: DataFrame, hashed: Column) -> Column:
    """The number of the range that holds a 64-bit hash. Hashes are even, so no sample is needed."""
    wanted = shuffle_partitions(frame.sparkSession) * RANGES_PER_PARTITION
    return F.shiftright(hashed, 64 - wanted.bit_length())


def add_exclusive_prefix_sums(
    frame: DataFrame,
    groups: Sequence[str],
    range_index: Column,
    order: Sequence[str | Column],
    **values: Column,
) -> DataFrame:
    """Add, under each name in ``values``, its sum over the earlier rows of the row's group.

    The frame is read twice.

    Args:
        groups: Columns without nulls. Each group has its own sums.
        range_index: A number that never falls along ``order``.
    """
    ranged = frame.withColumn("_range", range_index)
    keys = [*groups, "_range"]
    earlier = (Window.unboundedPreceding, -1)
    across = Window.partitionBy(*groups).orderBy("_range").rowsBetween(*earlier)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier)
    totals = ranged.groupBy(*keys).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    carried = [F.zeroifnull(F.sum(name).over(across)).alias(name) for name in values]
    bases = totals.select(*keys, F.struct(*carried).alias("_base"))
    sums = {
        name: F.col("_base")[name] + F.zeroifnull(F.sum(value).over(within))
        for name, value in values.items()
    }
    # Every row finds its range. As a left join, this can never broadcast the rows.
    return ranged.join(bases, keys, "left").withColumns(sums).drop("_range", "_base")
