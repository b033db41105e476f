"""Approximate statistics from fixed-size sketches, for when exact per-key counts are too expensive.

Each task aggregates its rows into a sketch, so shuffle size grows only with the number of tasks.
Global sketches use a two-level merge so that no single task receives every partial sketch.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import any_null, as_column, key_hash
from grainkeeper.functions.numbers import safe_divide, total
from grainkeeper.operators.checks import DEFAULT_MAX_RATIO
from grainkeeper.operators.counts import Keys, Table, as_dataframe, normalize_keys
from grainkeeper.operators.history import sync_date
from grainkeeper.plans.frames import local_frame, materialize, union_all
from grainkeeper.plans.skew import skew_aware_lookup

# HyperLogLog with 2^17 registers has a standard error of 0.3 percent; with 2^16, 0.4 percent.
SCREEN_PRECISION = 17
DAILY_PRECISION = 16
# Error margin for fanout screening: seven standard errors.
SCREEN_MARGIN = 0.02

# Width is the counters per join sketch row. Depth is the independent rows used for the median.
JOIN_SKETCH_WIDTH = 2**15
JOIN_SKETCH_DEPTH = 3

# A column's sample holds at most two values per bucket.
SAMPLE_BUCKETS = 2**13
MAX_BROADCAST_SAMPLE_ROWS = 2**21

# Number of first-level merge groups: roughly the square root of the task count of a 100 TB scan.
MERGE_GROUPS = 1024

_SAMPLING_STEPS = 2**32


def _partially_merge_sketches(table: Table, sketch: Column) -> DataFrame:
    """Return a ``sketch`` and a ``rows`` count for each of up to ``MERGE_GROUPS`` partition groups."""
    df = as_dataframe(table).withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
    return df.groupBy("_group").agg(sketch.alias("sketch"), F.count("*").alias("rows"))


def screen_key_fanout(
    table: Table, keys: Keys, max_ratio: float = DEFAULT_MAX_RATIO
) -> DataFrame:
    """Return a one-row estimate of rows per key from a single scan, treating null as a key value.

    ``verdict`` is ``pass`` or ``fail`` when estimation error cannot change the outcome of
    ``check_key_fanout``, and ``recheck`` otherwise.
    """
    pass_threshold = math.floor(round(max_ratio * (1 - SCREEN_MARGIN) * 1000, 6)) / 1000
    fail_threshold = math.ceil(round(max_ratio / (1 - SCREEN_MARGIN) * 1000, 6)) / 1000
    sketch = F.hll_sketch_agg(key_hash(normalize_keys(keys)), SCREEN_PRECISION)
    approx_groups = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    counts = _partially_merge_sketches(table, sketch).agg(
        total("rows").alias("total_rows"),
        F.least(approx_groups, total("rows")).alias("approx_groups"),
    )
    verdict = (
        F.when(F.col("approx_ratio") < pass_threshold, "pass")
        .when(F.col("approx_ratio") > fail_threshold, "fail")
        .otherwise("recheck")
    )
    fanout_stats = counts.withColumn(
        "approx_ratio", safe_divide("total_rows", "approx_groups")
    )
    return fanout_stats.withColumn("verdict", verdict)


def daily_key_sketches(table: Table, keys: Keys, time_column: str) -> DataFrame:
    """Return ``total_rows`` and a mergeable ``key_sketch`` of at most 64 KB for each date."""
    hashed_keys = as_dataframe(table).select(
        sync_date(time_column), key_hash(normalize_keys(keys)).alias("_hash")
    )
    return hashed_keys.groupBy("sync_date").agg(
        F.count("*").alias("total_rows"),
        F.hll_sketch_agg("_hash", DAILY_PRECISION).alias("key_sketch"),
    )


def rolling_fanout(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate rows per key over the trailing ``days`` for each date in ``daily_key_sketches``."""
    window_end_dates = F.sequence("sync_date", F.date_add("sync_date", days - 1))
    total_rows = F.sum("total_rows")
    approx_groups = F.hll_sketch_estimate(F.hll_union_agg("key_sketch"))
    return (
        sketches.select(
            "total_rows",
            "key_sketch",
            F.posexplode(window_end_dates).alias("_age", "sync_date"),
        )
        .groupBy("sync_date")
        .agg(
            total_rows.alias("total_rows"),
            F.least(approx_groups, total_rows).alias("approx_groups"),
            F.min("_age").alias("_age"),
        )
        .filter("_age = 0")
        .drop("_age")
        .withColumn("approx_ratio", safe_divide("total_rows", "approx_groups"))
    )


def frequent_values(table: Table, column: str, min_share: float = 0.01) -> DataFrame:
    """Return the values, including null, found in at least ``min_share`` of rows, cast to string.

    There are no false negatives, and no value below half that share is returned. The sketch's error
    bound is deterministic: less than ``min_share / 20`` of the row count.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    string_value = as_column(column).cast("string")
    sketch = F.call_function(
        "approx_top_k_accumulate", string_value, F.lit(max_items_tracked)
    )
    top_values = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        _partially_merge_sketches(table, sketch)
        .groupBy(F.lit("all"))
        .agg(top_values.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("key_value", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * (0.75 * min_share))
    )


def join_sketch(table: Table, keys: Keys) -> DataFrame:
    """Summarize a join key as a count sketch (Cormode and Garofalakis, VLDB 2005).

    Each key value adds +1 or -1 to one ``counter`` in every ``sketch_row``. ``row_count`` includes
    rows with a null key, so it sums to the table's row count within each sketch row.
    """
    keys = normalize_keys(keys)
    hashed_keys = as_dataframe(table).select(
        key_hash(keys).alias("_key"), any_null(keys).alias("_is_null")
    )
    hashes = F.array(
        *(
            F.xxhash64(F.lit(sketch_row), "_key")
            for sketch_row in range(JOIN_SKETCH_DEPTH)
        )
    )
    return (
        hashed_keys.select(
            "_is_null", F.posexplode(hashes).alias("sketch_row", "_hash")
        )
        .groupBy(
            "sketch_row", F.expr(f"int(pmod(_hash, {JOIN_SKETCH_WIDTH})) AS bucket")
        )
        .agg(
            F.expr(
                "sum(CASE WHEN _is_null THEN 0 WHEN _hash < 0 THEN -1 ELSE 1 END) AS counter"
            ),
            F.count("*").alias("row_count"),
        )
    )


def estimate_join_sizes(
    sketches: DataFrame, links: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per link with its inner join cardinality, estimated from the sketches alone.

    The standard error is under 0.8 percent of the geometric mean of the two self-join sizes.

    Args:
        sketches: Results of ``join_sketch``, identified by ``column_name``.
        links: Maps each link name to the ``column_name`` of its left and right sides.
    """
    spark = sketches.sparkSession
    link_structs = [
        F.struct(
            F.lit(link).alias("link"),
            F.lit(left).alias("_left"),
            F.lit(right).alias("_right"),
        )
        for link, (left, right) in links.items()
    ]
    bucket_counts = (
        sketches.select("*", F.inline(F.array(*link_structs)))
        .filter("column_name IN (_left, _right)")
        .groupBy("link", "sketch_row", "bucket")
        .agg(
            F.expr("sum(if(column_name = _left, row_count, 0)) AS left_rows"),
            F.expr("sum(if(column_name = _right, row_count, 0)) AS right_rows"),
            F.expr("double(sum(if(column_name = _left, counter, 0))) AS left_counter"),
            F.expr(
                "double(sum(if(column_name = _right, counter, 0))) AS right_counter"
            ),
        )
    )
    estimates = bucket_counts.groupBy("link", "sketch_row").agg(
        F.sum("left_rows").alias("left_rows"),
        F.sum("right_rows").alias("right_rows"),
        F.expr("sum(left_counter * right_counter) AS pairs"),
    )
    all_links = local_frame(spark, [{"link": link} for link in links], "link string")
    return (
        estimates.unionByName(all_links, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.zeroifnull(F.max("left_rows")).alias("left_rows"),
            F.zeroifnull(F.max("right_rows")).alias("right_rows"),
            F.expr("bigint(greatest(median(pairs), 0)) AS approx_inner_rows"),
        )
    )


def size_quantiles(
    sizes: DataFrame,
    by: Sequence[str],
    size: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each group's ``parent_count`` and approximate ``size`` quantiles as ``p<percentile>``.

    Each estimate is an observed size with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        size, [percentile / 100 for percentile in percentiles], accuracy
    )
    return sizes.groupBy(*map(as_column, by)).agg(
        F.count("*").alias("parent_count"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def in_key_sample(keys: Keys, fraction: float, seed: int = 0) -> Column:
    """Return a predicate that selects all rows for a sampled ``fraction`` of the non-null keys.

    Sampling depends only on the key and the seed, so separately sampled tables preserve their
    fanout when joined.
    """
    keys = normalize_keys(keys)
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *map(as_column, keys)), F.lit(_SAMPLING_STEPS)
    )
    return ~any_null(keys) & (hash_bucket < round(fraction * _SAMPLING_STEPS))


def discover_join_keys(
    candidates: Mapping[str, tuple[Table, Sequence[str]]],
) -> DataFrame:
    """Estimate containment and join fanout for each pair of columns from different tables.

    ``containment`` is the fraction of ``from_column``'s distinct values found in ``to_column``, and
    ``rows_per_value`` is the average number of rows per distinct value of ``to_column``.

    The first scan keeps the minimum and maximum hash in each bucket of each column. These form a
    uniform sample of its distinct values, and their spread estimates its cardinality. The second
    scan looks up the samples in every column, which stays accurate however much the columns differ
    in size. Both estimates have a standard error under 1 percent.

    Args:
        candidates: Maps each table name to the table and its candidate join columns.
    """
    candidate_columns = [
        (name, column)
        for name, (_, columns) in candidates.items()
        for column in columns
    ]
    hashes = union_all(
        as_dataframe(candidates[name][0])
        .filter(as_column(column).isNotNull())
        .select(
            F.lit(i).alias("id"),
            F.xxhash64(as_column(column).cast("string")).alias("hash"),
        )
        for i, (name, column) in enumerate(candidate_columns)
    )
    buckets = hashes.groupBy("id", F.pmod("hash", F.lit(SAMPLE_BUCKETS))).agg(
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
        F.count("*").alias("rows"),
    )
    buckets = materialize(buckets.select("id", "least", "greatest", "rows"))

    # Only hashes strictly between a bucket's min and max go unsampled. Extrapolate to that range
    # from the density in the rest of the hash space.
    unsampled_fraction = F.expr(
        f"sum(double(greatest) - double(least)) / pow(2, 64) / {SAMPLE_BUCKETS}"
    )
    sample_size = F.expr("sum(if(least = greatest, 1, 2))")
    profiles = buckets.groupBy("id").agg(
        sample_size.alias("sampled"),
        F.greatest(
            F.sum("rows") * (1 - unsampled_fraction) / sample_size, F.lit(1.0)
        ).alias("rows_per_value"),
    )

    sample = buckets.selectExpr("id", "explode(array(least, greatest)) AS hash")
    column_ids_by_hash = sample.groupBy("hash").agg(F.collect_set("id").alias("owners"))
    if len(candidate_columns) * 2 * SAMPLE_BUCKETS <= MAX_BROADCAST_SAMPLE_ROWS:
        matches = hashes.join(F.broadcast(column_ids_by_hash), "hash")
    else:
        matches = skew_aware_lookup(hashes, column_ids_by_hash, ["hash"], "inner")
    match_counts = (
        matches.selectExpr("explode(owners) AS from_id", "id AS to_id", "hash")
        .groupBy("from_id", "to_id")
        .agg(F.count_distinct("hash").alias("found"))
    )

    column_pairs = [
        {
            "from_id": i,
            "to_id": j,
            "from_column": ".".join(source),
            "to_column": ".".join(target),
        }
        for (i, source), (j, target) in itertools.permutations(
            enumerate(candidate_columns), 2
        )
        if source[0] != target[0]
    ]
    schema = "from_id int, to_id int, from_column string, to_column string"
    return (
        local_frame(hashes.sparkSession, column_pairs, schema)
        .join(match_counts, ["from_id", "to_id"], "left")
        .join(profiles.selectExpr("id AS from_id", "sampled"), "from_id", "left")
        .join(profiles.selectExpr("id AS to_id", "rows_per_value"), "to_id", "left")
        .select(
            "from_column",
            "to_column",
            safe_divide("found", "sampled").alias("containment"),
            F.zeroifnull("rows_per_value").alias("rows_per_value"),
        )
    )
