"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` is a prefix of
``com.example.www.``. Keys sharing a prefix form an interval, and these intervals are either nested
or disjoint. A sweep-line pass over URLs and rules in key order, with a stack of open intervals,
therefore finds every rule host that matches a URL. A second pass matches those hosts' paths.

Neither side is broadcast, so the blocklist can be any size. Both passes are range-partitioned on
distinct keys to avoid skew, so a host with many of the URLs or rules is spread across many tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainkeeper.functions.columns import as_column
from grainkeeper.llm.rows import PassthroughFrame
from grainkeeper.plans.frames import (
    Store,
    local_frame,
    materialize,
    collect_aggregates,
    scratch,
    union_all,
)
from grainkeeper.plans.ranges import KeyRanges
from grainkeeper.plans.sizes import prevent_oversized_broadcast
from grainkeeper.plans.skew import skew_aware_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix bounds all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``evaluate_url_rules`` from a short list of (verdict, host, path)."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return local_frame(spark, rows, "verdict string, host string, path string")


def url_host(url: str | Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing ASCII only."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence; ties go to the longer host, then to the blocking rule.

    A null URL or one without ``://`` has an empty host and path, and gets the default verdict like
    any other unmatched URL. Every input row is returned exactly once, including duplicates, and
    output columns replace input columns of the same name. Either table may be empty.

    Args:
        rules: ``host``, ``path`` (null matches any path) and ``verdict``. A rule is ignored if it
            has no host, has a verdict other than ``allow`` or ``block``, or can never match.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default is {ALLOW!r} or {BLOCK!r}, not {default!r}")
    passthrough = PassthroughFrame(pages, host=url_host(url), path=url_path(url))
    with scratch(pages.sparkSession) as store:
        host_paths = store(passthrough.rows.select("host", "path").distinct())
        best_matches = materialize(
            _find_best_matching_rules(host_paths, store(_normalize_rules(rules)), store)
        )
    return passthrough.restore(
        skew_aware_lookup(
            passthrough.rows,
            prevent_oversized_broadcast(best_matches),
            ["host", "path"],
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", F.lit(default)),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Return the pages allowed by ``evaluate_url_rules``, with their columns unchanged."""
    passthrough = PassthroughFrame(pages, url=as_column(url))
    evaluated = evaluate_url_rules(passthrough.rows, rules, default=default)
    return passthrough.restore(evaluated.filter(F.col("verdict") == ALLOW))


def _extract_url_part(url: str | Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(as_column(url), _HOST_PATH_PATTERN, group), F.lit("")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by ``host_key`` and ``path``, adding a ``rule`` that sorts by precedence."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & ~path.rlike("[?#]")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    grouped = rules.filter(is_valid).groupBy(host.alias("host"), path.alias("path"))
    name = F.concat("host", "path")
    rule = F.struct(
        F.length(name).alias("length"),
        F.length("host").alias("host_length"),
        name.alias("name"),
        "verdict",
    )
    return grouped.agg(verdict.alias("verdict")).select(
        _reversed_host_key("host").alias("host_key"), "path", rule.alias("rule")
    )


def _find_best_matching_rules(
    host_paths: DataFrame, rules: DataFrame, store: Store
) -> DataFrame:
    """Return the highest-precedence ``rule`` for each distinct ``host`` and ``path`` with a match."""
    slash, question_mark = F.lit("/"), F.lit("?")
    host_probes = host_paths.withColumn(
        "key", F.concat(_reversed_host_key("host"), slash, "path")
    )
    host_prefixes = rules.selectExpr(
        "host_key AS prefix", "host_key AS value"
    ).distinct()
    host_matches = _match_prefixes(host_probes, host_prefixes, store).selectExpr(
        "host", "path", "explode(stack) AS above"
    )

    # Append the host to keep keys distinct when many subdomains share the same path.
    key = F.concat("above", slash, "path", question_mark, "host")
    path_prefixes = rules.select(F.concat("host_key", slash, "path"), "rule").toDF(
        "prefix", "value"
    )
    path_matches = _match_prefixes(
        store(host_matches).withColumn("key", key), path_prefixes, store
    ).filter("size(stack) > 0")
    return path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("rule")
    )


def _match_prefixes(probes: DataFrame, prefixes: DataFrame, store: Store) -> DataFrame:
    """Add a ``stack`` column with the values of all prefixes of each probe's ``key``, shortest first."""
    position = F.col("key").cast("binary")
    start = F.col("prefix").cast("binary")
    end = F.concat(start, F.lit(_UPPER_BOUND_SENTINEL))
    keys = probes.select("key").union(prefixes.select("prefix"))
    ranges = KeyRanges.of(keys, position)

    # Replicate each interval to every range it overlaps so ranges can be processed independently.
    range_index = F.explode(F.sequence(ranges.index(start), ranges.index(end))).alias(
        "range"
    )
    events = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
        "position", "step"
    )
    range_window = Window.partitionBy("range").orderBy(
        "position", F.desc_nulls_last("step")
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    interval_events = prefixes.select("*", range_index).select("*", events)
    open_events = store(
        interval_events.withColumn("depth", F.sum("step").over(running_window)).filter(
            "step = 1"
        )
    )

    # Forward-fill the last interval opened at each depth, then keep those that still contain the key.
    depths = range(
        1, (collect_aggregates(open_events, depth=F.max("depth")).depth or 1) + 1
    )
    intervals_by_depth = (
        F.when(F.col("depth") == depth, F.struct("prefix", "value")) for depth in depths
    )
    stack_slots = F.array(
        *(
            F.last(interval, ignorenulls=True).over(running_window)
            for interval in intervals_by_depth
        )
    )
    open_intervals = F.filter(
        "places", lambda interval: F.col("key").startswith(interval["prefix"])
    )
    probe_events = probes.withColumns(
        {"range": ranges.index(position), "position": position}
    )
    with_stack = union_all([open_events, probe_events], pad=True).withColumn(
        "places", stack_slots
    )
    return with_stack.filter("step IS NULL").select(
        *probes.columns, open_intervals["value"].alias("stack")
    )
