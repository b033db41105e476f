"""Recommend repairs that address the causes of a model's fanout."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from grainkeeper.functions.columns import quote_identifiers
from grainkeeper.functions.numbers import percent
from grainkeeper.operators.checks import DEFAULT_MAX_RATIO
from grainkeeper.operators.diagnostics import key_fanout
from grainkeeper.plans.chain import JoinChain
from grainkeeper.plans.frames import local_frame
from grainkeeper.session import run_concurrently

_REPORT = (
    "model_name string, step int, repair string, target string, advice string,"
    " surplus_rows bigint, surplus_rows_removed bigint,"
    " ratio_before double, ratio_after double, passes_after boolean"
)


class Source(NamedTuple):
    """The record identifier and deduplicated records of a table in a join chain.

    Attributes:
        record_id: The column that identifies a record.
        current: One row per record, with only the join columns and any of the model's key columns.
    """

    record_id: str
    current: DataFrame


class RepairGoal(NamedTuple):
    """A model and the fanout check it should pass."""

    chain: JoinChain
    keys: Sequence[str]
    max_ratio: float = DEFAULT_MAX_RATIO


class _Trial(NamedTuple):
    """A candidate repair and the model after applying it and all preceding repairs."""

    repair: str
    target: str
    advice: str
    chain: JoinChain
    keys: Sequence[str]


def recommend_repairs(
    goals: Mapping[str, RepairGoal], sources: Mapping[str, Source]
) -> DataFrame:
    """Return one row per repair needed for each model to pass, in the order to apply them.

    Candidate repairs are applied cumulatively and measured with exact counts: first rolling up
    child tables, then deduplicating the tables on the join path to the key, and finally extending
    the key. A repair is listed only if the model still fails without it and it reduces the
    model's ``surplus_rows``, so a passing model produces no rows.

    Args:
        sources: A ``Source`` for each table in the join chains, keyed by its name in the chain.
    """
    spark = SparkSession.active()
    trials = {
        name: list(_generate_trials(goal.chain, goal.keys, sources))
        for name, goal in goals.items()
    }
    audits = iter(_audit_trials(spark, list(itertools.chain(*trials.values()))))

    report = []
    for name, model_trials in trials.items():
        results = [next(audits) for _ in model_trials]
        surplus = [result.total_rows - result.distinct_groups for result in results]
        passes = [result.fanout_ratio <= goals[name].max_ratio for result in results]
        effective_indices = [
            i for i in range(1, len(model_trials)) if surplus[i] < surplus[i - 1]
        ]
        required_indices = [i for i in effective_indices if not passes[i - 1]]
        report += [
            {
                "model_name": name,
                "step": step,
                "repair": model_trials[i].repair,
                "target": model_trials[i].target,
                "advice": model_trials[i].advice,
                "surplus_rows": surplus[0],
                "surplus_rows_removed": surplus[i - 1] - surplus[i],
                "ratio_before": results[i - 1].fanout_ratio,
                "ratio_after": results[i].fanout_ratio,
                "passes_after": passes[i],
            }
            for step, i in enumerate(required_indices, 1)
        ]
    percent_removed = percent("surplus_rows_removed", "surplus_rows")
    return local_frame(spark, report, _REPORT).withColumn(
        "percent_of_surplus", percent_removed
    )


def _generate_trials(
    chain: JoinChain, keys: Sequence[str], sources: Mapping[str, Source]
) -> Iterator[_Trial]:
    """Yield the baseline model, then one trial for each cumulative repair."""

    def build_dedup_trial(name: str, repaired_chain: JoinChain) -> _Trial:
        advice = f"Keep only the latest row per {sources[name].record_id} of {name}"
        return _Trial("deduplicate_source", name, advice, repaired_chain, keys)

    yield _Trial("none", "", "", chain, keys)

    # A table off the key's join path no longer affects any count once it is unique per join key.
    key_path = {step for key in keys for step in chain.path_to(chain.position_of(key))}
    for position in sorted(set(range(len(chain.members))) - key_path, reverse=True):
        member, chain = chain.members[position], chain.without(position)
        if member.keys == (sources[member.name].record_id,):
            yield build_dedup_trial(member.name, chain)
        else:
            advice = (
                f"Aggregate {member.name} to one row per {'/'.join(member.keys)} first"
            )
            yield _Trial("roll_up_child", member.name, advice, chain, keys)

    for position, member in reversed(list(enumerate(chain.members))):
        chain = chain.with_table(position, sources[member.name].current)
        yield build_dedup_trial(member.name, chain)

    root_id = sources[chain.members[0].name].record_id
    if root_id not in keys:
        advice = (
            f"Add {root_id} to the key: rows padded by the outer join share a null key"
        )
        yield _Trial("extend_key", root_id, advice, chain, [root_id, *keys])


def _audit_trials(spark: SparkSession, trials: Sequence[_Trial]) -> list[Row]:
    """Return the ``key_fanout`` of each trial, evaluating equivalent trials only once."""

    def compute_fingerprint(trial: _Trial) -> tuple:
        members = trial.chain.members
        key_columns = {*trial.keys, *(key for member in members for key in member.keys)}
        tables = [
            m.table.select(*quote_identifiers(sorted(key_columns & {*m.table.columns})))
            for m in members
        ]
        joins = [(member.name, member.keys, member.parent) for member in members]
        return (*trial.keys, *joins, *(table.semanticHash() for table in tables))

    fingerprints = [compute_fingerprint(trial) for trial in trials]
    unique_trials = dict(zip(fingerprints, trials))
    results = run_concurrently(
        spark,
        lambda trial: key_fanout(trial.chain, trial.keys).first(),
        unique_trials.values(),
    )
    results_by_fingerprint = dict(zip(unique_trials, results))
    return [results_by_fingerprint[fingerprint] for fingerprint in fingerprints]
