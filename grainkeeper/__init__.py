"""Detect, diagnose and repair duplicate rows caused by one-to-many joins.

The most commonly used functions are exported here. The rest are in ``operators``, ``workflows``,
``streaming`` and ``learning``.
"""

from grainkeeper.operators.checks import (
    check_base_growth,
    check_growth_many,
    check_join_growth,
    check_key_fanout,
    check_not_null,
    check_row_growth,
)
from grainkeeper.operators.dedup import keep_first, keep_latest
from grainkeeper.operators.diagnostics import (
    child_distribution,
    heavy_groups,
    id_fanout,
    key_fanout,
    row_counts,
    top_duplicate_ids,
    top_duplicate_keys,
)
from grainkeeper.operators.links import Link, forecast_join_size
from grainkeeper.operators.rollups import join_children, rollup_children
from grainkeeper.plans.chain import JoinChain
from grainkeeper.sources.extracts import Extracts
from grainkeeper.sources.warehouse import Warehouse
from grainkeeper.workflows.declared import CheckSpec, run_checks
from grainkeeper.workflows.publishing import (
    publish_passing,
    stage_counts,
    write_and_audit,
)
from grainkeeper.workflows.suites import (
    ModelSpec,
    analyze_models,
    growth_suite,
    growth_suite_details,
    key_fanout_many,
)

__all__ = [
    "CheckSpec",
    "Extracts",
    "JoinChain",
    "Link",
    "ModelSpec",
    "Warehouse",
    "analyze_models",
    "check_base_growth",
    "check_growth_many",
    "check_join_growth",
    "check_key_fanout",
    "check_not_null",
    "check_row_growth",
    "child_distribution",
    "forecast_join_size",
    "growth_suite",
    "growth_suite_details",
    "heavy_groups",
    "id_fanout",
    "join_children",
    "keep_first",
    "keep_latest",
    "key_fanout",
    "key_fanout_many",
    "publish_passing",
    "rollup_children",
    "row_counts",
    "run_checks",
    "stage_counts",
    "top_duplicate_ids",
    "top_duplicate_keys",
    "write_and_audit",
]
