"""Built-in jobs for the support desk extracts.

A job is a function that takes a SparkSession and the extracts directory and returns a DataFrame.
Jobs with exact results have an unoptimized reference query in ``sql/<job>.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "marts",
    "checks",
    "reports",
    "joins",
    "causes",
    "repairs",
    "loads",
    "streams",
    "estimates",
    "identities",
    "learned",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if it has no SQL equivalent."""
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
