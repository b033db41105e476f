"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from grainkeeper.plans.frames import local_frame
from grainkeeper.sources.schemas import SCHEMAS


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return local_frame(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def write_extract(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write rows as one Parquet file with an extract's declared schema."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else sorted(result, key=_sort_key)
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that column names, types and rows match those of a DuckDB query on the extracts."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = df.toArrow()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Count rows read from files within the block. Call the yielded function after it exits."""
    context = spark.sparkContext._jsc.sc()
    status_store = context.statusStore()
    stage_ids = []

    def run_marker_stage() -> int:
        spark.sparkContext.parallelize([], 1)._jrdd.count()
        context.listenerBus().waitUntilEmpty()
        return status_store.jobsList(None).head().stageIds().head()

    def get_input_record_count(stage_id: int) -> int:
        try:
            return status_store.lastStageAttempt(stage_id).inputRecords()
        except Py4JJavaError as error:
            # Spark evicts skipped stages from the status store first, then the oldest stages.
            # If an older stage is still retained, the missing stage never ran.
            assert "No stage with id" in str(error) and status_store.lastStageAttempt(
                first_stage_id
            )
            return 0

    first_stage_id = run_marker_stage()
    yield lambda: sum(map(get_input_record_count, stage_ids))
    stage_ids.extend(range(first_stage_id + 1, run_marker_stage()))
