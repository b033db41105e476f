"""Tests for multi-file extracts on a filesystem accessible to Spark but not PyArrow."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from grainkeeper.jobs import discover_jobs, get_reference_sql
from grainkeeper.sources.extracts import Extracts, SchemaMismatch
from grainkeeper.streaming.runner import Sink
from tests.support import assert_matches_sql, assert_rows

JOBS = discover_jobs()
TEST_SCHEMAS = {"things": StructType().add("k", "long").add("v", "string")}

REMOTE_JOBS = [
    "backfill_audit_history",
    "approx_rolling_fanout",
    "build_account_cases",
    "build_and_test_marts",
    "build_users_no_duplicates",
    "build_account_case_comments",
    "clean_case_mart",
    "guarded_lookup_join",
    "build_account_cases_with_fix",
    "incremental_user_upsert",
    "incremental_case_rollup",
    "incremental_mart_refresh",
    "load_base_models",
    "publish_if_no_fanout",
    "quarantine_duplicate_cases",
    "repair_broken_links",
    "sample_whole_keys",
    "stage_row_counts",
    "stream_case_comment_join",
    "store_model_with_audit",
    "stream_drop_replays",
    "stream_case_rollup",
    "stream_join_growth",
]

# Deliberately invalid file contents, keyed by the expected error message.
SCHEMA_MISMATCH_CASES = {
    "v should be string but is missing": {"k": [2]},
    "k should be bigint but is string": {"k": ["2"], "v": ["b"]},
}


def hadoop_mount_path(spark, local_dir: Path) -> str:
    """Mount a directory in ViewFS and return a URI that only resolves via the Hadoop config."""
    mount_name = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_name}.link./in", local_dir.as_uri()
    )
    return f"viewfs://{mount_name}/in"


def write_parquet_file(data_dir: Path, filename: str, columns: dict[str, list]) -> None:
    path = data_dir / "things.parquet" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.fixture(scope="module")
def remote_untidy(spark, untidy, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("parts")
    for path in untidy.iterdir():
        table = pq.read_table(path)
        (data_dir / path.name).mkdir()
        pq.write_table(table[: len(table) // 2], data_dir / path.name / "0.parquet")
        pq.write_table(table[len(table) // 2 :], data_dir / path.name / "1.parquet")
    return hadoop_mount_path(spark, data_dir)


@pytest.mark.parametrize("name", REMOTE_JOBS)
def test_job_returns_same_rows_from_remote_store(spark, untidy, remote_untidy, name):
    result_df = JOBS[name](spark, remote_untidy)
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, sql, untidy)
    else:
        assert_rows(result_df, JOBS[name](spark, str(untidy)).collect())


@pytest.mark.parametrize("complaint", SCHEMA_MISMATCH_CASES)
def test_validates_every_file_and_revalidates_modified_files(
    spark, tmp_path, complaint
):
    remote_uri = hadoop_mount_path(spark, tmp_path)
    special_filename = "1 [a]{b}+%41.parquet"
    write_parquet_file(tmp_path, "0.parquet", {"k": [1], "v": ["a"]})
    write_parquet_file(tmp_path, special_filename, {"k": [2], "v": [""]})
    assert_rows(
        Extracts(spark, remote_uri, TEST_SCHEMAS)["things"], [(1, "a"), (2, "")]
    )
    write_parquet_file(tmp_path, special_filename, SCHEMA_MISMATCH_CASES[complaint])
    for read in (Extracts.__getitem__, Extracts.stream):
        with pytest.raises(SchemaMismatch, match=complaint):
            read(Extracts(spark, remote_uri, TEST_SCHEMAS), "things")


def test_reads_partition_column_from_path(spark, tmp_path):
    write_parquet_file(tmp_path, "v=a/0.parquet", {"k": [1]})
    write_parquet_file(tmp_path, "v=b/0.parquet", {"k": [2]})
    assert_rows(
        Extracts(spark, hadoop_mount_path(spark, tmp_path), TEST_SCHEMAS)["things"],
        [(1, "a"), (2, "b")],
    )


@pytest.mark.parametrize("stateful", [False, True])
@pytest.mark.parametrize("complaint", SCHEMA_MISMATCH_CASES)
def test_stream_fails_on_late_file_with_schema_mismatch(
    spark, warehouse, tmp_path, complaint, stateful
):
    write_parquet_file(tmp_path, "0.parquet", {"k": [1], "v": ["a"]})
    stream_df = Extracts(
        spark, hadoop_mount_path(spark, tmp_path), TEST_SCHEMAS
    ).stream("things")
    write_parquet_file(tmp_path, "1.parquet", SCHEMA_MISMATCH_CASES[complaint])
    sink = Sink(warehouse, "late_things")
    table = sink.table(stream_df)
    if stateful:
        query = sink.on_changes(stream_df.distinct(), table, table.append)
    else:
        query = sink.on_rows(stream_df, table.append)
    with pytest.raises(SchemaMismatch, match=complaint):
        sink.live(query, table.read).result()
    assert not table.commits()
