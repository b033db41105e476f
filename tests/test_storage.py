"""Tests for extracts, stored tables and the warehouse."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainkeeper.jobs import marts
from grainkeeper.plans.frames import materialize, scratch
from grainkeeper.session import run_concurrently, shared_folder
from grainkeeper.sources import tables
from grainkeeper.sources.extracts import Extracts, SchemaMismatch
from grainkeeper.sources.warehouse import Warehouse
from tests.support import assert_rows, create_df
from tests.untidy_desk import generate_dirty_tables, write_tables


def pairs(spark, *rows):
    return create_df(spark, "k int, v string", rows)


@pytest.mark.parametrize(
    ("declared", "complaint"),
    [
        ("k int, w string", "w should be string but is missing"),
        ("k bigint", "k should be bigint"),
    ],
)
def test_extract_must_match_declared_schema(spark, tmp_path, declared, complaint):
    pairs(spark, (1, "a")).write.parquet(str(tmp_path / "things.parquet"))
    extracts = Extracts(spark, tmp_path, {"things": StructType.fromDDL(declared)})
    with pytest.raises(SchemaMismatch, match=complaint):
        extracts["things"]
    with pytest.raises(SchemaMismatch, match=complaint):
        extracts.stream("things")


@pytest.mark.parametrize("damage", ["missing", "mistyped"])
def test_schema_mismatch_in_any_file_aborts_load(spark, warehouse, tmp_path, damage):
    source_dir = write_tables(tmp_path / "whole", generate_dirty_tables())
    split_dir = tmp_path / "in parts"
    for path in source_dir.iterdir():
        (split_dir / path.name).mkdir(parents=True)
        for index, batch in enumerate(pq.read_table(path).to_batches(40)):
            pq.write_table(pa.table(batch), split_dir / path.name / f"{index}.parquet")
    assert all(
        Extracts(spark, split_dir)[path.stem].columns for path in source_dir.iterdir()
    )

    # Deliberately give one file an invalid schema.
    path = split_dir / "crm_cases.parquet" / "1.parquet"
    table = pq.read_table(path).drop_columns("case_id")
    pq.write_table(
        table if damage == "missing" else table.append_column("case_id", [[1] * 40]),
        path,
    )
    with pytest.raises(SchemaMismatch, match=r"1\.parquet .* case_id should be string"):
        marts.load_base_models(spark, split_dir)
    assert not Path(warehouse.root).exists()


def test_extract_ignores_extra_columns(spark, tmp_path):
    pairs(spark, (1, "a")).write.parquet(str(tmp_path / "things.parquet"))
    extracts = Extracts(spark, tmp_path, {"things": StructType.fromDDL("v string")})
    assert extracts["things"].collect() == [("a",)]


def test_store_replaces_model_and_preserves_earlier_snapshot(spark, warehouse):
    snapshot_df = warehouse.store("replaced", pairs(spark, (1, "a")))
    assert spark.table("replaced").collect() == [(1, "a")]
    warehouse.store("replaced", spark.table("replaced").withColumn("v", F.lit("b")))
    assert spark.table("replaced").collect() == [(1, "b")]
    warehouse.store("replaced", pairs(spark, (2, "c")).drop("k"))
    assert (
        spark.table("replaced").collect()
        == warehouse.table("replaced").read().collect()
    )
    assert spark.table("replaced").collect() == [("c",)]
    assert snapshot_df.collect() == [(1, "a")]


def test_failed_write_leaves_model_unchanged(spark, warehouse):
    warehouse.store("sturdy", spark.range(2))
    failing_df = spark.range(100).selectExpr("if(id < 99, id, raise_error('x')) AS id")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.store("sturdy", failing_df)
    assert (
        spark.table("sturdy").count() == warehouse.table("sturdy").read().count() == 2
    )


def test_store_does_not_overwrite_table_created_outside_library(spark, warehouse):
    spark.range(3).write.saveAsTable("foreign_table")
    with pytest.raises(ValueError, match="not published by this library"):
        warehouse.store("foreign_table", spark.range(1))
    assert spark.table("foreign_table").count() == 3


@pytest.mark.parametrize("name", ["../up", "a.b", "", "_hidden"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        warehouse.table(name)


def test_append_is_idempotent_and_uncommitted_rows_are_not_visible(spark, warehouse):
    table = warehouse.table("log", pairs(spark).schema)
    assert table.read().isEmpty()
    uncommitted = table.stage(pairs(spark, (0, "abandoned")))
    for batch_id in (1, 2, 2):
        table.append(pairs(spark, (batch_id, "a")), batch_id)
    assert_rows(table.read(), [(1, "a"), (2, "a")])
    assert_rows(table.read(before=2), [(1, "a")])
    assert_rows(table.read_batch(2), [(2, "a")])
    assert table.unused_folders() == [f"{table.path}/{uncommitted.folder}"]


def test_upsert_replaces_by_key_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table = warehouse.table("keyed", keys=["k"])
    expected = {}
    for batch_id, changed_keys in enumerate(
        [[1, None], [2, None], [], [1, 3], [None, 3], [3]]
    ):
        updates = dict.fromkeys(changed_keys, f"batch {batch_id}")
        table.upsert(pairs(spark, *updates.items()), batch_id)
        expected |= updates
        assert_rows(table.read(), expected.items())
    assert len(table.unused_folders()) == 4
    assert_rows(
        table.read_matching(pairs(spark, (None, ""), (9, ""))), [(None, "batch 4")]
    )
    with pytest.raises(ValueError, match="with its keys"):
        warehouse.table("keyed").read()
    with pytest.raises(ValueError, match="use upsert"):
        table.append(pairs(spark))


def test_warehouse_defaults_to_per_run_path_in_shared_folder(spark):
    first = Warehouse.of(spark)
    second = Warehouse.of(spark)
    assert first.root != second.root
    assert Path(first.root).is_relative_to(shared_folder(spark))


def test_cluster_requires_shared_folder_config():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_cluster_warns_without_warehouse_config(caplog):
    """Resuming needs a configured warehouse; otherwise runs warn and use only the shared folder."""
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=sc)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Warehouse.of(cluster_session)

    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    first = Warehouse.of(cluster_session)
    second = Warehouse.of(cluster_session)
    assert first.root != second.root
    for warehouse, warning in zip((first, second), caplog.messages, strict=True):
        assert warehouse.trial and warehouse.root.startswith(
            "hdfs:///shared/grainkeeper/runs/"
        )
        assert warehouse.root in warning and "spark.grainkeeper.warehouse" in warning

    cluster_session.conf["spark.grainkeeper.warehouse"] = "hdfs:///kept"
    configured = Warehouse.of(cluster_session)
    assert (configured.root, configured.trial, len(caplog.messages)) == (
        "hdfs:///kept",
        None,
        2,
    )


def test_scratch_cleans_up_only_its_own_files(spark):
    with scratch(spark) as store:
        temp_df = store(spark.range(3))
        materialized_df = materialize(temp_df)
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in temp_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_run_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), range(12)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "caller") for n in range(12)]
