"""Parquet tables with atomic, idempotent writes.

Each write goes to its own directory and is committed by an empty marker file that references it.
Interrupted writes are never visible, a replayed batch is stored only once, and nothing is ever
overwritten, renamed or deleted. Only one application may write to a table at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.plans.frames import empty_frame, union_all, write_and_read
from grainkeeper.sources.files import create_marker, list_names

# Commit kinds: a full snapshot, appended rows, or rows upserted by key.
FULL, APPEND, UPSERT = "full", "append", "upsert"

# Maximum number of upserts merged on read before the table is compacted into a full snapshot.
MAX_PENDING_UPSERTS = 16


class StagedWrite(NamedTuple):
    """Rows that have been written but not yet committed."""

    folder: str
    rows: DataFrame


class Commit(NamedTuple):
    """A committed write, as encoded in its marker file name."""

    version: int
    batch: int | None
    kind: str
    folder: str

    @classmethod
    def parse(cls, marker: str) -> Commit:
        version, batch, kind, folder = marker.split("_")
        return cls(int(version), int(batch) if batch else None, kind, folder)

    @property
    def marker(self) -> str:
        batch = "" if self.batch is None else self.batch
        return f"{self.version:010d}_{batch}_{self.kind}_{self.folder}"


class StoredTable:
    """A Parquet table stored in a directory with a commit log.

    Write methods take an optional ``batch`` id, such as a load or micro-batch id, and are no-ops
    if that batch is already committed.

    Args:
        schema: The table schema. If provided, a table with no commits reads as empty.
        keys: The primary key columns, for a table maintained with ``upsert``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._commit_lock = threading.Lock()
        self._written: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the commits, oldest first. The table's single writer can use its cached list."""
        commits_dir = f"{self.path}/_commits"
        return self._written or [
            Commit.parse(marker) for marker in list_names(self.spark, commits_dir)
        ]

    def batches(self) -> set[int]:
        """Return the committed batch ids."""
        return {commit.batch for commit in self.commits()} - {None}

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. If ``before`` is given, read its state prior to that batch."""
        commits = self._live_commits(before)
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been stored in {self.path}")
            return empty_frame(self.spark, self.schema)
        base_df = self._scan([commit for commit in commits if commit.kind != UPSERT])
        upserts = [commit for commit in commits if commit.kind == UPSERT]
        return self._merged(base_df, upserts) if upserts else base_df

    def read_matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows of a keyed table whose key appears in ``df``."""
        self._require_keys()
        return self._by_key(self.read(before), df, "left_semi")

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write ``df`` to a new directory that is invisible to readers until committed."""
        folder = uuid.uuid4().hex
        return StagedWrite(folder, write_and_read(df, f"{self.path}/{folder}"))

    def commit(
        self, staged: StagedWrite, kind: str = FULL, batch: int | None = None
    ) -> None:
        """Atomically commit a staged write."""
        with self._commit_lock:
            history, self._written = self.commits(), []
            commit = Commit(
                history[-1].version + 1 if history else 1, batch, kind, staged.folder
            )
            create_marker(self.spark, f"{self.path}/_commits/{commit.marker}")
            self._written = [*history, commit]
        self.schema = staged.rows.schema

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        if batch not in self.batches():
            self.commit(self.stage(df), FULL, batch)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError(f"{self.path} is unique on {self.keys}; use upsert")
        if batch not in self.batches():
            self.commit(self.stage(df), APPEND, batch)

    def upsert(
        self,
        df: DataFrame,
        batch: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Insert or update rows by key, writing only those rows. ``df`` must have one row per key.

        Args:
            check: Validation callback that receives the merged table before the commit. If it
                raises, the table is left unchanged.
        """
        self._require_keys()
        if batch in self.batches():
            return
        live_commits = self._live_commits()
        staged = self.stage(df)
        if check:
            unchanged = (
                [self._by_key(self.read(), staged.rows, "left_anti")]
                if live_commits
                else []
            )
            check(union_all([*unchanged, staged.rows]))
        self.commit(staged, UPSERT if live_commits else FULL, batch)
        if len(live_commits) >= MAX_PENDING_UPSERTS:
            self.commit(self.stage(self.read()), FULL, batch)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(
            [next(commit for commit in self.commits() if commit.batch == batch)]
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which can be deleted when no job is running."""
        live_folders = {commit.folder for commit in self._live_commits()}
        names = list_names(self.spark, self.path)
        return [
            f"{self.path}/{n}"
            for n in names
            if n not in live_folders and not n.startswith("_")
        ]

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the latest full snapshot commit and the commits after it."""
        live_commits: list[Commit] = []
        for commit in self.commits():
            if None not in (before, commit.batch) and commit.batch >= before:
                break
            live_commits = [commit] if commit.kind == FULL else [*live_commits, commit]
        return live_commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*(f"{self.path}/{commit.folder}" for commit in commits))

    def _merged(self, rows: DataFrame, upserts: Sequence[Commit]) -> DataFrame:
        """Merge upserts into the base rows, which are not shuffled while the upserts are small."""
        self._require_keys()
        versions = union_all(
            self._scan([commit]).withColumn("_version", F.lit(commit.version))
            for commit in upserts
        )
        latest_row = F.max_by(
            F.struct(*quote_identifiers(rows.columns)), "_version"
        ).alias("_newest")
        updates = (
            versions.groupBy(*quote_identifiers(self.keys))
            .agg(latest_row)
            .select("_newest.*")
        )
        return self._by_key(rows, versions, "left_anti").unionByName(updates)

    def _by_key(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join ``rows`` to ``other`` on the key columns, using null-safe equality."""
        aliases = [f"_key_{i}" for i in range(len(self.keys))]
        other_keys = (
            other.select(*quote_identifiers(self.keys)).toDF(*aliases).distinct()
        )
        key_pairs = zip(self.keys, aliases)
        return rows.join(
            other_keys, [as_column(k).eqNullSafe(F.col(a)) for k, a in key_pairs], how
        )

    def _require_keys(self) -> None:
        if not self.keys:
            raise ValueError(
                f"Open {self.path} with its keys: it is kept current by upserts"
            )


class PartitionedTable:
    """An append-only table partitioned by an integer column.

    Data is partitioned by column value and then by write, so a read lists and opens only the
    requested partitions, regardless of the number of writes.

    Args:
        log: The table that provides the schema and the commit log.
    """

    def __init__(self, log: StoredTable, column: str) -> None:
        self.log = log
        self.column = column
        self.path = f"{log.path}/_partitions"

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch of rows unless it is already committed."""
        if batch not in self.log.batches():
            staged = StagedWrite(uuid.uuid4().hex, df)
            output_df = df.hint("rebalance", self.column).withColumn(
                "_write", F.lit(staged.folder)
            )
            output_df.write.mode("append").partitionBy(self.column, "_write").parquet(
                self.path
            )
            self.log.commit(staged, APPEND, batch)

    def read(self, partition_values: Collection[int], batches: range) -> DataFrame:
        """Read the rows that ``batches`` wrote to the given partitions."""
        spark, schema = self.log.spark, self.log.schema
        committed_writes = {
            f"_write={c.folder}" for c in self.log.commits() if c.batch in batches
        }
        partition_paths = (
            f"{self.path}/{self.column}={value}" for value in sorted(partition_values)
        )
        folders = [
            f"{p}/{name}"
            for p in partition_paths
            for name in list_names(spark, p)
            if name in committed_writes
        ]
        if not folders:
            return empty_frame(spark, schema)
        reader = spark.read.schema(StructType(list(schema)).add("_write", "string"))
        return reader.option("basePath", self.path).parquet(*folders).drop("_write")
