"""Storage for job output tables and checkpoints."""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainkeeper.functions.columns import quote_identifier
from grainkeeper.session import is_local, new_folder
from grainkeeper.sources.tables import StagedWrite, StoredTable

log = logging.getLogger(__name__)

WAREHOUSE_SETTING = "spark.grainkeeper.warehouse"

# Identifies catalog tables created by this library, whose location it can safely change.
_CATALOG_COMMENT = "Published by grainkeeper"

_entry_locks: dict[str, threading.Lock] = {}


class Warehouse:
    """A folder of stored tables, with published models registered in the session catalog.

    Args:
        trial: The run ID, if the folder was created for a single trial run.
    """

    def __init__(
        self, spark: SparkSession, root: str, trial: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.trial = trial

    @classmethod
    def of(cls, spark: SparkSession) -> Warehouse:
        """The warehouse that the session names in ``spark.grainkeeper.warehouse``.

        A job resumes from what it finds there. Without the setting, every run is a trial that
        starts from nothing, in a new folder under ``spark.checkpoint.dir``: a fixed default would
        let it resume from a run on other extracts. On a cluster, a warning names that folder.
        """
        if root := spark.conf.get(WAREHOUSE_SETTING, None):
            return cls(spark, root)
        root = new_folder(spark, "runs")
        if not is_local(spark):
            log.warning(
                "Starting from nothing in %s; set %s to resume", root, WAREHOUSE_SETTING
            )
        return cls(spark, root, trial=root[-8:])

    def table(
        self, name: str, schema: StructType | None = None, keys: Sequence[str] = ()
    ) -> StoredTable:
        """Open a stored table, which need not exist yet."""
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"A table's name takes letters, digits and underscores, not {name!r}"
            )
        return StoredTable(self.spark, f"{self.root}/{name}", schema, keys)

    def catalog_name(self, name: str) -> str:
        """Return a model's database-qualified name, which temporary views cannot shadow."""
        return f"{quote_identifier(self.spark.catalog.currentDatabase())}.{quote_identifier(name)}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish a model, replacing any earlier version. Returns the stored rows."""
        return self.publish(name, self.table(name).stage(df))

    def publish(self, name: str, staged: StagedWrite) -> DataFrame:
        """Commit a staged write, expose it as ``spark.table(name)`` and return its rows."""
        table = self.table(name)
        full_name = self.catalog_name(name)
        with _entry_locks.setdefault(full_name, threading.Lock()):
            old_schema = self._listed_schema(full_name)
            table.commit(staged)
            self._point(
                full_name,
                f"{table.path}/{staged.folder}",
                staged.rows.schema,
                old_schema,
            )
        return staged.rows

    def published(self, name: str) -> DataFrame | None:
        """Return the currently published version of a model from any run, or None if absent."""
        full_name = self.catalog_name(name)
        return (
            self.spark.table(full_name)
            if self.spark.catalog.tableExists(full_name)
            else None
        )

    def show(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as a temporary view and return it.

        This exposes a table spanning multiple writes as ``spark.table(name)`` without copying data.
        """
        df.createOrReplaceTempView(name)
        return df

    def _listed_schema(self, full_name: str) -> StructType | None:
        """Return the catalog table's schema, if it exists. Raise if this library doesn't own it."""
        catalog = self.spark.catalog
        if not catalog.tableExists(full_name):
            return None
        metadata = catalog.getTable(full_name)
        if metadata.description != _CATALOG_COMMENT or metadata.tableType != "EXTERNAL":
            raise ValueError(
                f"{full_name} exists and was not published by this library"
            )
        return self.spark.table(full_name).schema

    def _point(
        self,
        full_name: str,
        path: str,
        schema: StructType,
        old_schema: StructType | None,
    ) -> None:
        """Point a catalog table at ``path``. It is external, so dropping it deletes no data."""
        if (
            old_schema is not None
            and old_schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION :path", {"path": path}
            )
            return
        if old_schema is not None:
            self.spark.sql(f"DROP TABLE {full_name}")
        self.spark.catalog.createTable(
            full_name, path, "parquet", schema, _CATALOG_COMMENT
        )
