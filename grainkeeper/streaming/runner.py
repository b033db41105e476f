"""Run streaming queries with exactly-once writes to stored tables."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grainkeeper.sources.footers import SchemaMismatch, with_schema_validation
from grainkeeper.sources.tables import StoredTable
from grainkeeper.sources.warehouse import Warehouse

# Without a watermark, state grows with key cardinality, so store it on disk instead of the heap.
# Values already set on the session take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its output table.

    Attributes:
        read: Returns the table as of the last completed micro-batch, and makes that snapshot
            available to ``spark.table`` under the job's name.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        try:
            self.query.awaitTermination()
        except StreamingQueryException as error:
            if error_match := re.search(
                rf"{SchemaMismatch.__name__}: (.+)", str(error)
            ):
                raise SchemaMismatch(error_match[1]) from error
            raise
        return self.read()


@dataclass(frozen=True)
class Sink:
    """The output tables, checkpoint location and trigger of a streaming job.

    Attributes:
        name: The name of the job's main table, also used as the prefix for its other tables.
        every: A trigger interval such as ``"1 minute"``. If omitted, the job processes all
            available data and stops.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None

    def table(
        self, df: DataFrame, keys: list[str] | None = None, part: str = ""
    ) -> StoredTable:
        """Open the job's main table, or ``<name>_<part>``, with the schema of ``df``."""
        name = f"{self.name}_{part}" if part else self.name
        return self.warehouse.table(name, df.schema, keys or ())

    def live(self, query: StreamingQuery, read: Callable[[], DataFrame]) -> LiveTable:
        """Wrap a running query and its output reader in a ``LiveTable``."""
        return LiveTable(query, lambda: self.warehouse.show(self.name, read()))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with the state store defaults.

        The query copies the session config on start, so the config can be restored afterwards.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{self.warehouse.table(self.name).path}/_progress"
        writer = writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)
        conf = self.warehouse.spark.conf
        with _query_start_lock:
            unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
            for key in unset_keys:
                conf.set(key, STATE_SETTINGS[key])
            try:
                return writer.start()
            finally:
                for key in unset_keys:
                    conf.unset(key)

    def on_rows(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch of a stateless stream to ``handler``, which must be idempotent."""
        return self._start(
            stream.writeStream.foreachBatch(with_schema_validation(stream, handler))
        )

    def on_changes(
        self,
        stateful_df: DataFrame,
        table: StoredTable,
        handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass the rows updated by each micro-batch to ``handler``, which writes to ``table``.

        ``handler`` must evaluate the batch exactly once, because doing so updates the state store.
        """

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in table.batches():
                batch_df.write.format("noop").mode("append").save()
            else:
                handler(batch_df, batch_id)

        writer = stateful_df.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(with_schema_validation(stateful_df, process_batch_once))
        )
