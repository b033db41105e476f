"""Store a tokenized corpus as Parquet list columns, with document lookups and range reads.

A store is a directory with two tables. ``documents`` has one file per shard, sorted by ``doc_id``,
with each document's token ids and offsets within the shard. ``shards`` has one row per shard with
its global token offset. It is written last, so a store without it is incomplete.

Row groups and pages are kept small, and every column has a page index. Document ids and offsets are
sorted, so a filter on either prunes all but a few pages. Metadata-only queries read no token data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainkeeper.llm.tokenizing import TokenizerSpec
from grainkeeper.plans.frames import collect_aggregates
from grainkeeper.plans.shipping import ship_package

_DOCUMENT_SCHEMA = (
    "shard int, doc_id long, shard_start long, shard_end long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, documents long, tokens long, tokens_before long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings for a token store.

    Attributes:
        encoding: Encoding of the token ids. With ``dictionary``, the bit width depends only on the
            distinct ids in a row group; ``delta`` avoids reading a dictionary page. The other
            columns are always delta-encoded.
        row_group_bytes: Row group size, the granularity at which a file is split among readers.
        page_bytes: Page size. With ``page_rows``, sets the minimum a selective read must decode.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        tokenizer: TokenizerSpec,
        folder: str,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Tokenize the documents into a new directory, using one shuffle and one tokenizer pass.

        Every row is stored: null or empty texts as just the end id, long texts as one untruncated
        list. Null ids sort last, and rows with the same id are ordered by text hash. Other columns
        are dropped, and empty input produces an empty store. An existing store is never overwritten.
        """

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            shard_offset = 0
            for batch in batches:
                for row_slice, ids in tokenizer.encode(batch["text"]):
                    offsets = shard_offset + ids.offsets.to_numpy().astype(np.int64)
                    shard_offset = offsets[-1]
                    yield pa.record_batch(
                        {
                            "shard": np.full(len(ids), shard, np.int32),
                            "doc_id": batch["doc_id"][row_slice],
                            "shard_start": offsets[:-1],
                            "shard_end": offsets[1:],
                            "ids": ids,
                        }
                    )

        store = cls(documents.sparkSession, folder)
        ship_package(store.spark)
        texts = documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        # Use the source partition id as the final tiebreaker so duplicate rows can span shards.
        keyed = texts.select("*", F.xxhash64("text"), F.spark_partition_id())
        sort_keys = [F.asc_nulls_last("doc_id"), "content", "origin"]
        shards = keyed.toDF("doc_id", "text", "content", "origin").repartitionByRange(
            *sort_keys
        )
        tokenized = shards.sortWithinPartitions(*sort_keys).mapInArrow(
            tokenize, _DOCUMENT_SCHEMA
        )
        tokenized.write.options(**layout.writer_options()).parquet(
            f"{folder}/documents"
        )

        shard_sizes = store._documents().groupBy("shard")
        shard_sizes = shard_sizes.agg(
            F.count("*").alias("documents"), F.max("shard_end").alias("tokens")
        )
        tokens_before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shard_sizes.withColumn("tokens_before", tokens_before).write.parquet(
            f"{folder}/shards"
        )
        return store

    def shards(self) -> DataFrame:
        """Return each ``shard`` with its ``documents``, ``tokens`` and ``tokens_before`` counts."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def read(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start`` offset, ``n_tokens`` and ``ids``.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        return self._positioned(self._documents())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)`` in the schema of ``read``, trimming boundary rows."""
        tokens_before = F.col("tokens_before")
        tokens = F.col("tokens")
        overlapping = self.shards().filter(
            (tokens_before < end) & (tokens_before + tokens > start)
        )
        shard_position = F.struct("shard", "tokens_before")
        first, last = collect_aggregates(
            overlapping, first=F.min(shard_position), last=F.max(shard_position)
        )
        if first is None or end <= start:
            return self.read().limit(0)
        shard = F.col("shard")
        documents = self._documents().filter(
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (F.col("shard_end") > start - first.tokens_before)
            )
            & ((shard < last.shard) | (F.col("shard_start") < end - last.tokens_before))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._positioned(documents).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{self.folder}/documents"
        )

    def _positioned(self, documents: DataFrame) -> DataFrame:
        return documents.join(
            self.shards().select("shard", "tokens_before"), "shard"
        ).select(
            "doc_id",
            (F.col("tokens_before") + F.col("shard_start")).alias("start"),
            (F.col("shard_end") - F.col("shard_start")).alias("n_tokens"),
            "ids",
        )
