"""Pack documents into training sequences using Sum-of-Squares online bin packing.

A document first fills as many whole bins as it can. Its remainder goes to the fill level that
minimizes the sum of squared counts of partially filled bins per level (Csirik, Johnson, Kenyon,
Orlin, Shor and Weber, JACM 2006). This keeps gaps of many different sizes available, so later
documents tend to fill a bin exactly. Each task packs its own partition as a stream, so no shuffle
is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainkeeper.llm.tokenizing import TokenizerSpec
from grainkeeper.plans.shipping import ship_package
from grainkeeper.plans.sizes import has_deterministic_order

TOKEN_ID_BYTES = 4
SEQUENCES_PER_BATCH = 256
SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, padding long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_BYTES

    def part(self, begin: int, end: int) -> DocumentChunk:
        ids = self.ids[begin * TOKEN_ID_BYTES : end * TOKEN_ID_BYTES]
        return DocumentChunk(self.doc_id, self.doc_tokens, self.start + begin, ids)


@dataclass
class SequenceBin:
    """A bin that accumulates document chunks for one training sequence."""

    pieces: list[DocumentChunk] = field(default_factory=list)
    level: int = 0

    def add(self, chunk: DocumentChunk) -> SequenceBin:
        self.pieces.append(chunk)
        self.level += chunk.length
        return self

    def give_up(self, max_tokens: int) -> DocumentChunk:
        """Remove and return up to ``max_tokens`` tokens from the end of the last chunk."""
        chunk = self.pieces.pop()
        self.level -= chunk.length
        split_at = max(chunk.length - max_tokens, 0)
        if split_at:
            self.add(chunk.part(0, split_at))
        return chunk.part(split_at, chunk.length)


class OpenBins:
    """Partially filled bins, indexed and counted by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.size = 0
        self._at_level: list[list[SequenceBin]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the best fill level for ``length`` tokens (highest on ties), or 0 for a new bin."""
        exact_fit_level = self.capacity - length
        if exact_fit_level == 0:
            return 0
        # Incrementing a count n adds 2n + 1 to the sum of squares, and decrementing it
        # subtracts 2n - 1. Empty and full bins are not counted.
        levels = self.counts[: exact_fit_level + 1].nonzero()[0][::-1]
        if not len(levels):
            return 0
        cost_deltas = 2 * (self.counts[levels + length] - self.counts[levels] + 1)
        cost_deltas[0] -= levels[0] == exact_fit_level
        best_idx = cost_deltas.argmin()
        return (
            int(levels[best_idx])
            if cost_deltas[best_idx] <= 2 * self.counts[length] + 1
            else 0
        )

    def place(self, chunk: DocumentChunk) -> SequenceBin | None:
        """Add a chunk to the bin chosen by Sum-of-Squares, and return the bin if it is now full."""
        level = self.best_level(chunk.length)
        seq_bin = self._at_level[level].pop() if level else SequenceBin()
        if level:
            self.counts[level] -= 1
            self.size -= 1
        if seq_bin.add(chunk).level == self.capacity:
            return seq_bin
        self._at_level[seq_bin.level].append(seq_bin)
        self.counts[seq_bin.level] += 1
        self.size += 1
        return None

    def closed(self, max_padding: int) -> Iterator[SequenceBin]:
        """Flush all bins, splitting the emptiest to fill gaps larger than ``max_padding`` tokens."""
        bins = [
            seq_bin for level_bins in reversed(self._at_level) for seq_bin in level_bins
        ]
        for seq_bin in bins:
            while (
                self.capacity - seq_bin.level > max_padding and bins[-1] is not seq_bin
            ):
                seq_bin.add(bins[-1].give_up(self.capacity - seq_bin.level))
                if not bins[-1].pieces:
                    bins.pop()
            yield seq_bin


def pack_bins(
    documents: Iterable[DocumentChunk], capacity: int, max_padding: int, max_open: int
) -> Iterator[SequenceBin]:
    """Pack a stream of whole documents, keeping at most ``max_open`` bins open at a time."""
    open_bins = OpenBins(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_bin := open_bins.place(document.part(start, start + capacity)):
                yield full_bin
        if open_bins.size >= max_open:
            yield from open_bins.closed(max_padding)
            open_bins = OpenBins(capacity)
    yield from open_bins.closed(max_padding)


def pack_sequences(
    documents: DataFrame,
    tokenizer: TokenizerSpec,
    capacity: int = 2048,
    *,
    pad_id: int = 0,
    max_padding: int = 32,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize all documents and pack every token into exactly one sequence.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, ``padding``, the padded
    ``token_ids`` as little-endian unsigned 32-bit integers, and chunk metadata in ``pieces``. A
    sequence is padded to ``capacity`` unless its length is a power of two, in which case it can be
    batched as is.

    Each row is treated as a separate document, even if its id is null or duplicated, as in an
    upsampled mixture. A null or empty text produces only the EOS token, and a long text spans
    multiple sequences. Other columns are ignored, and empty input produces empty output. File input
    is packed in scan order; other input is sorted within partitions so that task retries are
    deterministic.

    Args:
        max_padding: When bins are flushed, larger gaps are filled by splitting the emptiest bins.
            If set to ``capacity``, only documents longer than a sequence are split.
        max_open: Number of open bins at which a task flushes them all.
    """
    if capacity < 1 or max_open < 1 or max_padding < 0:
        raise ValueError(
            "capacity and max_open must be positive, and max_padding not negative"
        )
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    pad_bytes = pad_id.to_bytes(TOKEN_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_bins(
            _tokenize_batches(batches, tokenizer), capacity, max_padding, max_open
        )
        indexed_bins = enumerate(bins, TaskContext.get().partitionId() << 32)
        rows = (
            _build_sequence_row(seq_id, seq_bin, capacity, pad_bytes)
            for seq_id, seq_bin in indexed_bins
        )
        while batch := list(islice(rows, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not has_deterministic_order(texts):
        texts = texts.sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id")
    return texts.toDF("doc_id", "text").mapInArrow(pack_partition, schema)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerSpec
) -> Iterator[DocumentChunk]:
    for batch in batches:
        for rows, token_lists in tokenizer.encode(batch["text"]):
            ids = token_lists.values.to_numpy().astype("<u4")
            offsets = token_lists.offsets.to_pylist()
            for doc_id, start, end in zip(
                batch["doc_id"][rows].to_pylist(), offsets, offsets[1:]
            ):
                yield DocumentChunk(doc_id, end - start, 0, ids[start:end].tobytes())


def _build_sequence_row(
    sequence_id: int, seq_bin: SequenceBin, capacity: int, pad_bytes: bytes
) -> dict:
    padding = 0 if seq_bin.level.bit_count() == 1 else capacity - seq_bin.level
    chunk_metadata, offset = [], 0
    for chunk in seq_bin.pieces:
        chunk_metadata.append(
            (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, offset)
        )
        offset += chunk.length
    return {
        "sequence_id": sequence_id,
        "n_tokens": seq_bin.level,
        "padding": padding,
        "token_ids": b"".join(chunk.ids for chunk in seq_bin.pieces)
        + pad_bytes * padding,
        "pieces": chunk_metadata,
    }
