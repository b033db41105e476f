"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "row_key",
        "size",
        "node",
        "kept",
        "host",
        "shard",
        "order",
        "key",
        "content",
        "good",
    ),
    *("_carried_0", "removed_lines", "ids", "marks", "a.b"),
)


def random_text(seed: int | str, num_words: int = 80) -> str:
    """Generate one line of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty/blank/long text, and duplicate IDs and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\v\f", None),
        (4, "one", "b"),
        (5, "Grüße \u00a0 世界 😀 \x1c \x00 e\u0301 " + random_text(5), None),
        (6, "\n".join(random_text(f"long {line}", 100) for line in range(900)), "b"),
        (7, "x" * 70_000, "b"),
        (None, random_text("no id"), "a"),
        (None, None, None),
        (8, random_text(8), "a"),
        (8, random_text(8), "a"),
        (9, random_text("one text"), "a"),
        (9, random_text("another text"), "b"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) rows, adding columns with colliding names."""
    return with_colliding_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def verify_and_collect_documents(result: DataFrame) -> Counter:
    """Assert that passthrough columns are unchanged, and count each (doc_id, text, source) row."""
    assert result.columns == ["doc_id", "text", "source", *COLLIDING_COLUMN_NAMES]
    rows = result.collect()
    assert all(row[3:] == COLLIDING_COLUMN_NAMES for row in rows)
    return Counter(row[:3] for row in rows)


def stored_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        data_dir / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row[column] for column in columns) for row in rows]
