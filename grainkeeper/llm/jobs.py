"""Predefined corpus jobs. Each takes a Spark session and a folder of corpus tables."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainkeeper.llm.line_rules import evaluate_line_rules
from grainkeeper.llm.minhash import MinHash
from grainkeeper.llm.mixing import Mixture, assign_cyclic_weights
from grainkeeper.llm.near_duplicates import find_near_duplicates
from grainkeeper.llm.packing import TOKEN_ID_BYTES, pack_sequences
from grainkeeper.llm.site_quality import score_quality
from grainkeeper.llm.text_classifier import TextClassifier
from grainkeeper.llm.token_store import TokenStore
from grainkeeper.llm.tokenizing import TokenizerSpec
from grainkeeper.llm.url_rules import (
    ALLOW,
    BLOCK,
    evaluate_url_rules,
    create_rule_table,
)
from grainkeeper.llm.warc import RESPONSE, WarcArchive
from grainkeeper.plans.frames import materialize
from grainkeeper.plans.skew import skew_aware_lookup
from grainkeeper.session import new_folder

# URL filter rules for the crawl, as (action, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Documents have no URL, so use the source as the host and the language as the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_tokenizer() -> TokenizerSpec:
    """Load the tokenizer and end token ID used to build training sequences."""
    return TokenizerSpec.load("byte_bpe_50k.json", end_id=1)


def quality_classifier(documents: DataFrame, labels: DataFrame) -> TextClassifier:
    """Fit a classifier that identifies high-quality, non-toxic training documents."""
    targets = labels.selectExpr(
        "doc_id", "quality = 1 AS well_written", "toxic != 1 AS civil"
    )
    return TextClassifier.fit(documents, targets)


def build_training_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture matching the corpus word count, using each source at most three times."""
    return Mixture.plan(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Report which URL rule applies to each page and whether the page is allowed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return evaluate_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def check_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, per-source boilerplate and whether it is kept."""
    return evaluate_line_rules(read_table(spark, folder, "documents")).drop("row_key")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each document's probability of high quality from its text and site statistics."""
    documents = read_table(spark, folder, "documents")
    classifier = quality_classifier(documents, read_table(spark, folder, "labels"))
    return score_quality(documents, classifier, **SITE_COLUMNS).drop("row_key")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 80 percent."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicates(documents, MinHash(shingle_words=4)).drop("row_key")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back and report each record."""
    archive = WarcArchive.write(
        read_table(spark, folder, "pages"), new_folder(spark, "archives")
    )
    with_sizes = archive.records().withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    records = materialize(with_sizes.drop("payload", "url", "record_id"))
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = records.filter(F.col("record_type") == RESPONSE).select(
        "response_id", *payload_columns
    )
    resolved = skew_aware_lookup(
        records.drop(*payload_columns), responses.distinct(), ["response_id"]
    )
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources by weight and report the number of words sampled from each document."""
    return build_training_mixture(read_table(spark, folder, "documents")).report()


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store token IDs, then read them back and report each document's position and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_pylist())
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    tokenizer = TokenizerSpec.load("word_bpe_49k.json", end_id=2)
    documents = read_table(spark, folder, "documents")
    stored_tokens = TokenStore.write(
        documents, tokenizer, new_folder(spark, "tokens")
    ).read()
    return stored_tokens.mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report each segment with its checksum."""

    def with_checksum(segment: Column) -> Column:
        start_byte = segment["offset"] * TOKEN_ID_BYTES + 1
        num_bytes = segment["length"] * TOKEN_ID_BYTES
        ids = F.substring("token_ids", start_byte.cast("int"), num_bytes.cast("int"))
        return segment.withField("ids_crc32", F.crc32(ids))

    sequences = pack_sequences(
        read_table(spark, folder, "documents"), load_training_tokenizer()
    )
    segments = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
