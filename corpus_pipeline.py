"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. Its
output is checkpointed to shared storage before the next stage starts, so losing an executor never
triggers recomputation of earlier stages::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainkeeper.llm import jobs
from grainkeeper.llm.line_rules import apply_line_rules
from grainkeeper.llm.near_duplicates import drop_near_duplicates
from grainkeeper.llm.packing import pack_sequences
from grainkeeper.llm.site_quality import filter_by_quality
from grainkeeper.plans.frames import materialize, scratch
from grainkeeper.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or heavily stripped documents."""
    return apply_line_rules(docs).withColumn("n_chars", F.length("text").cast("long"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and site."""
    # Train on all labelled documents: those dropped by the rules are the best low-quality examples.
    training_dfs = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(
        docs, jobs.quality_classifier(*training_dfs), **jobs.SITE_COLUMNS
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight and shuffle the documents into shards."""
    return jobs.build_training_mixture(docs).rows(shard_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    sequences = pack_sequences(docs, jobs.load_training_tokenizer())
    return sequences.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
