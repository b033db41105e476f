"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are deduplicated first. Sets whose signatures match on a band
share an LSH bucket and become candidates. A candidate pair's signatures are compared in batches
until the posterior rules it out, and the remaining pairs are verified on their full shingle sets.

Buckets are neither expanded into all pairs nor truncated:

1. The most representative member (the pivot) is compared with every other member. Members that end
   up in one connected component need no further comparison, so a bucket of near duplicates is
   resolved in linear time.
2. Unresolved members, such as heavily edited copies or unrelated texts that quote the same passage,
   are paired using exact prefix and positional filtering. Two similar sets must share one of their
   rarest shingles, early enough for the rest to reach the threshold (Xiao, Wang, Lin and Yu,
   WWW 2008).

Skewed buckets, pivots and shingles are used as keys only in partial aggregations and in joins that
adaptive query execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainkeeper.llm.minhash import SKETCH_TYPE, MinHash
from grainkeeper.llm.rows import PassthroughFrame, row_key
from grainkeeper.llm.words import text_udf
from grainkeeper.operators.clusters import connected_components
from grainkeeper.plans.frames import Store, materialize, scratch
from grainkeeper.plans.sizes import repartition_small_scan

EDGES_PER_CHUNK = 500_000


def find_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Assign each document to its connected component in the similarity graph.

    Returns one row per input row with ``row_key``, ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id in the component) and ``kept`` (true for the document with that id).

    Null or blank texts have no shingles and match nothing. Long texts are not truncated. The
    similarity threshold is inclusive. Null ids sort last, ties on id are broken by text hash, and
    duplicate rows all get the same result. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = documents.sparkSession
    texts = documents.select(row_key().alias("row_key"), "text")
    sketch = text_udf(spark, method.sketch, SKETCH_TYPE)("text").alias("sketch")
    node_id = F.monotonically_increasing_id().alias("node")
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    with scratch(spark) as store:
        sketched = repartition_small_scan(texts).select("row_key", sketch)
        sketches = store(sketched.select(node_id, "row_key", "sketch.*"))
        by_digest = sketches.dropna(subset="digest").groupBy("digest")
        unique_sets = store(
            by_digest.agg(F.min("node").alias("node"), F.min(sort_key).alias("first"))
        )
        groups = _cluster_similar_documents(
            sketches.join(unique_sets, "node", "left_semi"), texts, method, store
        )

        canonical_docs = (
            unique_sets.join(groups, "node")
            .groupBy("leader")
            .agg(F.min("first").alias("winner"))
        )
        assignments = unique_sets.join(
            groups.join(store(canonical_docs), "leader"), "node", "left"
        ).drop("node")
        canonical_key = F.coalesce("winner.row_key", "first.row_key", "row_key")
        result = sketches.join(assignments, "digest", "left").select(
            "row_key",
            "row_key.doc_id",
            F.col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == F.col("row_key")).alias("kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with its columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    canonical_keys = (
        find_near_duplicates(documents, method)
        .filter("kept")
        .select("row_key")
        .distinct()
    )
    passthrough = PassthroughFrame(documents, row_key=row_key())
    return passthrough.restore(
        passthrough.rows.dropDuplicates(["row_key"]).join(canonical_keys, "row_key")
    )


def _cluster_similar_documents(
    sketches: DataFrame, texts: DataFrame, method: MinHash, store: Store
) -> DataFrame:
    """Map each ``node`` (a distinct shingle set) that has a match to its component's ``leader``."""
    bucket_entries = sketches.select(F.explode("buckets").alias("bucket"), "node")
    shared_buckets = store(bucket_entries.groupBy("bucket").count().filter("count > 1"))
    members = store(bucket_entries.join(shared_buckets, "bucket"))

    # The more similar a copy is to the original, the more large buckets it appears in.
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    candidates = texts.join(
        sketches.join(centrality, "node"), "row_key"
    ).dropDuplicates(["row_key"])
    candidates = store(
        candidates.select("node", "company", "size", "signature", "text")
    )

    by_bucket = members.join(candidates.select("node", "company"), "node").groupBy(
        "bucket"
    )
    pivots = store(
        by_bucket.agg(F.max(F.struct("company", "node"))["node"].alias("pivot"))
    )
    non_pivots = members.join(pivots, "bucket").filter("node != pivot")
    pivot_edges = store(
        _verified(non_pivots.selectExpr("pivot AS a", "node AS b"), candidates, method)
    )
    groups = connected_components(pivot_edges, EDGES_PER_CHUNK)

    unresolved = _find_unresolved_nodes(
        non_pivots.filter("count > 2"), groups, store
    ).join(candidates, "node")
    extra_edges = _verified(
        _prefix_filter_pairs(unresolved, method, store), candidates, method
    )
    return connected_components(store(extra_edges.union(groups)), EDGES_PER_CHUNK)


def _find_unresolved_nodes(
    members: DataFrame, groups: DataFrame, store: Store
) -> DataFrame:
    """Return each ``node`` in a bucket that spans multiple components, with its ``leader``.

    ``outsider`` is true if the node is outside the largest component of at least one of its
    buckets, so every pair that may still need an edge includes an ``outsider``.
    """
    labeled = members.join(groups, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    # Materialize so the steps below don't inherit the partitioning of members, which would put a
    # skewed bucket in a single task.
    labeled = store(labeled.select("bucket", "node", "leader"))
    largest_component = F.max(F.struct("count", "leader"))["leader"].alias("largest")
    by_bucket = labeled.groupBy("bucket", "leader").count().groupBy("bucket")
    mixed_buckets = store(
        by_bucket.agg(largest_component, F.count("*").alias("groups")).filter(
            "groups > 1"
        )
    )
    is_outsider = F.bool_or(F.col("leader") != F.col("largest")).alias("outsider")
    by_node = labeled.join(mixed_buckets, "bucket").groupBy("node")
    return by_node.agg(F.min("leader").alias("leader"), is_outsider)


def _prefix_filter_pairs(nodes: DataFrame, method: MinHash, store: Store) -> DataFrame:
    """Pair each ``outsider`` with candidates from other components, with no false negatives.

    Each set's shingles are considered from rarest to most frequent. The overlap of two sets is at
    most the smaller of their ``remaining`` counts at the first shingle they share. Shingles that
    occur in exactly the same sets, such as those of one passage, form a single ``phrase`` and are
    joined only once.
    """

    def can_meet_threshold(overlap: Column, other_size: Column) -> Column:
        return 100 * overlap >= method.threshold_percent * (
            F.col("size") + other_size - overlap
        )

    shingles_udf = text_udf(nodes.sparkSession, method.shingles, "array<long>")
    node_cols = ["node", "leader", "size", "outsider"]
    shingle_sets = store(
        nodes.select(*node_cols, shingles_udf("text").alias("shingles"))
    )
    shingles = shingle_sets.select(*node_cols, F.explode("shingles").alias("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("phrase"),
        F.min("size").alias("smallest"),
        (F.min("leader") < F.max("leader")).alias("crosses_groups"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "phrase")
    ranked = shingles.join(
        store(shingle_stats.filter("crosses_groups")), "shingle"
    ).select(
        "*",
        F.row_number().over(frequency_window).alias("remaining"),
        F.lead("phrase")
        .over(frequency_window)
        .eqNullSafe(F.col("phrase"))
        .alias("goes_on"),
    )
    in_prefix = can_meet_threshold(
        F.col("remaining"), F.greatest("smallest", "remaining")
    )
    prefixes = ranked.filter(~F.col("goes_on") & in_prefix).select(
        "phrase", "remaining", *node_cols
    )
    prefixes = store(prefixes)
    matches = prefixes.filter("outsider").join(
        prefixes.select("phrase", F.struct("*").alias("other")), "phrase"
    )
    pairs = matches.filter(
        "leader != other.leader AND (NOT other.outsider OR node < other.node)"
    )
    positional_filter = can_meet_threshold(
        F.least("remaining", "other.remaining"), F.col("other.size")
    )
    return pairs.filter(positional_filter).selectExpr("node AS a", "other.node AS b")


def _verified(pairs: DataFrame, candidates: DataFrame, method: MinHash) -> DataFrame:
    """Return the pairs that pass the signature check and then the exact similarity check."""
    pairs = pairs.distinct()
    for column, predicate in {
        "signature": method.may_be_similar,
        "text": method.are_similar,
    }.items():
        # Join on the potentially skewed side last, when row sizes reflect the work they require.
        for side in ("b", "a"):
            pairs = pairs.join(
                candidates.select("node", column).toDF(side, f"of_{side}"), side
            )
        predicate_udf = text_udf(pairs.sparkSession, predicate, "boolean")
        pairs = pairs.filter(predicate_udf("of_a", "of_b")).select("a", "b")
    return pairs
