"""Score document quality with hierarchical empirical Bayes, using text evidence and site priors.

Quality is correlated within a site, so classifier probabilities are summed per path and per host,
and each level is shrunk towards its parent: a path towards its host, a host towards the corpus.
Shrinkage strength is also estimated from the corpus, by comparing between-site variance with
sampling variance. Sites with more documents therefore carry more weight. The resulting prior is
combined with each document's own evidence.

Scoring reads the texts once and never shuffles them. All sums use partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import key_hash
from grainkeeper.llm.rows import PassthroughFrame, row_key
from grainkeeper.llm.text_classifier import TextClassifier, log_odds
from grainkeeper.plans.frames import materialize, collect_aggregates, scratch
from grainkeeper.plans.sizes import repartition_small_scan
from grainkeeper.plans.skew import skew_aware_lookup

# Bounds on the strength of the parent level's prior, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Clamp site priors to [1 - p, p] so that strong text evidence can always outweigh them.
MAX_SITE_PROBABILITY = 0.99


@dataclass(frozen=True)
class Priors:
    """The corpus-wide rate of good documents, and the prior strengths as pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, host_stats: DataFrame, fallback_rate: float) -> Priors:
        """Fit the priors by the method of moments, as in a nested analysis of variance."""
        totals = collect_aggregates(
            host_stats,
            hosts=F.count("*"),
            paths=F.sum("paths"),
            documents=F.sum("host_documents"),
            good=F.sum("host_good"),
            host_fit=F.expr("sum(host_good * host_good / host_documents)"),
            path_fit=F.sum("path_fit"),
            host_squares=F.expr("sum(host_documents * host_documents)"),
            path_squares=F.expr("sum(path_squares / host_documents)"),
        )
        if not totals.hosts:
            return cls(fallback_rate, MAX_STRENGTH, MAX_STRENGTH)
        count = totals.documents
        rate = totals.good / totals.documents
        residual_dof = count - totals.paths
        residual_var = (
            max(totals.good - totals.path_fit, 0) / residual_dof
            if residual_dof
            else rate * (1 - rate)
        )

        def estimate_strength(
            sum_of_squares: float, dof: int, effective_count: float
        ) -> float:
            excess = sum_of_squares - residual_var * dof
            if dof == 0 or excess <= 0:
                return MAX_STRENGTH
            return min(
                max(residual_var * effective_count / excess, MIN_STRENGTH), MAX_STRENGTH
            )

        ss_between_hosts = totals.host_fit - rate * totals.good
        ss_between_paths = totals.path_fit - totals.host_fit
        return cls(
            rate,
            estimate_strength(
                ss_between_hosts, totals.hosts - 1, count - totals.host_squares / count
            ),
            estimate_strength(
                ss_between_paths,
                totals.paths - totals.hosts,
                count - totals.path_squares,
            ),
        )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: str | Column,
    path: str | Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each document is good, and flag those to keep.

    Returns one row per input row with ``row_key``, ``doc_id``, ``text_quality`` (from the text
    alone), the ``host_rate`` and ``path_rate`` of good documents, the posterior ``quality``, and
    ``kept`` (true if ``quality`` meets the threshold). The rates are leave-one-out estimates, which
    avoids counting a document's own evidence twice.

    Texts that are null or have no words get quality 0 and are excluded from site statistics. Null
    hosts and paths are treated as regular values, and null ids are allowed. Duplicate rows are each
    counted and get the same result. Long texts are not truncated, other columns are ignored, and
    empty input produces empty output.

    Args:
        host: The site, such as ``url_host("url")``.
        path: The section within the site, such as the first segment of the URL path.
    """
    spark = documents.sparkSession
    evidence = F.col("evidence")
    scored = repartition_small_scan(documents).select(
        row_key(host, path).alias("row_key"),
        key_hash([host]).alias("host"),
        key_hash([host, path]).alias("site"),
        classifier.evidence(spark, "text").alias("evidence"),
    )
    text_quality = _log_odds_to_probability(evidence + log_odds(classifier.base_rate))
    with scratch(spark) as store:
        scores = store(scored)
        path_stats = store(
            _aggregate_by_path(scores.filter(evidence.isNotNull()), text_quality)
        )
        host_stats = store(_aggregate_by_host(path_stats))
        priors = Priors.estimate(host_stats, classifier.base_rate)
        site_stats = store(
            skew_aware_lookup(
                path_stats,
                host_stats.select("host", "host_documents", "host_good"),
                ["host"],
            )
        )

        def shrink_rate(level: str, prior: Column, strength: float) -> Column:
            other_count = F.zeroifnull(
                f"{level}_documents"
            ) - evidence.isNotNull().cast("int")
            other_quality_sum = F.zeroifnull(f"{level}_good") - text_quality
            return (other_quality_sum + strength * prior) / (other_count + strength)

        host_rate = shrink_rate("host", F.lit(priors.rate), priors.host_strength)
        path_rate = shrink_rate("path", host_rate, priors.path_strength)
        max_prior = F.lit(MAX_SITE_PROBABILITY)
        prior = F.greatest(1 - max_prior, F.least(path_rate, max_prior))
        quality = _log_odds_to_probability(evidence + F.ln(prior / (1 - prior)))
        result = skew_aware_lookup(scores, site_stats.drop("host"), ["site"]).select(
            "row_key",
            "row_key.doc_id",
            text_quality.alias("text_quality"),
            host_rate.alias("host_rate"),
            path_rate.alias("path_rate"),
            quality.alias("quality"),
            (quality >= threshold).alias("kept"),
        )
        return materialize(result)


def filter_by_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: str | Column,
    path: str | Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as ``kept``, with columns unchanged."""
    scores = score_quality(documents, classifier, host, path, threshold)
    rejected_keys = scores.filter("NOT kept").select("row_key").distinct()
    passthrough = PassthroughFrame(documents, row_key=row_key(host, path))
    return passthrough.restore(
        passthrough.rows.join(rejected_keys, "row_key", "left_anti")
    )


def _log_odds_to_probability(logit: Column) -> Column:
    """Convert log odds to a probability, returning 0 for null."""
    return F.zeroifnull(1 / (1 + F.exp(-logit)))


def _aggregate_by_path(scores: DataFrame, probability: Column) -> DataFrame:
    return scores.groupBy("host", "site").agg(
        F.count("*").cast("double").alias("path_documents"),
        F.sum(probability).alias("path_good"),
    )


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    return path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum("path_documents").alias("host_documents"),
        F.sum("path_good").alias("host_good"),
        F.expr("sum(path_good * path_good / path_documents)").alias("path_fit"),
        F.expr("sum(path_documents * path_documents)").alias("path_squares"),
    )
