"""Classify the quality of training text using shape features and indicator words.

A good text meets several criteria, such as being well written and non-toxic. Low-quality and toxic
texts have little in common, so each criterion has its own logistic regression model, and the
predicted probabilities are multiplied.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers
from grainkeeper.llm.words import WordBatch, byte_lookup_table, to_list_array, text_udf
from grainkeeper.plans.frames import Store, collect_aggregates, scratch
from grainkeeper.plans.sizes import repartition_small_scan

MAX_TRAINING_ROWS = 20_000
MAX_INDICATOR_WORDS = 384
# Critical value of the G-test at a significance level of about 0.001.
MIN_G_STATISTIC = 10.8
# Word prefixes of these lengths are also terms, so rare forms of a stem share a feature.
STEM_BYTES = (4, 6)
# Term frequency at which a word feature saturates. A single mention in a long text has little weight.
WORD_RATE_SATURATION = 1 / 200
# Low-quality texts are outliers, so each shape feature also gets tail indicators at these quantiles.
STEP_QUANTILES = (0.01, 0.02, 0.05, 0.1, 0.9, 0.95, 0.98, 0.99)
# L2 penalties (precisions of the normal priors). Words have already passed feature selection, and
# the pooled word feature is regularized least so that rare words borrow strength from the others.
SHAPE_PENALTY = 3.0
WORD_PENALTY = 0.1
POOLED_PENALTY = 0.02

_SEPARATORS = byte_lookup_table((string.whitespace + string.punctuation).encode())
_SYMBOLS = byte_lookup_table(
    bytes(set(string.punctuation.encode()) - set(b".,;:'\"()-?"))
)
_NUM_SHAPE_FEATURES = 11
_TERMS_PER_WORD = 1 + len(STEM_BYTES)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text quality classifier whose size is independent of the corpus size.

    Attributes:
        base_rate: The prior probability that a text is good, estimated from the labels.
    """

    base_rate: float
    merits: tuple[_CriterionModel, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_words: int = MAX_INDICATOR_WORDS,
    ) -> TextClassifier:
        """Train on the full texts of a deterministic sample of the labelled documents.

        Null labels and ids are ignored. Conflicting labels for the same id or for identical texts
        resolve to bad. With no labelled documents, the model gives no evidence for any text.

        Args:
            labels: ``doc_id`` and one boolean column per criterion that a good text must meet.
            max_rows: Maximum number of training documents. Only their features, a few hundred
                numbers each, are collected to the driver, one criterion at a time.
            max_words: Maximum number of indicator words per criterion, ranked by how significantly
                they are associated with failing it.
        """
        label_columns = labels.drop("doc_id").columns
        if not label_columns:
            raise ValueError("The labels need a column for at least one merit")
        names = [f"merit_{i}" for i in range(len(label_columns))]
        labels = labels.select("doc_id", *quote_identifiers(label_columns)).toDF(
            "doc_id", *names
        )
        with scratch(documents.sparkSession) as store:
            sample = repartition_small_scan(
                store(_sample_labelled_texts(documents, labels, max_rows, store))
            )
            training_dfs = (
                sample.select("content", "text", F.col(name).alias("good"))
                for name in names
            )
            models = tuple(
                _CriterionModel.fit(df, len(names), max_words) for df in training_dfs
            )
        return cls(math.prod(model.rate for model in models), models)

    def evidence(self, spark: SparkSession, text: str | Column) -> Column:
        """Return a text's log odds of being good minus the prior log odds; null if it has no words."""

        def score(texts: pa.Array) -> pa.Array:
            batch = _BatchFeatures(texts)
            log_prob = sum(model.log_chance(batch) for model in self.merits)
            logits = log_prob - np.log(
                np.maximum(-np.expm1(log_prob), np.finfo(float).tiny)
            )
            return pa.array(
                logits - log_odds(self.base_rate), mask=batch.words.counts == 0
            )

        return text_udf(spark, score, "double")(text)


def log_odds(probability: float) -> float:
    """Return the logit of a probability strictly between 0 and 1."""
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class _CriterionModel:
    """Logistic regression for one criterion. ``rate`` is the smoothed fraction of good labels."""

    rate: float
    telltales: np.ndarray
    scaling: _FeatureScaler
    weights: np.ndarray

    @classmethod
    def fit(
        cls, sample: DataFrame, num_criteria: int, max_words: int
    ) -> _CriterionModel:
        sample = sample.dropna(subset="good")
        num_rows, num_good = collect_aggregates(
            sample, rows=F.count("*"), good=F.count_if("good")
        )
        indicator_hashes = _select_indicator_words(
            sample, num_good, num_rows - num_good, max_words
        )
        matrix, is_good = _collect_training_data(sample, indicator_hashes)
        scaler = _FeatureScaler.of(matrix)
        design = scaler.design(matrix)
        penalties = np.full(design.shape[1], SHAPE_PENALTY)
        penalties[: len(indicator_hashes)] = penalties[-1] = WORD_PENALTY
        penalties[len(indicator_hashes)] = POOLED_PENALTY
        # Smooth towards good so that no text is rejected when none of the criteria have labels.
        rate = (num_good + 2 * num_criteria) / (num_rows + 2 * num_criteria + 1)
        return cls(
            rate,
            indicator_hashes,
            scaler,
            _fit_logistic_regression(design, is_good, log_odds(rate), penalties),
        )

    def log_chance(self, batch: _BatchFeatures) -> np.ndarray:
        evidence = self.scaling.design(batch.features(self.telltales)) @ self.weights
        return -np.logaddexp(0, -log_odds(self.rate) - evidence)


class _BatchFeatures:
    """Features of a batch of texts, computed once and shared by all criterion models."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = WordBatch(texts, fold_case=True, separators=_SEPARATORS)

    @cached_property
    def terms(self) -> np.ndarray:
        """A flat array of each word's hash followed by the hashes of its stems."""
        stems = [~self.words.stem_hashes(size) for size in STEM_BYTES]
        return np.column_stack([self.words.hashes, *stems]).ravel()

    @cached_property
    def shapes(self) -> np.ndarray:
        """Shape features, one row per text: length, lexical diversity and character frequencies."""
        words = self.words
        data = words.data
        word_counts = np.maximum(words.counts, 1)
        byte_counts = np.maximum(np.diff(words.offsets), 1)
        char_masks = [data - ord("A") < 26, data - ord("0") < 10, _SYMBOLS.take(data)]
        columns = [
            np.log1p(words.counts),
            np.log1p(words.total(words.lengths) / word_counts),
            words.total(words.lengths <= 3) / word_counts,
            np.diff(words.gram_sets(1)[1]) / word_counts,
            np.diff(words.gram_sets(3)[1]) / np.maximum(words.counts - 2, 1),
            *(np.sqrt(words.count_bytes(mask) / byte_counts) for mask in char_masks),
            *(
                np.sqrt(words.count_bytes(data == byte) / byte_counts)
                for byte in b".,\n"
            ),
        ]
        return np.column_stack(columns)

    def features(self, indicator_hashes: np.ndarray) -> np.ndarray:
        """Return one row per text: shape features, each indicator word's rate and the pooled rate."""
        # Prefilter on the leading hash bits, which rules out most words far faster than a search.
        words = self.words
        terms = self.terms
        prefix_filter = np.zeros(1 << 16, bool)
        prefix_filter[indicator_hashes >> 48] = True
        candidates = np.flatnonzero(prefix_filter.take((terms >> 48).view(np.int64)))
        hits = candidates[np.isin(terms[candidates], indicator_hashes)]
        word_indices = hits // _TERMS_PER_WORD
        num_texts = len(words.counts)
        term_counts = np.zeros((num_texts, len(indicator_hashes)))
        np.add.at(
            term_counts,
            (
                words.owners[word_indices],
                np.searchsorted(indicator_hashes, terms[hits]),
            ),
            1,
        )
        saturation = np.maximum(words.counts, 1)[:, None] * WORD_RATE_SATURATION
        # A single hit may be noise even in a short text, so the pooled rate excludes the first one.
        extra_hits = (
            np.bincount(words.owners[np.unique(word_indices)], minlength=num_texts)[
                :, None
            ]
            - 1
        )
        rates = [
            np.minimum(np.sqrt(term_counts / saturation), 1),
            np.clip(extra_hits / saturation, 0, 1),
        ]
        return np.hstack([self.shapes, *rates], dtype=np.float32)


@dataclass(frozen=True)
class _FeatureScaler:
    """Means, standard deviations and quantiles of the shape features in the training data."""

    means: np.ndarray
    spreads: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> _FeatureScaler:
        shapes = (
            features[:, :_NUM_SHAPE_FEATURES]
            if len(features)
            else np.zeros((1, _NUM_SHAPE_FEATURES))
        )
        thresholds = np.quantile(shapes, STEP_QUANTILES, axis=0)
        return cls(shapes.mean(0), shapes.std(0) + 0.01, thresholds)

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: word rates, scaled shape features, tail indicators and intercept."""
        shapes, word_rates = np.hsplit(features, [_NUM_SHAPE_FEATURES])
        scaled = np.clip((shapes - self.means) / self.spreads, -8, 8)
        tails = [
            shapes < s if q < 0.5 else shapes > s
            for q, s in zip(STEP_QUANTILES, self.steps)
        ]
        return np.hstack(
            [word_rates, scaled, *tails, np.ones((len(shapes), 1))], dtype=np.float32
        )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, store: Store
) -> DataFrame:
    """Sample at most ``max_rows`` distinct texts, each with its ``content`` hash and labels."""
    texts = documents.select("doc_id", "text")
    label_columns = labels.columns[1:]
    label_aggs = [F.bool_and(name).alias(name) for name in label_columns]
    doc_labels = (
        labels.dropna(how="all", subset=label_columns)
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    doc_labels = store(
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Downsample by hash first so the final limit receives few rows regardless of the task count.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sampled = (
        doc_labels.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    by_content = texts.join(F.broadcast(sampled), "doc_id").groupBy(
        F.xxhash64("text").alias("content")
    )
    deduplicated = by_content.agg(F.first("text").alias("text"), *label_aggs)
    # An id can have several texts, so apply the limit again, using only the hashes.
    deduplicated = store(deduplicated)
    selected_hashes = deduplicated.select("content").orderBy("content").limit(max_rows)
    return deduplicated.join(F.broadcast(selected_hashes), "content")


def _select_indicator_words(
    sample: DataFrame, num_good: int, num_bad: int, max_words: int
) -> np.ndarray:
    """Return the sorted hashes of the words most significantly associated with bad texts (G-test)."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        batch = _BatchFeatures(texts)
        return to_list_array(
            _TERMS_PER_WORD * batch.words.bounds, batch.terms.view(np.int64)
        )

    def log_likelihood(good_count: Column, bad_count: Column) -> Column:
        terms = [
            F.zeroifnull(n * F.ln(F.try_divide(n, good_count + bad_count)))
            for n in (good_count, bad_count)
        ]
        return terms[0] + terms[1]

    words = F.array_distinct(
        text_udf(sample.sparkSession, extract_terms, "array<long>")("text")
    )
    good_freq = F.count_if("good")
    bad_freq = F.count_if(~F.col("good"))
    split_loglik = log_likelihood(good_freq, bad_freq) + log_likelihood(
        num_good - good_freq, num_bad - bad_freq
    )
    g_statistic = 2 * (split_loglik - log_likelihood(F.lit(num_good), F.lit(num_bad)))
    evidence = F.when(bad_freq * num_good > good_freq * num_bad, g_statistic).alias(
        "evidence"
    )
    word_scores = (
        sample.select("good", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(evidence)
    )
    significant = word_scores.filter(F.col("evidence") > MIN_G_STATISTIC)
    top_words = (
        significant.orderBy(F.desc("evidence"), "word").limit(max_words).collect()
    )
    return np.sort(np.array([row.word for row in top_words], np.int64).view(np.uint64))


def _collect_training_data(
    sample: DataFrame, indicator_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's features and labels to the driver in a deterministic order."""

    def serialize_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _BatchFeatures(texts).features(indicator_hashes)],
            pa.binary(),
        )

    features = text_udf(sample.sparkSession, serialize_features, "binary")(
        "text"
    ).alias("features")
    table = sample.select("content", "good", features).toArrow()
    order = np.argsort(table["content"].to_numpy())
    matrix = np.empty(
        (len(order), _NUM_SHAPE_FEATURES + len(indicator_hashes) + 1), np.float32
    )
    for row_index, row in zip(np.argsort(order), table["features"]):
        matrix[row_index] = np.frombuffer(row.as_buffer(), np.float32)
    return matrix, table["good"].to_numpy()[order]


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, offset: float, penalties: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method with step halving."""
    signs = np.where(labels, 1.0, -1.0)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return offset + (design @ weights.astype(np.float32)).astype(float)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * compute_logits(weights)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(compute_logits(weights) / 2).astype(np.float32)) / 2
        gradient = (probs - labels) @ design + penalties * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights
