"""Logistic regression on sets of named features."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.plans.frames import local_frame, materialize

NUM_HASH_FEATURES = 2**13
MAX_ITERATIONS = 25
REG_PARAM = 0.01


def _encode_features(features: Column) -> Column:
    """Features as integers, which ``HashingTF`` and the SQL function ``hash`` hash alike."""
    return F.transform(features, lambda name: F.hash(name))


@dataclass(frozen=True)
class HashedLogisticModel:
    """A fitted model. A row's features are an array of the names of those that hold for it."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Column, label: Column
    ) -> HashedLogisticModel:
        """Fit a boolean label. Rows where it is null are left out.

        Examples with the same features and label are merged into one weighted row first, so each
        iteration passes over the distinct patterns and not over the table. One featureless example
        of each label is added, which keeps the fit defined without data or with only one label.
        """
        labelled = examples.select(
            F.sort_array(_encode_features(features)), label.cast("double")
        )
        prior = [{"codes": [], "label": value} for value in (0.0, 1.0)]
        patterns = (
            labelled.toDF("codes", "label")
            .filter("label IS NOT NULL")
            .union(
                local_frame(
                    examples.sparkSession, prior, "codes array<int>, label double"
                )
            )
            .groupBy("codes", "label")
            .count()
            .sortWithinPartitions("codes", "label")
        )
        encoder = HashingTF(
            numFeatures=NUM_HASH_FEATURES, inputCol="codes", outputCol="features"
        )
        learner = LogisticRegression(
            weightCol="count", regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        fitted = learner.fit(encoder.transform(materialize(patterns)))
        return cls(fitted.intercept, fitted.coefficients.toArray().tolist())

    def log_odds(self, features: Column) -> Column:
        """The log-odds of the label, as a plain expression."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        return F.aggregate(
            _encode_features(features),
            F.lit(self.intercept),
            lambda odds, code: odds
            + F.get(weights, F.pmod(F.hash(code), F.lit(NUM_HASH_FEATURES))),
        )
