"""Predict whether a parent row will fan out, at the time it arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.columns import quote_identifiers, as_column
from grainkeeper.functions.numbers import sigmoid
from grainkeeper.functions.text import trimmed_lower, words
from grainkeeper.learning.logistic import HashedLogisticModel
from grainkeeper.plans.frames import materialize
from grainkeeper.plans.skew import skew_aware_lookup

# Regularization strength (inverse prior variance) that shrinks each group's effect towards zero.
GROUP_SHRINKAGE = 8.0


def score_risk(
    df: DataFrame, label: Column, text: str, categories: Sequence[str], group: str
) -> DataFrame:
    """Train on the labelled rows and add a ``risk_score`` from 0 to 1 to every row.

    Fits a logistic regression on the words of ``text`` and the values of ``categories``. A single
    aggregation of the residuals then estimates an offset for each value of ``group``, of which
    there may be billions. Null and unseen values contribute nothing.

    Args:
        label: Whether the row fanned out. Rows with a null label are excluded from training.
    """
    text_features = F.array_distinct(words(F.coalesce(trimmed_lower(text), F.lit(""))))
    category_features = [
        F.concat_ws("", F.lit(f"{name}="), trimmed_lower(name)) for name in categories
    ]
    features = F.concat(text_features, F.array(*category_features))
    examples = materialize(df.withColumns({"_seen": features, "_label": label}))
    model = HashedLogisticModel.fit(examples, F.col("_seen"), F.col("_label"))
    scored = examples.withColumn("log_odds", model.log_odds(F.col("_seen"))).drop(
        "_seen"
    )

    probability = sigmoid(F.col("log_odds"))
    residual_sum = F.sum(F.col("_label").cast("double") - probability)
    posterior_precision = F.sum(probability * (1 - probability)) + GROUP_SHRINKAGE
    offsets = (
        scored.filter("_label IS NOT NULL")
        .groupBy(as_column(group))
        .agg((residual_sum / posterior_precision).alias("_offset"))
    )
    risk = sigmoid(F.col("log_odds") + F.zeroifnull("_offset")).alias("risk_score")
    return skew_aware_lookup(scored, offsets, [group]).select(
        *quote_identifiers(df.columns), risk
    )
