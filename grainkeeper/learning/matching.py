"""Entity resolution for duplicate contacts with different ids, which key checks cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainkeeper.functions.numbers import sigmoid
from grainkeeper.learning.candidates import generate_candidate_pairs
from grainkeeper.learning.logistic import HashedLogisticModel
from grainkeeper.learning.people import (
    build_contact_profiles,
    is_short_name_match,
    with_domain_account_count,
    with_profiles,
    is_within_one_edit,
)
from grainkeeper.operators.clusters import assign_clusters
from grainkeeper.plans.frames import materialize, scratch

# A shared email domain is a weaker signal the more accounts use it. The model learns a weight per
# threshold, which lets it distinguish company domains from public email providers.
DOMAIN_ACCOUNT_THRESHOLDS = (2, 4, 8, 16, 64, 1024)

# Links are transitive and a false positive merges whole clusters, so the threshold is above 0.5.
MIN_LINK_SCORE = 0.7


def _comparison_features() -> Column:
    """Build an array of symmetric comparison features for profiles ``a`` and ``b``."""
    a, b = F.col("a"), F.col("b")
    same_name = is_short_name_match(a.given, b.given) & is_within_one_edit(
        a.family, b.family
    )
    comparisons = {
        "account": a.account == b.account,
        "mailbox_name": same_name & (a.mailbox == b.mailbox),
        "email": (a.mailbox == b.mailbox) & (a.domain == b.domain),
        "given": is_short_name_match(a.given, b.given),
        "given_typo": is_within_one_edit(a.given, b.given),
        "family": a.family == b.family,
        "family_typo": is_within_one_edit(a.family, b.family),
        "name": same_name,
        "account_name": same_name & (a.account == b.account),
    }
    account_count = F.least(a.domain_accounts, b.domain_accounts)
    for threshold in DOMAIN_ACCOUNT_THRESHOLDS:
        same_rare_domain = (a.domain == b.domain) & (account_count <= threshold)
        comparisons[f"domain_name_{threshold}"] = same_name & same_rare_domain
    features = [
        F.concat(F.lit(f"{name}="), expr.cast("string"))
        for name, expr in comparisons.items()
    ]
    return F.array_compact(F.array(*features))


def _materialize_profiles(contacts: DataFrame) -> DataFrame:
    with scratch(contacts.sparkSession) as store:
        return materialize(
            with_domain_account_count(store(build_contact_profiles(contacts)))
        )


def score_pairs(contacts: DataFrame, pairs: DataFrame, label: Column) -> DataFrame:
    """Train on the labeled contact pairs and add a ``match_score`` from 0 to 1 to every pair.

    Args:
        pairs: Rows with ``contact_id_a`` and ``contact_id_b``, in either order.
        label: Whether a pair is the same person. Null excludes the pair from training.
    """
    profiles = _materialize_profiles(contacts)
    features_df = with_profiles(pairs, profiles).select(
        *pairs.columns, _comparison_features().alias("_seen")
    )
    features_df = materialize(features_df)
    model = HashedLogisticModel.fit(features_df, F.col("_seen"), label)
    return features_df.withColumn(
        "match_score", sigmoid(model.log_odds(F.col("_seen")))
    ).drop("_seen")


def resolve_identities(
    contacts: DataFrame, reviews: DataFrame, min_score: float = MIN_LINK_SCORE
) -> DataFrame:
    """Return each contact with its cluster's ``person_id`` (lowest contact id) and ``group_size``.

    Clusters are the connected components of linked contacts. A pair from
    ``generate_candidate_pairs`` is linked if the model trained on ``reviews`` scores it at least
    ``min_score``. Dissimilar names are never candidates, so a shared mailbox or placeholder value
    does not merge different people.

    Args:
        reviews: Rows with ``contact_id_a``, ``contact_id_b`` and ``same_person``.
    """
    profiles = _materialize_profiles(contacts)
    training_pairs = with_profiles(reviews.filter("same_person IS NOT NULL"), profiles)
    model = HashedLogisticModel.fit(
        training_pairs, _comparison_features(), F.col("same_person")
    )
    with scratch(contacts.sparkSession) as store:
        candidates = with_profiles(
            store(generate_candidate_pairs(profiles, store)), profiles
        )
        matches = candidates.filter(
            sigmoid(model.log_odds(_comparison_features())) >= min_score
        )
        links = matches.selectExpr("contact_id_a AS a", "contact_id_b AS b")
        clusters = assign_clusters(profiles, "contact_id", links)
    return clusters.toDF("contact_id", "person_id", "group_size")
