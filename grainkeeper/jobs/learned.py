"""ML jobs trained on the first three quarters of the year, with the last quarter held out."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainkeeper.functions.text import trimmed_lower
from grainkeeper.jobs.desk import RECORD_ID_COLUMNS, SYNCED_AT, SupportDeskDataset
from grainkeeper.learning.limits import learn_alert_limits
from grainkeeper.learning.matching import resolve_identities, score_pairs
from grainkeeper.learning.risk import score_risk
from grainkeeper.learning.slices import explain_surplus
from grainkeeper.operators.dedup import keep_first
from grainkeeper.operators.history import daily_fanout
from grainkeeper.operators.rollups import count_children
from grainkeeper.plans.frames import prepend_labels, union_all

HOLDOUT_START_DATE = datetime.date(2025, 10, 1)
# Cases with more comment rows than this are labeled as high fanout.
HIGH_COMMENT_THRESHOLD = 5


def _is_holdout(time_column: str) -> Column:
    return (F.to_date(time_column) >= F.lit(HOLDOUT_START_DATE)).alias("held_out")


def _get_current_contacts(dataset: SupportDeskDataset) -> DataFrame:
    return dataset.current("crm_contacts", "account_id", "contact_name", "email")


def learn_contact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reviewed contact pair with a match model trained on pre-holdout reviews."""
    dataset = SupportDeskDataset(spark, data_dir)
    pairs = (
        dataset["contact_reviews"]
        .select("*", _is_holdout("reviewed_at"))
        .drop("reviewed_at")
    )
    label = F.expr("if(held_out, NULL, same_person)")
    return score_pairs(_get_current_contacts(dataset), pairs, label).selectExpr(
        "review_id", "held_out", "match_score", "match_score >= 0.5 AS predicted_same"
    )


def resolve_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each contact to a person id using a match model trained on pre-holdout reviews."""
    dataset = SupportDeskDataset(spark, data_dir)
    training_reviews = dataset["contact_reviews"].filter(~_is_holdout("reviewed_at"))
    return resolve_identities(_get_current_contacts(dataset), training_reviews)


def learn_case_fanout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a new case's risk of high comment fanout from its subject, priority and account."""
    dataset = SupportDeskDataset(spark, data_dir)
    first_versions = keep_first(dataset.cases, "case_id", SYNCED_AT)
    cases = count_children(
        first_versions, ["case_id"], {"comment_rows": dataset.comments}
    ).select(
        "case_id",
        "subject",
        "priority",
        "account_id",
        _is_holdout(SYNCED_AT),
        (F.col("comment_rows") > HIGH_COMMENT_THRESHOLD).alias("is_heavy"),
    )
    label = F.expr("if(held_out, NULL, is_heavy)")
    scored = score_risk(
        cases, label, text="subject", categories=["priority"], group="account_id"
    )
    return scored.select("case_id", "held_out", "is_heavy", "risk_score")


def learn_fanout_alert_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily volume and fanout baselines per source, and flag days outside the alert limits."""
    dataset = SupportDeskDataset(spark, data_dir)
    daily_stats = union_all(
        prepend_labels(
            daily_fanout(dataset[name], id_column, SYNCED_AT), table_name=name
        )
        for name, id_column in (RECORD_ID_COLUMNS | {"crm_users": "user_id"}).items()
    )
    return learn_alert_limits(daily_stats, "table_name", HOLDOUT_START_DATE)


def explain_fanout_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the comment mart's surplus rows with a few rules on account and case attributes."""
    model = SupportDeskDataset(spark, data_dir).account_case_comments()
    position = model.position_of("subject")
    topic = trimmed_lower(F.regexp_replace("subject", r"\s*\([^()]*\)", ""))
    model = model.with_table(
        position, model.members[position].table.withColumn("topic", topic)
    )
    attributes = ["industry", "segment", "priority", "status", "topic"]
    return explain_surplus(model, ["account_id", "case_id"], attributes)
