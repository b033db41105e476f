"""Test ML models for holdout accuracy, data leakage and detection of injected anomalies.

All names and email addresses in these tests are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

import grainkeeper as gk
from grainkeeper.jobs import causes, learned
from grainkeeper.jobs.desk import SupportDeskDataset
from grainkeeper.learning.limits import learn_alert_limits
from grainkeeper.learning.matching import resolve_identities
from grainkeeper.learning.slices import explain_surplus
from grainkeeper.workflows.advice import RepairGoal, Source, recommend_repairs
from tests.support import assert_rows, connect_duckdb, create_df
from tests.untidy_desk import generate_dirty_tables, write_tables

HOLDOUT_START = datetime(2025, 10, 1)


def held_out_reviews(folder):
    query = "FROM contact_reviews WHERE reviewed_at >= '2025-10-01' AND same_person IS NOT NULL"
    return connect_duckdb(folder).sql(query).df()


def collect_scores(df) -> dict:
    return {row[0]: row[1] for row in df.collect()}


def test_match_scores_predict_holdout_labels(spark, sample):
    scored = (
        learned.learn_contact_matches(spark, sample)
        .toPandas()
        .merge(held_out_reviews(sample))
    )
    assert scored.held_out.all() and len(scored) > 100
    assert (scored.predicted_same == scored.same_person).mean() >= 0.9


@pytest.mark.parametrize(
    "account", ["account_id", "if(hash(account_id) % 3 = 0, 'hot', account_id)"]
)
def test_resolved_identities_match_holdout_labels(spark, large_sample, account):
    dataset = SupportDeskDataset(spark, large_sample)
    contacts = dataset.current("crm_contacts", "account_id", "contact_name", "email")
    labels = dataset["contact_reviews"].where("reviewed_at < '2025-10-01'")
    contacts = contacts.withColumn("account_id", F.expr(account))
    identities = resolve_identities(contacts, labels).toPandas()
    clusters = identities.groupby("person_id").contact_id
    assert identities.contact_id.is_unique
    assert (identities.person_id == clusters.transform("min")).all()
    assert (identities.group_size == clusters.transform("size")).all()
    person_ids = identities.set_index("contact_id").person_id
    reviews = held_out_reviews(large_sample)
    same_cluster = reviews.contact_id_a.map(person_ids) == reviews.contact_id_b.map(
        person_ids
    )
    assert same_cluster[reviews.same_person].mean() >= 0.8
    assert same_cluster[~reviews.same_person].mean() <= 0.05


def test_fanout_risk_scores_meet_holdout_auc_threshold(spark, sample):
    cases = learned.learn_case_fanout_risk(spark, sample).where("held_out").toPandas()
    n_positive = cases.is_heavy.sum()
    n_negative = (~cases.is_heavy).sum()
    u_statistic = (
        cases.risk_score.rank()[cases.is_heavy].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.83


def test_matching_is_independent_of_holdout_labels_and_pair_order(
    spark, untidy, tmp_path
):
    tables = generate_dirty_tables()
    tables["contact_reviews"] = [
        (
            review_id,
            b,
            a,
            not is_match if reviewed_at >= HOLDOUT_START else is_match,
            reviewed_at,
        )
        for review_id, a, b, is_match, reviewed_at in tables["contact_reviews"]
    ]
    modified_folder = write_tables(tmp_path, tables)
    before, after = (
        collect_scores(
            learned.learn_contact_matches(spark, folder).select(
                "review_id", "match_score"
            )
        )
        for folder in (untidy, modified_folder)
    )
    assert len(before) == len(tables["contact_reviews"])
    assert all(0 <= score <= 1 for score in before.values())
    assert after == pytest.approx(before, abs=1e-9)
    identities = learned.resolve_duplicate_contacts(spark, untidy).collect()
    assert len(identities) == len({row[0] for row in tables["crm_contacts"]})
    assert_rows(learned.resolve_duplicate_contacts(spark, modified_folder), identities)


def test_holdout_comments_do_not_leak_into_risk_scores(spark, untidy, tmp_path):
    cases = learned.learn_case_fanout_risk(spark, untidy)
    holdout_ids = [row.case_id for row in cases.where("held_out").collect()]
    tables = generate_dirty_tables()
    tables["crm_case_comments"] += [
        ("M", case_id, "", None, HOLDOUT_START) for case_id in holdout_ids
    ] * 6
    rescored_cases = learned.learn_case_fanout_risk(
        spark, write_tables(tmp_path, tables)
    )
    assert holdout_ids and rescored_cases.where("held_out AND NOT is_heavy").isEmpty()
    before, after = (
        collect_scores(df.select("case_id", "risk_score"))
        for df in (cases, rescored_cases)
    )
    assert all(0 <= score <= 1 for score in before.values())
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        learned.learn_contact_matches,
        learned.resolve_duplicate_contacts,
        learned.learn_case_fanout_risk,
        learned.learn_fanout_alert_limits,
        learned.explain_fanout_slices,
        causes.recommend_fanout_repair,
    ],
)
def test_jobs_handle_dirty_and_empty_tables(spark, untidy, empty, no_broadcasts, job):
    dirty_result = job(spark, untidy)
    empty_result = job(spark, empty)
    assert dirty_result.collect() and not empty_result.collect()
    assert empty_result.dtypes == dirty_result.dtypes


def test_placeholder_email_does_not_merge_unrelated_contacts(spark):
    names = ["Ada Lund", "Bo Ferris", "Cy Okafor", "Di Mantel", "Ed Quirke"]
    contacts = [
        (
            f"{prefix}{i}",
            f"{prefix}-account",
            contact_name,
            f"{name.split()[1]}@mail.test",
        )
        for i, name in enumerate(names)
        for prefix, contact_name in (("a", name), ("b", None))
    ]
    contacts += [
        ("p0", None, "Al Ox", "none@mail.test"),
        ("p1", None, "Jo Bing", "none@mail.test"),
    ]
    schema = "contact_id string, account_id string, contact_name string, email string"
    labels = [(f"a{i}", f"b{i}", True) for i in range(4)]
    identities = resolve_identities(
        create_df(spark, schema, contacts),
        create_df(
            spark,
            "contact_id_a string, contact_id_b string, same_person boolean",
            labels,
        ),
    )
    expected_matches = [
        (f"{prefix}{i}", f"a{i}", 2) for i in range(5) for prefix in "ab"
    ]
    assert_rows(identities, [*expected_matches, ("p0", "p0", 1), ("p1", "p1", 1)])


def test_same_name_contacts_on_public_email_domain_are_not_merged(spark):
    contacts = [
        (f"{prefix}{i}", f"{prefix}-account", "Ada Lund", f"{prefix}@firm{i}.test")
        for i in range(5)
        for prefix in "ab"
    ]
    contacts += [
        (f"n{i}", f"account{i}", "Ada Lund", f"ada{i}@mail.test") for i in range(30)
    ]
    schema = "contact_id string, account_id string, contact_name string, email string"
    labels = [(f"a{i}", f"b{i}", True) for i in range(4)]
    labels += [("a0", f"b{i}", False) for i in range(1, 5)]
    identities = resolve_identities(
        create_df(spark, schema, contacts),
        create_df(
            spark,
            "contact_id_a string, contact_id_b string, same_person boolean",
            labels,
        ),
    )
    merged = identities.where("group_size > 1")
    assert_rows(
        merged, [(f"{prefix}{i}", f"a{i}", 2) for i in range(5) for prefix in "ab"]
    )


def test_large_blocks_do_not_cause_false_merges_or_splits(spark, sample):
    def make_account_contacts(account_id, *names):
        return [(account_id, name, None) for name in names]

    def make_domain_contacts(n_accounts):
        staff = [
            (f"F{n_accounts}-{i}", None, f"desk{i}@firm{n_accounts}.test")
            for i in range(n_accounts)
        ]
        return staff, [
            (staff[i][0], "Odile Brandvold", f"o{n_accounts}{i}@firm{n_accounts}.test")
            for i in (0, 1)
        ]

    non_matches = make_account_contacts(
        "X1", "Wei Li", "Wei Lindqvist", "Wei Lopez", "Wei Wu", "Wen Li", "W. Li"
    )
    duplicates = make_account_contacts("X2", "Quentin Harrowgate", "Quentin Harowgate")
    colleagues = make_account_contacts("X2", "Quentin Abbot")
    (staff_20, cross_account_20), (staff_21, cross_account_21) = make_domain_contacts(
        20
    ), make_domain_contacts(21)
    extra_rows = [
        *non_matches,
        *duplicates,
        *colleagues,
        *staff_20,
        *cross_account_20,
        *staff_21,
        *cross_account_21,
    ]
    dataset = SupportDeskDataset(spark, sample)
    contacts = dataset.current("crm_contacts", "account_id", "contact_name", "email")
    contacts = contacts.union(
        create_df(spark, contacts.schema, [(repr(row), *row) for row in extra_rows])
    )
    identities = (
        resolve_identities(contacts, dataset["contact_reviews"])
        .toPandas()
        .set_index("contact_id")
    )

    def get_cluster_sizes(rows):
        return [identities.group_size[repr(row)] for row in rows]

    assert set(get_cluster_sizes(non_matches + colleagues)) == {
        1
    } and get_cluster_sizes(duplicates) == [2, 2]
    assert get_cluster_sizes(cross_account_20) == get_cluster_sizes(cross_account_21)


def test_jobs_detect_replayed_days_and_reply_loop(spark, large_sample):
    daily_metrics = learned.learn_fanout_alert_limits(spark, large_sample)
    alerts = daily_metrics.where(
        "table_name = 'crm_case_comments' AND fanout_alert"
    ).select("sync_date")
    replayed_days_sql = """
        SELECT synced_at::DATE AS day FROM crm_case_comments GROUP BY day
        HAVING count(*) > 1.3 * count(DISTINCT comment_id)"""
    assert_rows(alerts, connect_duckdb(large_sample).sql(replayed_days_sql).fetchall())
    assert alerts.count() == 9

    comment_counts_sql = (
        "SELECT count(*) AS n FROM crm_case_comments GROUP BY case_id ORDER BY n DESC"
    )
    top_rule = (
        learned.explain_fanout_slices(spark, large_sample)
        .where("rule_number = 1")
        .first()
    )
    assert top_rule.key_count == 1
    assert (
        top_rule.surplus_rows
        >= connect_duckdb(large_sample).sql(comment_counts_sql).fetchall()[0][0] - 1
    )


def test_alert_limits_detect_anomalies_despite_seasonality_and_trend(spark):
    rng, rows = random.Random(5), []
    replayed_days = {date(2025, 3, 4), date(2025, 11, 16)}
    missing_day = date(2025, 10, 15)
    for offset in range(365):
        day = date(2025, 1, 1) + timedelta(offset)
        baseline = 2000 * 1.003**offset * (0.3 if day.weekday() > 4 else 1)
        group_count = int(baseline * rng.gauss(1, 0.02))
        if day != missing_day:
            rows.append(
                (
                    "t",
                    day,
                    int(group_count * (1.06 if day in replayed_days else 1.01)),
                    group_count,
                )
            )
    rows.append(("unseen", date(2025, 12, 1), 10, 1))
    schema = "name string, sync_date date, total_rows bigint, distinct_groups bigint"
    daily_metrics = learn_alert_limits(
        create_df(spark, schema, rows), "name", date(2025, 10, 1)
    ).collect()
    assert len(daily_metrics) == 366
    assert {row.sync_date for row in daily_metrics if row.fanout_alert} == replayed_days
    assert {
        row.sync_date for row in daily_metrics if row.volume_alert
    } - replayed_days == {missing_day}
    assert [row.max_ratio for row in daily_metrics if row.name == "unseen"] == [None]


def test_explain_surplus_finds_slices_with_injected_duplicates(spark):
    def get_rows_per_key(region, tier):
        return 9 if (region, tier) == ("north", None) else 3 if region == "west" else 1

    regions = ("north", "south", "east", "west")
    segments = [(region, tier) for region in regions for tier in (1, 2, None)]
    rows = [
        (i, *segment)
        for i, segment in enumerate(segments * 20)
        for _ in range(get_rows_per_key(*segment))
    ]
    df = create_df(spark, "k int, region string, tier int", rows)
    rules = explain_surplus(df, ["k"], ["region", "tier"])
    assert_rows(
        rules.select(
            "rule_number", "rule", "key_count", "surplus_rows", "percent_of_surplus"
        ),
        [
            (1, "region = 'north' and tier is null", 20, 160, 57.14),
            (2, "region = 'west'", 60, 120, 42.86),
        ],
    )


def test_recommends_one_repair_per_cause_and_skips_passing_models(spark):
    owners = create_df(spark, "owner int", [(1,), (2,), (3,)])
    orders = create_df(
        spark, "order int, owner int, shop int", [(10, 1, 5), (10, 1, 5), (11, 1, 6)]
    )
    shops = create_df(spark, "shop int", [(5,), (6,), (6,)])
    lines = create_df(spark, "line int, order int", [(100, 10), (101, 10)])
    tables_by_key = {"owner": owners, "order": orders, "shop": shops, "line": lines}
    sources = {
        f"{key}s": Source(key, df.distinct()) for key, df in tables_by_key.items()
    }
    model = (
        gk.JoinChain.of(owners, "owners")
        .left_join(orders, "owner", "orders")
        .left_join(shops, "shop", "shops")
        .left_join(lines, "order", "lines")
    )
    goals = {
        name: RepairGoal(model, ["order"], limit)
        for name, limit in [("a", 1), ("b", 2), ("c", 3)]
    }
    repairs = recommend_repairs(goals, sources)
    assert_rows(
        repairs.select(*repairs.columns[:4], "surplus_rows_removed", "passes_after"),
        [
            ("a", 1, "roll_up_child", "lines", 2, False),
            ("a", 2, "deduplicate_source", "shops", 1, False),
            ("a", 3, "deduplicate_source", "orders", 1, False),
            ("a", 4, "extend_key", "owner", 1, True),
            ("b", 1, "roll_up_child", "lines", 2, True),
        ],
    )
