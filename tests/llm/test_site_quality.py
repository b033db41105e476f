"""Tests for quality model accuracy on held-out labels and shrinkage on synthetic sites."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainkeeper.llm import jobs
from grainkeeper.llm.site_quality import score_quality, filter_by_quality
from grainkeeper.llm.text_classifier import TextClassifier
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    verify_and_collect_documents,
    random_text,
    split_words,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, good boolean"
TWO_LABEL_SCHEMA = "doc_id long, text boolean, `is.civil` boolean"


class StubClassifier:
    """Classifier stub that parses each text as its numeric evidence score."""

    base_rate = 0.5

    def evidence(self, spark, text):
        return F.col(text).cast("double")


# Toxicity detection relies on vocabulary, and 300 labels cover only the most common language.
@pytest.mark.parametrize(("scale", "least_caught"), [("sf0.01", 0.7), ("sf0.1", 0.97)])
def test_drops_low_quality_and_toxic_documents_and_keeps_clean_on_holdout(
    spark, data_root, scale, least_caught
):
    corpus_df, labels_df = (
        jobs.read_table(spark, data_root / scale, name)
        for name in ("documents", "labels")
    )
    classifier = jobs.quality_classifier(corpus_df, labels_df.where("doc_id % 4 > 0"))
    scored_df = score_quality(corpus_df, classifier, **jobs.SITE_COLUMNS)
    holdout_df = scored_df.join(
        labels_df.where("doc_id % 4 = 0").toDF("doc_id", "fine", "toxic"), "doc_id"
    )
    rows = holdout_df.select("kept", "fine", "toxic").toPandas()
    assert rows.kept[(rows.fine == 1) & (rows.toxic == 0)].mean() >= 0.98
    assert (~rows.kept[rows.fine == 0]).mean() >= 0.97
    assert (~rows.kept[rows.toxic == 1]).mean() >= least_caught


def classify_neutral_pages(spark, sites):
    """Score one zero-evidence page for each (host, path, good page count, bad page count)."""
    rows = [(i, "0", host, path) for i, (host, path, _, _) in enumerate(sites)]
    for host, path, n_good, n_bad in sites:
        rows += [(None, "9", host, path)] * n_good + [(None, "-9", host, path)] * n_bad
    df = create_df(spark, "doc_id long, text string, host string, path string", rows)
    scored_df = score_quality(df, StubClassifier(), "host", "path")
    assert scored_df.where("doc_id IS NULL AND kept != (text_quality > 0.5)").isEmpty()
    return scored_df.where("doc_id IS NOT NULL").orderBy("doc_id").collect()


def test_site_weight_increases_with_page_count(spark, no_broadcasts):
    sites = [("farm", "/", 5, 95), ("press", "/", 190, 10), ("press", "/ads", 2, 38)]
    sites += [
        ("press", None, 0, 0),
        ("tiny", "/", 0, 1),
        (None, None, 0, 0),
        ("blog", "/", 90, 10),
    ]
    farm, press, ads, new_path, tiny, unknown, _ = classify_neutral_pages(spark, sites)
    assert [page.kept for page in (farm, press, ads, new_path)] == [
        False,
        True,
        False,
        True,
    ]
    assert unknown.quality == pytest.approx(290.5 / 448, abs=1e-3)
    assert new_path.quality == pytest.approx(new_path.host_rate)
    assert farm.quality < 0.1 < tiny.quality < unknown.quality
    assert 0.05 < ads.path_rate < 0.15 and ads.host_rate == pytest.approx(
        press.host_rate
    )


def test_sites_differing_only_by_noise_shrink_to_corpus_mean(spark):
    rng = random.Random(1)
    good_counts = [sum(rng.random() < 0.7 for _ in range(10)) for _ in range(150)]
    pages = classify_neutral_pages(
        spark,
        [(str(i), "/", n_good, 10 - n_good) for i, n_good in enumerate(good_counts)],
    )
    assert min(good_counts) <= 4 and all(0.6 < page.quality < 0.76 for page in pages)


def test_fit_handles_edge_cases_and_respects_max_rows(spark):
    spam_rows = [
        (100 + i, random_text(i).upper().replace(" ", "!! "), "a") for i in range(30)
    ]
    clean_rows = [(200 + i, random_text(200 + i, 20 + 10 * i), "a") for i in range(60)]
    df = documents(spark, edge_case_rows() + spam_rows + clean_rows)
    labels = [(doc_id, doc_id >= 200) for doc_id, _, _ in spam_rows + clean_rows]
    labels += [
        (100, True),
        (None, False),
        (8, None),
        (9, True),
        (6, True),
        (999, False),
    ]
    classifier = TextClassifier.fit(
        df, create_df(spark, LABEL_SCHEMA, labels), max_rows=70
    )
    assert (classifier.base_rate * 73).is_integer()
    retained = verify_and_collect_documents(
        filter_by_quality(df, classifier, "source", F.lit("/"))
    )
    assert set(clean_rows) <= set(retained) and not set(spam_rows) & set(retained)
    assert retained[8, random_text(8), "a"] == 2 and all(
        split_words(text) for _, text, _ in retained
    )


def test_learns_each_label_independently_and_tolerates_one_toxic_word(spark):
    # Synthetic placeholders for toxic words.
    toxic_words = [f"{letter}yxw" for letter in "cfghjpqv"]

    def make_toxic_text(seed, n_words=100, n_toxic=4):
        return " ".join(
            [
                random_text(seed, n_words),
                *random.Random(seed).sample(toxic_words, n_toxic),
            ]
        )

    def make_spam_text(seed):
        return random_text(seed, 100).upper().replace(" ", "!! ")

    examples = [(random_text(i, 60 + 5 * i), True, True) for i in range(120)]
    examples += [
        (make_toxic_text(200 + i, 60 + 15 * i), None, False) for i in range(40)
    ]
    examples += [(make_spam_text(300 + i), False, None) for i in range(40)]
    df = documents(spark, [(i, text, "a") for i, (text, _, _) in enumerate(examples)])
    labels = [(i, *label_values) for i, (_, *label_values) in enumerate(examples)]
    classifier = TextClassifier.fit(df, create_df(spark, TWO_LABEL_SCHEMA, labels))
    unseen_texts = [
        random_text(400, 100),
        make_toxic_text(401, 600, 1),
        make_toxic_text(402),
        make_spam_text(403),
    ]
    df = documents(spark, [(i, text, "a") for i, text in enumerate(unseen_texts)])
    scored_rows = (
        score_quality(df, classifier, "source", "source").orderBy("doc_id").collect()
    )
    assert [row.text_quality > 0.5 for row in scored_rows] == [True, True, False, False]


@pytest.mark.parametrize("schema", [LABEL_SCHEMA, TWO_LABEL_SCHEMA])
def test_empty_labels_drop_only_documents_without_words(spark, schema):
    df = documents(spark, edge_case_rows())
    classifier = TextClassifier.fit(df, create_df(spark, schema, []))
    retained = verify_and_collect_documents(
        filter_by_quality(df, classifier, "source", "source")
    )
    assert retained == Counter(row for row in edge_case_rows() if split_words(row[1]))
    assert not verify_and_collect_documents(
        filter_by_quality(documents(spark, []), classifier, "source", "source")
    )
