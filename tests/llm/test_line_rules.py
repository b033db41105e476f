"""Tests for quality rules, using a pure Python reference and synthetic boilerplate."""

from __future__ import annotations

from collections import Counter

from grainkeeper.llm import jobs
from grainkeeper.llm.line_rules import LineRules, apply_line_rules, evaluate_line_rules
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    verify_and_collect_documents,
    random_text,
    split_words,
    stored_rows,
)
from tests.support import assert_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    texts = [
        random_text(0, 49),
        random_text(0, 50),
        "a a a a",
        "<#> a\n\n \n<#> a\n<#> a\r\n|$%&*",
    ]
    texts += [
        f"{random_text(1, 25)} {random_text(2, n_unique)} {random_text(1, 25)}"
        for n_unique in (49, 50)
    ]
    rows = edge_case_rows() + [(20 + i, text, "c") for i, text in enumerate(texts)]
    expected = [
        (doc_id, *(metrics := reference_metrics(text)), not metrics[-1])
        for doc_id, text, _ in rows
    ]
    assert_rows(
        evaluate_line_rules(documents(spark, rows)).select(
            "doc_id", *BASE_COLUMNS, "kept"
        ),
        expected,
    )


def test_job_computes_all_metrics_and_keeps_valid_documents(spark, sample):
    result = jobs.check_document_lines(spark, sample)
    rows = stored_rows(sample, "documents", "doc_id", "text")
    assert_rows(
        result.select("doc_id", *BASE_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert result.filter("kept AND base_failed").isEmpty()
    assert result.filter("NOT kept AND NOT base_failed").count() <= 0.01 * len(rows)


def test_removes_lines_only_above_per_host_threshold(spark, no_broadcasts):
    footer = "Visited 17 times. Écrivez-nous!"
    notice = random_text("notice", 70)
    menu = "Home | Shop"

    def make_pages(source, page_ids, *lines):
        return [
            (None, "\n".join([random_text(f"{source}{i}"), *lines]), source)
            for i in page_ids
        ]

    footer_variants = make_pages(
        None, [5], "  VISITED 42 times - écrivez nous ", "", "Yes."
    )
    with_boilerplate = (
        make_pages(None, range(5), footer, "", "Yes.")
        + footer_variants
        + make_pages("large", range(11), menu)
    )
    mostly_boilerplate = [
        (i, f"{notice}\n{random_text(i, 30)}", "forms") for i in range(6)
    ]
    unchanged = make_pages("small", range(5), footer) + make_pages(
        "large", range(11, 21), footer
    )
    unchanged += make_pages("large", range(21, 100)) + [
        (i % 7, random_text("copied"), "small") for i in range(9)
    ]
    edge_cases = edge_case_rows()
    df = documents(
        spark, with_boilerplate + mostly_boilerplate + unchanged + edge_cases
    )
    assert verify_and_collect_documents(
        apply_line_rules(df, rules=LineRules(host_share=0.1))
    ) == Counter(
        make_pages(None, range(6), "", "Yes.")
        + make_pages("large", range(11))
        + unchanged
        + [row for row in edge_cases if not reference_metrics(row[1])[-1]]
    )


def test_removes_lines_above_absolute_threshold_regardless_of_host_size(spark):
    rows = [
        (i, f"{random_text(i)}\n{'Sign up today' if i < 8 else ''}", "a")
        for i in range(40)
    ]
    result = evaluate_line_rules(
        documents(spark, rows), rules=LineRules(host_share=0.5, never_allowed=7)
    )
    assert_rows(
        result.select("doc_id", "removed_lines"),
        [(i, [1] * (i < 8)) for i in range(40)],
    )


def test_empty_input_returns_no_rows(spark):
    assert not verify_and_collect_documents(apply_line_rules(documents(spark, [])))
