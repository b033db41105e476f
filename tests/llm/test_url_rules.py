"""Tests for sweep-based URL rule matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from grainkeeper.llm import jobs, plain_sql
from grainkeeper.llm.url_rules import (
    ALLOW,
    BLOCK,
    filter_allowed_pages,
    evaluate_url_rules,
    create_rule_table,
)
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_matches_sql, assert_rows, create_df


def reference_url_verdict(url, rules, default):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == BLOCK,
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, default))


def test_longest_matching_rule_takes_precedence(spark, no_broadcasts):
    rng = random.Random(3)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "😀"], k=rng.randint(1, max_labels))
        )

    def random_path(max_parts):
        return "".join(
            rng.choices(
                ["/", "/x", "y", "/\U0010ffff", "\x00"], k=rng.randint(0, max_parts)
            )
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), random_host(3), f"/{random_path(3)}")
        for _ in range(300)
    ]
    rules += [(BLOCK, "a.ab", ""), (ALLOW, "a.ab", "")]
    urls = [
        f"http://{random_host(4)}/{random_path(5)}{rng.choice(['', '?q=/', '#/'])}"
        for _ in range(1500)
    ]
    urls += [f"http://a.a/x{i % 400}" for i in range(800)]
    urls += [
        None,
        "",
        "a.ab/x",
        "://",
        "x://A.AB",
        "x://É/x",
        "x://a.ab:80/",
        "x://a.ab./",
        "x://a.ab?/",
    ]
    urls += ["x://a/" + "y" * 100_000, "x://b://a.ab/\n"]
    pages_df = with_colliding_columns(
        create_df(spark, "url string", [(url,) for url in urls])
    )
    result_df = evaluate_url_rules(
        pages_df, create_rule_table(spark, rules), default=BLOCK
    )
    assert result_df.columns == [*pages_df.columns, "path", "rule", "verdict"]
    assert_rows(
        result_df.select("url", "key", "host", "path", "rule", "verdict"),
        [(url, "key", *reference_url_verdict(url, rules, BLOCK)) for url in urls],
    )


def test_ignores_invalid_rules_and_returns_allowed_pages_unchanged(spark):
    rules = [
        (BLOCK, None, "/"),
        (None, "a.test", "/"),
        ("maybe", "a.test", "/"),
        (BLOCK, "", ""),
    ]
    rules += [(BLOCK, "a.test", "/?"), (BLOCK, "B.test", None)]
    pages_df = create_df(
        spark,
        "link string, verdict int",
        [("x://a.test/?", 1), ("x://b.test", 2), (None, 3)],
    )
    allowed_df = filter_allowed_pages(
        pages_df, create_rule_table(spark, rules), url="link"
    )
    assert_rows(allowed_df, [("x://a.test/?", 1), (None, 3)])


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_df(spark, "url string", [("x://a/",)])
    rules_df = create_rule_table(spark, [(BLOCK, "a", "/")])
    assert_rows(
        evaluate_url_rules(pages_df, rules_df.limit(0)),
        [("x://a/", "a", "/", None, ALLOW)],
    )
    assert evaluate_url_rules(pages_df.filter(F.lit(False)), rules_df).collect() == []


def test_job_matches_reference_sql(spark, large_sample):
    assert_matches_sql(
        jobs.filter_page_urls(spark, large_sample),
        plain_sql.URL_VERDICTS_SQL,
        large_sample,
    )
