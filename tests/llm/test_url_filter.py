"""Test URL rules on handwritten cases and character n-gram models against pure Python. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tallymill.llm import queries
from tallymill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    log_likelihood_ratios,
)
from tests.llm.support import prose, table
from tests.support import assert_rows, physical_plan, rows

PAGES_SCHEMA = "page_id long, url string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/" + "é" * 50_000
    matched = [
        (
            "https://A.Example.COM/en/1?x=/y#z",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://net/es/a://b\nc", "net", "/es/a://b\nc", "net/es/", BLOCK),
        (f"://É.com{long_path}", "É.com", long_path, "com/", ALLOW),
    ]
    unmatched = [
        ("http://a.com?q=/", "a.com", ""),
        ("http://a.com:80/", "a.com:80", "/"),
    ]
    unmatched += [("http://a.net/fr", "a.net", "/fr")]
    unmatched += [(url, "", "") for url in ("a.com/", "", None)]
    cases = [*enumerate(matched + unmatched), (None, matched[0]), (0, matched[0])]
    pages_df = table(
        spark, [(page_id, url) for page_id, (url, *_) in cases], PAGES_SCHEMA
    )
    actual = rows(
        classify_urls(pages_df, queries.URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {row[-1] for row in actual} == {ALLOW, BLOCK}
    rule_results = [row if row[3] else row[:3] for row in actual]
    assert_rows(
        rule_results, [(page_id, *expected) for page_id, (_, *expected) in cases]
    )


def test_handles_large_and_empty_rule_sets(spark, large_scale_plans):
    columns = [
        "if(id % 2 = 0, 'allow', 'block') AS verdict",
        "concat('d', id, '.org') AS host",
    ]
    rules_df = spark.range(20_000).selectExpr(*columns, "'/' AS path")
    pages_df = table(
        spark,
        [(1, "http://a.b.d7.org/")] * 30 + [(2, "http://d19998.org/x")],
        PAGES_SCHEMA,
    )
    result_df = classify_urls(pages_df, rules_df).select("rule", "verdict").distinct()
    assert rows(result_df) == [("d19998.org/", ALLOW), ("d7.org/", BLOCK)]
    assert rows(classify_urls(pages_df, []).select("rule", "verdict").distinct()) == [
        (None, ALLOW)
    ]


def log_likelihood(text: str, training_urls: list[str]) -> float:
    def extract_ngrams(url):
        padded = f"\x02\x02{url}\x03"
        return [
            ([padded[i - n : i] for n in range(3)], padded[i])
            for i in range(2, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for url in training_urls for ngram in extract_ngrams(url)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    total = 0.0
    for contexts, character in extract_ngrams(text):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(text) + 1)


def test_log_likelihood_ratios_match_witten_bell_reference(spark, either_scale):
    allowed = ["a.org/ab", "b.org/", ""]
    blocked = ["bad.biz/a", "\U0001f600.biz"]
    urls_by_label = {ALLOW: allowed, BLOCK: blocked, None: ["a.biz/?"]}
    urls = [
        (text, text, label) for label, texts in urls_by_label.items() for text in texts
    ]
    result = log_likelihood_ratios(
        spark.createDataFrame(urls, ["key", "text", "label"]), order=3
    )
    expected = [
        (t, log_likelihood(t, blocked) - log_likelihood(t, allowed)) for t, _, _ in urls
    ]
    assert_rows(result.rows, expected)


def test_model_classifies_unmatched_urls_like_similar_labeled_urls(spark):
    rng = Random(4)
    vocabularies = ["doc api ref guide", "win bet xxx cash"]
    pages = []
    for page_id in range(600):
        tld = ["good", "bad"][page_id % 2] if page_id < 400 else "new"
        path = prose(rng, 6, vocabularies[page_id % 2]).replace(" ", "/")
        pages.append((page_id, f"https://site.{tld}/{path}"))
    rules = [UrlRule(ALLOW, "good"), UrlRule(ALLOW, "bad"), UrlRule(BLOCK, "bad")]
    actual = rows(
        classify_urls(table(spark, pages, PAGES_SCHEMA), rules), "page_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == [ALLOW, BLOCK] * 300


@pytest.mark.parametrize(
    "pages", [[], [(1, "http://a.net/es/"), (2, "http://a.net/de/")]]
)
def test_blocks_only_by_rule_when_training_data_lacks_a_class(spark, pages):
    result_df = classify_urls(table(spark, pages, PAGES_SCHEMA), queries.URL_RULES)
    assert (
        rows(result_df, "page_id", "verdict") == [(1, BLOCK), (2, ALLOW)][: len(pages)]
    )


def test_sample_page_probabilities_are_calibrated_without_python_udfs(
    spark, sample_dir
):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow", physical_plan(result_df))
    matched_pdf = result_df.where("rule IS NOT NULL").toPandas()
    errors = matched_pdf["block_probability"] - (matched_pdf["verdict"] == BLOCK)
    assert abs(errors.mean()) < 0.05 and (errors**2).mean() < 0.05
