"""Test URL rules on hand-written cases and the boosted-tree model on held-out URLs. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from wattledger.functions.columns import alias_columns
from wattledger.llm.boosting import BoostingParams
from wattledger.llm.queries import URL_RULES
from wattledger.llm.url_filter import (
    UrlRule,
    filter_urls,
    lexical_features,
    train_url_model,
    generate_weak_labels,
)

LABELED_URLS_SCHEMA = "url string, blocked boolean"
LONG_PATH = "/fr/" + "a1" * 200_000

CASES = [
    (
        "https://WWW.Example.com/en/1?x=/y#z",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x?y://NET/es/a\nb://c/", "net", "/es/a\nb://c/", "net/es/", "block"),
    ("://É.net" + LONG_PATH, "É.net", LONG_PATH, "net/fr/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    return make_docs_df(spark, enumerate(urls), ("page_id", "url"))


@pytest.fixture(scope="module")
def untaught(spark):
    return train_url_model(
        spark.createDataFrame([], LABELED_URLS_SCHEMA),
        boosting=BoostingParams(1, 2, 0.5),
    )


def test_longest_matching_rule_takes_precedence(spark, untaught):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[0] for case in CASES]), "host", "Verdict", "score"
    )
    rows = sorted(filter_urls(pages_df, URL_RULES, untaught).collect())
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == CASES
    assert {row.block_score for row in rows} == {0.5}
    assert_conflicting_columns_preserved(rows)


def test_weak_labels_break_ties_by_rule_order_and_fall_back_to_spam_words(spark):
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "x.org", "/")]
    pages_df = make_pages_df(
        spark,
        ["http://x.org/abc", "http://bet.x.org/", "http://alphabet.net/bet", None],
    )
    labels = [
        [
            blocked
            for _, blocked in sorted(generate_weak_labels(pages_df, rule_set).collect())
        ]
        for rule_set in (rules, rules[::-1], [])
    ]
    assert labels == [[False, False, True], [False, False, False], [False, True, False]]


def test_lexical_features_match_expected_values(spark):
    features_df = make_pages_df(
        spark, ["h://a-b.c/12/3?utm_id=4&x#y&z", "aabc"]
    ).select("page_id", *alias_columns(lexical_features()))
    full_url_row, plain_text_row = sorted(features_df.collect())
    assert full_url_row[1:7] == (29, 5, 2, 1, 2, 4 / 29) and (
        full_url_row.parameters,
        full_url_row.tracking_parameters,
    ) == (2, 1)
    assert plain_text_row.url_entropy == pytest.approx(1.5)


def test_model_classifies_held_out_urls_by_structure_and_suffix(either_spark):
    rng = random.Random(0)
    templates = [
        ("https://news.site{0}.org/story/{1}", False),
        ("https://news.site{0}.org/story/{1}.html", False),
        ("https://news.site{0}.biz/story/{1}", True),
        ("https://news.site{0}.org/{2}?a={1}&b={2}&c=1", True),
    ]
    urls = [
        (
            template.format(
                rng.randint(1, 200), rng.randint(1, 999), rng.getrandbits(40)
            ),
            blocked,
        )
        for template, blocked in templates * 200
    ]
    train_df = either_spark.createDataFrame(
        [*urls[:600], urls[0], (None, True), ("http://x", None)], LABELED_URLS_SCHEMA
    )
    model = train_url_model(
        with_conflicting_columns(train_df), 400, BoostingParams(3, 2, 0.5)
    )
    predictions = filter_urls(
        either_spark.createDataFrame(urls[600:], LABELED_URLS_SCHEMA), [], model
    ).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions)
        >= 0.98 * 200
    )


def test_empty_input_returns_no_rows(spark, untaught):
    assert filter_urls(make_pages_df(spark, []), URL_RULES, untaught).collect() == []
