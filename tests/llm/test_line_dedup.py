"""Test boilerplate removal against a pure-Python reference implementation and hand-computed cases."""

import random
from collections import Counter

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from wattledger.llm.line_dedup import remove_boilerplate
from wattledger.llm.url_filter import url_host

SCHEMA = "doc_id long, text string, source string"


def reference_line_dedup(docs, max_share, min_pages):
    def split_lines(text):
        return [] if text is None else text.split("\n")

    page_counts = Counter(site for *_, site in docs)
    counts = Counter(
        (site, line)
        for _, text, site in docs
        for line in {raw.strip() for raw in split_lines(text)} - {""}
    )
    boilerplate = {
        key
        for key, count in counts.items()
        if count >= min_pages and count / page_counts[key[0]] > max_share
    }
    for doc_id, text, site in docs:
        clean_lines = [
            line
            for line in split_lines(text)
            if (site, line.strip()) not in boilerplate
        ]
        yield doc_id, site, len(split_lines(text)), len(split_lines(text)) - len(
            clean_lines
        ), text and "\n".join(clean_lines)


def test_boilerplate_removal_matches_reference(either_spark):
    rng = random.Random(0)
    lines = [
        "Home",
        " Home\r",
        "home",
        "© site",
        "",
        " ",
        *(f"story {i}" for i in range(30)),
    ]
    texts = [
        "\n".join(rng.choices(lines, [6] * 6 + [1] * 30, k=rng.randint(0, 6)))
        for _ in range(150)
    ]
    ids = [None, *range(100)]
    sites = ["a", "a", "b", None]
    docs = [
        (rng.choice(ids), text, rng.choice(sites))
        for text in [*texts, None, "Home\nend\n" * 30_000]
    ]
    docs += [*docs[:5], (7, "Home", "a"), (7, "Home", "tiny")]
    docs_df = with_conflicting_columns(
        either_spark.createDataFrame(docs, SCHEMA), "clean_text", "n_lines"
    )
    rows = remove_boilerplate(docs_df, "source", 0.15, 3).collect()
    actual = Counter(
        (row.doc_id, row.source, row.n_lines, row.n_removed, row.clean_text)
        for row in rows
    )
    assert actual == Counter(reference_line_dedup(docs, 0.15, 3))
    assert_conflicting_columns_preserved(rows)


def test_frequency_threshold_is_per_host_and_exclusive(spark):
    texts = [
        "menu\nhalf\none",
        "half\nmenu",
        "menu\nthree\nthree\nthree",
        "four",
        "menu",
        "five",
        "six",
    ]
    docs = [
        (doc_id, text, f"http://{'aAaabbb'[doc_id]}.org/{doc_id}")
        for doc_id, text in enumerate(texts)
    ]
    result_df = remove_boilerplate(
        spark.createDataFrame(docs, "doc_id long, text string, url string"),
        url_host(),
        0.5,
        1,
    )
    clean_texts = [row.clean_text for row in sorted(result_df.collect())]
    assert clean_texts == ["half\none", "half", "three\nthree\nthree", *texts[3:]]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_boilerplate(spark.createDataFrame([], SCHEMA), "source").collect() == []
    )
