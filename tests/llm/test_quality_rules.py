"""Test quality metrics against a pure-Python reference, and policies and ablations against hand-computed results.

The low-quality and abusive texts are synthetic.
"""

import re
from collections import Counter

from tests.llm.corpora import (
    generate_edge_case_docs,
    make_docs_df,
    split_words,
    with_conflicting_columns,
)
from wattledger.llm.quality_rules import (
    FORMAT_POLICY,
    POLICIES,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    compute_quality_metrics,
)


def make_distinct_words(count):
    return " ".join(f"word{i}" for i in range(count))


def reference_metrics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    char_counts = [
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    ]
    return (
        len(words),
        sum(map(len, words)),
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


CASES = [
    (make_distinct_words(50), ""),
    (make_distinct_words(49), "too_few_words"),
    (None, "too_few_words"),
    (make_distinct_words(30) + " again" * 30, ""),
    (make_distinct_words(30) + " again" * 31, "repeated_phrases"),
    (make_distinct_words(50).replace("word", "unreasonablylong"), "odd_word_length"),
    (make_distinct_words(50) + "#" * 5, ""),
    (make_distinct_words(50) + "#" * 6, "many_symbols"),
    (make_distinct_words(50) + "\nmenu" * 4, "repeated_lines"),
    (make_distinct_words(50).upper(), "shouting"),
    (make_distinct_words(20).upper(), "too_few_words,shouting"),
    ("Idiot, " + make_distinct_words(50) + " (moron)", "abusive"),
    ("idiot " + make_distinct_words(50) + " oxymoron idiotípico", ""),
]


def test_metrics_match_reference(spark):
    docs = [*generate_edge_case_docs(), (1, "a b a b a"), (2, "a a a"), (3, "a a a a")]
    docs += [(4, "<#>\n\n \n<#>\n<#> \n \n"), (5, "z " * 200_000)]
    rows = (
        compute_quality_metrics(
            with_conflicting_columns(make_docs_df(spark, docs), "n_words", "lines")
        )
        .drop("n_abusive")
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in docs
    )


def test_policies_and_ablations_use_only_persisted_ledger(spark, tmp_path):
    build_ledger(
        make_docs_df(spark, enumerate(text for text, _ in CASES)),
        path=str(tmp_path / "ledger"),
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    rows = sorted(apply_policy(ledger_df).collect())
    assert [(row.reasons, row.kept) for row in rows] == [
        (reasons, not reasons) for _, reasons in CASES
    ]
    assert [
        apply_policy(ledger_df, policy).filter("kept").count() for policy in POLICIES
    ] == [9, 5, 4]

    ablations = {
        (row.policy, row.rule): row[2:]
        for row in compute_rule_ablations(ledger_df).collect()
    }
    assert len(ablations) == sum(len(policy.rules) for policy in POLICIES)
    assert ablations["v1", "too_few_words"] == (9, 3, 3, 69, 0)
    assert ablations["v2", "too_few_words"] == (5, 3, 2, 49, 0)
    assert ablations["v3", "shouting"] == (4, 2, 1, 50, 0)
    short_doc_ablations = compute_rule_ablations(
        ledger_df.filter("n_words < 50"), [FORMAT_POLICY]
    ).collect()
    assert {
        row.rule: row.implied_rules for row in short_doc_ablations if row.failed
    } == {"too_few_words": 0, "shouting": 1}


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = build_ledger(make_docs_df(spark, []))
    assert (
        apply_policy(ledger_df).collect()
        == compute_rule_ablations(ledger_df).collect()
        == []
    )
