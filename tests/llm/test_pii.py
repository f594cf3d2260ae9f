"""Test PII detection against reference regexes and hand-written cases. All names, numbers and keys are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    with_conflicting_columns,
)
from wattledger.llm.pii import find_pii, mask_pii, train_pii_model
from wattledger.llm.weak_supervision import (
    LabelingFunction,
    estimate_reliabilities,
    fit_weak_model,
    add_signals,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

MASKING_CASES = [
    ("🙂 Write to jo.doe+x@mail.example.org.", "🙂 Write to [email]."),
    ("From 10.0.0.255, not 10.0.0.256", "From [ip], not 10.0.0.256"),
    ("Paid by 4111 1111 1111 1111 and +1 (555) 555-0100", "Paid by [card] and [phone]"),
    ("My Visa card is 4929 8231 7745 0012", "My Visa card is [card]"),
    (
        "Call (415) 555-0134 or phone 415.555.0188!",
        "Call [local_phone] or phone [local_phone]!",
    ),
    ("SSN: 219-09-9999", "SSN: [national_id]"),
    ('token = "9f8b7c6d5e4f30211a2b3c4d5e6f708192a3b4c5"', 'token = "[secret]"'),
    ("Dear Dr. Quill, meet Maria Ortega.", "Dear Dr. [name], meet [name]."),
    ("She lives at 12 Old Mill Road.", "She lives at [address]."),
    ("1.2.3.4@example.com", "[email]"),
]
NO_PII_TEXTS = [
    "The figure 4929823177450012 and order 5500 1234 0000 7782 are public.",
    "See commit 9f8b7c6d5e4f30211a2b3c4d5e6f708192a3b4c5 of version 300.1.2.3, licence 4.0.",
    "Read the-best-holiday-ideas-for-the-summer-of-2024 on 2024-01-15. New York is far.",
    None,
]


def reference_base_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(BASE.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def extract_base_spans(row):
    return tuple(
        (span.kind, span.start, span.end) for span in row.spans if span.is_base
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"@.-+( )_é🙂\n", "a@b.c", "1.", "25", "0001.2.", "1.2.3.4"]
    fragments += ["4111111111111111", "+1 555", "5550100", "0000"]
    fuzz_docs = [(i // 2, "".join(rng.choices(fragments, k=30))) for i in range(600)]
    docs = [
        *generate_edge_case_docs(),
        *fuzz_docs,
        *fuzz_docs[:9],
        (None, "a@b.c_d@e.f+g@h.i"),
    ]
    rows = find_pii(
        with_conflicting_columns(make_docs_df(spark, docs), "spans")
    ).collect()
    expected = [(doc_id, reference_base_spans(text)) for doc_id, text in docs]
    assert Counter((row.doc_id, extract_base_spans(row)) for row in rows) == Counter(
        expected
    )
    assert {kind for _, spans in expected for kind, *_ in spans} == set(BASE)
    assert_conflicting_columns_preserved(rows)


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = ["a" * 400_000, "1 " * 200_000, "7" * 400_000, "a@b" + ".c" * 200_000]
    texts += ["x@y.z " * 10_000, "+1" + "(" * 400_000]
    rows = sorted(
        find_pii(make_docs_df(spark, enumerate(texts))).drop("text").collect()
    )
    assert [len(extract_base_spans(row)) for row in rows] == [0, 0, 0, 1, 10_000, 0]


def test_classifier_adds_spans_without_false_positives(spark):
    cases = [*MASKING_CASES, *zip(NO_PII_TEXTS, NO_PII_TEXTS)]
    docs_df = make_docs_df(spark, enumerate(text for text, _ in cases))
    for model in (None, train_pii_model(make_docs_df(spark, []))):
        masked_rows = sorted(mask_pii(find_pii(docs_df, model)).collect())
        assert [row.clean_text for row in masked_rows] == [
            expected for _, expected in cases
        ]


def test_weak_supervision_recovers_reliabilities_and_labels_from_votes(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], 6000)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((6000, 4)) < accuracies, 1, -1)
        * (rng.random((6000, 4)) < 0.8)
    )
    estimates = estimate_reliabilities(votes, np.ones(6000), np.full(4, 0.75))
    assert (
        estimates == pytest.approx(accuracies, abs=0.1)
        and (np.diff(estimates) < 0).all()
    )

    votes_df = spark.createDataFrame(
        np.column_stack((votes, true_labels)).tolist(),
        "a int, b int, c int, d int, truth int",
    )
    labeling_functions = [
        LabelingFunction(name, 0.75, f"{name} > 0", f"{name} < 0") for name in "abcd"
    ]
    signals_df = add_signals(
        votes_df,
        labeling_functions,
        {"looks_real": "truth > 0", "looks_fake": "truth < 0"},
    )
    predictions = signals_df.select(
        "truth", fit_weak_model(signals_df, labeling_functions).probability()
    ).collect()
    assert np.mean(
        [(label > 0) == (prob > 0.5) for label, prob in predictions]
    ) > np.mean(np.sign(votes.sum(axis=1)) == true_labels)


def test_empty_input_returns_no_rows(spark):
    assert mask_pii(find_pii(make_docs_df(spark, []))).collect() == []
