"""Test boosted trees against a reference traversal, and the quality classifier on synthetic clean and junk text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from wattledger.llm.boosting import (
    ArrayExamples,
    BoostingParams,
    DataFrameExamples,
    train_forest,
)
from wattledger.llm.quality_classifier import (
    FEATURE_NAMES,
    score_quality,
    extract_features,
    train_quality_model,
)
from wattledger.llm.texts import Texts

LABELS_SCHEMA = "doc_id long, quality int"


def generate_examples(count, seed):
    features = np.random.default_rng(seed).integers(0, 20, (count, 3)).astype(float)
    return features, (
        (features[:, 0] > 5) & (features[:, 1] < 12) | (features[:, 2] > 16)
    ).astype(float)


def reference_probability(forest, row):
    margin = 0
    for features, thresholds, values in zip(
        forest.features, forest.thresholds, forest.values
    ):
        node = 0
        for _ in range(forest.depth):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += values[node]
    return 1 / (1 + np.exp(-margin))


def test_forest_is_accurate_and_matches_reference_traversal():
    forest = train_forest(
        ArrayExamples(*generate_examples(2000, 0), 64), BoostingParams(20, 3, 0.3)
    )
    features, labels = generate_examples(300, 1)
    assert forest.probabilities(features) == pytest.approx(
        [reference_probability(forest, row) for row in features]
    )
    assert ((forest.probabilities(features) > 0.5) == labels).mean() > 0.99


def test_distributed_training_matches_in_memory_training(spark):
    (features, labels), names, params = (
        generate_examples(401, 0),
        ["a", "b", "c"],
        BoostingParams(3, 2, 0.5, bins=8),
    )
    train_df = spark.createDataFrame(pa.table([*features.T, labels], [*names, "label"]))
    forest = train_forest(DataFrameExamples(train_df, names, 8), params)
    expected = train_forest(ArrayExamples(features, labels, 8), params).probabilities(
        features
    )
    assert [
        prob for (prob,) in train_df.select(forest.probability_column(names)).collect()
    ] == pytest.approx(expected)


def test_features_match_hand_computed_values():
    features, null_features = extract_features(
        Texts.of(pa.array(["Ab Ab 1! stop", None]))
    )
    expected = {
        "upper_case_share": 2 / 13,
        "digit_share": 1 / 13,
        "words": 4,
        "word_entropy": 1.5,
    }
    expected |= {
        "distinct_word_share": 0.75,
        "commonest_word_share": 0.5,
        "doubled_word_share": 0.25,
    }
    expected |= {"mean_word_bytes": 2.5, "short_word_share": 0.75}
    assert {
        name: features[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not null_features.any()


def test_classifier_separates_junk_from_clean_text_on_holdout(either_spark):
    rng = random.Random(0)
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:9] * 40,
    ]
    docs = [
        (doc_id, transforms[doc_id % 5](generate_text(rng, rng.randint(20, 150))))
        for doc_id in range(500)
    ]
    labels = [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(300)]
    labels += [(0, 1), (None, 0), (301, None), (999, 1), (2, 7)]
    docs_df = make_docs_df(either_spark, [*docs, docs[0], (None, "x")])
    labels_df = with_conflicting_columns(
        either_spark.createDataFrame(labels, LABELS_SCHEMA), "text"
    )
    model = train_quality_model(
        with_conflicting_columns(docs_df), labels_df, max_examples=200
    )
    holdout_rows = score_quality(docs_df, model).filter("doc_id >= 300").collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 5 < 2) for row in holdout_rows])
        >= 0.98
    )

    edge_case_rows = score_quality(
        with_conflicting_columns(
            make_docs_df(either_spark, generate_edge_case_docs()), "score"
        ),
        model,
    ).collect()
    assert len(edge_case_rows) == len(generate_edge_case_docs()) and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )
    assert len({(row.text or "", row.score) for row in edge_case_rows}) == len(
        {row.text or "" for row in edge_case_rows}
    )
    assert_conflicting_columns_preserved(edge_case_rows)


def test_score_defaults_to_half_without_training_data(spark):
    model = train_quality_model(
        make_docs_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(make_docs_df(spark, []), model).collect() == []
    assert [
        row.score
        for row in score_quality(
            make_docs_df(spark, [(1, "a"), (2, None)]), model
        ).collect()
    ] == [0.5, 0.5]
