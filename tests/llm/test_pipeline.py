"""Test the five pipeline stages on a synthetic corpus designed to exercise each of them."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from wattledger.sources.scratch import Saved

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nSubscribe to our letter."


def make_documents_df(spark, docs):
    return spark.createDataFrame(
        [(doc_id, text, None, "site", len(text or "")) for doc_id, text in docs],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the clean texts.

    IDs 0-99 are prose, some with a footer; 100-149 are low quality; 150 duplicates 1; 151 quotes the benchmark.
    """
    rng = random.Random(0)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    question = generate_text(rng, 15)
    clean_texts = [generate_text(rng, 120).replace("\n", " ") for _ in range(100)]
    docs = [
        (doc_id, text + FOOTER * (doc_id % 2))
        for doc_id, text in enumerate(clean_texts)
    ]
    docs += [
        (doc_id, generate_text(rng, 120).replace(" ", "$$$ "))
        for doc_id in range(100, 150)
    ]
    docs += [
        (150, clean_texts[1]),
        (151, generate_text(rng, 60) + question + generate_text(rng, 45)),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(20, 140)]
    make_documents_df(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_docs_df(spark, [(1, question)], ("item_id", "text")).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir, clean_texts


def run_stages(spark, docs_df, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = Saved(stage(spark, docs_df, corpus_dir)).rows
        yield docs_df


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    corpus_dir, clean_texts = corpus
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = list(run_stages(spark, docs_df, corpus_dir))
    ids_per_stage = [sorted({row.doc_id for row in df.collect()}) for df in stage_dfs]
    assert ids_per_stage == [
        [*range(100), *extra_ids]
        for extra_ids in ([150, 151], [150, 151], [151], [], [])
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert [(row.text, row.n_chars) for row in sorted(stage_dfs[3].collect())] == [
        (text, len(text)) for text in clean_texts
    ]
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(
        stage_dfs[-1].collect()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, corpus, name):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, generate_edge_case_docs()),
        "score",
        "n_hit",
        "n_removed",
        "clean_text",
        "spans",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus[0])
    rows = result_df.collect()
    assert any(row.doc_id is None for row in rows)
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes and {row.score for row in rows} == {
            "score"
        }
        assert_conflicting_columns_preserved(rows)


def test_all_stages_handle_empty_input(spark, corpus):
    assert [
        df.count() for df in run_stages(spark, make_documents_df(spark, []), corpus[0])
    ] == [0] * 5
