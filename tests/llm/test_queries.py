"""Test the built-in queries on the sample corpus against reference SQL, pure-Python references and held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tests.comparison import assert_same_rows, plan_of, run_sql
from tests.llm.test_packing import reference_chunks, sequence_lengths
from tests.llm.test_pii import BASE, reference_base_spans
from tests.llm.test_simhash import reference_clusters
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from wattledger.llm import queries
from wattledger.llm.pii import extract_pii_candidates
from wattledger.llm.quality_rules import compute_quality_metrics

QUERIES_WITH_REFERENCE_SQL = [
    queries.benchmark_decontamination,
    queries.line_dedup,
    queries.substring_dedup,
    queries.quality_rules,
]


@pytest.fixture(scope="module")
def docs(spark, small_archive):
    return (
        queries.read_dataset(spark, small_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("report", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_archive, report):
    assert_same_rows(
        report(spark, medium_archive),
        run_sql(queries.get_reference_sql(report.__name__), medium_archive),
    )


def test_simhash_near_dedup_matches_reference(spark, small_archive, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_clusters(docs)
    ]
    assert sorted(queries.simhash_near_dedup(spark, small_archive).collect()) == sorted(
        expected
    )


def test_suffix_array_dedup_matches_reference(spark, small_archive, docs):
    expected = [
        (*fields, sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in reference_suffix_dedup(docs, 100)
    ]
    assert sorted(queries.suffix_array_dedup(spark, small_archive).collect()) == sorted(
        expected
    )


def test_best_fit_packing_matches_reference(spark, small_archive, docs):
    packed_rows = queries.best_fit_packing(spark, small_archive).collect()
    expected = [
        (*chunk, zlib.crc32(token_ids))
        for *chunk, token_ids in reference_chunks(docs, 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = sequence_lengths(packed_rows, 2048).values()
    assert sum(lengths) > 0.98 * 2048 * len(lengths)


def test_pii_query_matches_reference(spark, small_archive, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, small_archive).collect()
    }
    for doc_id, text in docs:
        spans = reference_base_spans(text)
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(kind for kind, *_ in spans)
        assert rows_by_id[doc_id][1:6] == (
            *(counts[kind] for kind in BASE),
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        extra_spans = set(rows_by_id[doc_id].spans.split(",")) ^ set(serialized_spans)
        assert Counter(
            span.partition(":")[0] for span in extra_spans if span
        ) == Counter(secret=text.count('token = "'))


def test_quality_classifier_is_accurate_on_held_out_labels(spark, medium_archive):
    scored_df = queries.quality_classifier(spark, medium_archive)
    rows = scored_df.join(
        queries.read_dataset(spark, medium_archive, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert queries.read_training_labels(spark, medium_archive).count() == len(
        rows
    ) - len(is_correct)


def test_url_filters_classify_every_page_without_python_udfs(spark, medium_archive):
    result_df = queries.url_filters(spark, medium_archive)
    rows = result_df.collect()
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert len(rows) == queries.read_dataset(spark, medium_archive, "pages").count()
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.block_score > 0.5 else "allow")
        for row in rows
    )
    assert "Python" not in plan_of(result_df)


def test_quality_metrics_line_dedup_and_pii_need_no_python_workers(
    spark, small_archive
):
    docs_df = queries.read_dataset(spark, small_archive, "documents")
    for plan in map(
        plan_of,
        (
            compute_quality_metrics(docs_df),
            extract_pii_candidates(docs_df),
            queries.line_dedup(spark, small_archive),
        ),
    ):
        assert "Python" not in plan and "Arrow" not in plan
    assert "Exchange" not in plan_of(compute_quality_metrics(docs_df)) + plan_of(
        queries.benchmark_decontamination(spark, small_archive)
    )
