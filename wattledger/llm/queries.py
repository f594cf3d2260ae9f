"""Predefined reports that run each corpus operator on a full table and summarize the result per row.

Each takes a SparkSession and a folder of Parquet datasets: `documents` (`doc_id`, `text`, `source`), `labels`
(`doc_id`, `quality`), `benchmark` (`item_id`, `text`) and `pages` (`page_id`, `url`).
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from wattledger.llm.decontamination import decontaminate
from wattledger.llm.frames import extract_words
from wattledger.llm.line_dedup import remove_boilerplate
from wattledger.llm.packing import pack_pieces
from wattledger.llm.pii import find_pii
from wattledger.llm.pii_labelers import BASE_PII_TYPES
from wattledger.llm.quality_classifier import score_quality, train_quality_model
from wattledger.llm.quality_rules import BASE_POLICY, apply_policy, build_ledger
from wattledger.llm.simhash import find_near_duplicate_groups
from wattledger.llm.substring_dedup import remove_repeated_passages
from wattledger.llm.suffix_dedup import remove_repeated_bytes
from wattledger.llm.tokenizing import tokenize_documents, get_tokenizer_path
from wattledger.llm.url_filter import (
    UrlRule,
    filter_urls,
    train_url_model,
    generate_weak_labels,
)

MIN_QUALITY_SCORE = 0.3
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return a report's independent DuckDB reference query. Only reports expressible in SQL have one."""
    return (files("wattledger.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels, excluding the 20% held out for evaluation."""
    return read_dataset(spark, folder, "labels").filter(~_is_held_out())


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the default tokenizer and add a checksum of each piece's token IDs."""
    return tokenize_documents(
        docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_dataset(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words in each document that match the benchmark, with a summary of the matched items."""
    matches_df = decontaminate(
        read_dataset(spark, folder, "documents"),
        read_dataset(spark, folder, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by its matching rule, falling back to a tree model trained on the rules and spam hosts."""
    pages = read_dataset(spark, folder, "pages").select("page_id", "url")
    classified_df = filter_urls(
        pages, URL_RULES, train_url_model(generate_weak_labels(pages, URL_RULES))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    docs = read_dataset(spark, folder, "documents")
    scored_df = score_quality(
        docs, train_quality_model(docs, read_training_labels(spark, folder))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes removed as repeats of 100+ bytes, and a digest of the remainder."""
    cleaned_df = remove_repeated_bytes(
        read_dataset(spark, folder, "documents").select("doc_id", "text")
    )
    n_spans = size("spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines from each document, using `source` as a proxy for the host."""
    cleaned_df = remove_boilerplate(read_dataset(spark, folder, "documents"), "source")
    return cleaned_df.select(
        "doc_id", "source", "n_lines", "n_removed", col("clean_text").alias("text")
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of 2,048 tokens."""
    return pack_pieces(
        tokenize_with_checksums(read_dataset(spark, folder, "documents")).drop("ids")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents, and return word counts and a digest of the remainder."""
    cleaned_df = remove_repeated_passages(read_dataset(spark, folder, "documents"))
    digest = sha2(concat_ws(" ", extract_words(col("clean_text"))), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policies."""
    evaluated_df = apply_policy(build_ledger(read_dataset(spark, folder, "documents")))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "policy",
        "reasons",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans, which are always reported."""
    pii_df = find_pii(read_dataset(spark, folder, "documents"))
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return pii_df.select(
        "doc_id",
        *(
            _count_occurrences(base_spans["kind"], pii_type).alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
