"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` datasets.
All stages except the last preserve the input columns, regardless of their names. Null ids, duplicate
rows and long texts are handled as documented by each stage's operator. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from wattledger.llm.decontamination import decontaminate
from wattledger.llm.line_dedup import remove_boilerplate
from wattledger.llm.packing import assemble_sequences, pack_pieces
from wattledger.llm.quality_classifier import score_quality, train_quality_model
from wattledger.llm.queries import (
    MIN_QUALITY_SCORE,
    tokenize_with_checksums,
    read_dataset,
    read_training_labels,
)
from wattledger.llm.simhash import drop_near_duplicates
from wattledger.session import build_session
from wattledger.sources.scratch import Saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If no document is labelled, all are kept."""
    model = train_quality_model(docs, read_training_labels(spark, sf_dir))
    return (
        score_quality(_wrap_rows(docs), model)
        .filter(col("score") >= MIN_QUALITY_SCORE)
        .select("row.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute `n_chars` for changed documents. No rows are dropped."""
    wrapped_df = _wrap_rows(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    cleaned_df = remove_boilerplate(wrapped_df, col("row.source"))
    n_chars = when(col("n_removed") > 0, length("clean_text")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("clean_text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the text around a quoted question often contains the answer."""
    contamination_df = decontaminate(
        _wrap_rows(docs), read_dataset(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(col("n_hit") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a sequence. Null text is treated as empty."""
    return pack_pieces(tokenize_with_checksums(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`, checkpointing each result to shared storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = Saved(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.release()
    return docs


def main() -> None:
    """Write a corpus's training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="holds the Parquet datasets documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new Parquet folder, with one row per sequence"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.folder)).write.parquet(args.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a `row` struct, so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
