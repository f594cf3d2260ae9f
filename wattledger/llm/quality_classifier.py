"""Score document quality using histogram-based gradient-boosted trees over full-text features.

The model is trained on a bounded sample of labelled documents. Scoring needs no shuffle: each task
extracts features for a batch of texts and evaluates all trees on the batch in one vectorised pass.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from wattledger.llm.arrays import is_run_start, run_lengths
from wattledger.llm.boosting import ArrayExamples, BoostingParams, Forest, train_forest
from wattledger.llm.frames import WHITESPACE, bounded_sample, text_bytes
from wattledger.llm.texts import Texts, iter_chunks

# Each byte class's fraction of a text is one feature. A byte belongs to the first class that contains it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "line_break": b"\n",
    "space": WHITESPACE.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "quote_or_dash": b"\"'()-",
    "symbol": bytes(range(128)),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_LOOKUP = bytes(
    [code in class_bytes for class_bytes in _BYTE_CLASSES.values()].index(True)
    for code in range(256)
)

FEATURE_NAMES = (
    *(f"{class_name}_share" for class_name in _BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "word_entropy",
)

DEFAULT_BOOSTING_PARAMS = BoostingParams(trees=60, depth=4, learning_rate=0.2)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> Forest:
    """Train a model on at most `max_examples` documents that have a `quality` of 0 or 1 in `labels_df`.

    Labels with a null ID, any other value or no matching document are ignored. A document with multiple labels
    counts once, using their mean, and texts that share an ID are deduplicated to one example.
    With no training examples, the model scores every text 0.5.
    """
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    )
    sampled_labels_df = bounded_sample(
        valid_labels_df.groupBy("doc_id").agg(avg("quality").alias("label")),
        max_examples,
    )
    features_udf = arrow_udf(_extract_feature_lists, "array<double>")
    examples = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "label", features_udf(text_bytes()).alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return train_forest(
        ArrayExamples(features, examples["label"].to_numpy(), params.bins), params
    )


def score_quality(docs_df: DataFrame, model: Forest) -> DataFrame:
    """Add `score`, the predicted probability that a text is high quality.

    The score depends only on the text, so duplicate rows get the same score and the ID may be null. Null text is
    treated as an empty string, whose features are all zero. Long texts are not truncated.
    """

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(extract_features(texts))
                    for _, texts in iter_chunks(column)
                ]
            )
        )

    return docs_df.withColumn("score", score(text_bytes()))


def extract_features(texts: Texts) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in `FEATURE_NAMES`."""
    return np.column_stack((_byte_class_fractions(texts), *_word_features(texts)))


def _extract_feature_lists(column: pa.Array) -> pa.Array:
    values = np.concatenate(
        [extract_features(texts).ravel() for _, texts in iter_chunks(column)]
    )
    return pa.FixedSizeListArray.from_arrays(values, len(FEATURE_NAMES)).cast(
        pa.list_(pa.float64())
    )


def _byte_class_fractions(texts: Texts) -> np.ndarray:
    text_lengths = np.diff(texts.bounds)
    num_classes = len(_BYTE_CLASSES)
    flat_indices = np.repeat(np.arange(len(texts)) * num_classes, text_lengths)
    flat_indices += np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    return (
        np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(text_lengths, 1)[:, None]
    )


def _word_features(texts: Texts) -> list[np.ndarray]:
    words = texts.words()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    word_lengths = words.ends - words.starts
    denominators = np.maximum(words.counts, 1)

    def mean_per_word(indices: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / denominators

    text_word_keys = text_indices << 32 | words.numbered()[0]
    sorted_keys = np.sort(text_word_keys)
    term_text_indices = sorted_keys[is_run_start(sorted_keys)] >> 32
    term_counts = run_lengths(sorted_keys)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    return [
        words.counts,
        mean_per_word(text_indices, word_lengths),
        mean_per_word(text_indices, word_lengths <= 3),
        mean_per_word(text_indices, word_lengths >= 20),
        mean_per_word(term_text_indices, None),
        max_term_counts / denominators,
        mean_per_word(text_indices, ~is_run_start(text_word_keys)),
        mean_per_word(
            term_text_indices,
            term_counts * np.log2(denominators[term_text_indices] / term_counts),
        ),
    ]
