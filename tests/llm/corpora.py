"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "ten", "vü", "zo", "Ba", "Ñu")
_WORD_SEPARATORS = (" ",) * 12 + ("  ", "\n", "\t", "\r\n", "\x0b", ", ", ". ")

# Column names that the operators use internally.
INTERNAL_NAMES = (
    "found",
    "FOUND_",
    "key",
    "places",
    "text_hash",
    "start",
    "end",
    "row",
    "page",
    "stream",
    "label",
    "words",
    "root",
    "fold",
    "suffix",
    "value",
    "_salt",
    "_key_hash",
    "a.b",
    "odd `name",
)


def generate_text(rng: random.Random, num_words: int, max_syllables: int = 3) -> str:
    """Generate random words separated by irregular whitespace and punctuation."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(_WORD_SEPARATORS) for word in words)


def generate_edge_case_docs(seed: int = 1) -> list[Doc]:
    """Generate duplicates, near-duplicates, shared and periodic passages and other edge cases, with unsorted ids."""
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 400)
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(20)]
    texts += [
        generate_text(rng, rng.randint(0, 40))
        + passage
        + generate_text(rng, rng.randint(0, 40))
        for _ in range(8)
    ]
    texts += [original] * 4 + [
        original.upper(),
        original[:900],
        original[450:],
        passage + passage,
    ]
    texts += [
        original[:pos] + "changed " + original[pos:] for pos in range(100, 1500, 200)
    ]
    texts += [
        "ha " * 300,
        "ha " * 80,
        "a" * 400,
        "é" * 130,
        "ab" * 99,
        "x\0y " * 70,
        "🙂 \u00a0\u2028 " * 60,
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "one",
        "one two",
        "One  Two",
        generate_text(rng, 12_000),
    ]
    docs: list[Doc] = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    duplicate_text = generate_text(rng, 90)
    max_id = 2**63 - 1
    duplicates = [
        (600, duplicate_text),
        (600, duplicate_text),
        (601, original),
        (601, original),
        (max_id, passage),
    ]
    return [
        *docs,
        *duplicates,
        (602, passage),
        (602, generate_text(rng, 90)),
        (None, original),
        (None, "alone"),
        (None, None),
    ]


def make_docs_df(
    spark: SparkSession,
    docs: Iterable[Doc],
    column_names: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Build a DataFrame of ids and texts with three partitions."""
    docs = list(docs)
    columns = [
        pa.array([doc[0] for doc in docs], pa.int64()),
        pa.array([doc[1] for doc in docs], pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, list(column_names))).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a string column for each internal name and each of the given operator output columns."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*INTERNAL_NAMES, *output_columns))
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that the `INTERNAL_NAMES` columns added by `with_conflicting_columns` are unchanged in every row."""
    assert rows and all(row[name] == name for row in rows for name in INTERNAL_NAMES)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
