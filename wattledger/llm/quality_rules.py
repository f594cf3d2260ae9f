"""Heuristic quality rules, with results stored in a ledger of per-document failure bitmasks.

The text is scanned once to compute all metrics and evaluate all rules. Policies and ablations then read only
the ledger, which holds a few numbers per document. Only built-in functions are used, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    getbit,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wattledger.functions.columns import alias_columns
from wattledger.llm.frames import WHITESPACE, let, text_or_empty, extract_words
from wattledger.sources.scratch import Saved

# Common English insults, in lowercase.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate over the quality metrics that is true for failing documents. Never reuse a rule's `bit`."""

    bit: int
    name: str
    fails: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(
        2, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"
    ),
    QualityRule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(4, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(5, "shouting", "100 * n_capitals > 40 * word_chars"),
    QualityRule(6, "abusive", "n_abusive >= 2 AND 1000 * n_abusive > n_words"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass to be kept. Published versions are immutable."""

    version: str
    rules: Sequence[QualityRule]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self) -> Column:
        """Return a boolean column that is true for ledger rows that pass every rule in the policy."""
        return col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("v1", RULES[:2])
FORMAT_POLICY = QualityPolicy("v2", RULES[:6])
CURRENT_POLICY = QualityPolicy("v3", RULES[:7])
POLICIES = (BASE_POLICY, FORMAT_POLICY, CURRENT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Return `doc_id` and the following counts for each input row. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`, `n_capitals`: number of characters in `#*$%&|<>` and in A-Z, respectively.
    - `n_lines`, `n_dup_lines`: number of non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.
    - `n_abusive`: number of abusive words, ignoring case and surrounding punctuation.

    Null text is treated as empty. IDs may be null or duplicated. Runs in O(n log n) for a text of n words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_df = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)) != ""
            ),
        }
    )
    abusive_alternation = "|".join(rf"\Q{word}\E" for word in abusive_words) or "(?!)"
    abusive_pattern = rf"[\s\p{{Punct}}](?i:{abusive_alternation})(?!\p{{L}})"
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_ascii_chars(text, "[#*$%&|<>]"),
        "n_capitals": _count_ascii_chars(text, "[A-Z]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > 3, _count_words_in_repeated_trigrams(words)
        ).otherwise(0),
        "n_abusive": regexp_count(concat(lit(" "), text), lit(abusive_pattern)),
    }
    return split_df.select(
        "doc_id",
        *alias_columns({name: metric.cast("long") for name, metric in metrics.items()}),
    )


def build_ledger(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, path: str | None = None
) -> DataFrame:
    """Write each document's metrics and `failed_rules` bitmask to a new `path`, or to scratch storage by default.

    `RULES` uses strict comparisons, so a value exactly at a threshold passes. Empty text fails only `too_few_words`.
    """
    bits = [when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules]
    ledger = compute_quality_metrics(docs).withColumn(
        "failed_rules",
        reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, lit(0).cast("long")),
    )
    if path is None:
        return Saved(ledger).rows
    ledger.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the columns `kept` (whether the document passes), `policy` (the version) and `reasons` (failed rules)."""
    reasons = [
        when(getbit("failed_rules", lit(rule.bit)) == 1, rule.name)
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy": lit(policy.version),
            "reasons": concat_ws(",", *reasons),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. Returns no rows for an empty ledger.

    `kept` counts the documents that pass the full policy, and `failed` those that fail the rule. `regained` and
    `regained_words` count the additional documents and words kept without the rule. `implied_rules` is the bitmask
    of other rules that fail whenever this one does; a rule that implies another is redundant. The ledger is
    pre-aggregated by distinct bitmask.
    """
    mask_counts = ledger.groupBy("failed_rules").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        struct(
            *alias_columns({"policy": lit(policy.version), "rule": lit(rule.name)}),
            *_mask_columns(policy, rule),
        )
        for policy in policies
        for rule in policy.rules
    ]
    exploded_df = mask_counts.select("*", inline(array(*policy_rule_pairs))).withColumn(
        "bits", expr("failed_rules & policy_mask")
    )
    return exploded_df.groupBy("policy", "rule").agg(
        expr("sum(IF(bits = 0, docs, 0)) AS kept"),
        expr("sum(IF(bits & rule_mask != 0, docs, 0)) AS failed"),
        expr("sum(IF(bits = rule_mask, docs, 0)) AS regained"),
        expr("sum(IF(bits = rule_mask, words, 0)) AS regained_words"),
        expr(
            "bit_and(bits & ~rule_mask) FILTER (WHERE bits & rule_mask != 0) AS implied_rules"
        ),
    )


def _mask_columns(policy: QualityPolicy, rule: QualityRule) -> list[Column]:
    return alias_columns(
        {
            "policy_mask": lit(policy.mask).cast("long"),
            "rule_mask": lit(1 << rule.bit).cast("long"),
        }
    )


def _count_ascii_chars(text: Column, char_class: str) -> Column:
    return octet_length(text) - octet_length(regexp_replace(text, char_class, ""))


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    shifted = [
        F.slice(words, offset + 1, n_trigrams).alias(name)
        for offset, name in enumerate("abc")
    ]
    trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("place"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_next(rank: Column) -> Column:
            current = sorted_trigrams[rank - 1]
            following = sorted_trigrams[rank]
            return (
                (current.c == following.c)
                & (current.b == following.b)
                & (current.a == following.a)
            )

        def get_word_positions(rank: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[rank - lag].place + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        duplicate_ranks = F.filter(sequence(lit(1), n_trigrams - 1), equals_next)
        return size(
            array_distinct(flatten(transform(duplicate_ranks, get_word_positions)))
        )

    return let(trigrams, count_covered_words)
