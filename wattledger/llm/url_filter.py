"""Classify URLs by host and path rules, falling back to gradient-boosted trees on lexical features.

Rows are processed with built-in functions only: the trees are trained from Spark aggregations and applied as
one SQL expression. Only counts are grouped by host, so the job tolerates any amount of host skew.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from wattledger.functions.columns import alias_columns
from wattledger.llm.boosting import (
    BoostingParams,
    Forest,
    DataFrameExamples,
    train_forest,
)
from wattledger.llm.frames import bounded_sample
from wattledger.operators.joins import LookupTable

DEFAULT_BOOSTING = BoostingParams(trees=10, depth=3, learning_rate=0.5, bins=32)

# Words that indicate gambling, adult and pharmacy spam hosts.
SPAM_WORDS = (
    "adult",
    "bet",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "slots",
    "viagra",
    "xxx",
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NUM_FOLDS = 4
_PRIOR_URL_COUNT = 10


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the URLs on a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The host and path as one string."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return whether the rule matches a row's `url`."""
        return concat(lit("."), url_host()).endswith(
            f".{self.host}"
        ) & url_path().startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """The trained trees and the lookup table of suffix counts used for their block rate features."""

    forest: Forest
    suffix_counts: LookupTable


def url_host() -> Column:
    """Extract the host of `url`, from the first `://` up to `/`, `?` or `#`, ASCII-lowercased; empty if absent."""
    return translate(
        regexp_extract(_url_or_empty(), _HOST_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path() -> Column:
    """Extract the path of `url`, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return regexp_extract(_url_or_empty(), _HOST_PATH_PATTERN, 2)


def match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties go to the first rule."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    matches = [
        when(rule.fits(), struct(lit(rule.name), lit(rule.verdict)))
        for rule in longest_first
    ]
    return coalesce(*matches, lit(None)).cast("struct<name: string, verdict: string>")


def generate_weak_labels(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Label each `url` as `blocked` or not using heuristics, as a substitute for manual labels.

    A URL that matches a rule gets that rule's verdict. Any other is blocked if a word of its host is a spam word.
    """
    is_spam = arrays_overlap(
        split(url_host(), "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    return pages.select(
        "url",
        coalesce(match_longest_rule(rules)["verdict"] == "block", is_spam).alias(
            "blocked"
        ),
    ).dropna()


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> UrlModel:
    """Train the URL classifier on rows of `url` and `blocked`, dropping nulls and duplicates.

    Suffix statistics use all rows, while the trees use at most `max_examples`. The statistics are computed
    out-of-fold, so that a URL's own label never leaks into its features.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    suffixes = examples.select(
        "label",
        _fold_id().alias("own"),
        explode(array(*_suffix_hashes().values())).alias("suffix"),
    )
    fold_counts = suffixes.groupBy("suffix", "own").agg(
        count("*").alias("urls"), F.sum("label").alias("blocked")
    )
    out_of_fold = fold_counts.withColumn(
        "fold", explode(lit(list(range(_NUM_FOLDS))))
    ).filter("fold != own")
    totals = out_of_fold.groupBy("suffix", "fold").agg(
        F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")
    )
    suffix_counts = LookupTable(totals, ["suffix", "fold"])
    features_df = _add_features(bounded_sample(examples, max_examples), suffix_counts)
    return UrlModel(
        train_forest(
            DataFrameExamples(features_df, _feature_names(), boosting.bins), boosting
        ),
        suffix_counts,
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the model's `block_score` and a `verdict` to rows with a `url`.

    A matching rule determines the verdict. Otherwise it is `block` if the score is strictly above the threshold
    and `allow` if not. A model trained on no examples scores 0.5. A null URL is treated as an empty string. The
    result depends only on the URL, which may be of any length, so other columns may be null and duplicate rows
    are allowed.
    """
    features_df = _add_features(
        pages.select("url", struct("*").alias("page")), model.suffix_counts
    )
    score = model.forest.probability_column(_feature_names())
    scored = features_df.select(
        "url", "page", match_longest_rule(rules).alias("rule"), score.alias("score")
    )
    result_columns = {
        "host": url_host(),
        "path": url_path(),
        "rule": col("rule.name"),
        "block_score": col("score"),
        "verdict": coalesce(
            "rule.verdict", when(col("score") > threshold, "block").otherwise("allow")
        ),
    }
    passthrough_columns = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in result_columns
    }
    return scored.select(*alias_columns(passthrough_columns | result_columns))


def lexical_features() -> dict[str, Column]:
    """Return the features derived from the `url` string alone."""
    url = _url_or_empty()
    host = url_host()
    path = url_path()
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "digit_ratio": regexp_count(url, lit("[0-9]")) / greatest(length(url), lit(1)),
        "url_entropy": _entropy(url),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "tracking_parameters": regexp_count(
            query, lit("(?:^|[&;])(?:utm_[a-z]+|fbclid|gclid|ref)=")
        ),
    }


def _url_or_empty() -> Column:
    return coalesce(col("url"), lit(""))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""
    frequencies = transform(
        array_distinct(split(text, "")),
        lambda char: 1 - length(replace(text, char)) / length(text),
    )
    return when(
        text != "", aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))
    ).otherwise(0.0)


def _fold_id() -> Column:
    return pmod(F.hash(_url_or_empty()), lit(_NUM_FOLDS))


def _suffix_hashes() -> dict[str, Column]:
    """Return hashes of the host's last one, two and three labels, and of the path's file extension."""
    suffixes = {
        f"host_suffix_{num_labels}": substring_index(url_host(), ".", -num_labels)
        for num_labels in (1, 2, 3)
    }
    suffixes["extension"] = regexp_extract(url_path(), r"\.([A-Za-z0-9]{1,5})\z", 1)
    return {name: xxhash64(lit(name), suffix) for name, suffix in suffixes.items()}


def _feature_names() -> list[str]:
    return [*lexical_features(), *(f"{name}_block_rate" for name in _suffix_hashes())]


def _add_features(df: DataFrame, suffix_counts: LookupTable) -> DataFrame:
    """Add all features. Suffix block rates are smoothed towards 0.5, which is also the rate for unseen suffixes."""
    block_rate = coalesce(
        (col("blocked") + _PRIOR_URL_COUNT / 2) / (col("urls") + _PRIOR_URL_COUNT),
        lit(0.5),
    )
    for name, suffix in _suffix_hashes().items():
        with_counts = suffix_counts.join(
            df.withColumns({"suffix": suffix, "fold": _fold_id()})
        )
        df = with_counts.select(*df.columns, block_rate.alias(f"{name}_block_rate"))
    return df.withColumns(lexical_features())
