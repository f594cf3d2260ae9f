"""Finding and masking personal data by weak supervision.

Patterns propose candidate spans, and regex, gazetteer and context labelers vote on each. A classifier that
was trained on all the votes in the corpus then decides. Well-formed e-mail addresses, IP addresses, card
numbers and international phone numbers are always reported. Only built-in functions touch the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wattledger.llm.frames import join_results, let, row_key, text_or_empty
from wattledger.llm.pii_labelers import (
    BASE_PII_TYPES,
    FEATURES,
    PII_TYPES,
    LABELERS,
    PiiType,
)
from wattledger.llm.weak_supervision import (
    WeakSupervisionModel,
    fit_weak_model,
    add_signals,
)
from wattledger.sources.scratch import Saved

_CONTEXT_CHARS = 32
_SPANS_TYPE = "array<struct<start: long, rank: int, kind: string, end: long, is_base: boolean, probability: double>>"


def extract_pii_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: its document's `key`, its `kind` and the `rank` of that, `start`, `end`, `is_base`
    and `signals`. Only the candidates are shuffled, to add up the lengths before each.
    """
    matches = array(*(_extract_matches(text_or_empty(), kind) for kind in PII_TYPES))
    by_kind = docs.select(
        row_key(text_or_empty()).alias("key"),
        posexplode(matches).alias("rank", "matches"),
    )
    found = by_kind.select(
        "key", "rank", posexplode("matches").alias("number", "match")
    ).select("*", "match.*")
    checks = " ".join(f"WHEN '{kind.name}' THEN {kind.check}" for kind in PII_TYPES)
    described = found.withColumns(
        {
            "kind": lit([kind.name for kind in PII_TYPES])[col("rank")],
            "digits": regexp_replace("value", "[^0-9]", ""),
        }
    ).withColumn("is_valid", expr(f"CASE kind {checks} END"))
    voted = add_signals(described, LABELERS, FEATURES).select(
        "key",
        "rank",
        "kind",
        "number",
        "gap",
        length("value").alias("length"),
        (col("is_valid") & col("kind").isin(*BASE_PII_TYPES)).alias("is_base"),
        "signals",
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "rank").orderBy("number")
    )
    placed = (
        voted.distinct()
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    return placed.select("key", "kind", "rank", "start", "end", "is_base", "signals")


def train_pii_model(docs: DataFrame) -> WeakSupervisionModel:
    """The labelers' reliabilities and the span classifier, from all candidates in the documents."""
    return fit_weak_model(extract_pii_candidates(docs), LABELERS)


def find_pii(
    docs: DataFrame, model: WeakSupervisionModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add `spans`: structs of `kind`, `start`, `end`, `is_base` and `probability`, sorted by start and kind's `rank`.

    Places count code points, and ends are excluded. Spans of different kinds may overlap, but the classifier
    adds none that lies within a base span, nor one whose probability only ties with the threshold. Without
    a model, one is trained on these documents.

    A null or empty text has no spans, and the work is linear in a text's length. Ids may be null or
    repeated; repeated rows get equal results and count once in training.
    """
    candidates = Saved(extract_pii_candidates(docs)).rows
    scored = candidates.withColumn(
        "probability", (model or fit_weak_model(candidates, LABELERS)).probability()
    )
    so_far = Window.partitionBy("key").orderBy("start")
    base_reach = F.max(when(col("is_base"), col("end")).otherwise(0)).over(so_far)
    is_new = (
        _has_positive_vote()
        & (col("probability") > threshold)
        & (col("end") > base_reach)
    )
    accepted = scored.withColumn("is_new", is_new).filter("is_base OR is_new")
    span = struct("start", "rank", "kind", "end", "is_base", "probability")
    listed = accepted.groupBy("key").agg(sort_array(collect_list(span)).alias("spans"))
    none = array().cast(_SPANS_TYPE)
    return join_results(
        docs,
        row_key(text_or_empty()),
        listed,
        lambda found: {"spans": coalesce(found["spans"], none)},
    )


def mask_pii(found: DataFrame) -> DataFrame:
    """Add to rows of `find_pii` their `clean_text`, where `[kind]` stands for each span. A null text stays null.

    Spans that overlap leave one mark for each place at which any of them starts.
    """
    spans = col("spans")
    covered = flatten(transform(spans, lambda span: sequence(span.start, span.end - 1)))
    firsts = F.filter(
        spans, lambda span, number: ~get(spans, number - 1).start.eqNullSafe(span.start)
    )
    marks = transform(
        firsts,
        lambda span: _text_segment(span.start, concat(lit("["), span.kind, lit("]"))),
    )

    def masked(characters: Column) -> Column:
        clear = array_except(
            sequence(lit(0).cast("long"), size(characters) - 1), covered
        )
        parts = concat(
            transform(clear, lambda place: _text_segment(place, characters[place])),
            marks,
        )
        return array_join(sort_array(parts)["text"], "")

    clean_text = when(size(spans) > 0, let(split("text", ""), masked)).otherwise(
        col("text")
    )
    return found.withColumn("clean_text", clean_text)


def _text_segment(place: Column, text: Column) -> Column:
    return struct(place.alias("place"), text.alias("text"))


def _has_positive_vote() -> Column:
    return greatest(*(col("signals")[labeler.name] for labeler in LABELERS)) > 0


def _extract_matches(text: Column, kind: PiiType) -> Column:
    """Each match with the length of the gap before it and its context, which ends at the next match either way."""

    def described(values: Column) -> Column:
        def beside(gaps: Column) -> Column:
            return transform(
                values,
                lambda value, number: struct(
                    value.alias("value"),
                    length(gaps[number]).alias("gap"),
                    right(gaps[number], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[number + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        return when(size(values) > 0, let(split(text, kind.pattern), beside))

    return let(regexp_extract_all(text, lit(kind.pattern), 0), described)
