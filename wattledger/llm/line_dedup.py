"""Removing boilerplate: lines that stand on too large a share of one site's pages.

Only built-in functions are used. Lines are counted by their hashes with partial aggregation, and
nothing is ever grouped by site alone except a count, so one site may hold any share of the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from wattledger.functions.columns import ColumnOrName, column
from wattledger.llm.frames import WHITESPACE, join_results, let, row_key
from wattledger.operators.joins import lookup_join

MAX_SHARE = 0.02
MIN_PAGES = 5


def find_boilerplate_lines(
    docs: DataFrame,
    site: ColumnOrName,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The `site_hash` and `line_hash` of each line that is boilerplate, with its `pages` and `site_pages`.

    That is a line on more than `max_share` of a site's pages and on at least `min_pages` of them. The
    second condition spares small sites, where a single page is already a large share.
    """
    site_hash = xxhash64(column(site)).alias("site_hash")
    sites = docs.groupBy(site_hash).agg(count("*").alias("site_pages"))
    lines = docs.select(
        site_hash, explode(array_distinct(_line_hashes())).alias("line_hash")
    ).dropna()
    counts = lines.groupBy("site_hash", "line_hash").agg(count("*").alias("pages"))
    frequent = lookup_join(
        counts.filter(col("pages") >= min_pages), sites, ["site_hash"], "inner"
    )
    return frequent.filter(col("pages") / col("site_pages") > max_share)


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Add `clean_text`, the text without its `boilerplate_lines`, with `n_lines` and `n_removed`.

    `site` is a column such as a source's name or a URL's host; rows where it is null form one site.
    Lines end at line feeds and are compared without the white space around them. Blank lines stay.
    Every row is a page, also one that is repeated or has no id or text, and a line counts once per page.
    A share that ties with `max_share` stays. A null text stays null and has no lines; a page that has
    only boilerplate becomes empty. The work is linear in a text's length.
    """
    key = row_key(xxhash64(column(site)), col("text"))
    pages = docs.select(
        key.alias("key"),
        xxhash64(column(site)).alias("site_hash"),
        _line_hashes().alias("hashes"),
    )
    lines = pages.select(
        "key", "site_hash", posexplode_outer("hashes").alias("place", "line_hash")
    )
    boilerplate = find_boilerplate_lines(docs, site, max_share, min_pages).select(
        "site_hash", "line_hash"
    )
    hits = lookup_join(
        lines.dropna(subset="line_hash"), boilerplate, boilerplate.columns, "left_semi"
    )
    return join_results(
        docs,
        key,
        hits.groupBy("key").agg(collect_set("place").alias("places")),
        _derive_cleaned_columns,
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hashes() -> Column:
    """The hash of each line; null for a blank one."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(WHITESPACE)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _derive_cleaned_columns(found: Column) -> dict[str, Column]:
    def kept(lines: Column) -> Column:
        places = array_except(sequence(lit(0), size(lines) - 1), found["places"])
        return array_join(transform(places, lambda place: lines[place]), "\n")

    return {
        "n_lines": coalesce(array_size(_split_lines()), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(found["places"]), lit(0)).cast("long"),
        "clean_text": when(found.isNull(), col("text")).otherwise(
            let(_split_lines(), kept)
        ),
    }
