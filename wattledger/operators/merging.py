"""Bringing a batch of changes into a stored table without rewriting what it does not touch."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    to_date,
    xxhash64,
)

from wattledger.functions.columns import column, alias_columns
from wattledger.functions.dates import distinct_periods
from wattledger.operators.joins import LookupTable, lookup_join
from wattledger.operators.quarantine import union_by_name
from wattledger.sources.scratch import Saved, scratch_scope
from wattledger.sources.tables import BatchId, StoredTable, is_after_watermark
from wattledger.sources.writing import Metrics

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes stored rows and changes, and returns the rows that are to stand in place of the stored ones."""

_COPIES_PER_TASK = 100_000
_ROWS_PER_BUCKET = 64


@scratch_scope()
def merge_into(
    table: StoredTable, changes: DataFrame, combine: CombineFn, batch_id: BatchId
) -> None:
    """Rewrite the periods in which the changes fall, all or nothing and once per `batch_id`.

    The table is unpartitioned, or its first partition column is a calendar period without nulls.
    """
    if table.has_batch(batch_id):
        return
    if not table.exists():
        table.replace(combine(changes.limit(0), changes), batch_id)
    elif not table.partition_by:
        table.replace(combine(table.read(), changes), batch_id)
    else:
        period = col(table.partition_by[0])
        saved = Saved(changes, periods=distinct_periods(period))
        touched = table.read().filter(period.isin(saved.figures["periods"]))
        table.replace_periods(combine(touched, saved.rows), batch_id)


def upsert_aggregates(
    table: StoredTable,
    subtotals: DataFrame,
    keys: Sequence[str],
    totals: dict[str, Column],
    batch_id: BatchId,
) -> None:
    """Add subtotals to a stored aggregate. `totals` are the aggregates that combine two of its rows."""
    merge_into(
        table, subtotals, partial(_merge_subtotals, keys=keys, totals=totals), batch_id
    )


@scratch_scope()
def insert_missing(table: StoredTable, rows: DataFrame, keys: Sequence[str]) -> Metrics:
    """Append the rows, one per non-null key, whose key the table lacks.

    Only the table's keys are read. They stream past the offered ones, so a task holds no more than its share of those.
    """
    offered = Saved(rows).rows
    stored = lookup_join(
        table.read().select(*keys), offered.select(*keys), keys, "left_semi"
    ).distinct()
    return table.append(offered.join(stored, list(keys), "left_anti"))


@scratch_scope()
def append_missing_copies(
    table: StoredTable,
    rows: DataFrame,
    batch_id: BatchId = None,
    ignoring: Sequence[str] = (),
    among: Column | None = None,
) -> Metrics:
    """Append rows until the table holds each at least as often as it is offered. Null equals null.

    A table with a time column is first compared by counts and checksums, so that only the rows around a
    difference are shuffled. That reads the offered rows twice, and they must be the same both times.

    Args:
        ignoring: Columns that are not compared, such as a load stamp. They are alike in all offered rows.
        among: A condition that narrows the stored rows to compare with.
    """
    if not table.exists():
        return table.append(rows, batch_id)
    stored = (table.read() if among is None else table.read().filter(among)).drop(
        *ignoring
    )
    both = union_by_name(
        [rows.withColumn("_copies", lit(1)), stored.withColumn("_copies", lit(-1))]
    )
    compared = [column(name) for name in rows.columns if name not in ignoring]
    if table.time_column in set(rows.columns) - set(ignoring):
        day = to_date(column(table.time_column))
        stored_rows, days = stored.agg(count("*"), count_distinct(day)).first()
        both = _filter_mismatched_buckets(
            both, compared, day, stored_rows // (max(days, 1) * _ROWS_PER_BUCKET) + 1
        )
    alike = both.groupBy(compared)
    counts = alike.agg(
        F.sum("_copies").alias("_copies"),
        *(F.max(name).alias(name) for name in ignoring),
    )
    return table.append(
        _replicate_rows(counts.filter("_copies > 0")).select(
            *map(column, rows.columns)
        ),
        batch_id,
    )


@scratch_scope()
def append_unseen(
    table: StoredTable, rows: DataFrame, batch_id: BatchId = None
) -> None:
    """Append one copy of each row that the table does not hold yet, once per `batch_id`.

    The table has a time column without nulls and is partitioned by a calendar period. Only a row
    at or below its watermark can be a copy, so only the days of those rows are searched. Rows are
    stored in time order, which lets a scan skip most others of their period unread.
    """
    if table.has_batch(batch_id):
        return
    sightings = rows.withColumn("_is_stored", lit(False))
    watermark = table.watermark()
    if watermark:
        late = rows.filter(~is_after_watermark(rows, table.time_column, watermark))
        sightings = sightings.unionByName(
            _find_candidate_duplicates(table, late).withColumn("_is_stored", lit(True))
        )
    seen = sightings.groupBy(rows.columns).agg(
        bool_or("_is_stored").alias("_is_stored")
    )
    unseen = seen.filter(~col("_is_stored")).drop("_is_stored")
    table.append(
        unseen.sortWithinPartitions(*table.partition_by, table.time_column), batch_id
    )


def _find_candidate_duplicates(table: StoredTable, late: DataFrame) -> DataFrame:
    time = col(table.time_column)
    period = col(table.partition_by[0])
    fingerprints = LookupTable(
        late.select(_fingerprint(late.columns), time, period).distinct(),
        ["_fingerprint"],
        periods=distinct_periods(period),
        days=distinct_periods(to_date(time)),
        bounds=array(F.min(time), F.max(time)).cast("array<string>"),
    )
    found = fingerprints.figures
    time_type = late.schema[table.time_column].dataType
    is_between = time.between(
        *(lit(bound).cast(time_type) for bound in found["bounds"])
    )
    near = table.read().filter(
        period.isin(found["periods"]) & is_between & to_date(time).isin(found["days"])
    )
    return _narrowed(near.select(late.columns), fingerprints)


def _filter_mismatched_buckets(
    both: DataFrame, compared: list[Column], day: Column, buckets_per_day: int
) -> DataFrame:
    """Leave out the buckets whose offered and stored rows, with `_copies` of 1 and -1, cancel out.

    Equal rows share a bucket. Buckets lie within a day, because files do roughly, and so each task sends few sums.
    One that only lacks rows shows in its count. One that also has exactly as many other rows shows in its 64-bit
    checksum, but for a chance of about 2^-64.
    """
    bucket = xxhash64(day, pmod(F.hash(*compared), lit(buckets_per_day)))
    placed = both.withColumns({"_day": xxhash64(day), "_bucket": bucket})
    # A hash passes over nulls, so their places are hashed too.
    hashed = placed.withColumn("_hash", xxhash64(*compared, *map(isnull, compared)))
    terms = {
        "rows": lit(1),
        "high": shiftright("_hash", 32),
        "low": shiftright(shiftleft("_hash", 32), 32),
    }
    sums = {name: F.sum(term * col("_copies")) for name, term in terms.items()}
    unequal = (
        hashed.groupBy("_day", "_bucket")
        .agg(*alias_columns(sums))
        .filter("rows != 0 OR high != 0 OR low != 0")
    )
    buckets = LookupTable(unequal.select("_day", "_bucket"), ["_day", "_bucket"])
    if not buckets.figures["rows"]:
        return both.limit(0)
    same_days = LookupTable(buckets.rows.select("_day").distinct(), ["_day"]).join(
        placed, "left_semi"
    )
    return (
        buckets.join(same_days, "left_semi") if buckets.is_small else same_days
    ).drop("_day", "_bucket")


def _replicate_rows(counts: DataFrame) -> DataFrame:
    """Each row `_copies` times. A row with very many is written out by many tasks."""
    lots = counts.withColumn(
        "_copies", explode(sequence("_copies", lit(1), lit(-_COPIES_PER_TASK)))
    )
    spread = lots.repartition(*map(column, lots.columns))
    return spread.withColumn(
        "_copies", explode(sequence(lit(1), least("_copies", lit(_COPIES_PER_TASK))))
    )


def _fingerprint(names: Sequence[str]) -> Column:
    return xxhash64(*names).alias("_fingerprint")


def _narrowed(stored: DataFrame, fingerprints: LookupTable) -> DataFrame:
    """The stored rows that may equal a batch's. A small batch thus spares the table a shuffle."""
    if not fingerprints.is_small:
        return stored
    return fingerprints.join(
        stored.select("*", _fingerprint(stored.columns)), "left_semi"
    ).drop("_fingerprint")


def _merge_subtotals(
    stored: DataFrame,
    subtotals: DataFrame,
    keys: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    return stored.unionByName(subtotals).groupBy(*keys).agg(*alias_columns(totals))
