"""Slowly changing dimensions (SCD Type 2): every version of a record, with its effective date range.

A version is valid from `effective_start_date` (inclusive) to `effective_end_date` (exclusive). Each key has
exactly one current version, which ends on `OPEN_END_DATE`. Keys missing from a snapshot are left unchanged.

Snapshots are first deduplicated by aggregation to one row per key, date and term. A key's window
partition is therefore bounded by the number of dates, however many duplicates the source contains.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from wattledger.functions.columns import alias_columns
from wattledger.functions.exact import zero_if_null
from wattledger.functions.hashing import row_hash, surrogate_key
from wattledger.operators.picking import lowest_per_key
from wattledger.operators.quarantine import union_by_name

ROW_HASH = "_row_hash"
SKEY = "skey"
EFFECTIVE_START = "effective_start_date"
EFFECTIVE_END = "effective_end_date"
IS_CURRENT = "is_current"
OPEN_END_DATE = date(9999, 12, 31)

_WORKING_COLUMNS = (
    "_run",
    "_is_live",
    "_next_start",
    "_is_new_key",
    "_is_change",
    "_is_new_term",
)


@dataclass(frozen=True)
class VersioningConfig:
    """SCD Type 2 settings for one table.

    Attributes:
        key: The business key; never null.
        tracked: The columns in which a change creates a new version, in hashing order.
        tie_break: Deduplication keeps the row with the lowest hash, then the lowest values in these columns.
        term_start: The term start column, for snapshots that list past and future terms under one key.
            The active term is the latest to have started, or else the next to start. Later terms are
            ignored until they start, and earlier ones are stored once as closed versions.
    """

    key: str
    tracked: tuple[str, ...]
    tie_break: tuple[str, ...] = ()
    term_start: str | None = None

    @property
    def term_key(self) -> list[str]:
        """The columns that uniquely identify a snapshot row."""
        return [self.key, self.term_start] if self.term_start else [self.key]


def fingerprint(df: DataFrame, config: VersioningConfig) -> DataFrame:
    """Add a row hash of the tracked columns. Clean the data first, so formatting is not detected as a change."""
    return df.withColumn(ROW_HASH, row_hash(*config.tracked))


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history_df.filter(IS_CURRENT)


def audit_history(
    history_df: DataFrame, key: str, allow_gaps: bool = False
) -> DataFrame:
    """Return one row with a history's key count, version count and count of each integrity violation.

    Uncovered date ranges between two versions of a key are counted as `gaps`. Allow them in a history
    with terms, where a term already in progress at a key's first load is only effective from that load.
    """
    start = col(EFFECTIVE_START)
    end = col(EFFECTIVE_END)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = when(
        start < end, F.max(when(start < end, end)).over(preceding_window)
    )
    key_aggs = {
        "versions": count("*"),
        "keys_without_one_current": (count_if(IS_CURRENT) != 1).cast("int"),
        "overlaps": count_if(start < col("_covered_until")),
        "gaps": count_if(start > col("_covered_until")),
    }
    key_stats_df = (
        history_df.withColumn("_covered_until", covered_until)
        .groupBy(key)
        .agg(*alias_columns(key_aggs))
    )
    duplicate_count_df = history_df.agg(
        (count("*") - count_distinct(SKEY)).alias("repeated_surrogate_keys")
    )
    violation_cols = [
        "keys_without_one_current",
        "repeated_surrogate_keys",
        "overlaps",
        "gaps",
    ]
    sum_exprs = [
        zero_if_null(F.sum(name)).alias(name) for name in ("versions", *violation_cols)
    ]
    totals_df = union_by_name([key_stats_df, duplicate_count_df]).agg(
        count("versions").alias("keys"), *sum_exprs
    )
    return totals_df.withColumn(
        "passed",
        greatest(*(violation_cols[:-1] if allow_gaps else violation_cols)) == 0,
    )


def build_history(
    snapshots_df: DataFrame, config: VersioningConfig, run_date_col: str
) -> DataFrame:
    """Build the history from hashed snapshots in one pass, with the same result as merging them in order.

    Args:
        run_date_col: The column with each row's snapshot date. It is dropped from the result.
    """
    return _detect_new_versions(
        snapshots_df.withColumnRenamed(run_date_col, "_run"), config
    )


def merge_snapshot(
    history_df: DataFrame | None,
    snapshot_df: DataFrame,
    config: VersioningConfig,
    run_date: date,
) -> DataFrame:
    """Merge a hashed snapshot into the history as of `run_date` and return the full history.

    Versions are closed and opened in one plan, so a write cannot leave a key without a current version.
    The merge is idempotent. A second change on the same day replaces that day's version, which keeps
    surrogate keys unique and avoids zero-length versions.
    """
    dated_df = snapshot_df.withColumn("_run", lit(run_date))
    if history_df is None:
        return _detect_new_versions(dated_df, config)
    if config.term_start:
        return _merge_versions(history_df, dated_df, config, run_date)
    # Without terms, closed versions do not affect the merge and can skip the shuffle.
    return union_by_name(
        [
            _merge_versions(
                get_current_versions(history_df), dated_df, config, run_date
            ),
            history_df.filter(~col(IS_CURRENT)),
        ]
    )


def _merge_versions(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    config: VersioningConfig,
    run_date: date,
) -> DataFrame:
    combined_df = history_df.unionByName(
        _select_effective_terms(snapshot_df, config), allowMissingColumns=True
    )
    is_stored = col(SKEY).isNotNull()
    key_window = Window.partitionBy(config.key)
    incoming_hash, current_hash = (
        F.max(when(col(flag), col(ROW_HASH))).over(key_window)
        for flag in ("_is_live", IS_CURRENT)
    )
    compared_df = combined_df.withColumns(
        {
            "_is_new_key": current_hash.isNull(),
            "_is_change": incoming_hash.isNotNull()
            & ~incoming_hash.eqNullSafe(current_hash),
        }
    )

    is_superseded = is_stored & col(IS_CURRENT) & col("_is_change")
    retained_df = compared_df.filter(
        ~(is_superseded & (col(EFFECTIVE_START) == run_date))
    )
    term_window = Window.partitionBy(*config.term_key)
    flagged_df = retained_df.withColumn(
        "_is_new_term", ~bool_or(is_stored).over(term_window)
    )
    is_insert = when(col("_is_live"), col("_is_change")).otherwise(col("_is_new_term"))

    update_exprs = {
        EFFECTIVE_END: when(is_superseded, run_date).otherwise(col(EFFECTIVE_END)),
        IS_CURRENT: col(IS_CURRENT) & ~is_superseded,
    }
    insert_exprs = _version_columns(config, closed_on=lit(None).cast("date"))
    version_exprs = {
        name: when(is_stored, update_exprs.get(name, col(name))).otherwise(
            insert_exprs[name]
        )
        for name in insert_exprs
    }
    return (
        flagged_df.filter(is_stored | is_insert)
        .withColumns(version_exprs)
        .drop(*_WORKING_COLUMNS)
    )


def _detect_new_versions(
    snapshots_df: DataFrame, config: VersioningConfig
) -> DataFrame:
    """Create a version for each active row that differs from the previous one, and each past term not yet stored."""
    is_active = col("_is_live")
    run_date = col("_run")
    key_window = Window.partitionBy(config.key).orderBy(is_active.desc(), run_date)
    compared_df = _select_effective_terms(snapshots_df, config).withColumns(
        {
            "_is_new_key": run_date == first(run_date).over(key_window),
            "_is_change": ~lag(ROW_HASH).over(key_window).eqNullSafe(col(ROW_HASH)),
        }
    )
    candidates_df = compared_df.filter(~is_active | col("_is_change"))
    next_change_date = lead(when(is_active, run_date)).over(key_window)
    is_new_term = run_date == F.min(run_date).over(Window.partitionBy(*config.term_key))
    versions_df = candidates_df.withColumns(
        _version_columns(config, next_change_date) | {"_is_new_term": is_new_term}
    )
    return versions_df.filter(is_active | col("_is_new_term")).drop(*_WORKING_COLUMNS)


def _select_effective_terms(
    snapshots_df: DataFrame, config: VersioningConfig
) -> DataFrame:
    """Return the active row and past terms per run and key, partitioned by key for the downstream windows."""
    terms_df = lowest_per_key(
        snapshots_df, ["_run", *config.term_key], [ROW_HASH, *config.tie_break]
    )
    if not config.term_start:
        return terms_df.withColumn("_is_live", lit(True))

    start = col(config.term_start)
    run_date = col("_run")
    start_window = Window.partitionBy(config.key, run_date).orderBy(
        start.asc_nulls_last()
    )
    next_start = lead(start).over(start_window)
    flagged_df = terms_df.repartition(config.key).withColumns(
        {
            "_next_start": next_start,
            "_is_live": coalesce(next_start > run_date, lit(True)),
            "_is_due": (start <= run_date) | (row_number().over(start_window) == 1),
        }
    )
    return flagged_df.filter("_is_due").drop("_is_due")


def _version_columns(config: VersioningConfig, closed_on: Column) -> dict[str, Column]:
    """Build the surrogate key and validity columns of a new version.

    A past term of a new key is effective over its own business dates. If the key already has a history,
    those dates are already covered, so the term gets an empty range and can only be found by business date.
    """
    is_active = col("_is_live")
    run_date = col("_run")
    active_exprs = {
        SKEY: surrogate_key(config.key, run_date),
        EFFECTIVE_START: run_date,
        EFFECTIVE_END: coalesce(closed_on, lit(OPEN_END_DATE)),
        IS_CURRENT: closed_on.isNull(),
    }
    if not config.term_start:
        return active_exprs
    is_new_key = col("_is_new_key")
    past_term_exprs = {
        SKEY: surrogate_key(config.key, config.term_start, lit("history")),
        EFFECTIVE_START: when(is_new_key, col(config.term_start)).otherwise(run_date),
        EFFECTIVE_END: when(is_new_key, col("_next_start")).otherwise(run_date),
        IS_CURRENT: lit(False),
    }
    return {
        name: when(is_active, active_exprs[name]).otherwise(past_term_exprs[name])
        for name in active_exprs
    }
