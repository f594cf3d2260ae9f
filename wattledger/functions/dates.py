"""Date and time expressions. Event times are timezone-naive, and nothing here depends on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_set,
    date_format,
    date_from_unix_date,
    floor,
    hour,
    lit,
    month,
    timestamp_seconds,
    to_date,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

from wattledger.functions.columns import ColumnOrName, column
from wattledger.functions.exact import integer_divide

SLOT_HOURS = 3
SLOTS_PER_DAY = 24 // SLOT_HOURS
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
LOAD_HOUR_UTC = 2

# Sentinel value in a period column that marks the grand total across all periods.
ALL_TIME = "ALL"

_YEAR_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
_CALENDAR_PARTS = {"date": to_date, "hour": hour, "month": month, "year": year}


def calendar_parts(
    timestamp: ColumnOrName, prefix: str, *parts: str
) -> dict[str, Column]:
    """Build a `<prefix>_<part>` column for each requested part: date, hour, month or year."""
    return {f"{prefix}_{part}": _CALENDAR_PARTS[part](timestamp) for part in parts}


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the formatted month."""
    return trunc(to_date(timestamp), "month")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as a `yyyy-MM` string."""
    return date_format(to_date(timestamp), "yyyy-MM")


def distinct_periods(period: ColumnOrName) -> Column:
    """Aggregate the distinct months or days as strings, since Python cannot pass dates before year 1000 to Spark."""
    return collect_set(period).cast("array<string>")


def is_year_month(text: ColumnOrName) -> Column:
    """Return true if the string is exactly a `yyyy-MM` month."""
    return column(text).rlike(_YEAR_MONTH_PATTERN)


def parse_year_month(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM` string as the first day of that month, returning null for any other input."""
    return when(is_year_month(text), column(text).try_cast("date"))


def to_event_time(day: ColumnOrName) -> Column:
    """Cast a date to a `timestamp_ntz` at midnight. Values that are already `timestamp_ntz` are unchanged."""
    return column(day).cast("timestamp_ntz")


def scheduled_load_timestamp(day: ColumnOrName) -> Column:
    """Return the scheduled timestamp of the nightly load for the given date."""
    return timestamp_seconds((unix_date(day).cast("long") * 24 + LOAD_HOUR_UTC) * 3600)


def load_date(load_timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a load timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(load_timestamp) / (24 * 3600)).cast("int")
    )


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_positive_micros(timestamp: ColumnOrName) -> Column:
    """Convert an event time to microseconds since 0000-01-01, which is positive from year 1 onward."""
    return micros_between(to_event_time(lit("0000-01-01")), timestamp)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole microseconds from `start` to `end`."""
    return integer_divide(column(end) - column(start), lit(timedelta(microseconds=1)))


def slot_of_day(timestamp: ColumnOrName) -> Column:
    """Return the zero-based index of the timestamp's reporting slot within its day."""
    return (hour(timestamp) / SLOT_HOURS).cast("int")


def first_slot(day: ColumnOrName) -> Column:
    """Return the number of the day's first slot. Slot numbers are consecutive across days."""
    return unix_date(day).cast("long") * SLOTS_PER_DAY


def slot_number(timestamp: ColumnOrName) -> Column:
    """Return the number of the slot that contains the timestamp."""
    return first_slot(to_date(timestamp)) + slot_of_day(timestamp)


def slot_start(slot: ColumnOrName) -> Column:
    """Return the start timestamp for a slot number."""
    return to_event_time(lit("1970-01-01")) + lit(timedelta(hours=SLOT_HOURS)) * column(
        slot
    )
