"""Helpers for referencing, naming and null-checking columns."""

from collections import Counter
from collections.abc import Sequence
from functools import lru_cache, reduce
from hashlib import sha256
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, xxhash64

ColumnOrName = Column | str

# Maximum number of undeclared columns allowed across the files of a single load.
MAX_NEW_COLUMNS = 1000


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots and backticks literally. A Column is returned unchanged."""
    return _cached_col(value) if isinstance(value, str) else value


def alias_columns(expressions: dict[str, Column]) -> list[Column]:
    """Alias each expression to its dictionary key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def all_not_null(*names: str) -> Column:
    """Return true if all the columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet scans."""
    return reduce(and_, (column(name).isNotNull() for name in names))


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column]:
    """Prepend a hash to window partition keys, because IDs with a common prefix are slow to sort on their own."""
    return [xxhash64(*keys), *map(column, keys)]


def deduplicate_column_names(
    extra_names: list[str], reserved: list[str], existing: list[str]
) -> dict[str, str]:
    """Map each header to a unique column name, adding a hash suffix on collision. Spark names are case-insensitive."""
    name_counts = Counter(name.lower() for name in {*extra_names, *reserved, *existing})

    def is_available(name: str) -> bool:
        return (
            name != ""
            and name not in reserved
            and (name in existing or name_counts[name.lower()] == 1)
        )

    return {
        name: (
            name
            if is_available(name)
            else f"{name}_{sha256(name.encode()).hexdigest()[:8]}"
        )
        for name in extra_names
    }


@lru_cache(maxsize=1024)
def _cached_col(name: str) -> Column:
    """Return the named Column, cached because each new one costs a dozen JVM calls and a plan needs hundreds."""
    return col("`" + name.replace("`", "``") + "`")
