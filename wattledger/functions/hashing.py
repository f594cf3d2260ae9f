"""Hash expressions for change detection and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, isnull, md5, sha2, xxhash64

from wattledger.functions.columns import ColumnOrName, column

SEPARATOR = "||"


def row_hash(*cols: ColumnOrName) -> Column:
    """Return the MD5 hash stored with each record version to detect changes in its tracked columns."""
    return md5(_concat_hash_input(cols))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return a deterministic SHA-256 key derived only from the data, so keys are stable across table rebuilds."""
    return sha2(_concat_hash_input(cols), 256)


def rows_differ(column_names: Sequence[str]) -> Column:
    """Return an aggregate that is true if a group's rows differ in any of the columns, using null-safe equality.

    Rows are compared by 64-bit fingerprint, so only two numbers per group are shuffled instead of full rows.
    """
    cols = [column(name) for name in column_names]
    fingerprint = xxhash64(*cols, *(isnull(col) for col in cols))
    return F.min(fingerprint) != F.max(fingerprint)


def _concat_hash_input(cols: Sequence[ColumnOrName]) -> Column:
    string_values = array(*(column(col).cast("string") for col in cols))
    return array_join(string_values, SEPARATOR, null_replacement="")
