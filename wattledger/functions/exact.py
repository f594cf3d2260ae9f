"""Decimal-exact arithmetic on measures stored as doubles.

Meter values and monetary amounts have at most four decimal places. Summing them as doubles makes totals
depend on row order, and rounding a floating-point product sends some half cents the wrong way. Casting
every row to decimal fixes both but costs more than the scan itself, so these helpers use fixed-point
arithmetic (units of 0.0001) and fall back to decimals only for values that exceed double precision.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    nullifzero,
    rint,
    try_divide,
    when,
)

from wattledger.functions.columns import ColumnOrName, column

FIXED_POINT_SCALE = 10_000.0

# A result that is not an exact rounding tie differs from one by at least a unit in its last digit. For up to
# 14 digits, that gap exceeds the correction, which in turn exceeds the error of a few floating-point operations.
_MAX_SAFE_DOUBLE = 1e14
_ROUNDING_CORRECTION = 1 + 2e-15

# Fixed-point values are split into a high part (multiples of this base) and a low remainder, summed separately.
_SUM_SPLIT_BASE = 2**20


def to_fixed_point(value: ColumnOrName) -> Column:
    """Convert the value to a whole number of ten-thousandths, stored as a double to avoid overflow."""
    return rint(column(value) * FIXED_POINT_SCALE)


def round_to_scale(value: ColumnOrName) -> Column:
    """Round to four decimal places, removing floating-point error from a sum or difference."""
    return _normalize_negative_zero(to_fixed_point(value) / FIXED_POINT_SCALE)


def total(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum over a group or window, returning null if there are no non-null values.

    The result is the double nearest the exact sum regardless of row order, for up to 1e13 rows totaling up to 9e17.
    """
    high_sum, low_sum = _split_fixed_point_sums(value, over)
    decimal_sum = (
        high_sum.try_cast("decimal(22,0)") * _SUM_SPLIT_BASE + low_sum
    ) * lit(Decimal("0.0001"))
    return coalesce(
        decimal_sum.cast("double"), high_sum * (_SUM_SPLIT_BASE / FIXED_POINT_SCALE)
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group like `total`, but return 0 if there are no non-null values."""
    return zero_if_null(total(value))


def mean(value: ColumnOrName) -> Column:
    """Compute the mean of a group. As with `total`, the result is independent of row order."""
    high_sum, low_sum = _split_fixed_point_sums(value)
    return (
        try_divide(
            high_sum * _SUM_SPLIT_BASE + zero_if_null(low_sum), count(column(value))
        )
        / FIXED_POINT_SCALE
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(column(value), lit(0))


def to_decimal(value: ColumnOrName) -> Column:
    """Cast to a decimal with scale 4, for exact arithmetic on already aggregated rows."""
    return column(value).try_cast("decimal(38,4)")


def exact_product(left: ColumnOrName, right: ColumnOrName, places: int) -> Column:
    """Return the exact product, rounded half away from zero."""
    left, right = column(left), column(right)
    needs_decimal = F.abs(left * right) >= _MAX_SAFE_DOUBLE / FIXED_POINT_SCALE**2
    decimal_result = F.round(
        left.try_cast("decimal(19,6)") * right.try_cast("decimal(18,6)"), places
    )
    return coalesce(
        when(needs_decimal, decimal_result.cast("double")),
        _round_half_away_from_zero(left * right, places),
    )


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the truncated quotient. Unlike `/`, this avoids an intermediate cast to double."""
    return call_function("div", column(dividend), lit(divisor))


def exact_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int, scale: int = 1
) -> Column:
    """Return `scale` times the exact quotient, rounded half away from zero, or null if the divisor is 0."""
    scaled_dividend = column(dividend) * float(scale)
    needs_decimal = (
        F.abs(scaled_dividend) >= _MAX_SAFE_DOUBLE / FIXED_POINT_SCALE / 10**places
    )
    # Keep one extra digit in the integer division, which is enough to determine the rounding direction.
    multiplier = 10 ** (places + 1)
    quotient = integer_divide(
        to_decimal(dividend) * (scale * multiplier), nullifzero(to_decimal(divisor))
    )
    decimal_result = F.round(quotient, -1) / float(multiplier)
    return coalesce(
        when(needs_decimal, decimal_result),
        _round_half_away_from_zero(
            try_divide(scaled_dividend, column(divisor)), places
        ),
    )


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int | None = None
) -> Column:
    """Return the ratio as a percentage, rounded if `places` is given, or null if the denominator is 0."""
    if places is None:
        return try_divide(column(numerator) * 100.0, column(denominator))
    return exact_ratio(numerator, denominator, places, scale=100)


def _split_fixed_point_sums(
    value: ColumnOrName, over: WindowSpec | None = None
) -> list[Column]:
    """Sum the high and low parts of the fixed-point values separately, so each sum is small enough to stay exact."""
    high_part = rint(to_fixed_point(value) * (1 / _SUM_SPLIT_BASE))
    sums = [
        F.sum(high_part),
        F.sum((to_fixed_point(value) - high_part * _SUM_SPLIT_BASE).try_cast("long")),
    ]
    return [partial_sum.over(over) if over else partial_sum for partial_sum in sums]


def _round_half_away_from_zero(value: Column, places: int) -> Column:
    return _normalize_negative_zero(
        rint(value * (10.0**places * _ROUNDING_CORRECTION)) / 10.0**places
    )


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
