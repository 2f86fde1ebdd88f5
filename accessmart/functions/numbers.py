"""Lenient parsing of numeric cells, and exact percentages.

A cell is numeric if it is a decimal below 1e15 in magnitude, with optional sign, decimal point,
exponent and surrounding spaces. Parsing is locale-independent: the dot in `1.234` is a decimal
point, and `1,5` is invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_MAGNITUDE_LIMIT = 1e15
_PLAIN_DIGITS = r"\A[0-9]{1,15}\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"

# A double preserves 15 significant digits. A longer decimal may round to an integer when cast,
# in which case its 16th digit gives the rounding direction.
_FIFTEEN_DIGITS = r"\A[ +\-0.]*+(?:[0-9]\.?+){15}"
_ROUNDS_UP_AT_15_DIGITS = _FIFTEEN_DIGITS + "[5-9]"
_EXCEEDS_15_DIGITS = _FIFTEEN_DIGITS + "[0.]*+[1-9]"
_NOT_ZERO = r"\A[ +\-0.]*+[1-9]"
_DOUBLE_EPSILON = 2.0**-52


def _is_number(cell: Column) -> Column:
    magnitude = F.abs(cell.try_cast("double"))
    rounds_up_to_limit = (magnitude == _MAGNITUDE_LIMIT) & cell.rlike(
        _ROUNDS_UP_AT_15_DIGITS
    )
    return cell.rlike(_DECIMAL) & ((magnitude < _MAGNITUDE_LIMIT) | rounds_up_to_limit)


def number(cell: Column) -> Column:
    """Parse the cell as a double, or return null if it is not numeric.

    The result compares to every nonzero integer as the exact value would, at any input precision.
    """
    value = cell.try_cast("double")
    rounding_correction = (
        F.when(~cell.rlike(_EXCEEDS_15_DIGITS) | (value % 1 != 0), 1.0)
        .when(cell.rlike(_ROUNDS_UP_AT_15_DIGITS), 1 - _DOUBLE_EPSILON)
        .otherwise(1 + _DOUBLE_EPSILON)
    )
    fast_path = F.when(
        cell.rlike(_PLAIN_DIGITS), cell.try_cast("bigint").cast("double")
    )
    return fast_path.when(_is_number(cell), value * rounding_correction)


def truncate_to_bigint(cell: Column, default: int) -> Column:
    """Parse the cell as a bigint truncated toward zero, or return `default` if not numeric."""
    return F.coalesce(number(cell).cast("bigint"), F.lit(default).cast("bigint"))


def whole(cell: Column) -> Column:
    """Parse an integer-valued cell such as `12`, `12.0` or `1e2` as a bigint, else return null."""
    value = cell.try_cast("double")
    loses_precision = cell.rlike(_EXCEEDS_15_DIGITS) | (value == 0) & cell.rlike(
        _NOT_ZERO
    )
    return F.when(cell.rlike(_PLAIN_DIGITS), cell.try_cast("bigint")).when(
        _is_number(cell) & (value % 1 == 0) & ~loses_precision, value.try_cast("bigint")
    )


def fits_int(value: Column) -> Column:
    """Return whether the value fits in a signed 32-bit integer."""
    return value.between(INT_MIN, INT_MAX)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0 and cast to bigint, so that counts can be added without overflow."""
    return F.coalesce(value, F.lit(0)).cast("bigint")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def percentage_sql(part: str, total: str) -> str:
    """Build SQL for 100 * part / total to two decimal places, or null if total is 0.

    Both arguments are integer expressions, and ties round away from zero. Uses integer division
    in hundredths, because floating-point or fixed-scale division can round incorrectly near a tie.
    """
    part = f"CAST({part} AS DECIMAL(20, 0))"
    total = f"CAST({total} AS DECIMAL(20, 0))"
    rounding_offset = f"IF({part} < 0, -abs({total}), abs({total}))"
    return f"(({part} * 20000 + {rounding_offset}) DIV IF({total} = 0, NULL, {total} * 2)) / 100D"


def percentage(part: str, total: str) -> Column:
    """Return `percentage_sql` as a column expression."""
    return F.expr(percentage_sql(part, total))
