"""Column functions for parsing numbers from strings.

Each cast is guarded by a regex. An unguarded Spark cast also accepts ``NaN``, ``1d`` and hexadecimal
floats, and it signals every other parse failure with an exception, which is slow on dirty data.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillhouse.functions.text import extract_digits, empty_to_null

PRICE_TYPE = "decimal(10,2)"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER = r"^\s*+[+-]?\d++\s*+\z"
_FIXED_POINT = rf"^\s*+{_MANTISSA}\s*+\z"
_NUMBER = rf"^\s*+{_MANTISSA}(?:[eE][+-]?\d++)?\s*+\z"


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a signed integer, allowing surrounding whitespace. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def is_number(text: Column) -> Column:
    """Check whether the string is a decimal number with an optional sign, decimal point and exponent."""
    return text.rlike(_NUMBER)


def to_double(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for invalid or non-finite values."""
    number = text.try_cast("double")
    return when(is_number(text) & (F.abs(number) < math.inf), number)


def to_price(text: Column) -> Column:
    """Parse a price, rounding half-up to cents. Return null on invalid input or overflow."""
    # Check the magnitude of scientific notation first: rescaling a value like 1e-999999999 would stall a task.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-3, "0").when(magnitude < 1e9, text)
    return (
        when(text.rlike(_FIXED_POINT), text)
        .when(is_number(text), bounded_text)
        .try_cast(PRICE_TYPE)
    )


def digits_to_int(text: Column) -> Column:
    """Parse the string's digits as one integer (``1,200 pts`` gives 1200). Return null on overflow or no digits."""
    return empty_to_null(extract_digits(text)).try_cast("int")


def line_total(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Return the unrounded order total after discount, or null if any input is null."""
    return quantity * unit_price * (1 - discount)


def snap_to_zero(number: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to remove floating-point noise."""
    return when(F.abs(number) < tolerance, 0.0).otherwise(number)
