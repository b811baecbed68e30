"""Arithmetic helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. The value must not be null."""
    return least(greatest(value, lit(low)), lit(high))


def shift_right(index: Column, num_bits: Column | int) -> Column:
    """Apply an arithmetic right shift, equivalent to floor division by ``2 ** num_bits``."""
    return call_function("shiftright", index, lit(num_bits))


def power_of_two(exponent: Column) -> Column:
    """Return ``2 ** exponent`` as an int."""
    return call_function("shiftleft", lit(1), exponent)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two longs as decimals. Squared counts overflow a long at about 3 billion trips."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
