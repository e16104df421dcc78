"""Numeric helpers for dirty data. Unparseable values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_FLOAT_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_double(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double, ignoring surrounding spaces."""
    text = F.trim(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer_part(text: Column, integer_type: str) -> Column:
    """Parse like ``parse_double``, but truncate the fraction and return null on overflow.

    The value is never cast to a double, so 64-bit ids formatted like ``17.0`` lose no precision.
    """
    text = F.trim(text)
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(DECIMAL_PATTERN), digits.try_cast(integer_type))


def differs_by_more_than(
    left: Column, right: Column, threshold: Column | float
) -> Column:
    """Check if two doubles differ by more than a threshold, allowing for floating-point error."""
    return F.abs(left - right) > threshold + _FLOAT_TOLERANCE


def add_present(left: Column, right: Column) -> Column:
    """Add two values with ``sum`` semantics: ignore nulls, and return null if both are null."""
    return F.coalesce(left + right, left, right)
