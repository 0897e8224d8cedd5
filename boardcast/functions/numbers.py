"""Numeric column expressions that safely handle empty groups and dirty values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_zero(value: Column) -> Column:
    """Cast the value to double, replacing null, NaN and infinities with 0."""
    number = value.cast("double")
    return F.when(is_finite(number), number).otherwise(0.0)


def is_probability(value: Column) -> Column:
    """Return whether the value is in [0, 1]; false for NaN and null for null."""
    return value.between(0.0, 1.0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return F.try_divide(part, total) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Round in double precision like NumPy: 1.015 gives 1.01, whereas ``bround`` gives 1.02."""
    return F.rint(value * 10**digits) / 10**digits


def sigmoid(margin: Column) -> Column:
    """Convert a raw score to a probability."""
    return 1 / (1 + F.exp(-margin))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; null if invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
