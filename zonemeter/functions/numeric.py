"""Numeric helpers with well-defined results for missing values and empty groups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    rint,
    try_divide,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, while null fails comparisons and sums skip it."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. These are the only values that give NaN when multiplied by zero."""
    return nan_to_null(value + value * 0.0)


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded(value: Column, places: int = 2) -> Column:
    """Round half to even for display, avoiding the decimal arithmetic of ``bround``."""
    scale = 10.0**places
    return rint(value * scale) / scale


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two counts, rounded half to even. Scaling before dividing keeps ties exact."""
    scale = 10.0**places
    return rint(safe_divide(numerator * scale, denominator)) / scale


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``low..high``. NaN becomes ``high``."""
    return greatest(least(value, lit(high)), lit(low))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - pmod(value, lit(step))
