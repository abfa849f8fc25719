"""Column functions for lenient number parsing, exact number formatting and CSV serialization."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
    rint,
    when,
)

from zonemeter.functions.numeric import finite_or_null

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ROUNDING_TOLERANCE = 1e-9

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ANCHORED_DECIMAL_PATTERN = rf"\A{DECIMAL_PATTERN}\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def finite_number(text: Column) -> Column:
    """Parse a string as a finite decimal number, returning null if it is invalid.

    A plain cast would also accept ``nan``, ``inf``, ``1d`` and hexadecimal floats. Most values are not
    padded, so the pattern is tried before stripping whitespace.
    """
    numeric_text = when(text.rlike(_ANCHORED_DECIMAL_PATTERN), text).when(
        strip(text).rlike(_ANCHORED_DECIMAL_PATTERN), strip(text)
    )
    return finite_or_null(numeric_text.cast("double"))


def shortest_decimal(value: Column) -> Column:
    """Format a double as the shortest round-trip string with at least one decimal place: ``0.0005``, ``70.0``.

    Scientific notation is used only for values that need more than 20 decimal places.
    """
    text = value.cast("string")
    fixed_point = regexp_replace(format_string("%.20f", value), r"(?<=\d)0+$", "")
    return (
        when(~text.contains("E"), text)
        .when(fixed_point.try_cast("double") == value, fixed_point)
        .otherwise(text)
    )


def format_fixed_point(value: Column, decimals: int, unit: str = "") -> Column:
    """Format a number with ``decimals`` decimal places and a unit suffix, rounding half to even.

    A value within 1e-9 of a rounding tie is treated as a tie, so the output does not depend on the
    floating-point summation order of a mean.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest_half = rint(scaled * 2) / 2
    snapped = when(
        F.abs(scaled - nearest_half) <= ROUNDING_TOLERANCE * scale, nearest_half
    ).otherwise(scaled)
    without_negative_zero = rint(snapped) / scale + 0.0
    return concat(format_string(f"%.{decimals}f", without_negative_zero), lit(unit))


def format_csv_record(*values: Column) -> Column:
    """Format a newline-terminated standard CSV record. Nulls become empty fields and whitespace is preserved."""

    def quote_if_needed(text: Column) -> Column:
        # Byte-level substring checks avoid decoding every field for a regex match.
        needs_quoting = reduce(operator.or_, map(text.contains, '",\r\n'))
        if len(values) == 1:
            # Also quote a blank field in a single-column record, because readers skip blank lines.
            needs_quoting |= text.rlike(r"\A\s*\z")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(needs_quoting, quoted).otherwise(text)

    fields = (
        quote_if_needed(coalesce(value.cast("string"), lit(""))) for value in values
    )
    return concat(concat_ws(",", *fields), lit("\n"))
