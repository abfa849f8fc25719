"""Parsing and formatting of ISO 8601 timestamps in UTC. Time arithmetic uses integer microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from zonemeter.functions.numeric import floor_to_multiple

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_LENGTH_WITH_FRACTION = len("YYYY-MM-DDTHH:MM:SS.ffffff")


def seconds_to_micros(seconds: float) -> int:
    """Convert a duration in seconds to integer microseconds."""
    return round(seconds * SECOND)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_at(instant: int) -> Column:
    """Build a timestamp literal from epoch microseconds; comparisons with it are pushed down to the Parquet scan."""
    return timestamp_micros(lit(instant))


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as a UTC timestamp; return null for other formats and invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )


def iso_text(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff`` in UTC, omitting the fraction when it is zero."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    text = replace(utc_ntz.cast("string"), lit(" "), lit("T"))
    has_fraction = unix_micros(timestamp) % SECOND != 0
    return when(has_fraction, rpad(text, _LENGTH_WITH_FRACTION, "0")).otherwise(text)


def elapsed(start: Column, end: Column, unit: int = SECOND) -> Column:
    """Return the time between two timestamps in the given unit, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / unit


def period_start(timestamp: Column, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its UTC period, such as a ``MINUTE``."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), period_micros))
