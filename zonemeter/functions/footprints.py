"""Building aggregates. ``TOTAL_COLUMNS`` are additive across groups, and the other metrics derive from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, try_divide, when

from zonemeter.functions.numeric import nan_to_null, null_to_zero, safe_divide

TOTAL_COLUMNS = ("n", "n_areas", "total_area")


def meets_confidence_threshold(confidence_min: float) -> Column:
    """Check whether a building's confidence is at least ``confidence_min``. Null and NaN never pass."""
    return (col("confidence") >= confidence_min) & ~isnan("confidence")


def footprint_totals() -> list[Column]:
    """Return aggregates for the building count, the count of buildings with an area, and the total area."""
    area = nan_to_null(col("area_in_meters"))
    return [
        count("*").alias("n"),
        count(area).alias("n_areas"),
        null_to_zero(F.sum(area)).alias("total_area"),
    ]


def sum_totals() -> list[Column]:
    """Return aggregates that sum ``TOTAL_COLUMNS`` across groups."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_area(n: Column, n_areas: Column, total_area: Column) -> Column:
    """Return the mean area: 0 if there are no buildings, and null if there are some but none has an area."""
    return when(n == 0, 0.0).otherwise(try_divide(total_area, n_areas))


def derived_metrics() -> dict[str, Column]:
    """Derive ``avg_area`` and ``density`` from ``TOTAL_COLUMNS`` and ``area_km2``. A zero-area zone has density 0."""
    return {
        "avg_area": mean_area(*map(col, TOTAL_COLUMNS)),
        "density": safe_divide(col("n"), col("area_km2")),
    }
