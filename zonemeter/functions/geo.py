"""Planar geometry on points (``POSITION_COLUMNS``) and bounding boxes (``BOUNDS_COLUMNS``), in degrees."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, greatest, isnan, least, lit, radians, sqrt

from zonemeter.functions.reuse import built_once

KM_PER_DEGREE = 111.32
METRES_PER_DEGREE = 111_320.0

POSITION_COLUMNS = ("latitude", "longitude")
BOUNDS_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")


def cos_degrees(latitude: Column) -> Column:
    """Return the cosine of a latitude, which is the length of a degree of longitude there in degrees of latitude."""
    return cos(radians(latitude))


def equirectangular_distance(
    delta_lat: Column, delta_lon: Column, latitude: Column
) -> Column:
    """Return the length of a coordinate offset at the given latitude, in degrees of latitude."""
    scaled_delta_lon = delta_lon * cos_degrees(latitude)
    return sqrt(delta_lat * delta_lat + scaled_delta_lon * scaled_delta_lon)


def distance_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the distance between two nearby points, measured at their mean latitude."""
    return METRES_PER_DEGREE * equirectangular_distance(
        lat_a - lat_b, lon_a - lon_b, (lat_a + lat_b) / 2
    )


def has_valid_coordinates() -> Column:
    """Check whether the row's latitude and longitude are in range. False for null and NaN."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return col("latitude").isNotNull() & col("longitude").isNotNull() & in_range


def bounding_box() -> list[Column]:
    """Return aggregates that compute the ``BOUNDS_COLUMNS`` of a group of points."""
    return Box(
        Span(F.min("latitude"), F.max("latitude")),
        Span(F.min("longitude"), F.max("longitude")),
    ).columns()


@dataclass(frozen=True, eq=False)
class Span:
    """A closed interval on one axis."""

    low: Column
    high: Column

    @cached_property
    def length(self) -> Column:
        return self.high - self.low

    @cached_property
    def middle(self) -> Column:
        return (self.low + self.high) / 2

    @cached_property
    def is_proper(self) -> Column:
        """Whether the interval is non-empty."""
        return (self.low <= self.high) & ~isnan(self.high)

    @cached_property
    def least_magnitude(self) -> Column:
        return greatest(self.low, -self.high, lit(0.0))

    @cached_property
    def greatest_magnitude(self) -> Column:
        return greatest(self.high, -self.low)

    def minus(self, other: "Span") -> "Span":
        """Return the range of ``a - b`` for ``a`` in this interval and ``b`` in ``other``."""
        return Span(self.low - other.high, self.high - other.low)

    def common(self, other: "Span") -> "Span":
        return Span(greatest(self.low, other.low), least(self.high, other.high))

    def holds(self, other: "Span") -> Column:
        return (self.low <= other.low) & (other.high <= self.high)

    def widened(self, margin: Column | float) -> "Span":
        return Span(self.low - margin, self.high + margin)


@dataclass(frozen=True, eq=False)
class Box:
    """A latitude/longitude bounding box with inclusive bounds that does not wrap around the antimeridian."""

    lat: Span
    lon: Span

    @classmethod
    @built_once
    def of(cls, prefix: str = "") -> "Box":
        """Build a box from a row's ``BOUNDS_COLUMNS``."""
        lat_min, lat_max, lon_min, lon_max = (
            col(prefix + name) for name in BOUNDS_COLUMNS
        )
        return cls(Span(lat_min, lat_max), Span(lon_min, lon_max))

    @classmethod
    def at(cls, latitude: Column, longitude: Column) -> "Box":
        """Build a degenerate box from a single point."""
        return cls(Span(latitude, latitude), Span(longitude, longitude))

    def columns(self, prefix: str = "") -> list[Column]:
        bounds = (self.lat.low, self.lat.high, self.lon.low, self.lon.high)
        return [
            bound.alias(prefix + name) for bound, name in zip(bounds, BOUNDS_COLUMNS)
        ]

    @cached_property
    def is_proper(self) -> Column:
        """Whether the box is non-empty: false for inverted boxes, true for zero-area ones."""
        return self.lat.is_proper & self.lon.is_proper

    @cached_property
    def height_km(self) -> Column:
        return F.abs(self.lat.length) * KM_PER_DEGREE

    @cached_property
    def width_km(self) -> Column:
        return F.abs(self.lon.length * KM_PER_DEGREE * cos_degrees(self.lat.middle))

    @cached_property
    def area_km2(self) -> Column:
        return F.abs(
            self.lat.length
            * self.lon.length
            * KM_PER_DEGREE**2
            * cos_degrees(self.lat.middle)
        )

    def common(self, other: "Box") -> "Box":
        """Return the intersection of two non-empty boxes. The result is inverted if they are disjoint."""
        return Box(self.lat.common(other.lat), self.lon.common(other.lon))

    def holds(self, other: "Box") -> Column:
        return self.lat.holds(other.lat) & self.lon.holds(other.lon)

    def with_reach(self, degrees: Column | float) -> "Box":
        """Buffer the box to cover all points within a planar distance, with a tolerance for rounding error."""
        margin = degrees * (1 + 1e-6)
        lat = self.lat.widened(margin)
        min_lon_scale = cos_degrees(least(lat.greatest_magnitude, lit(90.0)))
        return Box(lat, self.lon.widened(least(margin / min_lon_scale, lit(360.0))))
