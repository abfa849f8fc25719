"""Building footprints as single-ring WKT polygons, with edges treated as straight lines in longitude/latitude."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    element_at,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from zonemeter.functions.geo import Box, Span
from zonemeter.functions.text import DECIMAL_PATTERN

_POINT_PATTERN = f"{DECIMAL_PATTERN} {DECIMAL_PATTERN}"
_POLYGON_PATTERN = rf"\APOLYGON\(\({_POINT_PATTERN}(?:, {_POINT_PATTERN}){{3,}}+\)\)\z"


def parse_ring_coordinates(wkt: Column) -> dict[str, Column]:
    """Parse ``longitudes`` and ``latitudes`` from ``POLYGON((x y, x y, ...))`` with four or more points, else null."""
    patterns = {"longitudes": r"(?:\(\(|, )([^ ]++)", "latitudes": r" ([^ ,)]++)[,)]"}
    return {
        axis: when(
            wkt.rlike(_POLYGON_PATTERN), regexp_extract_all(wkt, lit(pattern))
        ).try_cast("array<double>")
        for axis, pattern in patterns.items()
    }


def _within(value: Column, upper_bound: Column) -> Column:
    return greatest(least(value, upper_bound), lit(0.0))


def _mean_clamped_height(y0: Column, y1: Column, max_height: Column) -> Column:
    """Return the mean height of a line segment from ``y0`` to ``y1``, with heights clamped to ``0..max_height``."""
    start = _within(y0, max_height)
    end = _within(y1, max_height)
    rise_above_max = greatest(y1, max_height) - greatest(y0, max_height)
    return coalesce(
        try_divide(
            (end - start) * (start + end) / 2 + rise_above_max * max_height, y1 - y0
        ),
        start,
    )


@dataclass(frozen=True, eq=False)
class Ring:
    """The vertices of a polygon ring. Areas are in square degrees and independent of winding order."""

    longitudes: Column
    latitudes: Column

    @classmethod
    def of(cls) -> "Ring":
        """Build a ring from the columns produced by ``parse_ring_coordinates``."""
        return cls(col("longitudes"), col("latitudes"))

    @property
    def box(self) -> Box:
        return Box(
            *(
                Span(array_min(axis), array_max(axis))
                for axis in (self.latitudes, self.longitudes)
            )
        )

    @property
    def is_readable(self) -> Column:
        """Whether the ring is non-null and closed, with all coordinates in range. Never null."""
        xs, ys = self.longitudes, self.latitudes
        is_closed = (xs[0] == element_at(xs, -1)) & (ys[0] == element_at(ys, -1))
        in_range = (self.box.lat.greatest_magnitude <= 90) & (
            self.box.lon.greatest_magnitude <= 180
        )
        return coalesce(is_closed & in_range, lit(False))

    def _edges(self, origin_lat: Column, origin_lon: Column) -> Column:
        """Return the edges relative to a nearby origin.

        This preserves floating-point precision, since a building is tiny compared to its distance from (0, 0).
        """

        def build_edge(end_index: Column) -> Column:
            xs = (
                self.longitudes[index] - origin_lon
                for index in (end_index - 1, end_index)
            )
            ys = (
                self.latitudes[index] - origin_lat
                for index in (end_index - 1, end_index)
            )
            return struct(
                *(
                    value.alias(name)
                    for value, name in zip((*xs, *ys), ("x0", "x1", "y0", "y1"))
                )
            )

        return transform(sequence(lit(1), size(self.longitudes) - 1), build_edge)

    @property
    def area(self) -> Column:
        """The enclosed area, computed with the shoelace formula by summing the signed area under each edge."""
        edges = self._edges(self.latitudes[0], self.longitudes[0])
        return (
            F.abs(
                aggregate(
                    edges, lit(0.0), lambda acc, e: acc + (e.x1 - e.x0) * (e.y0 + e.y1)
                )
            )
            / 2
        )

    def area_inside(self, clip_box: Box) -> Column:
        """Return the ring's area within a non-empty box, using the shoelace formula on edges clamped to the box.

        Each edge is clipped independently, so this also handles concave rings that split into multiple pieces.
        """

        def clip_to_lon_range(edge: Column) -> Column:
            start = _within(edge.x0, clip_box.lon.length)
            end = _within(edge.x1, clip_box.lon.length)
            dx, dy = edge.x1 - edge.x0, edge.y1 - edge.y0
            y0, y1 = (edge.y0 + try_divide(x - edge.x0, dx) * dy for x in (start, end))
            return struct((end - start).alias("width"), y0.alias("y0"), y1.alias("y1"))

        def add_segment_area(acc: Column, segment: Column) -> Column:
            return acc + segment.width * _mean_clamped_height(
                segment.y0, segment.y1, clip_box.lat.length
            )

        segments = transform(
            self._edges(clip_box.lat.low, clip_box.lon.low), clip_to_lon_range
        )
        return F.abs(
            aggregate(
                F.filter(segments, lambda segment: segment.width != 0),
                lit(0.0),
                add_segment_area,
            )
        )
