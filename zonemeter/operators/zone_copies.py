"""Deduplicate zones that have different ids but the same bounding box.

Joining buildings to each duplicate multiplies the work and produces identical results. When a box has
more than a few duplicates, results are computed for one canonical zone and copied to the rest.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from zonemeter.functions.geo import BOUNDS_COLUMNS
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize

# Processing up to this many copies of a box is cheaper than the joins needed to deduplicate them.
FEW_COPIES = 8


def with_canonical_zone_id(zones: DataFrame) -> DataFrame:
    """Add ``original``: the smallest id among the zones with exactly the same bounds."""
    return lookup(
        zones,
        zones.groupBy(*BOUNDS_COLUMNS).agg(F.min("zone_id").alias("original")),
        BOUNDS_COLUMNS,
    )


@dataclass(frozen=True)
class StandIns:
    """The ``zones`` to process and, if they were deduplicated, the mapping from zone id to canonical id."""

    zones: DataFrame
    originals: DataFrame | None = None

    @classmethod
    def choose(cls, zones: DataFrame) -> "StandIns":
        if (
            zones.groupBy(*BOUNDS_COLUMNS)
            .count()
            .filter(col("count") > FEW_COPIES)
            .isEmpty()
        ):
            return cls(zones)
        mapped_zones = materialize(with_canonical_zone_id(zones))
        return cls(
            mapped_zones.filter("zone_id = original").select(zones.columns),
            mapped_zones.select("zone_id", "original"),
        )

    def redirect(self, rows: DataFrame) -> DataFrame:
        """Replace each row's ``zone_id`` with its canonical zone id."""
        if self.originals is None:
            return rows
        return (
            lookup(rows, self.originals, ["zone_id"])
            .withColumn("zone_id", col("original"))
            .select(rows.columns)
        )

    def share(self, results: DataFrame) -> DataFrame:
        """Copy each canonical zone's results to every zone that maps to it."""
        if self.originals is None:
            return results
        canonical_results = results.withColumnRenamed("zone_id", "original")
        return lookup(self.originals, canonical_results, ["original"]).select(
            results.columns
        )


def once_per_box(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Deduplicate zones with ``StandIns`` for an operator whose per-zone output depends only on the bounding box."""

    @wraps(operator)
    def wrapper(buildings: DataFrame, zones: DataFrame, *args, **kwargs) -> DataFrame:
        canonical = StandIns.choose(zones)
        return canonical.share(operator(buildings, canonical.zones, *args, **kwargs))

    return wrapper
