"""Detect groups that are too large for one task and choose their split points from a small sample.

The sample affects only partitioning. Results are the same for any choice of split points.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from zonemeter.functions.json_values import array_literal
from zonemeter.plans.lineage import materialize_with_metrics

# Groups of about this many rows or fewer are not split.
BAND_ROWS = 200_000

_SAMPLES_PER_BAND = 32
_MAX_BANDS = 4
_MOST_BANDS = 8192


@dataclass(frozen=True)
class SplitPoints:
    """Sorted ``points`` that split hot groups into similarly sized bands by each row's ``position``."""

    position: Column
    position_type: str
    points: list[dict]

    @cached_property
    def array(self) -> Column:
        return array_literal(self.points, f"array<{self.position_type}>")

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row's group has at least one split point."""
        return self.position["_group"].isin(
            sorted({point["_group"] for point in self.points})
        )


def group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def max_band_count(df: DataFrame) -> int:
    """Return the maximum number of bands; more would not improve shuffle parallelism."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(num_partitions * _MAX_BANDS, _MOST_BANDS)


def _sample_by_hash(df: DataFrame, fraction: float, row_id: str | None) -> DataFrame:
    if row_id is None:
        return df.sample(fraction, seed=1)
    return df.filter(F.abs(xxhash64(row_id) / 2.0**63) <= fraction)


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    band_rows: int = BAND_ROWS,
    row_id: str | None = None,
) -> SplitPoints:
    """Find split points along ``order_by``, about one per ``band_rows`` rows of a group, up to ``max_band_count``.

    The ordering columns must be numeric or string. The input is scanned once and is not shuffled.
    Given a ``row_id`` column, which must not be skewed, rows are sampled by its hash before any parsing.
    """
    position = struct(group_hash(keys).alias("_group"), *order_by)
    step = min(_SAMPLES_PER_BAND, band_rows)
    sampled_positions = _sample_by_hash(df, step / band_rows, row_id).select(
        position.alias("position")
    )
    sample, metrics = materialize_with_metrics(sampled_positions, size=count("*"))
    position_type = sample.schema["position"].dataType.simpleString()
    if metrics["size"] <= step:
        return SplitPoints(position, position_type, [])

    def is_band_boundary(point: Column, index: Column) -> Column:
        return (index % step == 0) & (
            get("sample", index - step)["_group"] == point["_group"]
        )

    downsampled = sample.sample(
        min(1.0, max_band_count(df) * step / metrics["size"]), seed=2
    )
    sorted_sample = downsampled.agg(
        sort_array(collect_list("position")).alias("sample")
    )
    points_json = sorted_sample.select(
        to_json(F.filter("sample", is_band_boundary))
    ).first()[0]
    return SplitPoints(position, position_type, json.loads(points_json))
