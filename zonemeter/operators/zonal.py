"""Per-zone statistics for thresholds, bins and quantiles that are known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnan,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from zonemeter import defaults
from zonemeter.functions.footprints import (
    TOTAL_COLUMNS,
    derived_metrics,
    footprint_totals,
    meets_confidence_threshold,
)
from zonemeter.functions.histogram import bucket_counts, bucket_edges, label_buckets
from zonemeter.functions.json_values import array_literal
from zonemeter.functions.numeric import nan_to_null, null_to_zero, rounded
from zonemeter.operators.zone_copies import once_per_box
from zonemeter.operators.zones import compute_zone_areas, zone_members
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.quantiles import exact_quantiles
from zonemeter.plans.running import running_sum, with_global_running_aggregates
from zonemeter.plans.search import with_bucket_index

FOOTPRINT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_UNDERFLOW_SCORE = -1.0


@once_per_box
def threshold_statistics(
    buildings: DataFrame, zones: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the unrounded count, footprint area and density for every zone and ``confidence_min``.

    Each building is counted once, under the highest threshold it meets, regardless of the number of thresholds.
    A descending cumulative sum then runs over at most one row per threshold and zone.
    """
    thresholds = sorted(set(thresholds))
    if not thresholds:
        raise ValueError("at least one threshold is needed")
    bucketed = with_bucket_index(
        buildings.filter(meets_confidence_threshold(thresholds[0])),
        "grade",
        col("confidence"),
        thresholds,
    )
    bucket_totals = (
        zone_members(bucketed, zones)
        .groupBy("zone_id", "grade")
        .agg(*footprint_totals())
    )
    sentinel_rows = compute_zone_areas(zones).withColumn(
        "grade", lit(len(thresholds) + 1)
    )
    desc_window = Window.partitionBy("zone_id").orderBy(desc("grade"))
    next_grade = col("next_grade")
    covered_thresholds = F.slice(
        array_literal(thresholds, "array<double>"),
        next_grade + 1,
        col("grade") - next_grade,
    )
    return (
        bucket_totals.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: null_to_zero(F.sum(name).over(desc_window))
                for name in (*TOTAL_COLUMNS, "area_km2")
            }
        )
        .withColumn("next_grade", lead("grade", default=0).over(desc_window))
        .withColumns(derived_metrics())
        .select(
            "zone_id",
            explode(covered_thresholds).alias("confidence_min"),
            *TOTAL_COLUMNS,
            "avg_area",
            "area_km2",
            "density"
        )
    )


def count_buildings(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = (defaults.CONFIDENCE_MIN,),
) -> DataFrame:
    """Count buildings (q1) for every zone and threshold."""
    return threshold_statistics(buildings, zones, thresholds).select(
        "zone_id", "confidence_min", "n"
    )


def compute_footprint_areas(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = (defaults.CONFIDENCE_MIN,),
) -> DataFrame:
    """Compute mean and total footprint area (q2). Buildings without an area count in ``n`` but not in the mean."""
    areas = [rounded(col(name)).alias(name) for name in ("avg_area", "total_area")]
    return threshold_statistics(buildings, zones, thresholds).select(
        "zone_id", "confidence_min", *areas, "n"
    )


def compute_building_densities(
    buildings: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[float] = (defaults.CONFIDENCE_MIN,),
) -> DataFrame:
    """Compute buildings per square kilometre (q3), using the unrounded zone area."""
    metrics = [rounded(col(name)).alias(name) for name in ("area_km2", "density")]
    return threshold_statistics(buildings, zones, thresholds).select(
        "zone_id", "confidence_min", "n", *metrics
    )


def compute_histograms(
    buildings: DataFrame,
    zones: DataFrame,
    bin_counts: Sequence[int] = defaults.CLIENT_BIN_COUNTS,
) -> DataFrame:
    """Compute confidence ``bucket_counts`` for every zone and number of ``bins``. Empty zones get an empty array.

    A bucket's count is the difference between the cumulative counts at its edges, so all histograms are
    computed in one pass. ``n_uncounted`` is the number of buildings whose score is missing or outside 0..1.
    """
    edges_by_bins = {bins: bucket_edges(bins) for bins in bin_counts}
    thresholds = sorted({_UNDERFLOW_SCORE}.union(*edges_by_bins.values()))
    bin_specs = [
        {"bins": bins, "places": [thresholds.index(edge) for edge in edges]}
        for bins, edges in edges_by_bins.items()
    ]
    score = greatest(nan_to_null(col("confidence")), lit(_UNDERFLOW_SCORE))
    cumulative_counts = col("reaching")
    bins = col("bins")
    return (
        threshold_statistics(
            buildings.withColumn("confidence", score), zones, thresholds
        )
        .groupBy("zone_id")
        .agg(
            sort_array(collect_list("n"), asc=False).alias("reaching"),
            F.max("n").alias("n"),
        )
        .select(
            "*",
            inline(
                array_literal(bin_specs, "array<struct<bins:int,places:array<int>>>")
            ),
        )
        .withColumn(
            "reaching", transform("places", lambda index: cumulative_counts[index])
        )
        .select(
            "zone_id",
            "bins",
            bucket_counts(cumulative_counts, bins, col("n")).alias("bucket_counts"),
            (col("n") - cumulative_counts[0] + cumulative_counts[bins]).alias(
                "n_uncounted"
            ),
        )
    )


def confidence_histogram(
    buildings: DataFrame, zones: DataFrame, bins: int = defaults.BINS
) -> DataFrame:
    """Compute the confidence histogram (q5), with one row per bucket for each zone that has buildings."""
    buckets = inline(label_buckets(col("bucket_counts"))).alias(
        "bucket", "bucket_min", "bucket_max", "n"
    )
    return compute_histograms(buildings, zones, [bins]).select("zone_id", buckets)


def rank_zones_by_density(
    buildings: DataFrame,
    zones: DataFrame,
    confidence_min: float = defaults.TRUSTED_CONFIDENCE,
) -> DataFrame:
    """Rank zones by density and count the pairwise comparisons each would win, without a cross join."""
    densities = materialize(
        threshold_statistics(buildings, zones, [confidence_min]).select(
            "zone_id", "density"
        )
    )
    density_counts = materialize(
        densities.groupBy("density").agg(count("*").alias("tied"))
    )
    ranks = with_global_running_aggregates(
        density_counts, ["density"], {"no_denser": running_sum("tied")}
    ).select(
        "density",
        (densities.count() - col("no_denser") + 1).alias("density_rank"),
        (col("no_denser") - col("tied")).alias("wins"),
    )
    return lookup(densities, ranks, ["density"]).select("zone_id", *ranks.columns)


@once_per_box
def footprint_quantiles(
    buildings: DataFrame,
    zones: DataFrame,
    confidence_min: float = defaults.TRUSTED_CONFIDENCE,
    largest: int = 5,
) -> DataFrame:
    """Return exact quantiles of each zone's footprint areas, and the IDs of its ``largest`` buildings."""
    area = col("area_in_meters")
    valid_buildings = buildings.filter(
        meets_confidence_threshold(confidence_min) & area.isNotNull() & ~isnan(area)
    )
    members = materialize(
        zone_members(valid_buildings, zones).select("zone_id", "building_id", area)
    )
    # Spark applies the row_number limit before the shuffle, so even a large zone shuffles few rows.
    area_window = Window.partitionBy("zone_id").orderBy(area.desc(), "building_id")
    largest_buildings = (
        members.withColumn("place", row_number().over(area_window))
        .filter(col("place") <= largest)
        .groupBy("zone_id")
        .agg(
            sort_array(collect_list(struct("place", "building_id")))[
                "building_id"
            ].alias("largest_ids")
        )
    )
    return exact_quantiles(
        members, ["zone_id"], "area_in_meters", FOOTPRINT_QUANTILES
    ).join(largest_buildings, "zone_id")
