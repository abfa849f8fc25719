"""Zones with identical bounds are deduplicated before computation without changing the results."""

import pytest
from pyspark.sql.functions import explode, lit

from tests.builders import table
from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter.operators import grids, zonal, zone_copies
from zonemeter.operators.scores import ZoneScores
from zonemeter.operators.zones import zone_census
from zonemeter.sources.tables import read_tables, stream_table
from zonemeter.streaming.buildings import ZONE_FIGURES_TABLE, publish_zone_figures
from zonemeter.streaming.sink import Sink


@pytest.fixture(scope="module")
def land(spark, small_data_dir):
    buildings, zones = read_tables(spark, small_data_dir, "buildings", "zones")
    duplicates = zones.filter("zone_id = 'Z1'").withColumn(
        "zone_id", explode(lit([f"copy{n}" for n in range(12)]))
    )
    return buildings, zones.unionByName(duplicates)


def compute_totals_with(make_scores):
    def compute_totals(buildings, zones):
        rows = [(zone, zone, 0.8) for zone in ("Z1", "Z2", "copy3", "unknown")]
        requests_df = table(
            zones.sparkSession, "name string, zone_id string, threshold double", rows
        )
        return make_scores(buildings, zones).with_totals(requests_df)

    return compute_totals


def test_keeps_one_zone_per_bounding_box(land):
    zones = land[1]
    assert (
        zone_copies.StandIns.choose(zones).zones.count()
        == zones.drop("zone_id", "zone_name").distinct().count()
    )


@pytest.mark.parametrize(
    "operator",
    [
        zone_census,
        zonal.confidence_histogram,
        zonal.footprint_quantiles,
        grids.split_crowded_zones,
        compute_totals_with(ZoneScores.of_buildings),
        compute_totals_with(ZoneScores.precomputed),
    ],
)
def test_zone_deduplication_preserves_results(land, monkeypatch, operator):
    deduplicated_result = operator(*land)
    monkeypatch.setattr(zone_copies, "FEW_COPIES", 1000)
    assert_rows(deduplicated_result, collect_sorted_rows(operator(*land)))


def test_stream_publishes_statistics_for_duplicate_zones(
    spark, small_data_dir, land, folder
):
    publish_zone_figures(
        stream_table(spark, small_data_dir, "buildings"), land[1], Sink(folder)
    ).awaitTermination()
    stats_df = folder.read(ZONE_FIGURES_TABLE)
    assert_rows(
        stats_df,
        collect_sorted_rows(
            zonal.threshold_statistics(*land, [0.7])
            .filter("n > 0")
            .select(stats_df.columns)
        ),
    )
