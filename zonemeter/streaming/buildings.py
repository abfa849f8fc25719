"""Streaming jobs for building records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonemeter import defaults
from zonemeter.functions.footprints import (
    derived_metrics,
    footprint_totals,
    meets_confidence_threshold,
    sum_totals,
)
from zonemeter.operators.zone_copies import StandIns
from zonemeter.operators.zones import compute_zone_areas, zone_members
from zonemeter.plans.lineage import materialize, run_concurrently
from zonemeter.sources.table_folder import Commit
from zonemeter.streaming.sink import Sink

ZONE_FIGURES_TABLE = "zone_figures"
ZONE_TOTALS_TABLE = "zone_totals"


def publish_zone_figures(
    buildings: DataFrame,
    zones: DataFrame,
    sink: Sink,
    confidence_min: float = defaults.TRUSTED_CONFIDENCE,
) -> StreamingQuery:
    """Maintain ``zone_figures``: per-zone count, footprint area and density of buildings meeting ``confidence_min``.

    Each micro-batch is joined to the zones as a batch query, so adaptive query execution can split a skewed cell,
    and is added to the ``zone_totals`` of the affected zones. Zones with no qualifying buildings are omitted.
    """
    representatives = StandIns.choose(zones)

    def update_zone_metrics(commit: Commit, batch_df: DataFrame) -> None:
        members_df = zone_members(batch_df, representatives.zones)
        batch_totals_df = materialize(
            representatives.share(
                members_df.groupBy("zone_id").agg(*footprint_totals())
            )
        )
        existing_df = sink.folder.read_or(
            ZONE_TOTALS_TABLE, batch_totals_df.limit(0)
        ).join(batch_totals_df, "zone_id", "left_semi")
        totals_df = materialize(
            existing_df.unionByName(batch_totals_df)
            .groupBy("zone_id")
            .agg(*sum_totals())
        )
        metrics_df = totals_df.join(compute_zone_areas(zones), "zone_id").withColumns(
            derived_metrics()
        )
        output_df = metrics_df.select(
            "zone_id", "n", "total_area", "avg_area", "density"
        )
        changes = (ZONE_TOTALS_TABLE, totals_df), (ZONE_FIGURES_TABLE, output_df)
        run_concurrently(
            zones.sparkSession,
            (partial(commit.upsert, *change, ["zone_id"]) for change in changes),
        )

    return sink.start(
        buildings.filter(meets_confidence_threshold(confidence_min)),
        update_zone_metrics,
    )
