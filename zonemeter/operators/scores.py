"""Zone totals at thresholds that come from the data, such as those of a table of requests.

Joining thresholds to buildings would pair every request for a popular zone with all of its buildings.
Instead, each zone's distinct scores and its thresholds are put in one list, highest first, and a running
sum gives the totals at every threshold. The list of a large or popular zone is cut into bands.
"""

import json
import math
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnan,
    lit,
    rint,
    struct,
    to_json,
    when,
)

from zonemeter.functions.footprints import TOTAL_COLUMNS, footprint_totals
from zonemeter.functions.geo import BOUNDS_COLUMNS
from zonemeter.functions.histogram import bucket_edges, bucket_index
from zonemeter.functions.json_values import array_literal
from zonemeter.functions.numeric import clamp, nan_to_null, null_to_zero
from zonemeter.operators.zone_copies import StandIns
from zonemeter.operators.zones import compute_zone_areas, zone_members
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.running import running_sum, with_running_aggregates
from zonemeter.plans.search import with_bucket_index
from zonemeter.plans.shards import (
    default_shard_count,
    rows_of_keys,
    shard_id,
    materialize_sharded,
)

# With more thresholds and bucket limits than this, rounding to them would merge few scores, so all stay exact.
MAX_BREAKPOINTS = 2048
# A histogram with more bins than this keeps the scores of its own zone exact, and adds no limits for the others.
_COARSE_BINS = 256

ScoreQuantizer = Callable[[DataFrame], DataFrame]
ScoreSource = Callable[[DataFrame, ScoreQuantizer | None], DataFrame]


def _score_sort_key(score: Column) -> Column:
    """Where a score or threshold stands in the list: NaN before all numbers, and null after them."""
    finite = clamp(-score, -sys.float_info.max, sys.float_info.max)
    return (
        when(score.isNull(), math.inf)
        .when(isnan(score), -math.inf)
        .otherwise(finite + 0.0)
    )


def collect_standard_breakpoints() -> Column:
    """An aggregate of questions: their distinct thresholds and bin counts as JSON, or null if a threshold is unusual.

    The usual ones have at most four decimals within -1..1, as scores do, or two within -100..100. All fine
    histograms count as one, so the set never has more than about 40,000 entries. Invalid bin counts are left out.
    """
    threshold = nan_to_null(col("confidence_min"))
    bins = col("bins")
    steps = when(F.abs(threshold) <= 1, 10_000).otherwise(100)
    is_usual = threshold.isNull() | (
        (F.abs(threshold) <= 100) & (rint(threshold * steps) / steps == threshold)
    )
    asked = array(
        threshold, when(bins > _COARSE_BINS, _COARSE_BINS + 1).when(bins > 0, bins)
    )
    return when(bool_and(is_usual), to_json(collect_set(when(is_usual, asked))))


def _quantize_scores(
    members: DataFrame, questions: DataFrame, usual: str | None
) -> DataFrame:
    """Lower each score to the highest threshold or bucket limit that it reaches, which changes no answer."""
    asked = (
        json.loads(usual)
        if usual
        else questions.select("confidence_min", "bins")
        .distinct()
        .take(MAX_BREAKPOINTS + 1)
    )
    coarse = [
        (threshold, bins) for threshold, bins in asked if (bins or 1) <= _COARSE_BINS
    ]
    if (
        len(asked) > MAX_BREAKPOINTS
        or sum(bins or 1 for _, bins in coarse) > MAX_BREAKPOINTS
    ):
        return members
    thresholds = [threshold for threshold, _ in coarse if threshold is not None]
    limits = [limit for _, bins in coarse if bins for limit in bucket_edges(int(bins))]
    edges = sorted(
        {
            -sys.float_info.max,
            sys.float_info.max,
            *filter(math.isfinite, thresholds),
            *limits,
        }
    )
    placed = with_bucket_index(members, "_passed", col("confidence"), edges)
    reached = get(array_literal(edges, "array<double>"), col("_passed") - 1)
    if len(coarse) < len(asked):
        finely_asked = (
            questions.filter(col("bins") > _COARSE_BINS)
            .groupBy("zone_id")
            .agg(count("*").alias("_fine"))
        )
        placed = lookup(placed, finely_asked, ["zone_id"], "left")
        reached = when(col("_fine").isNull(), reached)
    return placed.withColumn("confidence", coalesce(reached, "confidence")).select(
        members.columns
    )


def _aggregate_by_score(members: DataFrame) -> DataFrame:
    depth = _score_sort_key(nan_to_null(col("confidence"))).alias("depth")
    return members.groupBy("zone_id", depth).agg(*footprint_totals())


def _on_demand_score_source(
    members_of: Callable[[DataFrame], DataFrame],
) -> ScoreSource:
    def scores_in(asked: DataFrame, rounding: ScoreQuantizer | None) -> DataFrame:
        members = members_of(asked)
        return materialize(
            _aggregate_by_score(rounding(members) if rounding else members)
        )

    return scores_in


def _precomputed_score_source(members: DataFrame) -> ScoreSource:
    shards = default_shard_count(members)
    scores = materialize_sharded(_aggregate_by_score(members), "zone_id", shards)
    return lambda asked, _: rows_of_keys(
        scores, asked.withColumn("shard", shard_id("zone_id", shards)), "zone_id"
    )


@dataclass(frozen=True)
class ZoneScores:
    """The known ``zones`` and a way to the scores of the buildings in some of them."""

    zones: DataFrame
    stand_ins: StandIns
    scores_in: ScoreSource

    @classmethod
    def of_buildings(cls, buildings: DataFrame, zones: DataFrame) -> "ZoneScores":
        """For a single use: the buildings are matched only with the zones that are asked about."""
        return cls(
            zones,
            StandIns.choose(zones),
            _on_demand_score_source(partial(zone_members, buildings)),
        )

    @classmethod
    def precomputed(cls, buildings: DataFrame, zones: DataFrame) -> "ZoneScores":
        """For repeated use, as in a stream: each zone's scores are stored once, and a use reads only its shards."""
        stand_ins = StandIns.choose(zones)
        return cls(
            zones,
            stand_ins,
            _precomputed_score_source(zone_members(buildings, stand_ins.zones)),
        )

    @classmethod
    def of_members(
        cls, members: DataFrame, zones: DataFrame, repeated: bool = False
    ) -> "ZoneScores":
        """From buildings that are stored by zone, for a single or a ``repeated`` use. Both tables have ``shard``."""
        on_demand = _on_demand_score_source(
            partial(rows_of_keys, members, key="zone_id")
        )
        return cls(
            zones,
            StandIns(zones),
            _precomputed_score_source(members) if repeated else on_demand,
        )

    def about(
        self,
        rows: DataFrame,
        are_few: bool = False,
        are_questions: bool = False,
        limits: str | None = None,
    ) -> "AskedZones":
        """The scores of just the zones in a ``zone_id`` column. ``are_few`` says that the rows measured small.

        If they ``are_questions``, and all that will be asked, scores that none of them tells apart may be merged.
        Passing their ``usual_limits`` spares the jobs that would look for them.
        """
        redirected = self.stand_ins.redirect(rows)
        named = (
            broadcast(redirected.select("zone_id"))
            if are_few
            else redirected.select("zone_id").distinct()
        )
        asked = materialize(
            self.zones.drop("zone_name").join(named, "zone_id", "left_semi")
        )
        rounding = (
            partial(_quantize_scores, questions=redirected, usual=limits)
            if are_questions
            else None
        )
        return AskedZones(self.stand_ins, asked, self.scores_in(asked, rounding))

    def with_totals(self, probes: DataFrame) -> DataFrame:
        return self.about(probes).with_totals(probes)


@dataclass(frozen=True)
class AskedZones:
    """Some ``zones`` and the ``totals`` at each depth of their lists."""

    stand_ins: StandIns
    zones: DataFrame
    totals: DataFrame

    def with_totals(self, probes: DataFrame) -> DataFrame:
        """Replace ``zone_id`` and ``threshold`` by the zone's ``area_km2`` and the ``TOTALS`` that reach it.

        No building reaches NaN. A null threshold counts them all, those without a score included.
        Probes of unknown zones are left out. The probes are read several times.
        """
        probes = self.stand_ins.redirect(probes)
        payload = struct(*probes.drop("zone_id", "threshold").columns)
        parts = (
            compute_zone_areas(self.zones).withColumn("depth", lit(-math.inf)),
            self.totals,
            probes.select(
                "zone_id",
                _score_sort_key(col("threshold")).alias("depth"),
                payload.alias("probe"),
            ),
        )
        rungs = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
        return (
            with_running_aggregates(
                rungs,
                ["zone_id"],
                ["depth"],
                {name: running_sum(name) for name in (*TOTAL_COLUMNS, "area_km2")},
            )
            .filter(col("probe").isNotNull() & col("area_km2").isNotNull())
            .select(
                "probe.*",
                "area_km2",
                *(null_to_zero(name).alias(name) for name in TOTAL_COLUMNS),
            )
        )

    def with_buckets(self, histograms: DataFrame, are_few: bool = False) -> DataFrame:
        """Replace the ``zone_id`` of distinct rows with ``bins`` by each occupied ``bucket`` and its ``n``.

        The null bucket has the buildings that fall in no other. A zone without any has only that, with a null count.
        """
        redirected = self.stand_ins.redirect(histograms)
        matched = lookup(
            self.totals, broadcast(redirected) if are_few else redirected, ["zone_id"]
        )
        members = matched.unionByName(histograms, allowMissingColumns=True)
        bucket = bucket_index(-col("depth"), col("bins")).alias("bucket")
        return members.groupBy(*histograms.drop("zone_id").columns, bucket).agg(
            F.sum("n").alias("n")
        )
