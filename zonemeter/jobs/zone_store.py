"""The zone store: delivered buildings, joined to their zones once at load time and reused by later queries.

Its tables are ``buildings``, ``zones`` and ``set_aside``. Partitioning by zone would create millions of small
files, so zones are hashed into shards and sorted within them: reading one zone scans one shard and
skips the row groups of its other zones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonemeter import defaults
from zonemeter.functions.responses import error_payload
from zonemeter.jobs.notices import SKIPPED_FILES_TABLE, warn_about_skipped_files
from zonemeter.operators.answers import build_query_responses
from zonemeter.operators.requests import STATUS_OK, get_distinct_queries, with_status
from zonemeter.operators.scores import ZoneScores
from zonemeter.operators.zones import census_from_members, zone_members
from zonemeter.plans.shards import (
    default_shard_count,
    repartition_by_shard,
    rows_of_keys,
    shard_id,
)
from zonemeter.sources.deliveries import read_delivery
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import SCHEMAS, literal_table


def load(
    delivery_folder: str,
    zones: DataFrame,
    store: TableFolder,
    shards: int | None = None,
) -> DataFrame:
    """Overwrite the store with the buildings in a folder of CSV files, and return the ``summarize_zones`` result.

    ``shards`` defaults to the number of shuffle partitions.
    """
    delivery = read_delivery(store.spark, delivery_folder)
    shards = shards or default_shard_count(zones)
    members_df = repartition_by_shard(
        zone_members(delivery.rows, zones), "zone_id", shards
    )
    with store.commit() as commit:
        commit.replace("buildings", members_df, partition_by=["shard"])
        commit.replace("zones", zones.withColumn("shard", shard_id("zone_id", shards)))
        commit.replace(SKIPPED_FILES_TABLE, delivery.set_aside)
    warn_about_skipped_files(delivery)
    return summarize_zones(store)


def summarize_zones(store: TableFolder) -> DataFrame:
    """Return every zone in the store with its name, stored building count and area."""
    return census_from_members(store.read("buildings"), store.read("zones"))


def read_zone_buildings(store: TableFolder, *zone_ids: str) -> DataFrame:
    """Read the stored buildings of a few zones, scanning only their shards."""
    return rows_of_keys(
        store.read("buildings"),
        store.read("zones").filter(col("zone_id").isin(*zone_ids)),
        "zone_id",
    )


def scores(store: TableFolder, repeated: bool = False) -> ZoneScores:
    """Return store-backed ``ZoneScores``. Queries scan only their zones' shards and do not repeat the spatial join."""
    return ZoneScores.of_members(store.read("buildings"), store.read("zones"), repeated)


def ask(
    store: TableFolder,
    query_type: str,
    zone_a: str,
    zone_b: str | None = None,
    confidence_min: float = defaults.CONFIDENCE_MIN,
    bins: int = defaults.BINS,
) -> str:
    """Return the JSON response or error body for a single request. Only the requested zones are read."""
    zones = store.read("zones")
    request_row = (0, None, None, query_type, zone_a, zone_b, confidence_min, bins)
    request_df = literal_table(store.spark, [request_row], SCHEMAS["zone_requests"])
    status, error = (
        with_status(request_df, zones)
        .select("status", error_payload(col("status")))
        .first()
    )
    if status != STATUS_OK:
        return error
    return (
        build_query_responses(get_distinct_queries(request_df), scores(store))
        .select("payload")
        .first()
        .payload
    )
