"""Streaming jobs for downloaded log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from zonemeter.operators.experiments import outcome_totals
from zonemeter.plans.lineage import materialize
from zonemeter.sources.table_folder import TOMBSTONE_COLUMN, Commit
from zonemeter.streaming.sink import Sink

SUMMARY_TABLE = "summary"
LATEST_COPIES_TABLE = "newest_copies"


def publish_summary(downloads: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``summary``: metrics for each experiment's latest download, even if lines arrive out of order.

    Each download is aggregated separately because it may span batches. An experiment whose latest download has
    no hits or misses is deleted from the summary, so the latest download is tracked in a separate table.
    """

    def upsert_latest_downloads(commit: Commit, updates_df: DataFrame) -> None:
        download_keys_df = updates_df.select("experiment", "downloaded_at")
        existing_df = sink.folder.read_or(
            LATEST_COPIES_TABLE, download_keys_df.limit(0)
        ).join(download_keys_df, "experiment", "left_semi")
        latest_keys_df = (
            existing_df.unionByName(download_keys_df)
            .groupBy("experiment")
            .agg(F.max("downloaded_at").alias("downloaded_at"))
        )
        latest_totals_df = materialize(
            updates_df.join(latest_keys_df, download_keys_df.columns, "left_semi")
        )
        commit.upsert(
            LATEST_COPIES_TABLE,
            latest_totals_df.select(download_keys_df.columns),
            ["experiment"],
        )
        commit.upsert(
            SUMMARY_TABLE,
            latest_totals_df.withColumn(
                TOMBSTONE_COLUMN, col("hits") + col("misses") == 0
            ),
            ["experiment"],
        )

    return sink.start(
        outcome_totals(downloads, also_by=["downloaded_at"]),
        upsert_latest_downloads,
        "update",
    )
