"""The sink shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonemeter.functions.numeric import null_to_zero
from zonemeter.plans.lineage import materialize
from zonemeter.sources.table_folder import Commit, TableFolder
from zonemeter.sources.tables import empty_table


@dataclass(frozen=True)
class Sink:
    """A streaming sink with a folder for its tables and checkpoint, and an optional trigger interval.

    Without an ``interval``, such as ``"30 seconds"``, the stream processes all available input and stops.
    Restarting it on the same folder resumes from the checkpoint.
    """

    folder: TableFolder
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Commit, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Write each micro-batch as one commit. A replayed batch that was already committed is skipped."""
        spark = self.folder.spark

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Even a skipped batch must be computed so that its stateful operators save their state.
            # The union moves the rows out of the stream's session, where adaptive query execution is disabled.
            materialized_df = empty_table(spark, batch_df.schema.toDDL()).union(
                materialize(batch_df)
            )
            run_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            # The first batch creates the tables even if it is empty.
            if self.folder.has_run(run_id) or (
                batch_id > 0 and materialized_df.isEmpty()
            ):
                return
            with self.folder.commit(run_id) as commit:
                process_batch(commit, materialized_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.folder.path}/_checkpoint")

    def upsert(self, aggregate_df: DataFrame, table: str, key: str) -> StreamingQuery:
        """Keep a table in sync with a streaming aggregate by upserting only the changed rows."""
        return self.start(
            aggregate_df,
            lambda commit, updates_df: commit.upsert(table, updates_df, [key]),
            "update",
        )


def get_time_bounds(batch_df: DataFrame, time_col: Column) -> tuple[int, int]:
    """Return a batch's min and max time in microseconds. As literals, they enable predicate pushdown on history scans."""
    min_micros, max_micros = batch_df.agg(
        null_to_zero(F.min(time_col)), null_to_zero(F.max(time_col))
    ).first()
    return min_micros, max_micros
