"""Skew handling for heavily duplicated rows. Identical rows hash alike, so a shuffle would send them all to one task.

They are counted map-side instead, and given a copy index when expanded again. Unlike a random salt, that index
is deterministic when a task is retried after executor loss.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from zonemeter.llm.tasks import get_shuffle_partitions
from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lineage import materialize_with_metrics


@dataclass(frozen=True)
class CollapsedRows:
    """Collapsed ``rows`` with their duplicate count in ``copies``, which is always 1 if there are no hot keys."""

    rows: DataFrame
    has_floods: bool

    def unfold(self, results: DataFrame) -> DataFrame:
        """Repeat each row of ``results`` ``copies`` times and add a ``copy`` index, null for single-copy rows.

        Each row is first split into about ``sqrt(copies)`` chunks, which are repartitioned across all tasks.
        """
        if not self.has_floods:
            return results.drop("copies").withColumn("copy", lit(None).cast("long"))
        copies = col("copies")
        chunk_start = col("copy")
        chunk_size = ceil(sqrt(copies))
        chunks = results.withColumn(
            "copy", explode(sequence(lit(0), copies - 1, chunk_size))
        )
        return (
            chunks.repartition(get_shuffle_partitions(chunks), *chunks.columns)
            .withColumn(
                "copy",
                explode(
                    sequence(chunk_start, least(chunk_start + chunk_size, copies) - 1)
                ),
            )
            .withColumn("copy", when(copies > 1, col("copy")))
            .drop("copies")
        )


def collapse_hot_keys(df: DataFrame, id_column: str, most_rows: int) -> CollapsedRows:
    """Collapse identical rows for each ID that has more than ``most_rows`` rows, including the null ID.

    Hot keys are detected from the ID column alone. Only their rows are shuffled, after map-side aggregation.
    """
    keyed = df.withColumn("owner", xxhash64(id_column))
    hot_keys = (
        keyed.groupBy("owner").count().filter(col("count") > most_rows).select("owner")
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, ids=count("*"))
    single_copy = lit(1).cast("long").alias("copies")
    if not metrics["ids"]:
        return CollapsedRows(df.select("*", single_copy), has_floods=False)
    hot_keys = broadcast_if_small(hot_keys)
    regular_rows = lookup(keyed, hot_keys, ["owner"], "left_anti").select(
        *df.columns, single_copy
    )
    collapsed_rows = (
        lookup(keyed, hot_keys, ["owner"], "left_semi").groupBy(*df.columns).count()
    )
    return CollapsedRows(regular_rows.union(collapsed_rows), has_floods=True)
