"""Diff each downloaded copy of a log against its previous version, treating both as multisets of lines.

A copy is identified by ``file_name`` and ``downloaded_at``. Its previous version is the preceding copy or, for the
first copy, the original log. Lines are compared on their four raw fields, with null equal to the empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    nullif,
    sequence,
    unix_micros,
    when,
)

from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.running import running_max, with_running_aggregates
from zonemeter.sources.log_folder import LINE_COLUMNS

COPY_KEYS = ["file_name", "downloaded_at"]

# A line with more lost occurrences than this is expanded in chunks, which can be distributed across tasks.
_RUN_LINES = 1 << 16


def with_previous_copy(downloads: DataFrame) -> DataFrame:
    """Return the distinct ``COPY_KEYS`` with ``replaces``, the previous download time (null for a log's first copy)."""
    copies = materialize(
        downloads.select(COPY_KEYS)
        .distinct()
        .withColumn("at", unix_micros("downloaded_at"))
    )
    aggregates = {"replaces": running_max("downloaded_at")}
    return with_running_aggregates(
        copies, ["file_name"], ["at"], aggregates, earlier_only=True
    ).drop("at")


def diff_line_counts(
    lines: DataFrame, downloads: DataFrame, copies: DataFrame
) -> DataFrame:
    """Count each line's occurrences ``before`` and ``after`` each of ``copies``, a subset of ``with_previous_copy`` rows."""
    first_copies = copies.filter(col("replaces").isNull())
    superseded = downloads.withColumnRenamed("downloaded_at", "replaces")
    sources = (
        (lookup(lines, first_copies, ["file_name"]), False),
        (lookup(superseded, copies, ["file_name", "replaces"]), False),
        (lookup(downloads, copies, COPY_KEYS, "left_semi"), True),
    )
    fields = [nullif(name, lit("")).alias(name) for name in LINE_COLUMNS]
    original, previous, current = (
        df.select(*COPY_KEYS, *fields, lit(is_current).alias("is_own"))
        for df, is_current in sources
    )
    by_line = original.union(previous).union(current).groupBy(*COPY_KEYS, *LINE_COLUMNS)
    return by_line.agg(
        count_if(~col("is_own")).alias("before"), count_if("is_own").alias("after")
    )


def copy_verdicts(changes: DataFrame) -> DataFrame:
    """Count kept, lost and added lines per copy, and classify it as new, same, extended, shortened or rewritten."""
    common_count = least("before", "after")
    n_kept = col("n_kept")
    n_lost = col("n_lost")
    n_added = col("n_added")
    change_type = (
        when(n_kept + n_lost == 0, "new")
        .when(n_lost + n_added == 0, "same")
        .when(n_lost == 0, "extended")
        .when(n_added == 0, "shortened")
        .otherwise("rewritten")
    )
    line_counts = {
        "n_kept": common_count,
        "n_lost": col("before") - common_count,
        "n_added": col("after") - common_count,
    }
    aggregates = [F.sum(count).alias(name) for name, count in line_counts.items()]
    return (
        changes.groupBy(COPY_KEYS).agg(*aggregates).withColumn("verdict", change_type)
    )


def lost_lines(changes: DataFrame) -> DataFrame:
    """Return the lines removed by each copy, with one row per lost occurrence."""
    n_lost = col("before") - col("after")
    chunks = changes.filter(n_lost > 0).withColumn(
        "left", explode(sequence(n_lost, lit(1), lit(-_RUN_LINES)))
    )
    occurrence = explode(sequence(lit(1), least("left", lit(_RUN_LINES))))
    n_partitions = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(n_partitions, *chunks.columns)
        .withColumn("each", occurrence)
        .select(*COPY_KEYS, *LINE_COLUMNS)
    )
