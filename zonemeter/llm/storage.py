"""Persist intermediate tables to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from zonemeter.plans.joins import broadcast_if_small
from zonemeter.plans.lineage import scratch_folder

_BROADCAST_BYTES = 16 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so keep row groups small and check their size often.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory, by default in shared storage, and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning. The upstream shuffles are no
    longer needed after the write, so Spark is configured to clean up their files immediately.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Measure a DataFrame and hint a broadcast join if it is small, or a shuffle join otherwise."""
    return broadcast_if_small(df, _BROADCAST_BYTES)


def materialize_for_joins(df: DataFrame) -> DataFrame:
    return with_join_hint(stored(df))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stored`` that writes to a temporary directory, which is deleted on exit."""
    temp_dir = scratch_folder(spark, "workspace")
    table_ids = count()
    try:
        yield lambda df: stored(df, f"{temp_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
