"""Tables laid out for key lookups: hash-partitioned into a bounded number of shards, each sorted by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import scratch_folder

# Up to this many keys are pushed down as a scan filter, which skips row groups holding only other keys.
_MAX_LITERAL_KEYS = 64


def default_shard_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shard_id(key: str, shards: int) -> Column:
    return pmod(xxhash64(key), lit(shards))


def repartition_by_shard(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, then rebalance and sort for a partitioned write. A hot key's shard is spread over several tasks."""
    return (
        rows.withColumn("shard", shard_id(key, shards))
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", key)
    )


def materialize_sharded(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Write the rows to the shared folder and read them back. Unlike a checkpoint, this allows partition pruning."""
    path = scratch_folder(rows.sparkSession, "shards")
    sharded = repartition_by_shard(rows, key, shards)
    sharded.write.parquet(path, partitionBy="shard")
    return rows.sparkSession.read.schema(sharded.schema).parquet(path)


def rows_of_keys(sharded: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """Return the rows for the keys in ``asked``, which must include ``shard``. All other shards are pruned."""
    requested_rows = asked.select(key, "shard").take(_MAX_LITERAL_KEYS + 1)
    if len(requested_rows) <= _MAX_LITERAL_KEYS:
        matches = sharded.filter(col(key).isin([row[key] for row in requested_rows]))
    else:
        matches = lookup(sharded, asked.select(key), [key], "left_semi")
        requested_rows = asked.select("shard").distinct().collect()
    return matches.filter(
        col("shard").isin(sorted({row.shard for row in requested_rows}))
    ).drop("shard")
