"""Skew-tolerant equi-joins and size-based broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, TimestampType

BROADCAST_THRESHOLD_BYTES = 64 << 20

_FIXED_WIDTH_TYPES = (BooleanType, NumericType, TimestampType)
_ROW_OVERHEAD_BYTES = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes when broadcast."""
    fields = df.schema.fields
    variable_width_columns = [
        field.name
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name in variable_width_columns
    ]
    return expr(
        " + ".join([f"{_ROW_OVERHEAD_BYTES + 8 * len(fields)}L", *length_exprs])
    )


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Measure ``df`` and hint a broadcast join if it fits in ``limit`` bytes, or a sort-merge join otherwise."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= limit else "merge")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. It can only split them when both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning, which rules out the usual join back to an aggregate on the same
    key. Adding a hash to the join keys gives the join its own partitioning, satisfying both conditions.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def lookup_distinct(
    df: DataFrame, lookup_df: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Deduplicate ``df`` and left join it to ``lookup_df``, sharing one shuffle and one sort between both steps.

    AQE cannot split the partitions of this join, so keys whose ``count`` in ``key_counts`` exceeds the average
    partition size are salted; there are fewer such keys than partitions. The join key should not contain
    floating-point values, as Spark would normalize them for the join and shuffle again.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = (
        key_counts.agg(F.sum("count")).first()[0] or 0
    ) / num_partitions
    hot_key_hashes = (
        key_counts.filter(col("count") > max(rows_per_partition, num_partitions))
        .select(xxhash64(key))
        .collect()
    )
    join_keys = [key]
    value_columns = df.drop(key).columns
    if hot_key_hashes:
        is_hot = xxhash64(key).isin([key_hash for (key_hash,) in hot_key_hashes])
        join_keys = [key, "_salt"]
        # Duplicate rows get the same salt, so deduplicate hot keys before the shuffle to avoid skew.
        df = df.filter(~is_hot).union(df.filter(is_hot).distinct())
        num_salts = when(is_hot, num_partitions).otherwise(1)
        df = df.withColumn("_salt", pmod(F.hash(*value_columns), num_salts))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys, *value_columns).orderBy(*value_columns)
    )
    deduplicated = (
        df.repartition(*join_keys)
        .withColumn("_copy", row_number)
        .filter(col("_copy") == 1)
    )
    return deduplicated.join(lookup_df, join_keys, "left").drop("_copy", "_salt")
