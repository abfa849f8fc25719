"""Spark task helpers for broadcasting objects, running text UDFs and partitioning groups evenly."""

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod

from zonemeter.llm.words import chunk_slices

T = TypeVar("T")


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter that deserializes it once per worker process."""
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast_var.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
            del cache["pickled"]
        return cache["value"]

    return get_value


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if trim_heap := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim_heap(0)


def with_memory_release(
    task: Callable[[Iterator[T]], Iterator[T]],
) -> Callable[[Iterator[T]], Iterator[T]]:
    """Wrap a task to return freed memory to the OS on completion, so idle workers do not stay at peak usage."""

    def wrapper(batches: Iterator[T]) -> Iterator[T]:
        yield from task(batches)
        _release_memory()

    return wrapper


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts, regardless of Spark's batch size."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    @arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_release(partial(map, process_batch))(batches)

    return text_udf(text_col)


def struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_group(
    df: DataFrame, group_col: str, num_groups: int, *sort_cols: Column | str
) -> DataFrame:
    """Repartition by zero-based group id, spreading the groups evenly, and sort within each partition."""
    num_partitions = max(1, min(num_groups, get_shuffle_partitions(df)))
    partitioned = df.repartitionById(
        num_partitions, pmod(group_col, lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(group_col, *sort_cols)


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch the items in order, ending each batch as soon as its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def count_parts(total: int, part_size: int) -> int:
    """Return ``ceil(total / part_size)``, with a minimum of 1."""
    return max(1, -(-total // part_size))
