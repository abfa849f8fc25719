"""Identify the events that write a cached result, given a fixed lifetime (TTL) that hits do not extend.

A key's first event is a write; the next write is its first event at least one lifetime later, and so on.
Each decision depends on the previous one, so no window function can express it. Regular keys are sorted
and streamed through a vectorised scan. Hot keys, which are too large for one task, use pointer doubling
with joins instead: each timestamp points to the write that would follow it, and the pointers are doubled
until the chain from the first timestamp is complete. Times are integer microseconds.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lag, lit

from zonemeter.functions.json_values import array_literal
from zonemeter.functions.numeric import floor_to_multiple
from zonemeter.plans.hot_groups import find_split_points, group_hash
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.running import running_min, with_running_aggregates

# Approximate maximum number of events per key that a single task scans.
MAX_SCAN_ROWS = 2_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_writes(gaps: np.ndarray, lifetime: int, age: int) -> np.ndarray:
    """Return a mask of the writes, given the gap before each event and the current cached result's ``age``.

    Each gap of at least one lifetime starts a chain of writes, and all chains are traversed together.
    """
    elapsed = age + np.cumsum(np.minimum(gaps, lifetime))
    successor = np.searchsorted(elapsed, elapsed + lifetime)
    is_write = np.append(gaps >= lifetime, True)
    is_write[np.searchsorted(elapsed, lifetime)] = True
    frontier = np.flatnonzero(is_write[:-1])
    while len(frontier):
        frontier = successor[frontier]
        frontier = frontier[~is_write[frontier]]
        is_write[frontier] = True
    return is_write[:-1]


def _assign_writes_by_scan(
    events: DataFrame, keys: Sequence[str], lifetimes: Sequence[int]
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_by_lifetime = dict.fromkeys(lifetimes, (0, 0, 0))
        for batch in filter(len, batches):
            timestamps, ids, gaps = (
                batch[name].to_numpy() for name in ("at", "id", "_gap")
            )
            for lifetime, (age, write_at, write_id) in state_by_lifetime.items():
                is_write = _find_writes(gaps, lifetime, age)
                write_index = np.cumsum(is_write)
                write_at = np.append(write_at, timestamps[is_write])[write_index]
                write_id = np.append(write_id, ids[is_write])[write_index]
                state_by_lifetime[lifetime] = (
                    timestamps[-1] - write_at[-1],
                    write_at[-1],
                    write_id[-1],
                )
                yield (
                    batch.drop_columns("_gap")
                    .append_column(
                        "lifetime", pa.array(np.full(len(timestamps), lifetime))
                    )
                    .append_column("write_at", pa.array(write_at))
                    .append_column("write_id", pa.array(write_id))
                )

    window = Window.partitionBy("_group", *keys).orderBy("at", "id")
    gap = coalesce(col("at") - lag("at").over(window), lit(max(lifetimes)))
    return (
        events.withColumn("_group", group_hash(keys))
        .withColumns(
            {"_gap": gap, "_is_copy": lag("id").over(window).eqNullSafe(col("id"))}
        )
        .filter(~col("_is_copy"))
        .sortWithinPartitions("_group", *keys, "at", "id")
        .drop("_group", "_is_copy")
        .mapInArrow(
            scan_partition,
            f"{events.schema.toDDL()}, lifetime long, write_at long, write_id long",
        )
    )


def _find_successors(timestamps: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Map each ``at`` to ``next``, the first timestamp at least one lifetime later, dropping rows that have none."""
    arrivals = timestamps.select(
        *chain_keys, (-col("at")).alias("_backwards"), col("at").alias("next")
    )
    expiries = timestamps.select(
        *chain_keys, (-col("at") - col("lifetime")).alias("_backwards"), "at"
    )
    timeline = arrivals.unionByName(expiries, allowMissingColumns=True)
    successors = with_running_aggregates(
        timeline, chain_keys, ["_backwards"], {"next": running_min("next")}
    )
    return successors.select(*chain_keys, "at", "next").dropna()


def _find_writes_by_doubling(
    timestamps: DataFrame, chain_keys: Sequence[str]
) -> DataFrame:
    """Find the write timestamps. Each pass doubles both the resolved prefix of the chain and the jump length."""
    source_keys = [*chain_keys, "at"]
    target_keys = [*chain_keys, "next"]
    writes = materialize(timestamps.groupBy(*chain_keys).agg(F.min("at").alias("at")))
    jumps = materialize(_find_successors(timestamps, chain_keys))
    while not (
        new_writes := materialize(
            jumps.join(writes, source_keys, "left_semi").select(target_keys)
        )
    ).isEmpty():
        writes = writes.union(new_writes)
        # Chains converge, so the set of candidate writes shrinks with each pass.
        candidates = (
            jumps.select(target_keys).union(writes).distinct().toDF(*source_keys)
        )
        next_jumps = jumps.select(*source_keys, "next").toDF(*target_keys, "_further")
        doubled_jumps = lookup(
            jumps.join(candidates, source_keys, "left_semi"), next_jumps, target_keys
        )
        jumps = materialize(
            doubled_jumps.select(*source_keys, col("_further").alias("next"))
        )
    return timestamps.join(writes, source_keys, "left_semi")


def _assign_writes_by_doubling(
    events: DataFrame, keys: Sequence[str], lifetimes: Sequence[int]
) -> DataFrame:
    chain_keys = [*keys, "lifetime"]
    lifetime = col("lifetime")
    events = materialize(events.distinct()).withColumn(
        "lifetime", explode(array_literal(lifetimes, "array<long>"))
    )
    timestamps = materialize(
        events.groupBy(*chain_keys, "at").agg(F.min("id").alias("write_id"))
    )
    # Bucket time into lifetime-long periods: a result spans at most two, and each has at most one write.
    period = floor_to_multiple(col("at"), lifetime)
    writes_by_period = (
        _find_writes_by_doubling(timestamps, chain_keys)
        .withColumn("_period", explode(array(period, period + lifetime)))
        .withColumnRenamed("at", "write_at")
    )
    return (
        lookup(
            events.withColumn("_period", period),
            writes_by_period,
            [*chain_keys, "_period"],
        )
        .filter((col("at") - col("write_at")).between(0, lifetime - 1))
        .drop("_period")
    )


def with_covering_write(
    events: DataFrame,
    keys: Sequence[str],
    lifetimes: Sequence[int],
    scan_rows: int = MAX_SCAN_ROWS,
) -> DataFrame:
    """Return one row per event and ``lifetime``, with the ``write_at`` and ``write_id`` of the write that serves it.

    Events are ordered by timestamp ``at``, with ``id`` as the tiebreaker; a write event references itself.
    None of these columns may be null. Duplicate rows are dropped. The events are scanned twice.
    """
    lifetimes = sorted(set(lifetimes))
    if not lifetimes or lifetimes[0] <= 0:
        raise ValueError("lifetimes must be positive")
    splits = find_split_points(events, keys, [], scan_rows)
    if not splits.points:
        return _assign_writes_by_scan(events, keys, lifetimes)
    scan_results = _assign_writes_by_scan(
        events.filter(~splits.is_hot), keys, lifetimes
    )
    return scan_results.unionByName(
        _assign_writes_by_doubling(events.filter(splits.is_hot), keys, lifetimes)
    )
