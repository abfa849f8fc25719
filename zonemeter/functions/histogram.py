"""Equal-width buckets on 0..1 with the edge rules of ``numpy.histogram``.

Edge ``i`` is the double ``i * (1.0 / bins)``. A bucket includes its lower edge, and the last one also
includes 1. ``width_bucket`` and ``floor(x * bins)`` give different results on some edges: with five bins,
0.6 belongs in bucket 2 because edge 3 is 0.6000000000000001.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from zonemeter.functions.numeric import rounded

# Exclusive upper edge of the last bucket.
NEXT_FLOAT_ABOVE_ONE = math.nextafter(1.0, math.inf)


def bucket_edges(bins: int) -> list[float]:
    """Return ``bins + 1`` edges such that bucket ``i`` covers ``[edges[i], edges[i + 1])``."""
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    return [*(index * (1.0 / bins) for index in range(bins)), NEXT_FLOAT_ABOVE_ONE]


def bucket_edge(index: Column, bins: Column) -> Column:
    """Return one of the ``bucket_edges`` as a column, for a bin count that varies by row."""
    return when(index < bins, index * (1.0 / bins)).otherwise(NEXT_FLOAT_ABOVE_ONE)


def bucket_counts(
    cumulative_counts: Column, bins: Column, total_count: Column
) -> Column:
    """Compute bucket counts from the number of scores at or above each edge. Empty if ``total_count`` is 0."""
    counts = transform(
        sequence(lit(0), bins - 1),
        lambda i: cumulative_counts[i] - cumulative_counts[i + 1],
    )
    return when(total_count > 0, counts).otherwise(array())


def bucket_index(score: Column, bins: Column) -> Column:
    """Compute a score's bucket index, correcting for rounding at the edges. Null if it is missing or outside 0..1."""
    estimate = least(floor(score * bins), bins - 1)
    is_below = score < bucket_edge(estimate, bins)
    is_above = score >= bucket_edge(estimate + 1, bins)
    return when(
        score.between(0, 1), estimate - is_below.cast("int") + is_above.cast("int")
    )


def dense_bucket_counts(sparse_counts: Column, bins: Column) -> Column:
    """Expand a sorted array of ``{bucket, n}`` entries for non-empty buckets into a zero-filled array of counts."""

    def zero_padding(previous_entry: Column, next_bucket: Column) -> Column:
        gap_size = next_bucket - coalesce(previous_entry["bucket"] + 1, lit(0))
        return array_repeat(lit(0).cast("long"), gap_size.cast("int"))

    def pad_entry(entry: Column, index: Column) -> Column:
        return array_append(
            zero_padding(get(sparse_counts, index - 1), entry["bucket"]), entry["n"]
        )

    segments = transform(sparse_counts, pad_entry)
    return concat(
        flatten(segments), zero_padding(try_element_at(sparse_counts, lit(-1)), bins)
    )


def label_buckets(counts: Column) -> Column:
    """Convert an array of bucket counts to ``{bucket, min, max, count}`` structs with edges rounded for display."""
    bins = size(counts)
    return transform(
        counts,
        lambda count, index: struct(
            index.alias("bucket"),
            rounded(bucket_edge(index, bins)).alias("min"),
            rounded(bucket_edge(index + 1, bins)).alias("max"),
            count.alias("count"),
        ),
    )
