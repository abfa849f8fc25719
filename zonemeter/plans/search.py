"""Placing values among sorted constants, such as histogram edges, in generated code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnan, lit, when

from zonemeter.functions.json_values import array_literal
from zonemeter.plans.lineage import with_columns_evaluated_once


def with_upper_bound_index(
    rows: DataFrame, name: str, value: Column, ascending: Column, size: int
) -> DataFrame:
    """Add the number of entries of a sorted array, at most ``size`` long, that do not exceed a value.

    This is a binary search with one projection for each halving. A null value gives 0.
    """
    found = lit(0)
    for bit in reversed(range(size.bit_length())):
        stride = 1 << bit
        fits = get(ascending, found + (stride - 1)) <= value
        rows = rows.withColumn(name, when(fits, found + stride).otherwise(found))
        found = col(name)
    return with_columns_evaluated_once(rows, **{name: found})


def with_bucket_index(
    rows: DataFrame, name: str, value: Column, edges: Sequence[float]
) -> DataFrame:
    """Add the number of ascending edges that a value reaches. Null and NaN reach none."""
    comparable = when(~isnan(value), value)
    return with_upper_bound_index(
        rows, name, comparable, array_literal(list(edges), "array<double>"), len(edges)
    )
