"""Estimate the Zipf exponent of zone popularity per experiment by maximum likelihood.

When the probability of rank ``r`` is proportional to ``r ** -s``, the likelihood peaks where the expected log rank
equals the observed mean. This requires only a histogram of zones by request count, and ``n``
rows produce at most ``sqrt(2 n)`` distinct counts.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
    when,
)

from zonemeter.operators.events import filter_experiment_lines
from zonemeter.operators.stored_results import with_key_parts

MAX_EXPONENT = 10.0

_EXACT_RANKS = 256
_QUADRATURE_POINTS = 48
_BISECTIONS = 44

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mean_log_rank(levels: list[dict[str, int]]) -> float:
    """Return the mean log rank over all rows, given the number of ``zones`` per ``rows`` count, highest count first."""
    rank_offset, total = 0, 0.0
    for level in levels:
        total += level["rows"] * (
            math.lgamma(rank_offset + level["zones"] + 1) - math.lgamma(rank_offset + 1)
        )
        rank_offset += level["zones"]
    return total / sum(level["rows"] * level["zones"] for level in levels)


def _build_quadrature_rule(n_zones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return log ranks and weights (one row per experiment) for summing a smooth function over ranks 1 to ``n_zones``.

    The leading ranks are summed exactly. The tail is approximated by an integral with Euler-Maclaurin end corrections.
    """
    n_zones = n_zones[:, None]
    head_ranks = np.arange(1, _EXACT_RANKS + 1)
    last_rank = np.maximum(n_zones, _EXACT_RANKS)
    points, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    half_span = np.log((last_rank + 0.5) / (_EXACT_RANKS + 0.5)) / 2
    tail_log_ranks = math.log(_EXACT_RANKS + 0.5) + half_span * (points + 1)
    end_ranks = np.where([True, True, False, False], _EXACT_RANKS, last_rank) + [
        0,
        1,
        0,
        1,
    ]
    end_weights = (last_rank > _EXACT_RANKS) * np.array([-1, 1, 1, -1]) / 24
    return (
        np.hstack(
            [
                np.tile(np.log(head_ranks), n_zones.shape),
                tail_log_ranks,
                np.log(end_ranks),
            ]
        ),
        np.hstack(
            [
                head_ranks <= n_zones,
                weights * half_span * np.exp(tail_log_ranks),
                end_weights,
            ]
        ),
    )


def _fit_exponents(levels: pa.Array, n_zones: pa.Array) -> pa.Array:
    observed = np.array([_mean_log_rank(histogram) for histogram in levels.to_pylist()])
    log_ranks, weights = _build_quadrature_rule(n_zones.to_numpy())
    exponents = np.zeros(len(observed))
    for iteration in range(1, _BISECTIONS + 1):
        midpoints = exponents + MAX_EXPONENT / 2**iteration
        mass = weights * np.exp(-midpoints[:, None] * log_ranks)
        exponents = np.where(
            (mass * log_ranks).sum(axis=1) >= observed * mass.sum(axis=1),
            midpoints,
            exponents,
        )
    return pa.array(exponents)


def fit_zipf(lines: DataFrame) -> DataFrame:
    """Return the row count, distinct ``zone_a`` count and Zipf ``exponent`` per experiment, using valid keys only.

    The exponent is 0 for equally popular zones and null when there is only one zone.
    """
    fitted_exponent = arrow_udf(_fit_exponents, "double")("levels", "n_zones")
    exponent = when(size("levels") > 1, fitted_exponent).when(col("n_zones") > 1, 0.0)
    return (
        with_key_parts(filter_experiment_lines(lines))
        .filter(col("query_type").isNotNull())
        .groupBy("experiment", "zone_a")
        .agg(count("*").alias("rows"))
        .groupBy("experiment", "rows")
        .agg(count("*").alias("zones"))
        .groupBy("experiment")
        .agg(
            F.sum(col("rows") * col("zones")).alias("n_rows"),
            F.sum("zones").alias("n_zones"),
            sort_array(collect_list(struct("rows", "zones")), asc=False).alias(
                "levels"
            ),
        )
        .select("experiment", "n_rows", "n_zones", exponent.alias("exponent"))
    )
