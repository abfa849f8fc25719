"""Predict cache miss latency from query type and zone size.

Effects on latency are multiplicative rather than additive, so the model is linear in log latency.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
)

from zonemeter.functions.keys import QUERY_TYPES
from zonemeter.functions.outcomes import MISS
from zonemeter.operators.events import (
    filter_valid_latency,
    filter_by_outcome,
    filter_valid_time,
)
from zonemeter.operators.stored_results import with_key_parts
from zonemeter.operators.zones import zone_census
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize

INPUT_COLUMNS = ("query_type", "n_buildings", "area_km2")


def _feature_columns() -> dict[str, Column]:
    return {
        **{
            f"is_{name}": (col("query_type") == name).cast("double")
            for name in QUERY_TYPES[1:]
        },
        "log_buildings": log1p("n_buildings"),
        "log_area": log1p("area_km2"),
        "log_side": log1p(sqrt("area_km2")),
    }


def with_inputs(rows: DataFrame, buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``INPUT_COLUMNS`` to log lines or requests, keeping rows where the first zone in ``cache_key`` is known."""
    zone_stats = zone_census(buildings, zones).withColumnRenamed("zone_id", "zone_a")
    return lookup(with_key_parts(rows), zone_stats, ["zone_a"])


def examples(lines: DataFrame, buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``line_id``, ``at``, ``latency`` and ``INPUT_COLUMNS`` for timestamped misses with positive latency."""
    misses = filter_valid_time(
        filter_valid_latency(filter_by_outcome(lines, MISS)).filter(col("latency") > 0)
    )
    return with_inputs(misses, buildings, zones).select(
        "line_id", "at", "latency", *INPUT_COLUMNS
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the mean log latency of each distinct input combination, weighted by row count."""
    features = _feature_columns()
    weighted_df = training.groupBy(*INPUT_COLUMNS).agg(
        avg(log("latency")).alias("label"), count("*").alias("count")
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(weightCol="count", regParam=0.001, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(materialize(weighted_df.withColumns(features)))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the ``predicted`` latency in seconds to any DataFrame that contains ``INPUT_COLUMNS``."""
    return model.transform(rows.withColumns(_feature_columns())).select(
        *rows.columns, exp("prediction").alias("predicted")
    )


def _mean_abs_log_error(predicted: Column) -> Column:
    return avg(F.abs(log(predicted / col("latency"))))


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a training-median baseline."""
    median = training.agg(percentile_approx("latency", 0.5)).first()[0]
    return predictions.agg(
        count("*").alias("n_held_out"),
        _mean_abs_log_error(col("predicted")).alias("log_error"),
        _mean_abs_log_error(lit(median)).alias("baseline_log_error"),
    )
