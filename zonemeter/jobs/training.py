"""Jobs that train a model, save it as ``model`` and write its metrics on a time-based holdout to ``evaluation``."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from zonemeter.functions.times import to_epoch_micros
from zonemeter.models import hit_probability, miss_latency, request_volume, zone_types
from zonemeter.plans.lineage import materialize
from zonemeter.sources.table_folder import TableFolder

MODEL_DIR = "model"
EVALUATION_TABLE = "evaluation"


def _train_and_test(
    examples: DataFrame,
    holdout_start: datetime,
    output: TableFolder,
    fit: Callable[[DataFrame], PipelineModel],
    predict: Callable[[PipelineModel, DataFrame], DataFrame],
    evaluate: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    examples = materialize(examples)
    is_holdout = col("at") >= to_epoch_micros(holdout_start)
    train_df = examples.filter(~is_holdout)
    if train_df.isEmpty():
        raise ValueError(f"there is nothing to learn from before {holdout_start}")
    model = fit(train_df)
    predictions = predict(model, examples.filter(is_holdout))
    with output.commit() as commit:
        commit.save_model(MODEL_DIR, model)
        commit.replace(EVALUATION_TABLE, evaluate(predictions, train_df))
    return predictions


def train_hit_probability(
    lines: DataFrame, holdout_start: datetime, output: TableFolder
) -> DataFrame:
    """Train on the log lines before ``holdout_start``, and return hit probability predictions for the holdout set."""
    steps = (hit_probability.fit, hit_probability.predict, hit_probability.evaluate)
    return _train_and_test(
        hit_probability.examples(lines), holdout_start, output, *steps
    )


def train_miss_latency(
    lines: DataFrame,
    buildings: DataFrame,
    zones: DataFrame,
    holdout_start: datetime,
    output: TableFolder,
) -> DataFrame:
    """Train on the cache misses before ``holdout_start``, and return latency predictions for the holdout set."""
    steps = (miss_latency.fit, miss_latency.predict, miss_latency.evaluate)
    return _train_and_test(
        miss_latency.examples(lines, buildings, zones), holdout_start, output, *steps
    )


def train_zone_types(
    buildings: DataFrame, zones: DataFrame, output: TableFolder, n_clusters: int = 4
) -> DataFrame:
    """Return each zone's profile with its assigned cluster. No model is saved unless at least two profiles differ."""
    profiles = materialize(zone_types.zone_profiles(buildings, zones))
    if not profiles.agg(
        greatest(*(F.min(feature) < F.max(feature) for feature in zone_types.FEATURES))
    ).first()[0]:
        return profiles.withColumn("cluster", lit(0))
    model = zone_types.fit(profiles, n_clusters)
    with output.commit() as commit:
        commit.save_model(MODEL_DIR, model)
    return zone_types.assign_types(model, profiles)


def forecast_volume(
    requests: DataFrame, day: datetime, output: TableFolder
) -> DataFrame:
    """Write and return the hourly ``forecast`` for a day, based on the preceding days."""
    hourly_forecast = materialize(request_volume.forecast(requests, day))
    with output.commit() as commit:
        commit.replace("forecast", hourly_forecast)
        commit.replace(EVALUATION_TABLE, request_volume.evaluate(hourly_forecast))
    return hourly_forecast
