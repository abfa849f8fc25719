"""Predict the probability of a cache hit from features available before a request is served.

The main feature is the age of the request's entry in an ideal cache with no evictions or failures, derived
only from the keys and timestamps of earlier requests. The experiment factors capture how far the
real cache falls short of that ideal.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, floor, lit, log, when

from zonemeter import defaults
from zonemeter.functions.experiments import FACTORS, parse_factors
from zonemeter.functions.numeric import clamp
from zonemeter.functions.outcomes import HIT, MISS, has_outcome
from zonemeter.functions.times import seconds_to_micros
from zonemeter.operators.cache_behaviour import ENTRY_KEY_COLUMNS
from zonemeter.operators.events import (
    filter_experiment_lines,
    filter_valid_time,
    with_outcome_and_latency,
)
from zonemeter.plans.lifetimes import with_covering_write
from zonemeter.plans.lineage import materialize

FEATURES = ("entry_age", *FACTORS)

_AGE_CLASSES = 6
_MIN_PROBABILITY = 1e-6


def examples(lines: DataFrame, ttl_seconds: float = defaults.TTL_SECONDS) -> DataFrame:
    """Return ``line_id``, ``at``, ``is_hit`` and ``FEATURES`` for experiment hits and misses with a valid timestamp."""
    history = with_outcome_and_latency(
        filter_valid_time(filter_experiment_lines(lines))
    ).select(
        "experiment",
        # Treat each line with a null key as a separate cache entry.
        coalesce("cache_key", col("line_id").cast("string")).alias("cache_key"),
        col("cache_key").isNotNull().alias("has_key"),
        "at",
        col("line_id").alias("id"),
        when(has_outcome(HIT, MISS), has_outcome(HIT)).alias("is_hit"),
    )
    age_bucket = floor(
        _AGE_CLASSES * (col("at") - col("write_at")) / col("lifetime")
    ).cast("string")
    would_miss = col("id") == col("write_id")
    entry_age = (
        when(~col("has_key"), "unknown")
        .when(would_miss, "absent")
        .otherwise(age_bucket)
    )
    return (
        with_covering_write(
            history, ENTRY_KEY_COLUMNS, [seconds_to_micros(ttl_seconds)]
        )
        .filter(col("is_hit").isNotNull())
        .withColumns({"entry_age": entry_age, **parse_factors(col("experiment"))})
        .select(col("id").alias("line_id"), "at", "is_hit", *FEATURES)
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression, pre-aggregating identical examples so that iterations do not rescan the log."""
    weighted_df = materialize(
        training.groupBy(*FEATURES, col("is_hit").cast("double").alias("label")).count()
    )
    stages = [
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=0.001, tol=0.001
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Return ``line_id``, ``is_hit`` and ``p_hit`` for rows from ``examples``, clamping ``p_hit`` away from 0 and 1."""
    p_hit = clamp(
        vector_to_array(col("probability"))[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return model.transform(rows).select("line_id", "is_hit", p_hit.alias("p_hit"))


def _log_loss(p_hit: Column) -> Column:
    return avg(-log(when(col("is_hit"), p_hit).otherwise(1 - p_hit)))


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and of a baseline that predicts the training hit rate."""
    hit_rate = lit(training.agg(avg(col("is_hit").cast("double"))).first()[0])
    return predictions.agg(
        count("*").alias("n_held_out"),
        _log_loss(col("p_hit")).alias("log_loss"),
        _log_loss(clamp(hit_rate, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)).alias(
            "baseline_log_loss"
        ),
    )
