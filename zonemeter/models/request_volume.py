"""Day-ahead forecast of hourly request counts per query type.

The forecast is a weighted mean of all earlier days. Smoothing over adjacent hours and pooling across query types
both reduce variance at the cost of bias, and the best trade-off depends on the traffic. Hyperparameters are
therefore selected by grid search, using leave-one-day-out cross-validation on recent days.
"""

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from zonemeter.functions.json_values import array_literal
from zonemeter.functions.keys import QUERY_TYPES
from zonemeter.functions.numeric import null_to_zero, safe_divide
from zonemeter.functions.times import DAY, HOUR, to_epoch_micros, timestamp_at
from zonemeter.plans.lineage import materialize
from zonemeter.sources.tables import literal_table

BASELINE_DAYS = 6

_CELL_COLUMNS = ["query_type", "hour"]
_CELLS = list(product(QUERY_TYPES, range(DAY // HOUR)))

# smoothing: weight of each adjacent hour. pooling: weight of the combined profile of all query types.
# fading: daily decay factor beyond the baseline window. The first values together approximate the baseline.
_PARAM_GRID = {
    "smoothing": (0.0, 0.05, 0.1, 0.2),
    "pooling": (0.0, 0.5, 1.0),
    "fading": (0.02, 0.7, 1.0),
}


def _hourly_counts(requests: DataFrame, start: int) -> DataFrame:
    """Count distinct requests by query type, hour and ``age`` (0 for the day from ``start``, 1 for the day before)."""
    elapsed = unix_micros("ts") - start
    hour = floor(pmod(elapsed, lit(DAY)) / HOUR)
    age = -floor(elapsed / DAY)
    return (
        requests.filter(
            col("query_type").isin(*QUERY_TYPES)
            & (col("ts") < timestamp_at(start + DAY))
        )
        .select("request_id", "query_type", "ts")
        .distinct()
        .groupBy("query_type", hour.alias("hour"), age.alias("age"))
        .agg(count("*").alias("n"))
    )


def _build_daily_profiles(history: DataFrame) -> DataFrame:
    """Return the ``weight`` and smoothed count (``shaped``) per non-empty day, type, hour and parameter ``choice``."""
    cells = array_literal(
        [dict(zip(_CELL_COLUMNS, cell, strict=True)) for cell in _CELLS],
        "array<struct<query_type: string, hour: long>>",
    )
    param_combinations = array_literal(
        [
            dict(zip(_PARAM_GRID, values, strict=True))
            for values in product(*_PARAM_GRID.values())
        ],
        "array<struct<smoothing: double, pooling: double, fading: double>>",
    )
    n, level = col("n"), col("level")
    hour_total, type_total, day_total = (
        F.sum(n).over(Window.partitionBy("age", *keys))
        for keys in (["hour"], ["query_type"], [])
    )
    hour_window = Window.partitionBy("age", "query_type", "choice").orderBy("hour")
    prev_level, next_level = (
        coalesce(lag(level, offset).over(hour_window), level) for offset in (1, -1)
    )
    return (
        history.select("age")
        .distinct()
        .select("age", inline(cells))
        .join(history, ["age", *_CELL_COLUMNS], "left")
        .fillna(0)
        .repartition("age")
        .withColumn("pooled", hour_total * type_total / day_total)
        .withColumn("choice", explode(param_combinations))
        .withColumn("level", n + col("choice.pooling") * (col("pooled") - n))
        .withColumn(
            "shaped",
            level + col("choice.smoothing") * (prev_level + next_level - 2 * level),
        )
        .withColumn(
            "weight",
            F.pow("choice.fading", greatest(col("age") - BASELINE_DAYS, lit(0))),
        )
    )


def _select_best_params(profiles: DataFrame) -> DataFrame:
    """Return the parameter ``choice`` with the lowest leave-one-day-out squared error on recent days."""
    weight = col("weight")
    smoothed = col("shaped")
    window = Window.partitionBy("choice", *_CELL_COLUMNS)
    predicted = safe_divide(
        F.sum(weight * smoothed).over(window) - weight * smoothed,
        F.sum(weight).over(window) - weight,
    )
    errors = profiles.withColumn(
        "error", (predicted - col("n")) ** 2 * (col("age") <= BASELINE_DAYS).cast("int")
    )
    return (
        errors.groupBy("choice")
        .agg(F.sum("error").alias("error"))
        .orderBy("error", "choice")
        .limit(1)
    )


def forecast(requests: DataFrame, day: datetime) -> DataFrame:
    """Return hourly ``predicted``, ``baseline`` and ``actual`` counts per query type for the 24 hours from ``day``.

    The baseline is the query type's mean for the same hour over the previous six days. Days with no requests are
    treated as missing data and excluded from the prediction.
    """
    start, age = to_epoch_micros(day), col("age")
    counts = materialize(_hourly_counts(requests, start))
    profiles = materialize(_build_daily_profiles(counts.filter(age > 0)))
    predicted = (
        profiles.join(broadcast(_select_best_params(profiles)), "choice")
        .groupBy(*_CELL_COLUMNS)
        .agg(
            safe_divide(F.sum(col("weight") * col("shaped")), F.sum("weight")).alias(
                "predicted"
            )
        )
    )
    observed = counts.groupBy(*_CELL_COLUMNS).agg(
        F.sum(when(age == 0, col("n"))).alias("actual"),
        (F.sum(when(age.between(1, BASELINE_DAYS), col("n"))) / BASELINE_DAYS).alias(
            "baseline"
        ),
    )
    return (
        literal_table(requests.sparkSession, _CELLS, "query_type string, hour long")
        .join(predicted, _CELL_COLUMNS, "left")
        .join(observed, _CELL_COLUMNS, "left")
        .select(
            "query_type",
            timestamp_micros(start + col("hour") * HOUR).alias("hour_start"),
            *(
                null_to_zero(name).alias(name)
                for name in ("actual", "predicted", "baseline")
            ),
        )
    )


def evaluate(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of a ``forecast`` and of its baseline."""
    metrics = {"squared_error": "predicted", "baseline_squared_error": "baseline"}
    return forecast_df.agg(
        *(
            F.sum((col(column) - col("actual")) ** 2).alias(name)
            for name, column in metrics.items()
        )
    )
