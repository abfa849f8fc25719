"""Cluster zones by density, footprint size and detection confidence using k-means."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, log

from zonemeter.functions.geo import Box
from zonemeter.functions.numeric import finite_or_null
from zonemeter.operators.zone_copies import once_per_box
from zonemeter.operators.zones import compute_zone_areas, zone_members

FEATURES = ("log_density", "log_area", "mean_confidence")


@once_per_box
def zone_profiles(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for zones with a positive area and at least one building with valid area and confidence."""
    valid_buildings = buildings.filter(
        (finite_or_null(col("area_in_meters")) > 0) & col("confidence").between(0, 1)
    )
    valid_zones = zones.filter(finite_or_null(Box.of().area_km2) > 0)
    return (
        zone_members(valid_buildings, valid_zones)
        .groupBy("zone_id")
        .agg(
            count("*").alias("n"),
            avg(log("area_in_meters")).alias("log_area"),
            avg("confidence").alias("mean_confidence"),
        )
        .join(compute_zone_areas(valid_zones), "zone_id")
        .withColumn("log_density", log(col("n") / col("area_km2")))
        .select("zone_id", *FEATURES)
    )


def fit(profiles: DataFrame, n_clusters: int = 4) -> PipelineModel:
    """Fit a pipeline that scales features to zero mean and unit variance, then clusters zones with k-means."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=n_clusters, predictionCol="cluster", seed=1, maxIter=100, tol=0.01),
    ]
    return Pipeline(stages=stages).fit(profiles)


def assign_types(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid. Also works for zones not seen during training."""
    return model.transform(profiles).select(*profiles.columns, "cluster")
