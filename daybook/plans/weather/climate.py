"""K-means clustering of locations by climate."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import DEFAULT_RULES, DayRules
from daybook.schemas import TEMP_MAX, TEMP_MIN, WIND_SPEED_MAX
from daybook.workspace import stage_with_metrics

FEATURES = ("mean_high", "mean_low", "mean_wind", "sunny_share")
LOCATIONS_PER_TASK = 100_000
MIN_TASKS = 4
SEED = 1

# Floating-point sums vary slightly between runs. A standard deviation below this tolerance is
# treated as noise, and rounding the scaled features to this many decimals removes that noise.
_VARIANCE_TOLERANCE = 1e-10
_DECIMALS = 6


def build_climate_profiles(
    days: DataFrame, rules: DayRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``FEATURES`` per location, dropping locations with any missing feature."""
    measures = (TEMP_MAX, TEMP_MIN, WIND_SPEED_MAX, rules.sunny.cast("double"))
    means = (F.avg(measure).alias(name) for name, measure in zip(FEATURES, measures))
    return days.groupBy("location_id").agg(*means).dropna(subset=FEATURES)


def with_climate_cluster(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Add a ``cluster`` label from k-means on standardized features, with 0 as the coldest.

    Seeded initialization depends on partitioning, so the partitioning is derived from the data
    alone. This makes the clusters reproducible on any number of executors.
    """
    profiles, metrics = stage_with_metrics(
        profiles,
        locations=F.count("*"),
        means=F.array(*map(F.avg, FEATURES)),
        spreads=F.array(*map(F.stddev_pop, FEATURES)),
    )
    scaled_features = [
        F.round((F.col(name) - mean) / stddev, _DECIMALS)
        for name, mean, stddev in zip(FEATURES, metrics["means"], metrics["spreads"])
        if (stddev or 0) > _VARIANCE_TOLERANCE
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    num_partitions = max(
        MIN_TASKS, math.ceil(metrics["locations"] / LOCATIONS_PER_TASK)
    )
    training_df = features_df.repartition(
        num_partitions, "location_id"
    ).sortWithinPartitions("location_id")
    model = KMeans(k=k, seed=SEED, maxIter=50, tol=0.01).fit(training_df)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_labels = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    cluster = cluster_labels[F.col("prediction")].alias("cluster")
    return model.transform(features_df).select(*profiles.columns, cluster)
