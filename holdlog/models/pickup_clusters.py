"""Clustering of pickup locations by their hourly distribution of hold arrivals."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from holdlog.functions.clock import local_hour
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import latest_versions, filter_not_null
from holdlog.storage.workspace import checkpoint

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def cluster_pickups(
    history: DataFrame, zone: str, n_clusters: int = 3, min_versions: int = 20
) -> DataFrame:
    """Return each location's `cluster_no` and the `squared_distance` from its profile to the centroid."""
    profiles = checkpoint(build_hourly_profiles(history, zone, min_versions))
    n_clusters = min(n_clusters, profiles.select("profile").distinct().count())
    if n_clusters < 2:
        return profiles.select(
            PICKUP_COLUMN,
            "versions",
            lit(0).alias("cluster_no"),
            lit(0.0).alias("squared_distance"),
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=n_clusters, tol=1e-12, maxIter=1_000, predictionCol="cluster_no")
    model = min(
        (kmeans.setSeed(seed).fit(features) for seed in _SEEDS),
        key=_model_selection_key,
    )
    centroid = lit([center.tolist() for center in model.clusterCenters()])[
        col("cluster_no")
    ]
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return model.transform(features).select(
        PICKUP_COLUMN, "versions", "cluster_no", distance.alias("squared_distance")
    )


def build_hourly_profiles(
    history: DataFrame, zone: str, min_versions: int
) -> DataFrame:
    """Return a `profile` of 24 shares by local hour for each location with at least `min_versions` current versions."""
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    hours = sequence(lit(0), lit(23))
    profile = transform(
        hours, lambda hour: zeroifnull(col("by_hour")[hour]) / col("versions")
    )
    return (
        filter_not_null(latest_versions(history), PICKUP_COLUMN)
        .groupBy(PICKUP_COLUMN, local_hour(col("modified_epoch"), zone).alias("hour"))
        .count()
        .groupBy(PICKUP_COLUMN)
        .agg(F.sum("count").alias("versions"), counts_by_hour.alias("by_hour"))
        .where(col("versions") >= min_versions)
        .select(PICKUP_COLUMN, "versions", profile.alias("profile"))
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return model.summary.clusterSizes.count(0), model.summary.trainingCost
