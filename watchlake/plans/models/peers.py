"""Compare current channels by size, engagement and cadence across all watchlists."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize
from watchlake.operators.neighbours import find_nearest_larger_neighbours

ROLE_MODEL_COUNT = 3
ROLE_MODEL_FACTOR = 2
SEGMENT_COUNT = 5

# Tolerance that keeps floating-point error from flagging a rate as above expected.
ABOVE_MARGIN = 1e-9

# Maps each standardized feature to its source metric.
PROFILE_FEATURES = {
    "size_z": "subscriber_count",
    "engagement_z": "engagement_rate",
    "cadence_z": "videos_per_week",
}

_KMEANS_ATTEMPTS = 20


@dataclass(frozen=True)
class ChannelProfiles:
    """Z-scores of log-transformed metrics, for current channels where all three are positive."""

    channels: DataFrame
    size_deviation: float

    @classmethod
    def of(cls, snapshot: DataFrame) -> ChannelProfiles:
        metrics = list(PROFILE_FEATURES.values())
        valid = snapshot.filter(" AND ".join(f"{metric} > 0" for metric in metrics))
        channels = materialize(valid.select("channel_id", "is_owner", *metrics))
        stats = channels.agg(
            *(_mean_and_stddev(F.log(name)).alias(name) for name in metrics)
        ).first()

        def standardize(metric: str) -> Column:
            mean, stddev = stats[metric]
            return (F.log(metric) - mean) / stddev if stddev else F.lit(0.0)

        features = {
            feature: standardize(metric) for feature, metric in PROFILE_FEATURES.items()
        }
        return cls(channels.withColumns(features), stats["subscriber_count"][1])


def _mean_and_stddev(value: Column) -> Column:
    """Return the mean and population standard deviation (exactly 0 for a constant column)."""
    stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
    return F.struct(F.avg(value), stddev)


def find_role_models(profiles: ChannelProfiles) -> DataFrame:
    """Find each owned channel's three nearest neighbours with at least twice its subscribers."""
    points = profiles.channels.select(
        "channel_id", "subscriber_count", *PROFILE_FEATURES, "is_owner"
    )
    points = points.toDF("id", "size", "x", "y", "z", "is_owner")
    min_size_gap = math.log(ROLE_MODEL_FACTOR) / (profiles.size_deviation or 1.0)
    neighbours = find_nearest_larger_neighbours(
        points.filter("is_owner"),
        points,
        ROLE_MODEL_COUNT,
        ROLE_MODEL_FACTOR,
        min_size_gap,
    )
    return neighbours.toDF("channel_id", "position", "model_channel_id", "distance")


def segment_channels(
    profiles: ChannelProfiles, num_segments: int = SEGMENT_COUNT
) -> DataFrame:
    """Return channel features and k-means ``segment``, numbered from 1 by ascending mean size."""
    channels = profiles.channels.select("channel_id", *PROFILE_FEATURES)
    channels = channels.withColumn("profile", F.array(*PROFILE_FEATURES))
    if (
        channels.select("profile").distinct().limit(num_segments + 1).count()
        <= num_segments
    ):
        clustered = channels.withColumn("cluster", F.col("profile"))
    else:
        clustered = _cluster_channels(channels, num_segments)
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(feature).alias(feature) for feature in PROFILE_FEATURES)
    )
    clusters_by_size = F.sort_array(
        F.collect_list(F.struct(*PROFILE_FEATURES, "cluster"))
    )["cluster"]
    cluster_indices = centroids.select(
        F.posexplode(clusters_by_size).alias("index", "cluster")
    )
    return join_lookup(clustered, cluster_indices, ["cluster"], "inner").select(
        "channel_id", *PROFILE_FEATURES, (F.col("index") + 1).alias("segment")
    )


def _cluster_channels(channels: DataFrame, num_clusters: int) -> DataFrame:
    points = channels.withColumn("features", array_to_vector(F.col("profile")))
    # K-means can leave a cluster empty on small datasets, so retry with a different seed.
    for seed in range(_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster"
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise RuntimeError(f"k-means did not find {num_clusters} segments")


def fit_engagement_regression(snapshot: DataFrame) -> DataFrame:
    """Regress engagement rate on log subscriber count and flag channels above the fitted line."""
    valid = snapshot.filter("subscriber_count > 0 AND engagement_rate IS NOT NULL")
    channels = materialize(
        valid.select("channel_id", "subscriber_count", "engagement_rate")
    )
    log_size = F.log10("subscriber_count")
    rate = F.col("engagement_rate")
    slope = F.when(
        F.min(log_size) < F.max(log_size), F.regr_slope(rate, log_size)
    ).otherwise(0.0)
    coefficients = F.struct(
        slope.alias("slope"), (F.avg(rate) - slope * F.avg(log_size)).alias("intercept")
    )
    return (
        channels.withColumn("line", channels.agg(coefficients).scalar())
        .select(*channels.columns, "line.*")
        .withColumn("expected_rate", F.col("intercept") + F.col("slope") * log_size)
        .withColumn("above_expected", rate - F.col("expected_rate") > ABOVE_MARGIN)
    )
