"""Clustering of vehicle-days by speed distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerline.functions import checks
from steerline.functions.clock import utc_day
from steerline.storage.folders import materialize

# Inclusive upper bound of each speed band. Each band starts just above the previous bound.
SPEED_BANDS = {
    "share_0": 0,
    "share_20": 20,
    "share_40": 40,
    "share_60": 60,
    "share_fast": 150,
}


def build_driving_profiles(positions: DataFrame, min_records: int = 10) -> DataFrame:
    """Return the share of records in each speed band for every vehicle-day with at least ``min_records`` records."""
    speed = F.col("velocidade")
    upper_bounds = list(SPEED_BANDS.values())
    shares = (
        (F.count_if((speed > lower) & (speed <= upper)) / F.count("*")).alias(name)
        for name, lower, upper in zip(SPEED_BANDS, [-1, *upper_bounds], upper_bounds)
    )
    return (
        positions.filter(checks.has_vehicle() & checks.has_valid_speed())
        .groupBy("codigo", utc_day("captured_at").alias("day"))
        .agg(F.count("*").alias("n_records"), *shares)
        .filter(F.col("n_records") >= min_records)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add the k-means cluster as ``cluster_no``, numbered from the slowest centroid to the fastest.

    K-means samples its initial centroids per partition, so rows are repartitioned and sorted for reproducibility.
    """
    profiles = materialize(profiles, "profiles")
    n_profiles = profiles.count()
    if not n_profiles:
        return profiles.withColumn("cluster_no", F.lit(0))
    repartitioned = profiles.repartition(
        n_profiles // 100_000 + 1, "codigo", "day"
    ).sortWithinPartitions("codigo", "day")
    model = KMeans(k=n_clusters, seed=seed, maxIter=30).fit(
        repartitioned.select(array_to_vector(F.array(*SPEED_BANDS)).alias("features"))
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=_band_mean
    )
    distances = F.array(
        *(
            sum(
                F.pow(F.col(name) - share, 2)
                for name, share in zip(SPEED_BANDS, centroid)
            )
            for centroid in centroids
        )
    )
    return profiles.withColumn(
        "cluster_no",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )


def _band_mean(shares: list[float]) -> float:
    return sum(band * share for band, share in enumerate(shares))
