"""Behavioural segmentation using k-means clustering."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import count_by_metric, has_person, select_events
from mailtally.settings import Period
from mailtally.storage.scratch import checkpointed

BEHAVIOURS = {
    "opens": v.OPENED,
    "clicks": v.CLICKED,
    "visits": v.ACTIVE_ON_SITE,
    "orders": v.PLACED_ORDER,
}
RESTARTS = 4
_POINT_PARTITIONS = 8


def _feature_columns() -> list[Column]:
    return [F.log1p(name) for name in BEHAVIOURS]


def _fit_centroids(profile_counts: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means with several seeds in parallel and return the lowest-cost model's centroids.

    Profiles with identical counts are aggregated into one weighted point, so each iteration scans
    far fewer rows than there are profiles.
    """
    points = checkpointed(
        profile_counts.groupBy(*BEHAVIOURS)
        .count()
        .select(F.array(*_feature_columns()).alias("point"), "count")
    )
    sample = points.take(num_clusters + 1)
    if len(sample) <= num_clusters:
        return [row.point for row in sample] or [[0.0] * len(BEHAVIOURS)]
    # Initial centroids are sampled per partition, so fix the partitioning and order for determinism.
    partitioned = points.repartition(_POINT_PARTITIONS, "point").sortWithinPartitions(
        "point"
    )
    training = partitioned.withColumn("features", array_to_vector("point"))

    @inheritable_thread_target(profile_counts.sparkSession)
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            weightCol="count",
            maxIter=100,
            tol=1e-3,
        )
        return kmeans.setSeed(seed).fit(training)

    with ThreadPoolExecutor(RESTARTS) as pool:
        best_model = min(
            pool.map(fit, range(RESTARTS)), key=lambda model: model.summary.trainingCost
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def engagement_clusters(
    events: DataFrame, catalog: MetricCatalog, period: Period, num_clusters: int = 4
) -> DataFrame:
    """Return each active profile's event counts and ``cluster``; cluster 0 is the least active."""
    profile_events = catalog.label(select_events(events, period).filter(has_person()))
    profile_counts = checkpointed(
        count_by_metric(profile_events, ["profile_id"], BEHAVIOURS)
    )
    distances = F.array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(_feature_columns(), centroid)
            )
            for centroid in sorted(
                _fit_centroids(profile_counts, num_clusters), key=sum
            )
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return profile_counts.withColumn("cluster", nearest_cluster.cast("int"))
