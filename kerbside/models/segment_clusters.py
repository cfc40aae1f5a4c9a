"""Cluster segments by their daily travel time profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, expr, lit, struct

from kerbside.functions.clock import utc_hour
from kerbside.plans.legs import SEGMENT_KEY
from kerbside.scratch import checkpoint_with_metrics
from kerbside.sources.tables import Table
from kerbside.sources.warehouse import Warehouse

# The UTC hours of each period of the day.
PERIODS = {
    "morning": "hour BETWEEN 6 AND 9",
    "midday": "hour BETWEEN 10 AND 15",
    "evening": "hour BETWEEN 16 AND 19",
    "night": "hour NOT BETWEEN 6 AND 19",
}
CENTRES = Table(
    "segment_cluster_centres",
    ", ".join(["cluster int", *(f"{period} double" for period in PERIODS)]),
)
_PROFILES_PER_TASK = 100_000


def build_segment_profiles(legs: DataFrame, min_legs: int = 5) -> DataFrame:
    """Compute each segment's mean travel time per period relative to its overall mean; empty periods get 1."""
    ratios = (
        expr(f"coalesce(avg(ms) FILTER (WHERE {predicate}) / avg(ms), 1) AS {period}")
        for period, predicate in PERIODS.items()
    )
    return (
        legs.withColumns(
            {"hour": utc_hour("departure_ms"), "ms": expr("arrival_ms - departure_ms")}
        )
        .groupBy(*SEGMENT_KEY)
        .agg(count("*").alias("legs"), *ratios)
        .filter(col("legs") >= min_legs)
        .drop("legs")
    )


def train(
    warehouse: Warehouse,
    segment_profiles: DataFrame,
    num_clusters: int = 4,
    seed: int = 1,
) -> None:
    """Fit k-means to the profiles and store the cluster centres, numbered in sorted order."""
    distinct_profiles, metrics = checkpoint_with_metrics(
        segment_profiles.groupBy(*PERIODS).count(), profiles="count(*)"
    )
    num_profiles = metrics["profiles"] or 0
    if num_profiles <= num_clusters:
        centres = [
            list(row) for row in distinct_profiles.select(*PERIODS).take(num_clusters)
        ]
    else:
        # Seeded initialisation samples per partition, so partitioning and row order must be deterministic.
        points = (
            distinct_profiles.repartition(
                1 + num_profiles // _PROFILES_PER_TASK, *PERIODS
            )
            .sortWithinPartitions(*PERIODS)
            .select(array_to_vector(array(*PERIODS)).alias("features"), "count")
        )
        model = KMeans(k=num_clusters, seed=seed, weightCol="count", tol=0.002).fit(
            points
        )
        centres = reseed_empty_clusters(
            distinct_profiles, [centre.tolist() for centre in model.clusterCenters()]
        )
    rows = [(cluster_id, *centre) for cluster_id, centre in enumerate(sorted(centres))]
    warehouse.write(
        CENTRES, warehouse.spark.createDataFrame(rows, CENTRES.schema).repartition(1)
    )


def reseed_empty_clusters(
    distinct_profiles: DataFrame, centres: list[list[float]]
) -> list[list[float]]:
    """Reseed each empty cluster with the profile farthest from its assigned centre.

    Requires at least as many profiles as centres. A reseeded cluster keeps that profile, so no cluster
    is reseeded twice.
    """
    centres = list(centres)
    while True:
        farthest = F.max(struct("nearest.apart", *PERIODS))
        assignments = distinct_profiles.withColumn("nearest", _nearest_centre(centres))
        farthest_by_cluster = dict(
            assignments.groupBy("nearest.cluster").agg(farthest).collect()
        )
        if not (
            empty_clusters := set(range(len(centres))) - farthest_by_cluster.keys()
        ):
            return centres
        squared_distance, *profile = max(farthest_by_cluster.values())
        if not squared_distance:
            raise ValueError("There are fewer distinct profiles than centres.")
        centres[min(empty_clusters)] = profile


def assign(warehouse: Warehouse, segment_profiles: DataFrame) -> DataFrame:
    """Add a ``cluster`` column with the ID of the nearest stored centre."""
    centres = [centre for _, *centre in sorted(warehouse.read(CENTRES).collect())]
    return segment_profiles.withColumn(
        "cluster",
        _nearest_centre(centres)["cluster"] if centres else lit(None).cast("int"),
    )


def _nearest_centre(centres: list[list[float]]) -> Column:
    def build_distance_struct(cluster_id: int, centre: list[float]) -> Column:
        squared_distance = sum(
            (col(period) - value) ** 2 for period, value in zip(PERIODS, centre)
        )
        return struct(squared_distance.alias("apart"), lit(cluster_id).alias("cluster"))

    return array_min(
        array(
            *(
                build_distance_struct(*indexed_centre)
                for indexed_centre in enumerate(centres)
            )
        )
    )
