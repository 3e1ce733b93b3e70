"""Build volume-normalized publisher traffic profiles and cluster them into segments."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import DEVICES, TIERS, has_user_id
from inkledger.functions.aggregates import total
from inkledger.functions.numbers import safe_divide
from inkledger.operators.filters import filter_aggregate_threshold
from inkledger.sources.inputs import read_input
from inkledger.sources.workspace import materialize_with_metrics

PROFILE_SHARE_COLUMNS = [f"{dimension}_share" for dimension in (*DEVICES, *TIERS)]

Centroids = list[list[float]]


def build_traffic_profiles(earnings: DataFrame) -> DataFrame:
    """Compute the share of views by device and by tier for each publisher with paid views."""
    subtotals = [total(f"{device}_pv") for device in DEVICES] + [
        total("pv", F.col("fc_level") == tier) for tier in TIERS
    ]
    shares = {
        name: safe_divide(subtotal, total("pv"))
        for name, subtotal in zip(PROFILE_SHARE_COLUMNS, subtotals)
    }
    profiles = filter_aggregate_threshold(
        earnings.where(has_user_id()),
        ["user_id"],
        shares | {"pv": total("pv")},
        F.col("pv") > 0,
    )
    return profiles.drop("pv")


def segment_publishers(
    earnings: DataFrame, num_segments: int = 6, num_restarts: int = 4
) -> DataFrame:
    """Return each publisher's profile and k-means segment. Segments are numbered from 1 by descending size."""
    profiles, metrics = materialize_with_metrics(
        build_traffic_profiles(earnings), "profiles", publishers=F.count("*")
    )
    if not metrics["publishers"]:
        return profiles.withColumn("segment", F.lit(None).cast("int"))

    centroids = _sort_centroids_by_cluster_size(
        profiles, _fit_centroids(profiles, num_segments, num_restarts)
    )
    # K-means can return too few clusters even with enough distinct profiles. Add the farthest profile as a new centroid.
    while len(centroids) < num_segments:
        farthest = profiles.agg(
            F.max(
                F.struct(
                    F.array_min(_squared_distances(centroids)), *PROFILE_SHARE_COLUMNS
                )
            )
        ).first()[0]
        if farthest[0] == 0:
            break
        centroids = _sort_centroids_by_cluster_size(
            profiles, [*centroids, list(farthest[1:])]
        )
    return profiles.withColumn("segment", _nearest_centroid_index(centroids) + 1)


def _fit_centroids(
    profiles: DataFrame, num_segments: int, num_restarts: int
) -> Centroids:
    """Return the lowest-cost centroids from several parallel k-means runs, since each only finds a local optimum."""
    vectors_df = profiles.select(
        array_to_vector(F.array(*PROFILE_SHARE_COLUMNS)).alias("features")
    )

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> tuple[float, Centroids]:
        model = KMeans(k=num_segments, seed=seed, tol=2e-3).fit(vectors_df)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    with ThreadPoolExecutor(num_restarts) as pool:
        return min(pool.map(fit, range(num_restarts)))[1]


def _squared_distances(centroids: Centroids) -> Column:
    return F.array(
        *(
            sum(
                F.pow(F.col(share_col) - value, 2)
                for share_col, value in zip(PROFILE_SHARE_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    )


def _nearest_centroid_index(centroids: Centroids) -> Column:
    """Return the nearest centroid's index, breaking ties lexicographically so list order does not affect membership."""
    sorted_centroids = sorted(centroids)
    distances = _squared_distances(sorted_centroids)
    position = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(
        F.lit([centroids.index(centroid) for centroid in sorted_centroids]), position
    )


def _sort_centroids_by_cluster_size(
    profiles: DataFrame, centroids: Centroids
) -> Centroids:
    clusters = profiles.groupBy(_nearest_centroid_index(centroids).alias("centre")).agg(
        F.count("*").alias("members"), F.min("user_id").alias("least_id")
    )
    return [
        centroids[row.centre]
        for row in sorted(
            clusters.collect(), key=lambda row: (-row.members, row.least_id)
        )
    ]


def run_traffic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's device and tier mix, used for segmentation and lookalike matching."""
    return build_traffic_profiles(read_input(spark, data_dir, "earnings"))


def run_publisher_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster publishers into segments (six by default) by their device and tier mix."""
    return segment_publishers(read_input(spark, data_dir, "earnings"), segments)
