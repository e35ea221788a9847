"""Cluster symbols by the similarity of their return profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, desc, get, lit, when

from marketbars.functions.vectors import subtract, mean_vector, norm
from marketbars.session import checkpoint

DEFAULT_NUM_CLUSTERS = 8
_DISTANCE_TOLERANCE = 1e-9


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each symbol's zero-based k-means cluster ID and its distance to the centroid.

    The result has fewer than `num_clusters` clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint(profiles)
    first_row = profiles.first()
    if first_row is None:
        clustered = profiles.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    else:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(
            features_df
        )
        clustered = fill_empty_clusters(
            model.transform(features_df), num_clusters, len(first_row.profile)
        )
    return clustered.select("symbol", "return_days", "cluster_id", "distance")


def fill_empty_clusters(
    assignments: DataFrame, num_clusters: int, length: int
) -> DataFrame:
    """Fill each empty cluster with the profile farthest from its centroid, and add `distance`."""
    while True:
        clustered, num_nonempty = _with_distance(assignments, length)
        if num_nonempty == num_clusters:
            return clustered
        farthest = clustered.orderBy(desc("distance"), "symbol").first()
        if farthest.distance < _DISTANCE_TOLERANCE:
            return clustered
        new_cluster_id = when(col("profile") == lit(farthest.profile), num_nonempty)
        assignments = clustered.withColumn(
            "cluster_id", coalesce(new_cluster_id, "cluster_id")
        )


def _with_distance(assignments: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return the rows with contiguous cluster IDs and centroid distances, plus the cluster count."""
    profile = col("profile")
    centroids_df = assignments.groupBy("cluster_id").agg(mean_vector(profile, length))
    ids, centroids = zip(*sorted(centroids_df.collect()))
    cluster_index = array_position(lit(list(ids)), col("cluster_id")).cast("int") - 1
    distance = norm(subtract(profile, get(lit(list(centroids)), cluster_index)))
    return assignments.withColumns(
        {"cluster_id": cluster_index, "distance": distance}
    ), len(ids)
