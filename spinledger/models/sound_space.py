"""K-means style clustering and 2D PCA projection of tracks by their unit-interval audio features.

Both models are fitted by aggregations over all tracks. Only their parameters are collected.
"""

import json
import warnings
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    struct,
    zeroifnull,
)

from spinledger.plans.sound import build_feature_vectors
from spinledger.schemas import UNIT_INTERVAL_FEATURES
from spinledger.sources.scratch import checkpoint

Centroids = dict[int, Sequence[float]]

# The initial clusters are the eight high/low combinations of these features.
SEED_MEASURES = ("energy", "instrumentalness", "valence")
NUM_CLUSTERS = 2 ** len(SEED_MEASURES)


def _squared_distances_sql(centroids: Centroids) -> str:
    """Build SQL for a map from cluster ID to the row's squared distance from that centroid.

    The centroids are passed as a single literal, so updating them does not recompile generated code.
    """
    entries = json.dumps(
        [
            {"style": cluster, "centre": centroid}
            for cluster, centroid in centroids.items()
        ]
    )
    schema = "array<struct<style int, centre array<double>>>"
    centroid_map = f"map_from_entries(from_json('{entries}', '{schema}'))"
    squares = f"zip_with(array({', '.join(UNIT_INTERVAL_FEATURES)}), centre, (x, c) -> (x - c) * (x - c))"
    return f"transform_values({centroid_map}, (style, centre) -> reduce({squares}, 0D, (a, b) -> a + b))"


def nearest_cluster(centroids: Centroids) -> Column:
    """Return the ID of the centroid nearest to a row's features. Also works for unseen tracks."""
    candidates = f"transform(map_entries({_squared_distances_sql(centroids)}), it -> (it.value, it.key))"
    return expr(f"array_min({candidates}).key")


def _distance_to_centroid(centroids: Centroids) -> Column:
    return expr(f"sqrt({_squared_distances_sql(centroids)}[cluster])")


def _update_centroids(
    points: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of points that changed cluster."""
    stats = (
        points.withColumns({"cluster": cluster, "earlier": prev_cluster})
        .groupBy("cluster")
        .agg(
            array(*map(avg, UNIT_INTERVAL_FEATURES)).alias("mean"),
            count("*").alias("tracks"),
            count_if(col("cluster") != col("earlier")).alias("moved"),
        )
        .collect()
    )
    num_tracks = max(sum(row.tracks for row in stats), 1)
    moved_fraction = sum(row.moved for row in stats) / num_tracks
    return {row.cluster: row.mean for row in stats}, moved_fraction


def _reseed_empty_clusters(
    points: DataFrame, cluster: Column, centroids: Centroids
) -> Centroids:
    """Return centroids for empty clusters, using the farthest points of splittable clusters."""
    empty_ids = sorted(set(range(NUM_CLUSTERS)) - set(centroids))
    if not empty_ids:
        return {}
    point = array(*UNIT_INTERVAL_FEATURES)
    farthest = (
        points.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            F.max(struct(_distance_to_centroid(centroids), point)).alias("outermost"),
            (F.min(point) != F.max(point)).alias("can_split"),
        )
        .filter("can_split")
        .select("outermost.*")
    )
    return {
        cluster_id: seed
        for cluster_id, (_, seed) in zip(empty_ids, sorted(farthest.collect())[::-1])
    }


def fit_style_clusters(
    track_features: DataFrame, tolerance: float = 0.01, max_iterations: int = 100
) -> tuple[DataFrame, Centroids]:
    """Fit k-means and return each track's ``cluster`` and centroid ``distance``, plus the centroids.

    Lloyd's algorithm is initialized deterministically, so refitting gives the same clusters and
    IDs. It stops when the fraction of tracks that would be reassigned is at most ``tolerance``,
    or with a warning after ``max_iterations``.
    """
    points = checkpoint(build_feature_vectors(track_features))
    cluster = sum(
        (col(name) > 0.5).cast("int") * 2**bit for bit, name in enumerate(SEED_MEASURES)
    )
    centroids, _ = _update_centroids(points, cluster, cluster)
    for _ in range(max_iterations if centroids else 0):
        seeds = _reseed_empty_clusters(points, cluster, centroids)
        nearest = nearest_cluster(centroids | seeds)
        new_centroids, moved_fraction = _update_centroids(points, nearest, cluster)
        if moved_fraction <= tolerance and not seeds:
            break
        cluster, centroids = nearest, new_centroids
    else:
        if centroids:
            warnings.warn(
                f"The styles had not settled after {max_iterations} iterations."
            )

    assigned = points.withColumn("cluster", cluster).withColumn(
        "distance", _distance_to_centroid(centroids)
    )
    return assigned.select("track_id", "cluster", "distance"), centroids


def sound_map(track_features: DataFrame) -> DataFrame:
    """Project each track's features onto the first two principal components, ``x`` and ``y``."""
    points = checkpoint(build_feature_vectors(track_features))
    pairs = combinations_with_replacement(UNIT_INTERVAL_FEATURES, 2)
    means, upper_triangle = points.agg(
        array(*[zeroifnull(avg(name)) for name in UNIT_INTERVAL_FEATURES]),
        array(*[zeroifnull(covar_pop(a, b)) for a, b in pairs]),
    ).first()
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    components = np.linalg.eigh(covariance, UPLO="U").eigenvectors.T[::-1]

    def project(axis: np.ndarray) -> Column:
        # An eigenvector's sign is arbitrary, so make its largest-magnitude loading positive.
        weights = (axis * np.sign(axis[np.abs(axis).argmax()])).tolist()
        return sum(
            (col(name) - mean) * w
            for name, mean, w in zip(UNIT_INTERVAL_FEATURES, means, weights)
        )

    return points.select(
        "track_id", *[project(axis).alias(name) for name, axis in zip("xy", components)]
    )
