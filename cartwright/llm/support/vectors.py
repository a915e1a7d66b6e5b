"""Validate, convert and cluster embedding vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMEANS_ITERATIONS = 12
_BATCH_ROWS = 2048


def is_valid_vector(vector_column: str) -> Column:
    """Check that a vector is non-null and non-zero, and that all its components are finite."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_finite = F.forall(
        vector_column, lambda component: F.abs(component) < float("inf")
    )
    return F.coalesce(
        is_finite & F.exists(vector_column, lambda component: component != 0),
        F.lit(False),
    )


def infer_dimension(df: DataFrame, vector_column: str) -> int:
    """Return the most common length of valid vectors (smallest on ties), or 0 if there are none."""
    counts = (
        df.filter(is_valid_vector(vector_column))
        .groupBy(F.size(vector_column).alias("dimension"))
        .count()
    )
    most_common = counts.orderBy(F.desc("count"), "dimension").first()
    return most_common.dimension if most_common else 0


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centroid."""
    squared_norms = (points**2).sum(axis=1, keepdims=True)
    return squared_norms - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    chunks = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def kmeans(sample: np.ndarray, k: int, spherical: bool = False) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm, keeping them unit length if ``spherical``."""
    points = np.unique(sample, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, feature, len(centroids)) for feature in points.T],
            axis=1,
        )
        means = (
            normalize_rows(sums)
            if spherical
            else sums / np.maximum(cluster_sizes, 1)[:, None]
        )
        should_update = sums.any(axis=1)
        centroids[should_update] = means[should_update]
    return centroids
