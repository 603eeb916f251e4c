"""Cluster athletes into body types with k-means on height and weight, scaled to unit variance.

Measurements are whole centimetres and kilograms in plausible ranges, so Spark aggregates any number
of athletes into a grid of under 22,000 cells. Clustering the cells, weighted by athlete count, is
equivalent to clustering the athletes, and the iterations never scan the large table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import PLAUSIBLE_HEIGHT_CM, PLAUSIBLE_WEIGHT_KG
from starwright.sources.inputs import read_as_silver
from starwright.sources.scratch import materialize

log = logging.getLogger(__name__)

_MEASURES = ("height", "weight")

# A clustering that leaves more than this fraction of the variance unexplained is a poor fit.
_MAX_UNEXPLAINED_VARIANCE = 0.3

# A (height, weight) pair, in centimetres and kilograms.
Position = Sequence[float]


def body_types(silver: DataFrame, types: int = 6, starts: int = 10) -> DataFrame:
    """Assign each athlete's distinct plausible (height, weight) pairs to the nearest cluster.

    ``body_type`` numbers the centroids by ascending height. There are fewer than ``types`` clusters
    only if there are fewer distinct measurements. Runs k-means to convergence ``starts`` times and
    keeps the best fit, logging a warning if it still leaves too much variance unexplained.
    """
    points = materialize(
        silver.filter(F.col("id").isNotNull())
        .filter(F.col("height").between(*PLAUSIBLE_HEIGHT_CM))
        .filter(F.col("weight").between(*PLAUSIBLE_WEIGHT_KG))
        .select("id", *_MEASURES)
        .distinct()
    )
    # Use a placeholder cell for empty input, so that the result still has the expected schema.
    grid = np.array(
        sorted(points.groupBy(*_MEASURES).count().collect()) or [(0, 0, 1)], float
    )
    cells, counts = grid[:, :2], grid[:, 2]
    variances = np.average((cells - np.average(cells, 0, counts)) ** 2, 0, counts)
    scales = np.sqrt(np.where(variances > 0, variances, 1))

    scaled = cells / scales
    rng = np.random.default_rng(0)
    initializations = (
        _init_kmeans_plus_plus(scaled, counts, min(types, len(cells)), rng)
        for _ in range(starts)
    )
    inertia, centroids = min(
        (fit_weighted_kmeans(scaled, counts, init) for init in initializations),
        key=lambda fit: fit[0],
    )
    if inertia > _MAX_UNEXPLAINED_VARIANCE * counts.sum() * np.count_nonzero(variances):
        log.warning(
            "%d body types leave more than %s of the variance",
            types,
            _MAX_UNEXPLAINED_VARIANCE,
        )

    positions = sorted((centroids * scales).round(9).tolist())
    clustered = points.withColumn(
        "nearest", _nearest_centroid(positions, scales.tolist())
    )
    return clustered.select(*points.columns, "nearest.*").drop("squares")


def fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted k-means (Lloyd's algorithm) to convergence and return ``(inertia, centroids)``.

    The centroid of an empty cluster is moved to the cell with the highest loss. Every iteration
    lowers the inertia, so the loop terminates if there are at least as many cells as centroids.
    """
    centroids = centroids.astype(float)
    while True:
        sq_distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        labels, losses = sq_distances.argmin(axis=1), weights * sq_distances.min(axis=1)
        cluster_weights = np.bincount(labels, weights, len(centroids))
        if not cluster_weights.all():
            centroids[cluster_weights.argmin()] = cells[losses.argmax()]
            continue
        means = np.column_stack(
            [
                np.bincount(labels, weights * feature) / cluster_weights
                for feature in cells.T
            ]
        )
        if np.allclose(means, centroids, rtol=0, atol=1e-9):
            return float(losses.sum()), centroids
        centroids = means


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centroids by weighted squared distance to the nearest one chosen so far."""
    centroids = np.empty((0, 2))
    sampling_weights = weights
    for _ in range(num_clusters):
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * ((cells[:, None] - centroids) ** 2).sum(
            axis=2
        ).min(axis=1)
    return centroids


def _nearest_centroid(centroids: Sequence[Position], scales: Sequence[float]) -> Column:
    """Return the squared distance, cluster ID and coordinates of each row's nearest centroid."""

    def build_candidate(cluster_id: int, centroid: Position) -> Column:
        coords = dict(zip(_MEASURES, centroid))
        deltas = [
            (F.col(name) - coords[name]) / scale
            for name, scale in zip(_MEASURES, scales)
        ]
        return F.struct(
            sum(delta * delta for delta in deltas).alias("squares"),
            F.lit(cluster_id).alias("body_type"),
            *(F.lit(value).alias(f"centre_{name}") for name, value in coords.items()),
        )

    return F.array_min(
        F.array(*(build_candidate(*item) for item in enumerate(centroids, start=1)))
    )


def body_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the athletes in the ``data_dir`` source into six body types."""
    return body_types(read_as_silver(spark, data_dir))
