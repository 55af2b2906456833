"""Cluster nodes by their daily load profile using k-means.

A single k-means run can converge to a poor local optimum, and each restart over all nodes takes
many passes. Following Bahmani et al., "Scalable k-means++" (2012), Spark samples landmarks from all
profiles, weighted by squared distance so that rare shapes are represented, and aggregates the
profiles to the size and mean of each landmark's Voronoi cell. The restarts cluster these cells,
which gives their exact cost over all nodes, and the best result is refined on individual nodes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.functions.logic import all_present
from voltweave.functions.numbers import mean
from voltweave.models.holdout import filter_operational_readings
from voltweave.plans.workspace import materialise
from voltweave.sinks.warehouse import Warehouse

BLOCK_HOURS = 4
BLOCKS = [f"from_{hour:02d}h" for hour in range(0, 24, BLOCK_HOURS)]

LANDMARK_DRAWS = 3
LANDMARKS_PER_DRAW = 150
RESTARTS = 40
SEED_STEPS = 20
# Stop refining once an iteration lowers the sum of squared distances by less than this fraction.
MIN_GAIN = 1e-3


def load_profiles(readings: DataFrame) -> DataFrame:
    """Return each node's mean consumption per time-of-day block, divided by the mean of its blocks."""
    consumption = F.col("consumption_mwh")
    block = F.floor(F.hour("reading_timestamp") / BLOCK_HOURS)
    block_means = (
        filter_operational_readings(readings, "reading_timestamp")
        .filter(consumption > 0)
        .groupBy("node_id")
        .agg(
            F.count("*").alias("reading_count"),
            *[
                mean(F.when(block == i, consumption)).alias(name)
                for i, name in enumerate(BLOCKS)
            ],
        )
        .filter(all_present(*BLOCKS))
    )
    overall_mean = sum(map(F.col, BLOCKS)) / len(BLOCKS)
    return block_means.withColumns(
        {name: F.col(name) / overall_mean for name in BLOCKS}
    )


def _nearest_landmark(landmarks: np.ndarray) -> Column:
    @F.arrow_udf("cell long, cost double")
    def find_nearest(*blocks: pa.Array) -> pa.Array:
        costs = sum(
            (b.to_numpy()[:, None] - coords) ** 2
            for b, coords in zip(blocks, landmarks.T)
        )
        return pa.StructArray.from_arrays(
            [costs.argmin(1), costs.min(1)], ["cell", "cost"]
        )

    return find_nearest(*BLOCKS)


def _summarise_cells(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sample landmarks and return the mean profile and node count of each landmark's cell."""
    landmarks = np.ones((1, len(BLOCKS)))
    for draw in range(LANDMARK_DRAWS):
        # Taking the top rows by weight / Exp(1) gives a sample weighted by squared distance.
        uniform = (F.pmod(F.xxhash64(F.lit(draw), "node_id"), 2**40) + 0.5) / 2**40
        sampling_key = _nearest_landmark(landmarks)["cost"] / -F.log(uniform)
        ranked = profiles.withColumn("speed", sampling_key).orderBy(
            F.desc("speed"), "node_id"
        )
        sampled = ranked.select(*BLOCKS).take(LANDMARKS_PER_DRAW)
        landmarks = np.unique(np.vstack([landmarks, *sampled]), axis=0)
    by_cell = profiles.withColumn("cell", _nearest_landmark(landmarks)["cell"]).groupBy(
        "cell"
    )
    cell_stats = np.array(
        sorted(by_cell.agg(F.count("*"), *map(F.avg, BLOCKS)).collect())
    )
    return (
        (cell_stats[:, 2:], cell_stats[:, 1])
        if len(cell_stats)
        else (landmarks, np.ones(1))
    )


def _initialise_centroids(
    means: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the best centroids from several k-means++ runs over cells weighted by node count."""
    rng = np.random.default_rng(0)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids[None]) ** 2).sum(axis=2) * sizes[:, None]

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(means, 1, p=sizes / sizes.sum())
        while (
            len(centroids) < num_clusters
            and (min_costs := compute_costs(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(means, p=min_costs / min_costs.sum())]
            )
        for _ in range(SEED_STEPS):
            weights = (
                np.eye(len(centroids))[compute_costs(centroids).argmin(axis=1)].T
                * sizes
            )
            new_centroids = (
                weights @ means / np.maximum(weights.sum(axis=1, keepdims=True), 1)
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    runs = (run_kmeans() for _ in range(RESTARTS))
    return min(runs, key=lambda centroids: compute_costs(centroids).min(axis=1).sum())


def _squared_distance(centroid: list[Column] | list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(BLOCKS, centroid, strict=True)
    )


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    candidates = [
        F.struct(
            _squared_distance(centroid).alias("cost"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    nearest = profiles.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*profiles.columns, "nearest.*")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("nodes"),
        F.sum("cost").alias("cost"),
        *[F.avg(name).alias(name) for name in BLOCKS],
    )


def _refine_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Run Lloyd's algorithm over all profiles and return them with their final cluster_id."""
    while True:
        assignments = _assign_clusters(profiles, centroids)
        cost = gain = 0.0
        for cluster in _compute_centroids(assignments).collect():
            new_centroid = np.array([cluster[name] for name in BLOCKS])
            gain += (
                cluster.nodes
                * ((new_centroid - centroids[cluster.cluster_id]) ** 2).sum()
            )
            cost += cluster.cost
            centroids[cluster.cluster_id] = new_centroid
        if gain <= MIN_GAIN * cost or np.isclose(gain, 0):
            return assignments


def cluster_load_profiles(
    readings: DataFrame, location: str, num_clusters: int = 4
) -> DataFrame:
    """Store the cluster centroids and return each node's cluster and distance to its centroid."""
    profiles = materialise(load_profiles(readings), "load-profiles")
    assignments = _refine_clusters(
        profiles, _initialise_centroids(*_summarise_cells(profiles), num_clusters)
    )

    warehouse = Warehouse(readings.sparkSession, location)
    mean_profiles = warehouse.store(
        "mean_profiles", _compute_centroids(assignments).drop("cost")
    )
    # One row per cluster, so the broadcast is bounded.
    centroids = mean_profiles.select("cluster_id", F.struct(*BLOCKS).alias("centre"))
    distance = F.sqrt(_squared_distance([F.col("centre")[name] for name in BLOCKS]))
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "node_id", "reading_count", "cluster_id", distance.alias("distance")
    )
