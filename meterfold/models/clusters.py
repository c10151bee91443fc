"""Cluster sources by their weekly usage profile."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.operators.relational import aggregate
from meterfold.operators.usage import compute_day_totals
from meterfold.periods import Calendar
from meterfold.sources.scratch import materialize

_SEED = 7
_NUM_INITS = 10
_ITERATIONS_PER_INIT = 20


def build_weekly_profiles(measurements: DataFrame, calendar: Calendar) -> DataFrame:
    """Build each source's ``profile``: mean usage for Monday to Sunday, normalized to sum to 1.

    Only positive usage is included, and sources must have some on all seven days of the week.
    """
    means_sql = ", ".join(
        f"avg(if(weekday(usage_day) = {day}, total, NULL))" for day in range(7)
    )
    totals = compute_day_totals(measurements.filter("sum_value > 0"), calendar)
    return (
        aggregate(totals, ["source_id"], f"array({means_sql}) AS means")
        .selectExpr("*", "aggregate(means, 0D, (week, mean) -> week + mean) AS week")
        .filter("week < double('Infinity')")
        .selectExpr(
            "source_id", "transform(means, mean -> round(mean / week, 12)) AS profile"
        )
    )


def assign_clusters(
    profiles: DataFrame,
    n_clusters: int = 5,
    seed_sources: int = 2000,
    settled_share: float = 0.995,
) -> DataFrame:
    """Add each profile's k-means ``cluster``.

    Centroids are initialized from the ``seed_sources`` profiles with the lowest id hashes. Each
    iteration is one aggregation over all profiles. The algorithm converges when a centroid update
    would leave at least ``settled_share`` of the assignments unchanged. Sums use exact decimals, so
    the result does not depend on partitioning.
    """
    profiles = materialize(profiles)
    sample = profiles.orderBy(F.xxhash64("source_id"), "source_id").take(seed_sources)
    if not sample:
        return profiles.selectExpr("*", "0 AS cluster")
    centroids = previous = _init_centroids(
        np.array([row.profile for row in sample]), n_clusters
    )
    sums_sql = ", ".join(
        f"sum(CAST(profile[{day}] AS decimal(13, 12)))" for day in range(7)
    )
    while True:
        cluster_stats = aggregate(
            profiles.withColumns(
                {
                    "cluster": _nearest_centroid(centroids),
                    "before": _nearest_centroid(previous),
                }
            ),
            ["cluster"],
            "count(*) AS size",
            "count_if(cluster = before) AS stayed",
            f"array({sums_sql}) AS sums",
        ).collect()
        n_unchanged, n_total = (
            sum(row[name] for row in cluster_stats) for name in ("stayed", "size")
        )
        if centroids is not previous and n_unchanged >= settled_share * n_total:
            return profiles.withColumn("cluster", _nearest_centroid(previous))
        previous, centroids = centroids, centroids.copy()
        for row in cluster_stats:
            centroids[row.cluster] = np.array(row.sums, float) / row.size


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to ``profile``. Ties go to the lowest index."""
    squared_distances = [
        " + ".join(
            f"pow(profile[{day}] - {share!r}D, 2)" for day, share in enumerate(centroid)
        )
        for centroid in centroids.tolist()
    ]
    candidates = (
        f"struct({expr} AS square, {i} AS cluster)"
        for i, expr in enumerate(squared_distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).cluster")


def _init_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several short k-means++ runs on a sample."""
    rng, candidates = np.random.default_rng(_SEED), []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(_NUM_INITS):
        centroids = rng.choice(points, 1)
        while len(centroids) < n_clusters:
            weights = squared_distances(centroids).min(axis=1) + np.finfo(float).tiny
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(_ITERATIONS_PER_INIT):
            assignments = squared_distances(centroids).argmin(axis=1)
            for cluster in np.unique(assignments):
                centroids[cluster] = points[assignments == cluster].mean(axis=0)
        candidates.append(centroids)
    return min(
        candidates, key=lambda centroids: squared_distances(centroids).min(axis=1).sum()
    )


def mean_profiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and ``mean_profile``."""
    means_sql = ", ".join(f"avg(profile[{day}])" for day in range(7))
    return aggregate(
        assignments,
        ["cluster"],
        "count(*) AS source_count",
        f"array({means_sql}) AS mean_profile",
    )


def cluster_members(assignments: DataFrame, cluster_means: DataFrame) -> DataFrame:
    """Return each source's cluster, weekend share of usage and distance from the cluster mean."""
    squared_diffs = "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    # Safe to broadcast: one row per cluster, regardless of the number of sources.
    return assignments.join(F.broadcast(cluster_means), "cluster").selectExpr(
        "source_id",
        "profile[5] + profile[6] AS weekend_share",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
