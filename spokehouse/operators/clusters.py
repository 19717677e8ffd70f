"""Deterministic k-means over a small number of numeric columns.

MLlib's k-means initialises from a sample, so its result depends on partitioning, and it may return
fewer clusters than requested. This implementation repeatedly splits the cluster with the largest
sum of squared errors (SSE) until there are k clusters.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

Point = Sequence[float]

# The last digits of a floating-point sum depend on row order, so moments are rounded to this many
# significant digits before use.
_DIGITS = 9


class _Cluster(NamedTuple):
    size: int
    gained: int
    mean: Point
    variance: Point


def standardize(rows: DataFrame, **features: Column) -> DataFrame:
    """Add each feature scaled to mean 0 and variance 1. Constant features become 0."""
    features_df = rows.withColumns(features)
    scaled = dict.fromkeys(features, lit(0.0))
    for stats in _compute_cluster_stats(features_df, list(features), lit(0), lit(0)):
        for name, mean, variance in zip(features, stats.mean, stats.variance):
            if variance:
                scaled[name] = (col(name) - mean) / variance**0.5
    return features_df.withColumns(scaled)


def fit_kmeans(
    rows: DataFrame, feature_cols: Sequence[str], k: int, tolerance: float = 0.02
) -> Column:
    """Fit k-means and return an expression for each row's zero-based cluster ID.

    Clusters are numbered by the first coordinate of their centroids. There are fewer than `k` only
    if there are fewer distinct points. Each iteration is one small aggregation, and the fit
    converges when the fraction of reassigned rows is at most `tolerance`. Every earlier iteration
    reduces the SSE, so there is no iteration limit. Raises `ArithmeticError` if rounding causes an
    earlier state to repeat.
    """
    previous = centroids = [[0.0] * len(feature_cols)]
    visited = []
    while (previous, centroids) not in visited:
        visited.append((previous, centroids))
        assignments = _nearest_centroid(feature_cols, centroids), _nearest_centroid(
            feature_cols, previous
        )
        clusters = _compute_cluster_stats(rows, feature_cols, *assignments)
        if not clusters:
            return lit(0)
        if len(clusters) < k and any(any(cluster.variance) for cluster in clusters):
            previous = centroids[:1]
            centroids = _split_highest_variance_cluster(clusters)
            continue
        reassigned_fraction = sum(c.gained for c in clusters) / sum(
            c.size for c in clusters
        )
        if len(previous) == len(clusters) and reassigned_fraction <= tolerance:
            return _nearest_centroid(feature_cols, sorted(previous))
        previous = centroids
        centroids = [cluster.mean for cluster in clusters]
    raise ArithmeticError(f"The clusters stopped improving after {len(visited)} passes")


def _compute_cluster_stats(
    rows: DataFrame,
    feature_cols: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> list[_Cluster]:
    """Return each non-empty cluster's size, count of newly assigned rows, mean and variance."""
    means = [f"avg({column})" for column in feature_cols]
    variances = [f"if(min({c}) = max({c}), 0, var_pop({c}))" for c in feature_cols]
    summaries = (
        rows.withColumns({"_now": assignment, "_before": previous_assignment})
        .groupBy("_now")
        .agg(
            expr("count(*)"),
            expr("count_if(_now != _before)"),
            expr(f"array({', '.join(means)})"),
            expr(f"array({', '.join(variances)})"),
        )
    )
    return [
        _Cluster(size, gained, _round_moments(mean), _round_moments(variance))
        for _, size, gained, mean, variance in sorted(summaries.collect())
    ]


def _round_moments(moments: Point) -> Point:
    return [float(f"{moment:.{_DIGITS}g}") for moment in moments]


def _split_highest_variance_cluster(clusters: list[_Cluster]) -> list[Point]:
    """Return centroids after splitting the largest-SSE cluster along its highest-variance axis."""
    *others, target = sorted(
        clusters, key=lambda cluster: cluster.size * sum(cluster.variance)
    )
    # Standardised axes have equal variance up to rounding error; break ties by taking the first.
    axis = [
        variance > 0.999 * max(target.variance) for variance in target.variance
    ].index(True)
    new_centroids = [list(target.mean), list(target.mean)]
    for centroid, sign in zip(new_centroids, (-1, 1)):
        centroid[axis] += sign * 0.01 * target.variance[axis] ** 0.5
    return [cluster.mean for cluster in others] + new_centroids


def _nearest_centroid(feature_cols: Sequence[str], centroids: list[Point]) -> Column:
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        squares = [
            f"pow({column} - ({value!r}D), 2)"
            for column, value in zip(feature_cols, centroid)
        ]
        candidates.append(
            f"struct({' + '.join(squares)} AS distance, {cluster_id} AS number)"
        )
    return expr(f"array_min(array({', '.join(candidates)})).number")
