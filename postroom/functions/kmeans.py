"""K-means on a bounded sample, used to initialize centroids for the full table."""

import numpy as np

from postroom.functions.matrices import rowwise_dot


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index. Identical points get the same index regardless of row position."""
    return (
        rowwise_dot(centroids, centroids)
        - 2 * np.einsum("pd,cd->pc", points, centroids)
    ).argmin(axis=1)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the matching row of `targets`, or to a single target point."""
    diffs = points - targets
    return rowwise_dot(diffs, diffs)


def min_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to its nearest centroid."""
    return squared_distances(points, centroids[nearest_centres(points, centroids)])


def group_sums(
    points: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point count and vector sum of each group."""
    membership_mask = group_ids == np.arange(num_groups)[:, None]
    return membership_mask.sum(axis=1), membership_mask.astype(float) @ points


def fit(
    points: np.ndarray, num_clusters: int, max_iter: int, seed: int = 0
) -> np.ndarray:
    """Fit up to `num_clusters` centroids, initialized with k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    initial_centroids = [points[0]]
    min_sq_distances = squared_distances(points, points[0])
    while len(initial_centroids) < num_clusters and min_sq_distances.any():
        initial_centroids.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points, initial_centroids[-1])
        )
    centroids = np.array(initial_centroids)
    prev_assignments = None
    for _ in range(max_iter):
        assignments = nearest_centres(points, centroids)
        if np.array_equal(assignments, prev_assignments):
            break
        sizes, sums = group_sums(points, assignments, len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        prev_assignments = assignments
    return centroids
