"""A balanced k-d tree, stored as arrays for vectorized traversal."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A k-d tree where node `n` has children `2 n + 1` and `2 n + 2`. Ties on a split go right."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build a tree by splitting each node at the median of its highest-variance axis."""
        axes = np.zeros(2**depth - 1, np.int64)
        cuts = np.zeros(2**depth - 1)
        point_indices = [np.arange(len(points))]
        for node in range(len(axes)):
            node_points = points[point_indices[node]]
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] >= cuts[node]
            point_indices += [
                point_indices[node][~is_right],
                point_indices[node][is_right],
            ]
        return cls(axes, cuts, depth)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)

    def leaves_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, leaf index and distance for each leaf within a point's radius.

        Both the radii and the returned distances are squared.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        sq_dists = np.zeros_like(points)
        for _ in range(self.depth):
            delta = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(rows)), self.axes[nodes]] = delta**2
            in_radius = far_sq_dists.sum(axis=1) <= sq_radii[rows]
            near = 2 * nodes + 1 + (delta >= 0)
            far = 2 * nodes + 2 - (delta >= 0)
            rows = np.concatenate([rows, rows[in_radius]])
            nodes = np.concatenate([near, far[in_radius]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[in_radius]])
        return rows, nodes - len(self.axes), sq_dists.sum(axis=1)
