"""Partition a low-dimensional space into k-d tree cells with roughly equal point counts."""

import math
from dataclasses import dataclass

import numpy as np

from cohortlens.runtime.arrow import register_pickle_by_value


@dataclass(frozen=True)
class Cells:
    """A k-d tree whose leaves are cells. Node p splits on ``axes[p]`` into nodes 2p and 2p + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_cells: float) -> "Cells":
        """Build at least ``min_cells`` cells by median splits on the highest-variance axis."""
        depth = math.ceil(math.log2(max(min_cells, 1)))
        axes = np.zeros(2**depth, dtype=np.intp)
        thresholds = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                thresholds[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, thresholds)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def nearby(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return row indices and ids of cells within each point's radius, excluding its own."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        sq_distances = np.zeros_like(points)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.cuts[nodes]
            near_children = 2 * nodes + (offsets > 0)
            far_sq_distances = sq_distances.copy()
            far_sq_distances[np.arange(len(rows)), axes] = offsets**2
            crosses_split = far_sq_distances.sum(axis=1) < squared_radii[rows]
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            sq_distances = np.concatenate(
                [sq_distances, far_sq_distances[crosses_split]]
            )
        return rows[len(points) :], nodes[len(points) :]


register_pickle_by_value(__name__)
