"""Farthest-point range queries on a polyline, without a full scan. Points are complex numbers."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

_FAN_OUT = 16


class HullTree:
    """A tree of convex hull vertices over increasingly large blocks of consecutive points.

    A convex function, such as the distance to a line segment, reaches its maximum at a hull vertex. A range query
    therefore only checks the vertices of the few blocks that cover the range.
    """

    def __init__(self, points: np.ndarray):
        self._points = points
        # Each level holds the vertex indices in polyline order, and each block's offset into them.
        self._levels = [(np.arange(len(points)), range(len(points) + 1))]
        while len(self._levels[-1][1]) > 2 * _FAN_OUT:
            vertices, offsets = self._levels[-1]
            hulls = [
                _compute_convex_hull(points, vertices[start:stop])
                for start, stop in pairwise(offsets[::_FAN_OUT])
            ]
            self._levels.append(
                (np.concatenate(hulls), np.cumsum([0, *map(len, hulls)]).tolist())
            )

    def farthest(
        self,
        start: int,
        stop: int,
        distance_fn: Callable[[np.ndarray], np.ndarray],
        tolerance: float,
    ) -> tuple[int, float]:
        """Return the first index in ``[start, stop)`` within ``tolerance`` of the maximum distance, and that maximum."""
        max_distance = -np.inf
        while start < stop:
            vertices = self._corners_between(start, stop)
            distances = distance_fn(self._points[vertices])
            max_distance = max(max_distance, distances.max())
            tied = vertices[distances >= max_distance - tolerance]
            if not tied.size:
                break
            # An earlier tie can only be in the block of the first tied vertex.
            stop = int(tied.min())
        return stop, max_distance

    def _corners_between(self, start: int, stop: int) -> np.ndarray:
        vertex_slices = []
        for depth, (vertices, offsets) in enumerate(self._levels, start=1):
            inner_start = -(-start // _FAN_OUT)
            inner_stop = stop // _FAN_OUT
            if inner_start >= inner_stop or depth == len(self._levels):
                vertex_slices.append(vertices[offsets[start] : offsets[stop]])
                break
            vertex_slices.append(
                vertices[offsets[start] : offsets[inner_start * _FAN_OUT]]
            )
            vertex_slices.append(
                vertices[offsets[inner_stop * _FAN_OUT] : offsets[stop]]
            )
            start, stop = inner_start, inner_stop
        return np.concatenate(vertex_slices)


def _compute_convex_hull(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the indices of the convex hull vertices of the selected points, using Andrew's monotone chain."""
    unique_points, first_indices = np.unique(points[indices], return_index=True)
    sorted_points = list(zip(unique_points.tolist(), indices[first_indices].tolist()))
    vertices = set()
    for sweep in (sorted_points, reversed(sorted_points)):
        chain = []
        for point, index in sweep:
            while (
                len(chain) > 1
                and (
                    (chain[-1][0] - chain[-2][0]).conjugate() * (point - chain[-2][0])
                ).imag
                <= 0
            ):
                chain.pop()
            chain.append((point, index))
        vertices.update(index for _, index in chain)
    return np.array(sorted(vertices))
