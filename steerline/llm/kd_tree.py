"""Building blocks for a kd-tree whose top levels partition points into cells and whose lower levels are built per cell.

The top levels form a complete binary tree: node ``n`` has children ``2n`` and ``2n + 1`` in the next level.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PAIR_BATCH_SIZE = 1 << 18


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to a shared or per-point bounding box."""
    return (np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(axis=1)


def _split_at_median(
    points: np.ndarray, indices: np.ndarray
) -> tuple[int, list[np.ndarray]]:
    """Return the axis with the largest spread and the indices on either side of its median."""
    axis = np.ptp(points[indices], axis=0).argmax() if len(indices) else 0
    return axis, np.array_split(
        indices[np.argsort(points[indices, axis], kind="stable")], 2
    )


def iter_kd_leaves(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Recursively split ``indices`` at the median, yielding leaves of at most ``leaf_size`` points."""
    if len(indices) <= leaf_size:
        yield indices
        return
    for half in _split_at_median(points, indices)[1]:
        yield from iter_kd_leaves(points, half, leaf_size)


@dataclass(frozen=True)
class Cuts:
    """The split axis and split value of each node in the top levels of the tree, stored per level."""

    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()

    @classmethod
    def fitted(cls, sample: np.ndarray, depth: int) -> "Cuts":
        """Fit median splits to a sample of points."""
        levels, nodes = [], [np.arange(len(sample))]
        for _ in range(depth):
            axes, halves = zip(
                *(_split_at_median(sample, indices) for indices in nodes)
            )
            values = [
                sample[lower[-1], axis] if len(lower) else np.inf
                for axis, (lower, _) in zip(axes, halves)
            ]
            levels.append((np.array(axes), np.array(values)))
            nodes = [half for pair in halves for half in pair]
        return cls(tuple(levels))

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, values in self.levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] > values[nodes]
            )
        return nodes


@dataclass(frozen=True)
class Boxes:
    """The lower and upper corners of each node's bounding box, for every level below the root."""

    levels: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def around(cls, cells: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> "Boxes":
        """Build the hierarchy from the bounding boxes of non-empty cells. Empty cells are at infinite distance."""
        shape = (1 << int(cells.max()).bit_length(), lows.shape[1])
        levels = []
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        low[cells], high[cells] = lows, highs
        while len(low) > 1:
            levels.append((low, high))
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
        return cls(tuple(reversed(levels)))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a cell by greedily descending into the child with the nearer bounding box."""
        nodes = np.zeros(len(points), np.int64)
        for low, high in self.levels:
            left, right = (
                box_distances(points, low[child], high[child])
                for child in (2 * nodes, 2 * nodes + 1)
            )
            nodes = 2 * nodes + (right < left)
        return nodes

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells within each point's squared radius, flattened in point order, and the count per point."""
        batch_size = max(1, _PAIR_BATCH_SIZE >> len(self.levels))
        cells = []
        counts = np.zeros(len(points), np.int64)
        for start in range(0, len(points), batch_size):
            indices = np.arange(start, min(start + batch_size, len(points)))
            nodes = np.zeros(len(indices), np.int64)
            for low, high in self.levels:
                indices = np.repeat(indices, 2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
                in_range = (
                    box_distances(points[indices], low[nodes], high[nodes])
                    <= squared_radii[indices]
                )
                indices = indices[in_range]
                nodes = nodes[in_range]
            cells.append(nodes)
            counts += np.bincount(indices, minlength=len(points))
        return np.concatenate(cells), counts
