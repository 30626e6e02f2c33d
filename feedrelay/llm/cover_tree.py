"""Cover trees for searches by inner product.

One more coordinate gives all points the same norm, so that the points with the
greatest inner product with a query are also the nearest to it. The nodes of each level cover
their points with balls of a smaller radius than the level above. A ball's radius bounds
the inner products of all its points, from above and from below.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: By how much radii shrink from level to level, and points that aren't divided further.
BASE, LEAF = 1.2, 64


@dataclass(frozen=True)
class Level:
    """Nodes of one level: the node above, the ball, and for leaves their places among the tree's ``order``."""

    above: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def leaf(self) -> np.ndarray:
        return self.start >= 0


class CoverTree:
    """A tree over the rows of ``points``, whole numbers."""

    def __init__(self, points: np.ndarray):
        self.exact, self.points = points, points.astype(np.float64)
        norms = (self.points**2).sum(axis=1)
        self.norm = norms.max()
        lifted = np.column_stack([self.points, np.sqrt(self.norm - norms)])
        self.largest = int(np.abs(points).max(initial=0))
        self.levels: list[Level] = []
        order: list[np.ndarray] = []
        placed = 0
        away = np.linalg.norm(lifted - lifted[0], axis=1)
        groups = [(0, 0, float(away.max()), np.arange(len(points)))]
        while groups:
            rows, below = [], []
            for number, (above, center, radius, members) in enumerate(groups):
                if len(members) <= LEAF or radius == 0:
                    order.append(members)
                    rows.append((above, center, radius, placed, placed + len(members)))
                    placed += len(members)
                    continue
                rows.append((above, center, radius, -1, -1))
                while len(members):
                    away = np.linalg.norm(lifted[members] - lifted[members[0]], axis=1)
                    inside = away <= radius / BASE
                    below.append((number, int(members[0]), float(away[inside].max()), members[inside]))
                    members = members[~inside]
            columns = np.array(rows).T
            self.levels.append(Level(*(columns[i] if i == 2 else columns[i].astype(np.int64) for i in range(5))))
            groups = below
        self.order = np.concatenate(order)

    def products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products of some points with a query."""
        if self.largest * int(np.abs(query).max(initial=0)) * len(query) < 1 << 53:
            return (self.points[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.exact[rows] @ query

    def leaves(self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of leaves, and for each query (row) the most that a product with a leaf's points can be.

        The bound is -inf where all products lie outside the query's windows: from
        ``lows`` to ``highs``, a row of windows for each query.
        """
        wide = queries.astype(np.float64)
        size = (wide**2).sum(axis=1)[:, None]
        slack = 1 + 1e-9 * (size + self.norm)
        most = np.full((len(queries), 1), np.inf)
        starts, ends, bounds = [], [], []
        for level in self.levels:
            open_nodes = np.flatnonzero((most > -np.inf).any(axis=0)[level.above])
            radius, above = level.radius[open_nodes], most[:, level.above[open_nodes]]
            product = wide @ self.points[level.center[open_nodes]].T
            away = np.sqrt(np.maximum(size + self.norm - 2 * product, 0))
            reach = np.sqrt(size) * radius
            upper = np.minimum(product + reach, (size + self.norm - np.maximum(away - radius, 0) ** 2) / 2) + slack
            lower = np.maximum(product - reach, (size + self.norm - (away + radius) ** 2) / 2) - slack
            upper = np.minimum(upper, above)
            wanted = np.zeros(upper.shape, dtype=bool)
            for low, high in zip(lows.T, highs.T):
                wanted |= (upper >= low[:, None]) & (lower <= high[:, None])
            most = np.full((len(queries), len(level.above)), -np.inf)
            most[:, open_nodes] = np.where(wanted, upper, -np.inf)
            reached = open_nodes[level.leaf[open_nodes]]
            starts.append(level.start[reached])
            ends.append(level.end[reached])
            bounds.append(most[:, reached])
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(bounds, axis=1)
