"""A geometric near-neighbour access tree (GNAT; Brin, 1995) over unit vectors, using angular distance.

Each internal node has several split points, and each point is assigned to the subtree of its nearest split point. The
tree stores the minimum and maximum distance from every split point to the points in each of the node's subtrees. Given
a query's distance to the split point, that range bounds its distance to every point in the subtree. The subtree is
pruned if the bounds do not overlap any of the query's search annuli.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 8

# Number of random candidates from which split points are chosen by farthest-point sampling.
_SPLIT_CANDIDATES = 3 * FAN_OUT

# Points that are still not separated at this depth form a single leaf.
_MAX_DEPTH = 24

# Bounds are widened by this angle, which is much larger than the rounding error of arccos.
_TOLERANCE = 1e-5


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles, clipping the input to [-1, 1]."""
    return np.arccos(np.clip(cosines, -1, 1))


class _Node(NamedTuple):
    """A tree node. Leaves are indexed left to right and have no `children`; internal nodes are indexed by `number`."""

    first_leaf: int
    number: int | None = None
    splits: np.ndarray | None = None
    children: tuple = ()


class Gnat:
    """A tree that partitions `points` into leaves of at most roughly `leaf_size` points.

    The distance ranges, stored in ``low[node, split, subtree]`` and ``high[...]``, are initially empty. Call `cover` to
    extend them with points, which need not be the ones the tree was built from.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, seed: int = 0):
        self.leaf_count = self._inner_count = 0
        self._root = self._grown(
            points, leaf_size, _MAX_DEPTH, np.random.default_rng(seed)
        )
        self.low = np.full((self._inner_count, FAN_OUT, FAN_OUT), np.inf)
        self.high = -self.low

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaf_ids[rows] = node.first_leaf
            if node.children and len(rows):
                nearest = (points[rows] @ node.splits.T).argmax(axis=1)
                stack.extend(
                    (child, rows[nearest == child_id])
                    for child_id, child in enumerate(node.children)
                )
        return leaf_ids

    def cover(self, points: np.ndarray, leaf_ids: np.ndarray) -> None:
        """Extend the distance ranges to include `points`, given their `leaf_ids`."""
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node.children:
                distances = cosines_to_angles(points[rows] @ node.splits.T)
                low = self.low[node.number]
                high = self.high[node.number]
                child_ids = (
                    np.searchsorted(
                        [child.first_leaf for child in node.children],
                        leaf_ids[rows],
                        "right",
                    )
                    - 1
                )
                for child_id in np.unique(child_ids):
                    in_subtree = child_ids == child_id
                    low[:, child_id] = np.minimum(
                        low[:, child_id], distances[in_subtree].min(axis=0)
                    )
                    high[:, child_id] = np.maximum(
                        high[:, child_id], distances[in_subtree].max(axis=0)
                    )
                    stack.append((node.children[child_id], rows[in_subtree]))

    def search(
        self, centres: np.ndarray, inner: np.ndarray, outer: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf id, query indices) for each leaf that may contain a point in an annulus of those queries.

        Row i of `inner` and `outer` holds the radii of the annuli around ``centres[i]``. The caller may narrow them in
        place between yields.
        """

        def visit(node: _Node, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            if not node.children:
                yield node.first_leaf, queries
                return
            distances = cosines_to_angles(centres[queries] @ node.splits.T)[:, :, None]
            low = self.low[node.number]
            high = self.high[node.number]
            min_dist = (
                np.maximum(distances - high, low - distances).max(axis=1) - _TOLERANCE
            )
            max_dist = (distances + high).min(axis=1) + _TOLERANCE
            for child_id in np.argsort(min_dist.mean(axis=0)):
                overlaps = (min_dist[:, [child_id]] <= outer[queries]) & (
                    max_dist[:, [child_id]] >= inner[queries]
                )
                if overlaps.any():
                    yield from visit(
                        node.children[child_id], queries[overlaps.any(axis=1)]
                    )

        return visit(self._root, np.arange(len(centres)))

    def _grown(
        self,
        points: np.ndarray,
        leaf_size: int,
        max_depth: int,
        rng: np.random.Generator,
    ) -> _Node:
        first_leaf = self.leaf_count
        if len(points) > leaf_size and max_depth:
            splits = _farthest_point_sample(
                points[
                    rng.choice(
                        len(points), min(len(points), _SPLIT_CANDIDATES), replace=False
                    )
                ]
            )
            nearest = (points @ splits.T).argmax(axis=1)
            if nearest.min() < nearest.max():
                node_id, self._inner_count = self._inner_count, self._inner_count + 1
                subtrees = (
                    self._grown(points[nearest == i], leaf_size, max_depth - 1, rng)
                    for i in range(FAN_OUT)
                )
                return _Node(first_leaf, node_id, splits, tuple(subtrees))
        self.leaf_count += 1
        return _Node(first_leaf)


def _farthest_point_sample(candidates: np.ndarray) -> np.ndarray:
    """Select `FAN_OUT` points by repeatedly taking the candidate farthest from those already selected."""
    cosines, selected = candidates @ candidates.T, [0]
    while len(selected) < FAN_OUT:
        selected.append(cosines[selected].max(axis=0).argmin())
    return candidates[selected]
