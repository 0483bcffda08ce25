"""A random-projection forest with best-first search using one priority queue for all trees."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees with a random direction per level and a threshold per node.

    The root of a tree is node 1 and the children of node ``k`` are ``2k`` and ``2k + 1``. Leaf IDs
    are unique across the forest and contiguous within each subtree.
    """

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> "Forest":
        """Split every node at the median projection of its distinct sample vectors."""
        width = sample.shape[1]
        n_directions = n_trees * depth
        rng = np.random.default_rng(seed)
        # Orthogonal directions are the most informative, so draw them from orthonormal bases.
        shape = -(-n_directions // width), width, min(width, n_directions)
        bases = np.linalg.qr(rng.standard_normal(shape)).Q.transpose(0, 2, 1)
        directions = bases.reshape(-1, width)[:n_directions].reshape(
            n_trees, depth, width
        )
        distinct = np.unique(sample, axis=0)
        return cls(
            directions,
            np.array(
                [_compute_split_thresholds(tree @ distinct.T) for tree in directions]
            ),
        )

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @property
    def width(self) -> int:
        return self.directions.shape[2]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in each tree."""
        trees = np.arange(len(self.directions))
        nodes = np.ones((len(vectors), len(trees)), np.int64)
        for level in range(self.depth):
            projections = vectors @ self.directions[:, level].T
            nodes = 2 * nodes + (projections > self.thresholds[trees, nodes])
        return nodes + ((trees - 1) << self.depth)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf IDs of all trees in best-first order.

        A branch's cost in the priority queue is the sum of squared distances from the query to the
        splitting hyperplanes crossed to reach it.
        """
        projections = (self.directions @ query).tolist()
        depth = self.depth
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self.thresholds.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + ((tree - 1) << depth)


def _compute_split_thresholds(projections: np.ndarray) -> np.ndarray:
    """Compute one tree's split thresholds. Empty nodes fall back to the median of their level."""
    thresholds = np.zeros(1 << len(projections))
    nodes = np.ones(projections.shape[1], np.int64)
    for level, projection in enumerate(projections if nodes.size else ()):
        thresholds[1 << level : 2 << level] = np.median(projection)
        order = np.lexsort((projection, nodes))
        node_ids, starts, counts = np.unique(
            nodes[order], return_index=True, return_counts=True
        )
        thresholds[node_ids] = projection[
            order[[starts + (counts - 1) // 2, starts + counts // 2]]
        ].mean(axis=0)
        nodes = 2 * nodes + (projection > thresholds[nodes])
    return thresholds
