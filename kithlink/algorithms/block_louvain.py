"""Single-task Louvain sweeps for :mod:`communities`, on a block with no edges to other blocks.

Random draws and sums match the join-based implementation, so both produce the same groups.
"""

from __future__ import annotations

import sys
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from kithlink.functions.hashing import hash_ids, hash_texts, hashes_to_uniform

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fraction of nodes allowed to move per sweep. If all moved, neighbours would swap groups forever.
MOVE_FRACTION = 0.8
# Gains are summed as integer multiples of this unit, making the total independent of order.
GAIN_UNIT = 1e-15


class WeightedEdges(NamedTuple):
    """A weighted edge list with each edge stored once and endpoints as indices into ``ids``."""

    ids: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    weights: np.ndarray

    def contract(
        self, groups: np.ndarray
    ) -> tuple[WeightedEdges, np.ndarray, np.ndarray]:
        """Return the contracted graph, each group's label node, and each node's group index."""
        labels, inverse = np.unique(groups, return_inverse=True)
        low, high = (
            op(inverse[self.src], inverse[self.dst]) for op in (np.minimum, np.maximum)
        )
        pairs, weights = np.unique(low << 32 | high, return_counts=True)
        return (
            WeightedEdges(self.ids[labels], pairs >> 32, pairs & 0xFFFFFFFF, weights),
            labels,
            inverse,
        )


class NodeBatch(NamedTuple):
    """A batch of nodes and all their arcs, from a network whose degrees sum to ``total``.

    Arcs run from ``nodes`` to ``others``. Both hold zero-based indices, with the batch's nodes
    first. Each batch node has a zero-weight self-loop so that its current group is a candidate.
    """

    network: str
    ids: np.ndarray
    degrees: np.ndarray
    total: float
    nodes: np.ndarray
    others: np.ndarray
    weights: np.ndarray

    def move(
        self, groups: np.ndarray, labels: np.ndarray, volumes: np.ndarray, seed: str
    ) -> tuple[np.ndarray, int]:
        """Return the batch's next groups and its total potential gain, in ``GAIN_UNIT`` units.

        ``groups`` maps every node to its group's index in ``labels`` and ``volumes``.
        """
        indices = np.arange(len(self.ids))
        total = self.total
        keys = self.nodes << 32 | groups[self.others]
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys := keys[order], prepend=-1))
        node = keys[starts] >> 32
        group = keys[starts] & 0xFFFFFFFF
        weight = np.add.reduceat(self.weights[order], starts)
        is_current = group == groups[node]
        degree = self.degrees[node]
        volume = volumes[group]
        gain = (weight - degree * ((volume - is_current * degree) / total)) / total * 2
        is_heavier = (volume > degree) | (volume == degree) & (
            labels[group] > self.ids[node]
        )
        gain[~(is_current | is_heavier)] = -np.inf
        max_gain = np.maximum.reduceat(gain, np.searchsorted(node, indices))
        best = np.flatnonzero(gain == max_gain[node])
        tie_breaker = hash_ids(labels[group[best]], hash_texts(seed))
        best = best[np.lexsort((tie_breaker, is_current[best], node[best]))]
        best = best[np.diff(node[best], append=-1) != 0]
        draws = hashes_to_uniform(hash_ids(self.ids, hash_texts(seed, self.network)))
        gain_units = ((max_gain - gain[is_current]) / GAIN_UNIT).astype(np.int64).sum()
        return np.where(draws < MOVE_FRACTION, group[best], groups[indices]), gain_units


def run_sweeps(edges: WeightedEdges, groups: np.ndarray, network: str, seed: str):
    """Yield the group assignments and total potential modularity gain after each sweep."""
    indices = np.arange(len(edges.ids))
    nodes = np.append(edges.src, edges.dst)
    neighbors = np.append(edges.dst, edges.src)
    weights = np.tile(edges.weights, 2)
    degrees = np.bincount(nodes, weights)
    weights = np.append(
        np.where(nodes == neighbors, 0, weights), np.zeros_like(indices)
    )
    nodes = np.append(nodes, indices)
    neighbors = np.append(neighbors, indices)
    order = np.argsort(nodes)
    arcs = nodes[order], neighbors[order], weights[order]
    batch = NodeBatch(network, edges.ids, degrees, degrees.sum(), *arcs)
    for sweep in count(1):
        volumes = np.bincount(groups, degrees)
        groups, gain_units = batch.move(groups, edges.ids, volumes, f"{seed} {sweep}")
        yield groups, gain_units * GAIN_UNIT
