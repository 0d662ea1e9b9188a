"""Array-backed adjacency lists for a bounded batch of one network. Runs inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edge traversals per slice, sized to fit in the CPU cache.
_MAX_SLICE_COST = 1 << 18


class AdjacencyLists:
    """Adjacency lists in CSR format. Nodes are indexed from 0 in the order of ``ids``.

    All unknown ids map to one extra sentinel index, which has no neighbours.
    """

    def __init__(self, ids: pa.Array, nodes: np.ndarray, neighbors: np.ndarray):
        arcs = np.sort(nodes << 32 | neighbors)
        self.ids = ids
        self._arcs = arcs[np.diff(arcs, prepend=-1) != 0]
        self._members = self._arcs & 0xFFFFFFFF
        self._starts = np.searchsorted(self._arcs, np.arange(len(ids) + 2) << 32)
        self._arcs = np.append(self._arcs, np.iinfo(np.int64).max)
        self.lengths = np.diff(self._starts)

    @classmethod
    def of(cls, lists: pa.Table) -> AdjacencyLists:
        """Build from rows containing a ``node_id`` and all or some of its ``neighbors``."""
        nodes = lists["node_id"]
        neighbors = pc.list_flatten(lists["neighbors"])
        ids = (
            pa.chunked_array([*nodes.chunks, *neighbors.chunks], nodes.type)
            .unique()
            .sort()
        )
        lengths = pc.list_value_length(lists["neighbors"]).to_numpy()
        return cls(
            ids,
            np.repeat(_encode_ids(nodes, ids), lengths),
            _encode_ids(neighbors, ids),
        )

    @classmethod
    def of_edges(cls, edges: pa.Table) -> AdjacencyLists:
        """Build from undirected edges with ``src`` and ``dst`` columns."""
        src, dst = edges["src"], edges["dst"]
        endpoints = pa.chunked_array([*src.chunks, *dst.chunks], src.type)
        ids = endpoints.unique().sort()
        nodes = _encode_ids(endpoints, ids)
        return cls(ids, nodes, np.roll(nodes, len(edges)))

    def ends(self, pairs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _encode_ids(pairs["src"], self.ids), _encode_ids(pairs["dst"], self.ids)

    def has(self, nodes: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        arcs = nodes << 32 | neighbors
        return self._arcs[np.searchsorted(self._arcs, arcs)] == arcs

    def step(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand one hop, returning parallel arrays of indices into ``nodes`` and neighbours."""
        node_idx, neighbor_idx = expand_ranges(self._starts[nodes], self.lengths[nodes])
        return node_idx, self._members[neighbor_idx]

    def walk_lengths(self) -> np.ndarray:
        """Return the sum of neighbour degrees for each node."""
        return np.diff(
            np.append(0, np.cumsum(self.lengths[self._members]))[self._starts]
        )

    def shared(
        self, src: np.ndarray, dst: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the common neighbour counts and flattened neighbours for each slice of pairs."""
        src_is_shorter = self.lengths[src] <= self.lengths[dst]
        shorter = np.where(src_is_shorter, src, dst)
        longer = np.where(src_is_shorter, dst, src)
        for chunk in slice_by_cost(self.lengths[shorter]):
            pair_idx, neighbors = self.step(shorter[chunk])
            mask = self.has(longer[chunk][pair_idx], neighbors)
            yield np.bincount(
                pair_idx[mask], minlength=chunk.stop - chunk.start
            ), neighbors[mask]

    def n_shared(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the number of common neighbours for each pair."""
        return np.concatenate([counts for counts, _ in self.shared(src, dst)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def slice_by_cost(costs: np.ndarray) -> list[slice]:
    """Return one or more consecutive slices, each of bounded cost excluding its last item."""
    splits = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // _MAX_SLICE_COST)) + 1
    return [
        slice(start, stop) for start, stop in zip([0, *splits], [*splits, len(costs)])
    ]


def intersect(pairs: pa.Table, lists: AdjacencyLists, with_ids: bool) -> pa.Table:
    """Add ``is_edge`` and either ``n_shared`` or, if ``with_ids``, the ``shared`` neighbour ids.

    Pairs are dropped unless both endpoints have a non-empty adjacency list.
    """
    src, dst = lists.ends(pairs)
    # Sort by the higher-degree endpoint to improve the cache locality of lookups.
    row_idx = np.argsort(np.where(lists.lengths[src] <= lists.lengths[dst], dst, src))
    row_idx = row_idx[
        (lists.lengths[src[row_idx]] > 0) & (lists.lengths[dst[row_idx]] > 0)
    ]
    src, dst = src[row_idx], dst[row_idx]
    pairs = pairs.take(row_idx).append_column("is_edge", pa.array(lists.has(src, dst)))
    if not with_ids:
        counts = np.concatenate([counts for counts, _ in lists.shared(src, dst)])
        return pairs.append_column("n_shared", pa.array(counts))
    counts, common = map(np.concatenate, zip(*lists.shared(src, dst)))
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pairs.append_column(
        "shared", pa.ListArray.from_arrays(offsets, lists.ids.take(common))
    )


def count_wedges(lists: pa.Table) -> Iterator[tuple[dict, dict, np.ndarray]]:
    """Yield both endpoints' fields and wedge counts for pairs that co-occur in a list, in slices.

    Each row's ``people`` must be sorted by ``node_id``. A pair is counted only if the ``batch`` of
    its lower-id endpoint matches that of the input rows.
    """
    entries = pa.Table.from_struct_array(pc.list_flatten(lists["people"]))
    fields = {name: entries[name].to_numpy() for name in entries.column_names}
    in_batch_idx = np.flatnonzero(fields.pop("batch") == lists["batch"][0].as_py())
    ids = entries["node_id"].unique().sort()
    nodes = _encode_ids(entries["node_id"], ids)
    entry_by_node = np.empty(len(ids), np.int64)
    entry_by_node[nodes] = np.arange(len(nodes))
    fields = {name: values[entry_by_node] for name, values in fields.items()}
    lengths = pc.list_value_length(lists["people"]).to_numpy()
    n_following = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(nodes)) - 1
    inverted_index = AdjacencyLists(ids, nodes[in_batch_idx], in_batch_idx)
    costs = np.bincount(nodes[in_batch_idx], n_following[in_batch_idx]).astype(np.int64)
    for chunk in slice_by_cost(costs):
        _, src_pos = inverted_index.step(np.arange(chunk.start, chunk.stop))
        range_idx, dst_pos = expand_ranges(src_pos + 1, n_following[src_pos])
        pairs, counts = np.unique(
            nodes[src_pos][range_idx] << 32 | nodes[dst_pos], return_counts=True
        )
        endpoints = pairs >> 32, pairs & 0xFFFFFFFF
        yield *(
            {name: values[idx] for name, values in fields.items()} for idx in endpoints
        ), counts


def _encode_ids(node_ids: pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    return pc.index_in(node_ids, ids).fill_null(len(ids)).to_numpy().astype(np.int64)
