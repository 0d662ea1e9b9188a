"""Louvain sweeps of :mod:`communities` for networks that span multiple shards.

Each sweep takes three shuffles. A group's volume is aggregated in the shard that owns the node
whose id labels the group, then sent back. Nodes then send their group and its volume to their
neighbours, and move. Random draws and sums match the other implementations, so the groups do too.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.algorithms.block_louvain import GAIN_UNIT, NodeBatch
from kithlink.algorithms.shards import Message, Shard, Shards
from kithlink.schema import PAIR_KEY
from kithlink.staging import iteration, stage, stage_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ASSIGNMENT_SCHEMA = "node_id long, group long, first_offered double"


def optimize_modularity(
    shards: Shards,
    initial_groups: DataFrame | None,
    has_faded: Callable[[np.ndarray], bool],
    seed: str,
    weighted: bool = True,
) -> DataFrame:
    """Assign each node a ``group`` by Louvain sweeps from ``initial_groups`` or from singletons.

    A network has converged when ``has_faded`` is true for its per-sweep candidate gains.
    """
    messages = (
        shards.own("ids", "group")
        if initial_groups is None
        else shards.load(initial_groups, "group")
    )
    is_partial_volume = F.col("topic").isin("names", "shares")
    with iteration(messages.sparkSession) as loop:
        messages = stage(
            shards.step(
                messages, partial(_init_shard, weighted=weighted), with_lists=False
            )
        )
        for sweep in loop:
            volumes = shards.step(
                messages.filter(is_partial_volume), _aggregate_volumes, with_lists=False
            )
            send_assignments = partial(_send_assignments, has_faded=has_faded)
            assignments = shards.step(
                messages.filter(~is_partial_volume).union(volumes),
                send_assignments,
                with_lists=False,
            )
            moved = shards.step(
                assignments,
                partial(_move_nodes, seed=f"{seed} {sweep}", weighted=weighted),
            )
            messages, metrics = stage_with_metrics(
                moved, n_open=F.count_if(is_partial_volume)
            )
            if not metrics["n_open"]:
                return loop.set_aside(
                    shards.rows(messages, _members, ASSIGNMENT_SCHEMA)
                )


def contract(shards: Shards, assignments: DataFrame) -> DataFrame:
    """Contract groups into nodes, using the edge counts between and within groups as weights."""

    def send_groups(shard: Shard) -> list[Message]:
        return [
            *shard.keep(group=shard["group"]),
            *shard.tell(their_group=shard["group"]),
        ]

    messages = shards.step(
        shards.load(assignments, "group"), send_groups, with_lists=False
    )
    arcs = shards.rows(
        messages, _count_group_arcs, "src long, dst long, n long", with_lists=True
    )
    return arcs.groupBy(*PAIR_KEY).agg(
        F.expr("sum(n) div if(src = dst, 2, 1) as weight")
    )


def _init_shard(shard: Shard, weighted: bool) -> Iterator[Message]:
    yield from shard.keep(offers=[])
    yield from _send_partial_volumes(
        shard, shard["group"], shard["degrees" if weighted else "lengths"]
    )


def _send_partial_volumes(
    shard: Shard, groups: np.ndarray, degrees: np.ndarray
) -> Iterator[Message]:
    """Send this shard's partial sums of each group's volume and of the network's volume."""
    group_ids, inverse = np.unique(groups, return_inverse=True)
    partial_volumes = np.bincount(inverse, degrees)
    owner_shards = shard.homes(group_ids)
    yield from shard.keep(group=groups)
    for receiver in range(shard.n_shards):
        yield receiver, "names", group_ids[owner_shards == receiver]
        yield receiver, "shares", partial_volumes[owner_shards == receiver]
        yield receiver, "total", [degrees.sum()]


def _aggregate_volumes(shard: Shard) -> Iterator[Message]:
    group_ids, inverse = np.unique(shard["names"], return_inverse=True)
    volumes = np.bincount(inverse, shard["shares"])
    for sender, requested_ids in shard.by_sender("names").items():
        yield sender, "volumes", volumes[np.searchsorted(group_ids, requested_ids)]


def _send_assignments(
    shard: Shard, has_faded: Callable[[np.ndarray], bool]
) -> Iterator[Message]:
    groups, gains = shard["group"], shard["offers"]
    if "offer" in shard:
        gains = np.append(gains, shard["offer"].sum())
    yield from shard.keep(group=groups, offers=gains)
    if len(gains) and has_faded(gains * GAIN_UNIT):
        return
    group_ids, inverse = np.unique(groups, return_inverse=True)
    volumes = np.empty_like(group_ids)
    volumes[np.argsort(shard.homes(group_ids), kind="stable")] = shard["volumes"]
    yield from shard.keep(volume=volumes[inverse], total=shard["total"])
    yield from shard.tell(their_group=groups, their_volume=volumes[inverse])


def _move_nodes(shard: Shard, seed: str, weighted: bool) -> Iterator[Message]:
    yield from shard.keep(offers=shard["offers"])
    if "volume" not in shard:
        yield from shard.keep(group=shard["group"])
        return
    ids = shard["ids"]
    lengths = shard["lengths"]
    neighbors = shard["neighbors"]
    encoded = pa.array(
        np.append(shard["group"], shard["their_group"])
    ).dictionary_encode()
    group_ids = encoded.dictionary.to_numpy()
    groups = encoded.indices.to_numpy()
    volumes = np.empty(len(group_ids))
    local_indices = np.arange(len(ids))
    volumes[groups] = np.append(shard["volume"], shard["their_volume"])
    batch = NodeBatch(
        shard.network,
        ids,
        (shard["degrees"] if weighted else lengths).astype(float),
        float(shard["total"].sum()),
        np.append(np.repeat(local_indices, lengths), local_indices),
        np.append(neighbors + len(ids), local_indices),
        np.append(
            shard["weights"] if weighted else np.ones_like(neighbors),
            np.zeros_like(local_indices),
        ),
    )
    groups, gain = batch.move(groups, group_ids, volumes, seed)
    yield from _send_partial_volumes(shard, group_ids[groups], batch.degrees)
    yield from ((receiver, "offer", [gain]) for receiver in range(shard.n_shards))


def _members(shard: Shard) -> pa.Table:
    first_gain = np.full(len(shard["ids"]), shard["offers"][0] * GAIN_UNIT)
    return pa.table(
        {"node_id": shard["ids"], "group": shard["group"], "first_offered": first_gain}
    )


def _count_group_arcs(shard: Shard) -> pa.Table:
    """Count the arcs from each group to itself and to each group with a higher id."""
    lengths = shard["lengths"]
    group_ids, groups = np.unique(
        np.append(shard["group"], shard["their_group"]), return_inverse=True
    )
    src = np.repeat(groups[: len(lengths)], lengths)
    dst = groups[shard["neighbors"] + len(lengths)]
    pairs, counts = np.unique((src << 32 | dst)[src <= dst], return_counts=True)
    return pa.table(
        {
            "src": group_ids[pairs >> 32],
            "dst": group_ids[pairs & 0xFFFFFFFF],
            "n": counts,
        }
    )
