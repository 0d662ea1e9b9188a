"""PageRank and rooted (personalized) PageRank on friendship graphs."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.algorithms.blocks import (
    Block,
    dispatch_by_size,
    apply_to_small_networks,
    get_large_networks,
)
from kithlink.operators.adjacency import Adjacency, own
from kithlink.operators.graph import symmetrize_edges
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY
from kithlink.staging import iteration, stage, stage_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative floating-point error allowed when summing a node's incoming contributions.
_SUMMATION_ERROR = 1e-11
_STEPS_PER_STAGING = 4


def pagerank(
    adjacency: Adjacency, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's PageRank within its network, to a relative error of ``tolerance``.

    A node's mass is ``1 - damping`` plus the damped contributions of its neighbours, and its score
    is that mass divided by the network total. If every residual is at most ``tolerance`` times the
    base mass, the relative error of every mass is at most ``tolerance``. On an undirected graph,
    Chebyshev acceleration converges in a third of the steps of plain power iteration.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must lie from 0 to under 1, and the tolerance above 0"
        )
    base = 1.0 - damping
    # The exact masses average 1 over non-isolated nodes.
    total = F.sum(F.when(F.col("degree") > 0, 1.0).otherwise(base)).alias("total")
    network_totals = Lookup(
        adjacency.everyone.groupBy("network").agg(total), ["network"]
    )

    # Small networks are solved within a task, but run as many rounds as the slowest network needs.
    def count_rounds(_: str, block: Block) -> pa.Table:
        return pa.table({"n": [_masses_in_block(block, damping, tolerance, 0)[1]]})

    def compute_masses(_: str, block: Block) -> pa.Table:
        block_masses, _ = _masses_in_block(block, damping, tolerance, n_rounds)
        return pa.table({"node_id": block.ids, "balanced": block_masses})

    n_rounds = (
        apply_to_small_networks(adjacency, count_rounds, "n long")
        .agg(F.max("n"))
        .first()[0]
        or 0
    )
    if large_networks := get_large_networks(adjacency):
        large_masses, n_rounds = _masses_by_joins(
            large_networks, damping, tolerance, n_rounds
        )
    masses = apply_to_small_networks(
        adjacency, compute_masses, "node_id long, balanced double"
    )
    masses = masses.unionByName(large_masses) if large_networks else masses
    masses = adjacency.everyone.join(masses, NODE_KEY, "left")
    score = F.coalesce("balanced", F.lit(base)) / F.col("total")
    return network_totals.attach(masses).select(*NODE_KEY, score.alias("score"))


def _masses_in_block(
    block: Block, damping: float, tolerance: float, min_rounds: int
) -> tuple[np.ndarray, int]:
    """Return the converged masses and the number of rounds run, at least ``min_rounds``."""
    base = 1.0 - damping
    weights = _chebyshev_weights(damping)
    mass = prev_mass = base + damping * block.degrees / block.degrees.mean()
    for n_rounds in count(1):
        for weight in islice(weights, _STEPS_PER_STAGING):
            new_mass = base + damping * np.bincount(
                block.src, (mass / block.degrees)[block.dst]
            )
            mass, prev_mass = prev_mass + weight * (new_mass - prev_mass), mass
        residual = np.max(abs(new_mass - prev_mass) - _SUMMATION_ERROR * abs(new_mass))
        if n_rounds >= min_rounds and residual <= tolerance * base:
            return new_mass, n_rounds


def _masses_by_joins(
    adjacency: Adjacency, damping: float, tolerance: float, min_rounds: int
) -> tuple[DataFrame, int]:
    base = 1.0 - damping
    mean_degree = F.avg("degree").alias("mean_degree")
    networks = Lookup(adjacency.nodes.groupBy("network").agg(mean_degree), ["network"])
    initial = f"{base}d + {damping}d * degree / mean_degree"
    state = networks.attach(adjacency.nodes).selectExpr(
        "*", f"{initial} mass", f"{initial} earlier"
    )
    carried_cols = [own(name) for name in ("degree", "mass", "earlier")]
    new_mass = F.expr(
        f"{base}d + {damping}d * sum(if(is_own, 0, mass / degree)) as balanced"
    )
    residual = F.expr(
        f"max(abs(balanced - earlier) - {_SUMMATION_ERROR} * abs(balanced))"
    )

    weights = _chebyshev_weights(damping)
    with adjacency.messaging() as send, iteration(adjacency.spark) as loop:
        for n_rounds in loop:
            for weight in islice(weights, _STEPS_PER_STAGING):
                grouped = send(
                    state.select(*NODE_KEY, "degree", "mass", "earlier")
                ).groupBy(*NODE_KEY)
                extrapolated = f"earlier + {weight}d * (balanced - earlier) as mass"
                state = grouped.agg(*carried_cols, new_mass).selectExpr(
                    *NODE_KEY, "degree", extrapolated, "mass as earlier", "balanced"
                )
            state, metrics = stage_with_metrics(state, gap=residual)
            if n_rounds >= min_rounds and (metrics["gap"] or 0.0) <= tolerance * base:
                break
        return loop.set_aside(state.select(*NODE_KEY, "balanced")), n_rounds


def rooted_pagerank(
    adjacency: Adjacency,
    roots: DataFrame | None = None,
    steps: int = 20,
    restart: float = 0.15,
) -> DataFrame:
    """Compute the distribution of a random walk with restart at a root after ``steps`` steps.

    ``roots`` holds one non-isolated ``root_id`` per network and defaults to the highest-degree
    node. Nodes other than the root and its neighbours are marked ``is_candidate``.
    """
    by_joins = partial(_walk_by_joins, roots=roots, steps=steps, restart=restart)
    if roots is not None:
        return by_joins(adjacency)
    schema = "node_id long, root_id long, score double, is_candidate boolean"
    return dispatch_by_size(
        adjacency, lambda _, b: _walk_in_block(b, steps, restart), by_joins, schema
    )


def _walk_in_block(block: Block, steps: int, restart: float) -> pa.Table:
    root = block.degrees.argmax()
    is_reached = is_root = np.arange(len(block.ids)) == root
    scores = is_root.astype(float)

    def sum_neighbors(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.src, values[block.dst])

    for _ in range(steps):
        scores = (1 - restart) * sum_neighbors(
            scores / block.degrees
        ) + restart * is_root
        is_reached = is_reached | (sum_neighbors(is_reached) > 0)
    columns = {
        "node_id": block.ids,
        "root_id": np.full_like(block.ids, block.ids[root]),
    }
    columns |= {
        "score": scores,
        "is_candidate": ~is_root & (sum_neighbors(is_root) == 0),
    }
    return pa.table(columns).filter(is_reached)


def _walk_by_joins(
    adjacency: Adjacency, roots: DataFrame | None, steps: int, restart: float
) -> DataFrame:
    if roots is None:
        max_degree_node = F.min(F.struct(-F.col("degree"), "node_id"))["node_id"]
        roots = adjacency.nodes.groupBy("network").agg(max_degree_node.alias("root_id"))
    root_lookup = Lookup(roots, ["network"])
    initial_scores = root_lookup.table.selectExpr(
        "network", "root_id as node_id", "1d as score"
    )
    state = adjacency.nodes.join(initial_scores, NODE_KEY)
    restarts = f"if(node_id = root_id, {restart}d, 0) as restarts"
    nodes = stage(
        root_lookup.attach(adjacency.nodes).selectExpr(*NODE_KEY, "degree", restarts)
    )
    inflow = F.expr(f"(1 - {restart}d) * sum(if(is_own, 0, score / degree)) as inflow")

    with adjacency.messaging() as send, iteration(adjacency.spark) as loop:
        for completed_steps, _ in zip(range(0, steps, _STEPS_PER_STAGING), loop):
            state = stage(state) if completed_steps else state
            for _ in range(min(_STEPS_PER_STAGING, steps - completed_steps)):
                reached = (
                    send(state)
                    .groupBy(*NODE_KEY)
                    .agg(inflow)
                    .join(nodes, NODE_KEY, "left")
                )
                state = reached.selectExpr(
                    *NODE_KEY, "degree", "inflow + restarts as score"
                )
        state = loop.set_aside(state)

    root_neighbors = root_lookup.attach(symmetrize_edges(adjacency.edges)).filter(
        "neighbor = root_id"
    )
    return (
        root_lookup.attach(state)
        .join(root_neighbors.select(*NODE_KEY, "neighbor"), NODE_KEY, "left")
        .selectExpr(
            *NODE_KEY,
            "root_id",
            "score",
            "neighbor is null and node_id != root_id as is_candidate",
        )
    )


def _chebyshev_weights(radius: float) -> Iterator[float]:
    """Yield extrapolation weights for an iteration with real eigenvalues in [-radius, radius]."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - radius * radius * weight / 4)
        yield weight
