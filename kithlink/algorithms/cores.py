"""Exact k-core decomposition."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlink.algorithms.blocks import (
    Block,
    by_longest_list,
    compute_degree_totals,
    solve_blocks,
)
from kithlink.algorithms.components import merge_connected_groups
from kithlink.algorithms.shards import Message, Shard, Shards
from kithlink.operators.adjacency import Adjacency, MessageFn
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY
from kithlink.settings import ROWS_PER_TASK
from kithlink.staging import iteration, persistent, stage, stage_with_metrics, temporary

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``support[i]`` counts neighbours whose bound exceeds i. Each mark adds a delta n where i < level.
_REMAINING_SUPPORT = """
    filter(
        transform(support, (total, i) ->
            aggregate(marks, total, (sum, mark) -> sum + if(mark.level > i, mark.n, 0))),
        (total, i) -> total > i)
"""
# How often converged networks are removed from the working set.
_STEPS_BETWEEN_PRUNING = 5
_AT_RISK_SCHEMA = "node_id long, announced long, has_fallen boolean"


def core_numbers(adjacency: Adjacency, patience: int = 32) -> DataFrame:
    """Return each node's degree and core number.

    Every node holds an upper bound k, and lowers it until at least k neighbours have a bound of k
    or more; the fixed point is the core number (Montresor et al. 2013, "Distributed k-Core
    Decomposition"). Networks whose bounds stop changing are pruned. A decrease propagates only one
    edge per step, so networks that fit in one task are first peeled locally, and every ``patience``
    steps the chains along which a decrease is certain to cascade are lowered at once.
    """
    strategies = (
        partial(fn, patience=patience) for fn in (_cores_in_shards, _cores_by_joins)
    )
    cores = by_longest_list(adjacency, *strategies)
    return adjacency.everyone.join(cores, NODE_KEY, "left").fillna(0, ["core_number"])


def _cores_in_shards(adjacency: Adjacency, patience: int) -> DataFrame:
    edges = adjacency.edges
    is_update = F.col("topic") == "news"
    with iteration(adjacency.spark) as loop, Shards(edges) as shards:

        def finalize(messages: DataFrame) -> DataFrame:
            bounds = messages.filter("topic = 'bound'")
            return loop.set_aside(
                shards.rows(bounds, _get_shard_cores, "node_id long, core_number long")
            )

        messages, n_active = shards.own("degrees", "bound"), shards.networks.n_rows
        for step in loop:
            lowered = shards.step(
                messages, _init_shard if step == 1 else _lower_shard_bounds
            )
            messages, metrics = stage_with_metrics(
                lowered, n_news=F.count_if(is_update)
            )
            if not metrics["n_news"]:
                return finalize(messages)
            if (
                2 * metrics["n_news"] <= n_active
                or n_active > 1
                and step % _STEPS_BETWEEN_PRUNING == 0
            ):
                with persistent():
                    active = Lookup(
                        messages.filter(is_update).select("network").distinct(),
                        ["network"],
                    )
                if active.n_rows < n_active:
                    finalize(active.attach(messages, "anti", stored=True))
                    messages = active.attach(messages, "semi", stored=True)
                    with persistent():
                        edges = active.attach(adjacency.edges, "semi", stored=True)
                        shards.narrow(active)
                    n_active = active.n_rows
            if step > 1 and step % patience == 0:
                at_risk = shards.rows(messages, _get_at_risk_nodes, _AT_RISK_SCHEMA)
                cascading = _find_cascading_nodes(at_risk, edges).withColumn(
                    "doomed", F.col("node_id")
                )
                messages = messages.unionByName(shards.load(cascading, "doomed"))


def _init_shard(shard: Shard) -> Iterator[Message]:
    bounds = shard["bound"]
    if shard.n_shards == 1:
        src = np.repeat(np.arange(len(bounds)), bounds)
        block = Block(shard["ids"], bounds, len(src), src, shard["neighbors"])
        bounds = _peel(block).to_numpy()
    yield from shard.keep(bound=bounds, news=[])
    yield from shard.tell(their_bound=bounds)


def _lower_shard_bounds(shard: Shard) -> Iterator[Message]:
    """Lower each bound to the largest k such that k neighbours reported a bound of at least k."""
    previous = shard["bound"]
    lengths = shard["lengths"]
    nodes = np.repeat(np.arange(len(lengths)), lengths)
    neighbor_bounds = shard["their_bound"][shard["neighbors"]]
    slack = (
        np.bincount(nodes[neighbor_bounds >= previous[nodes]], minlength=len(lengths))
        - previous
    )
    lacks_support, bounds = slack < 0, previous.copy()
    arc_mask = lacks_support[nodes]
    sizes = lengths[lacks_support]
    levels = np.sort(nodes[arc_mask] << 32 | neighbor_bounds[arc_mask]) & 0xFFFFFFFF
    support = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(levels))
    bounds[lacks_support] = np.maximum.reduceat(
        np.minimum(levels, support), np.cumsum(sizes) - sizes
    )
    if "doomed" in shard:
        bounds = np.minimum(bounds, previous - np.isin(shard["ids"], shard["doomed"]))
    if (bounds < previous).any():
        yield from shard.keep(news=[])
    yield from shard.keep(bound=bounds, announced=previous, spare=np.sign(slack))
    yield from shard.tell(their_bound=bounds)


def _get_at_risk_nodes(shard: Shard) -> pa.Table:
    slack = shard["spare"]
    nodes = {
        "node_id": shard["ids"],
        "announced": shard["announced"],
        "has_fallen": slack < 0,
    }
    return pa.table(nodes).filter(slack <= 0)


def _get_shard_cores(shard: Shard) -> pa.Table:
    return pa.table({"node_id": shard["ids"], "core_number": shard["bound"]})


def _cores_by_joins(adjacency: Adjacency, patience: int) -> DataFrame:
    """Compute core numbers from per-level support counts. Only changed nodes send messages."""
    bound = F.size("support").cast("bigint")
    has_changed = bound != F.col("announced")
    output_cols = [*NODE_KEY, bound.alias("core_number")]
    with adjacency.messaging() as send, iteration(adjacency.spark) as loop:
        state = _compute_initial_bounds(adjacency, send).selectExpr(
            *NODE_KEY,
            "degree",
            "0L as announced",
            "array_repeat(0L, int(bound)) as support",
        )
        for step in loop:
            state, metrics = stage_with_metrics(state, n_news=F.count_if(has_changed))
            if not metrics["n_news"]:
                break
            if step % patience == 0:
                state = _collapse_chains(state, adjacency)
            updates = state.filter(has_changed).select(
                *NODE_KEY, "degree", "announced", bound.alias("bound")
            )
            if step % _STEPS_BETWEEN_PRUNING == 0:
                active = Lookup(updates.select("network").distinct(), ["network"])
                loop.set_aside(
                    active.attach(state, "anti", stored=True).select(output_cols)
                )
                state = active.attach(state, "semi", stored=True)
            state = _lower_bounds(state, send(updates))
        return loop.set_aside(state.select(output_cols))


def _collapse_chains(state: DataFrame, adjacency: Adjacency) -> DataFrame:
    has_decreased = F.size("support") < F.col("announced")
    is_tight = ~has_decreased & (
        F.try_element_at("support", F.lit(-1)) == F.col("announced")
    )
    at_risk = state.filter(has_decreased | is_tight)
    at_risk = at_risk.select(*NODE_KEY, "announced", has_decreased.alias("has_fallen"))
    flagged = state.join(
        _find_cascading_nodes(at_risk, adjacency.edges), NODE_KEY, "left"
    )
    support = F.expr("slice(support, 1, size(support) - int(group is not null))")
    return stage(flagged.withColumn("support", support).drop("group"))


def _find_cascading_nodes(at_risk: DataFrame, edges: DataFrame) -> DataFrame:
    """Return zero-slack nodes linked by a chain of such nodes to one whose bound has decreased."""
    with temporary(edges.sparkSession) as outer_scope:
        at_risk = Lookup(at_risk, NODE_KEY)
        links = at_risk.attach_ends(edges).filter("src_announced = dst_announced")
        chains = merge_connected_groups(
            links, at_risk.table.selectExpr(*NODE_KEY, "node_id as `group`")
        )
        chains = stage(at_risk.attach(chains))
        affected = chains.filter("has_fallen").select("network", "group").distinct()
        cascading = Lookup(affected, affected.columns).attach(
            chains.filter("not has_fallen"), "semi"
        )
        with outer_scope():
            return stage(cascading.select(*NODE_KEY, "group"))


def _lower_bounds(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply neighbours' bound updates to the support counts and drop unsupported levels."""
    deltas = (
        updates.filter("not is_own")
        .selectExpr(*NODE_KEY, "explode(array(bound, -announced)) as signed")
        .filter("signed != 0")
        .groupBy(*NODE_KEY, F.abs("signed").alias("level"))
        .agg(F.expr("sum(if(signed > 0, 1, -1)) as n"))
        # No bound exceeds sqrt(2m) for m edges, which caps the size of each collected list.
        .groupBy(*NODE_KEY)
        .agg(F.collect_list(F.struct("level", "n")).alias("marks"))
    )
    return state.join(deltas, NODE_KEY, "left").selectExpr(
        *NODE_KEY,
        "degree",
        "bigint(size(support)) as announced",
        f"if(marks is null, support, {_REMAINING_SUPPORT}) as support",
    )


def _compute_initial_bounds(adjacency: Adjacency, send: MessageFn) -> DataFrame:
    """Return the h-index of each node's neighbour degrees, capped by its block-peeling bound."""
    edges_per_block = ROWS_PER_TASK.of(adjacency.spark)
    peeled = solve_blocks(
        adjacency, compute_degree_totals(adjacency), edges_per_block, _peel, "peeled"
    )
    levels = send(adjacency.nodes.withColumn("level", F.col("degree"))).filter(
        "not is_own"
    )
    support = F.sum("count").over(
        Window.partitionBy(*NODE_KEY).orderBy(F.desc("level"))
    )
    return (
        levels.groupBy(*NODE_KEY, "level")
        .count()
        .withColumn("bound", F.least(support, F.col("level")))
        .groupBy(*NODE_KEY)
        .agg(F.sum("count").alias("degree"), F.max("bound").alias("bound"))
        .join(peeled, NODE_KEY)
        .select(*NODE_KEY, "degree", F.least("bound", "peeled").alias("bound"))
    )


def _peel(block: Block) -> pa.Array:
    """Compute a block's core numbers by peeling, assuming external neighbours are never removed."""
    starts = np.searchsorted(block.src, np.arange(len(block.ids) + 1))
    degrees, level = block.degrees.copy(), 0
    while (degrees > level).any():
        level = degrees[degrees > level].min()
        frontier = np.flatnonzero(degrees == level)
        while len(frontier):
            sizes = starts[frontier + 1] - starts[frontier]
            arcs = np.repeat(
                starts[frontier + 1] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            neighbors = block.dst[arcs]
            affected, n_removed = np.unique(
                neighbors[degrees[neighbors] > level], return_counts=True
            )
            degrees[affected] = np.maximum(degrees[affected] - n_removed, level)
            frontier = affected[degrees[affected] == level]
    return pa.array(degrees)
