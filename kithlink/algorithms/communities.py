"""Modularity-based community detection with the Louvain method (Blondel et al. 2008) on Spark.

Nodes move to the neighbouring group with the highest modularity gain. Each group is then contracted
to one node, these nodes move in the same way, and the two phases alternate. Every sweep covers all
edges of the unconverged networks, so a network's size only affects the number of tasks. A network
that fits in one task runs its sweeps there, with no shuffles between them. Larger graphs stay in
shards that exchange group assignments. Networks with an adjacency list too large for one task fall
back to joins.

Nodes move simultaneously, which on its own produces poor initial groups. To counter this, the
initial phase weights edges by their number of common neighbours, and a node never joins a group
whose volume is less than its own degree.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.algorithms import shard_louvain
from kithlink.algorithms.block_louvain import (
    GAIN_UNIT,
    MOVE_FRACTION,
    WeightedEdges,
    run_sweeps,
)
from kithlink.algorithms.blocks import Block, by_longest_list, dispatch_by_size
from kithlink.algorithms.components import label_groups
from kithlink.algorithms.shards import Shards
from kithlink.background import run_concurrently
from kithlink.functions.hashing import uniform
from kithlink.functions.numbers import n_pairs
from kithlink.operators.adjacency import Adjacency
from kithlink.operators.attributes import attribute_partition
from kithlink.operators.graph import (
    symmetrize_edges,
    edge_endpoints,
    canonical_pair,
    drop_self_loops,
)
from kithlink.operators.list_arrays import AdjacencyLists
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY, PAIR_KEY
from kithlink.settings import num_tasks_for_rows
from kithlink.staging import IterationStager, iteration, stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight added per common neighbour to an edge's base weight of 1 during the initial phase.
_CLOSENESS = 4
# Relative tolerances for the initial, merge and refinement phases. A phase stops once a sweep's
# potential gain drops to this fraction of the first sweep's, as further sweeps are not worthwhile.
_FORMING, _MERGING, _REFINING = 0.1, 0.03, 0.3
# The gain threshold grows by this factor per sweep or round, so that every network terminates.
_IMPATIENCE = 1.15


def detect_communities(
    adjacency: Adjacency, min_gain: float = 0.0001, seed: int = 21
) -> DataFrame:
    """Return each node's community, labelled by its lowest node id, and the community's size.

    A network converges when merging its groups would raise its modularity by at most roughly
    ``min_gain``, so its result is independent of other networks. Groups grow only along edges and
    never span two connected components.
    """
    in_block, in_shards, by_joins = (
        partial(strategy, min_gain=min_gain, seed=seed)
        for strategy in (_cluster_in_block, _cluster_in_shards, _cluster_by_joins)
    )
    distributed = partial(by_longest_list, in_shards=in_shards, by_joins=by_joins)
    assignments = dispatch_by_size(
        adjacency, in_block, distributed, "node_id long, group long"
    )
    all_nodes = adjacency.everyone.join(assignments, NODE_KEY, "left")
    members = all_nodes.withColumn("group", F.coalesce("group", "node_id"))
    return label_groups(members, "community_id", "community_size")


def _has_converged(offers: Sequence[float], fading: float, min_gain: float) -> bool:
    return offers[-1] <= max(min_gain, fading * offers[0]) * _IMPATIENCE ** (
        len(offers) - 1
    )


def _optimize_locally(
    network: str,
    min_gain: float,
    links: WeightedEdges,
    start: np.ndarray | None,
    fading: float,
    seed: str,
) -> tuple[np.ndarray, float]:
    start = np.arange(len(links.ids)) if start is None else start
    gains = []
    for groups, gain in run_sweeps(links, start, network, seed):
        gains.append(gain)
        if _has_converged(gains, fading, min_gain):
            return groups, gains[0]


def _cluster_in_block(
    network: str, block: Block, min_gain: float, seed: int
) -> pa.Table:
    optimize = partial(_optimize_locally, network, min_gain)
    src, dst = (end[block.src < block.dst] for end in (block.src, block.dst))
    lists = AdjacencyLists(pa.array(block.ids), block.src, block.dst)
    n_shared = np.concatenate([counts for counts, _ in lists.shared(src, dst)])
    edges = WeightedEdges(block.ids, src, dst, np.ones_like(src))
    groups, _ = optimize(
        edges._replace(weights=1 + _CLOSENESS * n_shared), None, _FORMING, f"{seed}"
    )
    for round_num in count(1):
        contracted, labels, group_indices = edges.contract(groups)
        merged, initial_gain = optimize(
            contracted, None, _MERGING, f"{seed} {round_num}"
        )
        groups = labels[merged[group_indices]]
        if initial_gain <= min_gain * _IMPATIENCE ** (round_num - 1):
            return pa.table({"node_id": block.ids, "group": block.ids[groups]})
        groups, _ = optimize(edges, groups, _REFINING, f"{seed} {-round_num}")


def _cluster_in_shards(adjacency: Adjacency, min_gain: float, seed: int) -> DataFrame:
    def stop_rule(fading: float) -> Callable[[Sequence[float]], bool]:
        return partial(_has_converged, fading=fading, min_gain=min_gain)

    def merge(members: Lookup, seed: str) -> DataFrame:
        links = stage(shard_louvain.contract(shards, members.table))
        contracted = Shards(links)
        if contracted.networks.measures["most"] == 1:
            return _merge_locally(
                links, contracted.networks.measures["n_edges"], min_gain, seed
            )
        with contracted:
            return shard_louvain.optimize_modularity(
                contracted, None, stop_rule(_MERGING), seed
            )

    def refine(members: DataFrame, networks: Lookup, seed: str) -> DataFrame:
        start = networks.attach(members, "semi")
        return shard_louvain.optimize_modularity(
            shards, start, stop_rule(_REFINING), seed, weighted=False
        )

    with iteration(adjacency.spark) as loop, Shards(
        stage(_weight_edges(adjacency))
    ) as shards:
        assignments = shard_louvain.optimize_modularity(
            shards, None, stop_rule(_FORMING), f"{seed}"
        )
        return _merge_and_refine(loop, assignments, merge, refine, min_gain, seed)


def _merge_locally(
    links: DataFrame, n_links: int, min_gain: float, seed: str
) -> DataFrame:
    """Run the merge phase on contracted graphs that each fit in a single task."""

    def merge_network(edges: pa.Table) -> pa.Table:
        endpoints = [edges[end].to_numpy() for end in ("src", "dst")]
        network = edges["network"][0]
        ids, endpoints = np.unique(np.concatenate(endpoints), return_inverse=True)
        graph = WeightedEdges(ids, *np.split(endpoints, 2), edges["weight"].to_numpy())
        groups, initial_gain = _optimize_locally(
            network.as_py(), min_gain, graph, None, _MERGING, seed
        )
        columns = [
            pa.repeat(network, len(ids)),
            ids,
            ids[groups],
            np.full(len(ids), initial_gain),
        ]
        return pa.table(columns, [*NODE_KEY, "group", "first_offered"])

    partitioned = links.repartition(
        num_tasks_for_rows(links.sparkSession, 2 * n_links), "network"
    )
    schema = f"network string, {shard_louvain.ASSIGNMENT_SCHEMA}"
    return stage(
        partitioned.groupBy("network").applyInArrow(
            lambda table: merge_network(table), schema
        )
    )


def _cluster_by_joins(adjacency: Adjacency, min_gain: float, seed: int) -> DataFrame:
    edges = adjacency.edges

    def merge(members: Lookup, seed: str) -> DataFrame:
        return _settle(_contract_graph(edges, members), None, _MERGING, min_gain, seed)

    def refine(members: DataFrame, networks: Lookup, seed: str) -> DataFrame:
        nonlocal edges
        edges = networks.attach(adjacency.edges, "semi", stored=True)
        return _settle(
            edges.withColumn("weight", F.lit(1)), members, _REFINING, min_gain, seed
        )

    with iteration(adjacency.spark) as loop:
        assignments = _settle(
            _weight_edges(adjacency), None, _FORMING, min_gain, f"{seed}"
        )
        return _merge_and_refine(loop, assignments, merge, refine, min_gain, seed)


def _weight_edges(adjacency: Adjacency) -> DataFrame:
    weight = 1 + _CLOSENESS * F.col("n_shared")
    return adjacency.count_shared(adjacency.edges).select(
        *PAIR_KEY, weight.alias("weight")
    )


def _merge_and_refine(
    loop: IterationStager,
    assignments: DataFrame,
    merge: Callable[[Lookup, str], DataFrame],
    refine: Callable[[DataFrame, Lookup, str], DataFrame],
    min_gain: float,
    seed: int,
) -> DataFrame:
    """Alternately merge and refine the initial groups until every network has converged."""
    for round_num in loop:
        members = Lookup(assignments.select(*NODE_KEY, "group"), NODE_KEY)
        merged = merge(members, f"{seed} {round_num}")
        merge_map = Lookup(merged.select(*NODE_KEY, "group"), NODE_KEY)
        parts = members.table.withColumnRenamed("group", "part")
        assignments = merge_map.attach(
            parts, rename={"node_id": "part"}, stored=True
        ).drop("part")
        active = merged.filter(
            F.col("first_offered") > min_gain * _IMPATIENCE ** (round_num - 1)
        )
        active = Lookup(active.select("network").distinct(), ["network"])
        if not active.n_rows:
            return loop.set_aside(assignments)
        loop.set_aside(active.attach(assignments, "anti"))
        assignments = refine(assignments, active, f"{seed} {-round_num}")


def modularity(adjacency: Adjacency, communities: DataFrame) -> DataFrame:
    """Return each network's edge count, number of communities with edges, and modularity."""
    members = Lookup(communities.select(*NODE_KEY, "community_id"), NODE_KEY)
    pairs = members.attach_ends(adjacency.edges).selectExpr(
        "network", "src_community_id as src", "dst_community_id as dst"
    )
    volume = F.col("volume").cast("double")
    expected_fraction = F.sum(volume * volume) / (F.sum(volume) * F.sum(volume))
    return (
        edge_endpoints(pairs, F.expr("src = dst as is_inside"))
        .groupBy(*NODE_KEY)
        .agg(F.count("*").alias("volume"), F.count_if("is_inside").alias("inside"))
        .groupBy("network")
        .agg(
            F.shiftright(F.sum("volume"), 1).alias("n_edges"),
            F.count("*").alias("n_communities"),
            (F.sum("inside") / F.sum(volume) - expected_fraction).alias("modularity"),
        )
    )


def compute_attribute_agreement(communities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Measure the agreement between each attribute and each network's communities.

    Among the ``n_pairs`` node pairs with known values, ``same_value`` share a value,
    ``same_community`` share a community, and ``same_both`` share both. Counts are derived from
    class sizes without enumerating pairs. ``adjusted_rand`` (Hubert and Arabie 1985) is 1 for
    identical partitions, near 0 for unrelated ones, and null if both are a single cluster or both
    are all singletons.
    """
    key = ["network", "attribute"]
    known = (
        attribute_partition(nodes).filter("attr_value != 0").join(communities, NODE_KEY)
    )
    contingency = stage(known.groupBy(*key, "attr_value", "community_id").count())
    match_cols = {
        "n_pairs": [],
        "same_value": ["attr_value"],
        "same_community": ["community_id"],
        "same_both": ["attr_value", "community_id"],
    }

    def count_pairs(name: str) -> Column:
        in_set = [
            F.col(c).isNotNull() == (c in match_cols[name])
            for c in match_cols["same_both"]
        ]
        return F.sum(F.when(in_set[0] & in_set[1], n_pairs(F.col("size")))).alias(name)

    sets = [[*key, *cols] for cols in match_cols.values()]
    sizes = contingency.groupingSets(sets, *sets[-1]).agg(F.sum("count").alias("size"))
    counts = (
        sizes.groupBy(*key).agg(*map(count_pairs, match_cols)).filter("n_pairs > 0")
    )
    # Every denominator term is non-negative in this form, so cancellation cannot cause a false 0.
    n, value, community, both = map(F.col, match_cols)
    concordant = both.cast("double") * (n - value - community + both)
    discordant = (value - both).cast("double") * (community - both)
    denominator = value.cast("double") * (n - community) + community.cast("double") * (
        n - value
    )
    return counts.withColumn(
        "adjusted_rand", F.try_divide(2 * (concordant - discordant), denominator)
    )


def _contract_graph(edges: DataFrame, members: Lookup) -> DataFrame:
    """Contract each group to one node, using inter- and intra-group edge counts as weights."""
    group_edges = members.attach_ends(edges).withColumns(
        canonical_pair("src_group", "dst_group")
    )
    return group_edges.groupBy(*PAIR_KEY).agg(F.count("*").alias("weight"))


def _settle(
    links: DataFrame, start: DataFrame | None, fading: float, min_gain: float, seed: str
) -> DataFrame:
    """Sweep a weighted graph until convergence and return each node's ``group``.

    Sweeps begin from ``start``, or from singleton groups if it is None. ``first_offered`` is the
    first sweep's potential modularity gain for the node's network.
    """
    with iteration(links.sparkSession) as loop:
        nodes, arcs = _weighted(stage(links))
        singletons = nodes.withColumn("group", F.col("node_id"))
        members = Lookup(
            singletons if start is None else nodes.join(start, NODE_KEY), NODE_KEY
        )
        volumes, networks = _compute_volumes(members), None
        for sweep in loop:
            active_arcs = (
                networks.attach(arcs, stored=True).filter("is_open")
                if networks
                else arcs
            )
            moved = _move_nodes(active_arcs, members, volumes, F.lit(f"{seed} {sweep}"))
            if networks and networks.measures["n_open"] < networks.n_rows:
                converged = networks.attach(members.table, stored=True).filter(
                    "not is_open"
                )
                moved = moved.union(
                    converged.selectExpr(*NODE_KEY, "degree", "group", "0 as offer")
                )
            members = Lookup(moved, NODE_KEY)
            check = partial(
                _check_convergence, members, networks, fading, min_gain, sweep
            )
            volumes, networks = run_concurrently(
                partial(_compute_volumes, members), check
            )
            if not networks.measures["n_open"]:
                break
        result = loop.set_aside(networks.attach(members.table, stored=True))
    return result.select(*NODE_KEY, "group", "first_offered")


def _weighted(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes with their weighted ``degree``, and arcs with ``degree`` and network ``total``.

    Each node gets a zero-weight self-loop so that its current group is always a candidate.
    """
    nodes = stage(
        edge_endpoints(links, "weight")
        .groupBy(*NODE_KEY)
        .agg(F.sum("weight").alias("degree"))
    )
    totals = Lookup(
        nodes.groupBy("network").agg(F.sum("degree").alias("total")), ["network"]
    )
    self_loops = nodes.selectExpr(*NODE_KEY, "node_id as neighbor", "0 as weight")
    arcs = symmetrize_edges(drop_self_loops(links), "weight").union(self_loops)
    # Range partitioning keeps most nodes' arcs in one task, which aggregates them before a shuffle.
    partitioned = arcs.repartitionByRange(*NODE_KEY, "neighbor")
    return nodes, stage(
        Lookup(totals.attach(nodes, stored=True), NODE_KEY).attach(partitioned)
    )


def _compute_volumes(members: Lookup) -> Lookup:
    group_key = ["network", "group"]
    return Lookup(
        members.table.groupBy(*group_key).agg(F.sum("degree").alias("volume")),
        group_key,
    )


def _move_nodes(
    arcs: DataFrame, members: Lookup, volumes: Lookup, seed: Column
) -> DataFrame:
    """Move sampled nodes to their best group. ``offer`` is the gain if no other node moved."""
    neighbors = members.attach(
        arcs, rename={"node_id": "neighbor", "degree": "other_degree"}
    )
    group_weights = neighbors.groupBy(*NODE_KEY, "degree", "total", "group").agg(
        F.expr("sum(weight) as ties"), F.expr("bool_or(node_id = neighbor) as stays")
    )
    candidates = volumes.attach(group_weights).filter(
        "stays or volume > degree or volume = degree and `group` > node_id"
    )
    gain = F.expr(
        "(ties - degree * ((volume - if(stays, degree, 0)) / total)) / total * 2"
    )
    best = F.max(F.struct("gain", "stays", F.xxhash64(seed, "group"), "group"))["group"]
    new_group = F.when(uniform(seed, *NODE_KEY) < MOVE_FRACTION, best)
    return (
        candidates.withColumn("gain", gain)
        .groupBy(*NODE_KEY, "degree")
        .agg(
            new_group.otherwise(F.expr("max(if(stays, `group`, null))")).alias("group"),
            F.expr(
                f"bigint((max(gain) - max(if(stays, gain, null))) / {GAIN_UNIT}) as offer"
            ),
        )
    )


def _check_convergence(
    members: Lookup, networks: Lookup | None, fading: float, min_gain: float, sweep: int
) -> Lookup:
    """Flag unconverged networks as ``is_open``, keeping the initial gain in ``first_offered``."""
    gains = members.table.groupBy("network").agg(
        (F.sum("offer") * GAIN_UNIT).alias("offered")
    )
    if networks:
        gains = gains.join(networks.table, "network")
    else:
        gains = gains.withColumn("first_offered", F.col("offered"))
    threshold = F.greatest(
        F.lit(min_gain), fading * F.col("first_offered")
    ) * _IMPATIENCE ** (sweep - 1)
    status = gains.select(
        "network", "first_offered", (F.col("offered") > threshold).alias("is_open")
    )
    return Lookup(status, ["network"], n_open=F.count_if("is_open"))
