"""Connected components, computed in a number of iterations logarithmic in component size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.operators.graph import symmetrize_edges, canonical_pair, drop_self_loops
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY, PAIR_KEY
from kithlink.staging import stage, stage_with_metrics


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's component (its lowest id), its size, and whether it is the largest."""
    singletons = nodes.select(*NODE_KEY, F.col("node_id").alias("group"))
    components = label_groups(
        merge_connected_groups(edges, singletons), "component_id", "component_size"
    )
    rank = F.struct(-F.col("component_size"), "component_id")
    largest = (
        components.filter("node_id = component_id")
        .groupBy("network")
        .agg(F.min(rank)["component_id"].alias("largest"))
    )
    with_largest = Lookup(largest, ["network"]).attach(components)
    return with_largest.selectExpr(
        *components.columns, "component_id = largest as in_largest"
    )


def merge_connected_groups(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Merge groups along inter-group edges until each component is a single ``group``.

    The graph is repeatedly contracted by merging each node into a leader in its neighbourhood until
    no edges remain (Boegeholz et al. 2020, "In-database Connected Component Analysis").
    """
    edges = drop_self_loops(edges).select(*PAIR_KEY)
    step = 0
    while True:
        edges, metrics = stage_with_metrics(edges, n_edges=F.count("*"))
        if not metrics["n_edges"]:
            break
        leaders = Lookup(select_random_leaders(edges, seed=step), NODE_KEY)
        members = leaders.attach(members, "left", {"node_id": "group"}).select(
            *NODE_KEY, F.coalesce("leader", "group").alias("group")
        )
        merged = leaders.attach_ends(edges).withColumns(
            canonical_pair("src_leader", "dst_leader")
        )
        edges = drop_self_loops(merged).select(*PAIR_KEY).distinct()
        step = step + 1
    return members


def select_random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader`` from itself and its neighbours by lowest seeded hash."""
    node_hash, neighbor_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node_id", "neighbor")
    )
    candidate = F.when(neighbor_hash < node_hash, F.col("neighbor")).otherwise(
        F.col("node_id")
    )
    leader = F.min_by(candidate, F.least(node_hash, neighbor_hash)).alias("leader")
    return symmetrize_edges(edges).groupBy(*NODE_KEY).agg(leader)


def label_groups(members: DataFrame, id_col: str, size_col: str) -> DataFrame:
    """Replace each node's arbitrary ``group`` label with the group's lowest node id and size."""
    members = stage(members)
    group_key = ["network", "group"]
    groups = members.groupBy(*group_key).agg(
        F.min("node_id").alias(id_col), F.count("*").alias(size_col)
    )
    return Lookup(groups, group_key).attach(members).select(*NODE_KEY, id_col, size_col)
