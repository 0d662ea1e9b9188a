"""Undirected simple graphs for multiple networks, stored as a node table and an edge table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.functions.numbers import is_finite
from kithlink.operators.attributes import (
    mean_known_year,
    deduplicate_nodes,
    attributes_to_columns,
)
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import rank_within
from kithlink.schema import ATTRIBUTES, NODE_KEY, PAIR_KEY
from kithlink.staging import stage, stage_with_metrics


class Graph(NamedTuple):
    """A collection of networks with node attributes.

    ``nodes`` has ``network``, ``node_id`` and the seven attributes. A *numbered* graph also has
    ``position``, a contiguous zero-based index per network, ordered by node id. ``vertex_id`` is
    the node's id in the source file, if that differs from ``node_id + 1``.

    ``edges`` has one row per edge, with ``network``, ``src`` and ``dst`` (``src <= dst``) and an
    optional ``weight``.
    """

    nodes: DataFrame
    edges: DataFrame


def canonical_pair(
    a: Column | str = "src", b: Column | str = "dst"
) -> dict[str, Column]:
    """Return columns that normalize an unordered pair to ``src`` (lower id) and ``dst`` (higher)."""
    return {"src": F.least(a, b), "dst": F.greatest(a, b)}


def edge_weight() -> Column:
    """Return the ``weight`` column, defaulting null or non-finite values to 1.0."""
    return F.when(is_finite("weight"), F.col("weight")).otherwise(1.0)


def simplify_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate edges ignoring direction, keeping the maximum weight if any. Keeps self-loops."""
    undirected = pairs.withColumns(canonical_pair())
    if "weight" not in pairs.columns:
        return undirected.select(*PAIR_KEY).distinct()
    return undirected.groupBy(*PAIR_KEY).agg(F.max(edge_weight()).alias("weight"))


def matrix_cells(entries: DataFrame) -> DataFrame:
    """Convert adjacency matrix entries to directed pairs."""
    return entries.withColumnsRenamed({"row_idx": "src", "col_idx": "dst"})


def matrix_to_edges(entries: DataFrame) -> DataFrame:
    """Convert adjacency matrices to edges. An entry of any weight in either triangle is an edge."""
    return simplify_edges(matrix_cells(entries))


def drop_self_loops(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("src") != F.col("dst"))


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions, as ``node_id`` and ``neighbor``."""
    directions = [
        F.struct(
            F.col(node_col).alias("node_id"), F.col(neighbor_col).alias("neighbor")
        )
        for node_col, neighbor_col in (("src", "dst"), ("dst", "src"))
    ]
    return edges.select("network", F.inline(F.array(*directions)), *extra_cols)


def edge_endpoints(pairs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each pair into one ``node_id`` row per endpoint."""
    return pairs.select(
        "network", F.explode(F.array("src", "dst")).alias("node_id"), *extra_cols
    )


def join_edges(pairs: DataFrame, edges: DataFrame, how: str) -> DataFrame:
    """Join pairs, given in either order, to a table with one row per unordered pair."""
    join_keys = ["_hash", "_low", "_high", "network"]

    def add_join_keys(df: DataFrame) -> DataFrame:
        low = F.least("src", "dst")
        high = F.greatest("src", "dst")
        # Lead the join key with a high-cardinality hash to speed up the sort-merge join's sort.
        return df.withColumns(
            dict(zip(join_keys, (F.xxhash64("network", low, high), low, high)))
        )

    keyed_edges = add_join_keys(edges).drop("src", "dst").hint("merge")
    return add_join_keys(pairs).join(keyed_edges, join_keys, how).drop(*join_keys[:3])


def graph_nodes(pairs: DataFrame, attribute_rows: DataFrame) -> DataFrame:
    """Return every node in the pairs or attribute rows, with null attributes where missing."""
    node_attributes = deduplicate_nodes(attributes_to_columns(attribute_rows))
    return edge_endpoints(pairs).distinct().join(node_attributes, NODE_KEY, "full")


def number_nodes(nodes: DataFrame) -> DataFrame:
    """Add each node's zero-based ``position`` within its network, ordered by id."""
    nodes, metrics = stage_with_metrics(nodes, n_rows=F.count("*"))
    return rank_within(
        nodes, ["network"], ["node_id"], "position", 0, at_most=metrics["n_rows"]
    )


def numbered_graph(edges: DataFrame, attribute_rows: DataFrame) -> Graph:
    """Build a staged, numbered graph from an edge table and its attribute rows."""
    edges = stage(edges)
    return Graph(number_nodes(graph_nodes(edges, attribute_rows)), edges)


def graph_size(graph: Graph) -> DataFrame:
    """Compute ``n_nodes``, ``n_edges``, ``n_loops`` and ``mean_year`` per network."""
    node_stats = graph.nodes.groupBy("network").agg(
        F.count("*").alias("n_nodes"), mean_known_year()
    )
    edge_stats = graph.edges.groupBy("network").agg(
        F.count("*").alias("n_edges"), F.expr("count_if(src = dst) as n_loops")
    )
    sizes = node_stats.join(edge_stats.hint("merge"), "network", "left").fillna(
        0, ["n_edges", "n_loops"]
    )
    return sizes.select("network", "n_nodes", "n_edges", "n_loops", "mean_year")


def degrees(edges: DataFrame, extra_nodes: DataFrame | None = None) -> DataFrame:
    """Compute the ``degree`` of every edge endpoint and any ``extra_nodes``, ignoring self-loops."""
    endpoints = edge_endpoints(edges, F.expr("src != dst as counts"))
    node_degrees = endpoints.groupBy(*NODE_KEY).agg(
        F.count_if("counts").alias("degree")
    )
    if extra_nodes is None:
        return node_degrees
    return node_degrees.join(
        extra_nodes.select(*NODE_KEY).distinct(), NODE_KEY, "full"
    ).fillna(0, ["degree"])


def adjacency_lists(graph: Graph) -> DataFrame:
    """Return the nodes with sorted ``neighbors``. A node with a self-loop lists itself once.

    This is an export format: a node's whole list is a single value. For computation, use
    :class:`kithlink.operators.adjacency.Adjacency`, which splits long lists into chunks.
    """
    lists = (
        symmetrize_edges(graph.edges)
        .groupBy(*NODE_KEY)
        .agg(F.collect_set("neighbor").alias("ids"))
    )
    neighbors = F.coalesce(F.sort_array("ids"), F.array().cast("array<bigint>"))
    joined = graph.nodes.join(lists.hint("merge"), NODE_KEY, "left")
    return joined.select(*graph.nodes.columns, neighbors.alias("neighbors"))


def drop_empty_networks(graph: Graph) -> tuple[Graph, DataFrame]:
    """Return the graph without its edgeless networks, and the dropped networks with ``n_nodes``."""
    edgeless = graph_size(graph).filter("n_edges = 0").select("network", "n_nodes")
    empty_networks = Lookup(edgeless, ["network"])
    return (
        Graph(empty_networks.attach(graph.nodes, "anti"), graph.edges),
        empty_networks.table,
    )


def node_table(nodes: DataFrame) -> DataFrame:
    """Format nodes for export, with string ids and nulls for missing attribute columns."""
    values = [
        F.col(name) if name in nodes.columns else F.lit(None) for name in ATTRIBUTES
    ]
    return nodes.select(
        "network",
        F.col("node_id").cast("string"),
        *[value.cast("int").alias(name) for name, value in zip(ATTRIBUTES, values)],
    )


def edge_table(edges: DataFrame) -> DataFrame:
    """Format edges for export, with string ids (lower id as ``source``) and no weights."""
    return edges.select(
        "network",
        F.col("src").cast("string").alias("source"),
        F.col("dst").cast("string").alias("target"),
    )
