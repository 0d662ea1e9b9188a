"""Graphs stored in one directory as two CSV objects each: ``<name>_nodes`` and ``<name>_edges``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.background import run_concurrently
from kithlink.functions.text import file_name
from kithlink.operators.graph import Graph
from kithlink.schema import ATTRIBUTE_FIELDS, ATTRIBUTES
from kithlink.sources.graph_files import file_stem
from kithlink.staging import stage, stage_with_metrics
from kithlink.storage.contents import read_lines, write_lines
from kithlink.storage.listing import list_files

NODES, EDGES = "nodes", "edges"

_HEADERS = {NODES: ",".join(["node_id", *ATTRIBUTES]), EDGES: "source,target"}
_FIELDS = {
    NODES: f"node_id bigint, {ATTRIBUTE_FIELDS}",
    EDGES: "src bigint, dst bigint",
}


def object_name(table: Column) -> Column:
    """Return the object name for a ``network``'s node or edge table."""
    return F.concat_ws("_", file_stem(F.col("network")), table)


def write_graph_objects(graph: Graph, networks: DataFrame, folder: str) -> None:
    """Write one node and one edge object per network of any size, with headers and sorted by ID.

    ``networks`` lists the graph's networks with ``n_nodes`` and ``n_cells``, an upper bound on the
    edge count.
    """
    networks, metrics = stage_with_metrics(
        networks, n_lines=F.expr("sum(n_nodes + n_cells)")
    )
    node_line = F.array_join(
        F.array("node_id", *ATTRIBUTES).cast("array<string>"), ",", ""
    )
    lines = graph.nodes.select("network", F.lit(NODES), "node_id", F.lit(0), node_line)
    # Keep edges numeric until after the sort.
    lines = lines.union(
        graph.edges.select("network", F.lit(EDGES), "src", "dst", F.lit(None))
    )
    for table, header in _HEADERS.items():
        lines = lines.union(
            networks.select("network", *map(F.lit, (table, None, None, header)))
        )
    file_keys = ["network", "table"]
    sort_keys = ["first", "second"]
    text = F.coalesce("text", F.concat_ws(",", *sort_keys))
    path = object_name(F.col("table"))
    lines = lines.toDF(*file_keys, *sort_keys, "text")
    write_lines(
        lines, folder, file_keys, path, sort_keys, metrics["n_lines"] or 0, text
    )


def read_graph_objects(networks: DataFrame, folder: str) -> Graph:
    """Read and stage the graph for the given networks. Fails on malformed lines."""
    files = list_files(networks.sparkSession, folder).withColumn(
        "name", file_name("file_path")
    )

    def read_table(table: str) -> DataFrame:
        object_names = networks.select(
            "network", object_name(F.lit(table)).alias("name")
        )
        lines = read_lines(files.join(object_names, "name"), "network").filter(
            "line_no > 1"
        )
        parsed = F.from_csv("line_text", _FIELDS[table], {"mode": "FAILFAST"})
        return stage(
            lines.select("network", parsed.alias("row")).select("network", "row.*")
        )

    return Graph(
        *run_concurrently(partial(read_table, NODES), partial(read_table, EDGES))
    )
