"""Jobs that convert graphs between storage formats.

Each job writes its tables to an :class:`~kithlink.sources.output.Output`, overwriting them on a
rerun, then reads back and returns the written data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink import schema
from kithlink.operators.graph import (
    Graph,
    drop_empty_networks,
    edge_table,
    graph_size,
    node_table,
)
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY
from kithlink.sources.corpus import DecodedCorpus, limit_networks
from kithlink.sources.folders import Table
from kithlink.sources.graph_files import GraphFiles, read_graph_lines, write_graph_files
from kithlink.sources.nodelist import Nodelist
from kithlink.sources.output import Output

GRAPHS_FOLDER = "graphs"
INVALID_FILES = Table(
    "quarantine", "file_path string, network string, status string, reason string"
)
BAD_LINES = Table(
    "quarantine",
    "network string, file_kind string, line_no bigint, problem string, detail string",
)
BAD_NODELIST_LINES = Table("quarantine", schema.LINES)
EMPTY_GRAPHS = Table("empty_graphs", "network string, n_nodes bigint")
ENTRIES = Table(
    "entries",
    schema.INPUT_TABLES["matrix_entries"],
    folder_per="network",
    order=("col_idx", "row_idx"),
)
ATTRIBUTES = Table("attributes", schema.NODES, folder_per="network", order=("node_id",))
LOADED_NODES = Table(
    "nodes",
    "network string, node_id bigint, vertex_id bigint, vertex_label string, "
    f"{schema.ATTRIBUTE_FIELDS}, position bigint",
)
LOADED_EDGES = Table("edges", f"{schema.EDGES}, weight double")
NODE_CSV = Table(
    "nodes",
    f"network string, node_id string, {schema.ATTRIBUTE_FIELDS}",
    format="csv",
    folder_per="network",
    order=("bigint(node_id)",),
)
EDGE_CSV = Table(
    "edges",
    "network string, source string, target string",
    format="csv",
    folder_per="network",
    order=("bigint(source)", "bigint(target)"),
)


def ingest_entries(files: DataFrame, output: str) -> DataFrame:
    """Write a corpus's adjacency matrix entries, partitioned by network."""
    corpus = DecodedCorpus(files)
    return _ingest(corpus, ENTRIES, corpus.entries(), output)


def ingest_attributes(files: DataFrame, output: str) -> DataFrame:
    """Write a corpus's attribute matrix rows, partitioned by network."""
    corpus = DecodedCorpus(files)
    return _ingest(corpus, ATTRIBUTES, corpus.attribute_rows(), output)


def convert_to_pajek(
    files: DataFrame, output: str, limit: int | None = None
) -> DataFrame:
    """Write a Pajek file and a nodelist for every network of a corpus, or the first ``limit``."""
    corpus = _decode(files, limit)
    tables = Output(files.sparkSession, output)
    with tables.replacing() as staging:
        staging.replace(INVALID_FILES, corpus.quarantine())
        staging.save(
            GRAPHS_FOLDER, partial(write_graph_files, corpus.graph(), corpus.networks())
        )
    return read_graph_lines(tables.spark, tables.path(GRAPHS_FOLDER))


def convert_to_csv(files: DataFrame, output: str, limit: int | None = None) -> Graph:
    """Write node and edge CSVs for each network with edges, and record the rest in ``empty_graphs``."""
    corpus = _decode(files, limit)
    tables = Output(files.sparkSession, output)
    graph = corpus.graph()
    empty_networks = Lookup(corpus.networks().filter("n_cells = 0"), ["network"])
    with tables.replacing() as staging:
        staging.replace(INVALID_FILES, corpus.quarantine())
        staging.replace(EMPTY_GRAPHS, empty_networks.table)
        staging.replace(
            NODE_CSV, node_table(empty_networks.attach(graph.nodes, "anti"))
        )
        staging.replace(EDGE_CSV, edge_table(graph.edges))
    return Graph(tables.read(NODE_CSV), tables.read(EDGE_CSV))


def load_nodelist(nodelist: Nodelist, output: str) -> DataFrame:
    """Quarantine the invalid lines of parsed nodelists, and return their nodes."""
    with Output(nodelist.nodes.sparkSession, output).replacing() as staging:
        staging.replace(BAD_NODELIST_LINES, nodelist.bad_lines)
    return nodelist.nodes


def load_graph(files: GraphFiles, output: str) -> Graph:
    """Load Pajek files and nodelists into node and edge tables, and quarantine rejected lines."""
    nodes, edges = files.graph()
    tables = Output(nodes.sparkSession, output)
    with tables.replacing() as staging:
        staging.replace(LOADED_NODES, nodes)
        staging.replace(LOADED_EDGES, edges)
        staging.replace(BAD_LINES, files.quarantine())
    return Graph(tables.read(LOADED_NODES), tables.read(LOADED_EDGES))


def export_graph_files(graph: Graph, output: str) -> DataFrame:
    """Write an indexed, weighted graph as Pajek files and nodelists with contiguous ids."""
    positions = Lookup(graph.nodes.select(*NODE_KEY, "position"), NODE_KEY)
    edges = positions.attach_ends(graph.edges).withColumns(
        {"src": F.col("src_position"), "dst": F.col("dst_position")}
    )
    tables = Output(edges.sparkSession, output)
    with tables.replacing() as staging:
        reindexed = Graph(graph.nodes, edges)
        sizes = graph_size(graph).withColumnRenamed("n_edges", "n_cells")
        staging.save(GRAPHS_FOLDER, partial(write_graph_files, reindexed, sizes))
    return read_graph_lines(tables.spark, tables.path(GRAPHS_FOLDER))


def export_node_table(graph: Graph, output: str) -> DataFrame:
    """Write a node CSV for each network with edges, and record the rest in ``empty_graphs``."""
    non_empty_graph, empty_networks = drop_empty_networks(graph)
    tables = Output(empty_networks.sparkSession, output)
    with tables.replacing() as staging:
        staging.replace(EMPTY_GRAPHS, empty_networks)
        staging.replace(NODE_CSV, node_table(non_empty_graph.nodes))
    return tables.read(NODE_CSV)


def _decode(files: DataFrame, limit: int | None) -> DecodedCorpus:
    return DecodedCorpus(files if limit is None else limit_networks(files, limit))


def _ingest(
    corpus: DecodedCorpus, table: Table, df: DataFrame, output: str
) -> DataFrame:
    tables = Output(df.sparkSession, output)
    with tables.replacing() as staging:
        staging.replace(INVALID_FILES, corpus.quarantine())
        staging.replace(table, df)
    return tables.read(table)
