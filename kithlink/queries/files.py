"""Queries that read, validate and convert MAT files, Pajek files and nodelists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.operators.graph import adjacency_lists, matrix_to_edges, numbered_graph
from kithlink.plans import conversion
from kithlink.queries.inputs import Inputs
from kithlink.schema import ATTRIBUTES
from kithlink.sources import corpus, nodelist, pajek
from kithlink.sources.graph_files import GraphFiles
from kithlink.staging import output_folder


def scan_network_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corpus's network files in path order, flagging the first 100."""
    return corpus.scan_network_files(Inputs(spark, data_dir).corpus())


def validate_mat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each corpus file, with the graph size for valid files."""
    return corpus.validate_mat_files(Inputs(spark, data_dir).corpus()).drop("reason")


def ingest_mat_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and store the entries of the corpus's adjacency matrices."""
    output = output_folder(spark, "ingest_mat_entries", output)
    return conversion.ingest_entries(Inputs(spark, data_dir).corpus(), output)


def ingest_mat_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and store the rows of the corpus's attribute matrices."""
    output = output_folder(spark, "ingest_mat_attributes", output)
    return conversion.ingest_attributes(Inputs(spark, data_dir).corpus(), output)


def convert_mat_to_pajek(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Convert the corpus to Pajek files and nodelists, and return their lines."""
    output = output_folder(spark, "convert_mat_to_pajek", output)
    return conversion.convert_to_pajek(Inputs(spark, data_dir).corpus(), output, limit)


def convert_mat_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the corpus to node and edge CSV files, and return the union of both tables."""
    output = output_folder(spark, "convert_mat_to_csv", output)
    nodes, edges = conversion.convert_to_csv(Inputs(spark, data_dir).corpus(), output)
    combined_df = nodes.withColumn("table_name", F.lit("nodes")).unionByName(
        edges.withColumn("table_name", F.lit("edges")), allowMissingColumns=True
    )
    return combined_df.select(
        "network", "table_name", "node_id", *ATTRIBUTES, "source", "target"
    )


def export_graph_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the decoded networks as Pajek files and nodelists, and return their lines."""
    data = Inputs(spark, data_dir)
    edges = matrix_to_edges(data.table("matrix_entries"))
    graph = numbered_graph(edges, data.table("attribute_rows"))
    return conversion.export_graph_files(
        graph, output_folder(spark, "export_graph_files", output)
    )


def read_pajek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Pajek lines into vertex, edge, arc and malformed records."""
    return pajek.read_pajek(Inputs(spark, data_dir).table("pajek_lines"))


def read_nodelist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse nodelists, keep the latest attributes per node, and quarantine malformed lines."""
    parsed = nodelist.read_nodelist(Inputs(spark, data_dir).table("nodelist_lines"))
    return conversion.load_nodelist(
        parsed, output_folder(spark, "read_nodelist", output)
    )


def validate_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each network's Pajek file and nodelist, and check consistency between them."""
    return GraphFiles(*Inputs(spark, data_dir).graph_lines()).validate()


def relabel_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based node ids to each Pajek file's vertices in line order."""
    vertices = GraphFiles(*Inputs(spark, data_dir).graph_lines()).vertices
    return vertices.select("network", "vertex_id", "vertex_label", "node_id")


def simplify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Pajek arcs and parallel edges into undirected edges between node ids."""
    return (
        GraphFiles(*Inputs(spark, data_dir).graph_lines()).graph().edges.drop("weight")
    )


def load_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the graph text files into tables, and return each node with its adjacency list."""
    files = GraphFiles(*Inputs(spark, data_dir).graph_lines())
    graph = conversion.load_graph(files, output_folder(spark, "load_graph", output))
    return adjacency_lists(graph).drop("position")
