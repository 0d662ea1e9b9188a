"""Queries that transform and profile the decoded networks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.operators import attributes, audit, graph, mixing, sampling
from kithlink.operators.graph import Graph
from kithlink.plans import conversion
from kithlink.queries.inputs import Inputs
from kithlink.schema import ATTRIBUTES, NODE_KEY
from kithlink.staging import output_folder, stage


def validate_attribute_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the attribute rows that do not contain exactly seven non-null values."""
    rows = Inputs(spark, data_dir).table("attribute_rows")
    return attributes.validate_attribute_rows(rows, strict)


def expand_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each well-formed attribute row into seven named columns."""
    return Inputs(spark, data_dir).described_nodes()


def attribute_partition(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Unpivot the given attributes to one row per node and attribute."""
    return attributes.attribute_partition(
        Inputs(spark, data_dir).described_nodes(), *names
    )


def node_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export nodes to CSV for networks with at least one edge."""
    data = Inputs(spark, data_dir)
    # Skip deduplication: raw matrix entries are enough to check whether a network has edges.
    raw_graph = Graph(stage(data.nodes()), data.cells())
    return conversion.export_node_table(
        raw_graph, output_folder(spark, "node_table", output)
    )


def edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges in export format, with source and target ids as strings."""
    return graph.edge_table(Inputs(spark, data_dir).edges())


def matrix_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert matrix entries to undirected edges, keeping the maximum weight per edge."""
    return graph.matrix_to_edges(Inputs(spark, data_dir).table("matrix_entries"))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each network's nodes and edges."""
    return graph.graph_size(Inputs(spark, data_dir).graph()).select(
        "network", "n_nodes", "n_edges"
    )


def mean_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of non-missing years per network, omitting networks with none."""
    return attributes.mean_year(Inputs(spark, data_dir).described_nodes()).dropna()


def network_stats(
    spark: SparkSession, data_dir: str, fraction: float = 0.01
) -> DataFrame:
    """Compute each network's size, mean year and sample size."""
    return sampling.network_stats(
        Inputs(spark, data_dir).graph(), sampling.Sampling(fraction)
    )


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's adjacency list and neighbour count."""
    adjacency_df = graph.adjacency_lists(Inputs(spark, data_dir).graph())
    return adjacency_df.select(
        *NODE_KEY, "neighbors", F.size("neighbors").cast("long").alias("n_neighbors")
    )


def impute_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing years with the mean year of the node's network."""
    return attributes.impute_year(
        stage(Inputs(spark, data_dir).nodes().select(*NODE_KEY, "year"))
    )


def audit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each matrix's asymmetric entries, weight conflicts and ids without attributes."""
    data = Inputs(spark, data_dir)
    return audit.audit_matrix(
        data.table("matrix_entries"), data.table("attribute_rows")
    )


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's node and edge counts in one pass over the raw matrix entries."""
    return audit.approx_graph_size(Inputs(spark, data_dir).table("matrix_entries"))


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each attribute per network."""
    return attributes.attribute_coverage(Inputs(spark, data_dir).nodes())


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's degree distribution and its complementary CDF."""
    data = Inputs(spark, data_dir)
    return audit.degree_distribution(Graph(data.table("attribute_rows"), data.edges()))


def feature_link_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact link rate for each combination of match features."""
    return mixing.feature_link_rates(Inputs(spark, data_dir).graph())


def attribute_homophily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the assortativity of each attribute per network."""
    return mixing.attribute_homophily(Inputs(spark, data_dir).described_graph())


def year_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link rates within and between year groups."""
    return mixing.year_mixing(Inputs(spark, data_dir).described_graph())


def high_school_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high school's top five linked schools by edge count across all networks."""
    return mixing.high_school_ties(Inputs(spark, data_dir).described_graph())


def neighbor_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing majors, dorms, years and high schools with the mode among neighbours."""
    return mixing.neighbor_vote(Inputs(spark, data_dir).described_graph())
