"""Queries for neighbourhood scores, friend suggestions and global graph structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithlink.algorithms import communities, components, cores, reach, years
from kithlink.algorithms import pagerank as walks
from kithlink.operators import evaluation, neighborhoods, suggestions
from kithlink.operators.graph import drop_self_loops
from kithlink.operators.pairs import pair_features
from kithlink.operators.sampling import Sampling
from kithlink.plans import models
from kithlink.queries.inputs import Inputs
from kithlink.staging import output_folder

_SINGLE_SCORES = (
    "is_dorm",
    "is_faculty",
    "is_gender",
    "is_year",
    "common_neighbors",
    "jaccard",
    "preferential_attachment",
)


def topology_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard neighbourhood scores for each candidate pair, excluding self-loops."""
    inputs = Inputs(spark, data_dir)
    pairs = drop_self_loops(inputs.table("candidate_pairs"))
    scored = neighborhoods.topology_features(pairs, inputs.adjacency())
    return scored.select("pair_id", *neighborhoods.TOPOLOGY_FEATURES)


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Katz index of each candidate pair, truncated to walks of up to three hops."""
    inputs = Inputs(spark, data_dir)
    scored = neighborhoods.katz_scores(
        inputs.table("candidate_pairs"), inputs.adjacency()
    )
    return scored.select("pair_id", "walks_1", "walks_2", "walks_3", "katz")


def pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance of each candidate pair, up to four hops."""
    inputs = Inputs(spark, data_dir)
    distances = neighborhoods.pair_distance(
        inputs.table("candidate_pairs"), inputs.adjacency()
    )
    return distances.select("pair_id", "hops")


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each individual feature on the labelled candidate pairs."""
    inputs = Inputs(spark, data_dir)
    labelled = drop_self_loops(inputs.table("candidate_pairs")).filter(
        "label is not null"
    )
    scored = neighborhoods.topology_features(labelled, inputs.adjacency())
    return evaluation.score_auc(
        pair_features(scored, inputs.described_nodes()), _SINGLE_SCORES
    )


def recover_hidden_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    how: Sampling = Sampling(),
) -> DataFrame:
    """Hold out a fraction of the edges and rank each against all non-edges by three scores."""
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, "recover_hidden_links", output)
    return models.recover_hidden_links(
        inputs.edges(), inputs.table("attribute_rows"), output, how
    )


def node_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each node."""
    return neighborhoods.node_clustering(
        Inputs(spark, data_dir).adjacency_of_everyone()
    )


def approx_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's transitivity (fraction of closed wedges) and triangle count."""
    return neighborhoods.approx_transitivity(Inputs(spark, data_dir).adjacency())


def similar_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node pairs whose neighbourhoods have a Jaccard similarity of at least 0.5."""
    return neighborhoods.similar_neighborhoods(Inputs(spark, data_dir).adjacency())


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top ten non-neighbours for each node, ranked by common neighbour count."""
    return suggestions.friend_suggestions(Inputs(spark, data_dir).adjacency())


def cold_start_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest friends for isolated nodes based on matching attributes."""
    return suggestions.cold_start_suggestions(Inputs(spark, data_dir).described_graph())


def backtest_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the friend suggestions against edges that were added later."""
    inputs = Inputs(spark, data_dir)
    return suggestions.backtest_suggestions(
        inputs.adjacency(), inputs.table("edge_changes")
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each network and flag the largest."""
    inputs = Inputs(spark, data_dir)
    return components.connected_components(inputs.edges(), inputs.nodes())


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each node within its network."""
    return walks.pagerank(Inputs(spark, data_dir).adjacency_of_everyone())


def rooted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalised PageRank rooted at the highest-degree node of each network."""
    return walks.rooted_pagerank(Inputs(spark, data_dir).adjacency())


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of each node (k-core decomposition)."""
    return cores.core_numbers(Inputs(spark, data_dir).adjacency_of_everyone())


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in each network."""
    return communities.detect_communities(
        Inputs(spark, data_dir).adjacency_of_everyone()
    )


def community_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the communities detected in each network."""
    adjacency = Inputs(spark, data_dir).adjacency()
    return communities.modularity(adjacency, communities.detect_communities(adjacency))


def community_attribute_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each node attribute agrees with the detected communities, per network."""
    nodes = Inputs(spark, data_dir).described_nodes()
    return communities.compute_attribute_agreement(
        friend_communities(spark, data_dir), nodes
    )


def propagate_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing years by propagating values from direct and indirect neighbours."""
    return years.propagate_year(Inputs(spark, data_dir).staged_graph())


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes reachable within two hops of each node."""
    return reach.approx_two_hop_reach(Inputs(spark, data_dir).adjacency())


def approx_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of node pairs within one to six hops in each network."""
    return reach.approx_distance_profile(Inputs(spark, data_dir).adjacency())
