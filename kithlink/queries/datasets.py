"""Queries for pair features, sampling and balanced training datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithlink.operators import pairs, sampling
from kithlink.operators.sampling import LINK_COLUMNS, Sampler, Sampling
from kithlink.plans import benchmarks, datasets, publishing
from kithlink.queries.inputs import Inputs
from kithlink.staging import output_folder, stage


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each candidate pair with its endpoint attributes and its network's mean year."""
    data = Inputs(spark, data_dir)
    return pairs.NodeProfiles(data.described_nodes()).enrich_pairs(
        data.table("candidate_pairs")
    )


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine attribute features for each candidate pair."""
    data = Inputs(spark, data_dir)
    features_df = pairs.pair_features(
        data.table("candidate_pairs"), data.described_nodes()
    )
    return features_df.select("pair_id", *LINK_COLUMNS)


def distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ordered candidate pairs, returning each pair's minimum id and draw count."""
    return pairs.distinct_candidates(
        Inputs(spark, data_dir).table("candidate_pairs"), "pair_id"
    )


def reject_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candidate pairs and keep only valid non-edges."""
    data = Inputs(spark, data_dir)
    return pairs.true_non_edges(data.table("candidate_pairs"), data.graph())


def sample_positive(
    spark: SparkSession, data_dir: str, how: Sampling = Sampling()
) -> DataFrame:
    """Sample an exact fraction of each network's edges."""
    return sampling.sample_positive(stage(Inputs(spark, data_dir).edges()), how)


def draw_candidates(
    spark: SparkSession, data_dir: str, how: Sampling = Sampling()
) -> DataFrame:
    """Uniformly sample one pair of node indices per edge in each network's sample."""
    stats = sampling.network_stats(Inputs(spark, data_dir).graph(), how)
    draws = sampling.draw_candidates(stats, stats["sample_size"], how)
    return draws.select("network", "draw", "src", "dst")


def sample_negative(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    how: Sampling = Sampling(),
) -> DataFrame:
    """Sample non-edges to match the positive sample size, and report networks with too few."""
    sampler = Sampler(Inputs(spark, data_dir).numbered_graph(), how)
    with datasets.reporting(sampler, output_folder(spark, "sample_negative", output)):
        return sampler.negatives()


def link_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    how: Sampling = Sampling(),
) -> DataFrame:
    """Build a balanced training dataset per decoded network, and report networks without one."""
    sampler = Sampler(Inputs(spark, data_dir).numbered_graph(), how)
    with datasets.reporting(sampler, output_folder(spark, "link_dataset", output)):
        return sampler.link_dataset()


def link_dataset_with_topology(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    how: Sampling = Sampling(),
) -> DataFrame:
    """Write training datasets with both topology and attribute features."""
    output = output_folder(spark, "link_dataset_with_topology", output)
    return datasets.build_with_topology(
        Inputs(spark, data_dir).numbered_graph(), output, how
    )


def build_dataset_one_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    network: str = "Upper Quorlith2",
    how: Sampling = Sampling(),
) -> DataFrame:
    """Write one network's training dataset from its Pajek file and nodelist."""
    output = output_folder(spark, "build_dataset_one_network", output)
    return datasets.build_dataset(
        *Inputs(spark, data_dir).graph_lines(), network, output, how
    )


def build_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resume: bool = False,
    how: Sampling = Sampling(),
    lines_per_wave: int | None = None,
) -> DataFrame:
    """Write each network's training dataset from its Pajek file and nodelist, with a run log."""
    output = output_folder(spark, "build_datasets", output)
    lines = Inputs(spark, data_dir).graph_lines()
    return datasets.build_datasets(*lines, output, how, None, resume, lines_per_wave)


def benchmark_network_builds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    how: Sampling = Sampling(),
) -> DataFrame:
    """Build each network's training dataset separately, then log and report the run times."""
    output = output_folder(spark, "benchmark_network_builds", output)
    return benchmarks.benchmark_lines(
        *Inputs(spark, data_dir).graph_lines(), output, how, at_once=8
    )


def mat_to_link_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    how: Sampling = Sampling(),
) -> DataFrame:
    """Convert raw MAT files to stored graphs, then build training datasets from them."""
    output = output_folder(spark, "mat_to_link_datasets", output)
    return datasets.mat_to_link_datasets(Inputs(spark, data_dir).corpus(), output, how)


def publish_network_folders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    how: Sampling = Sampling(),
) -> DataFrame:
    """Publish the corpus as graph files and training dataset folders named by network."""
    output = output_folder(spark, "publish_network_folders", output)
    return publishing.publish_network_folders(
        Inputs(spark, data_dir).corpus(), output, how
    )


def temporal_link_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 21
) -> DataFrame:
    """Write training datasets for edges added later, with features from the earlier snapshot."""
    data = Inputs(spark, data_dir)
    output = output_folder(spark, "temporal_link_dataset", output)
    return datasets.build_temporal(
        data.numbered_graph(), data.table("edge_changes"), output, seed
    )
