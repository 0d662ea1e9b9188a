"""Deterministic, exact-size sampling of each network's edges and non-edges.

Edges use bottom-k sampling: each gets a seeded hash as its sort key (``ticket``), and the k lowest
are selected. Non-edges use rejection sampling: the first k distinct non-edges are taken from a
seeded sequence of node pairs. Both samples depend only on the seed and the network being sampled.

No network is fully sorted. A sort key predicts its rank to within a few times sqrt(k), so most
candidates are accepted or rejected immediately, and only a small waitlist around rank k is sorted
(Meng 2013, "Scalable Simple Random Sampling and Stratified Sampling"). Counts verify that the
waitlist covers rank k, and it is widened in the rare case that it does not, so its width never
affects the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlink.background import run_concurrently
from kithlink.functions.hashing import (
    SAMPLING_HASH_RANGE,
    pair_sampling_hash,
    sampling_hash,
)
from kithlink.operators.graph import Graph, graph_size, canonical_pair, number_nodes
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import repeat_rows
from kithlink.operators.pairs import NodeProfiles, reject_edges
from kithlink.schema import FEATURES, PAIR_KEY
from kithlink.staging import stage

log = logging.getLogger(__name__)

LINK_COLUMNS = ["network", "from_id", "to_id", *FEATURES, "label"]
SAMPLE_COLUMNS = [*PAIR_KEY, "label", "sample_size"]
_CANDIDATE_COLUMNS = [*SAMPLE_COLUMNS, "ticket", "likely_rank"]


@dataclass(frozen=True)
class Sampling:
    """Configuration for sampling a training set.

    ``fraction`` of each network's edges are sampled, with an equal number of non-edges. By default
    a non-edge keeps its endpoints in draw order, while an edge has its lower id first, so the id
    order leaks label information. ``unordered`` puts the lower id first in both. A network with too
    few non-edges is skipped and reported, or raises ``ValueError`` if ``strict``.

    ``margins`` are the half-widths of the waitlist for each attempt, in standard deviations of a
    candidate's rank. They only affect performance.
    """

    fraction: float = 0.01
    seed: int = 21
    unordered: bool = False
    strict: bool = False
    margins: tuple[float, ...] = field(default=(12.0, 50.0, 200.0), repr=False)

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"The fraction must lie from 0 to 1, not {self.fraction}")

    def sample_size(self, n_edges: Column) -> Column:
        return F.floor(n_edges.cast("double") * float(self.fraction))

    def report_too_dense(self, n_networks: int, example: str) -> None:
        message = f"{n_networks} network(s) have too few non-edges, such as {example!r}"
        if self.strict:
            raise ValueError(message)
        log.warning(message)

    @property
    def directions(self) -> int:
        """The number of distinct draws per node pair: 1 if unordered, otherwise 2."""
        return 1 if self.unordered else 2


def network_stats(
    graph: Graph, sampling: Sampling = Sampling(), sample_sizes: DataFrame | None = None
) -> DataFrame:
    """Compute each network's size, mean year and sample size, and whether it has enough non-edges.

    ``sample_sizes`` optionally lists the networks and their ``sample_size``, overriding the fraction.
    """
    n_adjacent_pairs = (F.col("n_edges") - F.col("n_loops")) * sampling.directions
    if sample_sizes is None:
        stats = graph_size(graph).withColumn(
            "sample_size", sampling.sample_size(F.col("n_edges"))
        )
    else:
        stats = graph_size(graph).join(sample_sizes, "network")
    stats = stats.withColumn(
        "n_non_edges", _clamp_to_bigint(_n_possible_draws(sampling) - n_adjacent_pairs)
    )
    return stats.withColumn("can_sample", F.col("n_non_edges") >= F.col("sample_size"))


def sample_positive(edges: DataFrame, sampling: Sampling = Sampling()) -> DataFrame:
    """Sample an exact fraction of each network's edges, rounded down. Scans ``edges`` twice."""
    counts = edges.groupBy("network").agg(F.count("*").alias("n_edges"))
    sample_sizes = counts.withColumn(
        "sample_size", sampling.sample_size(F.col("n_edges"))
    )
    stats = _sampled_networks(
        sample_sizes.withColumn("can_sample", F.lit(True)), sampling
    )
    return _select_bottom_k(stats, sampling, partial(_edge_candidates, edges, stats))


def draw_candidates(stats: DataFrame, n_draws: Column, sampling: Sampling) -> DataFrame:
    """Generate the first ``n_draws`` uniformly sampled pairs of distinct nodes per row of ``stats``.

    ``draw`` is zero-based, and ``src`` and ``dst`` are node positions in ``[0, n_nodes)``.
    """
    n = F.col("n_nodes")
    src = F.col("src")
    dst = F.col("dst")
    draws = repeat_rows(stats.filter(n > 1), n_draws, "draw").select(
        "*",
        (sampling_hash(sampling.seed, "x", "network", "draw") % n).alias("src"),
        (sampling_hash(sampling.seed, "y", "network", "draw") % (n - 1)).alias("dst"),
    )
    draws = draws.withColumn("dst", dst + (dst >= src).cast("int"))
    return draws.withColumns(canonical_pair()) if sampling.unordered else draws


class Sampler:
    """Samples from the networks of a graph that have enough non-edges for a balanced sample.

    The graph is read several times, so it should be stored or staged.
    """

    def __init__(
        self,
        graph: Graph,
        sampling: Sampling = Sampling(),
        sample_sizes: DataFrame | None = None,
    ):
        if "position" not in graph.nodes.columns:
            graph = Graph(number_nodes(graph.nodes), graph.edges)
        self.graph = graph
        self.sampling = sampling
        dense_network = F.when(~F.col("can_sample"), F.col("network"))
        self.stats = _sampled_networks(
            network_stats(graph, sampling, sample_sizes),
            sampling,
            n_nodes=F.coalesce(F.sum("n_nodes"), F.lit(0)),
            n_edges=F.coalesce(F.sum("n_edges"), F.lit(0)),
            n_too_dense=F.count(dense_network),
            example=F.min(dense_network),
        )
        if self.stats.measures["n_too_dense"]:
            sampling.report_too_dense(
                *map(self.stats.measures.get, ("n_too_dense", "example"))
            )

    def too_dense(self) -> DataFrame:
        """Return the networks skipped for having too few non-edges."""
        skipped = self.stats.table.filter(~F.col("can_sample"))
        return skipped.select("network", "sample_size", "n_non_edges")

    def negatives(self) -> DataFrame:
        """Sample exactly ``sample_size`` distinct non-edges per network."""
        return _select_bottom_k(self.stats, self.sampling, self._non_edge_contenders)

    def balanced(self) -> DataFrame:
        """Sample exactly ``sample_size`` edges and an equal number of non-edges per network."""
        edge_candidates = partial(_edge_candidates, self.graph.edges, self.stats)
        return _select_bottom_k(
            self.stats, self.sampling, edge_candidates, self._non_edge_contenders
        )

    def described(self) -> DataFrame:
        """Return the balanced sample with vertex ids and the nine attribute features."""
        build_profiles = partial(NodeProfiles, self.graph.nodes, self.stats)
        sample, profiles = run_concurrently(self.balanced, build_profiles)
        return profiles.features(sample.drop("sample_size"))

    def link_dataset(self) -> DataFrame:
        """Build the balanced training set: vertex ids, nine features and a label per pair."""
        return self.described().select(*LINK_COLUMNS)

    def _non_edge_contenders(self, margin: float) -> DataFrame:
        eligible_networks = self.stats.table.filter("can_sample and sample_size > 0")
        draws = draw_candidates(
            eligible_networks, _draw_budget(self.sampling, margin), self.sampling
        )
        n_possible = _n_possible_draws(self.sampling).cast("double")
        expected_rank = -F.expm1(-F.col("draw") / n_possible) * F.col("n_non_edges")
        draws = draws.select(
            *PAIR_KEY, "sample_size", "draw", expected_rank.alias("likely_rank")
        )
        # Positions are drawn uniformly, so these joins have no hot key.
        for endpoint in ("src", "dst"):
            node_ids = self.graph.nodes.select(
                "network", F.col("position").alias(endpoint), "node_id"
            )
            draws = (
                draws.join(node_ids, [endpoint, "network"])
                .drop(endpoint)
                .withColumnRenamed("node_id", endpoint)
            )
        return (
            reject_edges(draws, self.graph.edges, self.stats.measures["n_edges"])
            .groupBy(*PAIR_KEY, F.lit(False).alias("label"), "sample_size")
            .agg(
                F.min("draw").alias("ticket"), F.min("likely_rank").alias("likely_rank")
            )
        )


def link_dataset(graph: Graph, sampling: Sampling = Sampling()) -> DataFrame:
    """Build a balanced training set for each network."""
    return Sampler(graph, sampling).link_dataset()


def _sampled_networks(
    stats: DataFrame, sampling: Sampling, **metrics: Column
) -> Lookup:
    """Build a network lookup with the edge hash ``salt`` and the total sample size (``wanted``)."""
    salted = stats.withColumn("salt", sampling_hash(sampling.seed, "pos", "network"))
    total_sample_size = F.sum(F.when(F.col("can_sample"), F.col("sample_size")))
    return Lookup(salted, ["network"], wanted=total_sample_size, **metrics)


def _n_possible_draws(sampling: Sampling) -> Column:
    n = F.col("n_nodes").cast("decimal(15, 0)")
    return n * (n - 1) / (2 // sampling.directions)


def _clamp_to_bigint(count: Column) -> Column:
    """Cast a count to bigint, clamping on overflow (pair counts for over three billion nodes)."""
    return F.coalesce(count.try_cast("bigint"), F.lit(2**63 - 1))


def _draw_budget(sampling: Sampling, margin: float) -> Column:
    """Estimate the draws needed: the coupon collector mean plus ``margin`` standard deviations."""
    n_initial = F.col("n_non_edges") + 0.5
    n_remaining = n_initial - F.col("sample_size")
    mean = F.log1p(F.col("sample_size") / n_remaining)
    stddev = F.sqrt(F.col("sample_size") / n_initial / n_remaining)
    return F.ceil(_n_possible_draws(sampling).cast("double") * (mean + margin * stddev))


def _edge_candidates(edges: DataFrame, stats: Lookup, margin: float) -> DataFrame:
    return (
        stats.attach(edges.select(*PAIR_KEY))
        .filter("can_sample and sample_size > 0")
        .withColumns(
            {"label": F.lit(True), "ticket": pair_sampling_hash("salt", "src", "dst")}
        )
        .withColumn(
            "likely_rank",
            F.col("ticket") / float(SAMPLING_HASH_RANGE) * F.col("n_edges"),
        )
        .filter(_ranks_below(margin))
        .select(*_CANDIDATE_COLUMNS)
    )


def _ranks_below(n_stddevs: float) -> Column:
    return F.col("likely_rank") < F.col("sample_size") + n_stddevs * F.sqrt(
        "sample_size"
    )


def _select_bottom_k(
    stats: Lookup, sampling: Sampling, *sources: Callable[[float], DataFrame]
) -> DataFrame:
    """Select the ``sample_size`` candidates with the lowest ``ticket`` per network and source."""
    expected_count = len(sources) * (stats.measures["wanted"] or 0)
    group_keys = ["network", "label", "sample_size"]
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("ticket", "src", "dst")
    )
    for margin in sampling.margins:
        candidates = stage(
            reduce(DataFrame.unionByName, [source(margin) for source in sources])
        )
        is_accepted = _ranks_below(-margin)
        counts = candidates.groupBy(*group_keys).agg(
            F.count_if(is_accepted).alias("n_sure"), F.count("*").alias("n_all")
        )
        valid_groups = counts.filter("sample_size between n_sure and n_all")
        if (valid_groups.agg(F.sum("sample_size")).first()[0] or 0) == expected_count:
            waitlist = (
                candidates.filter(~is_accepted)
                .join(counts, group_keys)
                .withColumn("place", rank)
            )
            waitlist_sample = waitlist.filter("n_sure + place <= sample_size").select(
                *SAMPLE_COLUMNS
            )
            return (
                candidates.filter(is_accepted)
                .select(*SAMPLE_COLUMNS)
                .unionByName(waitlist_sample)
            )
    raise ValueError(
        "The sample stays short: the node positions or the edges are not distinct"
    )
