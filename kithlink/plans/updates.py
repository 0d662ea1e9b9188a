"""Jobs that incrementally apply edge changes to stored edges and training sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink import schema
from kithlink.background import run_concurrently
from kithlink.operators import changes as edits
from kithlink.operators.attributes import deduplicate_nodes
from kithlink.operators.bloom import possible_matches
from kithlink.operators.graph import Graph, edge_endpoints, graph_size
from kithlink.operators.lookup import Lookup
from kithlink.operators.sampling import Sampler, Sampling
from kithlink.plans import datasets
from kithlink.schema import PAIR_KEY
from kithlink.sources.folders import Table
from kithlink.sources.output import Output
from kithlink.sources.store import Store
from kithlink.staging import stage

# Deleted edges are kept as tombstones so that an older, late-arriving add cannot restore them.
PAIR_STATES = Table(
    "pairs",
    f"{schema.EDGES}, changed_at timestamp, change_id bigint, is_edge boolean",
    key=tuple(PAIR_KEY),
    bucket_by=tuple(PAIR_KEY),
)
INVALID_CHANGES = Table(
    "quarantine",
    schema.INPUT_TABLES["edge_changes"] + ", problem string",
    key=("change_id",),
)
# ``revision`` fingerprints the changes and sampling config used to build a network's training set.
SAMPLED_NETWORKS = Table(
    "networks", "network string, n_edges bigint, can_sample boolean, revision bigint"
)


def init_edge_table(store: Store, edges: DataFrame) -> None:
    """Initialize the edge table if it does not exist."""
    if not store.folders(PAIR_STATES.name):
        states = edges.selectExpr(
            *PAIR_KEY,
            "timestamp(null) as changed_at",
            "bigint(null) as change_id",
            "true as is_edge",
        )
        with store.commit() as commit:
            commit.add(PAIR_STATES, states)


def get_superseding_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Return each pair's latest change if it is newer than the stored state, adding ``was_edge``.

    Only the buckets affected by the batch are read, and they are shuffled only for a large batch.
    In that case, a Bloom filter first drops most of the pairs that are not in the batch.
    """
    latest_changes = Lookup(edits.decide_pairs(changes), PAIR_KEY)
    keys = latest_changes.table.selectExpr(
        "network", "bigint(src) as src", "bigint(dst) as dst"
    )
    prefilter = partial(possible_matches, keys=keys, n_keys=latest_changes.n_rows)
    stored_states = store.read(
        PAIR_STATES,
        latest_changes.table,
        None if latest_changes.is_small else prefilter,
    )
    matched_states = latest_changes.attach(stored_states, "semi")
    return edits.newer_decisions(latest_changes.table, matched_states)


def merge_batch(store: Store, changes: DataFrame) -> None:
    """Upsert changes into the stored edge table. The merge is idempotent and order-independent."""
    with store.commit() as commit:
        commit.add(INVALID_CHANGES, edits.invalid_changes(changes))
        commit.add(PAIR_STATES, get_superseding_changes(store, changes))


def read_stored_edges(store: Store) -> DataFrame:
    edges = store.read(PAIR_STATES).filter("is_edge")
    return edges.select(*PAIR_KEY, F.col("change_id").alias("last_change_id"))


def merge_edge_changes(
    edges: DataFrame, changes: DataFrame, output: str, n_batches: int = 3
) -> DataFrame:
    """Store the initial edges, merge the changes in arrival order, and return the resulting edges."""
    store = Store(edges.sparkSession, output)
    init_edge_table(store, edges)
    for batch in _arrival_batches(changes, n_batches):
        merge_batch(store, batch)
    return read_stored_edges(store)


def refresh_link_datasets(
    graph: Graph, changes: DataFrame, output: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Refresh the stored training sets to match ``graph`` with all ``changes`` applied.

    A new output is first initialized from the unchanged graph. Only networks whose stored training
    set does not reflect their net changes are then rebuilt; other networks' files are untouched.
    Returns each network's edge counts before and after, and its stored row counts by label.
    """
    tables = Output(changes.sparkSession, output)
    base_revision = F.xxhash64(F.lit(repr(sampling)))
    net_changes = stage(edits.effective_changes(changes, graph.edges))
    change_hashes = net_changes.groupBy("network").agg(
        F.bit_xor(F.xxhash64("src", "dst")).alias("difference")
    )
    stored_revisions = tables.read(SAMPLED_NETWORKS).selectExpr(
        "network", "revision as stored_revision"
    )
    networks = stage(
        graph_size(graph)
        .join(change_hashes, "network", "full")
        .join(stored_revisions, "network", "left")
        .select(
            "network",
            F.coalesce("n_edges", F.lit(0)).alias("edges_before"),
            F.col("difference").isNotNull().alias("rebuilt"),
            F.coalesce("stored_revision", base_revision).alias("stored_revision"),
            base_revision.bitwiseXOR(F.coalesce("difference", F.lit(0))).alias(
                "revision"
            ),
        )
    )
    stale = Lookup(networks.filter("revision != stored_revision"), ["network"])

    def init_output() -> None:
        if not tables.has(SAMPLED_NETWORKS.name):
            sampler = Sampler(graph, sampling)
            stats = sampler.stats.table.withColumn("revision", base_revision)
            _store_samples(tables, stats, sampler.link_dataset())

    if stale.n_rows:
        _, resampled = run_concurrently(
            init_output, lambda: _resample(graph, net_changes, stale, sampling)
        )
        _store_samples(tables, *resampled)
    else:
        init_output()

    label = F.col("label")
    label_counts = (
        tables.read(datasets.LINKS)
        .groupBy("network")
        .agg(F.count_if(label).alias("n_true"), F.count_if(~label).alias("n_false"))
    )
    edge_counts = tables.read(SAMPLED_NETWORKS).selectExpr(
        "network", "n_edges as edges_after"
    )
    summary = (
        networks.join(edge_counts, "network")
        .join(label_counts, "network", "left")
        .fillna(0)
    )
    return summary.select(
        "network", "edges_before", "edges_after", "rebuilt", "n_true", "n_false"
    )


def _resample(
    graph: Graph, net_changes: DataFrame, stale: Lookup, sampling: Sampling
) -> tuple[DataFrame, DataFrame]:
    """Apply the changes to the stale networks, and return their updated stats and training sets."""
    added_endpoints = edge_endpoints(net_changes.filter("is_edge"))
    nodes = graph.nodes.unionByName(added_endpoints, allowMissingColumns=True)
    edges = stale.attach(edits.apply_changes(graph.edges, net_changes), "semi")
    sampler = Sampler(
        Graph(deduplicate_nodes(stale.attach(nodes, "semi")), stage(edges)), sampling
    )
    return stale.table.join(sampler.stats.table, "network"), stage(
        sampler.link_dataset()
    )


def _store_samples(tables: Output, networks: DataFrame, links: DataFrame) -> None:
    """Overwrite the networks' partitions. If interrupted mid-swap, the next refresh rebuilds all."""
    other_networks = tables.read(SAMPLED_NETWORKS).join(networks, "network", "anti")
    with tables.replacing() as staging:
        staging.replace_folders(datasets.LINKS, links, networks)
        staging.replace(
            SAMPLED_NETWORKS,
            other_networks.union(networks.select(*other_networks.columns)),
        )


def _arrival_batches(changes: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield batches of changes for consecutive, equal-length intervals of ``received_at``."""
    received_at = F.col("received_at")
    min_micros, max_micros = changes.agg(
        *[F.unix_micros(agg(received_at)) for agg in (F.min, F.max)]
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // n_batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = [
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval - 1)
        ]
        yield changes.filter(received_at.between(*bounds))
