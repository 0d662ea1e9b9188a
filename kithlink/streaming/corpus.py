"""Converts MAT files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithlink import schema
from kithlink.operators.graph import Graph, graph_size
from kithlink.operators.lookup import Lookup
from kithlink.plans.conversion import INVALID_FILES
from kithlink.sources.corpus import DecodedCorpus, is_network_file
from kithlink.sources.folders import Table
from kithlink.sources.output import Output
from kithlink.sources.store import Commit, Store
from kithlink.streaming.runner import start_stream

NETWORKS = Table(
    "networks",
    "network string, file_path string",
    key=("network",),
    bucket_by=("network",),
)
NODES = Table("nodes", schema.NODES, folder_per="network", order=("node_id",))
EDGES = Table(
    "edges",
    f"{schema.EDGES}, weight double",
    folder_per="network",
    order=("src", "dst"),
)


def convert_files(
    files: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each network's nodes and edges from its valid file whose path sorts last.

    Nodes and edges are stored in a plain folder per network, which is overwritten. ``NETWORKS`` is
    committed afterwards, so a batch that fails in between overwrites the same folders on retry.
    """
    output = Output(store.spark, store.root.uri)

    def upsert_networks(batch: DataFrame, commit: Commit) -> None:
        corpus = DecodedCorpus(batch)
        stored_networks = store.read(NETWORKS, near=corpus.networks()).toDF(
            "network", "stored_path"
        )
        candidates = corpus.networks().join(stored_networks, "network", "left")
        is_newer = F.expr("stored_path is null or file_path > stored_path")
        updated_networks = Lookup(candidates.filter(is_newer), ["network"])
        nodes, edges = corpus.graph()
        commit.add(INVALID_FILES, corpus.quarantine())
        commit.add(NETWORKS, updated_networks.table)
        with output.replacing() as pending_output:
            pending_output.replace_folders(
                NODES, updated_networks.attach(nodes, "semi"), updated_networks.table
            )
            pending_output.replace_folders(
                EDGES, updated_networks.attach(edges, "semi"), updated_networks.table
            )

    return start_stream(
        files.filter(is_network_file()), store, upsert_networks, trigger_interval
    )


def read_graph(store: Store) -> Graph:
    output = Output(store.spark, store.root.uri)
    return Graph(output.read(NODES), output.read(EDGES))


def read_network_summaries(store: Store) -> DataFrame:
    """Return each stored network's source file, node and edge counts, and mean year."""
    summaries = store.read(NETWORKS).join(
        graph_size(read_graph(store)), "network", "left"
    )
    return summaries.drop("n_loops").fillna(0, ["n_nodes", "n_edges"])
