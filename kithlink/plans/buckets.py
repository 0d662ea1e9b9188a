"""Object storage pipeline that converts MAT files to CSV graph tables and then to training sets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location
from kithlink.operators.graph import Graph
from kithlink.operators.lookup import Lookup
from kithlink.operators.sampling import Sampler, Sampling
from kithlink.plans.conversion import EMPTY_GRAPHS, INVALID_FILES
from kithlink.plans.datasets import TOO_DENSE
from kithlink.sources import graph_objects, training_sets
from kithlink.sources.corpus import DecodedCorpus
from kithlink.sources.folders import Table
from kithlink.sources.output import Output
from kithlink.staging import stage
from kithlink.storage.listing import list_files, get_relative_path

GRAPHS_FOLDER = "data"
# Maps each network to its source object, and preserves names that are hashed in object keys.
NETWORKS = Table("networks", "network string, source_key string")


def process_bucket_corpus(
    spark: SparkSession, source: str, target: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Write ``data/<name>_nodes`` and ``_edges`` under ``target``, and then ``output/<name>``.

    Both URIs may use any scheme supported by the session's Hadoop configuration, which is used for
    all listings, reads and writes. Fails fast if the source is missing, storage is unreachable or a
    training set already exists. Invalid files are recorded in the ``quarantine`` table, and graphs
    without edges in ``empty_graphs``. Returns each converted network's object keys and their stored
    row counts.
    """
    corpus = Location(spark, source).require("corpus")
    tables = Output(spark, target)
    training_sets.require_none(tables)
    _convert_corpus(corpus, tables)

    networks = tables.read(NETWORKS)
    nodes, edges = graph_objects.read_graph_objects(
        networks, tables.path(GRAPHS_FOLDER)
    )
    sampler = Sampler(
        Graph(nodes.withColumn("position", F.col("node_id")), edges), sampling
    )
    with tables.replacing() as staging:
        staging.replace(TOO_DENSE, sampler.too_dense())
        staging.save(
            training_sets.FOLDER, partial(training_sets.write, sampler.link_dataset())
        )

    def object_key(table: str) -> Column:
        name = graph_objects.object_name(F.lit(table))
        return F.concat(F.lit(f"{GRAPHS_FOLDER}/"), name).alias(f"{table}_key")

    manifest = training_sets.with_counts(
        networks.join(sampler.stats.table, "network"), tables
    )
    return stage(
        manifest.select(
            *(
                "network",
                "source_key",
                object_key(graph_objects.NODES),
                object_key(graph_objects.EDGES),
            ),
            *(
                F.col("links_path").alias("links_key"),
                "n_nodes",
                "n_edges",
                "n_true",
                "n_false",
            ),
        )
    )


def _convert_corpus(source: Location, tables: Output) -> None:
    corpus = DecodedCorpus(list_files(source.spark, source.uri))
    networks = (
        corpus.networks()
        .filter("n_cells > 0")
        .withColumn("source_key", get_relative_path(source))
    )
    empty_networks = Lookup(corpus.networks().filter("n_cells = 0"), ["network"])
    nodes, edges = corpus.graph()
    graph = Graph(empty_networks.attach(nodes, "anti"), edges)
    with tables.replacing() as staging:
        staging.replace(INVALID_FILES, corpus.quarantine())
        staging.replace(EMPTY_GRAPHS, empty_networks.table)
        staging.save(
            GRAPHS_FOLDER, partial(graph_objects.write_graph_objects, graph, networks)
        )
        staging.replace(NETWORKS, networks)
