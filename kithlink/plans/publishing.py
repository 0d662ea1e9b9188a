"""Publishes a corpus as files and directories named by network."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.operators.ordering import rank_within
from kithlink.operators.sampling import Sampling
from kithlink.plans.conversion import INVALID_FILES
from kithlink.plans.datasets import TOO_DENSE, sampler_of
from kithlink.sources import graph_files, training_sets
from kithlink.sources.corpus import DecodedCorpus
from kithlink.sources.graph_files import NET, NODELIST, GraphFiles
from kithlink.sources.output import Output
from kithlink.sources.run_logs import LOG_FILE, write_log_file

GRAPHS_FOLDER = "data"


def publish_network_folders(
    files: DataFrame,
    root: str,
    sampling: Sampling = Sampling(),
    clock: Callable[[], float] = time.monotonic,
) -> DataFrame:
    """Write ``data/<name>/<name>.net`` and ``.nodelist``, then build ``output/<name>/`` from them.

    All training sets are built together, so ``results.csv`` records the same elapsed time, measured
    by ``clock``, for every network. Fails if training sets already exist. Returns a manifest of
    each network's paths, file sizes and row counts.
    """
    tables = Output(files.sparkSession, root)
    training_sets.require_none(tables)
    corpus = DecodedCorpus(files)
    with tables.replacing() as staging:
        staging.replace(INVALID_FILES, corpus.quarantine())
        write_graphs = partial(
            graph_files.write_graph_files, corpus.graph(), corpus.networks()
        )
        staging.save(GRAPHS_FOLDER, write_graphs)

    start_time = clock()
    written_files = graph_files.list_graph_files(
        tables.spark, tables.path(GRAPHS_FOLDER)
    )
    sampler = sampler_of(GraphFiles(*graph_files.read_by_kind(written_files)), sampling)
    with tables.replacing() as staging:
        staging.replace(TOO_DENSE, sampler.too_dense())
        staging.save(
            training_sets.FOLDER, partial(training_sets.write, sampler.link_dataset())
        )
    timings = corpus.networks().withColumn(
        "time_ms", F.lit(round(1000.0 * (clock() - start_time), 3))
    )
    with tables.replacing() as staging:
        staging.save(
            LOG_FILE,
            partial(write_log_file, rank_within(timings, [], ["network"], "idx", 0)),
        )
    return _build_manifest(written_files, tables)


def _build_manifest(files: DataFrame, tables: Output) -> DataFrame:
    def file_size(kind: str) -> Column:
        return F.max(F.when(F.col("file_kind") == kind, F.col("n_bytes"))).alias(
            f"{kind}_bytes"
        )

    def file_path(kind: str) -> Column:
        return F.format_string(f"{GRAPHS_FOLDER}/%1$s/%1$s.{kind}", "stem").alias(
            f"{kind}_path"
        )

    sizes = files.groupBy("network").agg(file_size(NET), file_size(NODELIST))
    return training_sets.with_counts(sizes, tables).select(
        *("network", file_path(NET), file_path(NODELIST), "links_path"),
        *("net_bytes", "nodelist_bytes", "n_true", "n_false"),
    )
