"""Build link-prediction data from friendship networks. Paths may be any URI that Spark can read."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kithlink.filesystem import Location
from kithlink.operators.sampling import Sampling
from kithlink.plans import (
    benchmarks,
    buckets,
    conversion,
    datasets,
    publishing,
    reports,
)
from kithlink.queries import datasets as dataset_queries
from kithlink.queries import files, graphs, models, run_times, topology, updates
from kithlink.session import build_session
from kithlink.sources.corpus import read_corpus
from kithlink.sources.graph_files import NET, NODELIST, list_graph_files, read_by_kind
from kithlink.sources.output import Output
from kithlink.sources.run_logs import TimingLogs

QUERIES = {
    name: function
    for module in (files, graphs, dataset_queries, topology, run_times, updates, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kithlink").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def convert(spark: SparkSession, options: Namespace) -> None:
    """Convert a corpus of MAT files to Pajek files and nodelists, or to CSV tables."""
    job = (
        conversion.convert_to_pajek
        if options.format == "pajek"
        else conversion.convert_to_csv
    )
    job(read_corpus(spark, options.corpus), options.output, options.limit)


def build_dataset(spark: SparkSession, options: Namespace) -> None:
    """Build one network's training set from its Pajek file and nodelist."""
    source = Location(spark, options.data_source)
    name = source.uri.rpartition("/")[2]
    stem = (
        source.uri
        if Location(spark, f"{source.uri}.{NET}").exists()
        else f"{source.uri}/{name}"
    )
    lines = read_by_kind(list_graph_files(spark, f"{stem}.{NET}", f"{stem}.{NODELIST}"))
    datasets.build_dataset(*lines, name, options.data_output, _build_sampling(options))


def build_datasets(spark: SparkSession, options: Namespace) -> None:
    """Build the training sets of all networks from their Pajek files and nodelists."""
    datasets.build_datasets(
        *read_by_kind(
            list_graph_files(spark, _resolve_graph_folder(spark, options.source))
        ),
        options.output,
        _build_sampling(options),
        options.networks,
        options.resume,
        options.lines_per_wave,
    )


def benchmark(spark: SparkSession, options: Namespace) -> None:
    """Build each network's training set on its own, and report the time that it took."""
    folder = _resolve_graph_folder(spark, options.source)
    benchmarks.benchmark_folder(
        spark, folder, options.output, _build_sampling(options), options.at_once
    )


def process_bucket(spark: SparkSession, options: Namespace) -> None:
    """Go from a bucket of MAT objects to one of CSV graph tables and training sets."""
    buckets.process_bucket_corpus(
        spark, options.source, options.output, _build_sampling(options)
    )


def mat_to_datasets(spark: SparkSession, options: Namespace) -> None:
    """Go from a corpus of MAT files through stored graphs to training sets."""
    corpus = read_corpus(spark, options.corpus)
    datasets.mat_to_link_datasets(corpus, options.output, _build_sampling(options))


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a corpus as graph files and training-set folders named after their networks."""
    corpus = read_corpus(spark, options.corpus)
    publishing.publish_network_folders(corpus, options.output, _build_sampling(options))


def timing_report(spark: SparkSession, options: Namespace) -> None:
    """Write the figures of the run-time report from CSV logs, and print its summary."""
    logs = TimingLogs.from_path(spark, options.logs)
    reports.timing_report(logs, options.output, options.networks).show(truncate=False)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    function = QUERIES[options.name]
    stores_output = "output" in inspect.signature(function).parameters
    result = function(
        spark, options.data, **({"output": options.output} if stores_output else {})
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _resolve_graph_folder(spark: SparkSession, path: str) -> str:
    source = Output(spark, path)
    is_converted = source.has(conversion.GRAPHS_FOLDER) and source.has(
        conversion.INVALID_FILES.name
    )
    return source.path(conversion.GRAPHS_FOLDER) if is_converted else path


def _build_sampling(options: Namespace) -> Sampling:
    return Sampling(options.fraction, options.seed, options.unordered, options.strict)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kithlink", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    sampling = ArgumentParser(add_help=False)
    usual = Sampling()
    sampling.add_argument(
        "--fraction", type=float, default=usual.fraction, help="of the edges"
    )
    sampling.add_argument("--seed", type=int, default=usual.seed)
    sampling.add_argument(
        "--unordered", action="store_true", help="lower id first in non-edges"
    )
    sampling.add_argument(
        "--strict", action="store_true", help="fail on too few non-edges"
    )

    def command(run: Callable, *shared: ArgumentParser, **paths: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        for option, meaning in paths.items():
            added.add_argument(f"--{option}", required=True, help=meaning)
        return added

    corpus = "a folder of MAT files, or a Parquet table of them"
    added = command(convert, corpus=corpus, output="a rerun replaces what is there")
    added.add_argument("--format", choices=("pajek", "csv"), default="pajek")
    added.add_argument(
        "--limit", type=int, help="only the first so many networks, by path"
    )

    command(
        build_dataset,
        sampling,
        data_source="the two files' path without .net and .nodelist, or the network's folder",
        data_output="gets a new folder named after the network",
    )

    source = "a folder of graph files, or the output of convert"
    added = command(
        build_datasets, sampling, source=source, output="must be new unless resuming"
    )
    added.add_argument("--networks", nargs="+", help="only these")
    added.add_argument(
        "--resume", action="store_true", help="keep the finished networks"
    )
    added.add_argument(
        "--lines-per-wave", type=int, help="the most work that a stop can lose"
    )

    added = command(
        benchmark, sampling, source=source, output="gets the sets, log and report"
    )
    added.add_argument(
        "--at-once", type=int, default=4, help="networks that share the cluster"
    )

    command(
        process_bucket,
        sampling,
        source="the objects' URI",
        output="gets data/ and output/",
    )
    command(
        mat_to_datasets, sampling, corpus=corpus, output="its graphs there are reused"
    )
    command(
        publish, sampling, corpus=corpus, output="gets data/, output/ and results.csv"
    )

    added = command(
        timing_report, logs="a folder of CSV logs", output="for the figures"
    )
    added.add_argument("--networks", nargs="+", help="whose mean times to compare")

    added = command(query, data="the folder of input tables")
    added.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    added.add_argument("--output", help="for what the query stores, if anything")
    added.add_argument(
        "--result", help="write the rows here as Parquet instead of showing some"
    )
    return parser
