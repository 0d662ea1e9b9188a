"""Incremental jobs. Streaming jobs process all available input, then return their output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithlink.operators import history
from kithlink.plans import updates
from kithlink.queries.inputs import Inputs
from kithlink.sources.store import Store
from kithlink.staging import output_folder, stage
from kithlink.streaming import changes, corpus, runs


def merge_edge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge edge additions and removals into a stored edge table, one batch at a time."""
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, "merge_edge_changes", output)
    return updates.merge_edge_changes(
        inputs.edges(), inputs.table("edge_changes"), output
    )


def refresh_link_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the stored training sets only for networks whose edges have changed."""
    inputs = Inputs(spark, data_dir)
    output = output_folder(spark, "refresh_link_datasets", output)
    return updates.refresh_link_datasets(
        inputs.numbered_graph(), inputs.table("edge_changes"), output
    )


def stream_convert_mat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert MAT files as they arrive and update the stored node and edge tables."""
    store = Store(spark, output_folder(spark, "stream_convert_mat", output))
    corpus.convert_files(
        Inputs(spark, data_dir).stream("mat_files"), store
    ).awaitTermination()
    return corpus.read_network_summaries(store)


def stream_node_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the degree of each node affected by an edge change."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_folder(spark, "stream_node_degrees", output))
    changes.track_degrees(
        inputs.stream("edge_changes"), inputs.edges(), store
    ).awaitTermination()
    return store.read(changes.DEGREES)


def stream_link_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append a positive training example for each edge addition in the stream."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_folder(spark, "stream_link_features", output))
    change_stream = inputs.stream("edge_changes")
    changes.append_positive_rows(
        change_stream, inputs.described_nodes(), store
    ).awaitTermination()
    return store.read(changes.POSITIVE_ROWS)


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count edge additions and removals per network and day, including late-arriving events."""
    store = Store(spark, output_folder(spark, "stream_daily_changes", output))
    change_stream = Inputs(spark, data_dir).stream("edge_changes")
    changes.count_daily_changes(change_stream, store).awaitTermination()
    return store.read(changes.DAILY_CHANGES)


def stream_run_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match run start and finish events as they arrive, and return hourly run statistics."""
    store = Store(spark, output_folder(spark, "stream_run_times", output))
    runs.monitor_runs(
        Inputs(spark, data_dir).stream("run_events"), store
    ).awaitTermination()
    return runs.read_hourly_stats(store)


def friendship_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship's validity intervals, for point-in-time queries of the graph."""
    inputs = Inputs(spark, data_dir)
    return history.friendship_history(
        stage(inputs.edges()), inputs.table("edge_changes")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood features for both endpoints as of just before each edge was added."""
    inputs = Inputs(spark, data_dir)
    return history.point_in_time_features(
        stage(inputs.edges()), inputs.table("edge_changes")
    )
