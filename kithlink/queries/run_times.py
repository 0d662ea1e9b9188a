"""Queries for run logs and run-time statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kithlink.operators import run_times
from kithlink.plans import reports
from kithlink.queries.inputs import Inputs
from kithlink.sources.run_logs import filter_valid_runs
from kithlink.sources.tables import read_table
from kithlink.staging import output_folder


def write_run_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a numbered CSV log per variant from run start and finish events."""
    events = read_table(spark, data_dir, "run_events")
    return reports.log_runs(events, output_folder(spark, "write_run_log", output))


def read_run_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all CSV logs into one typed table, and quarantine malformed lines."""
    logs = Inputs(spark, data_dir).timing_logs()
    return reports.load_run_logs(logs, output_folder(spark, "read_run_logs", output))


def union_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid runs from the CSV logs with the existing ``run_log`` table."""
    data = Inputs(spark, data_dir)
    return run_times.union_run_logs(
        filter_valid_runs(data.timing_logs().parse()), data.table("run_log")
    )


def timing_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    networks: Sequence[str] | None = None,
) -> DataFrame:
    """Write the run-time report figures from the CSV logs, and summarise each variant."""
    logs = Inputs(spark, data_dir).timing_logs()
    return reports.timing_report(
        logs, output_folder(spark, "timing_report", output), networks
    )


def mean_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean run time per variant."""
    return run_times.mean_time(read_table(spark, data_dir, "run_log"))


def time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run-time histogram per variant using shared, automatically sized bins."""
    return run_times.time_histogram(read_table(spark, data_dir, "run_log"))


def time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of run times per variant."""
    return run_times.time_density(read_table(spark, data_dir, "run_log"))


def profile_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each run log column."""
    return run_times.profile_table(read_table(spark, data_dir, "run_log"))


def run_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's total, mean, median and tail times, and fastest and slowest network."""
    return run_times.run_time_summary(read_table(spark, data_dir, "run_log"))


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variant's run-time percentiles in one pass."""
    return run_times.approx_time_quantiles(read_table(spark, data_dir, "run_log"))


def variant_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speedup of the new variant over the old one for each network."""
    return run_times.variant_speedup(read_table(spark, data_dir, "run_log"))


def compare_variants(
    spark: SparkSession, data_dir: str, networks: Sequence[str] | None = None
) -> DataFrame:
    """Compare the variants' mean run times on the given networks (default: the ten largest)."""
    data = Inputs(spark, data_dir)
    return run_times.compare_variants(data.table("run_log"), data.edges(), networks)


def time_against_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress run time on edge count to estimate each variant's fixed and per-edge cost."""
    data = Inputs(spark, data_dir)
    return run_times.time_against_size(data.table("run_log"), data.edges())


def time_distribution_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's histogram from the CSV logs, with its density scaled to match."""
    return reports.distribution_chart(Inputs(spark, data_dir).timing_logs())
