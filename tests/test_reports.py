"""Tests for run log files and the run time report. The logs are synthetic."""

from statistics import NormalDist, stdev

import numpy as np
import pytest

from kithlink import cli
from kithlink.operators import run_times
from kithlink.queries import run_times as queries
from kithlink.queries.inputs import Inputs
from tests.awkward import CHAIN
from tests.support import rows


def create_run_log_df(spark, times):
    return spark.createDataFrame(
        [("spark", t) for t in times], "variant string, time_ms double"
    )


def test_identical_times_produce_one_bin_and_empty_density(spark):
    log_df = create_run_log_df(spark, [7.0, 7.0])
    assert rows(run_times.time_histogram(log_df)) == [("spark", 0, 7.0, 7.0, 2)]
    assert run_times.time_density(log_df).isEmpty()


def test_null_and_nan_times_produce_empty_histogram(spark):
    assert run_times.time_histogram(
        create_run_log_df(spark, [None, float("nan")])
    ).isEmpty()


def test_histogram_bins_include_lower_edge(spark):
    bin_edges = [0.1 + i * 0.6 / 49 for i in range(49)]
    histogram_df = run_times.time_histogram(
        create_run_log_df(spark, [*bin_edges, 0.7]), bins=49
    )
    assert [row.n_runs for row in histogram_df.orderBy("bin_no").collect()] == [
        1
    ] * 48 + [2]


def test_explicit_network_list_overrides_largest_networks(spark, awkward_dir):
    comparison_df = queries.compare_variants(
        spark, awkward_dir, [CHAIN, "unheard of", "nowhere"]
    )
    actual = [
        (*row[:3], row.py_ms is None)
        for row in comparison_df.orderBy("size_rank").collect()
    ]
    assert actual == [
        (CHAIN, 1, 20, False),
        ("nowhere", 2, 0, True),
        ("unheard of", 3, 0, False),
    ]


def test_approx_percentiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    log_pdf = (
        run_times.filter_timed_runs(Inputs(spark, data_dir).table("run_log"))
        .toArrow()
        .to_pandas()
    )
    estimates = rows(queries.approx_time_quantiles(spark, data_dir))
    assert len(estimates) == 10
    for variant, pct, n_runs, time_ms in estimates:
        times = np.sort(log_pdf.time_ms[log_pdf.variant == variant])
        ranks = np.flatnonzero(times == time_ms) + 1
        assert n_runs == len(times)
        assert np.abs(ranks - n_runs * pct / 100).min() <= 0.001 * n_runs + 1


def test_cli_runs_query_by_name(spark, awkward_dir, output):
    cli.main(["query", "mean_time", "--data", awkward_dir, "--result", output])
    assert ("constant", 150, 42.0) in rows(spark.read.parquet(output))
