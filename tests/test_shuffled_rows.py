"""Tests for neighborhood job shuffle volume, using Spark's stage metrics and synthetic networks."""

import uuid
from contextlib import contextmanager

import pytest

from kithlink.algorithms import reach
from kithlink.operators import neighborhoods
from kithlink.operators.adjacency import Adjacency
from kithlink.schema import EDGES
from kithlink.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import assert_rows, rows

N = 200
# A ring lattice with five neighbors on each side.
RING = [
    ("n", *sorted((a, (a + offset) % N))) for a in range(N) for offset in range(1, 6)
]
EDGE_CASE_PAIRS = [
    ("n", 3, 3),
    ("n", 1, None),
    ("n", -5, 1),
    (None, 1, 2),
    ("other", 1, 2),
]
PAIRS = (
    [("n", a, (a + a % 17) % N) for a in range(N)] + 2 * [("n", 9, 4)] + EDGE_CASE_PAIRS
)


def create_ring(spark, rows_per_task=ROWS_PER_TASK.default, broadcast_bytes=2000):
    """Build the ring. By default it fits in one task, but even its degrees can't be broadcast."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK.key, rows_per_task)
    session.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    return Adjacency(session.createDataFrame(RING, EDGES))


@contextmanager
def shuffling_under(spark, n_rows):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    assert (
        0
        < sum(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )
        < n_rows
    )


def test_small_network_sketches_are_not_shuffled(spark):
    adjacency = create_ring(spark)
    with shuffling_under(spark, 1.5 * len(RING)):
        actual = rows(reach.approx_distance_profile(adjacency))
    assert actual == [
        ("n", n, N, pytest.approx(10 * n * N, rel=0.1)) for n in range(1, 7)
    ]


@pytest.mark.parametrize("rows_per_task", [900, 1000])
def test_blockwise_and_single_task_sketches_match_broadcast_sketches(
    spark, rows_per_task
):
    expected = rows(
        reach.approx_two_hop_reach(create_ring(spark, broadcast_bytes=10**6))
    )
    assert (
        rows(reach.approx_two_hop_reach(create_ring(spark, rows_per_task))) == expected
    )


def test_small_network_katz_scores_do_not_shuffle_first_hops(spark):
    def compute_scores(adjacency):
        pairs_df = adjacency.spark.createDataFrame(PAIRS, EDGES)
        return rows(neighborhoods.katz_scores(pairs_df, adjacency))

    adjacency = create_ring(spark)
    with shuffling_under(spark, 1.5 * len(RING)):
        actual = compute_scores(adjacency)
    assert_rows(actual, compute_scores(create_ring(spark, 900, 10**4)))


def test_small_network_features_shuffle_each_pair_once(spark):
    def compute_features(adjacency):
        pairs_df = adjacency.spark.createDataFrame(6 * PAIRS, EDGES)
        timestamped_df = pairs_df.selectExpr("*", "timestamp_seconds(src) as seen_at")
        return rows(neighborhoods.topology_features(timestamped_df, adjacency))

    # The pairs span two batches, and the edges are replicated to each batch.
    adjacency = create_ring(spark, len(RING))
    with shuffling_under(spark, 2.5 * len(RING) + 6 * len(PAIRS)):
        actual = compute_features(adjacency)
    assert_rows(actual, compute_features(create_ring(spark, 900, 10**4)))


def test_networks_without_sampled_pairs_are_not_shuffled(spark):
    adjacency = create_ring(spark)
    pairs_df = adjacency.spark.createDataFrame([("other", 1, 2)], EDGES)
    with shuffling_under(spark, N):
        actual = rows(neighborhoods.topology_features(pairs_df, adjacency))
    assert actual == [("other", 1, 2, 0, 0, 0, 0.0, 0.0, 0.0, 0)]


@pytest.mark.parametrize("seed", [21, -(2**40)])
def test_single_task_and_join_based_transitivity_sample_same_edges(spark, seed):
    adjacency = create_ring(spark)
    with shuffling_under(spark, 1.5 * len(RING)):
        actual = rows(neighborhoods.approx_transitivity(adjacency, 300, seed))
    assert actual == rows(
        neighborhoods.approx_transitivity(create_ring(spark, 900, 10**4), 300, seed)
    )


def test_small_network_features_do_not_require_degree_table(spark):
    path_edges_df = spark.createDataFrame([("n", a, a + 1) for a in range(1000)], EDGES)
    pairs_df = spark.createDataFrame([("n", 0, 2)], EDGES)
    with shuffling_under(spark, 1100):
        result_df = neighborhoods.topology_features(pairs_df, Adjacency(path_edges_df))
        assert rows(
            result_df.select("src_degree", "dst_degree", "common_neighbors")
        ) == [(1, 2, 1)]
