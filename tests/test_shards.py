"""Tests for sharded iteration over networks too large for one task. All networks are synthetic."""

import random

import pytest

from kithlink.algorithms import communities, cores
from kithlink.operators.adjacency import Adjacency
from kithlink.schema import EDGES
from kithlink.settings import ROWS_PER_TASK
from tests.support import rows


def generate_clustered_network(name, n_nodes):
    """Generate edges mostly within 12-node clusters, using sparse positive and negative node IDs."""
    rng, pairs = random.Random(n_nodes), set()
    for a in range(n_nodes):
        cluster_neighbors = [a - a % 12 + rng.randrange(12) for _ in range(a % 5)]
        pairs |= {
            (min(a, b), max(a, b)) for b in [*cluster_neighbors, rng.randrange(n_nodes)]
        }
    return [(name, (a - 20) * 10**11, (b - 20) * 10**11) for a, b in sorted(pairs)]


def create_adjacency(spark, edges, rows_per_task=ROWS_PER_TASK.default):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK.key, rows_per_task)
    return Adjacency(session.createDataFrame(edges, EDGES))


def test_sharded_community_detection_matches_single_task_without_joins(
    spark, monkeypatch
):
    edges = generate_clustered_network("large", 96) + generate_clustered_network(
        "small", 24
    )
    original_settle = communities._settle
    adjacency = create_adjacency(spark, edges, 90)

    def settle_spy(links, *args):
        assert links.sparkSession is not adjacency.spark
        return original_settle(links, *args)

    monkeypatch.setattr(communities, "_settle", settle_spy)
    expected = rows(communities.detect_communities(create_adjacency(spark, edges)))
    assert rows(communities.detect_communities(adjacency)) == expected


def test_long_adjacency_lists_that_fit_together_do_not_reduce_batch_size(spark):
    clique = create_adjacency(
        spark, [("n", a, b) for b in range(60) for a in range(b)], 900
    )
    first_rows_df = clique.in_batches(
        clique.edges, lambda pairs, _: pairs.slice(0, 1), EDGES
    )
    assert first_rows_df.count() == 2


@pytest.mark.parametrize("n_followers", [0, 101])
def test_core_numbers_use_message_passing_only_for_degrees_over_task_limit(
    spark, monkeypatch, n_followers
):
    star_edges = [("star", 0, n + 1) for n in range(n_followers)] + [("star", 1, 2)]
    edges = (
        generate_clustered_network("large", 96)
        + generate_clustered_network("small", 24)
        + star_edges
    )
    adjacency = create_adjacency(spark, edges, 100)
    original_messaging = Adjacency.messaging
    messaging_networks = []

    def messaging_spy(self, *args, **kwargs):
        if self.spark is adjacency.spark:
            messaging_networks.extend(rows(self.edges.select("network").distinct()))
        return original_messaging(self, *args, **kwargs)

    monkeypatch.setattr(Adjacency, "messaging", messaging_spy)
    expected = rows(cores.core_numbers(create_adjacency(spark, edges)))
    assert rows(cores.core_numbers(adjacency)) == expected
    assert messaging_networks == [("star",)] * bool(n_followers)
