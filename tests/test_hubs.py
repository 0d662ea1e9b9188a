"""Check that results stay exact and work scales linearly when many nodes share many hubs."""

import random
from itertools import combinations

import pytest

from kithlink import settings
from kithlink.operators import neighborhoods
from kithlink.operators.adjacency import Adjacency
from kithlink.schema import EDGES
from tests.brute_force import compute_overlap_features
from tests.support import assert_rows, build_neighbor_sets, rows


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(settings.HUB_DEGREE.key, 16)
    return session


def generate_follower_edges(n_followers, n_hubs, hubs_per_follower):
    """Link each follower to random hubs (negative IDs), and a few followers to each other."""
    rng = random.Random(n_followers)
    hubs = range(-n_hubs, 0)
    edges = [
        (hub, n)
        for n in range(n_followers)
        for hub in rng.sample(hubs, hubs_per_follower)
    ]
    return [
        ("n", *edge)
        for edge in edges + [(n, n + 1) for n in range(0, n_followers - 1, 7)]
    ]


def edges_to_neighbor_sets(edges):
    return build_neighbor_sets(
        {"matrix_entries": [(*e, 1) for e in edges], "attribute_rows": []}
    )["n"]


@pytest.mark.parametrize("threshold, min_degree", [(0.5, 3), (0.3, 1)])
def test_similar_neighborhoods_is_exact_and_prunes_hub_candidates(
    session, threshold, min_degree
):
    class CountingAdjacency(Adjacency):
        def count_shared(self, pairs):
            self.n_candidates = pairs.count()
            return super().count_shared(pairs)

    edges = generate_follower_edges(900, 40, 4) + [("n", 2000, 2001), ("n", 2000, 2002)]
    neighbors = edges_to_neighbor_sets(edges)
    adjacency = CountingAdjacency(session.createDataFrame(edges, EDGES))
    result_df = neighborhoods.similar_neighborhoods(adjacency, threshold, min_degree)
    pairs = combinations(
        sorted(n for n in neighbors if len(neighbors[n]) >= min_degree), 2
    )
    jaccards = {
        pair: compute_overlap_features(*map(neighbors.get, pair))[1] for pair in pairs
    }
    assert_rows(
        rows(result_df.select("src", "dst")),
        [p for p in jaccards if jaccards[p] >= threshold],
    )
    assert adjacency.n_candidates < sum(map(bool, jaccards.values())) / 5
