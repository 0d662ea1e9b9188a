"""Check invariants of the sampled training sets on the edge-case tables."""

from collections import Counter

import pytest

from kithlink.operators.sampling import Sampling
from kithlink.queries import datasets
from tests.brute_force import (
    CHANGES,
    EDGES,
    EDGES_AND_LOOPS,
    NETWORKS,
    features,
    get_neighbors,
    compute_overlap_features,
    get_edge_key,
)
from tests.support import assert_rows, rows

SAMPLING = Sampling(0.1)
SAMPLE_SIZES = {
    name: int(n * 0.1) for name, n in Counter(e[0] for e in EDGES_AND_LOOPS).items()
}


@pytest.fixture(scope="module")
def result(pool, tight_spark, awkward_dir):
    options = {
        datasets.temporal_link_dataset: {},
        datasets.link_dataset_with_topology: {"how": SAMPLING},
        datasets.link_dataset: {"how": SAMPLING},
        datasets.sample_positive: {"how": SAMPLING},
    }

    def run_query(query):
        return rows(query(tight_spark, awkward_dir, **options[query]))

    futures = {query: pool.submit(run_query, query) for query in options}
    return lambda query: futures[query].result()


def count_remaining_pairs(network, excluded_pairs):
    n = len(NETWORKS[network])
    return n * (n - 1) // 2 - sum(pair[0] == network for pair in excluded_pairs)


def assert_balanced(actual, positive_pairs, sizes):
    """Assert each network has the expected count of distinct rows per label and correct features."""
    expected = []
    for network, from_id, to_id, *_, label in actual:
        a, b = sorted((from_id - 1, to_id - 1))
        assert {a, b} <= NETWORKS[network].keys()
        assert (
            (network, a, b) in positive_pairs
            if label
            else (network, a, b) not in positive_pairs | EDGES
        )
        assert label or a != b
        a_neighbors = get_neighbors(network, a) - {b}
        b_neighbors = get_neighbors(network, b) - {a}
        scores = (
            compute_overlap_features(a_neighbors, b_neighbors)
            if a != b
            else (0, 0.0, len(a_neighbors) ** 2)
        )
        expected.append(
            (network, from_id, to_id, *features(network, a, b), *scores, label)
        )
    assert_rows(actual, set(expected))
    expected_counts = {
        (name, label): k for name, k in sizes.items() for label in (True, False) if k
    }
    assert Counter((row[0], row[-1]) for row in actual) == expected_counts


def test_positive_sample_is_exact_fraction_of_edges(result):
    sampled_pairs = [row[:3] for row in result(datasets.sample_positive)]
    assert len(set(sampled_pairs) & EDGES_AND_LOOPS) == len(sampled_pairs)
    assert Counter(pair[0] for pair in sampled_pairs) == Counter(SAMPLE_SIZES)


def test_training_sets_are_balanced_and_exclude_dense_networks(result):
    sizes = {
        name: k
        for name, k in SAMPLE_SIZES.items()
        if k <= 2 * count_remaining_pairs(name, EDGES)
    }
    actual = result(datasets.link_dataset_with_topology)
    assert_balanced(actual, EDGES_AND_LOOPS, sizes)
    assert_rows(result(datasets.link_dataset), [(*row[:-4], row[-1]) for row in actual])
    assert "complete" not in sizes


def test_temporal_sets_contain_all_future_edges_and_equally_many_negatives(result):
    added_edges = {
        get_edge_key(change) for change in CHANGES if change[4] == "add"
    } - EDGES
    future_edges = {
        pair
        for pair in added_edges
        if set(pair[1:]) <= NETWORKS.get(pair[0], {}).keys()
    }
    counts = Counter(pair[0] for pair in future_edges)
    sizes = {
        name: k
        for name, k in counts.items()
        if k <= count_remaining_pairs(name, EDGES | future_edges)
    }
    assert_balanced(result(datasets.temporal_link_dataset), future_edges, sizes)
