"""Tests that graph jobs keep shuffle volume proportional to graph size, on synthetic networks."""

from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlink.algorithms import communities, pagerank
from kithlink.functions import hashing
from kithlink.operators import history, neighborhoods
from kithlink.operators.adjacency import Adjacency
from kithlink.operators.sampling import Sampling
from kithlink.plans import updates
from kithlink.schema import ATTRIBUTES, EDGES
from kithlink.settings import BROADCAST_BYTES, HUB_DEGREE, ROWS_PER_TASK
from kithlink.sources.store import Store
from tests.support import assert_rows, compute_distances, build_neighbor_sets, rows

N = 120
# A ring lattice with three neighbors on each side, and a hub connected to 20 consecutive nodes.
RING = [("n", *sorted((a, (a + offset) % N))) for a in range(N) for offset in (1, 2, 3)]
RING_WITH_HUB = RING + [("n", a, N) for a in range(20)]


@pytest.fixture
def session(spark):
    """Create a session whose broadcast limit fits the ring's degrees but not its adjacency lists."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 6000)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture
def shuffled(session, monkeypatch):
    """Return a function that tracks a column's non-null count at each groupBy or repartition."""

    def track_column(column):
        counts, df_class = [], type(session.range(0))

        def wrap_with_counter(method):
            def wrapper(df, *keys):
                if df.sparkSession is session and column in df.columns:
                    counts.append(df.select(column).dropna().count())
                return method(df, *keys)

            return wrapper

        for name in ("groupBy", "repartition"):
            monkeypatch.setattr(
                df_class, name, wrap_with_counter(getattr(df_class, name))
            )
        return counts

    return track_column


def create_adjacency(session, edges):
    return Adjacency(session.createDataFrame(edges, EDGES))


def edges_to_neighbor_sets(edges):
    return build_neighbor_sets(
        {"matrix_entries": [(*e, 1) for e in edges], "attribute_rows": []}
    )["n"]


@pytest.mark.parametrize("rows_per_task", [1_000_000, 100])
def test_common_neighbor_count_does_not_shuffle_adjacency_lists(
    session, shuffled, rows_per_task
):
    session.conf.set(ROWS_PER_TASK.key, rows_per_task)
    neighbors = edges_to_neighbor_sets(RING)
    shuffle_counts = shuffled("src_neighbors")
    valid_pairs = RING + [("n", 9, 4)] * 2
    pairs_df = session.createDataFrame(
        valid_pairs + [("n", 1, None), ("n", -5, 1), (None, 1, 2)], EDGES
    )
    expected = [
        (n, a, b, len(neighbors[a] & neighbors[b]), b in neighbors[a])
        for n, a, b in valid_pairs
    ]
    assert_rows(rows(create_adjacency(session, RING).count_shared(pairs_df)), expected)
    assert sum(shuffle_counts) == 0


def build_two_cliques():
    return [
        ("n", a, b)
        for a, b in combinations(range(10), 2)
        if a // 5 == b // 5 or b == a + 1
    ]


def test_small_network_attribute_agreement_avoids_per_iteration_shuffles(
    session, shuffled
):
    shuffle_counts = shuffled("neighbor")
    communities_df = communities.detect_communities(
        create_adjacency(session, build_two_cliques())
    )
    attribute_exprs = (f"int(id div 5 + 1) as {name}" for name in ATTRIBUTES)
    nodes_df = session.range(10).selectExpr(
        "'n' as network", "id as node_id", *attribute_exprs
    )
    assert {
        row.adjusted_rand
        for row in communities.compute_attribute_agreement(
            communities_df, nodes_df
        ).collect()
    } == {1}
    assert sum(shuffle_counts) == 0


def test_numpy_hashes_match_spark_column_hashes(spark):
    ids = np.array([-(2**63), -7, 0, 1, 2**63 - 1])
    df = spark.createDataFrame(
        [(n, "Sør" * 20) for n in ids.tolist()], "id long, name string"
    )
    columns = (
        "id",
        F.xxhash64(F.lit("21"), "name", "id"),
        hashing.uniform("21", "name", "id"),
    )
    hashes = hashing.hash_ids(ids, hashing.hash_texts("21", "Sør" * 20))
    expected = zip(
        ids.tolist(), hashes.tolist(), hashing.hashes_to_uniform(hashes).tolist()
    )
    assert sorted(rows(df.select(*columns))) == list(expected)


def test_small_network_modularity_avoids_per_iteration_shuffles(session, shuffled):
    adjacency = create_adjacency(session, build_two_cliques())
    shuffle_counts = shuffled("neighbor")
    result_df = communities.modularity(
        adjacency, communities.detect_communities(adjacency)
    )
    assert_rows(rows(result_df), [("n", 21, 2, 20 / 21 - 0.5)])
    assert sum(shuffle_counts) == 0


def test_community_detection_uses_joins_only_for_networks_over_task_limit(
    session, monkeypatch
):
    session.conf.set(ROWS_PER_TASK.key, 21)
    joined_networks = set()
    original_weighted = communities._weighted

    def weighted_spy(links):
        if links.sparkSession is session:
            joined_networks.update(row.network for row in links.collect())
        return original_weighted(links)

    monkeypatch.setattr(communities, "_weighted", weighted_spy)
    edges = build_two_cliques() + [("large", 0, n) for n in range(1, 23)]
    result_df = communities.detect_communities(create_adjacency(session, edges))
    assert rows(result_df.drop("node_id").distinct()) == [
        ("large", 0, 23),
        ("n", 0, 5),
        ("n", 5, 5),
    ]
    assert joined_networks == {"large"}


def test_pagerank_skips_message_passing_for_networks_within_task_limit(
    session, shuffled
):
    shuffle_counts = shuffled("mass")
    result_df = pagerank.pagerank(create_adjacency(session, RING))
    assert_rows(rows(result_df), [("n", node, 1 / N) for node in range(N)])
    assert sum(shuffle_counts) == 0


def test_pair_distance_does_not_shuffle_frontiers(session, shuffled):
    session.conf.unset(BROADCAST_BYTES.key)
    session.conf.set(ROWS_PER_TASK.key, 300)
    session.conf.set(HUB_DEGREE.key, 12)
    pairs = [("n", a, b) for a in (0, 22, 60, N) for b in range(N + 2)]
    shuffle_counts = shuffled("middle")
    adjacency = create_adjacency(session, RING_WITH_HUB)
    neighbors = edges_to_neighbor_sets(RING_WITH_HUB)
    result_df = neighborhoods.pair_distance(
        session.createDataFrame(pairs, EDGES), adjacency
    )
    hops = [compute_distances(neighbors, a).get(b, 5) for _, a, b in pairs]
    assert_rows(
        rows(result_df),
        [(*pair, n if n <= 4 else None) for pair, n in zip(pairs, hops)],
    )
    assert sum(shuffle_counts) == 0


def test_single_task_rooted_pagerank_matches_message_passing(session, shuffled):
    adjacency = create_adjacency(session, RING_WITH_HUB)
    roots_df = session.createDataFrame([("n", N)], "network string, root_id long")
    expected = rows(pagerank.rooted_pagerank(adjacency, roots_df, steps=3))
    shuffle_counts = shuffled("is_own")
    assert_rows(rows(pagerank.rooted_pagerank(adjacency, steps=3)), expected)
    assert sum(shuffle_counts) == 0


def test_similar_neighborhoods_avoids_join_without_hubs(session, shuffled):
    neighbors = edges_to_neighbor_sets(RING)
    shuffle_counts = shuffled("earlier")
    result_df = neighborhoods.similar_neighborhoods(create_adjacency(session, RING))
    pairs = combinations(sorted(neighbors.items()), 2)
    scored_pairs = [
        ("n", a, b, len(x & y) / len(x | y), b in x) for (a, x), (b, y) in pairs
    ]
    assert_rows(rows(result_df), [row for row in scored_pairs if row[3] >= 0.5])
    assert sum(shuffle_counts) == 0


def create_add_changes(session, pairs):
    """Create an 'add' change event for each pair, with timestamps one second apart."""
    indexed_df = session.createDataFrame(
        list(enumerate(pairs)), f"id long, pair struct<{EDGES}>"
    )
    timestamp_exprs = (
        f"timestamp_seconds(id) as {name}_at" for name in ("changed", "received")
    )
    return indexed_df.selectExpr(
        "id as change_id", "pair.*", "'add' as op", *timestamp_exprs
    )


def test_point_in_time_features_check_timestamps_only_for_changed_edges(
    session, shuffled
):
    changes_df = create_add_changes(session, [("n", 0, 4), ("n", 7, 0), ("n", 4, 0)])
    shuffle_counts = shuffled("item")
    result_df = history.point_in_time_features(
        session.createDataFrame(RING, EDGES), changes_df
    )
    expected = [(0, False, 6, 6, 3), (1, False, 6, 7, 1), (2, True, 6, 7, 4)]
    assert rows(result_df.drop("network", "jaccard")) == expected
    assert sum(shuffle_counts) == 0


def test_large_change_batch_shuffles_few_stored_edges(session, shuffled, output):
    store = Store(session, output)
    pairs = [("n", a, a + 1 + a % 2) for a in range(200)]
    path_edges_df = session.range(5000).selectExpr(
        "'n' as network", "id as src", "id + 1 as dst"
    )
    updates.init_edge_table(store, path_edges_df)
    shuffle_counts = shuffled("is_edge")
    result_df = updates.get_superseding_changes(
        store, create_add_changes(session, pairs)
    ).select("src", "was_edge")
    assert_rows(rows(result_df), [(a, a % 2 == 0) for a in range(200)])
    assert max(shuffle_counts) < 500


def test_katz_scores_do_not_shuffle_adjacency_lists(session, shuffled):
    pairs_df = session.createDataFrame([("n", 0, 8)], EDGES)
    shuffle_counts = shuffled("src_neighbors")
    result_df = neighborhoods.katz_scores(pairs_df, create_adjacency(session, RING))
    assert rows(result_df.drop("katz")) == [("n", 0, 8, 0, 0, 3)]
    assert sum(shuffle_counts) == 0


def test_topology_features_do_not_shuffle_adjacency_lists(session, shuffled):
    pairs_df = session.createDataFrame([("n", 0, 4)], EDGES)
    shuffle_counts = shuffled("src_neighbors")
    result_df = neighborhoods.topology_features(
        pairs_df, create_adjacency(session, RING)
    )
    assert_rows(
        rows(result_df), [("n", 0, 4, 6, 6, 3, 1 / 3, 3 / np.log(6).item(), 0.5, 36)]
    )
    assert sum(shuffle_counts) == 0


def test_approx_transitivity_does_not_shuffle_adjacency_lists(session, shuffled):
    shuffle_counts = shuffled("src_neighbors")
    result_df = neighborhoods.approx_transitivity(create_adjacency(session, RING))
    assert_rows(rows(result_df), [("n", 15 * N, 0.6, 3 * N)])
    assert sum(shuffle_counts) == 0
