"""Tests for pair features and sampling on a hand-verified six-node network and generated ones."""

import hashlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from kithlink import schema
from kithlink.operators import sampling
from kithlink.operators.graph import Graph, numbered_graph
from kithlink.operators.pairs import pair_features
from kithlink.operators.sampling import LINK_COLUMNS, Sampler, Sampling, sample_positive
from kithlink.queries import datasets, datasets_sql
from kithlink.queries.inputs_sql import DECODED_GRAPH, DESCRIBED_PAIRS
from tests.support import arrow_to_rows, assert_rows, rows, run_sql

TINY_NODES = [
    (0, 1, 1, 10, 0, 5, 2006, 300),
    (1, 1, 2, 12, 0, 5, 2006, 100),
    (2, 2, 2, 10, 7, 0, 0, 0),
    (3, 0, 0, 0, 0, 0, 0, 100),
    (4, 0, 0, 15, 0, 6, 2009, 200),
    (5, 1, 1, 12, 0, 6, 2005, 0),
]
TINY_EDGES = [(0, 1), (0, 2), (1, 2), (2, 3), (3, 4)]


@pytest.fixture(scope="module")
def tiny(spark):
    return Graph(
        spark.createDataFrame([("tiny", *node) for node in TINY_NODES], schema.NODES),
        spark.createDataFrame([("tiny", *edge) for edge in TINY_EDGES], schema.EDGES),
    )


def create_graph(spark, edges_by_network):
    edges = [
        (name, *edge) for name, pairs in edges_by_network.items() for edge in pairs
    ]
    empty_attributes_df = spark.createDataFrame(
        [], schema.INPUT_TABLES["attribute_rows"]
    )
    return numbered_graph(
        spark.createDataFrame(edges, schema.EDGES), empty_attributes_df
    )


def collect_sampled_pairs(sample_df, label):
    return {(row.src, row.dst) for row in sample_df.collect() if row.label == label}


def test_pair_features_with_present_and_missing_attributes(spark, tiny):
    expected = [
        (1, 2, 1, 1, 0, 100, 300, 10, 12, 1, 0, True),
        (1, 3, 0, 0, 0, 0, 300, 10, 10, 0, 0, True),
        (2, 3, 0, 0, 0, 0, 100, 10, 12, 0, 1, True),
        (3, 4, 0, 1, 0, 0, 100, 0, 10, 0, 0, True),
        (4, 5, 0, 0, 2, 100, 200, 0, 15, 0, 0, True),
        (6, 3, 0, 0, 1, 0, 0, 10, 12, 0, 0, False),
        (5, 6, 1, 0, 4, 0, 200, 12, 15, 0, 0, False),
        (6, 1, 0, 0, 1, 0, 300, 10, 12, 1, 1, False),
    ]
    expected += [(b, a, *rest) for a, b, *rest in expected]
    pairs_df = spark.createDataFrame(
        [("tiny", row[0] - 1, row[1] - 1, row[-1]) for row in expected],
        f"{schema.EDGES}, label boolean",
    )
    assert_rows(
        rows(pair_features(pairs_df, tiny.nodes).select(*LINK_COLUMNS[1:])), expected
    )


def test_default_seed_samples_expected_pairs(tiny):
    def hash_edge(edge):
        state = 42
        for number in (int(hashlib.md5(b"21:pos:tiny").hexdigest()[:15], 16), *edge):
            state = xxhash.xxh64_intdigest(number.to_bytes(8, "little"), seed=state)
        return state

    sample_df = Sampler(tiny, Sampling(0.8)).balanced()
    assert collect_sampled_pairs(sample_df, True) == set(
        sorted(TINY_EDGES, key=hash_edge)[:4]
    )
    assert collect_sampled_pairs(sample_df, False) == {(3, 5), (5, 3), (3, 1), (5, 4)}


def test_unordered_negatives_have_lower_id_first(tiny):
    sample_df = Sampler(tiny, Sampling(0.8, unordered=True)).negatives()
    assert collect_sampled_pairs(sample_df, False) == {(3, 5), (1, 3), (4, 5), (1, 5)}


def test_network_under_100_edges_produces_empty_dataset(tiny):
    dataset_df = sampling.link_dataset(tiny)
    assert dataset_df.columns == LINK_COLUMNS and dataset_df.isEmpty()


@pytest.mark.parametrize("fraction", [-0.01, 1.01, float("nan")])
def test_rejects_out_of_range_fraction(fraction):
    with pytest.raises(ValueError, match="fraction"):
        Sampling(fraction)


def test_sample_size_is_truncated_and_sample_depends_on_seed(spark):
    edges_df = spark.range(100).selectExpr(
        "'path' as network", "id as src", "id + 1 as dst"
    )
    first, second = (
        collect_sampled_pairs(sample_positive(edges_df, Sampling(0.29, seed)), True)
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 28 and first != second


def test_dense_networks_return_all_non_edges_or_are_flagged(spark):
    complete_edges = list(combinations(range(21), 2))
    graph = create_graph(
        spark, {"complete": complete_edges, "all but one": complete_edges[1:]}
    )
    sampler = Sampler(graph)
    assert collect_sampled_pairs(sampler.negatives(), False) == {(0, 1), (1, 0)}
    assert rows(sampler.too_dense()) == [("complete", 2, 0)]
    with pytest.raises(ValueError, match="'complete'"):
        Sampler(graph, Sampling(strict=True))


def test_edges_and_non_edges_are_sampled_uniformly(spark):
    star_edges = [(0, 7), (0, 8), (0, 500), (8, 8)]
    graph = create_graph(spark, {f"copy {i}": star_edges for i in range(3000)})
    sampled_rows = Sampler(graph, Sampling(0.5)).balanced().collect()
    for label, n_candidates in ((True, 4), (False, 6)):
        counts = Counter(
            (row.src, row.dst) for row in sampled_rows if row.label == label
        )
        assert len(counts) == n_candidates
        assert all(
            n == pytest.approx(6000 / n_candidates, rel=0.1) for n in counts.values()
        )


def test_sampled_pairs_are_independent_of_margins(tight_spark):
    graph = create_graph(
        tight_spark, {"rings": [(i, i + j) for i in range(300) for j in (1, 2, 3)]}
    )

    def sample_with_margins(*margins):
        return rows(Sampler(graph, Sampling(0.7, margins=margins)).balanced())

    full_sort_sample = sample_with_margins(1000.0)
    assert (
        sample_with_margins(0.0, 3.0) == full_sort_sample
        and len(full_sort_sample) == 2 * 630
    )
    with pytest.raises(ValueError, match="short"):
        sample_with_margins(0.0)


def test_link_dataset_matches_reference_sql_on_largest_sample_tables(
    spark, data_root, output
):
    data_dir = str(data_root / "sf0.1")
    dataset_df = datasets.link_dataset(spark, data_dir, output)
    dataset_df.filter("label").write.parquet(f"{output}/drawn")
    # The choice of positives is unspecified, but they must be edges. SQL determines the rest.
    expected_sql = f"""WITH {DECODED_GRAPH}, pairs AS (
        SELECT network, src, dst, label FROM ({datasets_sql.SAMPLE_NEGATIVE})
        UNION SELECT e.network, src, dst, true FROM edges e JOIN '{output}/drawn/*.parquet' d
            ON (e.network, src + 1, dst + 1) = (d.network, from_id, to_id)
    ), {DESCRIBED_PAIRS} SELECT {", ".join(LINK_COLUMNS)} FROM features"""
    assert_rows(rows(dataset_df), arrow_to_rows(run_sql(expected_sql, data_dir)))
    class_counts = Counter(row[::12] for row in rows(dataset_df))
    assert all(
        n == class_counts[network, not label]
        for (network, label), n in class_counts.items()
    )
