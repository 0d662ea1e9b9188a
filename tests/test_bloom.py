import pytest

from kithlink.operators.bloom import possible_matches
from kithlink.operators.pairs import reject_edges
from kithlink.settings import BROADCAST_BYTES
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "limit, most", [(1 << 20, 1_500), (24 * 60, 6_000), (24 * 10, 20_000), (0, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, limit)
    df = session.range(20_000).selectExpr(
        "string(id % 7) network", "id node_id", "-id other"
    )
    keys_df = df.filter("node_id % 20 = 0").select("network", "node_id")
    filtered_df = possible_matches(df, keys_df, 1_000)
    node_ids = [row.node_id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns
    assert set(node_ids) >= set(range(0, 20_000, 20))
    assert len(set(node_ids)) == len(node_ids) <= most


def test_empty_key_set_filters_out_all_rows(spark):
    assert possible_matches(spark.range(100), spark.range(0), 0).isEmpty()


@pytest.mark.parametrize("n_edges", [None, 5_000, 10**9])
def test_reject_edges_returns_same_rows_with_and_without_prefilter(spark, n_edges):
    edges_df = spark.range(5_000).selectExpr("'a' network", "id src", "id + 1 dst")
    expected = [("a", 3, 5), ("a", 3, 5), ("b", 3, 4), ("a", 7, 7)]
    candidate_rows = [*expected, ("a", 3, 4), ("a", 10, 9)]
    candidates_df = spark.createDataFrame(
        candidate_rows, "network string, src int, dst int"
    )
    result_df = reject_edges(candidates_df, edges_df, n_edges)
    assert ("LeftSemi" in get_executed_plan(result_df)) == (n_edges != 5_000)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
