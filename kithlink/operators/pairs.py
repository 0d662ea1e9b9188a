"""Attribute features for node pairs, and filtering of candidate pairs to true non-edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.functions.features import attribute_features
from kithlink.operators.attributes import mean_year
from kithlink.operators.bloom import possible_matches
from kithlink.operators.graph import Graph, drop_self_loops
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import rank_within
from kithlink.schema import NODE_KEY, PAIR_KEY
from kithlink.settings import ROWS_PER_TASK
from kithlink.staging import stage_with_metrics

_FEATURE_INPUTS = (
    "student_fac",
    "gender",
    "major_index",
    "dorm",
    "year",
    "high_school",
)


class NodeProfiles:
    """Reusable node attribute lookups for computing pair features.

    ``networks`` is an optional lookup with each network's precomputed ``mean_year``.
    """

    def __init__(self, nodes: DataFrame, networks: Lookup | None = None):
        self._has_vertex_ids = "vertex_id" in nodes.columns
        vertex_id_columns = ["vertex_id"] if self._has_vertex_ids else []
        self._nodes = Lookup(
            nodes.select(*NODE_KEY, *vertex_id_columns, *_FEATURE_INPUTS), NODE_KEY
        )
        self._networks = networks or Lookup(mean_year(self._nodes.table), ["network"])

    def enrich_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add both endpoints' attributes (null for unknown ids) and the network's mean year."""
        return self._nodes.attach_ends(self._networks.attach(pairs, "left"), "left")

    def features(self, pairs: DataFrame) -> DataFrame:
        """Add the endpoint vertex ids ``from_id`` and ``to_id`` and the nine features."""
        new_columns = {
            name: (
                F.col(f"{endpoint}_vertex_id")
                if self._has_vertex_ids
                else F.col(endpoint) + 1
            )
            for name, endpoint in (("from_id", "src"), ("to_id", "dst"))
        } | attribute_features()
        return self.enrich_pairs(pairs).select(
            *pairs.columns,
            *[column.alias(name) for name, column in new_columns.items()],
        )


def pair_features(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add vertex ids and the nine attribute features to every row of ``pairs``."""
    return NodeProfiles(nodes).features(pairs)


def distinct_candidates(candidates: DataFrame, order_column: str) -> DataFrame:
    """Deduplicate ordered pairs, keeping the minimum ``order_column`` and the count as ``n_draws``."""
    return candidates.groupBy(*PAIR_KEY).agg(
        F.min(order_column).alias(order_column), F.count("*").alias("n_draws")
    )


def reject_edges(
    candidates: DataFrame, edges: DataFrame, n_edges: int | None = None
) -> DataFrame:
    """Drop candidates that match an existing edge in either direction.

    Candidates are far fewer than edges, so a Bloom filter prunes the edges before the shuffle. This
    extra step is skipped if ``n_edges`` shows that all edges fit in a single task.
    """
    join_keys = ["network", "_low", "_high"]
    keyed_pairs = candidates.selectExpr(
        "*", "bigint(least(src, dst)) as _low", "bigint(greatest(src, dst)) as _high"
    )
    keyed_edges = edges.selectExpr(
        "network", "bigint(src) _low", "bigint(dst) _high", "true _is_edge"
    )
    if n_edges is None or n_edges > ROWS_PER_TASK.of(edges.sparkSession):
        keyed_pairs, metrics = stage_with_metrics(keyed_pairs, n_rows=F.count("*"))
        keyed_edges = possible_matches(
            keyed_edges, keyed_pairs.select(join_keys), metrics["n_rows"]
        )
    # An outer join lets adaptive query execution build the hash table on whichever side is smaller.
    return (
        keyed_pairs.join(keyed_edges, join_keys, "left")
        .filter("_is_edge is null")
        .select(*candidates.columns)
    )


def true_non_edges(candidates: DataFrame, graph: Graph) -> DataFrame:
    """Return distinct candidate pairs of different, non-adjacent nodes, ranked by first ``pair_id``."""
    distinct_pairs = distinct_candidates(drop_self_loops(candidates), "pair_id")
    valid_pairs = Lookup(graph.nodes.select(*NODE_KEY), NODE_KEY).attach_ends(
        distinct_pairs, "semi"
    )
    non_edges = reject_edges(valid_pairs, graph.edges).select(
        *PAIR_KEY, F.col("pair_id").alias("first_pair_id"), "n_draws"
    )
    return rank_within(non_edges, ["network"], ["first_pair_id"], "draw_rank")
