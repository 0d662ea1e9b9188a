"""Graph history: friendship validity intervals and point-in-time features for new edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.functions.numbers import safe_ratio
from kithlink.operators.adjacency import Adjacency
from kithlink.operators.changes import DECISION, change_problem, valid_changes
from kithlink.operators.graph import symmetrize_edges, edge_endpoints, drop_self_loops
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import rank_within, exclusive_running_sum
from kithlink.schema import NODE_KEY, PAIR_KEY
from kithlink.staging import stage


def friendship_history(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per validity interval, numbered per pair, with its opening and closing changes.

    Intervals from the initial ``edges`` have no opening change, and active intervals have no
    closing change. No-op changes are ignored. ``edges`` is scanned twice.
    """
    intervals, unchanged = _friendship_intervals(edges, changes)
    return intervals.unionByName(unchanged, allowMissingColumns=True)


def _friendship_intervals(
    edges: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the intervals of pairs with change events, and a single interval per remaining edge."""
    events = stage(valid_changes(changes).select(*PAIR_KEY, *DECISION).distinct())
    changed_pairs = Lookup(events.select(*PAIR_KEY).distinct(), PAIR_KEY)
    order_cols = ["changed_at", "change_id"]
    initial_edges = changed_pairs.attach(edges.select(*PAIR_KEY), "semi", stored=True)
    events = events.unionByName(
        initial_edges.withColumn("is_edge", F.lit(True)), allowMissingColumns=True
    )
    ranked = rank_within(events, PAIR_KEY, order_cols, "place")
    previous = ranked.selectExpr(*PAIR_KEY, "place + 1 as place", "is_edge as was_edge")
    transitions = ranked.join(previous, [*PAIR_KEY, "place"], "left").filter(
        "is_edge != (was_edge is true)"
    )

    def get_transition_value(is_edge: bool, name: str) -> Column:
        return F.max(F.when(F.col("is_edge") == is_edge, F.col(name)))

    intervals = (
        rank_within(transitions.drop("place"), PAIR_KEY, order_cols, "place")
        .groupBy(*PAIR_KEY, F.expr("(place + 1) div 2").alias("spell_no"))
        .agg(
            get_transition_value(True, "changed_at").alias("valid_from"),
            get_transition_value(False, "changed_at").alias("valid_to"),
            get_transition_value(True, "change_id").alias("opened_by"),
            get_transition_value(False, "change_id").alias("closed_by"),
        )
    )
    unchanged = changed_pairs.attach(
        edges.selectExpr(*PAIR_KEY, "1L as spell_no"), "anti", stored=True
    )
    return intervals, unchanged


def point_in_time_features(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute neighborhood features for each valid add event, using only strictly earlier changes.

    Features are derived from the graph of all edges that ever existed. Only pairs with change
    events then need to be filtered by their validity intervals.
    """
    changed, unchanged = _friendship_intervals(
        stage(drop_self_loops(edges).select(*PAIR_KEY)), changes
    )
    changed = stage(changed.drop("opened_by", "closed_by"))
    all_time_graph = Adjacency(
        unchanged.select(*PAIR_KEY).union(changed.select(*PAIR_KEY).distinct())
    )
    intervals = symmetrize_edges(changed, "valid_from", "valid_to")
    adds = changes.filter(change_problem().isNull() & (F.col("op") == "add"))
    adds = stage(adds.select("change_id", *PAIR_KEY, "changed_at").distinct())
    degrees = Lookup(
        _degrees_before(adds, intervals, all_time_graph),
        ["network", "changed_at", "node_id"],
    )
    pair_features = _pair_features_before(adds, intervals, all_time_graph)
    enriched = degrees.attach_ends(adds).join(pair_features, "change_id", "left")
    was_edge = F.coalesce("was_edge", F.lit(False))
    src_degree, dst_degree = (
        F.col(f"{end}_degree") - was_edge.cast("int") for end in ("src", "dst")
    )
    n_common = F.coalesce("n_common", F.lit(0))
    return enriched.select(
        "change_id",
        "network",
        was_edge.alias("was_edge"),
        src_degree.alias("src_degree"),
        dst_degree.alias("dst_degree"),
        n_common.alias("common_neighbors"),
        safe_ratio(n_common, src_degree + dst_degree - n_common).alias("jaccard"),
    )


def _degrees_before(
    adds: DataFrame, intervals: DataFrame, all_time_graph: Adjacency
) -> DataFrame:
    """Compute each endpoint's prior ``degree`` as a running sum, to avoid scanning hub lists."""
    query_points = edge_endpoints(adds, "changed_at").selectExpr("*", "0 as step")
    corrections = (
        intervals.select(*NODE_KEY, "neighbor")
        .distinct()
        .selectExpr(*NODE_KEY, "null", "-1")
    )
    baseline = all_time_graph.nodes.selectExpr(*NODE_KEY, "null", "degree").union(
        corrections
    )
    opened = intervals.selectExpr(*NODE_KEY, "valid_from", "1")
    closed = intervals.filter("valid_to is not null").selectExpr(
        *NODE_KEY, "valid_to", "-1"
    )
    deltas = (
        query_points.union(baseline)
        .union(opened)
        .union(closed)
        .groupBy(*NODE_KEY, "changed_at")
    )
    net_deltas = deltas.agg(F.sum("step").alias("step"))
    return exclusive_running_sum(
        net_deltas, NODE_KEY, ["changed_at"], "step", "degree"
    ).drop("step")


def _pair_features_before(
    adds: DataFrame, intervals: DataFrame, all_time_graph: Adjacency
) -> DataFrame:
    """Compute ``was_edge`` and ``n_common`` before each add from the all-time common neighbors."""
    is_active = "(valid_from < changed_at) is not false and (valid_to >= changed_at) is not false"

    def filter_active(df: DataFrame, node_col: str, neighbor_col: str) -> DataFrame:
        renamed = intervals.withColumnsRenamed(
            {"node_id": node_col, "neighbor": neighbor_col}
        )
        return (
            df.join(renamed, ["network", node_col, neighbor_col], "left")
            .filter(is_active)
            .select(*df.columns)
        )

    shared = adds.join(
        all_time_graph.shared_neighbors(adds.select(*PAIR_KEY).distinct()), PAIR_KEY
    )
    # A null neighbor represents the direct edge between the two endpoints.
    shared = filter_active(
        shared.withColumn("friend", F.coalesce("neighbor", "dst")), "src", "friend"
    )
    return (
        filter_active(shared, "dst", "neighbor")
        .groupBy("change_id")
        .agg(
            F.expr("bool_or(neighbor is null) as was_edge"),
            F.count("neighbor").alias("n_common"),
        )
    )
