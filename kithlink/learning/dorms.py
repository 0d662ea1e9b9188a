"""Infers unknown dorms from the dorms of friends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.functions.features import unknown_to_null, same_known
from kithlink.learning import link_model
from kithlink.operators.graph import Graph, drop_self_loops
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY
from kithlink.staging import stage_with_metrics

# Model features per (node, candidate dorm). Candidates are the dorms of the node's friends.
_FEATURES = {
    "friends": "ln(votes)",
    "share_of_friends": "votes / n_voters",
    "behind_the_leader": "ln(most_votes / votes)",
    "same_year": "ln(1 + same_year)",
    "same_major": "ln(1 + same_major_index)",
    "same_high_school": "ln(1 + same_high_school)",
    "otherwise_unexplained": "ln(1 + unexplained)",
    "dorm_size": "ln((residents - int(label <=> true) + 0.5) / n_housed)",
}
_OTHER_ATTRIBUTES = ("year", "major_index", "high_school")


def infer_dorm(graph: Graph, held_out: Column) -> DataFrame:
    """Return a ``predicted_dorm`` for each node whose dorm is unknown or masked by ``held_out``.

    The dorms of a node's friends are ranked by a classifier trained on nodes with a known, unmasked
    dorm. It learns, for example, that a friend from the same high school is a weaker signal. Nodes
    with no friend in a known dorm fall back to the network's largest dorm. ``true_dorm`` holds the
    masked value for evaluation.
    """
    dorm = unknown_to_null(F.col("dorm"))
    nodes = Lookup(
        graph.nodes.withColumn("held_out", dorm.isNotNull() & held_out).select(
            *NODE_KEY,
            *_OTHER_ATTRIBUTES,
            F.when(~F.col("held_out"), dorm).alias("dorm"),
            F.when(F.col("held_out"), dorm).alias("true_dorm"),
        ),
        NODE_KEY,
    )
    nodes_by_dorm = nodes.table.filter("dorm is not null").groupBy("network", "dorm")
    dorm_sizes = Lookup(
        nodes_by_dorm.agg(F.count("*").alias("residents")), ["network", "dorm"]
    )
    network_stats = Lookup(
        dorm_sizes.table.groupBy("network").agg(
            F.sum("residents").alias("n_housed"),
            _best_dorm("residents").alias("largest"),
        ),
        ["network"],
    )
    candidates, metrics = stage_with_metrics(
        network_stats.attach(dorm_sizes.attach(_count_votes(graph.edges, nodes))),
        n_classes=F.max(F.col("label").cast("int"))
        - F.min(F.col("label").cast("int"))
        + 1,
    )
    vote_stats = candidates.groupBy(*NODE_KEY).agg(
        F.sum("votes").alias("n_voters"), F.max("votes").alias("most_votes")
    )
    candidates = Lookup(vote_stats, NODE_KEY).attach(candidates)
    unlabeled = candidates.filter("label is null")
    if metrics["n_classes"] == 2:
        scored = link_model.score(link_model.train(candidates, _FEATURES), unlabeled)
    else:
        scored = unlabeled.withColumn("score", F.col("votes"))
    predictions = scored.groupBy(*NODE_KEY).agg(_best_dorm("score").alias("likeliest"))
    target_nodes = nodes.table.filter("dorm is null").join(
        predictions, NODE_KEY, "left"
    )
    return network_stats.attach(target_nodes, "left").selectExpr(
        *NODE_KEY,
        "true_dorm is not null as held_out",
        "coalesce(likeliest, largest) as predicted_dorm",
        "true_dorm",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.filter("held_out").selectExpr(
        "count(*) as n_held_out",
        "avg(double(predicted_dorm <=> true_dorm)) as accuracy",
    )


def _best_dorm(score_col: str) -> Column:
    return F.min(F.struct(-F.col(score_col), "dorm"))["dorm"]


def _count_votes(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Count each node's friends per dorm. ``label`` is whether that dorm is the node's own."""
    match_flags = {
        f"same_{name}": same_known(F.col(f"src_{name}"), F.col(f"dst_{name}"))
        for name in _OTHER_ATTRIBUTES
    }
    return (
        nodes.attach_ends(drop_self_loops(edges))
        .withColumns(
            {**match_flags, "unexplained": 1 - F.greatest(*match_flags.values())}
        )
        .selectExpr(
            "network",
            "stack(2, src, dst_dorm, dst, src_dorm) as (node_id, dorm)",
            "src_dorm = dst_dorm as label",
            "unexplained",
            *match_flags,
        )
        .filter("dorm is not null")
        .groupBy(*NODE_KEY, "dorm", "label")
        .agg(
            F.count("*").alias("votes"),
            *[F.sum(name).alias(name) for name in ("unexplained", *match_flags)],
        )
    )
