"""Approximate k-hop neighbourhood sizes by propagating HyperLogLog sketches along edges.

A node's sketch represents its ball: all nodes within a given distance. Merging it with its
neighbours' sketches extends that distance by one hop (Boldi et al. 2011, "HyperANF"). Each step is
linear in the number of edges, regardless of how many nodes are reachable through hubs.

Sketches are large, so when they exceed the broadcast limit they are never shuffled per edge. A
network that fits in one task runs all its steps there. In larger networks, each sketch is sent
once to each block of nodes that needs it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithlink.algorithms.blocks import get_large_networks
from kithlink.operators.adjacency import IDS_PER_ROW, Adjacency, MessageFn, own
from kithlink.operators.graph import symmetrize_edges
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import exclusive_running_sum
from kithlink.schema import NODE_KEY, PAIR_KEY
from kithlink.session import clone_session
from kithlink.settings import BROADCAST_BYTES, ROWS_PER_TASK
from kithlink.staging import iteration, stage

# Fixed overhead of a sketch, on top of one byte per register.
_HEADER_BYTES = 40
# Number of sketch bytes that count as one row when sizing tasks.
_BYTES_PER_ROW = 128
# Maximum groups a task aggregates in memory before falling back to sort-based aggregation.
_GROUPS_IN_MEMORY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def approx_two_hop_reach(adjacency: Adjacency, sketch_bits: int = 11) -> DataFrame:
    """Return each node's degree and estimated count of other nodes within two hops (2.3% error)."""
    reach = F.greatest(F.col("size") - 1, F.col("degree")).alias("approx_reach")
    return _estimate_ball_sizes(adjacency, 2, sketch_bits).select(
        *NODE_KEY, "degree", reach
    )


def approx_distance_profile(
    adjacency: Adjacency, farthest: int = 6, sketch_bits: int = 9
) -> DataFrame:
    """Estimate the number of ordered node pairs within each number of ``hops``, per network."""
    # Sketch errors are correlated within a network, so correct by the whole-network sketch's error.
    network_sketch = F.hll_sketch_agg(F.xxhash64(*NODE_KEY), sketch_bits)
    networks = adjacency.nodes.groupBy("network").agg(
        F.count("*").alias("n_nodes"),
        (
            F.count("*")
            / F.hll_sketch_estimate(F.hll_union(network_sketch, network_sketch))
        ).alias("scale"),
    )
    sizes = adjacency.nodes.selectExpr("network", "1 as hops", "degree + 1 as size")
    if farthest > 1:
        sizes = sizes.union(
            _estimate_ball_sizes(adjacency, farthest, sketch_bits).select(
                *sizes.columns
            )
        )

    n = F.col("n_nodes")
    pairs = (
        F.round(F.col("size") * F.expr("if(hops = 1, 1.0d, scale)")).cast("bigint") - n
    )
    running_max = F.max(pairs).over(Window.partitionBy("network").orderBy("hops"))
    return (
        sizes.groupBy("network", "hops")
        .agg(F.sum("size").alias("size"))
        .join(networks, "network")
        .select(
            "network",
            "hops",
            "n_nodes",
            F.least(running_max, n * (n - 1)).alias("approx_pairs"),
        )
    )


def _estimate_ball_sizes(
    adjacency: Adjacency, farthest: int, sketch_bits: int
) -> DataFrame:
    """Return each node's ``degree`` and ball ``size`` for ``hops`` from 2 to ``farthest``."""
    spark = adjacency.spark
    sketch_bytes = _HEADER_BYTES + 2**sketch_bits
    by_messages = partial(
        _sizes_by_messages, farthest=farthest, sketch_bits=sketch_bits
    )
    if sketch_bytes * adjacency.degrees.n_rows <= BROADCAST_BYTES.of(spark):
        with adjacency.messaging(sketch_bytes) as send:
            return by_messages(adjacency.nodes, send)
    sketches_per_task = _BYTES_PER_ROW * ROWS_PER_TASK.of(spark) // sketch_bytes + 1
    # Sort-based aggregation would spill one sketch per edge. Leave headroom, since blocks are
    # assigned by hash and a task may get several.
    agg_session = clone_session(spark, {_GROUPS_IN_MEMORY: str(2 * sketches_per_task)})
    edges = adjacency.networks.attach(adjacency.edges, stored=True)
    small_network_edges = edges.filter(
        F.col("total") <= 2 * ROWS_PER_TASK.of(spark)
    ).select(*PAIR_KEY)
    partitioned_edges = adjacency.spread(
        stage(small_network_edges, agg_session), "network"
    )
    sizes = stage(_sizes_in_place(partitioned_edges, farthest, sketch_bits), spark)
    if large_networks := get_large_networks(adjacency):
        nodes = stage(large_networks.nodes, agg_session)
        sizes = sizes.union(
            by_messages(
                nodes,
                _make_block_sender(large_networks, sketches_per_task, agg_session),
            )
        )
    return sizes


def _sizes_in_place(edges: DataFrame, farthest: int, sketch_bits: int) -> DataFrame:
    """Estimate ball sizes from edges that are already partitioned by network.

    Each node's row includes its adjacency list, so no step needs a shuffle.
    """
    adjacency_lists = (
        symmetrize_edges(edges)
        .groupBy(*NODE_KEY)
        .agg(F.collect_list("neighbor").alias("friends"))
    )
    state = adjacency_lists.withColumns(
        {"ball": F.xxhash64(*NODE_KEY), "sizes": F.array().cast("array<long>")}
    )
    is_own = F.col("receiver") == F.col("node_id")
    carried_cols = [
        F.first(F.when(is_own, F.col(c)), True).alias(c) for c in ("friends", "sizes")
    ]
    for hops in range(1, farthest + 1):
        messages = state.selectExpr(
            "*", "explode(array_append(friends, node_id)) as receiver"
        )
        sketch_agg = (
            F.hll_union_agg("ball")
            if hops > 1
            else F.hll_sketch_agg("ball", sketch_bits)
        )
        state = (
            messages.groupBy("network", "receiver")
            .agg(*carried_cols, sketch_agg.alias("ball"))
            .withColumnRenamed("receiver", "node_id")
            .withColumn("sizes", F.array_append("sizes", F.hll_sketch_estimate("ball")))
        )
    exploded = state.selectExpr(
        *NODE_KEY, "bigint(size(friends)) as degree", "posexplode(sizes)"
    )
    return exploded.filter("pos > 0").selectExpr(
        *NODE_KEY, "degree", "pos + 1 as hops", "col as size"
    )


def _make_block_sender(
    adjacency: Adjacency, nodes_per_block: int, spark: SparkSession
) -> MessageFn:
    """Build a sender like ``adjacency.messaging`` that fans out only in the receiving task."""
    blocks_for_edges = F.sum("degree") / (IDS_PER_ROW * ROWS_PER_TASK.of(spark))
    n_blocks = F.ceil(
        F.greatest(F.count("*") / nodes_per_block, blocks_for_edges)
    ).alias("n_blocks")
    block_counts = adjacency.nodes.groupBy("network").agg(n_blocks)
    block_ranges = Lookup(
        exclusive_running_sum(block_counts, [], ["network"], "n_blocks", "first"),
        ["network"],
    )
    n_tasks = block_ranges.table.agg(F.sum("n_blocks")).first()[0]
    self_loops = adjacency.nodes.select(*NODE_KEY, F.col("node_id").alias("neighbor"))
    arcs = block_ranges.attach(
        symmetrize_edges(adjacency.edges).unionByName(self_loops), stored=True
    )
    block = (
        (F.col("first") + F.pmod(F.xxhash64("neighbor"), "n_blocks"))
        .cast("int")
        .alias("block")
    )
    routes = adjacency.spread(
        arcs.select(*NODE_KEY, block, "neighbor"), *NODE_KEY, "block"
    )
    routes = routes.groupBy(*NODE_KEY, "block").agg(
        F.collect_list("neighbor").alias("receivers")
    )
    routes = stage(routes, spark)

    def send(senders: DataFrame) -> DataFrame:
        payload = [name for name in senders.columns if name not in NODE_KEY]
        partitioned = adjacency.spread(senders, *NODE_KEY).hint("shuffle_hash")
        routed = (
            adjacency.spread(routes, *NODE_KEY)
            .join(partitioned, NODE_KEY)
            .repartitionById(n_tasks, "block")
        )
        return routed.selectExpr("*", "explode(receivers) as receiver").selectExpr(
            "block",
            "network",
            "receiver as node_id",
            "receiver = node_id as is_own",
            *payload,
        )

    return send


def _sizes_by_messages(
    nodes: DataFrame, send: MessageFn, farthest: int, sketch_bits: int
) -> DataFrame:
    def aggregate_messages(messages: DataFrame, sketch_agg: Column) -> DataFrame:
        # Also grouping by block avoids reshuffling messages that are already partitioned by it.
        grouped = messages.groupBy(*NODE_KEY, *{"block"}.intersection(messages.columns))
        return stage(grouped.agg(own("degree"), sketch_agg.alias("ball")).drop("block"))

    with iteration(nodes.sparkSession) as loop:
        members = send(nodes.withColumn("member", F.xxhash64(*NODE_KEY)))
        sketches = aggregate_messages(members, F.hll_sketch_agg("member", sketch_bits))
        for hops, _ in zip(range(2, farthest + 1), loop):
            sketches = aggregate_messages(send(sketches), F.hll_union_agg("ball"))
            size = F.hll_sketch_estimate("ball").alias("size")
            sizes = loop.set_aside(
                sketches.select(*NODE_KEY, "degree", F.lit(hops).alias("hops"), size)
            )
    return sizes
