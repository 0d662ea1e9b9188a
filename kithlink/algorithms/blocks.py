"""Speed up iterative algorithms by first processing bounded blocks of nodes locally.

Each iteration over a whole network requires a shuffle, while an iteration within a block is almost
free. Each block is therefore solved as far as its internal edges allow, leaving only cross-block
work for the distributed iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithlink.operators.adjacency import Adjacency
from kithlink.operators.list_arrays import AdjacencyLists
from kithlink.operators.lookup import Lookup
from kithlink.schema import PAIR_KEY
from kithlink.settings import ROWS_PER_TASK
from kithlink.staging import stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Block(NamedTuple):
    """A subset of one network's nodes, indexed from 0 in ``ids`` order.

    ``src`` and ``dst`` hold the internal edges in both directions, sorted by ``src``. ``degrees``
    and their sum, ``total``, are computed over the whole network.
    """

    ids: np.ndarray
    degrees: np.ndarray
    total: int
    src: np.ndarray
    dst: np.ndarray


def compute_degree_totals(adjacency: Adjacency) -> Lookup:
    """Return a lookup of each network's degree sum, in the ``total`` column."""
    totals = adjacency.nodes.groupBy("network").agg(F.sum("degree").alias("total"))
    return Lookup(totals, ["network"])


def solve_blocks(
    adjacency: Adjacency,
    totals: Lookup,
    edges_per_block: int,
    solve: Callable[[Block], pa.Array],
    output_col: str,
) -> DataFrame:
    """Apply ``solve`` per block and return each non-isolated node's value in ``output_col``.

    Nodes are hash-partitioned into one block per ``edges_per_block`` edges in their network. Only
    intra-block edges are shuffled, so even a hub contributes at most one block's worth.
    """

    def block_id(node_col: str) -> Column:
        return F.pmod(
            F.xxhash64(node_col), F.ceil(F.col("total") / (2 * edges_per_block))
        )

    def group_by_block(df: DataFrame, node_col: str, *columns: str) -> GroupedData:
        keyed = df.select(
            F.col("network").alias("of"), block_id(node_col).alias("block"), *columns
        )
        return adjacency.spread(keyed, "of", "block").groupBy("of", "block")

    def solve_block(nodes: pa.Table, edges: pa.Table) -> pa.Table:
        block = _build_block(nodes.sort_by("node_id"), edges)
        return pa.table(
            {"network": nodes["of"], "node_id": block.ids, output_col: solve(block)}
        )

    nodes = totals.attach(adjacency.nodes, stored=True)
    internal = totals.attach(adjacency.edges, stored=True).where(
        block_id("src") == block_id("dst")
    )
    blocks = group_by_block(nodes, "node_id", "node_id", "degree", "total")
    return blocks.cogroup(group_by_block(internal, "src", "src", "dst")).applyInArrow(
        solve_block, f"network string, node_id long, `{output_col}` long"
    )


def dispatch_by_size(
    adjacency: Adjacency,
    in_block: Callable[[str, Block], pa.Table],
    by_joins: Callable[[Adjacency], DataFrame],
    schema: str,
) -> DataFrame:
    """Run an algorithm on every network, returning ``network`` plus the columns in ``schema``.

    A network whose edges fit in one task forms a self-contained block, so ``in_block`` runs all its
    iterations after a single shuffle. ``by_joins`` receives only the rows of larger networks. Both
    implementations must produce the same result.
    """
    result = apply_to_small_networks(adjacency, in_block, schema)
    large = get_large_networks(adjacency)
    return result.unionByName(by_joins(large)) if large else result


def by_longest_list(
    adjacency: Adjacency,
    in_shards: Callable[[Adjacency], DataFrame],
    by_joins: Callable[[Adjacency], DataFrame],
) -> DataFrame:
    """Run ``in_shards``, or ``by_joins`` for networks with an adjacency list too big for a task."""
    limit = ROWS_PER_TASK.of(adjacency.spark)
    if (adjacency.degrees.measures["highest"] or 0) <= limit:
        return in_shards(adjacency)
    skewed = adjacency.nodes.where(F.col("degree") > limit).select("network").distinct()
    skewed = Lookup(skewed, ["network"])
    if skewed.n_rows == adjacency.networks.n_rows:
        return by_joins(adjacency)
    shard_edges, join_edges = (
        skewed.attach(adjacency.edges, how, stored=True) for how in ("anti", "semi")
    )
    return in_shards(Adjacency(shard_edges)).unionByName(
        by_joins(Adjacency(join_edges))
    )


def get_large_networks(adjacency: Adjacency) -> Adjacency | None:
    """Return the networks whose edges do not fit in one task, or None if there are none."""
    networks = adjacency.networks
    limit = 2 * ROWS_PER_TASK.of(adjacency.spark)
    if (networks.measures["largest"] or 0) <= limit:
        return None
    return adjacency.of_large_networks


def apply_to_small_networks(
    adjacency: Adjacency,
    in_block: Callable[[str, Block], pa.Table],
    schema: str,
    condition: Column | str = "true",
) -> DataFrame:
    """Apply ``in_block`` to each ``network`` whose edges fit in one task.

    ``condition`` optionally filters these networks on the columns of ``adjacency.networks``.
    """
    edges = adjacency.networks.attach(adjacency.edges, stored=True).where(condition)
    limit = 2 * ROWS_PER_TASK.of(adjacency.spark)

    def solve_network(edges: pa.Table) -> pa.Table:
        ends = np.concatenate(
            [edges[end].to_numpy() for end in ("src", "dst")], dtype=np.int64
        )
        ids, src, degrees = np.unique(ends, return_inverse=True, return_counts=True)
        arcs = np.sort(src << 32 | np.roll(src, len(edges)))
        network = edges["network"][0]
        block = Block(ids, degrees, len(arcs), arcs >> 32, arcs & 0xFFFFFFFF)
        result = in_block(network.as_py(), block)
        return result.add_column(0, "network", pa.repeat(network, len(result)))

    small = adjacency.spread(
        edges.where(F.col("total") <= limit).select(*PAIR_KEY), "network"
    )
    return small.groupBy("network").applyInArrow(
        lambda table: solve_network(table), f"network string, {schema}"
    )


def dispatch_pairs_by_size(
    adjacency: Adjacency,
    pairs: DataFrame,
    in_task: Callable[[AdjacencyLists, np.ndarray, np.ndarray], list[np.ndarray]],
    by_joins: Callable[[DataFrame, Adjacency], DataFrame],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` to every row of ``pairs``.

    If a network's edges fit in one task, they are cogrouped with bounded batches of its pairs in a
    single shuffle, and ``in_task`` receives the adjacency lists and both endpoints' indices. Only
    pairs from larger networks use ``by_joins``. Both implementations must produce the same result.
    """
    pairs = stage(pairs)
    limit = ROWS_PER_TASK.of(adjacency.spark)
    counts = (
        pairs.groupBy("network").count().join(adjacency.totals.table, "network", "left")
    )
    n_batches = F.ceil(F.col("count") / limit).alias("_n_batches")
    sizes = counts.select(
        "network", n_batches, (F.col("total") > 2 * limit).alias("_is_large")
    )
    plan = Lookup(sizes, ["network"], n_large=F.count_if("_is_large"))
    planned = plan.attach(
        pairs.withColumn("_row", F.monotonically_increasing_id()), "left"
    )
    small_pairs = planned.where("_is_large is not true").select(
        *pairs.columns,
        F.expr(f"_row % coalesce(_n_batches, {adjacency.n_tasks}) as _batch"),
    )
    edges = plan.attach(adjacency.edges, stored=True).where("not _is_large")
    explode_batches = "explode(sequence(0, _n_batches - 1)) as _batch"
    edges = edges.selectExpr("network as network", "src", "dst", explode_batches)
    output_schema = StructType([*pairs.schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def solve_batch(batch: pa.Table, edges: pa.Table) -> pa.Table:
        lists = AdjacencyLists.of_edges(edges)
        columns = [
            *batch.drop_columns("_batch").columns,
            *in_task(lists, *lists.ends(batch)),
        ]
        return pa.table(columns, arrow_schema.names).cast(arrow_schema)

    def group_by_batch(df: DataFrame) -> GroupedData:
        return adjacency.spread(df, "network", "_batch").groupBy("network", "_batch")

    result = (
        group_by_batch(small_pairs)
        .cogroup(group_by_batch(edges))
        .applyInArrow(solve_batch, output_schema)
    )
    if not plan.measures["n_large"]:
        return result
    large_pairs = planned.where("_is_large").select(*pairs.columns)
    return result.unionByName(by_joins(large_pairs, adjacency.of_large_networks))


def _build_block(nodes: pa.Table, edges: pa.Table) -> Block:
    ids = nodes["node_id"].to_numpy()
    degrees = nodes["degree"].to_numpy()
    low, high = (np.searchsorted(ids, edges[end].to_numpy()) for end in ("src", "dst"))
    src = np.concatenate([low, high])
    dst = np.concatenate([high, low])
    order = np.argsort(src)
    return Block(ids, degrees, nodes["total"][0].as_py(), src[order], dst[order])
