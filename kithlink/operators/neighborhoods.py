"""Neighbourhood-based scores for nodes and node pairs."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.algorithms.blocks import Block, dispatch_by_size, dispatch_pairs_by_size
from kithlink.functions.hashing import hash_ids, hash_texts, uniform, hashes_to_uniform
from kithlink.functions.numbers import n_pairs, safe_ratio
from kithlink.operators.adjacency import Adjacency
from kithlink.operators.graph import edge_endpoints, canonical_pair, drop_self_loops
from kithlink.operators.list_arrays import AdjacencyLists, slice_by_cost
from kithlink.operators.lookup import Lookup, attach_lists
from kithlink.operators.ordering import rank_within
from kithlink.operators.pair_census import around_friends
from kithlink.schema import NODE_KEY, PAIR_KEY
from kithlink.staging import stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPOLOGY_FEATURES = [
    "src_degree",
    "dst_degree",
    "common_neighbors",
    "jaccard",
    "adamic_adar",
    "resource_allocation",
    "preferential_attachment",
]

# Tolerance so that floating-point error does not reject values exactly on a bound.
_EPSILON = 1e-9
# Identifies the original pair that a traversal step was expanded from.
_ORIGIN_KEY = ["network", "from_src", "from_dst"]
_WALK_COLUMNS = ["walks_1", "walks_2", "walks_3"]


def topology_features(pairs: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Add standard neighbourhood scores to every row. Self-pairs have no common neighbours.

    Endpoints are excluded from each other's neighbours, so the scores do not leak whether the pair
    is itself an edge.
    """
    schema = "src_degree long, dst_degree long, own_edge long, common_neighbors long, "
    schema += "adamic_adar double, resource_allocation double"
    src = F.col("src_degree")
    dst = F.col("dst_degree")
    common = F.col("common_neighbors")
    return (
        dispatch_pairs_by_size(
            adjacency, pairs, _neighbor_sums_in_task, _neighbor_sums_by_joins, schema
        )
        .withColumns(
            {
                "src_degree": src - F.col("own_edge"),
                "dst_degree": dst - F.col("own_edge"),
            }
        )
        .withColumns(
            {
                "jaccard": safe_ratio(common, src + dst - common),
                "preferential_attachment": src * dst,
            }
        )
        .select(*pairs.columns, *TOPOLOGY_FEATURES)
    )


def _neighbor_sums_in_task(
    lists: AdjacencyLists, src: np.ndarray, dst: np.ndarray
) -> list[np.ndarray]:
    sums = []
    for counts, neighbors in lists.shared(
        src, np.where(src == dst, len(lists.ids), dst)
    ):
        pair_idx, degrees = (
            np.repeat(np.arange(len(counts)), counts),
            lists.lengths[neighbors],
        )
        weights = 1 / np.log(degrees), 1 / degrees
        sums.append(
            [
                counts,
                *(np.bincount(pair_idx, weight, len(counts)) for weight in weights),
            ]
        )
    pair_stats = lists.lengths[src], lists.lengths[dst], lists.has(src, dst)
    return [*pair_stats, *map(np.concatenate, zip(*sums))]


def _neighbor_sums_by_joins(pairs: DataFrame, adjacency: Adjacency) -> DataFrame:
    common_neighbors = adjacency.shared_neighbors(_distinct_pairs(pairs, adjacency))
    sums = (
        adjacency.degrees.attach(common_neighbors, "left", {"node_id": "neighbor"})
        .groupBy(*PAIR_KEY)
        .agg(
            F.count_if(F.isnull("neighbor")).alias("own_edge"),
            F.count("neighbor").alias("common_neighbors"),
            F.sum(1 / F.log("degree")).alias("adamic_adar"),
            F.sum(1 / F.col("degree")).alias("resource_allocation"),
        )
    )
    scored = adjacency.degrees.attach_ends(_attach_pair_values(pairs, sums), "left")
    return scored.fillna(
        0, [name for name in scored.columns if name not in pairs.columns]
    )


def katz_scores(
    pairs: DataFrame, adjacency: Adjacency, damping: float = 0.05
) -> DataFrame:
    """Add ``walks_1`` to ``walks_3`` and their damped sum, ``katz``. Self-pairs are dropped."""
    schema = ", ".join(f"{name} long" for name in _WALK_COLUMNS)
    scored = dispatch_pairs_by_size(
        adjacency,
        drop_self_loops(pairs),
        _count_walks_in_task,
        _count_walks_by_joins,
        schema,
    )
    katz = sum(
        damping**length * F.col(name) for length, name in enumerate(_WALK_COLUMNS, 1)
    )
    return scored.withColumn("katz", katz)


def _count_walks_in_task(
    lists: AdjacencyLists, src: np.ndarray, dst: np.ndarray
) -> list[np.ndarray]:
    src_is_smaller = lists.lengths[src] <= lists.lengths[dst]
    walks_3 = np.zeros_like(src)
    smaller = np.where(src_is_smaller, src, dst)
    larger = np.where(src_is_smaller, dst, src)
    for chunk in slice_by_cost(lists.lengths[smaller]):
        pair_idx, neighbors = lists.step(smaller[chunk])
        np.add.at(
            walks_3[chunk], pair_idx, lists.n_shared(neighbors, larger[chunk][pair_idx])
        )
    return [lists.has(src, dst), lists.n_shared(src, dst), walks_3]


def _count_walks_by_joins(pairs: DataFrame, adjacency: Adjacency) -> DataFrame:
    distinct_pairs = stage(_distinct_pairs(pairs, adjacency))
    short_walks = adjacency.count_shared(distinct_pairs).selectExpr(
        *PAIR_KEY, "bigint(is_edge) as walks_1", "n_shared as walks_2"
    )
    step_counts = adjacency.count_shared(_first_steps(distinct_pairs, adjacency))
    walks_3 = (
        step_counts.groupBy(*_ORIGIN_KEY)
        .agg(F.sum("n_shared"))
        .toDF(*PAIR_KEY, "walks_3")
    )
    walks = short_walks.join(walks_3, PAIR_KEY, "full")
    return _attach_pair_values(pairs, walks).fillna(0, _WALK_COLUMNS)


def pair_distance(
    pairs: DataFrame, adjacency: Adjacency, farthest: int = 4
) -> DataFrame:
    """Add ``hops``, the shortest path length, or null if there is no path within ``farthest`` hops.

    Each length is checked only for pairs not already resolved by a shorter path.
    """
    unresolved = stage(_distinct_pairs(pairs, adjacency))
    within_two_hops = adjacency.count_shared(unresolved).filter(
        "is_edge or n_shared > 0"
    )
    resolved = [
        stage(within_two_hops.selectExpr(*PAIR_KEY, "if(is_edge, 1, 2) as hops"))
    ]
    for length in range(3, farthest + 1):
        unresolved = stage(unresolved.join(resolved[-1], PAIR_KEY, "anti"))
        reachable = _pairs_with_walk(unresolved, adjacency, length)
        resolved.append(stage(reachable.select(*PAIR_KEY, F.lit(length).alias("hops"))))
    distances = reduce(DataFrame.union, resolved).filter(F.col("hops") <= farthest)
    return _attach_pair_values(pairs, distances).withColumn(
        "hops", F.expr("if(src = dst, 0, hops)")
    )


def node_clustering(adjacency: Adjacency) -> DataFrame:
    """Compute each node's degree, triangle count and local clustering coefficient."""
    edges = adjacency.spread(adjacency.edges, *PAIR_KEY)
    endpoints = edge_endpoints(adjacency.count_shared(edges), "n_shared")
    # Halve the sum: each triangle is counted by two of the node's incident edges.
    triangles = endpoints.groupBy(*NODE_KEY).agg(
        F.shiftright(F.sum("n_shared"), 1).alias("triangles")
    )
    return (
        adjacency.everyone.join(triangles, NODE_KEY, "left")
        .fillna(0, ["triangles"])
        .withColumn("clustering", safe_ratio("triangles", n_pairs(F.col("degree"))))
    )


def approx_transitivity(
    adjacency: Adjacency, samples: int = 40_000, seed: int = 21
) -> DataFrame:
    """Estimate each network's fraction of closed wedges from at most about ``samples`` edges.

    Each edge is sampled in proportion to the maximum number of wedges it could close, and those it
    does close are weighted by the inverse sampling probability. The standard error is at most
    ``1 / sqrt(samples)`` on any graph, and results are exact for small networks.
    """
    strategies = (
        partial(fn, samples=samples, seed=seed)
        for fn in (_closed_wedges_in_block, _closed_wedges_by_joins)
    )
    wedge_counts = dispatch_by_size(
        adjacency, *strategies, "n_wedges long, n_closed double"
    )
    n_closed = F.col("n_closed").cast("decimal(38, 3)").cast("double")
    transitivity = F.least(safe_ratio(n_closed, "n_wedges"), F.lit(1.0))
    return wedge_counts.filter("n_wedges > 0").select(
        "network",
        "n_wedges",
        transitivity.alias("transitivity"),
        F.round(transitivity * F.col("n_wedges") / 3)
        .cast("bigint")
        .alias("approx_triangles"),
    )


def _closed_wedges_in_block(
    network: str, block: Block, samples: int, seed: int
) -> pa.Table:
    src, dst = (endpoint[block.src < block.dst] for endpoint in (block.src, block.dst))
    ids, degrees = block.ids, block.degrees
    n_wedges = (degrees * (degrees - 1) // 2).sum()
    max_closed = np.minimum(degrees[src], degrees[dst]) - 1
    sample_prob = np.minimum(max_closed / max(n_wedges, 1) * samples, 1.0)
    draws = hashes_to_uniform(
        hash_ids(ids[dst], hash_ids(ids[src], hash_texts(network, seed=seed)))
    )
    src, dst, sample_prob = (
        values[draws < sample_prob] for values in (src, dst, sample_prob)
    )
    n_shared = AdjacencyLists(pa.array(ids), block.src, block.dst).n_shared(src, dst)
    return pa.table(
        {"n_wedges": [n_wedges], "n_closed": [(n_shared / sample_prob).sum()]}
    )


def _closed_wedges_by_joins(adjacency: Adjacency, samples: int, seed: int) -> DataFrame:
    wedges = adjacency.nodes.groupBy("network").agg(
        F.sum(n_pairs(F.col("degree"))).alias("n_wedges")
    )
    networks = Lookup(wedges.filter("n_wedges > 0"), ["network"])
    max_closed = F.least("src_degree", "dst_degree") - 1
    sampled = (
        networks.attach(adjacency.degrees.attach_ends(adjacency.edges))
        .select(
            *PAIR_KEY,
            F.least(max_closed / F.col("n_wedges") * samples, F.lit(1.0)).alias(
                "chance"
            ),
        )
        .filter(uniform(seed, *PAIR_KEY) < F.col("chance"))
    )
    closed_wedges = (
        adjacency.count_shared(adjacency.spread(sampled, *PAIR_KEY))
        .groupBy("network")
        .agg(F.sum(F.col("n_shared") / F.col("chance")).alias("n_closed"))
    )
    return networks.table.join(closed_wedges, "network", "left")


def similar_neighborhoods(
    adjacency: Adjacency, threshold: float = 0.5, min_degree: int = 3
) -> DataFrame:
    """Find all node pairs whose neighbour sets have a Jaccard similarity of at least ``threshold``.

    Pairs with no hub in common are found by counting wedges inside tasks. Joins are used only to
    search among the neighbours of hubs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must lie above 0 and up to 1, not {threshold}")
    nodes = adjacency.nodes.filter(F.col("degree") >= min_degree)
    filter_pairs = partial(_similar_pairs, threshold=threshold)
    candidates = around_friends(
        nodes, adjacency, filter_pairs, "src long, dst long, total long"
    )
    if adjacency.has_hubs:
        hub_neighbors = nodes.join(adjacency.friends_of_hubs(), NODE_KEY, "semi")
        hub_candidates = _prefix_filter_candidates(
            hub_neighbors, adjacency, threshold, min_degree
        )
        candidates = candidates.union(hub_candidates)
    return (
        adjacency.count_shared(adjacency.spread(candidates, *PAIR_KEY).distinct())
        .selectExpr(*PAIR_KEY, "n_shared / (total - n_shared) as jaccard", "is_edge")
        .filter(F.col("jaccard") >= threshold)
    )


def _similar_pairs(
    wedges: Iterator[tuple[dict, dict, np.ndarray]], threshold: float
) -> pa.Table:
    matches = []
    for src, dst, n_shared in wedges:
        degree_sum = src["degree"] + dst["degree"]
        is_similar = n_shared / (degree_sum - n_shared) >= threshold
        columns = {"src": src["node_id"], "dst": dst["node_id"], "total": degree_sum}
        matches.append(
            pa.table({k: v[is_similar].astype(np.int64) for k, v in columns.items()})
        )
    return pa.concat_tables(matches)


def _prefix_filter_candidates(
    nodes: DataFrame, adjacency: Adjacency, threshold: float, min_degree: int
) -> DataFrame:
    """Return a superset of the similar pairs of ``nodes``, with their degree sum as ``total``.

    With adjacency lists sorted by ascending neighbour degree, two similar lists share c + 1
    neighbours in their prefixes (Xiao et al. 2008, "Efficient Similarity Joins for Near Duplicate
    Detection"). If neighbours are hashed into c buckets, two of those must share a bucket. Joining
    on same-bucket neighbour pairs therefore has no false negatives, and a single common hub is not
    enough to produce a candidate.
    """
    lists = adjacency.lists_of(nodes, "node_id", "degree")
    arcs = lists.select(*nodes.columns, F.explode("neighbors").alias("neighbor"))
    rename = {"node_id": "neighbor", "degree": "neighbor_degree"}
    arcs = adjacency.degrees.attach(arcs, rename=rename)
    ranked = rank_within(
        arcs, NODE_KEY, ["neighbor_degree", "neighbor"], "place", start=0
    )
    # Sets of sizes a and b meet the threshold if their overlap is at least this fraction of a + b.
    overlap_ratio = threshold / (1 + threshold) - _EPSILON
    degree = F.col("degree")

    def get_level(size: Column) -> Column:
        """Return log2 of the bucket count for the smaller set's size, or -1 for an overlap of 1."""
        overlap = F.ceil(2 * overlap_ratio * size)
        return F.when(
            overlap > 1, F.floor(F.log2(F.greatest(overlap / 3, F.lit(1))))
        ).otherwise(-1)

    def build_signatures(
        endpoint: str, min_overlap_ratio: float, min_size: Column
    ) -> DataFrame:
        max_overlap = F.col("degree") - F.col("place") + F.col("c")
        bucket = F.pmod(F.xxhash64("neighbor"), F.greatest("c", F.lit(1)))
        prefix = F.sort_array(
            F.collect_list(F.struct(max_overlap.alias("left"), "neighbor")), asc=False
        )
        return (
            ranked.withColumn(
                "level", F.explode(F.sequence(get_level(min_size), get_level(degree)))
            )
            .withColumn("c", F.floor(F.pow(F.lit(2), "level")))
            .filter(max_overlap >= min_overlap_ratio * F.col("degree"))
            .groupBy(*NODE_KEY, "degree", "c", bucket)
            .agg(prefix.alias("run"))
            .selectExpr(
                *NODE_KEY, "degree", "c", "run", "posexplode(run) as (i, later)"
            )
            .selectExpr(
                "network",
                "c",
                "explode(if(c = 0, array(later.neighbor), slice(run.neighbor, 1, i))) as earlier",
                "later.neighbor",
                f"node_id as {endpoint}",
                f"degree as {endpoint}_size",
                f"later.left as {endpoint}_left",
            )
        )

    min_match_size = F.greatest(
        F.ceil(degree * (threshold - _EPSILON)), F.lit(min_degree)
    )
    smaller = build_signatures("src", 2 * overlap_ratio, degree)
    larger = build_signatures("dst", threshold - _EPSILON, min_match_size)
    degree_sum = F.col("src_size") + F.col("dst_size")
    return (
        _join_in_chunks(smaller, larger, adjacency)
        .filter("src_size < dst_size or (src_size = dst_size and src < dst)")
        .filter(F.least("src_left", "dst_left") >= overlap_ratio * degree_sum)
        .withColumns(canonical_pair())
        .select(*PAIR_KEY, degree_sum.alias("total"))
    )


def _join_in_chunks(
    smaller: DataFrame, larger: DataFrame, adjacency: Adjacency
) -> DataFrame:
    """Join on the prefix signature, salting hot signatures into chunks to limit skew."""
    keys = ["network", "c", "earlier", "neighbor"]
    if adjacency.has_hubs:
        n_chunks = F.ceil(F.count("*") / adjacency.hub_degree).alias("n_chunks")
        hot_keys = Lookup(
            smaller.groupBy(*keys).agg(n_chunks).filter("n_chunks > 1"), keys
        )
        n_chunks = F.coalesce("n_chunks", F.lit(1))
        salt = F.pmod(F.xxhash64("src"), n_chunks)
        all_salts = F.explode(F.sequence(F.lit(0), n_chunks - 1))
        smaller = (
            hot_keys.attach(smaller, "left").withColumn("chunk", salt).drop("n_chunks")
        )
        larger = (
            hot_keys.attach(larger, "left")
            .withColumn("chunk", all_salts)
            .drop("n_chunks")
        )
        keys = [*keys, "chunk"]
    return adjacency.spread(larger, *keys).join(adjacency.spread(smaller, *keys), keys)


def _first_steps(pairs: DataFrame, adjacency: Adjacency) -> DataFrame:
    return adjacency.step_from_smaller_end(adjacency.spread(pairs, *PAIR_KEY))


def _pairs_with_walk(pairs: DataFrame, adjacency: Adjacency, length: int) -> DataFrame:
    """Return the distinct pairs connected by a walk of ``length`` edges (at least three)."""
    if length == 4:
        return _meet_in_the_middle(pairs, adjacency)
    return _origins_with_walk(_first_steps(pairs, adjacency), adjacency, length - 1)


def _origins_with_walk(
    steps: DataFrame, adjacency: Adjacency, length: int
) -> DataFrame:
    """Return the distinct origin pairs of steps that reach their target in ``length`` more hops."""
    if length == 2:
        completed = adjacency.count_shared(steps).filter("n_shared > 0")
    else:
        reachable = _pairs_with_walk(
            stage(steps.select(*PAIR_KEY).distinct()), adjacency, length
        )
        completed = Lookup(reachable, PAIR_KEY).attach(steps, "semi")
    return completed.select(*_ORIGIN_KEY).distinct().toDF(*PAIR_KEY)


def _meet_in_the_middle(pairs: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Find pairs connected by a four-edge walk by intersecting their two-hop frontiers.

    Frontiers are built inside tasks, are never shuffled and do not expand through hubs. Instead,
    each hub is checked for a three-edge walk to the other endpoint, once for all its neighbours.
    """
    non_hub_pairs = adjacency.without_hubs(
        adjacency.without_hubs(pairs, "src"), "dst"
    ).select(*PAIR_KEY)
    filter_pairs = partial(
        _filter_intersecting_frontiers, hub_degree=adjacency.hub_degree
    )
    reachable = adjacency.in_batches(
        non_hub_pairs, filter_pairs, non_hub_pairs.schema.toDDL(), with_friends=True
    )
    if adjacency.has_hubs:
        hubs = adjacency.friends_of_hubs().withColumnRenamed("hub", "item")
        steps = attach_lists(
            edge_endpoints(non_hub_pairs, "src", "dst"),
            hubs,
            NODE_KEY,
            adjacency.hub_degree,
        )
        steps = steps.selectExpr(
            *PAIR_KEY, "explode(items)", "if(node_id = src, dst, src)"
        )
        hub_steps = _first_steps(adjacency.with_a_hub(pairs), adjacency)
        reachable = reachable.union(
            _origins_with_walk(stage(hub_steps.union(steps)), adjacency, 3)
        )
    return reachable.distinct()


def _filter_intersecting_frontiers(
    pairs: pa.Table, lists: AdjacencyLists, hub_degree: int
) -> pa.Table:
    def build_frontier(endpoints: np.ndarray) -> np.ndarray:
        pair_idx, neighbors = lists.step(endpoints)
        is_non_hub = lists.lengths[neighbors] <= hub_degree
        neighbor_idx, two_hop_nodes = lists.step(neighbors[is_non_hub])
        return pair_idx[is_non_hub][neighbor_idx] << 32 | two_hop_nodes

    (src, dst), costs, intersects = (
        lists.ends(pairs),
        lists.walk_lengths(),
        np.zeros(len(pairs), bool),
    )
    for chunk in slice_by_cost(costs[src] + costs[dst]):
        # The lowest bit tags each entry's frontier: 0 for src, 1 for dst.
        tagged = np.sort(
            np.append(
                build_frontier(src[chunk]) << 1, build_frontier(dst[chunk]) << 1 | 1
            )
        )
        intersects[chunk.start + (tagged[1:][tagged[1:] ^ tagged[:-1] == 1] >> 33)] = (
            True
        )
    return pairs.filter(intersects)


def _distinct_pairs(pairs: DataFrame, adjacency: Adjacency) -> DataFrame:
    canonical = drop_self_loops(pairs).select(*PAIR_KEY).withColumns(canonical_pair())
    return adjacency.spread(canonical.distinct(), *PAIR_KEY)


def _attach_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Left-join ``values`` on the unordered pair, preserving duplicate rows and endpoint order."""
    keyed = pairs.withColumns(
        {"_low": F.least("src", "dst"), "_high": F.greatest("src", "dst")}
    )
    joined = Lookup(values, PAIR_KEY).attach(
        keyed, "left", {"src": "_low", "dst": "_high"}
    )
    return joined.drop("_low", "_high")
