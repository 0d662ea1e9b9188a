"""Neighbor lookups on graphs without self-loops, with bounded work per row even for hub nodes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kithlink.operators.graph import (
    symmetrize_edges,
    degrees,
    edge_endpoints,
    drop_self_loops,
)
from kithlink.operators.list_arrays import AdjacencyLists, intersect
from kithlink.operators.lookup import Lookup
from kithlink.schema import NODE_KEY, PAIR_KEY
from kithlink.settings import (
    BROADCAST_BYTES,
    HUB_DEGREE,
    ROWS_PER_TASK,
    num_tasks_for_rows,
)
from kithlink.staging import persistent, stage, stage_with_metrics

MessageFn = Callable[[DataFrame], DataFrame]

# Number of adjacency list ids that count as one row when sizing tasks.
IDS_PER_ROW = 8


def own(name: str) -> Column:
    """Build an aggregate that selects a node's own value from its incoming messages."""
    return F.expr(f"max(if(is_own, {name}, null)) as {name}")


class Adjacency:
    """Adjacency index over the edges of all networks, excluding self-loops.

    Each node's neighbors are stored as one short list. To avoid skew, a hub's neighbors are
    hash-partitioned into chunks, so no row, group or task holds a hub's entire list.

    ``everyone`` contains all nodes with their ``degree``, including those that only have a
    self-loop or only appear in ``extra_nodes``. ``nodes`` contains those with at least one neighbor.

    Set ``stored`` to skip staging if the edges stay materialized for the lifetime of the index.
    """

    def __init__(
        self,
        edges: DataFrame,
        extra_nodes: DataFrame | None = None,
        stored: bool = False,
    ):
        self.spark = spark = edges.sparkSession
        edges = edges.select(*PAIR_KEY)
        n_edges = F.expr("count_if(src != dst)")
        if stored:
            metrics = edges.agg(n_edges.alias("n_edges")).first()
        else:
            edges, metrics = stage_with_metrics(edges, n_edges=n_edges)
        self.edges = drop_self_loops(edges)
        self.n_edges = metrics["n_edges"]
        self.n_tasks = num_tasks_for_rows(spark, 2 * self.n_edges)
        self.hub_degree = HUB_DEGREE.of(spark)
        self._all_edges = edges
        self._further_nodes = extra_nodes
        self._context = copy_context()

    @cached_property
    def degrees(self) -> Lookup:
        """Node degrees, computed lazily in the staging scope where the index was created."""
        return self._context.copy().run(
            Lookup,
            degrees(self._all_edges, self._further_nodes),
            NODE_KEY,
            highest=F.max("degree"),
            squares=F.expr("sum(double(degree) * degree)"),
        )

    @cached_property
    def everyone(self) -> DataFrame:
        return self.degrees.table

    @cached_property
    def nodes(self) -> DataFrame:
        return self.everyone.filter("degree > 0")

    @cached_property
    def n_two_step_walks(self) -> int:
        return int(self.degrees.measures["squares"] or 0)

    @cached_property
    def has_hubs(self) -> bool:
        return (self.degrees.measures["highest"] or 0) > self.hub_degree

    def arcs(self) -> DataFrame:
        """Return each edge in both directions: ``node_id``, ``neighbor`` and ``neighbor_degree``."""
        rename = {"node_id": "neighbor", "degree": "neighbor_degree"}
        return self.degrees.attach(symmetrize_edges(self.edges), rename=rename)

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition rows across all tasks ahead of a fan-out step."""
        return df.repartition(self.n_tasks, *keys)

    def per_chunk(self, df: DataFrame, degree_col: str) -> DataFrame:
        """Replicate each row per adjacency list ``chunk``, based on degree. No-op without hubs."""
        if not self.has_hubs:
            return df
        return df.selectExpr(
            "*", f"explode(sequence(0, {self._last_chunk(degree_col)})) as chunk"
        )

    def lists_of(self, df: DataFrame, node_col: str, degree_col: str) -> DataFrame:
        """Join each row to every chunk of its node's adjacency list, adding ``neighbors``."""
        return self._lists.attach(
            self.per_chunk(df, degree_col), rename={"node_id": node_col}
        )

    def with_short_lists(self, nodes: DataFrame) -> DataFrame:
        """Add the full ``neighbors`` list to already materialized nodes, or null for hubs."""
        lists = self._lists
        if self.has_hubs:
            non_hub_lists = self._hubs.attach(lists.table, "anti", stored=True)
            lists = Lookup(non_hub_lists.drop("chunk"), NODE_KEY)
        return lists.attach(nodes, "left", stored=True)

    def step_from_smaller_end(self, pairs: DataFrame) -> DataFrame:
        """Pair each neighbor (``src``) of the lower-degree endpoint with the other one (``dst``).

        The original pair is kept as ``from_src`` and ``from_dst``. A hub is only expanded when
        paired with a hub of at least the same degree. Pairs with an isolated endpoint yield no rows.
        """
        oriented = self.degrees.attach_ends(pairs.select(*PAIR_KEY)).selectExpr(
            "network",
            "src as from_src",
            "dst as from_dst",
            "if(src_degree <= dst_degree, src, dst) as smaller",
            "if(src_degree <= dst_degree, dst, src) as larger",
            "least(src_degree, dst_degree) as degree",
        )
        return self.lists_of(oriented, "smaller", "degree").selectExpr(
            "network",
            "from_src",
            "from_dst",
            "explode(neighbors) as src",
            "larger as dst",
        )

    def shared_neighbors(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair and common ``neighbor``. The pairs must be distinct.

        A pair that is itself an edge gets an extra row with a null ``neighbor``.
        """
        if self.has_hubs:
            pairs = stage(pairs)
        shared = self._intersect_lists(pairs, with_ids=True).selectExpr(
            *PAIR_KEY,
            "explode(if(is_edge, array_append(shared, bigint(null)), shared)) as neighbor",
        )
        if not self.has_hubs:
            return shared
        return shared.unionByName(self._probe_hubs(self.with_a_hub(pairs)))

    def count_shared(self, pairs: DataFrame) -> DataFrame:
        """Add the common neighbor count ``n_shared`` and the ``is_edge`` flag.

        Non-adjacent pairs with no common neighbors may be dropped.
        """
        if self.has_hubs:
            pairs = stage(pairs)
        non_hub_counts = self._intersect_lists(pairs).select(
            *pairs.columns, "n_shared", "is_edge"
        )
        if not self.has_hubs:
            return non_hub_counts
        hub_pairs = self.with_a_hub(pairs)
        hub_counts = (
            self._probe_hubs(hub_pairs.select(*PAIR_KEY).distinct())
            .groupBy(*PAIR_KEY)
            .agg(
                F.count("neighbor").alias("n_shared"),
                F.expr("bool_or(neighbor is null) is_edge"),
            )
        )
        return non_hub_counts.unionByName(
            Lookup(hub_counts, PAIR_KEY).attach(hub_pairs)
        )

    def in_batches(
        self,
        pairs: DataFrame,
        batch_fn: Callable[[pa.Table, AdjacencyLists], pa.Table],
        schema: str,
        with_friends: bool = False,
    ) -> DataFrame:
        """Apply ``batch_fn`` to bounded per-network batches of pairs and their adjacency lists.

        Each endpoint's list is shuffled once per batch, however many pairs use it. Pairs with the
        same ``src`` share a batch. ``with_friends`` adds the lists of the endpoints' non-hub neighbors.
        """
        pairs = stage(pairs)
        rows_per_task = ROWS_PER_TASK.of(self.spark)
        length = F.greatest(
            F.least("usual_length", F.lit(self.hub_degree)), F.lit(IDS_PER_ROW)
        )
        fits_batch = F.col("total") <= 2 * rows_per_task
        marginal_length = F.greatest(
            F.least("further_length", length), F.lit(IDS_PER_ROW)
        )
        ids_per_pair = F.when(fits_batch, length).otherwise(
            length**2 if with_friends else marginal_length
        )
        n_batches = F.ceil(
            F.col("count") * ids_per_pair / (IDS_PER_ROW * rows_per_task)
        ).alias("_n_batches")
        counts = pairs.groupBy("network").count().join(self.networks.table, "network")
        plan = Lookup(
            counts.select("network", n_batches, fits_batch.alias("_is_whole")),
            ["network"],
        )
        batch_id = F.pmod(F.xxhash64("src"), "_n_batches")
        batched_pairs = plan.attach(pairs, stored=True).withColumn("_batch", batch_id)

        # If all of a network's lists fit in one batch, replicating them is cheaper than a lookup join.
        lists = plan.attach(self._lists.table, stored=True).filter("_is_whole")
        lists = lists.selectExpr(
            *NODE_KEY, "neighbors", "explode(sequence(0, _n_batches - 1)) _batch"
        )
        if (self.networks.measures["largest"] or 0) > 2 * rows_per_task:
            large_network_lists = plan.attach(self._lists.table, stored=True).filter(
                "not _is_whole"
            )

            def fetch_lists(requests: DataFrame) -> DataFrame:
                node_batches = (
                    requests.distinct()
                    .groupBy(*NODE_KEY)
                    .agg(F.collect_list("_batch").alias("by"))
                )
                matched = large_network_lists.join(node_batches, NODE_KEY)
                return matched.select(
                    *NODE_KEY, "neighbors", F.explode("by").alias("_batch")
                )

            requests = edge_endpoints(batched_pairs.filter("not _is_whole"), "_batch")
            if with_friends:
                neighbors = fetch_lists(requests).selectExpr(
                    "network", "explode(neighbors) node_id", "_batch"
                )
                requests = requests.union(self.without_hubs(neighbors))
            lists = lists.union(fetch_lists(requests))

        def group_by_batch(df: DataFrame, columns: list[str]) -> GroupedData:
            # Alias the columns to avoid ambiguous references when both sides share the same source.
            aliased = df.select(
                *[F.col(name).alias(name) for name in (*columns, "_batch")]
            )
            return self.spread(aliased, "network", "_batch").groupBy(
                "network", "_batch"
            )

        cogrouped = group_by_batch(batched_pairs, pairs.columns).cogroup(
            group_by_batch(lists, [*NODE_KEY, "neighbors"])
        )
        return cogrouped.applyInArrow(
            lambda batch, batch_lists: batch_fn(
                batch.drop_columns("_batch"), AdjacencyLists.of(batch_lists)
            ),
            schema,
        )

    def without_hubs(self, df: DataFrame, node_col: str = "node_id") -> DataFrame:
        """Drop rows whose ``node_col`` refers to a hub."""
        return (
            self._hubs.attach(df, "anti", {"node_id": node_col})
            if self.has_hubs
            else df
        )

    def with_a_hub(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs with at least one hub endpoint."""
        joined = self._hubs.attach_ends(pairs, "left")
        return joined.filter("coalesce(src_degree, dst_degree) is not null").select(
            *pairs.columns
        )

    def friends_of_hubs(self) -> DataFrame:
        """Return one row per ``node_id`` and adjacent ``hub``."""
        return self._hub_arcs.table.selectExpr(
            "network", "neighbor as node_id", "node_id as hub"
        )

    def mark_hub_edges(self, pairs: DataFrame) -> DataFrame:
        """Add ``is_edge`` to pairs whose ``dst`` is a hub."""
        joined = self._hub_arcs.attach(
            pairs, "left", {"node_id": "dst", "neighbor": "src"}
        )
        return joined.fillna(False, ["is_edge"])

    @contextmanager
    def messaging(self, payload_bytes: int = 16) -> Iterator[MessageFn]:
        """Yield a ``send`` function for iterative message passing.

        Callers must stage their result inside the ``with`` block, while the lists are cached.

        ``send`` takes at most one row per node, with ``network``, ``node_id``, ``degree`` and up to
        ``payload_bytes`` of payload. It returns one copy per neighbor, plus one for the node itself
        flagged ``is_own``. Each task handles one range of networks, so its messages target few
        nodes and benefit from map-side aggregation before the shuffle.
        """
        state_bytes = (
            self.degrees.measures["n_bytes"] or 0
        ) + payload_bytes * self.degrees.n_rows
        can_broadcast = state_bytes <= BROADCAST_BYTES.of(self.spark)
        self_loops = self.nodes.select(*NODE_KEY, F.col("node_id").alias("neighbor"))
        lists = self._collect_lists(
            symmetrize_edges(self.edges).unionByName(self_loops)
        )
        if not can_broadcast:
            lists = self.spread(
                lists.withColumn("range", F.spark_partition_id()), *self._list_key
            )
        lists.persist()

        def send(senders: DataFrame) -> DataFrame:
            payload_cols = [name for name in senders.columns if name not in NODE_KEY]
            chunked = self.per_chunk(senders, "degree")
            if can_broadcast:
                joined = lists.join(F.broadcast(chunked), self._list_key)
            else:
                joined = lists.join(chunked.hint("shuffle_hash"), self._list_key)
                joined = joined.repartitionById(self.n_tasks, "range")
            return joined.selectExpr("*", "explode(neighbors) as receiver").selectExpr(
                "network",
                "receiver as node_id",
                "receiver = node_id as is_own",
                *payload_cols,
            )

        try:
            yield send
        finally:
            lists.unpersist()

    @cached_property
    @persistent()
    def networks(self) -> Lookup:
        """Per-network degree sum (``total``) and mean neighbor degree (``usual_length``).

        Long adjacency lists are requested so often that a batch quickly includes all of them. If
        they fit, ``further_length`` estimates the marginal batch capacity used per extra neighbor.
        """
        degree = F.col("degree").cast("double")
        capacity = IDS_PER_ROW * ROWS_PER_TASK.of(self.spark)

        def estimate_marginal_length(threshold: int) -> Column:
            free_fraction = (
                1 - F.sum(F.when(degree > threshold, degree).otherwise(0)) / capacity
            )
            short_length = F.sum(
                F.when(degree > threshold, 0).otherwise(degree * degree)
            ) / F.sum(degree)
            return F.when(free_fraction > 0, short_length / free_fraction)

        thresholds = [0, self.hub_degree // 16, self.hub_degree // 4, self.hub_degree]
        marginal_length = F.least(*map(estimate_marginal_length, thresholds)).alias(
            "further_length"
        )
        mean_length = F.expr(
            "sum(double(degree) * degree) / sum(degree) as usual_length"
        )
        sizes = self.nodes.groupBy("network").agg(
            F.sum("degree").alias("total"), mean_length, marginal_length
        )
        return Lookup(sizes, ["network"], largest=F.max("total"))

    @cached_property
    @persistent()
    def totals(self) -> Lookup:
        """Per-network degree sum (``total``), derived from edge counts without per-node degrees."""
        totals = self.edges.groupBy("network").agg((2 * F.count("*")).alias("total"))
        return Lookup(totals, ["network"])

    @cached_property
    @persistent()
    def of_large_networks(self) -> Adjacency:
        """The index restricted to networks with more than ``ROWS_PER_TASK`` edges."""
        edges = self.totals.attach(self.edges, stored=True)
        return Adjacency(
            edges.filter(F.col("total") > 2 * ROWS_PER_TASK.of(self.spark))
        )

    @cached_property
    @persistent()
    def _lists(self) -> Lookup:
        return Lookup(self._collect_lists(symmetrize_edges(self.edges)), self._list_key)

    @cached_property
    @persistent()
    def _hubs(self) -> Lookup:
        return Lookup(self.nodes.filter(F.col("degree") > self.hub_degree), NODE_KEY)

    @cached_property
    @persistent()
    def _hub_arcs(self) -> Lookup:
        arcs = self._hubs.attach(symmetrize_edges(self.edges), "semi")
        return Lookup(arcs.withColumn("is_edge", F.lit(True)), [*NODE_KEY, "neighbor"])

    @property
    def _list_key(self) -> list[str]:
        return ["network", "chunk", "node_id"] if self.has_hubs else NODE_KEY

    def _last_chunk(self, degree_col: str) -> str:
        return f"int((greatest({degree_col}, 1) - 1) div {self.hub_degree})"

    def _collect_lists(self, arcs: DataFrame) -> DataFrame:
        if self.has_hubs:
            chunk = f"pmod(hash(neighbor), {self._last_chunk('degree')} + 1) as chunk"
            arcs = self._hubs.attach(arcs, "left").selectExpr("*", chunk)
        grouped = arcs.repartitionByRange(self.n_tasks, *self._list_key).groupBy(
            *self._list_key
        )
        return grouped.agg(F.collect_list("neighbor").alias("neighbors"))

    def _intersect_lists(self, pairs: DataFrame, with_ids: bool = False) -> DataFrame:
        """Return non-hub pairs with ``is_edge`` and ``n_shared`` (``shared`` ids if ``with_ids``)."""
        if self.has_hubs:
            pairs = self._hubs.attach_ends(pairs, "anti")
        if not self._lists.is_small:
            list_type = self._lists.table.schema["neighbors"].dataType.simpleString()
            fields = [f"`{name}` {dtype}" for name, dtype in pairs.dtypes]
            fields += [
                "is_edge boolean",
                f"shared {list_type}" if with_ids else "n_shared long",
            ]
            return self.in_batches(
                pairs, partial(intersect, with_ids=with_ids), ", ".join(fields)
            )
        if self.has_hubs:
            pairs = pairs.withColumn("chunk", F.lit(0))
        shared = "array_intersect(src_neighbors, dst_neighbors)"
        return self._lists.attach_ends(pairs).selectExpr(
            "*",
            (
                f"{shared} as shared"
                if with_ids
                else f"bigint(size({shared})) as n_shared"
            ),
            "array_contains(src_neighbors, dst) as is_edge",
        )

    def _probe_hubs(self, pairs: DataFrame) -> DataFrame:
        """Look up the lower-degree endpoint's neighbors among those of the hub endpoint."""
        candidates = self.step_from_smaller_end(self.spread(pairs, *PAIR_KEY))
        matched = self.mark_hub_edges(candidates).filter("is_edge or src = dst")
        return matched.selectExpr(
            "network",
            "from_src as src",
            "from_dst as dst",
            "nullif(src, dst) as neighbor",
        )
