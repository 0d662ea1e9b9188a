"""Iterative message passing over networks whose edges are cached as arrays in bounded-size shards.

A network's nodes are hash-partitioned into shards, each node with all its edges. After that only
node values are shuffled, as one array from a shard to each shard that holds neighbours of its
nodes. A step therefore shuffles at most a few bytes per edge, whereas a join would shuffle and
aggregate a full row.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.functions.hashing import hash_ids
from kithlink.operators.lookup import Lookup
from kithlink.settings import ROWS_PER_TASK, num_tasks_for_rows
from kithlink.staging import stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (destination shard, topic, integer payload)
Message = tuple[int, str, np.ndarray]

_SHARD_KEY = ["network", "shard"]
_MESSAGE_SCHEMA = "shard int, sender int, topic string, width int, content binary"


class Shard:
    """Task-local view of one shard: integer arrays keyed by topic and ordered by sender.

    Several topics are built in. ``ids`` holds the sorted node ids, ``degrees`` their weighted
    degrees and ``lengths`` their adjacency list lengths. ``neighbors`` holds the concatenated
    adjacency lists as indices into the received neighbour values, and ``weights`` the matching
    edge weights, which are 0 for self-loops.
    """

    def __init__(self, *message_tables: pa.Table):
        self.network, self.number = (
            message_tables[0][name][0].as_py() for name in _SHARD_KEY
        )
        self._topics = defaultdict(dict)
        for table in message_tables:
            headers = (table[name].to_pylist() for name in ("topic", "sender", "width"))
            for topic, sender, width, content in zip(*headers, table["content"]):
                self._topics[topic][sender] = np.frombuffer(
                    content.as_buffer(), f"<i{width}"
                )

    def __contains__(self, topic: str) -> bool:
        return topic in self._topics

    def __getitem__(self, topic: str) -> np.ndarray:
        return np.concatenate(list(self.by_sender(topic).values()), dtype=np.int64)

    @property
    def n_shards(self) -> int:
        return len(self["audience_sizes"])

    def by_sender(self, topic: str) -> dict[int, np.ndarray]:
        return dict(sorted(self._topics.get(topic, {}).items()))

    def homes(self, ids: np.ndarray) -> np.ndarray:
        """Return the shard that owns each of the given node ids."""
        return hash_ids(ids) % self.n_shards

    def keep(self, **topics: np.ndarray) -> list[Message]:
        """Return messages addressed to this shard, to carry state into the next step."""
        return [(self.number, topic, values) for topic, values in topics.items()]

    def tell(self, **topics: np.ndarray) -> Iterator[Message]:
        """Yield messages that send each node's value to the shards of its neighbours."""
        nodes_by_receiver = np.split(
            self["audiences"], np.cumsum(self["audience_sizes"])
        )
        for receiver, nodes in enumerate(nodes_by_receiver):
            if len(nodes):
                yield from (
                    (receiver, topic, values[nodes]) for topic, values in topics.items()
                )


class Shards:
    """Context manager that shards and caches stored, unique edges with an optional ``weight``.

    Each network gets one shard per ``ROWS_PER_TASK`` edges. Adjacency lists are never split, so
    this is unsuitable for networks in which a single list is too large for one task.
    """

    def __init__(self, edges: DataFrame):
        self._spark = edges.sparkSession
        n_shards = F.ceil(F.col("count") / ROWS_PER_TASK.of(self._spark)).cast("int")
        sizes = edges.groupBy("network").count().withColumn("n_shards", n_shards)
        self.networks = Lookup(
            sizes, ["network"], n_edges=F.sum("count"), most=F.max("n_shards")
        )
        self._n_tasks = num_tasks_for_rows(
            self._spark, 2 * (self.networks.measures["n_edges"] or 0)
        )
        self._edges = edges
        self._packed = None
        self._cached = None

    def __enter__(self) -> Shards:
        shard = F.explode(F.array_distinct(F.array(_shard_id("src"), _shard_id("dst"))))
        sharded_edges = self.networks.attach(self._edges, stored=True).withColumn(
            "shard", shard
        )
        shards = self._deal(sharded_edges.drop("count")).groupBy(*_SHARD_KEY)
        packed = shards.applyInArrow(
            lambda edges: _build_shard_topics(edges),
            f"network string, {_MESSAGE_SCHEMA}",
        )
        self._packed = stage(packed)
        self._cache(self._packed)
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def narrow(self, networks: Lookup) -> None:
        """Restrict the cache to ``networks``, whose table must stay valid as long as the shards."""
        retained = networks.attach(self.networks.table, "semi", stored=True)
        self._n_tasks = num_tasks_for_rows(
            self._spark, 2 * retained.agg(F.sum("count")).first()[0]
        )
        self._cached.unpersist()
        self._cache(networks.attach(self._packed, "semi", stored=True))

    def own(self, topic: str, alias: str) -> DataFrame:
        """Return messages that give each shard its built-in ``topic``, renamed to ``alias``."""
        return self._packed.filter(F.col("topic") == topic).withColumn(
            "topic", F.lit(alias)
        )

    def load(self, nodes: DataFrame, topic: str) -> DataFrame:
        """Return messages that give each shard its nodes' ``topic`` column, sorted by node id."""

        def build_message(table: pa.Table) -> pa.Table:
            network, shard_id = (table[name][0].as_py() for name in _SHARD_KEY)
            values = table.sort_by("node_id")[topic].to_numpy()
            return _serialize_messages(network, shard_id, [(shard_id, topic, values)])

        sharded_nodes = self.networks.attach(nodes).withColumn(
            "shard", _shard_id("node_id")
        )
        shards = self._deal(
            sharded_nodes.select(*_SHARD_KEY, "node_id", topic)
        ).groupBy(*_SHARD_KEY)
        return shards.applyInArrow(
            lambda table: build_message(table), f"network string, {_MESSAGE_SCHEMA}"
        )

    def step(
        self,
        messages: DataFrame,
        func: Callable[[Shard], Iterable[Message]],
        with_lists: bool = True,
    ) -> DataFrame:
        """Apply ``func`` to each shard that has ``messages`` and return the messages it emits."""

        def emit_messages(shard: Shard) -> pa.Table:
            return _serialize_messages(
                shard.network, shard.number, func(shard)
            ).drop_columns("network")

        return self.rows(messages, emit_messages, _MESSAGE_SCHEMA, with_lists)

    def rows(
        self,
        messages: DataFrame,
        func: Callable[[Shard], pa.Table],
        schema: str,
        with_lists: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each shard that has ``messages`` and prepend a ``network`` column."""

        def process_shard(incoming: pa.Table, shard_data: pa.Table) -> pa.Table:
            if not len(incoming):
                return pa.table({})
            result = func(Shard(incoming, shard_data))
            return result.add_column(
                0, "network", pa.repeat(incoming["network"][0], len(result))
            )

        is_adjacency_list = F.col("topic").isin("neighbors", "weights")
        shard_data = (
            self._cached if with_lists else self._cached.filter(~is_adjacency_list)
        )
        # Alias the columns to avoid ambiguous references when both sides come from the same table.
        messages = self._deal(
            messages.select(*[F.col(name).alias(name) for name in messages.columns])
        )
        cogrouped = messages.groupBy(*_SHARD_KEY).cogroup(
            shard_data.groupBy(*_SHARD_KEY)
        )
        return cogrouped.applyInArrow(process_shard, f"network string, {schema}")

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_tasks, *_SHARD_KEY)

    def _cache(self, packed: DataFrame) -> None:
        self._cached = self._deal(packed).sortWithinPartitions(*_SHARD_KEY).persist()
        # Materialize the cache so the planner knows its partitioning and skips another shuffle.
        self._cached.write.format("noop").mode("append").save()


def _shard_id(node_col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(node_col).cast("bigint")), "n_shards").cast("int")


def _build_shard_topics(edges: pa.Table) -> pa.Table:
    """Build a shard's built-in topics.

    Edges are symmetric, so senders and receivers agree on the order of values.
    """
    network, shard_id, n_shards = (
        edges[name][0].as_py() for name in (*_SHARD_KEY, "n_shards")
    )
    nodes = np.concatenate(
        [edges[endpoint].to_numpy() for endpoint in ("src", "dst")], dtype=np.int64
    )
    local_indices = np.flatnonzero(hash_ids(nodes) % n_shards == shard_id)
    local_indices = local_indices[np.argsort(nodes[local_indices])]
    nodes, neighbor_ids, weights = (
        nodes[local_indices],
        np.roll(nodes, len(edges))[local_indices],
        np.ones_like(local_indices),
    )
    if "weight" in edges.column_names:
        weights = np.tile(edges["weight"].to_numpy(), 2)[local_indices].astype(np.int64)
    offsets = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    lengths = np.diff(offsets, append=len(nodes))
    unique_neighbors, inverse = np.unique(neighbor_ids, return_inverse=True)
    owner_shards = hash_ids(unique_neighbors) % n_shards
    routes = np.sort(
        owner_shards[inverse] << 32 | np.repeat(np.arange(len(offsets)), lengths)
    )
    routes = routes[np.diff(routes, prepend=-1) != 0]
    topics = {
        "ids": nodes[offsets],
        "degrees": np.add.reduceat(weights, offsets),
        "lengths": lengths,
        "neighbors": np.argsort(np.argsort(owner_shards, kind="stable"))[inverse],
        "weights": np.where(nodes == neighbor_ids, 0, weights),
        "audiences": routes & 0xFFFFFFFF,
        "audience_sizes": np.bincount(routes >> 32, minlength=n_shards),
    }
    return _serialize_messages(
        network, shard_id, [(shard_id, *topic) for topic in topics.items()]
    )


def _serialize_messages(
    network: str, sender: int, messages: Iterable[Message]
) -> pa.Table:
    """Serialize each message to a row, using the narrowest integer type that fits its payload."""
    rows = []
    for receiver, topic, values in messages:
        values = np.asarray(values, np.int64)
        bits = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length()
        width = next(width for width in (1, 2, 4, 8) if bits < 8 * width)
        rows.append(
            (
                network,
                receiver,
                sender,
                topic,
                width,
                values.astype(f"<i{width}").tobytes(),
            )
        )
    str_type, int_type = pa.string(), pa.int32()
    names = [*_SHARD_KEY, "sender", "topic", "width", "content"]
    schema = pa.schema(
        zip(names, [str_type, int_type, int_type, str_type, int_type, pa.binary()])
    )
    return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)
