"""Prefix trie over conversations, for finding shared prefixes and their deduplication savings.

Turn ids are pivoted into positional columns, and a single ROLLUP over those columns aggregates all
prefixes, with ``grouping_id`` giving the depth. Long conversations are split into fixed-width
blocks, one per row, each keyed by the node at which the previous block ended.

A turn's id is its content hash. A node's key is the sum of a 92-bit hash of each block on its path.
Block keys are therefore running sums that can be computed before the aggregation, so one ROLLUP
handles all blocks regardless of trie depth. Texts are hashed map-side and never shuffled. All
aggregates are integers, which lets Spark use hash aggregation instead of sort aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.llm.documents import text_key
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import rank_within, exclusive_running_sum
from kithlink.settings import BLOCK_ROWS
from kithlink.staging import stage

_KEY_TYPE = "decimal(38, 0)"


class PrefixTrie:
    """A trie with one node per distinct conversation prefix and an empty root at depth 0.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and texts are compared
    without truncation. Rows with a null ``conv_id`` are dropped. ``members`` may list additional
    ``conv_id`` values, which have no turns and end at the root. If there are no conversations, the
    trie has no nodes.

    ``width`` is the number of turn columns per block. It only affects performance.
    """

    def __init__(
        self, turns: DataFrame, members: DataFrame | None = None, width: int = 8
    ):
        if not 1 <= width <= 32:
            raise ValueError(f"A block must have 1 to 32 columns, not {width}")
        self._width = width
        self._columns = [f"turn_{i}" for i in range(width)]
        self._ids = [F.col(name) for name in self._columns]
        self._turns = _with_content_hash(turns)
        digests = stage(
            self._turns.selectExpr(
                *("conv_id", "turn", "content", "bigint(length(text)) as n_chars"),
                "monotonically_increasing_id() as repeat",
            )
        )
        ids = digests.select("conv_id", "n_chars")
        if members is not None:
            ids = ids.union(members.selectExpr("bigint(conv_id)", "null")).dropna(
                subset="conv_id"
            )
        lengths = ids.groupBy("conv_id").agg(F.count("n_chars").alias("n_turns"))
        self._lengths = Lookup(lengths, ["conv_id"], longest=F.max("n_turns"))
        self._deepest = self._lengths.measures["longest"] or 0
        self._blocks = stage(self._in_blocks(digests))

    def nodes(self) -> DataFrame:
        """Return one row per ``node``, also identified by its minimum ``conv_id`` and ``depth``.

        ``parent_conv_id`` is the parent's minimum ``conv_id``, or null for the root. ``n_convs``
        counts the conversations with this prefix, and ``n_children`` the child nodes. Two metrics
        cover the subtree, including the node itself: ``n_leaves`` counts its leaves, and
        ``saved_tokens`` the code points saved by storing each node's last text once instead of once
        per conversation. ``content`` is the join key for that last turn in :meth:`texts`.
        """
        node_stats = stage(self._own_figures())
        subtree_stats = Lookup(self._subtree_figures(node_stats), ["node"])
        shared_nodes = node_stats.filter("n_convs > 1").selectExpr(
            "node as parent", "conv_id as up"
        )
        parents = Lookup(shared_nodes, ["parent"])
        joined = parents.attach(
            subtree_stats.attach(node_stats, "left", stored=True), "left"
        )
        # The subtree of a single-conversation node is a chain, with one leaf and no savings.
        return joined.selectExpr(
            *(
                "conv_id",
                "depth",
                "if(depth > 0, coalesce(up, conv_id), null) as parent_conv_id",
            ),
            *("n_convs", "coalesce(n_children, bigint(not is_leaf)) as n_children"),
            *(
                "coalesce(n_leaves, 1) as n_leaves",
                "coalesce(saved_tokens, 0) as saved_tokens",
            ),
            *("node", "content"),
        )

    def ends(self) -> DataFrame:
        """Return the terminal ``node`` of each ``conv_id``. Identical conversations share one."""
        last_blocks = self._blocks.filter(
            F.col("n_turns") <= F.col("n_before") + self._width
        )
        return last_blocks.select(
            "conv_id", (F.col("entry") + _step(self._ids)).alias("node")
        )

    def texts(self) -> DataFrame:
        """Return the ``role`` and ``text`` for each ``content`` hash, excluding the root's."""
        return self._turns.select("content", "role", "text").dropDuplicates(["content"])

    def _in_blocks(self, digests: DataFrame) -> DataFrame:
        """Return one row per conversation and block, with turn ids and preceding ``entry`` node.

        A conversation with no turns gets one empty block.
        """
        order_by = ["turn", "content", "repeat"]
        ranked = rank_within(digests, ["conv_id"], order_by, "place", 0, self._deepest)
        n_before = F.expr(f"place - place % {self._width} as n_before")
        turns = F.sort_array(F.collect_list(F.struct("place", "content", "n_chars")))
        grouped = ranked.groupBy("conv_id", n_before).agg(turns.alias("turns"))
        turn_ids = [F.get("turns", i)["content"] for i in range(self._width)]
        blocks = grouped.select(
            *("conv_id", "n_before", "turns.n_chars", _step(turn_ids).alias("step")),
            *map(Column.alias, turn_ids, self._columns),
        )
        keyed = exclusive_running_sum(
            blocks, ["conv_id"], ["n_before"], "step", "entry", self._deepest
        )
        empty = self._lengths.table.filter("n_turns = 0").selectExpr(
            "*", "0 n_before", "0 entry"
        )
        return self._lengths.attach(keyed.drop("step")).unionByName(
            empty, allowMissingColumns=True
        )

    def _n_grouped(self) -> Column:
        """Return the number of turn columns in a ROLLUP row's grouping set."""
        return self._width - F.bit_count(F.grouping_id())

    def _rolled_up(self, blocks: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate the conversations of each ``node``, adding its ``depth`` and ``content``."""
        # Grouping by entry alone yields the root or a node already emitted by the previous block.
        root = F.when(F.col("entry") == 0, F.lit(b""))
        prefixes = blocks.rollup("entry", *self._columns).agg(
            F.get(F.array(root, *self._columns), self._n_grouped()).alias("content"),
            F.max("n_before").alias("n_before"),
            (F.max("n_before") + self._n_grouped()).alias("depth"),
            *agg_exprs,
        )
        valid_prefixes = prefixes.filter("content is not null")
        return valid_prefixes.withColumn("node", F.col("entry") + _step(self._ids))

    def _own_figures(self) -> DataFrame:
        nodes = self._rolled_up(
            self._blocks,
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("n_turns").alias("longest"),
            F.max(F.get("n_chars", self._n_grouped() - 1)).alias("n_chars"),
        )
        parent_turns = [
            F.when(child.isNotNull(), turn) for turn, child in pairwise(self._ids)
        ]
        return nodes.withColumn(
            "parent", F.col("entry") + _step(parent_turns)
        ).selectExpr(
            *(
                "node",
                "parent",
                "conv_id",
                "depth",
                "n_convs",
                "longest = depth as is_leaf",
            ),
            *("content", "coalesce(n_chars, 0) * (n_convs - 1) as saved"),
        )

    def _subtree_figures(self, node_stats: DataFrame) -> DataFrame:
        """Compute subtree totals for nodes shared by several conversations, using a second ROLLUP.

        Each node is assigned to its minimum ``conv_id``, so a conversation's nodes form a branch
        from some depth to its terminal node. A subtree is the union of its conversations' branches,
        minus the part of one branch that lies above the subtree root. Turns unique to a
        conversation are masked with nulls first, so they are never shuffled.
        """
        branches = node_stats.groupBy("conv_id").agg(
            F.min("depth").alias("branch_depth"),
            F.sum("saved").alias("branch_saved"),
            F.bool_or("is_leaf").alias("has_leaf"),
            F.count_if(F.col("n_convs") == 1).alias("n_alone"),
        )
        blocks = Lookup(branches, ["conv_id"]).attach(self._blocks, "left", stored=True)
        n_shared = F.expr("n_turns - coalesce(n_alone, 0) - n_before")
        masked = {
            name: F.when(n_shared > i, F.col(name))
            for i, name in enumerate(self._columns)
        }
        child_depth = F.col("n_before") + self._n_grouped() + 1
        totals = self._rolled_up(
            blocks.filter(n_shared >= 0).withColumns(masked),
            F.count_if(
                child_depth.between(F.col("branch_depth"), F.col("n_turns"))
            ).alias("n_children"),
            F.count_if("has_leaf").alias("n_leaves"),
            F.sum("branch_saved").alias("all_saved"),
        )
        shared = node_stats.filter("n_convs > 1").select(
            "node", "conv_id", "depth", "saved"
        )
        ancestor_sums = exclusive_running_sum(
            shared, ["conv_id"], ["depth"], "saved", "above", self._deepest
        )
        return totals.join(ancestor_sums, "node").selectExpr(
            "node", "n_children", "n_leaves", "all_saved - above as saved_tokens"
        )


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``, the hash of the conversation ids that end at each node.

    The ids are sorted ascending and formatted as comma-separated decimals. Lists larger than one
    block are sorted and serialised in parallel. The hash cannot be parallelised, so the blocks are
    then streamed through it without holding the full list in memory.
    """
    block_size = BLOCK_ROWS.of(ends.sparkSession)
    counts = ends.groupBy("node").count()
    skewed_nodes = Lookup(
        counts.filter(F.col("count") > block_size).select("node"), ["node"]
    )
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    regular_ends = (
        skewed_nodes.attach(ends, "anti", stored=True) if skewed_nodes.n_rows else ends
    )
    digests = regular_ends.groupBy("node").agg(
        F.sha2(ids_csv, 256).alias("ends_sha256")
    )
    if skewed_nodes.n_rows:
        skewed_ends = skewed_nodes.attach(ends, "semi", stored=True)
        ranked = rank_within(skewed_ends, ["node"], ["conv_id"], "place", start=0)
        block = F.expr(f"place div {block_size} as block")
        blocks = ranked.groupBy("node", block).agg(ids_csv.alias("ids"))
        sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
        digests = digests.union(sorted_blocks.mapInArrow(_hash_blocks, digests.schema))
    joined = nodes.join(digests, "node", "left").select(*nodes.columns, "ends_sha256")
    return joined.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for node, blocks in groupby(rows, itemgetter("node")):
        digest = hashlib.sha256(next(blocks)["ids"].encode())
        for block in blocks:
            digest.update(f",{block['ids']}".encode())
        key = pa.array([node], pa.decimal128(38, 0))
        yield pa.record_batch({"node": key, "ends_sha256": [digest.hexdigest()]})


def _with_content_hash(turns: DataFrame) -> DataFrame:
    """Add ``content``, a hash of role and text. The role is length-prefixed to avoid ambiguity."""
    cleaned = turns.filter(F.col("conv_id").isNotNull()).selectExpr(
        *("bigint(conv_id) as conv_id", "turn"),
        *("coalesce(string(role), '') as role", "coalesce(string(text), '') as text"),
    )
    hash_input = F.concat_ws(":", F.octet_length("role"), "role", "text")
    return cleaned.withColumn("content", text_key(hash_input))


def _step(turn_ids: list[Column]) -> Column:
    """Hash a block's leading non-null turn ids into a node key increment, or 0 if there are none.

    The result has at most 28 digits, so a billion increments can be summed without overflow.
    """
    if not turn_ids:
        return F.lit(0)
    high, low = (F.xxhash64(F.lit(seed), "n_before", *turn_ids) for seed in (0, 1))
    hashed = high.cast("decimal(19, 0)") * (1 << 28) + F.shiftrightunsigned(low, 36)
    return F.when(turn_ids[0].isNotNull(), hashed).otherwise(0).cast(_KEY_TYPE)
