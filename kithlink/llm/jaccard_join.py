"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

With tokens globally ordered from rare to common, two sets that must overlap in ``t`` tokens share
at least m of their first ``size - t + m``, for any m (Wang, Li and Feng 2012, "Can We Beat the
Prefix Filtering?"). Candidate pairs come from joining on the tokens of the minimal prefixes. Each
set extends its prefix based on estimated cost, and a pair is verified only if it has as many prefix
matches as those lengths require.

A large cluster of near-duplicates would produce a quadratic number of candidates. When finding
connected components, its members are first compared with one pivot text, and sets that are already
connected are never paired again. The remaining candidates are compared exhaustively, in tiles, so
no link between components is missed. Links within each component are then counted by
:mod:`kithlink.llm.link_tiles`.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.algorithms.components import merge_connected_groups
from kithlink.llm.documents import filter_kept_rows, row_key, text_key, select_texts
from kithlink.llm.link_tiles import count_similar_sets
from kithlink.llm.shingles import Similarity, profile_texts
from kithlink.operators.lookup import Lookup
from kithlink.settings import Limit, full_parallelism
from kithlink.staging import stage, stage_with_metrics, temporary

# Bytes of text a task shingles at once. Shingling needs about 15 times this much memory.
BLOCK_BYTES = Limit("spark.kithlink.shingleBlockBytes", 8 << 20)
# Sets that share a token are joined in tiles of about this many sets per side.
TILE_SETS = Limit("spark.kithlink.tileSets", 1024)

# Pivot rounds continue while the average number of candidates per posting exceeds this threshold.
# Each round that fails to halve the pair count multiplies the threshold by this value again.
_MIN_PARTNERS_PER_ROUND = 16
# Token, prefix, posting list and group lookups are used at once, so they share the broadcast budget.
_lookup = partial(Lookup, share=1 / 4)


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all of those ids are null. Null, empty and blank texts have no shingles and match
    nothing. Rows that share an id are still separate documents. Shingles are compared by their
    64-bit hashes. ``count_links`` adds the ``n_links`` column of :func:`count_similar_docs`. Empty
    input returns an empty DataFrame.
    """
    with temporary(docs.sparkSession) as outer_scope:
        join = _SimilarityJoin(docs, similarity)
        members, columns = join.members(), ["doc_id", "n_shingles", "component_id"]
        if count_links:
            members = join.counted_texts().attach(members, stored=True)
            columns.append("n_links")
        with outer_scope():
            return stage(members.select(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per cluster: the one with the smallest id, with all its columns.

    See :func:`cluster_near_duplicates` for how clusters are formed.
    """
    with temporary(docs.sparkSession) as outer_scope:
        members = _SimilarityJoin(docs, similarity).members()
        with outer_scope():
            return filter_kept_rows(docs, members)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Find all similar pairs of distinct texts.

    Returns ``doc_a``, ``doc_b``, ``n_shared`` and ``jaccard``. Each text is identified by the
    smallest id among its exact duplicates, and ``doc_a`` is the smaller id of the pair. A cluster
    of n near-duplicates has up to n^2 / 2 pairs, so prefer :func:`cluster_near_duplicates` when
    cluster membership is enough.
    """
    with temporary(docs.sparkSession) as outer_scope:
        join = _SimilarityJoin(docs, similarity)
        rows_by_set = (
            join.rows_with_sets().filter("set_id is not null").groupBy("set_id")
        )
        id_lookup = _lookup(rows_by_set.agg(F.min("doc_id").alias("id")), ["set_id"])
        pairs = id_lookup.attach_ends(join.links()).selectExpr(
            "if(src_id is null or src_id > dst_id, dst_id, src_id) doc_a",
            "if(src_id is null or src_id > dst_id, src_id, dst_id) doc_b",
            "n_shared",
            "jaccard",
        )
        with outer_scope():
            return stage(pairs)


def count_similar_docs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``text_id`` and ``n_links`` (the number of other similar rows) per row.

    ``text_id`` identifies the row's text in :func:`find_similar_pairs`. Exact duplicates, including
    repeated rows, are counted without generating pairs. Null, empty and blank texts have no links.
    """
    with temporary(docs.sparkSession) as outer_scope:
        join = _SimilarityJoin(docs, similarity)
        rows = join.counted_texts().attach(join.rows, stored=True)
        with outer_scope():
            return stage(rows.select("doc_id", "text_id", "n_links"))


class _SimilarityJoin:
    """Self-join over a corpus's staged shingle sets.

    ``sets`` holds the sets that could match another, each with a ``set_id``.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity):
        self.spark = docs.sparkSession
        self.percent = similarity.percent
        texts = select_texts(docs)
        row_metadata = texts.select(
            "doc_id",
            text_key(F.col("text")).alias("text_key"),
            row_key().alias("row_key"),
            F.monotonically_increasing_id().alias("row_no"),
            (F.octet_length("text") + 100).alias("n_bytes"),
        )
        self.rows, metrics = stage_with_metrics(row_metadata, n_bytes=F.sum("n_bytes"))
        block_bytes = BLOCK_BYTES.of(self.spark)
        profiles = profile_texts(
            texts, similarity, metrics["n_bytes"] or 0, block_bytes
        )
        set_id = F.when(F.col("matches").isNotNull(), F.monotonically_increasing_id())
        self.profiles = stage(profiles.withColumn("set_id", set_id))
        self.sets = self.profiles.filter("set_id is not null").withColumns(
            {
                "n_tokens": F.size("tokens"),
                # Minimal prefix length, excluding tokens unique to this set.
                "reach": F.size("tokens")
                - F.expr(f"(size * {self.percent} + 99) div 100")
                + 1,
            }
        )
        prefix = F.expr("slice(tokens, 1, cast(reach + matches - 1 as int))").alias(
            "prefix"
        )
        prefixes = self.sets.select("set_id", "size", "n_tokens", "matches", prefix)
        self._prefixes = _lookup(prefixes, ["set_id"])
        self._tokens = _lookup(self.sets.select("set_id", "size", "tokens"), ["set_id"])

    def rows_with_sets(self) -> DataFrame:
        sizes = self.profiles.select(
            "text_key", F.col("size").alias("n_shingles"), "set_id"
        )
        return _lookup(sizes, ["text_key"]).attach(self.rows, stored=True)

    def members(self) -> DataFrame:
        """Return each row with its ``component_id``; ``kept`` flags each cluster's representative."""
        # A text with no near-duplicates is still grouped with its exact duplicates.
        group = F.expr(
            "coalesce(binary(string(group)), if(n_shingles > 0, text_key, null))"
        )
        rows = self._groups.attach(self.rows_with_sets(), "left")
        rows = stage(rows.withColumn("group", group))
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "row_no")
        representatives = (
            rows.groupBy("group")
            .agg(F.min(sort_key).alias("head"), F.count("group").alias("n_rows"))
            .filter("n_rows > 1")
            .selectExpr("group", "head.doc_id head_id", "head.row_no head_row")
        )
        return (
            _lookup(representatives, ["group"])
            .attach(rows, "left", stored=True)
            .withColumn("component_id", F.coalesce("head_id", "doc_id"))
            .withColumn("kept", F.expr("coalesce(row_no = head_row, true)"))
        )

    def links(self) -> DataFrame:
        postings = self._postings().withColumn("group", F.col("set_id"))
        return self._verified(
            self._meetings(self._hopeful(postings, self._lists(postings, 0)))
        )

    def counted_texts(self) -> Lookup:
        """Return ``text_id`` and ``n_links`` for each text. Links never cross components."""
        texts = stage(
            self.rows_with_sets()
            .groupBy("text_key", "set_id", "n_shingles")
            .agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n_rows"))
        )
        row_counts = texts.filter("set_id is not null").select("set_id", "n_rows")
        group_lookup = _lookup(self._groups.attach(row_counts, stored=True), ["set_id"])
        sets = group_lookup.attach(self._tokens.table, stored=True)
        neighbor_counts = count_similar_sets(
            sets, self.percent, TILE_SETS.of(self.spark)
        )
        n_links = F.expr(
            "if(n_shingles > 0, n_rows - 1, 0) + coalesce(n_near, 0)"
        ).alias("n_links")
        text_counts = _lookup(neighbor_counts, ["set_id"]).attach(
            texts, "left", stored=True
        )
        return _lookup(text_counts.select("text_key", "text_id", n_links), ["text_key"])

    @cached_property
    def _groups(self) -> Lookup:
        """Lookup from each set to its connected component, ``group``."""
        groups = None
        step = 0
        prev_n_pairs = float("inf")
        threshold = _MIN_PARTNERS_PER_ROUND
        postings = self._postings().withColumn("group", F.col("set_id"))
        while True:
            stats = self._lists(postings, step)
            n_pairs, n_postings = (
                stats.measures[name] or 0 for name in ("n_pairs", "n_postings")
            )
            eligible_postings = self._hopeful(postings, stats)
            if n_pairs > prev_n_pairs / 2:
                threshold *= _MIN_PARTNERS_PER_ROUND
            if n_pairs <= threshold * n_postings:
                return self._merged(
                    groups, self._verified(self._meetings(eligible_postings))
                )
            groups = self._merged(
                groups, self._verified(self._spokes(eligible_postings))
            )
            postings = groups.attach(
                eligible_postings.select(*postings.columns).drop("group")
            )
            step, prev_n_pairs = step + 1, n_pairs

    def _postings(self) -> DataFrame:
        """Explode minimal prefixes into postings. ``left`` counts tokens from that position on."""
        tokens = F.posexplode(F.expr("slice(tokens, 1, cast(reach as int))"))
        rows = self.sets.select("set_id", "size", "n_tokens", "commonness", tokens)
        return rows.selectExpr(
            "col token", "set_id", "size", "commonness", "n_tokens - pos left"
        )

    def _lists(self, postings: DataFrame, step: int) -> Lookup:
        """Summarise posting lists that span multiple groups, with their largest group and pivot.

        The first pivot (the ``centre_*`` columns) is the set with the most common prefix, as is
        typical of an original among its edited copies. Later pivots are chosen by hash.
        """
        rank = F.xxhash64("set_id", F.lit(step)) if step else -F.col("commonness")
        pivot_cols = ("set_id", "group", "size", "left")
        group_stats = postings.groupBy("token", "group").agg(
            F.count("*").alias("n"),
            F.min("size").alias("least_size"),
            F.min(rank).alias("rank"),
            *(F.min_by(name, rank).alias(f"centre_{name}") for name in pivot_cols),
        )
        token_stats = group_stats.groupBy("token").agg(
            F.sum("n").alias("n_all"),
            (F.sum("n") - F.max("n")).alias("n_minor"),
            F.max_by("group", "n").alias("major"),
            F.min("least_size").alias("least_size"),
            F.min("rank").alias("centre_rank"),
            *(
                F.min_by(f"centre_{name}", "rank").alias(f"centre_{name}")
                for name in pivot_cols
            ),
        )
        n_pairs = F.sum(F.col("n_minor").cast("double") * F.col("n_all"))
        return _lookup(
            token_stats.filter("n_minor > 0"),
            ["token"],
            n_pairs=n_pairs,
            n_postings=F.sum("n_all"),
        )

    def _hopeful(self, postings: DataFrame, stats: Lookup) -> DataFrame:
        """Join postings to their token's stats, keeping those with enough tokens left to match."""
        return stats.attach(postings).filter(
            F.col("left") >= self._overlap("size", "least_size")
        )

    def _spokes(self, postings: DataFrame) -> DataFrame:
        """Pair each set with the best-ranked pivot from another group that it could match."""
        can_match = F.least("left", "centre_left") >= self._overlap(
            "size", "centre_size"
        )
        candidates = postings.filter(
            can_match & (F.col("group") != F.col("centre_group"))
        )
        best_pivot = F.min_by("centre_set_id", "centre_rank").alias("dst")
        return candidates.groupBy(F.col("set_id").alias("src")).agg(best_pivot)

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Generate all cross-group candidates. A token's largest group is on one join side only."""
        tile_size = TILE_SETS.of(self.spark)
        n_tiles = {
            "x": F.ceil(F.col("n_minor") / tile_size),
            "y": F.ceil(F.col("n_all") / tile_size),
        }

        def partition_by_tile(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
            replicated = df.select(
                "token",
                F.pmod(F.xxhash64("set_id"), n_tiles[axis]).alias(axis),
                F.explode(F.sequence(F.lit(0), n_tiles[other_axis] - 1)).alias(
                    other_axis
                ),
                *(
                    F.col(name).alias(f"{axis}_{name}")
                    for name in ("set_id", "size", "left")
                ),
                # Sort the largest group last, so each pair of groups is joined in one order only.
                F.expr(f"if(group = major, {2**63 - 1}, group)").alias(f"{axis}_group"),
            )
            return replicated.repartition(
                full_parallelism(self.spark), "token", "x", "y"
            )

        minority_postings = partition_by_tile(
            postings.filter("group != major"), "x", "y"
        )
        can_match = F.least("x_left", "y_left") >= self._overlap("x_size", "y_size")
        return (
            minority_postings.join(
                partition_by_tile(postings, "y", "x"), ["token", "x", "y"]
            )
            .filter(can_match & (F.col("x_group") < F.col("y_group")))
            .selectExpr(
                "least(x_set_id, y_set_id) src", "greatest(x_set_id, y_set_id) dst"
            )
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Keep candidates that pass the prefix filter and then the exact Jaccard check."""
        min_matches = F.least("src_matches", "dst_matches")
        suffix_length = self._overlap("src_size", "dst_size") - min_matches

        def slice_prefix(side: str) -> Column:
            length = F.greatest(F.col(f"{side}_n_tokens") - suffix_length, F.lit(0))
            return F.slice(f"{side}_prefix", 1, length.cast("int"))

        can_match = (
            F.size(F.array_intersect(slice_prefix("src"), slice_prefix("dst")))
            >= min_matches
        )
        filtered_pairs = (
            self._prefixes.attach_ends(candidates)
            .filter(can_match)
            .select("src", "dst")
        )
        n_shared = F.size(F.array_intersect("src_tokens", "dst_tokens")).cast("long")
        n_union = F.col("src_size") + F.col("dst_size") - n_shared
        return (
            self._tokens.attach_ends(filtered_pairs)
            .filter(n_shared >= self._overlap("src_size", "dst_size"))
            .select(
                "src",
                "dst",
                n_shared.alias("n_shared"),
                (n_shared / n_union).alias("jaccard"),
            )
        )

    def _merged(self, groups: Lookup | None, links: DataFrame) -> Lookup:
        """Merge groups connected by ``links``. Each set starts in its own group."""
        if groups:
            links = groups.attach_ends(links).selectExpr(
                "src_group src", "dst_group dst"
            )
        members = (
            groups.table if groups else self.sets.selectExpr("set_id", "set_id group")
        )
        edges = links.selectExpr("0 network", "src", "dst")
        nodes = members.selectExpr("0 network", "set_id node_id", "group")
        merged = merge_connected_groups(edges, nodes)
        return _lookup(merged.selectExpr("node_id set_id", "group"), ["set_id"])

    def _overlap(self, size_a: str, size_b: str) -> Column:
        """Return the minimum overlap that meets the Jaccard threshold, given two size columns."""
        divisor = 100 + self.percent
        return F.expr(
            f"(({size_a} + {size_b}) * {self.percent} + {divisor - 1}) div {divisor}"
        )
