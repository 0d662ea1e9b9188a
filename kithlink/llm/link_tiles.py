"""Exact match counts within groups of similar sets, without materialising a row per pair.

Each set is delta-encoded against its group's centre, the tokens found in a majority of the group's
sets. Its *deltas* (the ``changes`` column) are the tokens added or removed. The symmetric
difference of two sets is their total delta count minus twice their shared deltas, so they match if

    excess + other excess <= 2 * (100 + percent) * shared deltas,

where a set's *excess* is (100 + percent) * deltas - (100 - percent) * size. Pairs whose left side
is not positive are guaranteed to match, and are counted with running sums ordered by excess.

Any other matching pair must share a delta within both delta prefixes (prefix filtering). Sets with
the same size and shareable deltas form an equivalence class. A group's classes are sorted by their
leading deltas and split into partitions, which colocates similar classes. A class is compared only
with partitions that contain one of its prefix deltas. Each pair of partitions is a *tile*, whose
overlaps are computed by matrix multiplication. The cost is therefore linear for near-duplicates
and chains. It is quadratic only when many distinct classes share deltas and lie near the
threshold, and even then task size is bounded.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import exclusive_running_sum
from kithlink.settings import full_parallelism
from kithlink.staging import stage, stage_with_metrics

# Approximate token limit per partition, so partitions of long texts hold fewer classes.
_PART_TOKENS = 500_000
# The set-token incidence matrix is built and multiplied in slices of this many cells.
_SLICE_CELLS = 4 << 20
_COUNTS_SCHEMA = "class_id long, n long"
# Several lookups are in use at once, so they share the broadcast budget.
_lookup = partial(Lookup, share=1 / 4)


def count_similar_sets(sets: DataFrame, percent: int, tile_size: int) -> DataFrame:
    """Return ``n_near`` per ``set_id``: the total ``n_rows`` of matching sets in its ``group``.

    Each input set has its full ``size`` and the ``tokens`` it may share with others, rarest first.
    Partitions hold about ``tile_size`` classes. Sets in singleton groups are omitted.
    """
    members = stage(_with_token_deltas(sets, percent))
    by_class = members.groupBy("group", "class_id", "excess", "changes", "size")
    classes, metrics = stage_with_metrics(
        by_class.agg(F.sum("n_rows").alias("weight")), n=F.count("*")
    )
    tile_key = ["group", "low", "high"]
    tiles = _assign_tiles(classes, percent, tile_size).repartition(
        full_parallelism(sets.sparkSession), *tile_key
    )
    tile_counts = tiles.groupBy(*tile_key).applyInArrow(
        lambda tile: _count_tile_matches(tile, percent), _COUNTS_SCHEMA
    )
    # Sets in the same class share all deltas except the tokens unique to each set.
    matches_own_class = F.col("excess") <= (100 + percent) * F.size("changes").cast(
        "long"
    )
    intra_class = classes.filter(matches_own_class & (F.col("excess") > 0)).select(
        "class_id", "weight"
    )
    counts = tile_counts.union(intra_class).union(
        _count_guaranteed_matches(classes, metrics["n"])
    )
    totals = _lookup(
        counts.groupBy("class_id").agg(F.sum("n").alias("n")), ["class_id"]
    )
    n_near = F.col("n") - F.when(matches_own_class, F.col("n_rows")).otherwise(0)
    return totals.attach(members, stored=True).select("set_id", n_near.alias("n_near"))


def _with_token_deltas(sets: DataFrame, percent: int) -> DataFrame:
    """Delta-encode each set. Added tokens precede removed ones for a consistent order per group."""
    group_sizes = _lookup(
        sets.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1"), ["group"]
    )
    members = group_sizes.attach(sets, stored=True)
    tokens = members.select("group", "n", F.explode("tokens").alias("token"))
    majority = (
        tokens.groupBy("group", "n", "token")
        .count()
        .filter("2 * count > n")
        .groupBy("group")
    )
    centres = _lookup(
        majority.agg(F.sort_array(F.collect_list("token")).alias("centre")), ["group"]
    )
    deltas = F.concat(
        F.array_except("tokens", "centre"), F.array_except("centre", "tokens")
    )
    n_deltas = F.col("size") - F.size("tokens") + F.size("changes")
    return (
        centres.attach(members, "left", stored=True)
        .withColumn("centre", F.coalesce("centre", F.array()))
        .withColumn("changes", deltas)
        .withColumn(
            "excess", (100 + percent) * n_deltas - (100 - percent) * F.col("size")
        )
        .withColumn("class_id", F.xxhash64("group", "excess", "changes", "size"))
        .select("set_id", "n_rows", "group", "class_id", "excess", "changes", "size")
    )


def _count_guaranteed_matches(classes: DataFrame, n_classes: int) -> DataFrame:
    """For each class, sum the weights of classes in its group where the combined excess is <= 0."""
    key = ["group", "excess"]
    excess_weights = classes.groupBy(*key).agg(F.sum("weight").alias("weight"))
    events = excess_weights.selectExpr(
        *key, "stack(2, excess, false, weight, -excess, true, 0L) (at, asks, w)"
    )
    running_sums = exclusive_running_sum(
        events, ["group"], ["at", "asks"], "w", "n", at_most=2 * n_classes
    )
    match_counts = _lookup(running_sums.filter("asks").select(*key, "n"), key)
    return match_counts.attach(classes, stored=True).select("class_id", "n")


def _partition_classes(classes: DataFrame, tile_size: int) -> DataFrame:
    """Add ``part``, range-partitioning each group into about ``tile_size`` classes or fewer."""
    cost = F.greatest(
        F.size("changes"), F.lit(max(_PART_TOKENS // tile_size, 1))
    ).alias("room")
    keys = classes.select(
        "group", F.slice("changes", 1, 2).alias("opening"), "class_id", cost
    )
    offsets = exclusive_running_sum(
        keys, ["group"], ["opening", "class_id"], "room", "before"
    )
    partitions = offsets.selectExpr("class_id", f"before div {_PART_TOKENS} as part")
    return _lookup(partitions, ["class_id"]).attach(classes, stored=True)


def _assign_tiles(classes: DataFrame, percent: int, tile_size: int) -> DataFrame:
    """Replicate each class to the tiles that pair its ``part`` with a candidate partition."""
    partitioned = _partition_classes(classes, tile_size)
    # Prefix filter: a match differs in at most d tokens, so it has one of the first d + 1 deltas.
    prefix_len = f"int(least(size * {100 - percent} div {percent} + 1, size(changes)))"
    postings = partitioned.selectExpr(
        "group",
        "class_id",
        "part",
        "excess",
        f"explode(slice(changes, 1, {prefix_len})) as token",
    )
    token_parts = postings.groupBy("group", "token", "part").agg(
        F.max("excess").alias("most")
    )
    part_list = F.collect_list(F.expr("struct(part as other, most)")).alias("hosts")
    inverted_index = _lookup(
        token_parts.groupBy("group", "token").agg(part_list), ["group", "token"]
    )
    prefix_hits = inverted_index.attach(postings).selectExpr(
        "class_id", "excess", "inline(hosts)"
    )
    candidates = prefix_hits.filter("excess + most > 0")
    targets = candidates.groupBy("class_id").agg(F.collect_set("other").alias("to"))
    replicated = (
        _lookup(targets, ["class_id"])
        .attach(partitioned)
        .withColumn("other", F.explode("to"))
    )
    return replicated.selectExpr(
        *("group", "least(part, other) as low", "greatest(part, other) as high"),
        *("part", "class_id", "excess", "changes", "weight"),
    )


def _count_tile_matches(tile: pa.Table, percent: int) -> pa.Table:
    """Sum the weights of the other classes each class matches, excluding guaranteed matches."""
    part, excess, weight = (
        tile[name].to_numpy() for name in ("part", "excess", "weight")
    )
    a, b = (np.flatnonzero(part == tile[side][0].as_py()) for side in ("low", "high"))
    overlaps = _count_overlaps(tile["changes"].combine_chunks(), a, b)
    pair_excess = excess[a, None] + excess[b]
    is_match = (
        (pair_excess > 0)
        & (pair_excess <= 2 * (100 + percent) * overlaps)
        & (a[:, None] != b)
    )
    n_near = np.zeros(len(part), np.int64)
    # On a diagonal tile (low == high), both sides get the same counts.
    n_near[a], n_near[b] = is_match @ weight[b], weight[a] @ is_match
    return pa.table({"class_id": tile["class_id"], "n": n_near})


def _count_overlaps(sets: pa.ListArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``a`` and ``b``."""
    tokens = sets.flatten().to_numpy()
    order = np.argsort(tokens)
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[order]
    counts = np.unique(tokens[order], return_counts=True)[1]
    # Tokens that occur in only one set of the tile need no column.
    rows = rows[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((len(a), len(b)), np.int64)
    step = max(1, _SLICE_CELLS // len(sets))
    for start in range(0, len(counts), step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, len(counts) - start)), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += (incidence[a] @ incidence[b].T).astype(np.int64)
    return overlaps
