"""Word shingle sets, sorted by ascending document frequency across the corpus.

Texts are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and sends them,
packed, to owner tasks that each handle a range of shingle hashes. Owners sum the counts and return
the totals. Each shingle therefore costs only a few shuffle bytes, and even the most frequent one
reaches its owner only once per block.

Each task sends to at most ``shingleFanOut`` others. With more owners than that, counts go through
intermediate relay tasks, which merge and repartition them and pass the totals back.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kithlink.llm.batches import (
    ngram_hashes,
    pack,
    sorted_distinct,
    unpack,
    word_hashes,
)
from kithlink.llm.documents import text_key
from kithlink.settings import Limit

FAN_OUT = Limit("spark.kithlink.shingleFanOut", 1024)

_PROFILE_SCHEMA = (
    "text_key binary, size long, tokens array<long>, matches int, commonness double"
)
_PROFILE_TYPES = {
    "text_key": pa.binary(),
    "size": pa.int64(),
    "tokens": pa.list_(pa.int64()),
    "matches": pa.int32(),
    "commonness": pa.float64(),
}
_COUNTS_SCHEMA = "owner int, origin int, tokens binary, counts binary"
_TOTALS_SCHEMA = "owner int, origin int, totals binary"
# Counts are only used to order tokens, so they can safely be capped at this value.
_MAX_COUNT = 2**32 - 1
# A task clears its deduplication cache once it exceeds this many text keys.
_MAX_SEEN_TEXTS = 500_000


@dataclass(frozen=True)
class Similarity:
    """Match threshold: texts must share at least ``percent`` of their ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few
        words has one shingle, and a text without words has none.
        """
        hashes = word_hashes(text.lower().split())
        return sorted_distinct(
            ngram_hashes(hashes, max(1, min(self.words, len(hashes))))
        )

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        return size * (100 - self.percent) // 100

    def matches(self, frequencies: np.ndarray) -> int:
        """Return the lowest-cost prefix overlap m to require, given a set's ascending frequencies.

        Matching sets share m of their first ``slack + m`` tokens, for any m. A longer prefix costs
        more to compare with each candidate, but if its tokens occur n times in other sets, at most
        n / m candidates remain for full verification.
        """
        size = len(frequencies)
        slack = self.slack(len(frequencies))
        other_counts = np.cumsum(frequencies - 1.0)[slack:]
        m = np.arange(1, size - slack + 1)
        return int(
            m[np.argmin(other_counts[0] * (slack + m) + other_counts / m * size)]
        )


def profile_texts(
    texts: DataFrame, similarity: Similarity, total_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the ``text_key``, shingle set ``size`` and prefix filter data of each distinct text.

    ``tokens`` holds the shingles shared with other texts, rarest first, ``matches`` is the required
    prefix overlap, and ``commonness`` is the prefix's mean log frequency. All three are null if the
    entire prefix is unique to the text, since it cannot match. ``total_bytes`` is the input size.
    """
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, math.ceil(total_bytes / block_bytes))
    keyed = texts.select(
        text_key(F.col("text")).alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )

    def group_by_partition(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(n_blocks, partition_col).groupBy(partition_col)

    block_id = F.pmod(F.xxhash64("text_key"), F.lit(n_blocks)).cast("int")
    deduped = keyed.mapInArrow(_deduplicate_partition, keyed.schema).withColumn(
        "block", block_id
    )
    blocks = group_by_partition(deduped, "block")
    steps = _ShuffleStep.route(n_blocks, max(FAN_OUT.of(texts.sparkSession), 2))
    counts = blocks.applyInArrow(
        lambda block: _count_tokens(block, similarity, steps[0]), _COUNTS_SCHEMA
    )

    def compute_totals(counts: DataFrame, next_steps: list[_ShuffleStep]) -> DataFrame:
        by_owner = group_by_partition(counts, "owner")
        if not next_steps:
            return by_owner.applyInArrow(
                lambda table: _aggregate_counts(table), _TOTALS_SCHEMA
            )
        forwarded = by_owner.applyInArrow(
            lambda table: _forward_counts(table, next_steps[0]), _COUNTS_SCHEMA
        )
        totals = group_by_partition(compute_totals(forwarded, next_steps[1:]), "origin")
        return by_owner.cogroup(totals).applyInArrow(
            lambda a, b: _return_totals(a, b), _TOTALS_SCHEMA
        )

    all_totals = compute_totals(counts, steps[1:])
    return blocks.cogroup(group_by_partition(all_totals, "origin")).applyInArrow(
        lambda block, totals: _build_profiles(block, totals, similarity),
        _PROFILE_SCHEMA,
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop texts this task has recently emitted, so that duplicates do not skew a block."""
    seen: set[bytes] = set()
    for batch in batches:
        unseen = {
            key: i
            for i, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen
        }
        yield batch.take(pa.array(unseen.values(), pa.int64()))
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        seen.update(unseen)


def _build_shingle_sets(
    block: pa.Table, similarity: Similarity
) -> dict[bytes, np.ndarray]:
    index_by_key = {key: i for i, key in enumerate(block["text_key"].to_pylist())}
    return {
        key: similarity.shingles(block["text"][i].as_py())
        for key, i in index_by_key.items()
    }


class _ShuffleStep(NamedTuple):
    """One step of the shuffle to token owners, after which each task covers ``span`` owners."""

    n_owners: int
    span: int

    @classmethod
    def route(cls, n_blocks: int, max_fan_out: int) -> list[_ShuffleStep]:
        n_steps = next(n for n in itertools.count(1) if max_fan_out**n >= n_blocks)
        fan_out = next(n for n in itertools.count(1) if n**n_steps >= n_blocks)
        return [
            cls(fan_out**n_steps, fan_out**n_left)
            for n_left in reversed(range(n_steps))
        ]

    def split(self, tokens: np.ndarray, counts: np.ndarray, origin: int) -> pa.Table:
        """Partition sorted tokens by their high 32 bits. Final owners receive only the low 32 bits.

        Rare collisions on both owner and low bits are counted together, which only inflates counts.
        """
        owners = ((tokens >> np.uint64(32)).astype(np.int64) * self.n_owners) >> 32
        owners += origin % self.span - owners % self.span
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        offsets = np.append(starts, len(tokens))
        return pa.table(
            {
                "owner": owners[starts].astype(np.int32),
                "origin": np.full(len(starts), origin, np.int32),
                "tokens": pack(
                    tokens if self.span > 1 else tokens.astype(np.uint32), offsets
                ),
                "counts": pack(
                    np.minimum(counts, _MAX_COUNT).astype(np.uint32), offsets
                ),
            }
        )


def _count_tokens(
    block: pa.Table, similarity: Similarity, step: _ShuffleStep
) -> pa.Table:
    occurrences = np.concatenate(list(_build_shingle_sets(block, similarity).values()))
    return step.split(
        *np.unique(occurrences, return_counts=True), block["block"][0].as_py()
    )


def _forward_counts(counts: pa.Table, step: _ShuffleStep) -> pa.Table:
    tokens, inverse = np.unique(
        unpack(counts["tokens"], np.uint64)[0], return_inverse=True
    )
    sums = np.bincount(inverse, unpack(counts["counts"], np.uint32)[0])
    return step.split(tokens, sums, counts["owner"][0].as_py())


def _return_totals(counts: pa.Table, packed_totals: pa.Table) -> pa.Table:
    tokens, offsets = unpack(counts["tokens"], np.uint64)
    totals = _look_up_totals(tokens, packed_totals)
    return counts.select(["owner", "origin"]).append_column(
        "totals", pack(totals, offsets)
    )


def _look_up_totals(tokens: np.ndarray, packed_totals: pa.Table) -> np.ndarray:
    """Return the corpus-wide count for each token a task requested, including duplicates."""
    inverse = np.unique(tokens, return_inverse=True)[1]
    return unpack(packed_totals.sort_by("owner")["totals"], np.float32)[0][inverse]


def _aggregate_counts(counts: pa.Table) -> pa.Table:
    tokens, offsets = unpack(counts["tokens"], np.uint32)
    inverse = np.unique(tokens, return_inverse=True)[1]
    totals = np.bincount(inverse, unpack(counts["counts"], np.uint32)[0]).astype(
        np.float32
    )
    return counts.select(["owner", "origin"]).append_column(
        "totals", pack(totals[inverse], offsets)
    )


def _build_profiles(
    block: pa.Table, packed_totals: pa.Table, similarity: Similarity
) -> pa.Table:
    shingle_sets = _build_shingle_sets(block, similarity)
    totals = _look_up_totals(np.concatenate(list(shingle_sets.values())), packed_totals)
    ends = np.cumsum([len(tokens) for tokens in shingle_sets.values()])
    rows = []
    for (key, tokens), frequencies in zip(
        shingle_sets.items(), np.split(totals, ends[:-1])
    ):
        row = {"text_key": key, "size": len(tokens)}
        n_singletons = np.count_nonzero(frequencies == 1)
        slack = similarity.slack(len(tokens))
        if len(tokens) and n_singletons <= slack:
            order = np.argsort(frequencies, kind="stable")
            row["tokens"] = tokens[order[n_singletons:]].view(np.int64)
            row["matches"] = similarity.matches(frequencies[order].astype(float))
            row["commonness"] = float(np.log(frequencies[order[: slack + 1]]).mean())
        rows.append(row)
    return pa.Table.from_pylist(rows, pa.schema(_PROFILE_TYPES))
