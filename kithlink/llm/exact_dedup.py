"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's hash key to a bucket. An overflowing bucket splits in
two, and the directory doubles when a local depth exceeds the global depth (Fagin et al. 1979). Each
task processes a range of buckets. It resolves hash collisions by chaining and byte comparison, and
writes one record per distinct text to the bucket's file. Later batches can be deduplicated against
those files.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location, escape_glob
from kithlink.llm.batches import iter_batch_slices
from kithlink.llm.documents import filter_kept_rows, row_key, select_texts
from kithlink.operators.lookup import Lookup
from kithlink.settings import full_parallelism
from kithlink.staging import scratch_path, stage, temporary

Normaliser = Callable[[Column], Column]

_RECORD_SCHEMA = (
    "bucket int, key long, content binary, n_chars long, keep_id long, group_size long"
)
_RECORD_TYPES = {
    "bucket": pa.int32(),
    "key": pa.int64(),
    "content": pa.binary(),
} | dict.fromkeys(["n_chars", "keep_id", "group_size"], pa.int64())
_KEY_BITS = 60
# Memory overhead per record, excluding its text.
_RECORD_BYTES = 300
# Size limit of the hash table used to combine duplicates before the shuffle.
_COMBINER_BYTES = 32 << 20


def without_blanks(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    for char in " \t\n\v\f\r":
        text = F.replace(text, F.lit(char))
    return text


@dataclass(frozen=True)
class IndexLayout:
    """Approximate bucket size limit (``bucket_bytes``) and SHA-256 prefix length (``key_bits``).

    Neither affects the results: shorter keys only produce longer collision chains.
    """

    bucket_bytes: int = 32 << 20
    key_bits: int = _KEY_BITS

    def key(self, sha256: Column) -> Column:
        unused_bits = _KEY_BITS - self.key_bits
        hash_prefix = F.conv(F.substring(sha256, 1, _KEY_BITS // 4), 16, 10).cast(
            "long"
        )
        return F.shiftleft(F.shiftright(hash_prefix, unused_bits), unused_bits)


@dataclass(frozen=True)
class BucketDirectory:
    """Extendible hash directory that stores the local depth of each key prefix's bucket."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's bucket ID, which is the first slot that points to the bucket."""
        slots = keys >> (_KEY_BITS - self.depth)
        unused_bits = self.depth - self.local_depths[slots]
        return slots >> unused_bits << unused_bits

    def split_to_fit(self, range_bytes: np.ndarray, capacity: int) -> BucketDirectory:
        """Split overflowing buckets, given the size in bytes of each of 2^n equal key ranges."""
        max_depth = len(range_bytes).bit_length() - 1
        depths = self.local_depths
        range_starts = np.arange(len(range_bytes)) << (_KEY_BITS - max_depth)
        while True:
            directory = BucketDirectory(depths)
            bucket_sizes = np.bincount(
                directory.buckets(range_starts), range_bytes, len(depths)
            )
            slot_starts = np.arange(len(depths)) << (_KEY_BITS - directory.depth)
            needs_split = (bucket_sizes[directory.buckets(slot_starts)] > capacity) & (
                depths < max_depth
            )
            if not needs_split.any():
                return directory
            depths = depths + needs_split
            if depths.max() > directory.depth:
                depths = np.repeat(depths, 2)


class TextIndex:
    """An index persisted as ``directory.json`` and one Parquet file per bucket in ``buckets``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = Location(spark, folder)

    def directory(self) -> BucketDirectory:
        metadata = json.loads(
            (self.root / "directory.json").require("directory").read_text()
        )
        return BucketDirectory(np.array(metadata["local_depths"], np.int8))

    def records(self) -> DataFrame:
        """Read each distinct text's normalised ``content``, ``keep_id`` and ``group_size``."""
        return self.root.spark.read.schema(_RECORD_SCHEMA).parquet(
            escape_glob(f"{self.root.uri}/buckets")
        )

    def write(self, entries: DataFrame, directory: BucketDirectory) -> None:
        """Bucket and deduplicate entries, then write them to the index folder, which must be new."""
        n_slots = len(directory.local_depths)
        n_partitions = min(n_slots, full_parallelism(entries.sparkSession))
        partition_id = F.expr(f"cast(bucket * {n_partitions}L div {n_slots} as int)")
        records = (
            entries.mapInArrow(
                lambda batches: _combine(batches, directory), _RECORD_SCHEMA
            )
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("bucket")
            .mapInArrow(_fill_buckets, _RECORD_SCHEMA)
        )
        records.write.partitionBy("bucket").parquet(f"{self.root.uri}/buckets")
        metadata_json = json.dumps({"local_depths": directory.local_depths.tolist()})
        (self.root / "directory.json").publish_text(metadata_json)


def find_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_blanks,
    folder: str | None = None,
    seen: TextIndex | None = None,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if their normalised bytes match; null is treated as empty text. Each group
    keeps the row with the most code points, breaking ties by smallest ID (nulls last). Every row
    counts towards its group's size, and exactly one is marked ``kept`` if several still tie. Empty
    input produces an empty DataFrame.

    If ``folder`` is given, it must be new, and the index is persisted there. The index also includes
    the texts in ``seen``, a previous index with the same normaliser and key length, whose rows are
    ranked and counted together with those of ``docs``.
    """
    with temporary(docs.sparkSession) as outer_scope:
        flagged = _flag_duplicates(docs, normalise, folder, seen, layout)
        with outer_scope():
            return stage(flagged.drop("row_key"))


def drop_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_blanks,
    folder: str | None = None,
    seen: TextIndex | None = None,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` marks as kept, with all columns unchanged."""
    with temporary(docs.sparkSession) as outer_scope:
        flagged = _flag_duplicates(docs, normalise, folder, seen, layout)
        with outer_scope():
            return filter_kept_rows(docs, flagged)


def _flag_duplicates(
    docs: DataFrame,
    normalise: Normaliser,
    folder: str | None,
    seen: TextIndex | None,
    layout: IndexLayout,
) -> DataFrame:
    spark = docs.sparkSession
    hashed_docs = (
        select_texts(docs)
        .withColumn("content", normalise(F.col("text")).cast("binary"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("key", layout.key(F.col("text_sha256")))
        .withColumn("n_bytes", F.length("content"))
    )
    id_cols = row_key().alias("row_key"), F.monotonically_increasing_id().alias(
        "row_no"
    )
    fingerprints = stage(
        hashed_docs.select(
            "doc_id", "n_chars", "text_sha256", "key", "n_bytes", *id_cols
        )
    )
    entries = hashed_docs.selectExpr(
        "key", "content", "n_chars", "doc_id keep_id", "1L group_size"
    )
    sizes = fingerprints.select("key", "n_bytes")
    n_slots = 1 << (spark.sparkContext.defaultParallelism - 1).bit_length()
    directory = BucketDirectory(np.full(n_slots, n_slots.bit_length() - 1, np.int8))
    if seen:
        entries = entries.unionByName(seen.records().drop("bucket"))
        sizes = sizes.union(seen.records().select("key", F.length("content")))
        directory = seen.directory()

    index = TextIndex(spark, folder or scratch_path(spark))
    index.write(
        entries, _grow_directory(directory, sizes.distinct(), layout.bucket_bytes)
    )
    return _match_against_index(fingerprints, index)


def _grow_directory(
    directory: BucketDirectory, sizes: DataFrame, capacity: int
) -> BucketDirectory:
    """Grow the directory to fit the given text sizes, collecting only a few sums per bucket."""
    sum_bytes = F.sum(F.col("n_bytes") + _RECORD_BYTES).alias("load")
    total_bytes = sizes.agg(sum_bytes).first().load or 0
    max_depth = max(directory.depth, (total_bytes // capacity).bit_length() + 1)
    range_id = F.shiftright("key", _KEY_BITS - max_depth).alias("part")
    range_totals = sizes.groupBy(range_id).agg(sum_bytes).toArrow()
    range_bytes = np.zeros(1 << max_depth)
    range_bytes[range_totals["part"].to_numpy()] = range_totals["load"].to_numpy()
    return directory.split_to_fit(range_bytes, capacity)


def _match_against_index(fingerprints: DataFrame, index: TextIndex) -> DataFrame:
    """Join rows to the index and flag those to keep. Only records with duplicates are fetched."""
    duplicates = index.records().filter("group_size > 1")
    groups = duplicates.selectExpr(
        "sha2(content, 256) text_sha256", "keep_id", "n_chars keep_chars", "group_size"
    )
    is_top_ranked = F.expr("n_chars = keep_chars and doc_id <=> keep_id")
    joined = Lookup(groups, ["text_sha256"]).attach(fingerprints, "left", stored=True)
    first_row = F.min(F.struct("row_key", "row_no"))["row_no"].alias("first_row")
    ties = (
        joined.filter(is_top_ranked)
        .groupBy("text_sha256")
        .agg(first_row, F.count("*").alias("n_tied"))
    )
    joined = Lookup(ties.filter("n_tied > 1"), ["text_sha256"]).attach(joined, "left")
    is_unique = F.col("group_size").isNull()
    return joined.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (
            is_unique | is_top_ranked & F.expr("coalesce(row_no = first_row, true)")
        ).alias("kept"),
        "text_sha256",
        "row_key",
    )


@dataclass
class _Record:
    bucket: int
    key: int
    content: bytes
    n_chars: int
    keep_id: int | None
    group_size: int

    def rank(self) -> tuple:
        return -self.n_chars, self.keep_id is None, self.keep_id or 0

    def absorb(self, other: _Record) -> None:
        self.group_size += other.group_size
        if other.rank() < self.rank():
            self.n_chars, self.keep_id = other.n_chars, other.keep_id


class _ChainedHashTable:
    """Hash table of records that resolves key collisions by comparing content bytes."""

    def __init__(self, records: Iterable[_Record] = ()):
        self._chains: dict[int, list[_Record]] = defaultdict(list)
        self.n_bytes = 0
        for record in records:
            self.insert(record)

    def insert(self, record: _Record) -> None:
        chain = self._chains[record.key]
        for existing in chain:
            if existing.content == record.content:
                existing.absorb(record)
                return
        chain.append(record)
        self.n_bytes += len(record.content) + _RECORD_BYTES

    def records(self) -> list[_Record]:
        return [record for key in sorted(self._chains) for record in self._chains[key]]


def _combine(
    batches: Iterator[pa.RecordBatch], directory: BucketDirectory
) -> Iterator[pa.RecordBatch]:
    """Assign buckets and combine duplicates map-side, so each task emits a frequent text once."""
    table = _ChainedHashTable()
    for batch in batches:
        buckets = pa.array(directory.buckets(batch["key"].to_numpy()))
        for record in _records(batch.add_column(0, "bucket", buckets)):
            table.insert(record)
            if table.n_bytes > _COMBINER_BYTES:
                table, evicted = _evict_records(table)
                yield _to_record_batch(evicted)
    yield _to_record_batch(table.records())


def _evict_records(table: _ChainedHashTable) -> tuple[_ChainedHashTable, list[_Record]]:
    """Return a new table that retains the most duplicated records, and the evicted records."""
    evicted = sorted(table.records(), key=lambda record: record.group_size)
    retained = _ChainedHashTable()
    while (
        evicted
        and evicted[-1].group_size > 1
        and retained.n_bytes < _COMBINER_BYTES / 4
    ):
        retained.insert(evicted.pop())
    return retained, evicted


def _fill_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition already sorted by bucket, holding one bucket in memory at a time."""
    entries = (record for batch in batches for record in _records(batch))
    for _, bucket_records in groupby(entries, lambda record: record.bucket):
        yield _to_record_batch(_ChainedHashTable(bucket_records).records())


def _records(batch: pa.RecordBatch) -> Iterator[_Record]:
    for batch_slice in iter_batch_slices(batch["content"]):
        yield from map(
            _Record, *(batch[name][batch_slice].to_pylist() for name in _RECORD_TYPES)
        )


def _to_record_batch(records: list[_Record]) -> pa.RecordBatch:
    columns = {
        name: [getattr(record, name) for record in records] for name in _RECORD_TYPES
    }
    return pa.record_batch(columns, schema=pa.schema(_RECORD_TYPES))
