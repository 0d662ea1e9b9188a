import random
import zlib
from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F

from kithlink.llm import queries
from kithlink.llm.sharding import ShardFolder, assign_shards, jump_hash, find_moved_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def jump_consistent_hash(key, n_shards):
    """Compute the jump consistent hash using the algorithm from the original paper."""
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def shard(key, n_shards):
    return jump_consistent_hash(
        42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42), n_shards
    )


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(row.shard for row in assignments)
    expected = [
        (shard_id, slot)
        for shard_id in sorted(shard_sizes)
        for slot in range(shard_sizes[shard_id])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected


def test_jump_hash_matches_reference_across_shard_counts(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 9, 10, 40, 41, 65, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(3000)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = df.select("key", *(jump_hash(F.col("key"), n) for n in shard_counts))
    assert sort_rows(actual) == sort_rows(
        (key, *(jump_consistent_hash(key, n) for n in shard_counts)) for key in keys
    )
    with pytest.raises(ValueError, match="shards"):
        jump_hash(F.col("key"), 0)


def test_resharding_moves_minimal_rows_and_only_to_new_shards(spark):
    moved_rows = find_moved_rows(spark.range(50_000).toDF("doc_id"), 40, 50).collect()
    assert len(moved_rows) == pytest.approx(50_000 * 10 / 50, rel=0.03)
    assert {row.shard for row in moved_rows} == set(range(40, 50))
    assert all(
        190 < n < 310 for n in Counter(row.old_shard for row in moved_rows).values()
    )


def test_edge_case_rows_are_assigned_slots_independent_of_partitioning(
    spark, tight_spark
):
    rows = [(i, f"text {i % 7}") for i in range(500)] + [(3, "a hot key")] * 400
    rows += [(None, None), (None, ""), (600, None), (601, "é" * 1_000_000)]
    results = []
    for session, n_partitions in ((spark, 1), (tight_spark, 7)):
        docs = with_conflicting_columns(session.createDataFrame(rows, DOCUMENTS_SCHEMA))
        docs = docs.selectExpr("*", "'mine' as shard", "map(1, 2) as slot")
        assignments = assign_shards(docs.repartition(n_partitions), 5).collect()
        assert sort_rows(assignment.row[:2] for assignment in assignments) == sort_rows(
            rows
        )
        assert all(
            assignment.shard == shard(assignment.row.doc_id, 5)
            for assignment in assignments
        )
        assert {assignment.row.shard for assignment in assignments} == {"mine"}
        assert_contiguous_slots(assignments)
        results.append(sort_rows(assignments))
    assert results[0] == results[1]
    assert assign_shards(spark.createDataFrame([], DOCUMENTS_SCHEMA), 5).isEmpty()


def test_sharding_by_text_colocates_duplicates(spark):
    docs = spark.createDataFrame(
        [(i, f"text {i % 7}") for i in range(70)], DOCUMENTS_SCHEMA
    )
    actual = assign_shards(docs, 40, key="text").select("row.text", "shard").distinct()
    assert sort_rows(actual) == sort_rows(
        (f"text {i}", shard(f"text {i}", 40)) for i in range(7)
    )


def test_resharding_does_not_rewrite_existing_files(spark, output):
    rows = [(i, f"text {i}") for i in range(300)] + [(None, None), (5, "text 5")]
    shards = ShardFolder(spark, output)
    shards.write(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), 3)
    original_files = {
        path: path.read_bytes() for path in Path(output).rglob("*.parquet")
    }
    shards.grow(4)
    shards.grow(6)
    assert shards.sizes() == [3, 4, 6] and sort_rows(shards.read()) == sort_rows(rows)
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert spark.read.parquet(f"{output}/of=6").count() == sum(
        shard(i, 6) > 3 for i, _ in rows
    )
    for shard_id, n_shards in ((1, 3), (1, 6), (3, 4), (3, 6), (5, 6), (5, 4)):
        assert sort_rows(shards.read(shard_id, n_shards)) == sort_rows(
            r for r in rows if shard(r[0], n_shards) == shard_id
        )
    with pytest.raises(FileExistsError):
        shards.write(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), 3)
    with pytest.raises(ValueError, match="6 shards"):
        shards.grow(5)


def test_resharding_scan_skips_most_unmoved_rows(spark, output):
    shards = ShardFolder(spark, output)
    n_rows = 40_000
    shards.write(
        spark.range(n_rows).selectExpr("id doc_id", "repeat(md5(string(id)), 64) text"),
        4,
    )
    moved_rows = shards.leaving(5)
    moved_ids = moved_rows.toArrow()["doc_id"].to_pylist()
    assert sorted(moved_ids) == [i for i in range(n_rows) if shard(i, 5) == 4]
    scan = moved_rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        len(moved_ids) <= scan.metrics().apply("numOutputRows").value() < 0.3 * n_rows
    )


def test_empty_shard_folder_preserves_columns(spark, output):
    shards = ShardFolder(spark, output)
    shards.write(
        with_conflicting_columns(spark.createDataFrame([], DOCUMENTS_SCHEMA)), 3
    )
    shards.grow(4)
    assert shards.read().columns[2:] == CONFLICTING_COLUMNS and shards.read().isEmpty()


def test_document_shards_covers_every_document_without_python_workers(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.document_shards(spark, data_dir)
    assert sort_rows(actual.drop("slot")) == sort_rows(
        (
            i,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "key",
            shard(i, 40),
            shard(i, 41),
        )
        for i, text in texts
    )
    assert_contiguous_slots(actual.collect())
    assert not any(
        keyword in get_executed_plan(actual)
        for keyword in ("Python", "Arrow", "Pandas")
    )
