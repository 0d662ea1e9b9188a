import hashlib
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from kithlink.llm import exact_dedup
from kithlink.llm.exact_dedup import (
    BucketDirectory,
    IndexLayout,
    TextIndex,
    drop_duplicates,
    find_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_ROWS = [
    *[(1, "a\u00a0b"), (2, "a\tb\n"), (3, "ab"), (4, " a\vb"), (None, "a\f\rb")],
    *[(5, "a\u00a0b"), (6, "A b")],
    *[
        (7, None),
        (8, ""),
        (9, " "),
        (10, "é 😀"),
        (11, "é😀"),
        (None, "no id"),
        (None, "no id"),
    ],
    *[(12, "repeated"), (12, "repeated"), (12, "same id"), (13, "ti e"), (13, "t ie")],
    *[(14, LONG_TEXT), (15, LONG_TEXT + " "), (16, LONG_TEXT + ".")],
]
ROWS = EDGE_CASE_ROWS + [
    (100 + i, "hot" if i % 3 == 0 else generate_text(i % 150, 30)) for i in range(400)
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, len(text or "")))
    for content, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


def test_duplicate_groups_match_brute_force(spark):
    docs = with_conflicting_columns(spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA))
    assert sort_rows(find_duplicates(docs)) == sort_rows(brute_force_dedup(ROWS))


def test_hash_collisions_and_bucket_splits_do_not_affect_results(tight_spark, output):
    docs = tight_spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA).repartition(3)
    result_df = find_duplicates(
        docs, folder=output, layout=IndexLayout(bucket_bytes=9000, key_bits=4)
    )
    index = TextIndex(tight_spark, output)
    assert sort_rows(result_df) == sort_rows(brute_force_dedup(ROWS))
    assert index.directory().depth > 3
    assert (
        index.records().select("key").distinct().count() <= 16 < index.records().count()
    )
    assert {
        len(list(f.glob("*.parquet"))) for f in Path(output).glob("buckets/bucket=*")
    } == {1}


def test_incremental_batch_is_deduplicated_against_stored_index(spark, output):
    first = ROWS[-300:-100]
    second = [*ROWS[-100:], (900, "hot  "), (901, "new")]
    find_duplicates(spark.createDataFrame(first, DOCUMENTS_SCHEMA), folder=output)
    result_df = find_duplicates(
        spark.createDataFrame(second, DOCUMENTS_SCHEMA), seen=TextIndex(spark, output)
    )
    assert sort_rows(result_df) == sort_rows(
        row for row in brute_force_dedup(first + second) if row[0] in dict(second)
    )


def test_combiner_emits_hot_key_once_across_multiple_flushes():
    n = 300
    keys = np.where(np.arange(n) % 3, np.arange(n), 0)
    contents = [b"%d" % key + bytes(400_000) for key in keys]
    counts = dict.fromkeys(["n_chars", "keep_id", "group_size"], [1] * n)
    entries = pa.record_batch({"key": keys, "content": contents, **counts})
    batches = list(
        exact_dedup._combine([entries], BucketDirectory(np.zeros(1, np.int8)))
    )
    sizes = pa.Table.from_batches(batches)["group_size"].to_pylist()
    assert len(batches) > 2 and sorted(sizes) == [1] * 200 + [100]


def test_split_to_fit_splits_only_oversized_buckets_and_doubles_directory():
    loads = np.array([1, 1, 1, 1, 2, 2, 5, 5], float)
    directory = BucketDirectory(np.zeros(1, np.int8)).split_to_fit(loads, capacity=5)
    assert directory.local_depths.tolist() == [1, 1, 1, 1, 2, 2, 3, 3]
    assert directory.buckets(np.arange(8) << 57).tolist() == [0, 0, 0, 0, 4, 4, 6, 7]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark, rows):
    deduped_df = drop_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    )
    actual = deduped_df.collect()
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(row[:1] for row in actual) == sort_rows(
        row[:1] for row in brute_force_dedup(rows) if row[3]
    )
    assert all(row[:2] in rows and set(row[2:]) == {"extra"} for row in actual)
