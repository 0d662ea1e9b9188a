"""Test assembling large files by multipart upload, using Hadoop's built-in uploader."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kithlink import settings
from kithlink.filesystem import Location
from kithlink.staging import stage
from kithlink.storage.calls import build_file_call, run_file_calls
from kithlink.storage.contents import write_lines
from kithlink.storage.uploads import MAX_PARTS, PART_BYTES, plan_parts, upload_files
from tests.support import rows
from tests.vault import Vault

FILES_SCHEMA = "target string, pieces string, sizes array<long>, n_bytes long"


def create_uploads_df(spark, sizes_by_target):
    """Build a DataFrame of files to upload, naming each source piece by its index."""
    records = [
        (target, ",".join(map(str, range(len(sizes)))), sizes, sum(sizes))
        for target, sizes in sizes_by_target.items()
    ]
    return spark.createDataFrame(records, FILES_SCHEMA).withColumn("upload", F.lit(""))


def test_plan_parts_matches_hand_computed_example(spark):
    parts_df = plan_parts(
        create_uploads_df(spark, {"a": [3, 0, 1, 9, 1]}), part_bytes=5
    )
    assert rows(parts_df.drop("target", "upload")) == [
        (1, False, "0,2,3", 0, 5),
        (2, False, "3", 1, 5),
        (3, True, "3,4", 6, 4),
    ]


def test_parts_cover_every_byte_once_regardless_of_piece_boundaries(spark):
    rng = random.Random(3)
    files = {
        str(i): [rng.randbytes(rng.choice([0, 1, 7, 14, 30])) for _ in range(i % 9)]
        + [b"!"]
        for i in range(60)
    }
    sizes = {target: list(map(len, pieces)) for target, pieces in files.items()}
    reassembled = dict.fromkeys(files, b"")
    for part in (
        plan_parts(create_uploads_df(spark, sizes), 7).orderBy("part_no").collect()
    ):
        source_bytes = b"".join(
            files[part.target][int(name)] for name in part.pieces.split(",")
        )
        reassembled[part.target] += source_bytes[part.skip : part.skip + part.n_bytes]
        assert part.is_last == (
            len(reassembled[part.target]) == sum(sizes[part.target])
        )
        assert part.n_bytes == 7 or part.is_last
    assert reassembled == {target: b"".join(pieces) for target, pieces in files.items()}


def test_part_size_grows_to_keep_multi_terabyte_file_within_max_parts(spark):
    sizes = [(1 << 30) + 1] * 4000
    parts_df = plan_parts(create_uploads_df(spark, {"a": sizes}), PART_BYTES.default)
    totals_df = parts_df.agg(
        F.count("*"), F.max("part_no"), F.sum("n_bytes"), F.count_if("is_last")
    )
    assert tuple(totals_df.first()) == (MAX_PARTS, MAX_PARTS, sum(sizes), 1)


def test_large_file_is_uploaded_by_multiple_tasks_and_small_file_is_renamed(
    spark, tmp_path
):
    limits = {settings.ROWS_PER_TASK.key: 100, PART_BYTES.key: 500}
    vault = Vault(spark, tmp_path, multipart=True, **limits)
    lines_df = vault.session.range(2000).selectExpr(
        "if(id = 7, 'small', 'Notre Dame é%') name", "id", "'n' || id t"
    )
    write_lines(
        lines_df, vault.uri, ["name"], F.expr("'deep/' || name"), ["id"], 2000, "t"
    )
    large_content = "".join(f"n{i}\n" for i in range(2000) if i != 7).encode()
    assert vault.contents() == {
        "deep/small": b"n7\n",
        "deep/Notre Dame é%": large_content,
    }
    calls = vault.take_calls()
    assert {path[-2:] for _, op, path in calls if op == "upload"} == {"é%"}
    assert "driver" not in {
        caller for caller, op, _ in calls if op in ("upload", "open")
    }
    opens_per_task = Counter(caller for caller, op, _ in calls if op == "open")
    assert len(opens_per_task) >= 5 and max(opens_per_task.values()) < 20


def test_failed_upload_leaves_no_target_file_or_parts(spark, tmp_path):
    vault = Vault(spark, tmp_path, multipart=True, **{PART_BYTES.key: 8})
    vault.put({"p/0": b"abc"})
    uploads_df = create_uploads_df(vault.session, {f"{vault.uri}/out/file": [3, 3]})
    with pytest.raises(Exception, match="p/1"):
        upload_files(uploads_df, 1, Location(vault.session, f"{vault.uri}/p"))
    assert vault.contents() == {"p/0": b"abc"}
    assert {path.name for path in vault.folder.iterdir()} == {"p", "out"}


def test_upload_does_not_overwrite_existing_file_of_same_size(spark, tmp_path):
    vault = Vault(spark, tmp_path, multipart=True)
    vault.put({"p/0": b"new", "out/file": b"old"})
    uploads_df = create_uploads_df(vault.session, {f"{vault.uri}/out/file": [3]})
    with pytest.raises(Exception, match="Another writer"):
        upload_files(uploads_df, 1, Location(vault.session, f"{vault.uri}/p"))
    assert vault.contents("out") == {"file": b"old"}


def test_put_part_and_complete_upload_are_idempotent_on_task_retry(spark, tmp_path):
    vault = Vault(spark, tmp_path, multipart=True)
    vault.put({"p/0": b"ab", "p/1": b"c"})
    session = vault.session
    pieces_dir = F.lit(f"{vault.uri}/p")
    uploads_df = create_uploads_df(session, {f"{vault.uri}/out/file": [2, 1]})
    started_df = stage(
        uploads_df.withColumn(
            "upload", build_file_call(session, "StartUpload", "string", "target")
        )
    )
    parts_df = stage(plan_parts(started_df, 8))
    put_part_call = build_file_call(
        session, "PutPart", "string", F.struct(*parts_df.columns), pieces_dir
    )
    for _ in range(2):
        uploaded_df = stage(parts_df.withColumn("receipt", put_part_call))
    for _ in range(2):
        run_file_calls(
            uploaded_df, "CompleteUpload", "target", "upload", "receipt", "n_bytes"
        )
    run_file_calls(uploaded_df, "AbortUpload", "target", "upload")
    assert vault.contents("out") == {"file": b"abc"}
