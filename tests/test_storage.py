"""Tests for executor-side file operations, using a file system that logs each call and caller."""

import pytest
from pyspark.sql import functions as F

from kithlink import settings
from kithlink.filesystem import Location, StorageAccessError
from kithlink.sources.folders import Table
from kithlink.sources.output import Output
from kithlink.staging import stage
from kithlink.storage.calls import run_file_calls
from kithlink.storage.contents import (
    repartition_by_size,
    read_lines,
    read_ranges,
    write_lines,
)
from kithlink.storage.listing import list_files, get_relative_path
from kithlink.storage.moves import COPYING_SCHEMES
from tests.support import rows
from tests.vault import Vault

BY_NAME = Table("by_name", "name string, n int", "csv", folder_per="name")


def call_once(vault, operation, *args):
    run_file_calls(vault.session.range(1), operation, *map(F.lit, args))


def replace_folders(vault, n_networks, value):
    networks_df = vault.session.range(n_networks).selectExpr(
        "concat('a=', id) name", f"{value} n"
    )
    with Output(vault.session, vault.uri).replacing() as staged_output:
        staged_output.replace_folders(BY_NAME, networks_df, networks_df)


def test_inaccessible_storage_raises_descriptive_error(spark, tmp_path):
    vault = Vault(spark, tmp_path, key="another key")
    with pytest.raises(StorageAccessError, match="vault://.*wrong key"):
        list_files(vault.session, vault.uri)
    with pytest.raises(StorageAccessError, match='No FileSystem for scheme "vault"'):
        list_files(spark, vault.uri)


def test_tree_with_single_top_level_directory_is_listed_in_parallel(spark, tmp_path):
    vault = Vault(spark, tmp_path, **{"spark.kithlink.fileCallsPerTask": "5"})
    files = {
        f"top/only/{i}/_{j}/.a:b 100%.crc": b"x" * i
        for i in range(20)
        for j in range(2)
    }
    vault.put(files | {"top/é": b""})
    files_df = list_files(vault.session, vault.uri)
    sizes_df = files_df.select(
        get_relative_path(Location(vault.session, vault.uri)), "n_bytes"
    )
    assert dict(sizes_df.collect()) == {
        path: len(data) for path, data in vault.contents().items()
    }
    callers = [caller for caller, call, _ in vault.take_calls() if call == "list"]
    assert len(callers) == 3 + 20 + 40 and "driver" not in callers
    assert max(map(callers.count, callers)) <= 8


@pytest.mark.parametrize("range_bytes", [1, 3, 1000])
def test_range_and_line_reads_are_independent_of_split_boundaries(
    spark, tmp_path, range_bytes
):
    vault = Vault(spark, tmp_path, **{settings.RANGE_BYTES.key: range_bytes})
    texts = {"a": "\n\né\r\nlonger line\nend", "b": "ab\ncd\n", "c": "\n"}
    vault.put({name: text.encode() for name, text in texts.items()} | {"empty": b""})
    files_df = list_files(vault.session, vault.uri).withColumn(
        "name", F.expr("right(file_path, 1)")
    )
    lines = {name: text.removesuffix("\n").split("\n") for name, text in texts.items()}
    expected = [(name, *line) for name in lines for line in enumerate(lines[name], 1)]
    assert rows(read_lines(files_df, "name")) == [*expected, ("y", 1, None)]
    content_by_path = {}
    for path, _, content in read_ranges(files_df).collect():
        assert len(content) <= range_bytes
        content_by_path[path] = content_by_path.get(path, b"") + content
    assert {
        path.rpartition("/")[2]: data for path, data in content_by_path.items()
    } == vault.contents()


def get_sizes_by_partition(session, sizes):
    file_rows = [(str(i), size) for i, size in enumerate(sizes)]
    repartitioned_df = repartition_by_size(
        session.createDataFrame(file_rows, "file_path string, n_bytes long")
    )
    partitions = {}
    for partition_id, size in rows(
        repartitioned_df.select(F.spark_partition_id(), "n_bytes")
    ):
        partitions.setdefault(partition_id, []).append(size)
    return [partitions[partition_id] for partition_id in sorted(partitions)]


@pytest.mark.parametrize("rows_per_task", [100, 1_000_000])
def test_large_files_are_isolated_in_first_partitions_and_rest_are_balanced(
    spark, rows_per_task
):
    session = spark.newSession()
    session.conf.set(settings.ROWS_PER_TASK.key, rows_per_task)
    sizes = [i % 7 << 20 for i in range(300)] + [200 << 20, 900 << 20, 200 << 20]
    partitions = get_sizes_by_partition(session, sizes)
    assert partitions[:3] == [[900 << 20], [200 << 20], [200 << 20]]
    # The first and last of the remaining partitions may be only partially filled.
    assert (
        max(map(sum, partitions[3:])) < 71 << 20
        and min(map(sum, partitions[4:-1])) > 50 << 20
    )
    assert sorted(size for partition in partitions for size in partition) == sorted(
        sizes
    )


def test_many_empty_files_are_spread_across_partitions(spark):
    assert get_sizes_by_partition(spark, []) == []
    assert max(map(len, get_sizes_by_partition(spark, [0] * 5500))) <= 1000


def test_filter_pushdown_on_lines_skips_unmatched_files(spark, tmp_path):
    vault = Vault(spark, tmp_path)
    vault.put({"a": b"1\n", "b": b"2\n"})
    lines_df = read_lines(list_files(vault.session, vault.uri), "file_path")
    assert rows(lines_df.filter("file_path like '%b'").select("line_text")) == [("2",)]
    assert [path[-1] for _, call, path in vault.take_calls() if call == "open"] == ["b"]


@pytest.mark.parametrize("can_concat", [True, False])
def test_part_files_are_concatenated_if_supported_otherwise_copied(
    spark, tmp_path, can_concat
):
    vault = Vault(
        spark, tmp_path, concat=can_concat, **{settings.ROWS_PER_TASK.key: 300}
    )
    lines_df = vault.session.range(2000).selectExpr(
        "if(id = 7, '_é,', 'large') name", "id", "'n' || id t"
    )
    write_lines(
        lines_df, vault.uri, ["name"], F.expr("'deep/' || name"), ["id"], 2000, "t"
    )
    large_content = "".join(f"n{i}\n" for i in range(2000) if i != 7).encode()
    assert vault.contents() == {"deep/_é,": b"n7\n", "deep/large": large_content}
    calls = [call for _, call, _ in vault.take_calls()]
    assert (calls.count("concat"), calls.count("open")) == (
        (1, 0) if can_concat else (0, 7)
    )


def test_any_name_returns_none_unless_directory_has_entries(spark, tmp_path):
    directory = Location(spark, str(tmp_path / "a [b]*"))
    assert directory.any_name() is None and directory.make_folder().any_name() is None
    (directory / "_hidden").publish_text("")
    assert directory.any_name() == "_hidden"


@pytest.mark.parametrize(
    "left_by_a_lost_task",
    [
        {"p/1": b"a", "p/2": b"b", "p/1.whole": b""},
        {"p/1.whole": b"ab"},
        {"file": b"ab"},
    ],
)
def test_part_file_merge_resumes_from_any_intermediate_state(
    spark, tmp_path, left_by_a_lost_task
):
    vault = Vault(spark, tmp_path, concat=True)
    vault.put(left_by_a_lost_task)
    call_once(vault, "JoinPieces", f"{vault.uri}/file", f"{vault.uri}/p", "1,2", 2)
    assert vault.contents() == {"file": b"ab"}


def test_file_from_previous_run_raises_conflict_and_is_not_overwritten(spark, tmp_path):
    vault = Vault(spark, tmp_path)
    vault.put({"p/1": b"new", "file": b"old"})
    with pytest.raises(Exception, match="Another writer"):
        call_once(vault, "JoinPieces", f"{vault.uri}/file", f"{vault.uri}/p", "1", 3)
    assert vault.contents()["file"] == b"old"


def test_driver_call_count_is_independent_of_replaced_partition_count(spark, tmp_path):
    n_driver_calls = []
    for n_networks in (3, 60):
        vault = Vault(spark, tmp_path)
        replace_folders(vault, n_networks + 1, value=1)
        replace_folders(vault, n_networks, value=2)
        calls = vault.take_calls()
        n_driver_calls.append(sum(caller == "driver" for caller, _, _ in calls))
        assert not any(
            "name=" in path for caller, _, path in calls if caller == "driver"
        )
        expected = {f"a={i}": 2 for i in range(n_networks)} | {f"a={n_networks}": 1}
        assert rows(Output(vault.session, vault.uri).read(BY_NAME)) == sorted(
            expected.items()
        )
        assert list(vault.contents("_replaced").values()) == [b"n\n1\n"] * n_networks
    assert n_driver_calls[0] == n_driver_calls[1]


def test_executors_commit_staged_table_files(spark, tmp_path):
    vault = Vault(
        spark, tmp_path, **{"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    vault.session.conf.set("spark.checkpoint.dir", vault.uri)
    staged_df = stage(vault.session.range(40, numPartitions=20))
    rename_callers = [
        caller for caller, call, _ in vault.take_calls() if call == "rename"
    ]
    assert len(set(rename_callers)) == 20 and "driver" not in rename_callers
    assert sorted(row.id for row in staged_df.collect()) == list(range(40))


def test_executors_move_files_for_full_table_overwrite_on_object_store(spark, tmp_path):
    vault = Vault(spark, tmp_path, **{COPYING_SCHEMES: "vault"})
    for value in (1, 2):
        with Output(vault.session, vault.uri).replacing() as staged_output:
            staged_output.replace(
                BY_NAME, vault.session.sql(f"select 'n{value}' name, {value} n")
            )
    rename_callers = {
        caller
        for caller, call, path in vault.take_calls()
        if call == "rename" and "csv" in path
    }
    assert len(rename_callers) >= 3 and "driver" not in rename_callers
    assert {path.name for path in (vault.folder / "by_name").iterdir()} == {
        "name=n2",
        "_SUCCESS",
    }
    assert b"n\n1\n" in vault.contents("_replaced").values()


def test_partial_moves_resume_and_zombie_task_removes_nothing(spark, tmp_path):
    vault = Vault(spark, tmp_path)
    target_dir, backup_dir, staging_dir, marker_path = (
        f"{vault.uri}/{name}" for name in ("at", "aside/x", "new", "ok")
    )
    vault.put({"at/old2": b"2", "aside/x/old1": b"1", "ok": b""})
    call_once(vault, "SetAside", target_dir, backup_dir, marker_path)
    vault.put({"at/new1": b"3", "new/new1": b"3", "new/new2": b"4"})
    for _ in range(2):
        call_once(vault, "Move", staging_dir, target_dir)
    call_once(vault, "SetAside", target_dir, backup_dir, f"{marker_path} withdrawn")
    assert vault.contents("at") == {"new1": b"3", "new2": b"4"}
    assert sorted(vault.contents("aside").values()) == [b"1", b"2"]
