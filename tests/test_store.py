from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from kithlink import staging
from kithlink.filesystem import Location
from kithlink.session import defaults
from kithlink.sources.folders import Table
from kithlink.sources.output import Output
from kithlink.sources.store import Store
from tests.support import rows

SCHEMA = "name string, n int"
KEYED = Table("keyed", SCHEMA, key=("name",))
BUCKETED = Table("bucketed", SCHEMA, key=("name",), bucket_by=("name",))
BY_NAME = Table("by_name", SCHEMA, "csv", folder_per="name")
PLAIN = Table("plain", SCHEMA, "csv")


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


def create_df(store, *records):
    return store.spark.createDataFrame(list(records), SCHEMA).coalesce(1)


def test_commits_upsert_keyed_tables_and_append_to_unkeyed_tables(store):
    assert rows(store.read(BUCKETED, near=create_df(store, ("a", 1)))) == []
    with store.commit() as commit:
        commit.add(KEYED, create_df(store, ("", 1), ("007", 1), ("a/b", 1)))
        commit.add(PLAIN, create_df(store, (' "x", ', 1)))
    with store.commit() as commit:
        commit.add(KEYED, create_df(store, ("007", 2), ("a/b", 2)))
        commit.add(PLAIN, create_df(store, (' "x", ', 1)))
    assert rows(store.read(KEYED)) == [("", 1), ("007", 2), ("a/b", 2)]
    assert rows(store.read(PLAIN)) == [(' "x", ', 1)] * 2


def test_overwrite_deletes_own_partitions_and_backs_up_preexisting_ones(spark, output):
    def overwrite_partitions(writer, records, names):
        with writer.replacing() as draft:
            partitions_df = create_df(writer, *((name, 0) for name in names))
            draft.replace_folders(BY_NAME, create_df(writer, *records), partitions_df)

    first_writer = Output(spark, output)
    unicode_key = "Ü" * 130
    percent_key = "%" * 90
    overwrite_partitions(
        first_writer, [("", 1), ("007", 1), ("a/b", 1), (unicode_key, 1)], []
    )
    overwrite_partitions(
        first_writer, [("007", 9), (percent_key, 2)], ["007", "a/b", percent_key]
    )
    assert not Path(output, "_replaced").exists()
    overwrite_partitions(Output(spark, output), [("", 2)], [""])
    assert sorted(rows(first_writer.read(BY_NAME))) == [
        ("", 2),
        (percent_key, 2),
        ("007", 9),
        (unicode_key, 1),
    ]
    assert [path.read_text() for path in Path(output, "_replaced").rglob("*.csv")] == [
        "n\n1\n"
    ]
    assert not list(Path(output, "_drafts").iterdir())


def test_failed_overwrite_preserves_previous_output(spark, output):
    writer = Output(spark, output)
    with writer.replacing() as draft:
        draft.replace(PLAIN, create_df(writer, ("a", 1)))
    with pytest.raises(InterruptedError), writer.replacing() as draft:
        draft.replace(PLAIN, create_df(writer, ("a", 2)))
        raise InterruptedError
    assert rows(writer.read(PLAIN)) == [("a", 1)]


def test_failed_commit_leaves_tables_unchanged(store):
    with store.commit(batch=0) as commit:
        commit.add(KEYED, create_df(store, ("a", 1)))
    failing_df = create_df(store, ("a", 3)).selectExpr(
        "name", "int(raise_error('disk lost')) as n"
    )
    with pytest.raises(Exception, match="disk lost"), store.commit(batch=1) as commit:
        commit.add(KEYED, create_df(store, ("a", 2)))
        commit.add(PLAIN, failing_df)
    assert rows(store.read(KEYED)) == [("a", 1)]
    assert store.has_batch(0) and not store.has_batch(1)
    assert any("/keyed/" in folder for folder in store.unused_folders())
    assert not set(store.unused_folders()) & set(store.folders("keyed"))


def test_concurrent_writer_that_commits_last_fails(store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.add(KEYED, create_df(store, ("slow", 1)))
        with store.commit() as quick_commit:
            quick_commit.add(KEYED, create_df(store, ("quick", 1)))
    assert rows(store.read(KEYED)) == [("quick", 1)]


def test_compaction_bounds_version_count(store):
    for n in range(50):
        batch_df = store.spark.sql(f"select 'k{n % 4}' as name, {n} as n")
        with store.commit(batch=n) as commit:
            commit.add(KEYED, batch_df)
            commit.add(PLAIN, batch_df)
    assert rows(store.read(KEYED)) == [("k0", 48), ("k1", 49), ("k2", 46), ("k3", 47)]
    assert sorted(n for _, n in rows(store.read(PLAIN))) == list(range(50))
    for name in ("keyed", "plain", "_commits"):
        assert len(list(Path(store.root.uri, name).glob("[!.]*"))) <= 9


def test_small_batch_reads_only_matching_buckets(store):
    with store.commit() as commit:
        commit.add(BUCKETED, create_df(store, *((f"k{n}", n) for n in range(100))))
    files = list(Path(store.root.uri).glob("bucketed/*/bucket=*/*.parquet"))
    other_files = [
        path
        for path in files
        if "k7" not in pq.ParquetFile(path).read()["name"].to_pylist()
    ]
    for path in other_files:
        # Corrupt the file so the read fails unless its bucket is pruned.
        path.write_bytes(b"?")
    assert len(other_files) == len(files) - 1 > 0
    assert ("k7", 7) in rows(store.read(BUCKETED, near=create_df(store, ("k7", 0))))


def test_staged_tables_are_written_to_shared_folder(spark):
    shared_dir = Path(staging.shared_folder(spark).removeprefix("file:"))
    assert all(
        str(shared_dir) in path for path in staging.stage(spark.range(3)).inputFiles()
    )


def test_scope_exit_deletes_temporary_tables_and_keeps_persistent_tables(spark):
    with staging.temporary(spark):
        (temporary_df,) = staging.stage_all(spark.range(3))
        with staging.persistent():
            persistent_df = staging.stage(spark.range(3))
        assert temporary_df.count() == 3
    assert not any(Location(spark, path).exists() for path in temporary_df.inputFiles())
    assert persistent_df.count() == 3


def test_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("example.chosen", "mine")
    settings = {"example.chosen": "default", "example.open": "default"}
    with defaults(session, settings):
        with defaults(session, settings):
            pass
        assert [session.conf.get(key) for key in settings] == ["mine", "default"]
    assert [session.conf.get(key, None) for key in settings] == ["mine", None]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert staging.shared_folder(session) == "hdfs:///shared"
