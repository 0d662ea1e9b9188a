"""Versioned tables for incremental jobs, with atomic multi-table commits.

A commit writes new ``<table>/version=<id>`` directories, then publishes a small manifest under
``_commits`` that lists the active versions. If a job fails partway through, the last committed
snapshot remains readable, including on object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.background import run_in_background, gather_results
from kithlink.filesystem import Location, NewLocation
from kithlink.settings import full_parallelism
from kithlink.sources.folders import Table

RowFilter = Callable[[DataFrame], DataFrame] | None

_MAX_VERSIONS = 8


class Store:
    """Versioned tables under one directory. Supports many readers but one writer at a time.

    A table is the union of its versions, keeping the latest row per ``key`` if it has one. Tables
    with ``bucket_by`` are hash-bucketed, with the bucket count fixed to the session's shuffle
    partition count at the first commit. Data written by this instance is deleted two commits after
    it was last active.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        self._own: list[NewLocation] = []

    def has_batch(self, batch: int) -> bool:
        """Return whether the given micro-batch has been committed to this store."""
        return batch <= self._latest()["batch"]

    def folders(self, name: str) -> list[str]:
        """Return the directories of a table's active versions, oldest first."""
        return self._folders(self._latest(), name)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned versions, safe to delete while no job is using the store."""
        active_paths = self._paths(self._latest())
        version_dirs = [
            f"{self.root.uri}/{name}/{entry}"
            for name in self.root.names("[^_]*")
            for entry in (self.root / name).names("version=*")
        ]
        return [folder for folder in version_dirs if folder not in active_paths]

    def read(
        self, table: Table, near: DataFrame | None = None, key_filter: RowFilter = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets that ``near`` hashes to.

        ``key_filter`` can drop rows by key before the shuffle that merges the versions.
        """
        manifest, buckets = self._latest(), None
        if near is not None:
            buckets_df = near.select(_bucket(table, manifest)).distinct()
            buckets = [row[0] for row in buckets_df.collect()]
        return self._combined(
            table, self._folders(manifest, table.name), buckets, key_filter
        )

    @contextmanager
    def commit(self, batch: int | None = None) -> Iterator[Commit]:
        """Commit the block's writes atomically on exit, unless the block raises."""
        latest = self._latest()
        manifest = latest | {
            "number": latest["number"] + 1,
            "tables": dict(latest["tables"]),
        }
        commit = Commit(
            self, manifest if batch is None else manifest | {"batch": batch}
        )
        try:
            yield commit
        finally:
            gather_results(commit.writes)
        if self._latest()["number"] != latest["number"]:
            raise FileExistsError(f"Another writer has committed to {self.root.uri}")
        self._publish(commit.record)
        retained_paths = self._paths(latest) | self._paths(commit.record)
        for path in [path for path in self._own if path.uri not in retained_paths]:
            self._own.remove(path)
            path.remove()

    def _publish(self, manifest: dict) -> None:
        self._create(self._commit_file(manifest)).publish_text(json.dumps(manifest))

    def _create(self, uri: str) -> NewLocation:
        self._own.append(NewLocation(self.spark, uri))
        return self._own[-1]

    def _latest(self) -> dict:
        commits_dir = self.root / "_commits"
        name = commits_dir.last_name("*.json")
        if name is None:
            return {
                "number": 0,
                "batch": -1,
                "buckets": full_parallelism(self.spark),
                "tables": {},
            }
        return json.loads((commits_dir / name).read_text())

    def _commit_file(self, manifest: dict) -> str:
        return f"{self.root.uri}/_commits/{manifest['number']:08d}.json"

    def _folders(self, manifest: dict, name: str) -> list[str]:
        versions = manifest["tables"].get(name, [])
        return [f"{self.root.uri}/{name}/version={version}" for version in versions]

    def _paths(self, manifest: dict) -> set[str]:
        folders = (
            folder
            for name in manifest["tables"]
            for folder in self._folders(manifest, name)
        )
        return {self._commit_file(manifest), *folders}

    def _combined(
        self,
        table: Table,
        folders: list[str],
        buckets: list | None = None,
        key_filter: RowFilter = None,
    ) -> DataFrame:
        def scan_versions(version_dirs: list[str]) -> DataFrame:
            schema = f"{table.schema}, version string" + ", bucket int" * bool(
                table.bucket_by
            )
            df = table.scan(
                self.spark, f"{self.root.uri}/{table.name}", version_dirs, schema
            )
            df = df if buckets is None else df.filter(F.col("bucket").isin(buckets))
            return key_filter(df) if key_filter else df

        if len(folders) <= 1 or not table.key:
            return scan_versions(folders).select(*table.columns)
        value_cols = [name for name in table.columns if name not in table.key]
        updates_df = (
            scan_versions(folders[1:])
            .groupBy(*table.key)
            .agg(F.max_by(F.struct(*value_cols), "version").alias("row"))
            .select(*table.key, "row.*")
        )
        unchanged_df = scan_versions(folders[:1]).join(
            updates_df, list(table.key), "anti"
        )
        return unchanged_df.select(*table.columns).unionByName(updates_df)


class Commit:
    """A pending commit with at most one new version per table. Writes run concurrently."""

    def __init__(self, store: Store, manifest: dict):
        self.record = manifest
        self.writes: list[Future] = []
        self._store = store
        self._version = f"{manifest['number']:08d}-{uuid.uuid4().hex[:8]}"

    def add(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by the table's key, or append them if it has no key."""
        store, df = self._store, df.select(*table.columns)
        folders = store._folders(self.record, table.name)
        n_retained = self._n_kept(folders)
        if n_retained < len(folders):
            compacted_df = store._combined(table, folders[n_retained:])
            unchanged_df = (
                compacted_df.join(df, list(table.key), "anti")
                if table.key
                else compacted_df
            )
            df = df.unionByName(unchanged_df)
        previous_versions = self.record["tables"].get(table.name, [])
        self.record["tables"][table.name] = [
            *previous_versions[:n_retained],
            self._version,
        ]
        folder = store._create(store._folders(self.record, table.name)[-1]).uri
        write_fn = partial(table.write, df)
        if table.bucket_by:
            bucketed_df = df.withColumn("bucket", _bucket(table, self.record))
            write_fn = (
                bucketed_df.hint("rebalance", "bucket")
                .write.partitionBy("bucket")
                .parquet
            )
        self.writes.append(run_in_background(partial(write_fn, folder)))

    def _n_kept(self, folders: list[str]) -> int:
        """Return how many versions to leave unchanged. Later ones are compacted into the new one.

        A version is rewritten only once the later versions total half its size, which keeps the
        cost of compaction proportional to the new data.
        """
        if len(folders) < _MAX_VERSIONS:
            return len(folders)
        sizes = [Location(self._store.spark, folder).n_bytes() for folder in folders]
        n_retained = len(folders) - 1
        while n_retained and sizes[n_retained - 1] <= 2 * sum(sizes[n_retained:]):
            n_retained -= 1
        return n_retained


def _bucket(table: Table, manifest: dict) -> Column:
    return F.pmod(F.xxhash64(*table.bucket_by), F.lit(manifest["buckets"])).cast("int")
