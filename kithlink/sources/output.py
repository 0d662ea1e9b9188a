"""Batch job output, stored as plain tables at fixed paths that any reader can use."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.background import run_in_background, gather_results
from kithlink.filesystem import Location, TempFolder
from kithlink.sources.folders import LONG_NAMES, Table, empty_frame
from kithlink.staging import temporary
from kithlink.storage.moves import Manifest, move_tree


class Output:
    """An output directory with each table at ``<folder>/<name>``. Supports one writer at a time.

    New data is written to a staging directory and published only after all writes complete.
    Replaced data is deleted if this instance wrote it. Pre-existing data is moved to ``_replaced``
    for the directory's owner to clean up.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root.uri}/{name}"

    def has(self, name: str) -> bool:
        return (self.root / name).exists()

    def read(self, table: Table) -> DataFrame:
        if not self.has(table.name):
            return empty_frame(self.spark, table.schema)
        return table.read(self.spark, self.path(table.name))

    @contextmanager
    def replacing(self) -> Iterator[Draft]:
        """Stage the block's writes and publish them in order on exit, unless the block raises.

        The last write can serve as a success marker: after a crash, it exists only if the rest do.
        """
        draft = Draft(TempFolder(self.spark, self.path("_drafts")))
        try:
            try:
                yield draft
            finally:
                draft.wait()
            self._publish(draft)
        finally:
            draft.folder.remove()

    def _publish(self, draft: Draft) -> None:
        """Move existing data aside in reverse write order, then publish new data in write order."""
        staging_dir, output_dir = draft.folder, self.root
        with temporary(self.spark):
            manifests = {
                name: Manifest(partitions)
                for name, partitions in draft.names.items()
                if partitions is not None and self.has(name)
            }
            for name in reversed(draft.names):
                backup_dir = (
                    staging_dir if name in self._own else output_dir
                ) / f"_replaced/{staging_dir.id}/{name}"
                if name in manifests:
                    manifests[name].set_aside(
                        output_dir / name,
                        backup_dir,
                        staging_dir,
                        F.col("part") != LONG_NAMES,
                    )
                elif self.has(name):
                    move_tree(output_dir / name, backup_dir, backup_dir / "_emptied")
            for name in draft.names:
                if name in manifests:
                    manifests[name].move(staging_dir / name, output_dir / name)
                elif (staging_dir / name).exists():
                    move_tree(
                        staging_dir / name,
                        output_dir / name,
                        staging_dir / f"_emptied/{name}",
                    )
                    self._own.add(name)


class Draft:
    """Staged replacements for entries in an output directory. Writes run concurrently."""

    def __init__(self, folder: TempFolder):
        self.folder = folder
        self.names: dict[str, DataFrame | None] = {}
        self._writes: list[Future] = []

    def replace(
        self, table: Table, df: DataFrame, partition: str | None = None
    ) -> None:
        """Overwrite a whole table, or a single ``partition`` such as ``wave=3``."""
        name = f"{table.name}/{partition}" if partition else table.name
        self.save(name, partial(table.write, df))

    def replace_folders(
        self, table: Table, df: DataFrame, partition_values: DataFrame
    ) -> None:
        """Overwrite the partitions in ``partition_values``, removing any with no rows in ``df``.

        Executors swap the directories using a staged manifest. Other partitions are left unchanged.
        """
        self.replace(table, df)
        long_names = df.sparkSession.range(1).select(F.lit(LONG_NAMES))
        self.names[table.name] = table.folders_of(partition_values).union(long_names)

    def claim(self, name: str) -> str:
        """Register ``name`` for replacement and return the staging path for the caller to write."""
        self.names[name] = None
        return f"{self.folder.uri}/{name}"

    def save(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` in the background to save a model or other files at the staging path."""
        self._writes.append(run_in_background(partial(write_fn, self.claim(name))))

    def save_text(self, name: str, text: str) -> None:
        self.save(
            name, lambda path: Location(self.folder.spark, path).publish_text(text)
        )

    def wait(self) -> None:
        """Wait for all submitted writes and raise if any failed."""
        gather_results(self._writes)
