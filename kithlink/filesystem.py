"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StorageAccessError(OSError):
    """Raised when storage is unreachable or denies access with the session's configuration."""


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the merged application and session Hadoop configuration that Spark's readers use."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory on any Hadoop-compatible file system, identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        # The trailing slash prevents a bucket root from being parsed as a relative path.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.uri}/" if uri else ""
        )
        with self._reaching():
            self._fs = self._path.getFileSystem(get_hadoop_conf(spark))

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        with self._reaching():
            return self._fs.exists(self._path)

    def require(self, description: str) -> Location:
        if not self.exists():
            raise FileNotFoundError(f"The {description} does not exist: {self.uri}")
        return self

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._path).toString()

    def supports(self, capability: str) -> bool:
        """Return whether this path supports the given Hadoop ``fs.capability.*`` capability."""
        return self._fs.hasPathCapability(self._path, f"fs.capability.{capability}")

    def make_folder(self) -> Location:
        self._fs.mkdirs(self._path)
        return self

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def n_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def n_entries(self) -> int:
        return len(self._fs.listStatus(self._path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def any_name(self) -> str | None:
        """Return a name from the first listing page, or None for a missing or empty directory."""
        if not self.exists():
            return None
        entries = self._fs.listStatusIterator(self._path)
        return entries.next().getPath().getName() if entries.hasNext() else None

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. It must not already exist."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"Another writer has created {target.uri}")

    @contextmanager
    def _reaching(self) -> Iterator[None]:
        try:
            yield
        except Py4JJavaError as exc:
            reason = exc.java_exception.toString()
            message = (
                f"The session's storage settings do not reach {self.uri}: {reason}"
            )
            raise StorageAccessError(message) from None

    def _matches(self, pattern: str) -> Sequence:
        glob = Location(self.spark, f"{escape_glob(self.uri)}/{pattern}")
        return self._fs.globStatus(glob._path) or []


class NewLocation(Location):
    """A path that must not already exist. Only data written to such paths is ever deleted."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(f"Another writer has created {self.uri}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class TempFolder(NewLocation):
    """A uniquely named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.id = uuid.uuid4().hex
        super().__init__(spark, f"{parent}/kithlink-staging-{self.id}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
