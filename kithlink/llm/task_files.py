"""File access from the Python side of a task, through Arrow's file systems.

Paths are qualified Hadoop paths: they have a scheme and are not percent-encoded.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import ArrowException, NativeFile, fs

from kithlink.filesystem import Location, StorageAccessError


def resolve_arrow_path(location: Location) -> str:
    """The qualified path of something that exists, once it is clear that Arrow finds it too.

    Arrow goes by the URI alone, and knows nothing of the session's schemes, endpoints or
    credentials.
    """
    uri = location.require("archive folder").qualified()
    try:
        system, path = _resolve_filesystem(uri)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            raise FileNotFoundError("nothing is there")
    except (ArrowException, OSError) as failure:
        raise StorageAccessError(
            f"PyArrow cannot open {uri} by its URI alone: {failure}"
        ) from None
    return uri


def open_file(uri: str) -> NativeFile:
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


@contextmanager
def published(uri: str) -> Iterator[NativeFile]:
    """Write a file that gets its name only when complete, so that a task may die or run twice."""
    system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    system.create_dir(folder)
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )
