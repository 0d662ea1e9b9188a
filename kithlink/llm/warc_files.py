"""Task-side WARC file operations: recompress a file per record, or read records by offset."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow import NativeFile

from kithlink.llm.task_files import open_file, published

INDEX_SUFFIX = ".idx"
# Maps index column names to the WARC header fields they are copied from.
INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}

_BLOCK_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when the decompressed data is not a valid sequence of WARC records."""


def repack(source: str, target: str, level: int) -> dict:
    """Decompress ``source`` in one pass and write each record to ``target`` as its own gzip member.

    Only one compressed record is held in memory at a time. The archive and then its index are
    published only once complete, so failed or retried tasks leave no partial files at those paths.
    """
    archive_name = target.rpartition("/")[2]
    n_records = 0
    error = None
    with (
        open_file(source) as compressed,
        published(target + INDEX_SUFFIX) as index,
        published(target) as archive,
    ):
        try:
            for fields, member in _members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                entry = {
                    "archive": archive_name,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in INDEXED_FIELDS.items()
                }
                archive.write(member)
                index.write(json.dumps(entry, separators=(",", ":")).encode() + b"\n")
                n_records += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": archive_name,
        "n_records": n_records,
        "error": error,
    }


def read_member(
    archive: NativeFile, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields (with lowercase keys) and its payload without HTTP headers."""
    record = zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS)
    header, payload = _BLANK_LINE.split(record.removesuffix(_RECORD_END), maxsplit=1)
    fields = _fields(header)
    if fields.get("content-type", "").startswith("application/http"):
        payload = b"".join(_BLANK_LINE.split(payload, maxsplit=1)[1:])
    return fields, payload


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and compressed gzip member of each record.

    Records are framed by Content-Length, so payloads that look like WARC records are safe.
    """
    while header := _read_header(stream):
        fields = _fields(header)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise CorruptArchiveError("A record has no Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            block = stream.read(min(remaining_bytes, _BLOCK_BYTES))
            if not block:
                raise CorruptArchiveError("The last record is cut short")
            parts.append(compressor.compress(block))
            remaining_bytes -= len(block)
        yield fields, b"".join(
            [*parts, compressor.compress(_RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return ``b""`` at EOF."""
    while (line := stream.readline(_BLOCK_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not start with a WARC version")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        line = stream.readline(_BLOCK_BYTES)
        header += line
        if not line or len(header) > 64 * _BLOCK_BYTES:
            raise CorruptArchiveError("A header has no end")
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }
