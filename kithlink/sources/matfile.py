"""Streaming decoder for a network's MATLAB Level 5 file. Runs inside Spark tasks.

Only the sparse matrix ``A`` and the dense matrix ``local_info`` are extracted, from little-endian
files with or without compression. The format stores all row indices of a matrix, then all columns,
then all values. They are emitted in that order as numbered chunks for Spark to reassemble, so
memory usage does not grow with file size.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Generator, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

CHUNK_ROWS = 16_384
_BLOCK_BYTES = 1 << 16

# Sizes, data types and array classes of the MAT-file format.
_HEADER_BYTES = 128
_HEADER_END = b"\x00\x01IM"
_MATRIX, _COMPRESSED = 14, 15
_NUMBER_TYPES = {
    1: "i1",
    2: "u1",
    3: "<i2",
    4: "<u2",
    5: "<i4",
    6: "<u4",
    7: "<f4",
    9: "<f8",
    12: "<i8",
    13: "<u8",
}
_SPARSE_CLASS = 5
_NUMERIC_CLASSES = range(6, 16)
_COMPLEX_FLAG = 0x0800
# Generous upper bound on the size of a variable's flags, shape or name subelement.
_MAX_HEAD_BYTES = 1 << 16
_ADJACENCY, _ATTRIBUTES = b"A", b"local_info"


class InvalidMatFileError(Exception):
    """The file has no valid graph. ``status`` is unreadable, missing_variable or bad_shape."""

    def __init__(self, status: str, reason: str):
        super().__init__(reason)
        self.status = status


class Chunk(NamedTuple):
    """Values of one field in a file's nth ``variable``, starting at row ``number * CHUNK_ROWS``."""

    variable: int
    number: int
    field: str
    values: np.ndarray


class Summary(NamedTuple):
    """A valid file's node and cell counts, and its adjacency and attribute variable indices."""

    n_nodes: int
    n_cells: int
    cell_variable: int
    node_variable: int


def decode_network(
    blocks: Iterable[bytes], fields: Sequence[str]
) -> Iterator[Chunk | Summary]:
    """Decode a file's consecutive byte blocks, yielding chunks followed by a summary.

    The adjacency matrix has the fields ``row_idx``, ``col_idx`` and ``weight``; ``row_idx`` may have
    more entries than there are cells. The attribute matrix has the given ``fields``, plus a
    ``node_id`` for every node. :class:`InvalidMatFileError` may be raised at any point, in which
    case all earlier chunks must be discarded.
    """
    data, variables = _Stream(blocks), {}
    header = b"".join(data.up_to(_HEADER_BYTES))
    if header[_HEADER_BYTES - len(_HEADER_END) :] != _HEADER_END:
        reason = "no little-endian Level 5 header" if header else "no content"
        raise InvalidMatFileError("unreadable", reason)
    try:
        for number, matrix in enumerate(_iter_matrices(data)):
            if variable := (yield from _decode_variable(number, matrix, fields)):
                variables[variable.name] = variable
    except (ValueError, struct.error, zlib.error) as exc:
        raise InvalidMatFileError("unreadable", f"cut or damaged: {exc}") from exc

    adjacency = variables.get(_ADJACENCY)
    attributes = variables.get(_ATTRIBUTES)
    if not adjacency or adjacency.n_cells is None:
        raise InvalidMatFileError("missing_variable", "no sparse matrix A")
    if not attributes or attributes.n_cells is not None:
        raise InvalidMatFileError(
            "missing_variable", "no dense numeric matrix local_info"
        )
    n_nodes = adjacency.shape[0]
    if adjacency.shape != (n_nodes, n_nodes):
        raise InvalidMatFileError("bad_shape", f"A has shape {adjacency.shape}")
    if attributes.shape[1:] != (len(fields),) or attributes.shape[0] > n_nodes:
        reason = f"local_info has shape {attributes.shape} for {n_nodes} nodes"
        raise InvalidMatFileError("bad_shape", reason)
    for number, ids in enumerate(_arange_chunks(0, n_nodes)):
        yield Chunk(attributes.number, number, "node_id", ids)
    yield Summary(n_nodes, adjacency.n_cells, adjacency.number, attributes.number)


class _Stream:
    """A buffered reader over byte blocks of arbitrary size."""

    def __init__(self, blocks: Iterable[bytes]):
        self._blocks = filter(len, blocks)
        self._ahead = memoryview(b"")

    def has_more(self) -> bool:
        self._ahead = self._ahead or memoryview(next(self._blocks, b""))
        return bool(self._ahead)

    def up_to(self, n_bytes: float) -> Iterator[memoryview]:
        while n_bytes and self.has_more():
            block = self._ahead[: min(n_bytes, _BLOCK_BYTES)]
            self._ahead, n_bytes = self._ahead[len(block) :], n_bytes - len(block)
            yield block

    def exactly(self, n_bytes: int) -> Iterator[memoryview]:
        for block in self.up_to(n_bytes):
            n_bytes -= len(block)
            yield block
        if n_bytes:
            raise ValueError("an element runs past the end of its data")

    def read(self, n_bytes: int) -> bytes:
        return b"".join(self.exactly(n_bytes))

    def skip(self, n_bytes: float = math.inf) -> None:
        for _ in self.up_to(n_bytes):
            pass


class _Element(NamedTuple):
    kind: int
    size: int
    payload: _Stream

    def count(self) -> int:
        if self.kind not in _NUMBER_TYPES or self.size % self._type().itemsize:
            raise ValueError(
                f"an element of type {self.kind} stands in place of numbers"
            )
        return self.size // self._type().itemsize

    def numbers(self, count: int) -> Iterator[np.ndarray]:
        """Yield the next ``count`` numeric values in chunks."""
        for offset in range(0, count, CHUNK_ROWS):
            n_bytes = min(CHUNK_ROWS, count - offset) * self._type().itemsize
            yield np.frombuffer(self.payload.read(n_bytes), self._type())

    def indexes(self) -> Iterator[np.ndarray]:
        for chunk in self.numbers(self.count()):
            if (
                chunk.dtype.kind == "f"
                or ((indices := chunk.astype(np.int64)) < 0).any()
            ):
                raise ValueError("sizes and indexes must be natural numbers")
            yield indices

    def _type(self) -> np.dtype:
        return np.dtype(_NUMBER_TYPES[self.kind])


class _Variable(NamedTuple):
    """Metadata for a real numeric variable. ``n_cells`` is None for dense matrices."""

    number: int
    name: bytes
    shape: tuple[int, ...]
    n_cells: int | None


def _iter_elements(data: _Stream) -> Iterator[_Element]:
    """Yield each data element, skipping any payload the caller leaves unread."""
    while data.has_more():
        tag = data.read(8)
        data_type, size = struct.unpack("<II", tag)
        if data_type >> 16:
            # The small data element format packs type, size and up to 4 data bytes into 8 bytes.
            data_type, size = data_type & 0xFFFF, data_type >> 16
            if size > 4:
                raise ValueError("an element runs past the end of its data")
            yield _Element(data_type, size, _Stream([tag[4 : 4 + size]]))
            continue
        payload = _Stream(data.exactly(size))
        yield _Element(data_type, size, payload)
        payload.skip()
        data.skip(0 if data_type == _COMPRESSED else -size % 8)


def _iter_matrices(data: _Stream) -> Iterator[_Stream]:
    """Yield the payload of each non-empty variable, decompressing it lazily."""
    for outer in _iter_elements(data):
        is_compressed = outer.kind == _COMPRESSED
        inner = (
            _iter_elements(_Stream(_decompress(outer.payload)))
            if is_compressed
            else iter([outer])
        )
        element = _next_element(inner)
        if element.kind != _MATRIX:
            raise ValueError(
                f"an element of type {element.kind} stands in place of a variable"
            )
        if element.size:
            yield element.payload
        _end(inner)


def _decompress(compressed: _Stream) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for block in compressed.up_to(math.inf):
        while block and not decompressor.eof:
            yield decompressor.decompress(block, _BLOCK_BYTES)
            block = decompressor.unconsumed_tail
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("a compressed variable does not end")


def _next_element(
    elements: Iterator[_Element], max_bytes: float = math.inf
) -> _Element:
    element = next(elements, None)
    if element is None or element.size > max_bytes:
        raise ValueError("a variable lacks one of its parts")
    return element


def _end(elements: Iterator[_Element]) -> None:
    if next(elements, None):
        raise ValueError("a variable has too many parts")


def _decode_variable(
    number: int, matrix: _Stream, fields: Sequence[str]
) -> Generator[Chunk, None, _Variable | None]:
    """Validate a variable if it is real and numeric. Yield chunks for ``A`` and ``local_info``."""
    elements, n_cells = _iter_elements(matrix), None
    (flags,) = struct.unpack(
        "<I", _next_element(elements, _MAX_HEAD_BYTES).payload.read(4)
    )
    if flags & 0xFF not in (_SPARSE_CLASS, *_NUMERIC_CLASSES) or flags & _COMPLEX_FLAG:
        for _ in elements:
            pass
        return None
    shape = tuple(
        int(n)
        for chunk in _next_element(elements, _MAX_HEAD_BYTES).indexes()
        for n in chunk
    )
    name = b"".join(_next_element(elements, _MAX_HEAD_BYTES).payload.up_to(math.inf))
    if flags & 0xFF == _SPARSE_CLASS:
        n_cells = 0
        for field, chunks in _sparse_fields(shape, elements):
            for chunk_no, values in enumerate(chunks):
                n_cells += len(values) if field == "col_idx" else 0
                if name == _ADJACENCY:
                    yield Chunk(number, chunk_no, field, values)
    else:
        values_element = _next_element(elements)
        if values_element.count() != math.prod(shape):
            raise ValueError("the values of a dense matrix do not fit it")
        for field in (
            fields if (name, shape[1:]) == (_ATTRIBUTES, (len(fields),)) else ()
        ):
            for chunk_no, values in enumerate(values_element.numbers(shape[0])):
                yield Chunk(number, chunk_no, field, values.astype(np.float64))
    _end(elements)
    return (
        _Variable(number, name, shape, n_cells)
        if name in (_ADJACENCY, _ATTRIBUTES)
        else None
    )


def _sparse_fields(
    shape: tuple[int, ...], elements: Iterator[_Element]
) -> Iterator[tuple[str, Iterator[np.ndarray]]]:
    """Yield each sparse field with its chunks, which must be consumed before the next field."""
    n_rows, n_columns = shape
    row_indices = _next_element(elements)
    # The arrays may be over-allocated, with arbitrary data after the last cell.
    n_in_bounds, n_cells = row_indices.count(), 0

    def iter_row_indices() -> Iterator[np.ndarray]:
        nonlocal n_in_bounds
        for chunk_no, chunk in enumerate(row_indices.indexes()):
            if chunk.max() >= n_rows:
                n_in_bounds = min(
                    n_in_bounds, chunk_no * CHUNK_ROWS + np.argmax(chunk >= n_rows)
                )
            yield chunk

    def iter_col_indices(col_pointers: _Element) -> Iterator[np.ndarray]:
        nonlocal n_cells
        if col_pointers.count() != n_columns + 1:
            raise ValueError("a sparse matrix has the wrong number of column starts")
        for chunk_no, starts in enumerate(col_pointers.indexes()):
            if (np.diff(starts, prepend=n_cells) < 0).any() or (
                chunk_no == 0 and starts[0]
            ):
                raise ValueError(
                    "the column starts of a sparse matrix are inconsistent"
                )
            if starts[-1] > n_in_bounds:
                raise ValueError("the cells of a sparse matrix do not fit it")
            for cells in _arange_chunks(n_cells, starts[-1]):
                yield chunk_no * CHUNK_ROWS + np.searchsorted(
                    starts, cells, "right"
                ) - 1
            n_cells = int(starts[-1])

    yield "row_idx", iter_row_indices()
    yield "col_idx", _rechunk(iter_col_indices(_next_element(elements)))
    weights = _next_element(elements)
    if weights.count() < n_cells:
        raise ValueError("a sparse matrix has fewer values than cells")
    yield "weight", (chunk.astype(np.float64) for chunk in weights.numbers(n_cells))


def _arange_chunks(start: int, stop: int) -> Iterator[np.ndarray]:
    offsets = range(start, stop, CHUNK_ROWS)
    return (np.arange(offset, min(offset + CHUNK_ROWS, stop)) for offset in offsets)


def _rechunk(short_chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = np.empty(0, np.int64)
    for chunk in short_chunks:
        buffer = np.concatenate([buffer, chunk])
        if len(buffer) >= CHUNK_ROWS:
            yield buffer[:CHUNK_ROWS]
            buffer = buffer[CHUNK_ROWS:]
    if len(buffer):
        yield buffer
