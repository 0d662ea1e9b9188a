"""Batch processing helpers that keep Python worker memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_BATCH_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    setup_fn: Callable[[], Callable[[list], pa.Array]], result_type: str
) -> Callable[[Column | str], Column]:
    """Build a text Arrow UDF. ``setup_fn`` runs once per task and returns the batch function.

    Invalid UTF-8 bytes are replaced with U+FFFD before the texts are passed to that function.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = setup_fn()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    batch_fn(texts[chunk].to_pylist())
                    for chunk in iter_batch_slices(texts)
                ]
            )

    return lambda text: F.arrow_udf(apply, result_type)(F.make_valid_utf8(text))


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = _BATCH_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes)) + 1
    ).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one 64-bit hash per n-gram."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for offset in range(1, n):
        combined = mix64(combined * _HASH_MULTIPLIER + hashes[offset : offset + count])
    return combined


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than hash-based ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, with one row per pair of consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets from a column built by :func:`pack`."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    end_offsets = np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
    return values, np.concatenate([[0], end_offsets]) // values.itemsize
