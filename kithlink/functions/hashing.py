"""Seeded pseudorandom numbers derived from row values, deterministic across retries and reruns."""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle the array hash functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLING_HASH_RANGE = 1 << 60

# The seed of the SQL function ``xxhash64``, and the constants of the XXH64 specification.
_SQL_SEED = 42
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def sampling_hash(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Hash a key to a uniformly distributed integer in ``[0, SAMPLING_HASH_RANGE)``.

    Uses the first 15 hex digits of the MD5 of ``seed:namespace:key_cols...``, which any SQL engine
    can recompute, so a published sample can be verified without Spark.
    """
    hash_input = F.concat_ws(":", F.lit(f"{seed}:{namespace}"), *key_cols)
    return F.conv(F.substring(F.md5(hash_input), 1, 15), 16, 10).cast("bigint")


def pair_sampling_hash(salt: Column | str, a: Column | str, b: Column | str) -> Column:
    """Hash a salted id pair. Like :func:`sampling_hash`, but cheap enough to run on every edge."""
    return F.shiftrightunsigned(F.xxhash64(salt, a, b), 4)


def uniform(seed: int | Column, *key_cols: Column | str) -> Column:
    """Map a key to a uniformly distributed double in ``[0, 1)`` using a fast hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(1 << 53)


def hash_texts(*texts: str, seed: int | None = None) -> int:
    """Compute ``xxhash64(texts...)`` or ``xxhash64(lit(seed), texts...)`` as an unsigned int."""
    state = _SQL_SEED
    if seed is not None:
        width = 4 if -(2**31) <= seed < 2**31 else 8
        state = xxhash.xxh64_intdigest(
            seed.to_bytes(width, "little", signed=True), state
        )
    for text in texts:
        state = xxhash.xxh64_intdigest(text.encode(), state)
    return state


def hash_ids(ids: np.ndarray, seed: int | np.ndarray = _SQL_SEED) -> np.ndarray:
    """Compute ``xxhash64(..., id)`` per bigint. ``seed`` is the hash of the preceding arguments."""
    p1, p2, p3, p4, p5 = map(np.uint64, _PRIMES)
    mixed = ids.astype(np.uint64) * p2
    mixed = (mixed << 31 | mixed >> 33) * p1 ^ (
        np.atleast_1d(seed).astype(np.uint64) + p5 + 8
    )
    mixed = (mixed << 27 | mixed >> 37) * p1 + p4
    mixed = (mixed ^ mixed >> 33) * p2
    mixed = (mixed ^ mixed >> 29) * p3
    return (mixed ^ mixed >> 32).view(np.int64)


def hashes_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to doubles in ``[0, 1)``, matching :func:`uniform`."""
    return (hashes.view(np.uint64) >> 11) / float(1 << 53)


def local_sampling_hash(seed: int, namespace: str, *key_parts: str | int) -> int:
    """Compute :func:`sampling_hash` locally for a single key."""
    hash_input = ":".join(map(str, (seed, namespace, *key_parts)))
    return int(
        hashlib.md5(hash_input.encode(), usedforsecurity=False).hexdigest()[:15], 16
    )


def local_pair_sampling_hashes(salt: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute :func:`pair_sampling_hash` locally for each pair of ids."""
    return hash_ids(b, hash_ids(a, hash_ids(np.array([salt])))).view(np.uint64) >> 4
