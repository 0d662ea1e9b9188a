"""Bloom filter that prefilters a large table before a shuffle join with a much smaller key set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.settings import BROADCAST_BYTES

# Broadcast size of one 64-bit word and its index.
_WORD_BYTES = 24
# A filter this small is cheap to broadcast regardless of the configured limit.
_MIN_WORDS = 8
# Keys per word that give false positive rates of 1% and 50%, respectively.
_ROOMY_LOAD, _HIGHEST_LOAD = 4, 32


def possible_matches(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return all rows that match ``keys`` on its columns, plus some false positives.

    Builds a blocked Bloom filter from the ``n_keys`` keys, capped at the broadcast size limit. If
    there are too many keys for the filter to be selective, all rows are returned. The key columns
    must have the same types on both sides.
    """
    n_words = min(n_keys // _ROOMY_LOAD + 1, _max_words(rows.sparkSession))
    if n_keys >= _HIGHEST_LOAD * n_words:
        return rows
    word_index, mask = _word_index_and_mask(keys.columns, n_words)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")


def max_filter_capacity(spark: SparkSession) -> int:
    """Return the maximum key count :func:`possible_matches` supports at a 1% false positive rate."""
    return _ROOMY_LOAD * _max_words(spark)


def _max_words(spark: SparkSession) -> int:
    return max(BROADCAST_BYTES.of(spark) // _WORD_BYTES, _MIN_WORDS)


def _word_index_and_mask(columns: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Hash a key to a word index and a mask of three bit positions within that word."""
    key_hash = F.xxhash64(*columns)
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (0, 6, 12)
    )
    return F.shiftrightunsigned(key_hash, 18) % n_words, first.bitwiseOR(
        second
    ).bitwiseOR(third)
