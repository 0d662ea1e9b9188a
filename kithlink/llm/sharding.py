"""Sharding with jump consistent hashing (Lamping and Veach 2014), using only SQL expressions.

A row's shard depends only on its key and the shard count, so there is no lookup table to store or
broadcast. Growing from n to m shards moves a fraction (m - n) / m of the keys, all of them to new
shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location, escape_glob
from kithlink.llm.documents import wrap_rows
from kithlink.operators.ordering import rank_within
from kithlink.sources.output import Output

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757
_MAX_SHARDS = 2**31 - 1
_STEPS_PER_LOOP = 8
# Small pages improve page skipping on ``next_shard``. The default is 20,000 rows per page.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return a 64-bit key's zero-based shard per the published algorithm, treating null as 0."""
    return _last_jump(key, n_shards)["shard"]


def shard_of(key: Column | str, n_shards: int) -> Column:
    """Return the shard for any key, even null. Keys are hashed as strings, so 7 and "7" match."""
    return jump_hash(_key_hash(key), n_shards)


def assign_shards(
    docs: DataFrame, n_shards: int, key: Column | str = "doc_id"
) -> DataFrame:
    """Wrap each row in a ``row`` struct and assign its ``shard`` and ``slot`` within that shard.

    Rows with equal keys share a shard, so ``key="text"`` co-locates duplicates. Slots are
    contiguous from 0 and ordered by key hash, then row hash, giving a deterministic pseudorandom
    order. Duplicate rows get consecutive slots. Ranking is distributed even within a single shard
    or key. Null, empty and long texts pass through unchanged, and empty input gives empty output.
    """
    sharded = wrap_rows(
        docs,
        shard=shard_of(key, n_shards),
        key_hash=_key_hash(key),
        row_hash=F.xxhash64(F.struct("*").cast("string")),
        repeat=F.monotonically_increasing_id(),
    )
    ranked = rank_within(
        sharded, ["shard"], ["key_hash", "row_hash", "repeat"], "slot", start=0
    )
    return ranked.select("row", "shard", "slot")


def find_moved_rows(
    docs: DataFrame, n_shards: int, new_n_shards: int, key: Column | str = "doc_id"
) -> DataFrame:
    """Return ``row``, ``old_shard`` and ``shard`` for rows moved by growing to ``new_n_shards``."""
    sharded = wrap_rows(
        docs, old_shard=shard_of(key, n_shards), shard=shard_of(key, new_n_shards)
    )
    return sharded.filter("shard != old_shard")


class ShardFolder:
    """A sharded Parquet dataset that supports adding shards without rewriting existing files.

    Shards added to reach a count of n are stored under ``of=<n>/shard=<i>``. A moved row is copied
    to its new shard and filtered out when reading the old one, so the dataset remains readable at
    every previous shard count.

    Each row stores the ``next_shard`` its key will jump to, and files are sorted by that column.
    Parquet page statistics then let resharding scan little more than the rows that move, and let
    readers skip rows that have already moved, without rehashing keys.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str = "doc_id"):
        self._root = Location(spark, folder)
        self._key = key

    def sizes(self) -> list[int]:
        """Return all past and current shard counts in ascending order."""
        return sorted(
            int(name.removeprefix("of=")) for name in self._root.names("of=*")
        )

    def write(self, docs: DataFrame, n_shards: int) -> None:
        """Write the initial shards. The folder must not already contain any."""
        if self.sizes():
            raise FileExistsError(f"There are shards already in {self._root.uri}")
        self._add(docs, n_shards)

    def grow(self, n_shards: int) -> None:
        """Append shards until there are ``n_shards``. Only the rows that move are shuffled."""
        self._add(self.leaving(n_shards), n_shards)

    def leaving(self, n_shards: int) -> DataFrame:
        """Return the rows that would move if the folder grew to ``n_shards``."""
        n_old = self._size(None)
        if n_shards <= n_old:
            raise ValueError(f"There are {n_old} shards already")
        return self._rows(F.col("next_shard").between(n_old, n_shards - 1))

    def read(self, shard: int | None = None, n_shards: int | None = None) -> DataFrame:
        """Read one or all shards as of the shard count ``n_shards`` (the latest by default)."""
        n_shards = self._size(n_shards)
        in_shard = F.lit(True) if shard is None else F.col("shard") == shard
        return self._rows(
            in_shard & (F.col("shard") < n_shards) & (F.col("next_shard") >= n_shards)
        )

    def _rows(self, condition: Column) -> DataFrame:
        df = self._root.spark.read.parquet(escape_glob(self._root.uri))
        return df.filter(condition).select("row.*")

    def _size(self, requested: int | None) -> int:
        sizes = [size for size in self.sizes() if requested in (None, size)]
        if not sizes:
            raise FileNotFoundError(
                f"{self._root.uri} never had {requested or 'any'} shards"
            )
        return sizes[-1]

    def _add(self, docs: DataFrame, n_shards: int) -> None:
        next_shard = _jump_target(F.col("at")).cast("long").alias("next_shard")
        with_state = wrap_rows(docs, at=_last_jump(_key_hash(self._key), n_shards))
        sharded = with_state.select("row", "at.shard", next_shard)

        def write_shards(path: str) -> None:
            # Adaptive query execution splits a large shard across several tasks.
            balanced = sharded.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "next_shard"
            )
            balanced.write.options(**_SMALL_PAGE_OPTIONS).partitionBy("shard").parquet(
                path
            )
            # Write an empty file to preserve the schema even if every shard is empty.
            sharded.drop("shard").limit(0).write.parquet(
                f"{path}/shard={n_shards - 1}", "append"
            )

        with Output(self._root.spark, self._root.uri).replacing() as staged_output:
            staged_output.save(f"of={n_shards}", write_shards)


def _key_hash(key: Column | str) -> Column:
    return F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))


def _last_jump(key: Column, n_shards: int) -> Column:
    """Return a 64-bit key's final state: its ``shard`` and the next jump's ``random`` value."""
    if not 1 <= n_shards <= _MAX_SHARDS:
        raise ValueError(f"There must be 1 to {_MAX_SHARDS} shards, not {n_shards}")

    def make_state(seed: Column, shard: Column) -> Column:
        return F.struct(
            _next_random(seed).alias("random"), shard.cast("int").alias("shard")
        )

    return _repeat_while(
        make_state(F.coalesce(key.cast("long"), F.lit(0)), F.lit(0)),
        lambda state: _jump_target(state) < n_shards,
        lambda state: make_state(state["random"], _jump_target(state)),
        most_steps=n_shards - 1,
    )


def _jump_target(state: Column) -> Column:
    """Return the target shard of the next jump, before rounding down."""
    return (state["shard"] + 1) * (
        float(1 << 31) / (F.shiftrightunsigned(state["random"], 33) + 1)
    )


def _next_random(value: Column) -> Column:
    """Compute ``value * _MULTIPLIER + 1`` mod 2^64 in 22-bit limbs to avoid SQL overflow errors."""
    mask, shifts = (1 << 22) - 1, (0, 22, 44)
    a0, a1, a2 = (
        F.shiftrightunsigned(value, shift).bitwiseAND(mask) for shift in shifts
    )
    m0, m1, m2 = (_MULTIPLIER >> shift & mask for shift in shifts)
    low = a0 * m0 + 1
    middle = a0 * m1 + a1 * m0 + F.shiftright(low, 22)
    high = a0 * m2 + a1 * m1 + a2 * m0 + F.shiftright(middle, 22)
    lower_bits = low.bitwiseAND(mask).bitwiseOR(
        F.shiftleft(middle.bitwiseAND(mask), 22)
    )
    return lower_bits.bitwiseOR(F.shiftleft(high, 44))


def _repeat_while(
    initial_state: Column,
    condition: Callable[[Column], Column],
    step: Callable[[Column], Column],
    most_steps: int,
) -> Column:
    """Emulate a while loop that needs at most ``most_steps`` iterations.

    ``F.aggregate`` cannot exit early, so short folds are nested instead. A finished state skips
    entire inner folds, which keeps the number of no-op iterations logarithmic in ``most_steps``.
    """

    def advance(state: Column, _: Column) -> Column:
        n_inner = -(-most_steps // _STEPS_PER_LOOP)
        next_state = (
            step(state)
            if n_inner <= 1
            else _repeat_while(state, condition, step, n_inner)
        )
        return F.when(condition(state), next_state).otherwise(state)

    return F.aggregate(
        F.array_repeat(F.lit(0), _STEPS_PER_LOOP), initial_state, advance
    )
