"""Many-to-one joins that handle key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from kithlink.settings import BROADCAST_BYTES, ROWS_PER_TASK, num_tasks_for_rows
from kithlink.staging import stage_with_metrics

# Rows sampled per ROWS_PER_TASK input rows when detecting hot keys.
_PROBES_PER_TASK = 400
# Target partition size for a shuffled lookup, so each task's hash table fits in memory.
_HASHED_BYTES_PER_TASK = 64 << 20


class Lookup:
    """A lookup table with one row per key, staged and measured once for reuse in joins.

    The table is broadcast if it fits the broadcast threshold; otherwise both sides are shuffled.
    For small inputs, the table is first filtered to the requested keys. For large inputs, hot keys
    (a huge network, a hub) are salted across as many tasks as they need.

    Extra ``metrics`` are computed in the same pass and stored in ``self.measures``. A job that
    uses many lookups at once can give each a ``share`` of the broadcast threshold.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], share: float = 1, **metrics: Column
    ):
        self.keys = list(keys)
        self._limit = share * BROADCAST_BYTES.of(table.sparkSession)
        self.table, self.measures = stage_with_metrics(
            table,
            n_rows=F.count("*"),
            n_bytes=F.sum(_estimate_row_bytes(table)),
            **metrics,
        )
        self.n_rows = self.measures["n_rows"]
        self.is_small = (self.measures["n_bytes"] or 0) <= self._limit

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        rename: Mapping[str, str] | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Rename the lookup's columns and join it to ``df`` (inner, left, semi or anti).

        Set ``stored`` if re-reading ``df`` is cheaper than staging it.
        """
        return self._join(df, how, [rename or {}], stored)

    def attach_ends(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Look up ``src`` and ``dst`` by the last key, adding values as ``src_*`` and ``dst_*``."""
        value_cols = [name for name in self.table.columns if name not in self.keys]
        renames = [
            {
                self.keys[-1]: endpoint,
                **{name: f"{endpoint}_{name}" for name in value_cols},
            }
            for endpoint in ("src", "dst")
        ]
        return self._join(pairs, how, renames)

    def _join(
        self,
        df: DataFrame,
        how: str,
        renames: list[Mapping[str, str]],
        stored: bool = False,
    ) -> DataFrame:
        views = [self._renamed(mapping) for mapping in renames]
        if self.is_small:
            joined = df
            for table, keys in views:
                joined = joined.join(F.broadcast(table), keys, how)
        else:
            joined = self._shuffled_joins(df, views, how, stored)
        return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))

    def _renamed(self, mapping: Mapping[str, str]) -> tuple[DataFrame, list[str]]:
        """Return the table and its join keys with the column mapping applied."""
        table = self.table.toDF(
            *[mapping.get(name, name) for name in self.table.columns]
        )
        return table, [mapping.get(key, key) for key in self.keys]

    def _shuffled_joins(
        self,
        df: DataFrame,
        views: list[tuple[DataFrame, list[str]]],
        how: str,
        stored: bool,
    ) -> DataFrame:
        spark = df.sparkSession
        key_bytes = F.sum(_estimate_row_bytes(df.select(*views[0][1])))
        if stored:
            stats = df.agg(
                F.count("*").alias("n_rows"), key_bytes.alias("key_bytes")
            ).first()
        else:
            df, stats = stage_with_metrics(df, n_rows=F.count("*"), key_bytes=key_bytes)
        n_tasks = num_tasks_for_rows(spark, stats["n_rows"])
        n_tasks = max(n_tasks, self.measures["n_bytes"] // _HASHED_BYTES_PER_TASK)
        joined = df
        for table, keys in views:
            if (stats["key_bytes"] or 0) <= self._limit:
                table = table.join(F.broadcast(df.select(*keys)), keys, "semi")
            hot_keys = (
                _find_hot_keys(df, keys)
                if stats["n_rows"] > ROWS_PER_TASK.of(spark)
                else None
            )
            if hot_keys is not None:
                joined, table = _salt_hot_keys(joined, table, keys, hot_keys)
                keys = [*keys, "_salt"]
            build_side = table.repartition(n_tasks, *keys).hint("shuffle_hash")
            joined = (
                joined.repartition(n_tasks, *keys)
                .join(build_side, keys, how)
                .drop("_salt")
            )
        return joined


def attach_lists(
    df: DataFrame, items: DataFrame, keys: list[str], page_size: int
) -> DataFrame:
    """Perform a many-to-many join that handles hot keys on either or both sides.

    Each key's ``item`` values are collected into ``items`` arrays of about ``page_size`` elements.
    Each input row is repeated once per array for its key.
    """
    page_counts = Lookup(
        items.groupBy(*keys).agg(F.ceil(F.count("*") / page_size).alias("n_pages")),
        keys,
    )
    page = F.pmod(F.xxhash64("item"), "n_pages").alias("page")
    pages = (
        page_counts.attach(items)
        .groupBy(*keys, page)
        .agg(F.collect_list("item").alias("items"))
    )
    replicated = page_counts.attach(df).withColumn(
        "page", F.expr("explode(sequence(0, n_pages - 1))")
    )
    return Lookup(pages, [*keys, "page"]).attach(replicated)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> Lookup | None:
    """Return the keys that need multiple tasks with their ``_salts`` count, or None if none do.

    Counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    fraction = min(1.0, _PROBES_PER_TASK / rows_per_task)
    n_salts = F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_salts")
    salt_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(n_salts)
    hot_keys = Lookup(salt_counts.filter("_salts > 1"), keys)
    return hot_keys if hot_keys.n_rows else None


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, keys: list[str], hot_keys: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each input row and replicate each lookup row for all of its key's salts."""
    n_salts = F.coalesce("_salts", F.lit(1))
    # Include the partition id in the hash so that exact duplicates are also spread across salts.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed = df.withColumn("_draw", F.xxhash64(F.spark_partition_id(), *hash_cols))
    if hot_keys.is_small:
        salt_counts = F.broadcast(hot_keys.table)
        with_salt_counts = hashed.join(salt_counts, keys, "left")
    else:
        salt_counts = hot_keys.table
        n_buckets = df.sparkSession.sparkContext.defaultParallelism
        replicated_counts = salt_counts.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        bucketed = hashed.withColumn("_lane", F.pmod("_draw", F.lit(n_buckets)))
        with_salt_counts = bucketed.join(replicated_counts, [*keys, "_lane"], "left")
    # Null keys never match, so their rows can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salt = F.when(has_null_key, F.col("_draw")).otherwise(F.pmod("_draw", n_salts))
    salted = with_salt_counts.select(*df.columns, salt.alias("_salt"))
    replicated_table = table.join(salt_counts, keys, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted, replicated_table


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return 8 + sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    elif isinstance(dtype, StructType):
        n_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        n_bytes = 8 * F.array_size(value)
    elif isinstance(dtype, ArrayType):
        n_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    else:
        return F.lit(8)
    return 8 + F.coalesce(n_bytes, F.lit(0))
