"""Ranks, running totals and quantiles within groups of any size.

A window partitioned only by the group key sorts each group in a single task. These operators
range-partition each group, process the partitions in parallel, and pass only one summary row per
partition through a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kithlink.operators.lookup import Lookup
from kithlink.settings import BLOCK_ROWS, ROWS_PER_TASK, full_parallelism
from kithlink.staging import stage, stage_with_metrics

Order = Sequence[Column | str]


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str,
    start: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Number each group's rows from ``start``. Distinct rows must not tie on ``order_by``.

    ``at_most`` is an upper bound on group size. If it fits in one task, a plain window is used.
    """
    if at_most is not None and at_most <= ROWS_PER_TASK.of(df.sparkSession):
        rank = F.row_number().over(
            Window.partitionBy(*group_by or [F.lit(0)]).orderBy(*order_by)
        )
        return df.withColumn(output_col, rank.cast("bigint") + (start - 1))
    sort_keys = [*group_by, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    index_cols = {
        "_piece": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed, stats = stage_with_metrics(
        sorted_df.withColumns(index_cols), n_rows=F.count("*")
    )
    join_keys = [*group_by, "_piece"]
    sizes = indexed.groupBy(*join_keys).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offset = _sum_before(
        "_size", Window.partitionBy(*group_by).orderBy("_piece")
    ) - F.col("_first")
    offsets = sizes.select(*join_keys, offset.alias("_shift"))
    if stats["n_rows"] > ROWS_PER_TASK.of(df.sparkSession):
        # Stage the offsets so Spark knows they are small and can join without shuffling the input.
        offsets = stage(offsets)
    row_number = F.col("_place") + F.col("_shift") + start
    return indexed.join(offsets, join_keys, "left").select(
        *df.columns, row_number.alias(output_col)
    )


def exclusive_running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in the same group.

    ``at_most`` is an upper bound on group size, as in :func:`rank_within`.
    """
    if at_most is not None and at_most <= ROWS_PER_TASK.of(df.sparkSession):
        return df.withColumn(
            output_col,
            _sum_before(value_col, Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    partitioned = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_piece", F.spark_partition_id()
        )
    )
    join_keys = [*group_by, "_piece"]
    totals = partitioned.groupBy(*join_keys).agg(F.sum(value_col).alias("_total"))
    offset = _sum_before("_total", Window.partitionBy(*group_by).orderBy("_piece"))
    local_sum = _sum_before(
        value_col, Window.partitionBy(*join_keys).orderBy(*order_by)
    )
    return (
        partitioned.withColumn("_within", local_sum)
        .join(totals.select(*join_keys, offset.alias("_carried")), join_keys)
        .select(*df.columns, (F.col("_carried") + F.col("_within")).alias(output_col))
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one column per named quantile q, interpolated linearly at q(n - 1) in each group."""
    counts = df.groupBy(*group_by, value_col).agg(F.count("*").alias("_count"))
    cumulative = exclusive_running_sum(
        counts, group_by, [value_col], "_count", "_before"
    )
    if group_by:
        cumulative = Lookup(
            df.groupBy(*group_by).agg(F.count("*").alias("_n")), group_by
        ).attach(cumulative)
    else:
        cumulative = cumulative.withColumn("_n", F.lit(df.count()))

    def value_at(position: Column) -> Column:
        offset = position - F.col("_before")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("_count")), F.col(value_col))
        )

    def quantile(q: float) -> Column:
        position = (F.col("_n") - 1) * float(q)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.groupBy(*group_by).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark pushes a small literal rank limit below the shuffle, so each task sends at most ``k`` rows
    per group to the window, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= k)


def repeat_rows(df: DataFrame, n_copies: Column, output_col: str) -> DataFrame:
    """Repeat each row, numbering its copies from 0. Blocks of copies are generated in parallel."""
    spark = df.sparkSession
    block_size = BLOCK_ROWS.of(spark)
    last_idx = F.col("_times") - 1
    blocks = (
        df.withColumn("_times", n_copies.cast("bigint"))
        .filter(last_idx >= 0)
        .withColumn(
            "_from", F.explode(F.sequence(F.lit(0), last_idx, F.lit(block_size)))
        )
        .repartition(full_parallelism(spark), *df.columns, "_from")
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col("_from") + (block_size - 1), last_idx)
    )
    return blocks.select(*df.columns, F.explode(copy_indices).alias(output_col))


def _sum_before(value_col: str, window: WindowSpec) -> Column:
    running_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_sum - F.col(value_col)
