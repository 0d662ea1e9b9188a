"""Reads files of any size as byte ranges or numbered lines, and writes files with exact names."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithlink.filesystem import Location, TempFolder
from kithlink.operators.ordering import exclusive_running_sum
from kithlink.settings import RANGE_BYTES, num_tasks_for_rows
from kithlink.staging import stage, stage_with_metrics, temporary
from kithlink.storage.calls import (
    CALLS_PER_TASK,
    build_file_call,
    run_file_calls,
    repartition_for_calls,
    write_pieces,
)
from kithlink.storage.uploads import needs_upload, upload_files

_RANGES_PER_TASK = 16


def read_ranges(files: DataFrame) -> DataFrame:
    """Read the listed files as byte ranges with ``file_path``, ``start`` and ``content``.

    Each file's ranges are fetched lazily and in order by a single task, which suits non-splittable
    formats. An empty file produces one empty range.
    """
    spark = files.sparkSession
    range_bytes = RANGE_BYTES.of(spark)
    length = F.least(F.col("n_bytes") - F.col("start"), F.lit(range_bytes))
    content = build_file_call(
        spark, "ReadBytes", "binary", "file_path", "start", length
    ).alias("content")
    return _split_into_ranges(repartition_by_size(files), range_bytes).select(
        "file_path", "start", content
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and ``n_bytes``, in partitions balanced by read cost.

    A file above the target cost gets its own partition, and the largest come first to avoid
    stragglers. All other partitions stay below twice the target. Cost includes opening the file.
    """
    spark = files.sparkSession
    open_cost = math.ceil(_get_bytes_per_task(spark) / CALLS_PER_TASK.of(spark))
    file_costs = files.select(
        "file_path", "n_bytes", (F.col("n_bytes") + open_cost).alias("cost")
    )
    n_files, total_cost = file_costs.agg(F.count("*"), F.sum("cost")).first()
    if not n_files:
        return file_costs.drop("cost")
    n_tasks = _get_read_partition_count(spark, total_cost)
    cumulative_costs = exclusive_running_sum(
        file_costs, [], [F.desc("cost"), "file_path"], "cost", "before", n_files
    )
    partition_id = F.expr(f"int(before div {math.ceil(total_cost / n_tasks)})")
    return cumulative_costs.repartitionById(n_tasks, partition_id).select(
        "file_path", "n_bytes"
    )


def read_lines(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Read the listed files as lines with ``keep_cols``, a 1-based ``line_no`` and ``line_text``.

    Large files are split across tasks. An empty file produces a single null line. Files pruned by
    a filter on ``keep_cols`` are not opened when the result is evaluated.
    """
    spark = files.sparkSession
    range_bytes = RANGE_BYTES.of(spark)
    files, metrics = stage_with_metrics(
        files, total=F.sum("n_bytes"), largest=F.max("n_bytes")
    )
    lines = build_file_call(
        spark, "ReadLines", "array<binary>", "file_path", "start", F.lit(range_bytes)
    )
    ranges = _split_into_ranges(files, range_bytes).withColumn("n_before", F.lit(0))
    if (metrics["largest"] or 0) > range_bytes:
        non_final_ranges = _repartition_for_read(
            ranges.filter(F.col("start") + range_bytes < F.col("n_bytes")),
            metrics["total"],
        )
        line_counts = non_final_ranges.select(
            "file_path",
            (F.col("start") + range_bytes).alias("start"),
            F.array_size(lines).alias("n"),
        )
        line_offset = F.sum("n").over(Window.partitionBy("file_path").orderBy("start"))
        ranges = ranges.join(line_counts, ["file_path", "start"], "left").fillna(
            0, ["n"]
        )
        ranges = stage(ranges.withColumn("n_before", line_offset))
    lines = F.when(F.col("n_bytes") > 0, lines).otherwise(F.array(F.lit(None)))
    indexed_lines = _repartition_for_read(ranges, metrics["total"]).select(
        *keep_cols, "n_before", F.posexplode(lines)
    )
    return indexed_lines.selectExpr(
        *keep_cols, "n_before + pos + 1L as line_no", "string(col) as line_text"
    )


def write_lines(
    lines: DataFrame,
    folder: str,
    file_cols: Sequence[str],
    relative_path: Column,
    sort_cols: Sequence[str],
    n_rows: int,
    text_col: Column | str = "line_text",
) -> None:
    """Write ``text_col`` as newline-terminated lines. See :func:`write_files`."""
    write_files(
        lines,
        folder,
        file_cols,
        relative_path,
        sort_cols,
        n_rows,
        F.concat(text_col, F.lit("\n")).cast("binary"),
    )


def write_files(
    df: DataFrame,
    folder: str,
    file_cols: Sequence[str],
    relative_path: Column,
    sort_cols: Sequence[str],
    n_rows: int,
    content: Column,
) -> None:
    """Write ``content``, ordered by ``sort_cols``, to one new file per ``file_cols`` key.

    ``relative_path`` gives each file's path under ``folder`` as an expression over ``file_cols``,
    which must be string columns. ``n_rows`` is an estimate of the row count. Rows are
    range-partitioned regardless of file boundaries, sorted, and written in parallel as pieces.
    A single piece is simply renamed. Multiple pieces are merged by file system concatenation or
    parallel multipart upload where supported, falling back to a copy in small blocks. A file gets
    its final name only once complete, and an existing target path is an error.
    """
    spark = df.sparkSession
    sort_keys = [*file_cols, *sort_cols]
    sorted_df = df.repartitionByRange(
        num_tasks_for_rows(spark, n_rows), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Carry a cheap encoded key so the path is computed once per file rather than once per row.
    contents = sorted_df.select(F.concat_ws(",", *map(F.hex, file_cols)), content)
    decoded_cols = {
        key: F.unhex(F.split("file", ",")[i]).cast("string")
        for i, key in enumerate(file_cols)
    }
    target = F.concat(F.lit(f"{Location(spark, folder).qualified()}/"), relative_path)
    scratch = TempFolder(spark, folder)
    try:
        with temporary(spark):
            files = _group_pieces_by_file(
                write_pieces(contents, scratch.qualified())
            ).withColumns(decoded_cols)
            _join(
                files.select(target.alias("target"), "pieces", "sizes", "n_bytes"),
                scratch,
            )
    finally:
        scratch.remove()


def _join(files: DataFrame, scratch: Location) -> None:
    """Merge each file's pieces into ``target`` using the cheapest method the storage supports."""
    is_multipart = needs_upload(scratch)
    files, metrics = stage_with_metrics(
        files, uploaded=F.count_if(is_multipart), joined=F.count_if(~is_multipart)
    )
    if metrics["uploaded"]:
        upload_files(files.filter(is_multipart), metrics["uploaded"], scratch)
    args = "target", F.lit(scratch.qualified()), "pieces", "n_bytes"
    run_file_calls(
        repartition_for_calls(files.filter(~is_multipart), metrics["joined"]),
        "JoinPieces",
        *args,
    )


def _group_pieces_by_file(pieces: DataFrame) -> DataFrame:
    """Return each file's size, ordered ``pieces`` (at most one per task) and their ``sizes``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("range", "piece", "n_bytes")))
    return (
        pieces.withColumn("range", F.spark_partition_id())
        .groupBy("file")
        .agg(
            F.array_join(sorted_pieces["piece"], ",").alias("pieces"),
            sorted_pieces["n_bytes"].alias("sizes"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def _split_into_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(range_bytes)
    )
    return files.withColumn("start", F.explode(offsets))


def _repartition_for_read(df: DataFrame, n_bytes: int | None) -> DataFrame:
    return df.repartition(_get_read_partition_count(df.sparkSession, n_bytes or 0))


def _get_read_partition_count(spark: SparkSession, n_bytes: int) -> int:
    return max(
        math.ceil(n_bytes / _get_bytes_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _get_bytes_per_task(spark: SparkSession) -> int:
    return RANGE_BYTES.of(spark) * _RANGES_PER_TASK
