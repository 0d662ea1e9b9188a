"""Distributed recursive file listing for folder trees of any size and shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location
from kithlink.staging import stage_with_metrics
from kithlink.storage.calls import repartition_for_calls, list_folder_entries


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return a staged recursive listing with ``file_path``, ``modified_at`` and ``n_bytes``.

    Traversal is breadth-first and repartitions the folders at each depth, so parallelism does not
    depend on where the tree branches. Tasks stream entries from the storage's paginated listing,
    and only the folder count is returned to the driver.
    """
    roots = F.lit([Location(spark, path).qualified() for path in paths])
    folders = spark.range(1, numPartitions=1).select(F.explode(roots))
    n_folders = len(paths)
    is_folder = F.col("n_bytes").isNull()
    files_by_depth = []
    while n_folders:
        entries = list_folder_entries(repartition_for_calls(folders, n_folders))
        entries, metrics = stage_with_metrics(entries, n_folders=F.count_if(is_folder))
        folders = entries.filter(is_folder).select("file_path")
        n_folders = metrics["n_folders"]
        files_by_depth.append(entries.filter(~is_folder))
    modified_at = F.timestamp_millis("changed_ms").alias("modified_at")
    return reduce(DataFrame.union, files_by_depth).select(
        "file_path", modified_at, "n_bytes"
    )


def get_relative_path(folder: Location) -> Column:
    """Return ``file_path`` relative to the listed ``folder``."""
    return F.substr("file_path", F.lit(len(folder.qualified().rstrip("/")) + 2))
