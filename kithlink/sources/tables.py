"""Input tables, each stored as ``<name>.parquet`` (a file or directory) in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithlink.filesystem import Location, escape_glob
from kithlink.schema import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that processes each Parquet file once."""
    table = Location(spark, table_path(data_dir, name)).require("table")
    pattern = escape_glob(table.uri)
    if not table.is_folder():
        # The file stream source treats a plain path as a directory, so use a glob for a single file.
        pattern = pattern.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
