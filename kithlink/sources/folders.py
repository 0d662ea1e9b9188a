"""Tables stored as directories of CSV or Parquet files, optionally partitioned by network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithlink.filesystem import Location, NewLocation, escape_glob
from kithlink.operators.lookup import Lookup
from kithlink.session import defaults
from kithlink.settings import ROWS_PER_TASK, num_tasks_for_rows
from kithlink.sources import small_files
from kithlink.staging import (
    TASK_COMMIT_OPTIONS,
    persistent,
    stage,
    stage_with_metrics,
    temporary,
)
from kithlink.storage.calls import (
    CALLS_PER_TASK,
    repartition_for_calls,
    get_bulk_write_options,
)
from kithlink.storage.contents import write_files
from kithlink.storage.listing import list_files, get_relative_path

# Stores partition values too long for a directory name. Their directories use the SHA-256 instead.
LONG_NAMES = "_long_names"
MAX_NAME_BYTES = 240
# Characters Spark percent-encodes in partition paths, and its placeholder for null or empty values.
_ESCAPED_CHARS = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Up to these sizes, Spark's per-file reader or writer setup costs more than processing the rows.
_SMALL_FILE_ROWS = 2048
_SMALL_FILE_BYTES = 64 << 10
# By default, Spark starts one task per directory during partition discovery.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Use RFC 4180 quoting and disable trimming so that names round-trip exactly.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class Table:
    """The name, schema and file layout of a stored table.

    ``folder_per`` is an optional partition column, giving ``<column>=<value>`` directories. A small
    network is written as one file and a large one by multiple tasks. In both cases, rows are sorted
    by the ``order`` expressions within and across part files. When the partition count exceeds
    ``CALLS_PER_TASK``, small files are written and read whole, many per task.

    ``key`` and ``bucket_by`` are used by :class:`kithlink.sources.store.Store`.
    """

    name: str
    schema: str
    format: str = "parquet"
    folder_per: str | None = None
    order: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the table's columns from ``df``. Fails if the directory already exists."""
        df = df.select(*self.columns)
        partition_col = self.folder_per
        options = _FORMAT_OPTIONS[self.format]
        if not partition_col:
            df.write.options(**options).save(folder, self.format)
            return
        is_long = self._is_too_long()
        metric_exprs = {
            "n_long": F.count_if(is_long),
            "n_folders": F.approx_count_distinct(partition_col),
        }
        df, metrics = stage_with_metrics(df, n_rows=F.count("*"), **metric_exprs)
        output_df = (
            df.withColumn(partition_col, self._folder_value())
            if metrics["n_long"]
            else df
        )
        n_rows, mode = metrics["n_rows"], "error"
        if metrics["n_folders"] > CALLS_PER_TASK.of(df.sparkSession):
            output_df, n_rows = self._write_small_files(
                output_df.fillna("", [partition_col]), folder
            )
            mode = "append"
        sorted_df = self._deal_into_files(output_df, n_rows)
        options = (
            options
            | TASK_COMMIT_OPTIONS
            | get_bulk_write_options(Location(df.sparkSession, folder))
        )
        sorted_df.write.options(**options).partitionBy(partition_col).save(
            folder, self.format, mode
        )
        if metrics["n_long"]:
            long_names = (
                df.filter(is_long)
                .select(F.col(partition_col).alias("_name"))
                .distinct()
            )
            long_names.write.parquet(f"{folder}/{LONG_NAMES}")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        partition_col = self.folder_per
        root = Location(spark, folder)
        if (
            partition_col
            and root.exists()
            and root.n_entries() > CALLS_PER_TASK.of(spark)
        ):
            df = self._read_many_folders(root)
        else:
            df = self.scan(spark, folder, [folder], self.schema)
        if partition_col and (long_names_dir := root / LONG_NAMES).exists():
            long_names = spark.read.schema("_name string").parquet(
                f"{escape_glob(long_names_dir.uri)}/part-*"
            )
            long_names = Lookup(
                long_names.distinct().withColumn(partition_col, F.sha2("_name", 256)),
                [partition_col],
            )
            df = long_names.attach(df, "left").withColumn(
                partition_col, F.coalesce("_name", partition_col)
            )
        return df.select(*self.columns)

    def folders_of(self, partition_values: DataFrame) -> DataFrame:
        """Return the partition directory name, as ``part``, for each given ``folder_per`` value."""
        return partition_values.select(
            self._folder_name(self._folder_value()).alias("part")
        ).distinct()

    def scan(
        self, spark: SparkSession, base_path: str, folders: Sequence[str], schema: str
    ) -> DataFrame:
        """Read the given directories under ``base_path``. ``schema`` includes partition columns."""
        if not folders:
            return empty_frame(spark, schema)
        reader = (
            spark.read.format(self.format)
            .schema(schema)
            .options(**_FORMAT_OPTIONS[self.format])
        )
        with defaults(
            spark,
            {_LISTING_PARALLELISM_KEY: str(4 * spark.sparkContext.defaultParallelism)},
        ):
            df = reader.option("basePath", base_path).load(
                [escape_glob(folder) for folder in folders]
            )
        # Spark writes empty strings to the null partition.
        return df.fillna("", [self.folder_per]) if self.folder_per else df

    def _is_too_long(self) -> Column:
        n_bytes = F.octet_length(self.folder_per)
        n_escaped_bytes = n_bytes + 2 * F.regexp_count(
            self.folder_per, F.lit(_ESCAPED_CHARS)
        )
        return (3 * n_bytes > MAX_NAME_BYTES) & (n_escaped_bytes > MAX_NAME_BYTES)

    def _folder_value(self) -> Column:
        name = F.col(self.folder_per)
        return F.when(self._is_too_long(), F.sha2(name, 256)).otherwise(name)

    def _folder_name(self, value: Column) -> Column:
        def escape_char(char: Column) -> Column:
            encoded = F.format_string("%%%02X", F.ascii(char))
            return F.when(char.rlike(_ESCAPED_CHARS), encoded).otherwise(char)

        name = F.array_join(F.transform(F.split(value, ""), escape_char), "")
        return F.concat(
            F.lit(f"{self.folder_per}="),
            F.when(value != "", name).otherwise(DEFAULT_PARTITION_NAME),
        )

    def _write_small_files(self, df: DataFrame, folder: str) -> tuple[DataFrame, int]:
        """Write the small partitions and return the remaining rows with their count."""
        spark = df.sparkSession
        partition_col = self.folder_per
        size = F.col("_size")
        root = NewLocation(spark, folder)
        rows_per_task = ROWS_PER_TASK.of(spark)
        is_small = size <= min(_SMALL_FILE_ROWS, rows_per_task)
        sizes = Lookup(
            df.groupBy(partition_col).agg(F.count("*").alias("_size")),
            [partition_col],
            n_small=F.sum(F.when(is_small, size).otherwise(0)),
            n_others=F.sum(F.when(is_small, 0).otherwise(size)),
        )
        sized_df = sizes.attach(df, stored=True)
        cost_in_rows = max(
            sizes.measures["n_small"],
            sizes.n_rows * rows_per_task // CALLS_PER_TASK.of(spark),
        )
        small_df = (
            sized_df.filter(is_small)
            .drop("_size")
            .repartition(num_tasks_for_rows(spark, cost_in_rows), partition_col)
        )
        files = small_files.encode(
            small_df,
            partition_col,
            self.order,
            self.format,
            _FORMAT_OPTIONS[self.format],
        )
        path = F.concat(
            self._folder_name(F.col(partition_col)), F.lit(f"/part-00000.{self.format}")
        )
        with temporary(spark):
            write_files(
                stage(files),
                root.uri,
                [partition_col],
                path,
                [],
                cost_in_rows,
                F.col("content"),
            )
        return sized_df.filter(~is_small).drop("_size"), sizes.measures["n_others"]

    @persistent()
    def _read_many_folders(self, root: Location) -> DataFrame:
        """List partition directories on executors and use Spark's reader only for large files."""
        spark, partition_col = root.spark, self.folder_per
        encoded = F.regexp_extract(
            get_relative_path(root), rf"\A{partition_col}=([^/]+)/[^/_.][^/]*\z", 1
        )
        decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        files = list_files(spark, root.uri).filter(encoded != "")
        files = files.withColumn(
            partition_col,
            F.when(encoded != DEFAULT_PARTITION_NAME, decoded).otherwise(""),
        )
        is_small = F.col("n_bytes") <= _SMALL_FILE_BYTES
        n_small, n_large = files.agg(
            F.count_if(is_small), F.count_if(~is_small)
        ).first()
        small_files_df = repartition_for_calls(files.filter(is_small), n_small)
        small_df = small_files.decode(
            small_files_df,
            partition_col,
            self.schema,
            self.format,
            _FORMAT_OPTIONS[self.format],
        )
        if not n_large:
            return small_df
        is_large = F.col("_metadata.file_size") > _SMALL_FILE_BYTES
        large_df = self.scan(spark, root.uri, [root.uri], self.schema).filter(is_large)
        return small_df.unionByName(large_df)

    def _deal_into_files(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition and sort so each output partition goes to one task, or to several if large."""
        spark = df.sparkSession
        partition_col = self.folder_per
        sort_keys = list(map(F.expr, self.order))
        n_tasks = num_tasks_for_rows(spark, n_rows)
        rows_per_task = ROWS_PER_TASK.of(spark)
        if n_rows <= rows_per_task:
            return df.repartition(n_tasks, partition_col).sortWithinPartitions(
                partition_col, *sort_keys
            )
        sizes = Lookup(
            df.groupBy(partition_col).agg(F.count("*").alias("_size")), [partition_col]
        )
        # Equal keys share a range, so only partitions over the row limit are split.
        range_keys = [F.when(F.col("_size") > rows_per_task, key) for key in sort_keys]
        partitioned_df = sizes.attach(df, stored=True).repartitionByRange(
            n_tasks, partition_col, *range_keys
        )
        return partitioned_df.drop("_size").sortWithinPartitions(
            partition_col, *sort_keys
        )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    null_cols = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).filter(F.lit(False)).select(*null_cols)
