"""CSV logs of run times: an unnamed index, the network and the time in milliseconds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location, escape_glob
from kithlink.functions.text import DECIMAL, NUMBER, file_name, strip_carriage_return
from kithlink.schema import INPUT_TABLES
from kithlink.sources.folders import DEFAULT_PARTITION_NAME
from kithlink.staging import stage_with_metrics
from kithlink.storage.contents import read_lines, write_lines
from kithlink.storage.listing import list_files

LOG_FILE = "results.csv"
# Maps each log file name to the job variant it records.
VARIANT_OF_FILE = {LOG_FILE: "spark", "results-old.csv": "py"}

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_VALID_LINE_PATTERN = (
    rf'\A({NUMBER}),(?:"((?:[^"]++|"")*+)"|([^,"][^,]*+)?)(?:,({DECIMAL})?)?\z'
)


class TimingLogs(NamedTuple):
    """Log ``files`` (file_path, variant) and their ``lines`` (file_path, line_no, line_text)."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_texts(cls, files_df: DataFrame) -> TimingLogs:
        """Build logs from a DataFrame with each file's ``file_path`` and full ``content``."""
        logs = tag_variant(files_df)
        lines = logs.select(
            "file_path", F.posexplode(F.split("content", "\n"))
        ).selectExpr("file_path", "pos + 1L as line_no", "col as line_text")
        return cls(logs.select("file_path", "variant"), lines)

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> TimingLogs:
        """Load logs recursively from a directory, or from a ``*.parquet`` table of file contents."""
        path = Location(spark, path).require("log folder").uri
        if path.endswith(".parquet"):
            reader = spark.read.schema(INPUT_TABLES["timing_files"])
            return cls.from_texts(reader.parquet(escape_glob(path)))
        logs = tag_variant(list_files(spark, path))
        return cls(logs.select("file_path", "variant"), read_lines(logs, "file_path"))

    def parse(self) -> DataFrame:
        """Parse non-empty data lines and tag them by variant. Malformed lines get a null ``idx``."""
        data_lines = self.lines.withColumn(
            "line_text", strip_carriage_return("line_text")
        ).filter("line_no > 1 and line_text != ''")
        fields = [
            F.regexp_extract("line_text", _VALID_LINE_PATTERN, group)
            for group in range(1, 5)
        ]
        idx, quoted, unquoted, time = fields
        network = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)
        return tag_variant(data_lines).withColumns(
            {
                "idx": idx.try_cast("bigint"),
                "network": F.nullif(network, F.lit("")),
                "time_ms": time.try_cast("double"),
            }
        )


def tag_variant(df: DataFrame) -> DataFrame:
    """Derive ``variant`` from ``file_path`` and drop rows from unrecognized files."""
    variant_map = F.create_map(
        *[F.lit(text) for item in VARIANT_OF_FILE.items() for text in item]
    )
    variant = F.try_element_at(variant_map, file_name("file_path"))
    return df.withColumn("variant", variant).filter("variant is not null")


def filter_valid_runs(parsed_df: DataFrame) -> DataFrame:
    """Return the valid runs from the output of :meth:`TimingLogs.parse`."""
    valid_df = parsed_df.filter("idx is not null")
    return valid_df.select("file_path", "variant", "idx", "network", "time_ms")


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("idx is null").select("file_path", "line_no", "line_text")


def write_run_log(log: DataFrame, folder: str) -> None:
    """Write ``idx``, ``network`` and ``time_ms`` to a single ``results.csv`` in ``folder``.

    If there is a ``variant`` column, write one file per ``variant=<name>`` partition directory.
    """
    path = F.lit(LOG_FILE)
    if "variant" in log.columns:
        name = F.replace(F.url_encode("variant"), F.lit("+"), F.lit("%20"))
        name = F.coalesce(F.nullif(name, F.lit("")), F.lit(DEFAULT_PARTITION_NAME))
        path = F.format_string(f"variant=%s/{LOG_FILE}", name)
    line = F.to_csv(F.struct("idx", "network", "time_ms"), _CSV_OPTIONS).alias(
        "line_text"
    )
    lines, metrics = stage_with_metrics(
        log.select(path.alias("path"), "idx", line), n=F.count("*")
    )
    files = lines.select("path").distinct()
    if "variant" not in log.columns:
        files = log.sparkSession.range(1).select(path)
    headers = files.select("*", F.lit(None), F.lit(",network,time"))
    write_lines(
        lines.union(headers), folder, ["path"], F.col("path"), ["idx"], metrics["n"]
    )


def write_log_file(log: DataFrame, path: str) -> None:
    """Write a single log like :func:`write_run_log`, taking a file path instead of a directory."""
    write_run_log(log.select("idx", "network", "time_ms"), path.removesuffix(LOG_FILE))


def write_log_parts(log: DataFrame, folder: str) -> None:
    """Write a log as a directory of CSV part files, sorted by index."""
    sorted_df = log.orderBy("idx").select("idx", "network", "time_ms")
    sorted_df.toDF("", "network", "time").write.csv(folder, header=True, **_CSV_OPTIONS)


def read_run_log(spark: SparkSession, path: str, by_variant: bool = False) -> DataFrame:
    """Read :func:`write_run_log` output or any well-formed log. Fails on malformed lines."""
    schema = (
        "idx bigint, network string, time_ms double" + ", variant string" * by_variant
    )
    log = spark.read.csv(
        escape_glob(path),
        schema,
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return log.select("idx", "network", "time_ms", *["variant"] * by_variant)
