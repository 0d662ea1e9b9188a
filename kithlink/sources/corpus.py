"""List, validate and decode a corpus of MAT files, one per network, into tables.

A corpus is a DataFrame of ``file_path`` and ``n_bytes``, plus ``content`` if the files are packed
in a Parquet table. Only network files are opened. Their compression is not splittable, so a single
task streams each file's byte ranges. It emits chunks, so downstream stages can partition by rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kithlink.filesystem import Location, escape_glob
from kithlink.functions.text import network_name
from kithlink.operators.cell_arrays import chunks_to_edges
from kithlink.operators.graph import Graph, canonical_pair, matrix_to_edges
from kithlink.operators.lookup import Lookup
from kithlink.operators.ordering import rank_within
from kithlink.schema import ATTRIBUTES, INPUT_TABLES, NODE_KEY
from kithlink.settings import ROWS_PER_TASK
from kithlink.sources import matfile
from kithlink.staging import stage
from kithlink.storage.contents import read_ranges
from kithlink.storage.listing import list_files

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(matfile)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Network files have this suffix. The school index shipped with a corpus is not a network file.
NETWORK_SUFFIX = ".mat"
SCHOOL_INDEX = "schools.mat"
# Number of networks in a full corpus.
NETWORK_LIMIT = 100

_CELL_FIELDS = {"row_idx": pa.int64(), "col_idx": pa.int64(), "weight": pa.float64()}
_NODE_FIELDS = {"node_id": pa.int64(), **dict.fromkeys(ATTRIBUTES, pa.float64())}
_VALIDATION_COLUMNS = ["status", "reason", *matfile.Summary._fields]
# A record holds either a file's validation result (variable is null) or fields of one chunk.
_CHUNK_KEY = ["file_path", "variable", "chunk_no"]
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file_path", "status", "reason"], pa.string()),
        **dict.fromkeys(["variable", "chunk_no", *matfile.Summary._fields], pa.int64()),
        **{
            name: pa.list_(dtype)
            for name, dtype in (_CELL_FIELDS | _NODE_FIELDS).items()
        },
    }
)
_VALUES_PER_BATCH = 1 << 18


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """List the files under a directory recursively, or read them from a ``*.parquet`` table."""
    pattern = escape_glob(Location(spark, path).require("corpus").uri)
    if pattern.endswith(".parquet"):
        packed_files = spark.read.schema(INPUT_TABLES["mat_files"]).parquet(pattern)
        return packed_files.withColumn("n_bytes", F.length("content").cast("bigint"))
    return list_files(spark, path)


def fingerprint(files: DataFrame) -> str:
    """Return a fingerprint that changes when a network file is added, removed or modified."""
    row_hash = F.xxhash64(*sorted(files.columns))
    n_files, checksum = (
        files.where(is_network_file()).agg(F.count("*"), F.bit_xor(row_hash)).first()
    )
    return f"{n_files} files, hash {checksum}"


def is_network_file() -> Column:
    path = F.col("file_path")
    return path.endswith(NETWORK_SUFFIX) & ~path.contains(SCHOOL_INDEX)


def scan_network_files(files: DataFrame, limit: int = NETWORK_LIMIT) -> DataFrame:
    """Return a manifest of network files, ranked by path, with the first ``limit`` flagged."""
    manifest = files.where(is_network_file()).select(
        "file_path", network_name("file_path").alias("network"), "n_bytes"
    )
    ranked = rank_within(manifest, [], ["file_path"], "file_rank")
    return ranked.withColumn("within_limit", F.col("file_rank") <= limit)


def limit_networks(files: DataFrame, limit: int) -> DataFrame:
    """Return all files of the first ``limit`` networks by path, including redelivered files."""
    network_files = files.where(is_network_file()).withColumn(
        "network", network_name("file_path")
    )
    first_paths = network_files.groupBy("network").agg(
        F.min("file_path").alias("first_path")
    )
    selected_networks = Lookup(
        first_paths.orderBy("first_path").limit(limit), ["network"]
    )
    return selected_networks.attach(network_files, "semi").drop("network")


def validate_mat_files(files: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and ``reason``, plus its graph size if valid."""
    skipped = files.where(~is_network_file()).select(
        "file_path", F.lit("skipped").alias("status")
    )
    return (
        DecodedCorpus(files).verdicts().unionByName(skipped, allowMissingColumns=True)
    )


class DecodedCorpus:
    """Corpus tables, decoded once. Each network uses the valid file whose path sorts last."""

    def __init__(self, files: DataFrame):
        self._records = stage(_decode(files))
        size_aggs = {"n_cells": F.sum("n_cells"), "most_cells": F.max("n_cells")}
        self._files = Lookup(
            _mark_superseded(self._records), ["file_path"], **size_aggs
        )

    def networks(self) -> DataFrame:
        """Return each network's ``file_path``, ``n_nodes`` and stored cell count ``n_cells``."""
        current_files = self._files.table.where("status = 'ok'")
        return current_files.select("network", "file_path", "n_nodes", "n_cells")

    def verdicts(self) -> DataFrame:
        """Return each network file's validation result, with node and edge counts if valid."""
        endpoints = self._cells("reason is null").withColumns(
            canonical_pair("row_idx", "col_idx")
        )
        counts = (
            endpoints.select("file_path", "src", "dst")
            .distinct()
            .groupBy("file_path")
            .count()
        )
        return self._files.table.join(counts, "file_path", "left").selectExpr(
            *("file_path", "network", "status", "reason", "n_nodes"),
            "if(reason is null, coalesce(count, 0), null) as n_edges",
        )

    def quarantine(self) -> DataFrame:
        """Return the files that failed validation, with their ``status`` and ``reason``."""
        invalid_files = self._files.table.where("reason is not null")
        return invalid_files.select("file_path", "network", "status", "reason")

    def entries(self) -> DataFrame:
        """Return the raw cells stored in the adjacency matrices."""
        return self._cells("status = 'ok'").select("network", *_CELL_FIELDS)

    def attribute_rows(self) -> DataFrame:
        """Return the nodes that have a row in their file's attribute matrix."""
        return _cast_attributes_to_int(
            self._nodes().where(F.col(ATTRIBUTES[0]).isNotNull())
        )

    def graph(self) -> Graph:
        """Return the indexed graph with one node per matrix row. Missing attributes are null."""
        nodes = _cast_attributes_to_int(self._nodes()).withColumn(
            "position", F.col("node_id")
        )
        return Graph(nodes, self._edges())

    def _edges(self) -> DataFrame:
        """Build the edges. Matrices that fit in one task stay as chunked arrays until merged."""
        limit = ROWS_PER_TASK.of(self._records.sparkSession)
        stats = self._files.measures
        predicate = f"status = 'ok' and n_cells <= {limit} and variable = cell_variable"
        chunks = self._chunks(_CELL_FIELDS, "col_idx", predicate).selectExpr(
            "network",
            "slice(row_idx, 1, size(col_idx)) as row_idx",
            "col_idx",
            "weight",
        )
        edges = chunks_to_edges(chunks, stats["n_cells"] or 0)
        if (stats["most_cells"] or 0) <= limit:
            return edges
        return edges.union(
            matrix_to_edges(self._cells(f"status = 'ok' and n_cells > {limit}"))
        )

    def _cells(self, file_predicate: str) -> DataFrame:
        predicate = f"{file_predicate} and variable = cell_variable"
        return self._rows(_CELL_FIELDS, "col_idx", predicate).where(
            "col_idx is not null"
        )

    def _nodes(self) -> DataFrame:
        return self._rows(
            _NODE_FIELDS, "node_id", "status = 'ok' and variable = node_variable"
        )

    def _rows(
        self, fields: Iterable[str], required_col: str, predicate: str
    ) -> DataFrame:
        """Zip and explode the matching chunks' arrays, padding shorter arrays with nulls."""
        rows = F.inline(F.arrays_zip(*fields))
        return self._chunks(fields, required_col, predicate).select(
            "file_path", "network", rows
        )

    def _chunks(
        self, fields: Iterable[str], required_col: str, predicate: str
    ) -> DataFrame:
        arrays = [F.coalesce(name, F.array()).alias(name) for name in fields]
        chunks = self._records.where(F.col(required_col).isNotNull()).select(
            *_CHUNK_KEY, *arrays
        )
        return self._files.attach(chunks).where(predicate)


def _cast_attributes_to_int(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        *NODE_KEY, *[F.col(name).try_cast("int").alias(name) for name in ATTRIBUTES]
    )


def _mark_superseded(records: DataFrame) -> DataFrame:
    network = network_name("file_path").alias("network")
    statuses = records.where("variable is null").select(
        "file_path", network, *_VALIDATION_COLUMNS
    )
    latest = (
        statuses.where("status = 'ok'")
        .groupBy("network")
        .agg(F.max("file_path").alias("file_path"))
        .select("file_path", F.lit(True).alias("is_newest"))
    )
    is_superseded = (F.col("status") == "ok") & F.col("is_newest").isNull()
    status = F.when(is_superseded, "superseded").otherwise(F.col("status"))
    return (
        statuses.join(latest, "file_path", "left")
        .withColumn("status", status)
        .drop("is_newest")
    )


def _decode(files: DataFrame) -> DataFrame:
    """Decode network files into one record per validation result and one per chunk.

    The shuffle that merges each chunk's fields also distributes large files across partitions.
    """
    files = files.where(is_network_file())
    if "content" in files.columns:
        ranges = files.selectExpr(
            "file_path", "0L as start", "coalesce(content, X'') as content"
        )
    else:
        ranges = read_ranges(files)
    fields = [
        F.first(name, True).alias(name)
        for name in _RECORD_SCHEMA.names
        if name not in _CHUNK_KEY
    ]
    records = ranges.mapInArrow(_decode_ranges, from_arrow_schema(_RECORD_SCHEMA))
    return records.repartition(*_CHUNK_KEY).groupBy(*_CHUNK_KEY).agg(*fields)


def _decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_file_ranges() -> Iterator[tuple[int, str, pa.Buffer]]:
        file_no = 0
        for batch in batches:
            for path, start, content in zip(*batch.columns):
                file_no += start.as_py() == 0
                yield file_no, path.as_py(), content.as_buffer()

    buffer, n_values = [], 0
    for (_, path), ranges in groupby(
        iter_file_ranges(), lambda file_range: file_range[:2]
    ):
        for record, size in _file_records(content for _, _, content in ranges):
            buffer.append({"file_path": path, **record})
            n_values += size
            if n_values >= _VALUES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, n_values = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _file_records(blocks: Iterable[bytes]) -> Iterator[tuple[dict, int]]:
    """Yield a file's chunk records and then its validation result, each with its value count."""
    try:
        for part in matfile.decode_network(blocks, ATTRIBUTES):
            if isinstance(part, matfile.Summary):
                yield {"status": "ok", **part._asdict()}, 1
            else:
                key = {"variable": part.variable, "chunk_no": part.number}
                yield {**key, part.field: part.values}, len(part.values)
    except matfile.InvalidMatFileError as exc:
        yield {"status": exc.status, "reason": str(exc)}, 1
