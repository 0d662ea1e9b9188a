"""Write pages to WARC archives, make the archives seekable, and read them in parallel.

An archive compressed as one gzip stream is not splittable, so a single task must read it from the
start. :func:`normalise` does this once, rewriting each record as a separate gzip member listed in a
sidecar index. Any number of tasks can then read any part of the archive.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location, escape_glob
from kithlink.llm.documents import text_key
from kithlink.llm.task_files import open_file, resolve_arrow_path
from kithlink.llm.warc_files import INDEX_SUFFIX, INDEXED_FIELDS, read_member, repack
from kithlink.operators.lookup import Lookup
from kithlink.settings import full_parallelism
from kithlink.staging import stage

_INDEX_SCHEMA = "archive string, offset long, length long" + "".join(
    f", {column} string" for column in INDEXED_FIELDS
)
_REPORT_SCHEMA = "source string, archive string, n_records long, error string"
# Records that start in the same byte range of this size are read by the same task.
_STRETCH_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
# The profile that WARC 1.1 defines for a payload that is stored elsewhere.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    sha1 = F.sha1(payload)
    groups = [
        F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0")
        for i in (1, 11, 21, 31)
    ]
    digits = string.digits + string.ascii_uppercase[:22]
    return F.translate(F.concat(*groups), digits, string.ascii_uppercase + "234567")


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``, one gzip stream per task.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes a response record,
    and the others become revisit records that refer to it. Null IDs sort lowest, and rows tied for
    the largest ID are all responses. Duplicate rows produce identical records. Control characters
    and spaces in a URL become ``%20``, and a missing URL becomes ``about:blank``. Empty input
    produces no records. The folder must not already exist.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.nullif(F.col("url"), F.lit("")), r"[\x00-\x20\x7F]", "%20")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        html.alias("html"),
        text_key(html).alias("key"),
    ).withColumn("record_id", _uuid("page_id", "url", F.hex("key")))
    originals = (
        rows.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    records = (
        Lookup(originals, ["key"])
        .attach(rows, "left", stored=True)
        .select(_format_record(date))
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": "\r\n\r\n",
    }
    records.write.options(**options).text(folder)


def normalise(
    spark: SparkSession, source: str, target: str, gzip_level: int = 6
) -> DataFrame:
    """Repack and index every ``*.gz`` archive under ``source``, writing to ``target``.

    Record bytes and order are preserved. The index ``<archive>.idx`` has one JSON line per record,
    with its ``offset`` and ``length``. Archives already compressed per record are supported, and
    corrupt archives keep the records before the corruption. Returns ``source``, ``archive``,
    ``n_records`` and ``error`` for each file. As usual in Spark, hidden files are ignored.
    """
    resolve_arrow_path(Location(spark, source))
    folder = resolve_arrow_path(Location(spark, target).make_folder())
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.gz"}
    files = spark.read.load(escape_glob(source), "binaryFile", **options).select("path")
    stem = F.regexp_extract("path", r"/[_.]*([^/.]{0,200})[^/]*$", 1)
    name = F.concat(
        stem, F.lit("-"), F.substring(F.md5("path"), 1, 16), F.lit(".warc.gz")
    )

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        utf8 = pa.string()
        types = {
            "source": utf8,
            "archive": utf8,
            "n_records": pa.int64(),
            "error": utf8,
        }
        for batch in batches:
            for file in batch.to_pylist():
                report = repack(file["path"], f"{folder}/{file['name']}", gzip_level)
                yield pa.RecordBatch.from_pylist([report], pa.schema(types))

    partitioned = files.withColumn("name", name).repartitionByRange(
        max(files.count(), 1), "path"
    )
    return stage(partitioned.mapInArrow(repack_partition, _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all index entries in a normalised folder into one DataFrame."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(escape_glob(folder))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read each entry's header ``fields`` and ``payload``. Filter the index to read a subset."""
    folder = resolve_arrow_path(Location(index.sparkSession, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
        )
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows, n_bytes = [], 0
        for name, members in groupby(entries, lambda entry: entry["archive"]):
            with open_file(f"{folder}/{name}") as archive:
                for entry in members:
                    fields, payload = read_member(
                        archive, entry["offset"], entry["length"]
                    )
                    rows.append({"fields": fields, "payload": payload})
                    n_bytes += len(payload) + entry["length"]
                    if n_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    range_id = F.expr(f"offset div {_STRETCH_BYTES}")
    return (
        index.select("archive", "offset", "length")
        .repartition(full_parallelism(index.sparkSession), "archive", range_id)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, "fields map<string,string>, payload binary")
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are computed from the actual payload. A revisit uses the payload of its
    response, and ``refers_to`` is that response's page ID. All three are null if the response is
    missing from ``records``.
    """
    get_field = F.col("fields").getItem
    has_payload = get_field("warc-type") != "revisit"
    metadata = stage(
        records.select(
            get_field("warc-page-id").try_cast("long").alias("page_id"),
            F.when(has_payload, F.length("payload")).cast("long").alias("n_bytes"),
            F.when(has_payload, payload_digest(F.col("payload"))).alias("digest"),
            get_field("warc-type").alias("record_type"),
            get_field("warc-record-id").alias("record_id"),
            get_field("warc-refers-to").alias("wanted"),
        )
    )
    referenced_ids = Lookup(metadata.select("wanted").distinct(), ["wanted"])
    responses = (
        referenced_ids.attach(metadata, "semi", {"wanted": "record_id"}, stored=True)
        .groupBy(F.col("record_id").alias("wanted"))
        .agg(F.min(F.struct("page_id", "n_bytes", "digest")).alias("response"))
    )
    return (
        Lookup(responses, ["wanted"])
        .attach(metadata, "left", stored=True)
        .selectExpr(
            "page_id",
            "coalesce(n_bytes, response.n_bytes) payload_bytes",
            "coalesce(digest, response.digest) payload_digest",
            "record_type",
            "response.page_id refers_to",
        )
    )


def _uuid(*parts: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write identical records."""
    digest = F.md5(F.concat_ws(" ", *parts))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_record(date: str) -> Column:
    is_revisit = F.expr("original is not null and not page_id <=> original.page_id")
    size = F.octet_length("html")
    http_header = F.format_string(_HTTP_HEADER, size)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(F.col("html"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat_ws("", header, F.when(~is_revisit, F.col("html")))
