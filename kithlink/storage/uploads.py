"""Merges the pieces of large files by multipart upload, on storage without concat support.

Files are split into fixed-size parts regardless of piece boundaries, since object stores enforce a
minimum part size. Tasks upload the parts in parallel, and only the part handles (``receipts``) are
aggregated into one row per file.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlink.filesystem import Location
from kithlink.settings import Limit
from kithlink.staging import stage, stage_with_metrics
from kithlink.storage.calls import (
    build_file_call,
    run_file_calls,
    repartition_for_calls,
)

log = logging.getLogger(__name__)

# Amazon S3 allows at most 10,000 parts, and all but the last must be at least 5 MiB.
PART_BYTES = Limit("spark.kithlink.partBytes", 64 << 20)
MAX_PARTS = 10_000
_PARTS_PER_TASK = 4


def needs_upload(folder: Location) -> Column:
    """Return a predicate for files where multipart upload avoids a slow single-task copy."""
    if folder.supports("paths.concat") or not folder.supports("multipart.uploader"):
        return F.lit(False)
    return (F.array_size("sizes") > 1) & (
        F.col("n_bytes") > PART_BYTES.of(folder.spark)
    )


def upload_files(files: DataFrame, n_files: int, scratch: Location) -> None:
    """Upload each ``target`` from comma-separated ``pieces`` in ``scratch``, given their ``sizes``.

    Each file is created atomically, and an existing target path is an error. If the job fails,
    incomplete uploads are aborted so that the storage does not retain orphaned parts.
    """
    spark = files.sparkSession
    start_upload = build_file_call(spark, "StartUpload", "string", "target")
    uploads = stage(
        repartition_for_calls(files, n_files).withColumn("upload", start_upload)
    )
    try:
        uploads_to_complete = repartition_for_calls(
            _upload_parts(uploads, scratch), n_files
        )
        run_file_calls(
            uploads_to_complete,
            "CompleteUpload",
            "target",
            "upload",
            "receipts",
            "n_bytes",
        )
    except BaseException:
        _abort_uploads(repartition_for_calls(uploads, n_files))
        raise


def plan_parts(uploads: DataFrame, part_bytes: int) -> DataFrame:
    """Return one row per upload part, with a 1-based ``part_no``.

    Each part covers ``n_bytes`` of its ``pieces``, starting at byte offset ``skip``. The part size
    is ``part_bytes``, increased if needed to stay within :data:`MAX_PARTS`.
    """
    part_size = F.expr(
        f"greatest({part_bytes}L, (n_bytes + {MAX_PARTS - 1}) div {MAX_PARTS})"
    )
    pieces_with_sizes = F.arrays_zip(
        F.split("pieces", ",").alias("name"), F.col("sizes").alias("length")
    )
    pieces = uploads.select(
        *("target", "upload", F.col("n_bytes").alias("total"), part_size.alias("size")),
        F.posexplode(pieces_with_sizes).alias("place", "piece"),
    ).filter("piece.length > 0")
    # A file has at most one piece per write task, which bounds the window partition size.
    end_offset = F.sum("piece.length").over(
        Window.partitionBy("target").orderBy("place")
    )
    overlaps = pieces.withColumn(
        "start", end_offset - F.col("piece.length")
    ).selectExpr(
        "*",
        "explode(sequence(start div size, (start + piece.length - 1) div size)) as part",
    )
    parts = overlaps.groupBy("target", "upload", "total", "size", "part").agg(
        F.sort_array(F.collect_list(F.struct("start", "piece.name"))).alias("spanned")
    )
    return parts.selectExpr(
        *(
            "target",
            "upload",
            "int(part + 1) as part_no",
            "(part + 1) * size >= total as is_last",
        ),
        *(
            "array_join(spanned.name, ',') as pieces",
            "part * size - spanned[0].start as skip",
        ),
        "least(size, total - part * size) as n_bytes",
    )


def _upload_parts(uploads: DataFrame, scratch: Location) -> DataFrame:
    """Upload all parts and return each upload's ordered ``receipts`` and total ``n_bytes``."""
    spark = uploads.sparkSession
    parts, metrics = stage_with_metrics(
        plan_parts(uploads, PART_BYTES.of(spark)), n_parts=F.count("*")
    )
    put_part = build_file_call(
        spark, "PutPart", "string", F.struct(*parts.columns), F.lit(scratch.qualified())
    )
    uploaded_parts = stage(
        repartition_for_calls(parts, metrics["n_parts"], _PARTS_PER_TASK).withColumn(
            "receipt", put_part
        )
    )
    sorted_handles = F.sort_array(F.collect_list(F.struct("part_no", "receipt")))[
        "receipt"
    ]
    return uploaded_parts.groupBy("target", "upload").agg(
        F.array_join(sorted_handles, ",").alias("receipts"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def _abort_uploads(uploads: DataFrame) -> None:
    try:
        run_file_calls(uploads, "AbortUpload", "target", "upload")
    except (Py4JError, PySparkException):
        log.warning("Some unfinished uploads could not be given up", exc_info=True)
