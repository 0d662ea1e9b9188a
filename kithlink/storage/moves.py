"""Moves files or folders in parallel on the executors.

A manifest is a staged table whose ``part`` column holds paths relative to a folder. The driver
never collects its rows and makes a constant number of calls regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.filesystem import Location, TempFolder
from kithlink.staging import stage_with_metrics, temporary
from kithlink.storage.calls import run_file_calls, repartition_for_calls
from kithlink.storage.listing import list_files, get_relative_path

# URI schemes of object stores, where renaming a folder means moving every file in it.
COPYING_SCHEMES = "spark.kithlink.copyingSchemes"
_OBJECT_STORE_SCHEMES = "s3,s3a,s3n,gs,wasb,wasbs,oss,cosn"


class Manifest:
    def __init__(self, parts: DataFrame):
        staged_parts, metrics = stage_with_metrics(parts, n_parts=F.count("*"))
        self._parts = repartition_for_calls(staged_parts, metrics["n_parts"])

    def set_aside(
        self,
        folder: Location,
        backup: Location,
        scratch: Location,
        condition: Column | str = "true",
    ) -> None:
        """Move existing manifest paths matching ``condition`` from ``folder`` to ``backup``.

        Tasks require a fencing marker in ``scratch``, which is deleted afterwards. This prevents a
        zombie task that resumes later from moving new data written to the original paths.
        """
        fencing_marker = TempFolder(folder.spark, scratch.uri)
        try:
            paths = (
                _build_part_path(folder),
                _build_part_path(backup),
                F.lit(fencing_marker.qualified()),
            )
            run_file_calls(self._parts.filter(condition), "SetAside", *paths)
        finally:
            fencing_marker.remove()

    def move(self, source: Location, target: Location) -> None:
        """Move the manifest paths present in ``source`` to ``target``, merging existing folders."""
        run_file_calls(
            self._parts, "Move", _build_part_path(source), _build_part_path(target)
        )


def move_tree(source: Location, target: Location, trash: Location) -> None:
    """Move a file or folder to an unused path, in one rename or file by file on an object store.

    In the latter case, any remaining empty source folders are moved to the unused path ``trash``.
    """
    spark = source.spark
    is_object_store = source.scheme in spark.conf.get(
        COPYING_SCHEMES, _OBJECT_STORE_SCHEMES
    ).split(",")
    if not (is_object_store and source.is_folder()):
        source.move_to(target)
        return
    with temporary(spark):
        files = list_files(spark, source.uri).select(
            get_relative_path(source).alias("part")
        )
        Manifest(files).move(source, target.make_folder())
    if source.exists():
        source.move_to(trash)


def _build_part_path(folder: Location) -> Column:
    return F.concat(F.lit(f"{folder.qualified()}/"), "part")
