"""Materializes intermediate results as tables in the cluster's shared checkpoint folder.

Staging truncates a DataFrame's lineage in a way that tolerates executor loss, lets several
consumers reuse one computation, and gives the planner the actual size of the result.
"""

from __future__ import annotations

import functools
import itertools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kithlink.background import run_concurrently
from kithlink.filesystem import TempFolder, escape_glob
from kithlink.session import TUNING_CONF, defaults

log = logging.getLogger(__name__)

# Each task commits its own output files. By default the driver would commit them sequentially.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_temporary_folder: ContextVar[TempFolder | None] = ContextVar(
    "temporary_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kithlink-"))
    return sc.getCheckpointDir()


def output_folder(
    spark: SparkSession, job_name: str, output_path: str | None = None
) -> str:
    """Return a job's output folder: ``output_path`` if set, or a new path in the shared folder."""
    folder = (
        output_path
        or f"{shared_folder(spark)}/kithlink-output/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path whose contents have the same lifetime as a staged table."""
    folder = _temporary_folder.get() or _get_persistent_folder(
        spark, shared_folder(spark)
    )
    return f"{folder.uri}/{uuid.uuid4().hex}"


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back with ``reader`` (default: their own session).

    The table lasts until the application ends, unless it is staged in a :func:`temporary` block.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    with defaults(spark, TUNING_CONF):
        rows.write.options(**TASK_COMMIT_OPTIONS).parquet(path)
    return (reader or spark).read.schema(rows.schema).parquet(escape_glob(path))


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(*[functools.partial(stage, df) for df in dfs])


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return stage(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[], AbstractContextManager]]:
    """Open a staging scope whose tables are deleted on exit.

    Yields a context manager factory for staging results in the enclosing scope instead.
    """
    outer_scope = functools.partial(_use_staging_folder, _temporary_folder.get())
    folder = TempFolder(spark, shared_folder(spark))
    try:
        with _use_staging_folder(folder):
            yield outer_scope
    finally:
        folder.remove()


class IterationStager:
    """Yields step numbers from 1. Each step's staged tables are deleted when the next step ends."""

    def __init__(self, spark: SparkSession, results_path: str):
        self._spark = spark
        self._results = results_path
        self._steps = scratch_path(spark)

    def __iter__(self) -> Iterator[int]:
        previous_folder = None
        for step in itertools.count(1):
            folder = TempFolder(self._spark, self._steps)
            _temporary_folder.set(folder)
            yield step
            if previous_folder:
                previous_folder.remove()
            previous_folder = folder

    def set_aside(self, rows: DataFrame) -> DataFrame:
        """Append finished rows to the results table, which outlives the loop, and return it."""
        rows.write.options(**TASK_COMMIT_OPTIONS).parquet(self._results, "append")
        return self._spark.read.schema(rows.schema).parquet(escape_glob(self._results))


@contextmanager
def iteration(spark: SparkSession) -> Iterator[IterationStager]:
    """Yield an :class:`IterationStager` whose scratch space does not grow with the step count."""
    results_path = scratch_path(spark)
    with temporary(spark):
        yield IterationStager(spark, results_path)


def persistent() -> AbstractContextManager:
    """Open a staging scope whose tables are retained, even inside a :func:`temporary` block."""
    return _use_staging_folder(None)


@contextmanager
def _use_staging_folder(folder: TempFolder | None) -> Iterator[None]:
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)


@functools.lru_cache(maxsize=16)
def _get_persistent_folder(spark: SparkSession, shared: str) -> TempFolder:
    return TempFolder(spark, shared)
