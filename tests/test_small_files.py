"""Tests for tables with many small partition directories. The names and rows are synthetic."""

import uuid
from pathlib import Path

import pytest

from kithlink.sources.folders import Table
from kithlink.storage.calls import CALLS_PER_TASK
from tests.support import rows

SCHEMA = "name string, n bigint, note string, share double"
NAMES = [
    "",
    "007",
    "a/b",
    "A+M=100%25 é: [x]",
    "_hidden",
    "Ü" * 130,
    *map(str, range(200)),
]
NOTES = [' "x", ', "", None]
SMALL_FILE_ROWS = [
    (name, n, NOTES[n % 3], n / 4) for name in NAMES for n in (10, 9, 11)
]
LARGE_FILE_ROWS = [("large", n, None, n / 7) for n in range(20_000)]


def count_completed_tasks(spark, job_group):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_small_files_are_batched_into_tasks_and_match_native_spark_io(
    spark, tmp_path, format
):
    table = Table("t", SCHEMA, format, "name", ("n",))
    session = spark.newSession()
    session.conf.set(CALLS_PER_TASK.key, 100)
    batched_dir = str(tmp_path / "many [1]")
    native_dir = str(tmp_path / "usual")
    job_group = uuid.uuid4().hex
    table.write(
        spark.createDataFrame(SMALL_FILE_ROWS + LARGE_FILE_ROWS, SCHEMA), native_dir
    )
    table.write(
        session.createDataFrame(SMALL_FILE_ROWS + LARGE_FILE_ROWS, SCHEMA), batched_dir
    )
    expected = rows(table.read(spark, native_dir))
    assert sorted(row[:2] for row in expected) == sorted(
        row[:2] for row in SMALL_FILE_ROWS + LARGE_FILE_ROWS
    )

    spark.sparkContext.setJobGroup(job_group, "")
    try:
        assert rows(table.read(session, batched_dir)) == expected
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_completed_tasks(spark, job_group) < len(NAMES) / 2
    assert (
        rows(table.read(spark, batched_dir))
        == rows(table.read(session, native_dir))
        == expected
    )

    def read_csv_bytes(table_dir):
        return {
            path.parent.name: path.read_bytes()
            for path in Path(table_dir).glob("*/*.csv")
        }

    assert read_csv_bytes(batched_dir) == read_csv_bytes(native_dir)
    assert [path.suffix for path in Path(batched_dir, "name=007").iterdir()] == [
        f".{format}"
    ]
    assert [
        row.n for row in table.read(spark, batched_dir).filter("name = '007'").collect()
    ] == [9, 10, 11]
    with pytest.raises(FileExistsError):
        table.write(session.createDataFrame(SMALL_FILE_ROWS, SCHEMA), batched_dir)
