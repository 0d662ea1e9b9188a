"""Check that per-network output does not spawn a subprocess per file. The corpus is synthetic."""

import re
import uuid

import pytest

from kithlink.queries import datasets, files, updates


@pytest.mark.parametrize(
    "query",
    [
        datasets.publish_network_folders,
        updates.stream_convert_mat,
        datasets.mat_to_link_datasets,
        files.ingest_mat_attributes,
    ],
)
def test_no_subprocess_is_spawned_for_per_network_files(
    spark, awkward_dir, tmp_path, query
):
    jfr = spark._jvm.jdk.jfr
    output = tmp_path / uuid.uuid4().hex
    jfr_path = spark._jvm.java.io.File(f"{tmp_path}/started.jfr").toPath()
    recording = jfr.Recording()
    recording.enable("jdk.ProcessStart")
    recording.start()
    try:
        assert query(spark, awkward_dir, str(output)).count()
        recording.dump(jfr_path)
    finally:
        recording.close()
    events = jfr.consumer.RecordingFile.readAllEvents(jfr_path)
    output_commands = [
        cmd for event in events if output.name in (cmd := event.getString("command"))
    ]
    is_part_file = re.compile(r"/[0-9a-f-]{36}$").search
    assert [
        cmd for cmd in output_commands if "/network=" in cmd or is_part_file(cmd)
    ] == []
    data_files = [
        path
        for path in output.rglob("*")
        if path.suffix in (".csv", ".parquet", ".net")
    ]
    assert {path.stat().st_mode & 0o777 for path in data_files} == {0o644}
