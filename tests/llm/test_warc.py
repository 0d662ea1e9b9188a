import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from kithlink.filesystem import StorageAccessError
from kithlink.llm import warc
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns
from tests.vault import Vault

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
ROWS = [
    *[(1, "http://a.example/", "<p>é"), (3, "http://b.example/\r\nX: y", "<p>é")],
    *[
        (7, None, "<p>é"),
        (4, "", None),
        (5, "u", ""),
        (None, "u", ""),
        (None, "u", "no id"),
    ],
    *[(8, "u", "repeated"), (9, "u", "repeated"), (9, "u", "repeated")],
    *[(6, "u", RECORD_LIKE_PAYLOAD), (10, "u", generate_text(0, 400_000))],
]


def expected_pages(rows, min_bytes):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        ids = [
            i for i, _, other in rows if (other or "") == (html or "") and i is not None
        ]
        is_revisit = len(payload) >= min_bytes and page_id != max(ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", max(ids)) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_ref


def record(uri_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:\r\n {uri_id}\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("rows, min_bytes", [(ROWS, 0), (ROWS, 6), ([], 0)])
def test_pages_round_trip(spark, output, rows, min_bytes):
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    warc.write_pages(pages_df, f"{output}/streams", min_bytes)
    report = warc.normalise(spark, f"{output}/streams", f"{output}/50%").collect()
    records_df = warc.read_records(
        warc.read_index(spark, f"{output}/50%"), f"{output}/50%"
    )
    assert sum(file.n_records for file in report) == len(rows) and not any(
        f.error for f in report
    )
    assert sort_rows(warc.describe_pages(records_df)) == sort_rows(
        expected_pages(rows, min_bytes)
    )


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [record(0, b""), record(1, bytes(range(256)) * 9000), record(2, b"last")]
    # The corrupt archives are synthetic test data.
    archives = {
        "whole.warc.gz": (gzip.compress(b"".join(records)), records, False),
        "deep/whole.warc.gz": (b"".join(map(gzip.compress, records)), records, False),
        "short.warc.gz": (gzip.compress(b"".join(records)[:-7]), records[:2], True),
        "cut.warc.gz": (gzip.compress(b"".join(records))[:2000], records[:1], True),
        "foreign.gz": (b"not compressed", [], True),
    }
    for name, (content, _, _) in archives.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    target = str(tmp_path / "out")
    report = warc.normalise(spark, str(tmp_path / "in"), target).collect()

    assert len(report) == len(archives) and len(
        list(Path(target).iterdir())
    ) == 2 * len(archives)
    for file in report:
        _, expected, is_corrupt = archives[file.source.partition("/in/")[2]]
        compressed = Path(target, file.archive).read_bytes()
        index = map(
            json.loads, Path(target, f"{file.archive}.idx").read_text().splitlines()
        )
        members = [compressed[entry["offset"] :][: entry["length"]] for entry in index]
        assert [zlib.decompress(member, 31) for member in members] == expected
        assert b"".join(members) == compressed and bool(file.error) == is_corrupt
    filtered_df = warc.read_records(
        warc.read_index(spark, target).filter("url = 'urn: 2'"), target
    )
    assert [row.payload for row in filtered_df.collect()] == [b"last", b"last"]


def test_normalise_fails_fast_when_pyarrow_cannot_access_storage(
    spark, tmp_path, output
):
    vault = Vault(spark, tmp_path)
    with pytest.raises(StorageAccessError, match="PyArrow cannot open vault://"):
        warc.normalise(vault.session, vault.uri, output)
    assert not Path(output).exists()
