"""Tests for converting MAT files to stored graphs. All files, valid or corrupt, are synthetic."""

import hashlib
from pathlib import Path

import pytest

from kithlink import cli, settings
from kithlink.plans import conversion
from kithlink.queries import files
from kithlink.schema import LINES
from kithlink.sources import corpus
from kithlink.sources.output import Output
from tests.awkward import START, write_table
from tests.mat_builder import HEADER, build_network_file
from tests.support import assert_rows, rows
from tests.test_shuffled_rows import shuffling_under

NAME = "O'Hill & Vale, A+M=100%25 é"
ATTRIBUTES = [[1, 2, 10, 0, 5, 2006.9, 300], [0, 0, 0, 0, 0, 0, 0]]
CELLS = {(0, 1): 1.0, (1, 0): 3.0, (10, 2): 0.5, (1, 1): 0.0}
OBJECTS = {
    f"a/{NAME}.mat": build_network_file(2, {(0, 1): 1.0}, ATTRIBUTES),
    f"b/{NAME}.v2.mat": build_network_file(11, CELLS, ATTRIBUTES),
    f"c/{NAME}.mat": HEADER,
    "a/loner.mat": build_network_file(1, {}, ATTRIBUTES[:1]),
    "a/nobody.mat": build_network_file(0, {}, []),
    "a/schools.mat": build_network_file(1, {}, []),
    "a/loud.MAT": b"?",
    "z/torn.mat": b"not a matrix",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus") / "drop [1]"
    for path, content in OBJECTS.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


@pytest.fixture
def objects(spark, folder):
    return corpus.read_corpus(spark, folder)


def collect_by_path(df):
    return {path.split("drop [1]/")[1]: tuple(rest) for path, *rest in df.collect()}


def texts(tables, name, pattern):
    return [path.read_text() for path in sorted(Path(tables.path(name)).glob(pattern))]


def test_missing_corpus_raises_file_not_found(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="corpus"):
        cli.main(["convert", "--corpus", str(tmp_path / "absent"), "--output", output])


def test_manifest_ranks_network_files_by_path(objects):
    paths = sorted(set(OBJECTS) - {"a/schools.mat", "a/loud.MAT"})
    assert collect_by_path(corpus.scan_network_files(objects, limit=2)) == {
        path: (path[2:].split(".")[0], len(OBJECTS[path]), rank, rank <= 2)
        for rank, path in enumerate(paths, 1)
    }


def test_validation_assigns_status_to_every_file(objects):
    assert collect_by_path(corpus.validate_mat_files(objects).drop("reason")) == {
        f"a/{NAME}.mat": (NAME, "superseded", 2, 1),
        f"b/{NAME}.v2.mat": (NAME, "ok", 11, 3),
        f"c/{NAME}.mat": (NAME, "missing_variable", None, None),
        "a/loner.mat": ("loner", "ok", 1, 0),
        "a/nobody.mat": ("nobody", "ok", 0, 0),
        "a/schools.mat": (None, "skipped", None, None),
        "a/loud.MAT": (None, "skipped", None, None),
        "z/torn.mat": ("torn", "unreadable", None, None),
    }


def test_ingest_preserves_matrix_entries_and_attribute_rows(spark, objects, output):
    expected_entries = [(NAME, *coord, weight) for coord, weight in CELLS.items()]
    assert_rows(rows(conversion.ingest_entries(objects, output)), expected_entries)
    expected_attrs = (1, 2, 10, 0, 5, 2006, 300)
    assert_rows(
        rows(conversion.ingest_attributes(objects, output)),
        [
            (NAME, 0, *expected_attrs),
            (NAME, 1, *[0] * 7),
            ("loner", 0, *expected_attrs),
        ],
    )
    assert collect_by_path(Output(spark, output).read(conversion.INVALID_FILES)) == {
        f"c/{NAME}.mat": (NAME, "missing_variable", "no sparse matrix A"),
        "z/torn.mat": ("torn", "unreadable", "no little-endian Level 5 header"),
    }


def test_pajek_files_are_written_and_overwritten_on_rerun(spark, folder, output):
    tables = Output(spark, output)
    cli.main(["convert", "--corpus", folder, "--output", output])
    vertices = "".join(f"{i + 1} {i} 0.0 0.0 ellipse\n" for i in range(11))
    largest_net = f"*vertices 11\n{vertices}*edges\n1 2 3.0\n2 2 0.0\n3 11 0.5\n"
    assert texts(tables, conversion.GRAPHS_FOLDER, "*/*.net") == [
        largest_net,
        "*vertices 1\n1 0 0.0 0.0 ellipse\n*edges\n",
        "*vertices 0\n*edges\n",
    ]
    header = "node_id\tstudent_fac\tgender\tmajor_index\tsecond_major\tdorm\tyear\thigh_school\n"
    first_row = "0\t1\t2\t10\t0\t5\t2006\t300\n"
    zero_filled_rows = "".join(f"{i}" + "\t0" * 7 + "\n" for i in range(1, 11))
    nodelists = texts(tables, conversion.GRAPHS_FOLDER, "*/*.nodelist")
    assert nodelists == [
        header + first_row + zero_filled_rows,
        header + first_row,
        header,
    ]

    cli.main(["convert", "--corpus", folder, "--output", output, "--limit", "1"])
    assert texts(tables, conversion.GRAPHS_FOLDER, "*/*.net") == [largest_net]


def test_csv_conversion_skips_and_reports_empty_graphs(spark, folder, output):
    tables = Output(spark, output)
    cli.main(["convert", "--corpus", folder, "--output", output, "--format", "csv"])
    assert texts(tables, "edges", "*/*.csv") == ["source,target\n0,1\n1,1\n2,10\n"]
    (nodes_csv,) = texts(tables, "nodes", "*/*.csv")
    assert nodes_csv.splitlines()[1:4] == [
        "0,1,2,10,0,5,2006,300",
        "1,0,0,0,0,0,0,0",
        "2,,,,,,,",
    ]
    assert {row[0] for row in rows(tables.read(conversion.NODE_CSV))} == {NAME}
    assert rows(tables.read(conversion.EMPTY_GRAPHS)) == [("loner", 1), ("nobody", 0)]

    cli.main(["convert", "--corpus", folder, "--output", output, "--format", "csv"])
    edges_df = spark.read.csv(f"{output}/edges", header=True)
    assert rows(edges_df) == [("0", "1", NAME), ("1", "1", NAME), ("2", "10", NAME)]


def test_validation_matches_for_directory_and_parquet_sources(spark, tmp_path):
    valid_mat = build_network_file(2, {(0, 1): 1.0}, ATTRIBUTES)
    contents = {
        "A1.mat": valid_mat,
        "_B2.mat": valid_mat,
        "_x/.mat": valid_mat,
        "Empty.mat": b"",
    }
    contents |= {"Padded.mat": valid_mat + bytes(2000), "archive.zip": b""}
    for path, content in contents.items():
        (tmp_path / "drop [1]" / path).parent.mkdir(exist_ok=True)
        (tmp_path / "drop [1]" / path).write_bytes(content)
    with open(tmp_path / "drop [1]/archive.zip", "wb") as sparse_file:
        sparse_file.truncate(5 << 30)
    file_rows = [
        (f"drop [1]/{path}", START, content) for path, content in contents.items()
    ]
    write_table(tmp_path / "packed.parquet", "mat_files", file_rows)
    session = spark.newSession()
    session.conf.set(settings.RANGE_BYTES.key, 50)
    padding_error = "cut or damaged: an element of type 0 stands in place of a variable"
    for source in ("drop [1]", "packed.parquet"):
        report_df = corpus.validate_mat_files(
            corpus.read_corpus(session, str(tmp_path / source))
        )
        assert collect_by_path(
            report_df.select("file_path", "network", "status", "reason")
        ) == {
            "A1.mat": ("A1", "ok", None),
            "_B2.mat": ("_B2", "ok", None),
            "_x/.mat": ("", "ok", None),
            "Empty.mat": ("Empty", "unreadable", "no content"),
            "Padded.mat": ("Padded", "unreadable", padding_error),
            "archive.zip": (None, "skipped", None),
        }


def test_low_size_limits_preserve_output_and_special_names(
    spark, tight_spark, tmp_path, pool
):
    names = ["large", "_hidden", "", "a:b", "Ü" * 130]
    large_mat = build_network_file(
        400, {(i, (i * 7 + j) % 400): 1.0 for i in range(400) for j in (1, 2)}, []
    )
    small_mat = OBJECTS[f"a/{NAME}.mat"]
    file_rows = [
        (f"{name}.mat", large_mat if name == "large" else small_mat) for name in names
    ]

    def convert(session, output_dir):
        files_df = session.createDataFrame(
            file_rows, "file_path string, content binary"
        )
        lines_df = conversion.convert_to_pajek(files_df, f"{output_dir}/text")
        edges_df = conversion.convert_to_csv(files_df, f"{output_dir}/csv").edges
        assert (
            {row[0] for row in rows(lines_df)}
            == {row[0] for row in rows(edges_df)}
            == set(names)
        )
        parts = sorted(output_dir.glob("csv/edges/network=large/*.csv"))
        contents = {
            path.name: path.read_bytes() for path in output_dir.glob("text/graphs/*/*")
        }
        records = [line for part in parts for line in part.read_text().split()[1:]]
        return contents, records, len(parts)

    baseline, limited = pool.map(
        convert, (spark, tight_spark), (tmp_path / "usual", tmp_path / "tight")
    )
    assert baseline[:2] == limited[:2] and baseline[2] == 1 < limited[2]
    hashed = [hashlib.sha256(name.encode()).hexdigest() for name in names[2:]]
    graph_files = {
        f"{stem}.{ext}" for stem in names[:2] + hashed for ext in ("net", "nodelist")
    }
    assert baseline[0].keys() == graph_files | {f"{stem}.json" for stem in hashed}


def test_multi_chunk_file_is_fully_decoded(spark):
    n = 40_000
    content = build_network_file(
        n, {(i + 1, i): 1.0 for i in range(n - 1)}, [range(7)] * 20_000
    )
    files_df = spark.createDataFrame(
        [("long.mat", content)], "file_path string, content binary"
    )
    decoded = corpus.DecodedCorpus(files_df)
    nodes_df, edges_df = decoded.graph()
    assert tuple(
        nodes_df.selectExpr("count(distinct node_id)", "sum(gender)").first()
    ) == (n, 20_000)
    assert decoded.attribute_rows().count() == 20_000
    assert edges_df.filter("dst = src + 1").count() == edges_df.count() == n - 1


def test_entries_are_shuffled_in_chunks_when_matrix_fits_one_task(spark, tight_spark):
    weights = [1.0, 2.5, -3.0, float("nan"), float("inf"), 0.0, 0.5]
    entries = {(i, j): weights[(3 * i + j) % 7] for i in range(140) for j in range(140)}
    file_rows = [("full.mat", build_network_file(140, entries, [])), *OBJECTS.items()]
    baseline, limited = (
        corpus.DecodedCorpus(
            session.createDataFrame(file_rows, "file_path string, content binary")
        )
        for session in (spark, tight_spark)
    )
    with shuffling_under(spark, 10):
        edge_rows = rows(baseline.graph().edges)
    assert len(edge_rows) == 140 * 141 // 2 + 3
    assert edge_rows == rows(limited.graph().edges)
