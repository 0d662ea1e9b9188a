"""Check queries on small synthetic tables against hand-computed results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kithlink.cli import QUERIES
from kithlink.functions.numbers import elapsed_ms
from tests.awkward import START, write_tables
from tests.support import assert_rows, rows

NET = [
    "*vertices 4",
    "9 z",
    "4 y",
    "9 again",
    "6 x",
    "*arcs",
    "4 9",
    "9 4",
    "6 6",
    "6 5",
    "?",
]
NODELIST = [
    "header",
    "1\t1\t1\t1\t1\t1\t1\t1",
    "1\t2\t2\t2\t2\t2\t2\t2\t9",
    "7" + "\t3" * 7,
    "x",
]
TABLES = {
    "matrix_entries": [
        ("a", *coord, 1.0) for coord in [(0, 10), (10, 0), (2, 0), (2, 2)]
    ]
    + [("b", 5, 0, None)],
    "attribute_rows": [
        *[("a", 0, [1, 2, 3, 4, 5, 2005, 7])] * 2,
        ("a", 2, [2, 1, 0, 0, 5, 0, 8]),
        ("a", 3, [0, 0, 0, 0, 0, 2008, 0]),
        ("a", 10, [0, 0, 0, 0, 0, 1990]),
    ],
    "candidate_pairs": [
        (7, "a", 0, 2, True),
        (3, "a", 0, 2, None),
        (5, "a", 2, 0, False),
    ]
    + [(4, "b", 0, 2, None)],
    "pajek_lines": [("a", 2 * i, line) for i, line in enumerate(NET)],
    "nodelist_lines": [
        ("a", i, line) for i, line in enumerate([*NODELIST, "", "0" + "\t4" * 7])
    ],
    "timing_files": [
        ("1/results.csv", ',network,time\n0,"a,b",1.5\n1,c,slow\n'),
        ("1/results-old.csv", ",network,time\r\n0,a,2e1\r\n"),
        ("1/notes.csv", ",network,time\n0,a,3\n"),
    ],
    "run_log": [(0, "a", 20.0, "py"), (4, None, None, "spark")],
    "run_events": [
        (run_id, "a", "py", phase, START + timedelta(microseconds=micros), START)
        for run_id, phase, micros in [
            *[(1, "start", 5), (1, "start", 9), (1, "finish", 86_400_000_006)],
            *[(2, "start", 0), (2, "finish", 1_500), (3, "start", 7), (3, "finish", 6)],
        ]
    ],
}
FIRST = (1, 2, 3, 5, 2005, 7)
SECOND = (2, 1, 0, 5, 0, 8)
UNKNOWN = (None,) * 6
EXPECTED = {
    "adjacency_lists": [
        *[
            ("a", 0, [2, 10], 2),
            ("a", 2, [0, 2], 2),
            ("a", 3, [], 0),
            ("a", 10, [0], 1),
        ],
        *[("b", 0, [5], 1), ("b", 5, [0], 1)],
    ],
    "impute_year": [
        *[("a", 0, 2005.0, False), ("a", 2, 2006.5, True), ("a", 3, 2008.0, False)],
        *[("a", 10, 2006.5, True), ("b", 0, 0.0, True), ("b", 5, 0.0, True)],
    ],
    "distinct_candidates": [("a", 0, 2, 3, 2), ("a", 2, 0, 5, 1), ("b", 0, 2, 4, 1)],
    "enrich_pairs": [
        (7, "a", 0, 2, True, 2006.5, *FIRST, *SECOND),
        (3, "a", 0, 2, None, 2006.5, *FIRST, *SECOND),
        (5, "a", 2, 0, False, 2006.5, *SECOND, *FIRST),
        (4, "b", 0, 2, None, None, *UNKNOWN, *UNKNOWN),
    ],
    "relabel_nodes": [("a", 9, "z", 0), ("a", 4, "y", 1), ("a", 6, "x", 2)],
    "simplify_edges": [("a", 0, 1), ("a", 2, 2)],
    "read_nodelist": [("a", 1, 2, *[2] * 7), ("a", 7, 3, *[3] * 7)],
    "validate_graph_files": [("a", 4, 3, 1, 1, 1, 1, 2, False)],
    "union_run_logs": [(0, "a,b", 1.5, "spark"), (4, None, None, "spark")]
    + [(0, "a", 20.0, "py")] * 2,
    "write_run_log": [("py", 0, "a", 1.5), ("py", 1, "a", 86_400_000.001)],
}


@pytest.fixture(scope="module")
def results(pool, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("tiny"), TABLES)
    return {
        name: pool.submit(lambda q: rows(q(spark, data_dir)), QUERIES[name])
        for name in EXPECTED
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("2025-03-03 10:00:00Z", "2025-03-03 10:00:00.000001Z", 0.001),
        ("2025-03-03 10:00:01Z", "2025-03-03 10:00:00.75Z", -250.0),
        ("1969-12-31 23:59:59.9995Z", "1970-01-01 00:00:00.0005Z", 1.0),
        (
            "2025-03-30 01:30:00 Europe/Berlin",
            "2025-03-30 03:30:00 Europe/Berlin",
            3_600_000.0,
        ),
        (None, "2025-03-03 10:00:00Z", None),
    ],
)
def test_elapsed_ms_is_exact_across_epoch_and_dst_boundaries(
    spark, start, end, expected
):
    timestamps = (F.lit(text).cast("timestamp") for text in (start, end))
    assert spark.range(1).select(elapsed_ms(*timestamps)).first()[0] == expected
