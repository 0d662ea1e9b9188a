"""Small synthetic input tables with edge cases and deliberately malformed records."""

import random
from datetime import datetime, timedelta, timezone
from functools import cache
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from kithlink.schema import INPUT_TABLES
from tests.mat_builder import build_network_file

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 3, 22, tzinfo=timezone.utc)
HUBS = "Hubs, A+M=100%25"
CHAIN = "chain"
SPARSE_IDS = "Sør 学院"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def write_table(path, name, rows):
    fields = [field.split() for field in INPUT_TABLES[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(output_dir, rows_by_table):
    for name in INPUT_TABLES:
        write_table(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


@cache
def tables():
    rng = random.Random(7)
    graphs = _generate_graphs(rng)
    ids = {
        name: sorted({node for edge in edges for node in edge})
        for name, edges in graphs.items()
    }
    pajek_lines, nodelist_lines = _generate_text_files(rng, graphs)
    return {
        "matrix_entries": _cells(rng, graphs),
        "attribute_rows": _generate_attribute_rows(rng, ids),
        "candidate_pairs": _generate_candidate_pairs(rng, graphs, ids),
        "edge_changes": _generate_edge_changes(rng, graphs, ids),
        "mat_files": _generate_mat_files(rng, graphs),
        "pajek_lines": pajek_lines,
        "nodelist_lines": nodelist_lines,
        "timing_files": _generate_timing_files(),
        "run_log": _generate_run_log(rng, list(graphs)),
        "run_events": _generate_run_events(rng),
    }


def _generate_graphs(rng):
    def sample_edges(ids, n_edges):
        return [tuple(rng.sample(ids, 2)) for _ in range(n_edges)]

    # Six hubs with overlapping neighborhoods. Their neighbors have few or no other edges.
    hub_edges = [
        (hub, n) for hub in range(50, 56) for n in range(110) if rng.random() < 0.45
    ]
    sparse_ids = [rng.randrange(-(2**61), 2**61) for _ in range(40)]
    return {
        HUBS: hub_edges
        + [(50, n) for n in range(110, 140)]
        + sample_edges(range(110), 90),
        CHAIN: [
            *pairwise(rng.sample(range(14), 14)),
            *combinations(range(20, 24), 2),
            (30, 31),
        ],
        SPARSE_IDS: sample_edges(sparse_ids, 130),
        "Chain": [(0, 1), (5, 6), (9, 9)],
        "complete": list(combinations(range(15), 2)),
        "007": list(combinations(range(21), 2))[1:],
        "": sample_edges(range(0, 60, 2), 140),
        "only a loop": [(3, 3)],
    }


def _cells(rng, graphs):
    weights = [1.0] * 8 + [None, 0.0, 0.5, -2.0, 3.25, NAN, INF]
    cells = []
    for network, edges in graphs.items():
        for a, b in edges:
            coords = rng.choice(
                [[(a, b), (b, a)], [(a, b), (b, a)], [(b, a)], [(a, b), (a, b)]]
            )
            cells += [(network, *cell, rng.choice(weights)) for cell in coords]
    return cells + [cells[0]] * 700


def _generate_attributes(rng):
    year = rng.choice([0, 0, 2005, 2006, 2007, 1900])
    return [
        *(rng.randrange(limit) for limit in (3, 3, 5, 2, 4)),
        year,
        rng.randrange(-1, 9),
    ]


def _generate_attribute_rows(rng, ids):
    years = [2005, 0, 2007, 2006]
    rows = [("no edges", n, [1, 1, 1, 0, 2, year, 4]) for n, year in enumerate(years)]
    rows += [("Chain", n, [1, 2, 3, 4, 0, 0, 6]) for n in (0, 1, 9)]
    rows += [(CHAIN, 3, [1, 1, 1, 1, 1, 2000, 1]), (CHAIN, 8, [1, 1, 1, 1, 1, 2030, 1])]
    for network in (HUBS, SPARSE_IDS, "", "007"):
        isolated = [] if network == "007" else [900, 901, 902]
        for node in ids[network] + isolated:
            valid = _generate_attributes(rng)
            malformed = [None, [], valid[:6], [*valid, 1], [*valid[:4], None, None, 3]]
            attrs = rng.choice(malformed) if rng.random() < 0.15 else valid
            rows += [(network, node, attrs)] * rng.choice([0, 1, 1, 1, 1, 1, 1, 3])
    return rows


def _sample_pair(rng, graphs, ids):
    network = rng.choice([HUBS, HUBS, CHAIN, *graphs, "unheard of"])
    if network in graphs and rng.random() < 0.3:
        return network, *rng.choice(graphs[network])
    return network, *rng.choices([*ids.get(network, [1, 2]), 900, 7777], k=2)


def _generate_candidate_pairs(rng, graphs, ids):
    pairs = [_sample_pair(rng, graphs, ids) for _ in range(500)]
    pairs += [(HUBS, 50, 51), (HUBS, 51, 50)] * 200
    return [
        (i, *pair, rng.choice([True, False, None])) for i, pair in enumerate(pairs, 1)
    ]


def _generate_edge_changes(rng, graphs, ids):
    pairs = [_sample_pair(rng, graphs, ids) for _ in range(120)]
    changes = []
    for change_id in range(300):
        network, *endpoints = rng.choice(
            [pair for pair in pairs if pair[0] != SPARSE_IDS]
        )
        rng.shuffle(endpoints)
        endpoints[0] = None if rng.random() < 0.03 else endpoints[0]
        op = rng.choice(["add"] * 8 + ["remove"] * 5 + ["ADD", "block", None])
        changed_at = START + timedelta(hours=6 * rng.randrange(12))
        delay = timedelta(
            hours=rng.choice([0, 1, 1, 100]), microseconds=rng.randrange(2)
        )
        change = (change_id, network, *endpoints, op, changed_at, changed_at + delay)
        changes += [change] * rng.choice([1, 1, 1, 2])
    return changes


def _generate_mat_files(rng, graphs):
    def build_content(network, n_nodes, n_attribute_rows):
        attributes = [_generate_attributes(rng) for _ in range(n_attribute_rows)]
        return build_network_file(
            n_nodes, dict.fromkeys(graphs[network], 1.0), attributes
        )

    files = {
        f"corpus/a/{HUBS}.mat": build_content(CHAIN, 40, 40),
        f"corpus/b/{HUBS}.v2.mat": build_content(HUBS, 145, 120),
        f"corpus/c/{HUBS}.mat": build_content(CHAIN, 40, 40)[:-9],
        "corpus/a/.mat": build_content("", 60, 60),
        "corpus/a/emptied.mat": build_content(CHAIN, 32, 32),
        "corpus/b/emptied.mat": build_network_file(0, {}, []),
        "corpus/a/complete.mat": build_content("complete", 15, 15),
        "corpus/a/schools.mat": None,
    }
    return [(path, START, data) for path, data in files.items()]


def _generate_text_files(rng, graphs):
    noise = [
        None,
        "",
        " \t\r",
        "% note",
        ' "% quoted',
        "7",
        "x 1",
        "1.5 2",
        "1 " + "9" * 19,
        "٣ ٤",
    ]
    pajek = {"no nodelist": ["1 2", "*Vertices many", '4 "unclosed label']}
    nodelists = {}
    nodelists["no net file"] = ["", "0\t1\t1\t1\t1\t1\t1\t1"]
    for name, source in (("Upper Quorlith2", HUBS), ("", ""), ("complete", "complete")):
        ids = list({node + 1 for edge in graphs[source] for node in edge})
        ids = sorted(ids) if name == "complete" else rng.sample(ids, len(ids))
        templates = [
            "{0} {0} 0.0 0.0 ellipse",
            '  {0}\t"Hall {0}" box',
            "{0} m{0}\r",
            '00{0} ""',
        ]
        vertices = [rng.choice(templates).format(vertex_id) for vertex_id in ids]
        weights = ["", " 2.5", "\t-1e2 c", " heavy", " .5\r", " 1.0", " NaN"]
        edges = [f"{a + 1} {b + 1}{rng.choice(weights)}" for a, b in graphs[source]]
        pajek[name] = [
            *("*Network x", f"*VERTICES {len(ids)}", *vertices[:-2], *noise),
            *(
                f"{ids[0]} again",
                "*Arcs\r",
                *edges[:70],
                *noise,
                "1 9999",
                "*Partition",
                "1 2",
            ),
            *("\t*edges", *edges[60:], "*vertices 2", *vertices[-2:]),
        ]
        nodelist_ids = [*range(3, len(ids) + 2), 5, 5, -1]
        valid = [
            "\t".join(map(str, [node, *_generate_attributes(rng)]))
            for node in nodelist_ids
        ]
        invalid = [
            None,
            " ",
            "1\t2",
            valid[0] + "\t",
            valid[1].replace("\t", " "),
            valid[2] + "\tNA",
        ]
        nodelists[name] = [
            *valid[:8],
            *invalid,
            valid[8] + "\t5\r",
            *valid[9:],
            "\r",
            valid[0],
            "x",
        ]

    def to_line_rows(files):
        rows = [
            (name, 3 * i - 7, text)
            for name in files
            for i, text in enumerate(files[name])
        ]
        return rng.sample(rows + rows[::9], len(rows + rows[::9]))

    return to_line_rows(pajek), to_line_rows(nodelists)


def _generate_timing_files():
    lines = ['0,"Low, ""Old"" Town",12.5', "1, padded ,-3", "2,,1e3", "3,x,", "4,x"]
    lines += ["5,", "", '6,"",7']
    invalid = [
        ",network,time",
        "7",
        "8,x,fast",
        "9,x,1,2",
        "-1,x,1",
        "10,x, 1",
        '11,"open,1',
    ]
    return [
        ("logs/1/results.csv", "\n".join([",network,time", *lines, *invalid])),
        ("logs/2/results.csv", "\r\n".join(["0,first line,99", *lines, ""])),
        ("results.csv", ",network,time"),
        ("logs/1/results-old.csv", None),
        ("logs/2/results-old.csv", ""),
        ("logs/3/Results.csv", ",network,time\n0,x,1\n"),
    ]


def _generate_run_log(rng, networks):
    names = [*networks, None, "chain ", "unheard of"]
    times = [
        None,
        NAN,
        -INF,
        0.0,
        -5.0,
        900.0,
        *[float(rng.randrange(100)) for _ in range(40)],
    ]
    runs = [
        (i % 50, rng.choice(names), rng.choice(times), rng.choice(["spark", "py"]))
        for i in range(400)
    ]
    return runs + [(0, CHAIN, 42.0, "constant")] * 150 + [(1, None, NAN, "untimed")]


def _generate_run_events(rng):
    events, names = [], [HUBS, ' "quoted" ', ""]
    for _ in range(400):
        run = (rng.randrange(25), rng.choice(names), rng.choice(["spark", "py"]))
        event_ts = START + timedelta(
            minutes=20 * rng.randrange(30), microseconds=rng.randrange(2)
        )
        phase = rng.choice(["start", "start", "finish", "finish", "Start"])
        events.append(
            (*run, phase, event_ts, event_ts + timedelta(days=rng.randrange(3)))
        )
    # Each run finishes alone in its hourly window and moves out of it if its start arrives late.
    for run_id in range(100, 112):
        for phase, event_ts in (
            ("start", START),
            ("finish", START + timedelta(hours=run_id)),
        ):
            events.append((run_id, CHAIN, "py", phase, event_ts, event_ts))
    return events + events[:20]
