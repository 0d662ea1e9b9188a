"""Brute-force Python reference implementations of the queries, run on the edge-case tables.

Each function in ``EXPECTED`` is named after its query. Nothing here uses the library or its SQL.
"""

import hashlib
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import combinations

import numpy as np

from tests import awkward
from tests.support import compute_auc, compute_distances, build_neighbor_sets

TABLES = awkward.tables()
NETWORKS = build_neighbor_sets(TABLES)
ATTRIBUTE_NAMES = (
    "student_fac",
    "gender",
    "major_index",
    "second_major",
    "dorm",
    "year",
    "high_school",
)
ATTRIBUTE_VALUES = {
    (network, node, name): value or 0
    for network, node, attrs in TABLES["attribute_rows"]
    if attrs and len(attrs) == 7
    for name, value in zip(ATTRIBUTE_NAMES, attrs)
}
EDGES_AND_LOOPS = {(n, min(a, b), max(a, b)) for n, a, b, _ in TABLES["matrix_entries"]}
EDGES = {(network, a, b) for network, a, b in EDGES_AND_LOOPS if a != b}
PAIRS = [row for row in TABLES["candidate_pairs"] if row[2] != row[3]]
CHANGES = sorted(
    {
        c
        for c in TABLES["edge_changes"]
        if c[4] in ("add", "remove") and c[2] not in (None, c[3])
    },
    key=lambda change: (change[5], change[0]),
)
RUNS = [
    run for run in TABLES["run_log"] if run[2] is not None and math.isfinite(run[2])
]
EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, item in pairs:
        groups[key].append(item)
    return groups.items()


def get_neighbors(network, node):
    return NETWORKS.get(network, {}).get(node, set())


def value(network, node, name):
    return ATTRIBUTE_VALUES.get((network, node, name), 0)


def get_edge_key(change):
    return change[1], *sorted(change[2:4])


def strip_timezone(timestamp):
    return timestamp and timestamp.replace(tzinfo=None)


@cache
def mean_year(network):
    years = [
        v
        for (n, _, name), v in ATTRIBUTE_VALUES.items()
        if (n, name) == (network, "year") and v
    ]
    return statistics.fmean(years or [0])


def features(network, a, b):
    """Return the nine attribute features of a node pair in training set column order."""
    values = {
        name: sorted(value(network, node, name) for node in (a, b))
        for name in ATTRIBUTE_NAMES
    }
    same = {name: int(0 != low == high) for name, (low, high) in values.items()}
    x, y = (year or mean_year(network) for year in values["year"])
    codes = *values["high_school"], *values["major_index"]
    return (
        same["dorm"],
        int(x == y),
        int(abs(x - y)),
        *codes,
        same["student_fac"],
        same["gender"],
    )


def compute_overlap_features(s, d):
    return len(s & d), len(s & d) / (len(s | d) or 1), len(s) * len(d)


def get_top_non_neighbors(graph, node):
    n_common = Counter(
        other for neighbor in graph.get(node, ()) for other in graph[neighbor]
    )
    candidates = n_common.keys() - graph.get(node, set()) - {node}
    return [
        (other, n_common[other])
        for other in sorted(candidates, key=lambda n: (-n_common[n], n))[:10]
    ]


def apply_edge_changes(changes):
    edges = set(EDGES)
    for change in changes:
        (edges.add if change[4] == "add" else edges.discard)(get_edge_key(change))
    return edges


def get_neighbors_from_edges(edges, network, node):
    return {a + b - node for name, a, b in edges if name == network and node in (a, b)}


@expected
def topology_features():
    for pair_id, network, a, b, _ in PAIRS:
        s, d = get_neighbors(network, a) - {b}, get_neighbors(network, b) - {a}
        degrees = [len(get_neighbors(network, node)) for node in s & d]
        sums = math.fsum(1 / math.log(n) for n in degrees), math.fsum(
            1 / n for n in degrees
        )
        yield pair_id, len(s), len(d), *compute_overlap_features(s, d)[:2], *sums, len(
            s
        ) * len(d)


@expected
def katz_scores():
    for pair_id, network, a, b, _ in PAIRS:
        frontier, walk_counts = [a], []
        for _ in range(3):
            frontier = [
                neighbor
                for node in frontier
                for neighbor in get_neighbors(network, node)
            ]
            walk_counts.append(frontier.count(b))
        yield pair_id, *walk_counts, sum(
            0.05**length * n for length, n in enumerate(walk_counts, 1)
        )


@expected
def pair_distance():
    for pair_id, network, a, b, _ in TABLES["candidate_pairs"]:
        hops = compute_distances(defaultdict(set, NETWORKS.get(network, {})), a).get(
            b, math.inf
        )
        yield pair_id, hops if hops <= 4 else None


@expected
def score_auc():
    names = "is_dorm is_year is_faculty is_gender common_neighbors jaccard preferential_attachment"
    labeled_scores = defaultdict(list)
    for _, network, a, b, label in PAIRS:
        attr_features = features(network, a, b)
        overlap = compute_overlap_features(
            get_neighbors(network, a) - {b}, get_neighbors(network, b) - {a}
        )
        scores = *attr_features[:2], *attr_features[7:], *overlap
        for name, score in zip(names.split(), scores):
            labeled_scores[name].append((score, label))
    for name, rows in labeled_scores.items():
        pos, neg = (
            [score for score, label in rows if label is target]
            for target in (True, False)
        )
        yield name, len(pos), len(neg), *map(statistics.fmean, (pos, neg)), compute_auc(
            rows
        )


@expected
def node_clustering():
    for network, graph in NETWORKS.items():
        for node, neighbors in graph.items():
            closed = [b in graph[a] for a, b in combinations(neighbors, 2)]
            yield network, node, len(neighbors), sum(closed), sum(closed) / (
                len(closed) or 1
            )


@expected
def similar_neighborhoods():
    for network, graph in NETWORKS.items():
        for a, b in combinations(
            sorted(node for node in graph if len(graph[node]) >= 3), 2
        ):
            if (jaccard := compute_overlap_features(graph[a], graph[b])[1]) >= 0.5:
                yield network, a, b, jaccard, b in graph[a]


@expected
def friend_suggestions():
    for network, graph in NETWORKS.items():
        for node in graph:
            for rank, suggestion in enumerate(get_top_non_neighbors(graph, node), 1):
                yield network, node, rank, *suggestion


@expected
def cold_start_suggestions():
    def count_matches(network, a, b):
        names = ("dorm", "year", "major_index", "high_school")
        return sum(
            0 != value(network, a, name) == value(network, b, name) for name in names
        )

    for network, graph in NETWORKS.items():
        for node in (node for node in graph if not graph[node]):
            ranked = sorted(
                (-count_matches(network, node, n), -len(graph[n]), n) for n in graph
            )
            suggestions = [row for row in ranked if row[0] and row[2] != node][:10]
            for rank, (matches, degree, other) in enumerate(suggestions, 1):
                yield network, node, rank, other, -matches, -degree


@expected
def backtest_suggestions():
    new_edges = {
        get_edge_key(change) for change in CHANGES if change[4] == "add"
    } - EDGES
    for network, edges in group_by_key(
        (network, endpoints) for network, *endpoints in new_edges
    ):
        graph = NETWORKS.get(network, {})
        n_closures = sum(
            bool(get_neighbors(network, a) & get_neighbors(network, b))
            for a, b in edges
        )
        hits = sum(
            b in dict(get_top_non_neighbors(graph, a))
            or a in dict(get_top_non_neighbors(graph, b))
            for a, b in edges
        )
        yield network, len(edges), n_closures, hits, hits / len(edges)


@expected
def rooted_pagerank():
    for network, graph in NETWORKS.items():
        root = min(graph, key=lambda node: (-len(graph[node]), node))
        scores = {root: 1.0}
        for _ in range(20):
            prev_scores = scores
            scores = Counter({root: 0.15})
            for node, score in prev_scores.items():
                scores.update(
                    {other: 0.85 * score / len(graph[node]) for other in graph[node]}
                )
        for node, score in scores.items() if graph[root] else ():
            yield network, node, root, score, node not in {root, *graph[root]}


def compute_link_rates(key_fn):
    pairs = (
        (n, *pair) for n in NETWORKS for pair in combinations(sorted(NETWORKS[n]), 2)
    )
    for (network, key), linked in group_by_key(
        ((p[0], key_fn(*p)), p in EDGES) for p in pairs
    ):
        yield network, *key, len(linked), sum(linked), sum(linked) / len(linked)


@expected
def feature_link_rates():
    return compute_link_rates(lambda *pair: features(*pair)[:2] + features(*pair)[7:])


@expected
def year_mixing():
    rates = compute_link_rates(
        lambda n, *nodes: tuple(sorted(value(n, node, "year") for node in nodes))
    )
    return (row for row in rates if row[1])


@expected
def attribute_homophily():
    attr_pairs = (
        ((n, k), (value(n, a, k), value(n, b, k)))
        for n, a, b in EDGES
        for k in ATTRIBUTE_NAMES
    )
    for key, pairs in group_by_key(
        (key, pair) for key, pair in attr_pairs if all(pair)
    ):
        counts, n_same = Counter(sum(pairs, ())), sum(a == b for a, b in pairs)
        baseline = sum((n / 2 / len(pairs)) ** 2 for n in counts.values())
        homophily = (
            (n_same / len(pairs) - baseline) / (1 - baseline)
            if len(counts) > 1
            else None
        )
        yield *key, len(pairs), n_same, baseline, homophily


@expected
def high_school_ties():
    school_pairs = [
        (n, value(n, a, "high_school"), value(n, b, "high_school")) for n, a, b in EDGES
    ]
    ties = group_by_key(
        (pair, n)
        for n, a, b in school_pairs
        if 0 != a != b != 0
        for pair in ((a, b), (b, a))
    )
    for school, partners in group_by_key(
        (a, (-len(ns), b, len(set(ns)))) for (a, b), ns in ties
    ):
        for rank, (n_edges, other, n_networks) in enumerate(sorted(partners)[:5], 1):
            yield school, rank, other, -n_edges, n_networks


@expected
def neighbor_vote():
    for network, graph in NETWORKS.items():
        for node, neighbors in graph.items():
            for name in ("major_index", "dorm", "year", "high_school"):
                votes = sorted(
                    filter(None, (value(network, other, name) for other in neighbors))
                )
                if votes and not value(network, node, name):
                    yield network, node, name, *Counter(votes).most_common(1)[0], len(
                        votes
                    )


@expected
def audit_matrix():
    attribute_keys = {row[:2] for row in TABLES["attribute_rows"]}
    for network, rows in group_by_key(
        (row[0], row[1:]) for row in TABLES["matrix_entries"]
    ):
        cells = {(a, b) for a, b, _ in rows}
        cleaned = (
            (frozenset(e), 1 if w is None or not math.isfinite(w) else w)
            for *e, w in rows
        )
        conflicts = sum(len(set(weights)) > 1 for _, weights in group_by_key(cleaned))
        violations = sum((b, a) not in cells for a, b in cells), conflicts
        n_missing_attrs = len(
            {(network, node) for cell in cells for node in cell} - attribute_keys
        )
        n_loops = sum(a == b for a, b in cells)
        yield network, len(rows), len(
            cells
        ), n_loops, *violations, n_missing_attrs, not any(violations)


@expected
def attribute_coverage():
    for network, graph in NETWORKS.items():
        for name in ATTRIBUTE_NAMES:
            known = sorted(filter(None, (value(network, node, name) for node in graph)))
            most_common = Counter(known).most_common(1)[0] if known else (None, 0)
            stats = len(graph), len(known), len(known) / len(graph), len(set(known))
            yield network, name, *stats, *most_common


@expected
def degree_distribution():
    for network, graph in NETWORKS.items():
        degrees = [len(neighbors) for neighbors in graph.values()]
        for degree, n in Counter(degrees).items():
            yield network, degree, n, sum(other >= degree for other in degrees) / len(
                degrees
            )


@expected
def run_time_summary():
    for variant, runs in group_by_key((run[3], run) for run in RUNS):
        times = [run[2] for run in runs]
        network_times = [
            (ms, network) for _, network, ms, _ in runs if network is not None
        ]
        extremes = (
            min(network_times)[1],
            min((-ms, network) for ms, network in network_times)[1],
        )
        quantiles = np.quantile(times, [0.5, 0.95]).tolist()
        yield variant, len(times), sum(times), statistics.fmean(
            times
        ), *quantiles, *extremes


@expected
def variant_speedup():
    eligible_runs = (
        run for run in RUNS if run[1] is not None and run[3] in ("spark", "py")
    )
    for network, runs in group_by_key((run[1], run) for run in eligible_runs):
        times = [
            [run[2] for run in runs if run[3] == variant] for variant in ("spark", "py")
        ]
        spark_mean, py_mean = (
            statistics.fmean(samples) if samples else None for samples in times
        )
        speedup = (
            py_mean / spark_mean if min(spark_mean or 0, py_mean or 0) > 0 else None
        )
        yield network, *map(len, times), spark_mean, py_mean, speedup


@expected
def time_against_size():
    sizes = Counter(edge[0] for edge in EDGES_AND_LOOPS)
    for variant, points in group_by_key(
        (v, (sizes[n], ms)) for _, n, ms, v in RUNS if sizes[n]
    ):
        x, y = zip(*points)
        coefficients = (
            statistics.linear_regression(x, y) if len(set(x)) > 1 else (None, None)
        )
        r_squared = (
            statistics.correlation(x, y) ** 2 if len(set(x)) > 1 < len(set(y)) else None
        )
        yield variant, len(points), *coefficients, r_squared


@expected
def time_density():
    grid = np.linspace(
        min(run[2] for run in RUNS), max(run[2] for run in RUNS), 200
    ).tolist()
    for variant, times in group_by_key((run[3], run[2]) for run in RUNS):
        bandwidth = statistics.stdev(times) * len(times) ** -0.2
        for point_no, x in enumerate(grid if bandwidth else []):
            density = statistics.fmean(
                map(statistics.NormalDist(x, bandwidth).pdf, times)
            )
            yield variant, point_no, x, bandwidth, density


@expected
def stream_node_degrees():
    final_edges = apply_edge_changes(CHANGES)
    for network, node in {
        (change[1], endpoint) for change in CHANGES for endpoint in change[2:4]
    }:
        yield network, node, len(get_neighbors(network, node)), len(
            get_neighbors_from_edges(final_edges, network, node)
        )


@expected
def stream_link_features():
    for change in (change for change in CHANGES if change[4] == "add"):
        network, a, b = get_edge_key(change)
        yield change[0], network, a + 1, b + 1, *features(network, a, b), True


@expected
def stream_daily_changes():
    for key, changes in group_by_key(
        ((change[1], change[5].date()), change) for change in CHANGES
    ):
        ops = Counter(change[4] for change in changes)
        n_late = sum(change[6] - change[5] > timedelta(hours=1) for change in changes)
        yield *key, ops["add"], ops["remove"], n_late, len(
            {node for c in changes for node in c[2:4]}
        )


@expected
def stream_run_times():
    windows = defaultdict(list)
    for run, events in group_by_key(
        (e[:3], e[3:5]) for e in TABLES["run_events"] if e[3] != "Start"
    ):
        start = min(
            (event_ts for phase, event_ts in events if phase == "start"), default=None
        )
        finish = max(
            (event_ts for phase, event_ts in events if phase == "finish"), default=None
        )
        is_complete = start and finish and finish >= start
        outcome = (
            (finish - start) / timedelta(milliseconds=1)
            if is_complete
            else str(bool(finish))
        )
        windows[
            run[2], strip_timezone(start or finish).replace(minute=0, microsecond=0)
        ].append(outcome)
    for key, outcomes in windows.items():
        times = [ms for ms in outcomes if isinstance(ms, float)]
        counts = len(times), outcomes.count("False"), outcomes.count("True")
        yield *key, *counts, statistics.fmean(times) if times else None, max(
            times, default=None
        )


@expected
def friendship_history():
    history = defaultdict(list, {edge: [[None] * 4] for edge in EDGES_AND_LOOPS})
    for change in CHANGES:
        intervals, changed_at = history[get_edge_key(change)], strip_timezone(change[5])
        is_open = bool(intervals) and intervals[-1][1] is None
        if change[4] == "add" and not is_open:
            intervals.append([changed_at, None, change[0], None])
        if change[4] == "remove" and is_open:
            intervals[-1][1::2] = changed_at, change[0]
    return (
        (*edge, i, *interval)
        for edge, intervals in history.items()
        for i, interval in enumerate(intervals, 1)
    )


@expected
def point_in_time_features():
    for change_id, network, a, b, op, changed_at, _ in CHANGES:
        if op == "add":
            edges = apply_edge_changes(
                change for change in CHANGES if change[5] < changed_at
            )
            s, d = (get_neighbors_from_edges(edges, network, node) for node in (a, b))
            metrics = (
                len(s - {b}),
                len(d - {a}),
                *compute_overlap_features(s - {b}, d - {a})[:2],
            )
            yield change_id, network, b in s, *metrics


@expected
def adjacency_lists():
    for network, graph in NETWORKS.items():
        for node, neighbors in graph.items():
            adjacency_list = sorted(
                neighbors
                | ({node} if (network, node, node) in EDGES_AND_LOOPS else set())
            )
            yield network, node, adjacency_list, len(adjacency_list)


@expected
def impute_year():
    for network, graph in NETWORKS.items():
        for node in graph:
            year = value(network, node, "year")
            yield network, node, float(year or mean_year(network)), year == 0


@expected
def distinct_candidates():
    for pair, ids in group_by_key(
        (row[1:4], row[0]) for row in TABLES["candidate_pairs"]
    ):
        yield *pair, min(ids), len(ids)


@expected
def draw_candidates():
    for network, n_edges in Counter(edge[0] for edge in EDGES_AND_LOOPS).items():
        for draw in range(n_edges // 100):
            keys = (f"21:{endpoint}:{network}:{draw}".encode() for endpoint in "xy")
            x, y = (int(hashlib.md5(key).hexdigest()[:15], 16) for key in keys)
            positions = list(range(len(NETWORKS[network])))
            src = positions.pop(x % len(positions))
            yield network, draw, src, positions[y % len(positions)]


@expected
def union_run_logs():
    # Manually parsed values of the valid lines shared by two of the log files.
    valid_runs = [
        (0, 'Low, "Old" Town', 12.5),
        (1, " padded ", -3.0),
        (2, None, 1000.0),
    ]
    valid_runs += [(3, "x", None), (4, "x", None), (5, None, None), (6, None, 7.0)]
    return [(*run, "spark") for run in valid_runs] * 2 + TABLES["run_log"]


@expected
def write_run_log():
    completed_runs = []
    for (run_id, network, variant), events in group_by_key(
        (e[:3], e) for e in TABLES["run_events"]
    ):
        start, finish = (
            [e[4] for e in events if e[3] == phase] for phase in ("start", "finish")
        )
        if start and finish and min(start) <= max(finish):
            time_ms = (max(finish) - min(start)) / timedelta(milliseconds=1)
            completed_runs.append((variant, (max(finish), run_id, network, time_ms)))
    for variant, runs in group_by_key(completed_runs):
        yield from ((variant, idx, *run[2:]) for idx, run in enumerate(sorted(runs)))
