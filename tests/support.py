"""Helpers for comparing results."""

import datetime
import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest


def rows(df):
    """Collect a DataFrame's rows as tuples in a canonical order."""
    return _sort_rows(tuple(row) for row in df.collect())


def assert_rows(actual, expected):
    """Assert that the rows match in any order, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def arrow_to_rows(table):
    return [tuple(map(_strip_timezone, row.values())) for row in table.to_pylist()]


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def build_neighbor_sets(tables):
    """Build each node's neighbor set, per network, from the rows of the decoded tables."""
    networks = defaultdict(dict)
    for network, node, _ in tables["attribute_rows"]:
        networks[network].setdefault(node, set())
    for network, src, dst, _ in tables["matrix_entries"]:
        networks[network].setdefault(src, set()).update({dst} - {src})
        networks[network].setdefault(dst, set()).update({src} - {dst})
    return dict(networks)


def compute_distances(neighbors, start):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            n for node in frontier for n in neighbors[node]
        } - distances.keys(), hops + 1
    return distances


def compute_auc(scored):
    """Compute the AUC of (score, label) pairs by comparing every positive with every negative."""
    positives = [score for score, label in scored if label is True]
    negatives = [score for score, label in scored if label is False]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def _sort_rows(tuples):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        return non_floats, [
            (1, 0) if math.isnan(value) else (0, value) for value in floats
        ]

    return sorted(map(tuple, tuples), key=sort_key)


def _approx_if_float(value):
    is_float = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True) if is_float else value


def _strip_timezone(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value
