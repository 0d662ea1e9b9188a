"""Estimates the friendship odds ratio of each shared attribute, controlling for the others."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.functions.features import unknown_to_null
from kithlink.operators.graph import Graph
from kithlink.operators.mixing import match_patterns
from kithlink.schema import ATTRIBUTES, NODE_KEY

# Pickle the fitting code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = (
    "network string, term string, n_pairs bigint, n_edges bigint, odds_factor double"
)


def friendship_odds(graph: Graph) -> DataFrame:
    """Fit a ridge logistic regression on each network's node pairs and return one row per term.

    Pairs with the same attribute match pattern are aggregated into one weighted observation, so
    each fit uses at most 128 rows of counts regardless of network size.
    """
    nodes = graph.nodes.select(
        *NODE_KEY, *(unknown_to_null(F.col(name)).alias(name) for name in ATTRIBUTES)
    )
    patterns = match_patterns(nodes, graph.edges)
    return patterns.groupBy("network").applyInArrow(
        lambda counts: _fit(counts), _RESULT_SCHEMA
    )


def _fit(patterns: pa.Table) -> pa.Table:
    terms = [
        np.ones(len(patterns), np.int64),
        *(patterns[name].to_numpy() for name in ATTRIBUTES),
    ]
    design = np.column_stack(terms)
    n_pairs = patterns["n_pairs"].to_numpy()
    n_edges = patterns["n_edges"].to_numpy()

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            n_pairs @ np.logaddexp(0, log_odds)
            - n_edges @ log_odds
            + weights @ weights / 2
        )

    weights = np.zeros(len(terms))
    step = np.ones(len(terms))
    while np.abs(step).max() > 1e-8:
        p = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (n_pairs * p * (1 - p)) @ design + np.eye(len(terms))
        step = np.linalg.solve(hessian, (n_edges - n_pairs * p) @ design - weights)
        while np.abs(step).max() > 0.01 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return pa.table(
        {
            "network": [patterns["network"][0].as_py()] * len(terms),
            "term": ["intercept", *ATTRIBUTES],
            "n_pairs": n_pairs @ design,
            "n_edges": n_edges @ design,
            "odds_factor": np.exp(weights),
        }
    )
