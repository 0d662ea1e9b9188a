"""Text quality classifier: an SVM with naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented by binary token unigram and bigram features. Each feature is scaled by its
log-count ratio between good and bad text, computed over all labelled rows. A linear model with
hinge loss is fitted to these vectors by dual coordinate descent (Hsieh et al. 2008).
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kithlink.llm.batches import (
    ngram_hashes,
    iter_batch_slices,
    sorted_distinct,
    make_text_udf,
    word_hashes,
)
from kithlink.llm.documents import count_labels, sample_by_label
from kithlink.llm.logistic import SparseFeature, fit_logistic_regression, sigmoid

log = logging.getLogger(__name__)

_BITS = 20
_N_FEATURES = 1 << _BITS
_N_FOLDS = 3
_MAX_PASSES = 200
# Matches words, punctuation runs and newlines. Case is preserved, as all caps signals low quality.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+|\n")


def ngram_features(text: str) -> np.ndarray:
    """Return sorted unigram and bigram feature indices. Consecutive repeats map to one sentinel."""
    tokens = word_hashes(_TOKEN.findall(text.encode()))
    tokens[1:][tokens[1:] == tokens[:-1]] = 0
    ngrams = np.concatenate([tokens, ngram_hashes(tokens, 2)])
    return sorted_distinct((ngrams >> np.uint64(64 - _BITS)).astype(np.int32))


@dataclass(frozen=True)
class QualityModel:
    """Models the log-odds of label 1 as ``bias`` plus ``weights`` dot L2-normalised ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null and blank texts score 0.

        Rows are scored independently, so ties and duplicates need no special handling, and empty
        input produces empty output.
        """
        return make_text_udf(lambda: self._scores, "double")(text)

    def _scores(self, texts: list[str | None]) -> pa.Array:
        log_odds = np.full(len(texts), -np.inf)
        for i, text in enumerate(texts):
            if text and not text.isspace():
                features = ngram_features(text)
                log_odds[i] = (
                    self.weights[features] @ _l2_normalise(self.ratios[features])
                    + self.bias
                )
        return pa.array(sigmoid(log_odds).round(6))


class _Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    sign: int


def fit_quality_model(
    examples: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 32 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a model on rows of ``text`` and a 0/1 ``label``. ``cost`` is the SVM penalty parameter C.

    Log-count ratios are computed over all rows. The SVM is fitted on a sample limited to
    ``rows_per_label`` distinct texts and ``bytes_per_label`` bytes per label, and scores are
    calibrated on its out-of-fold margins. If either class is missing, every non-blank text gets the
    smoothed prior of label 1.
    """
    examples = examples.filter("text is not null and label in (0, 1)")
    examples = examples.selectExpr("make_valid_utf8(text) as text", "label")
    label_counts = count_labels(examples)
    sample = sample_by_label(examples, label_counts, rows_per_label, bytes_per_label)
    packed = make_text_udf(lambda: _packed_features, "binary")("text").alias("features")
    table = sample.select("label", "rank", packed).toArrow()
    table = table.sort_by([("rank", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy()
    if len(set(labels)) < 2:
        zeros = np.zeros(_N_FEATURES, np.float32)
        prior_odds = (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
        return QualityModel(zeros, zeros, float(np.log(prior_odds)))

    counts = _class_counts(examples)
    totals = counts.sum(axis=1, keepdims=True) + 1
    vectors = []
    for label, packed_row in zip(labels.tolist(), table["features"].to_pylist()):
        # Use leave-one-out counts so that training texts resemble unseen texts at scoring time.
        features = np.frombuffer(packed_row, np.int32)
        loo_counts = counts[:, features] - np.eye(2)[:, [label]]
        vectors.append(
            _Example(
                features, _l2_normalise(_log_ratios(loo_counts, totals)), 2 * label - 1
            )
        )

    margins = np.zeros(len(vectors))
    folds = table["rank"].to_numpy() % _N_FOLDS
    for fold in range(_N_FOLDS):
        weights, bias = _fit_linear_svm(
            [vectors[i] for i in np.flatnonzero(folds != fold)], cost
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = weights[vectors[i].features] @ vectors[i].values + bias
    margin_feature = SparseFeature(np.arange(len(margins)), margins, prior=3.0)
    offset, (scale,) = fit_logistic_regression(
        [margin_feature], labels, label_counts, ridge=0.05
    )
    weights, bias = _fit_linear_svm(vectors, cost)
    return QualityModel(
        _log_ratios(counts, totals),
        (scale * weights).astype(np.float32),
        offset + scale * bias,
    )


def _packed_features(texts: list[str]) -> pa.Array:
    return pa.array([ngram_features(text).tobytes() for text in texts], pa.binary())


def _class_counts(examples: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency per label, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((2, _N_FEATURES), np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                for text, label in zip(*batch[batch_slice].to_pydict().values()):
                    acc[label][ngram_features(text)] += 1
        seen = np.flatnonzero(acc.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "bad": acc[0, seen], "good": acc[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "feature long, bad long, good long"
    )
    features, *sums = (
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, _N_FEATURES))
    counts[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def _log_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute log-count ratios with add-one smoothing, scaled up to match the larger class."""
    bad, good = counts / totals + 1 / totals.min()
    return np.log(good / bad).astype(np.float32)


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def _fit_linear_svm(examples: list[_Example], cost: float) -> tuple[np.ndarray, float]:
    """Fit by dual coordinate descent, treating the bias as the weight of a constant feature 1."""
    weights = np.zeros(_N_FEATURES, np.float32)
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    all_indices = list(range(len(examples)))
    active = all_indices
    for _ in range(_MAX_PASSES):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(np.array(active, int)).tolist():
            features, values, sign = examples[i]
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            curvature = float(values @ values) + 1
            step = min(max(alphas[i] - gradient / curvature, 0.0), cost) - alphas[i]
            if step:
                alphas[i] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_violation = max(max_violation, abs(step) * curvature)
            if alphas[i] or gradient < 0.1:
                next_active.append(i)
        # Shrinking heuristic: skip examples far outside the margin until the active set converges.
        if max_violation < 0.02 and len(active) == len(all_indices):
            break
        active = all_indices if max_violation < 0.02 else next_active
    else:
        log.warning(
            "The support vectors have not converged after %d passes", _MAX_PASSES
        )
    return weights, bias
