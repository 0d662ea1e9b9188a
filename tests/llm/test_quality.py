import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlink.llm import quality
from tests.llm.corpus import generate_text, with_conflicting_columns

EXAMPLES_SCHEMA = "text string, label int"


def example(i):
    """Return a synthetic (text, label) pair; three in eight are degraded to low quality."""
    words = f"the {generate_text(i, 20 + i % 50)} of it.".split()
    degraded = {
        0: " | ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(words[1:2] * 40),
    }
    return degraded.get(i % 8, " ".join(words)), int(i % 8 not in degraded)


def score_texts(spark, model, texts):
    docs = with_conflicting_columns(spark.createDataFrame(zip(texts), "text string"))
    return [row[0] for row in docs.select(model.score(F.col("text"))).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(example, range(240)),
        *[example(3)] * 100,
        (None, 1),
        ("", 0),
        ("x", None),
    ]
    return quality.fit_quality_model(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), rows_per_label=80
    )


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1200)))
    assert [int(score >= 0.7) for score in score_texts(spark, model, texts)] == list(
        labels
    )


def test_scores_correlate_with_dense_reference_margins(spark, model):
    """Compare with a dense NBSVM (smoothed log-count ratios, gradient descent on hinge loss)."""
    texts, labels = zip(*map(example, [*range(240), *range(1000, 1100)]))
    features, labels = list(map(quality.ngram_features, texts)), np.array(labels[:240])
    vocabulary = np.unique(np.concatenate(features[:240]))
    indicators = np.array(
        [np.isin(vocabulary, doc_features) for doc_features in features], np.float32
    )
    neg_counts, pos_counts = (
        indicators[:240][labels == label].sum(axis=0) + 1 for label in (0, 1)
    )
    scaled = indicators * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    points = np.c_[
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(len(texts))
    ]
    signed_points = points[:240] * (2 * labels[:, None] - 1)
    weights = np.zeros(points.shape[1])
    for step in range(1, 1000):
        weights -= (weights - (signed_points @ weights < 1) @ signed_points) / step
    scores = np.array(score_texts(spark, model, texts[240:]))
    margins = points[240:] @ weights
    assert (
        np.array_equal(scores >= 0.5, margins >= 0)
        and np.corrcoef(scores, margins)[0, 1] > 0.95
    )


def test_score_handles_edge_case_texts(spark, model):
    good_text = example(1003)[0]
    scores = score_texts(
        spark, model, [None, "", " \n", good_text, good_text, generate_text(0, 200_000)]
    )
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] and 0 <= scores[5] <= 1
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("rows, share", [([], 1 / 2), ([("a", 1), ("b", 1)], 3 / 4)])
def test_missing_class_falls_back_to_smoothed_prior(spark, rows, share):
    model = quality.fit_quality_model(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    assert score_texts(spark, model, ["any text"]) == [share]


def test_class_counts_include_each_row_once_per_feature(spark):
    rows = [("a a b", 1), ("b c", 1), ("b c", 0)]
    counts = quality._class_counts(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA).repartition(2)
    )
    actual = [
        counts[:, quality.ngram_features(word)].ravel().tolist() for word in "abc"
    ]
    assert actual == [[0, 1], [1, 2], [1, 1]]


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 2)).astype(np.float32)
    signs = np.where(points @ [1, -2] + rng.normal(size=60) > 0.5, 1, -1)
    examples = [
        quality._Example(np.arange(2), *row) for row in zip(points, signs.tolist())
    ]
    weights, bias = quality._fit_linear_svm(examples, cost=1.0)

    def objective(w):
        return w @ w / 2 + np.maximum(1 - signs * (points @ w[:2] + w[2]), 0).sum()

    fitted_params = np.r_[weights[:2], bias]
    min_perturbed_loss = min(
        objective(fitted_params + noise)
        for noise in rng.normal(scale=0.2, size=(3000, 3))
    )
    assert objective(fitted_params) <= 1.01 * min_perturbed_loss
