import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlink.llm.documents import count_labels, join_labels, sample_by_label
from kithlink.llm.language import NgramHasher, fit_language_model, filter_by_language
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(i, 10 + i, lang), lang) for lang in SYLLABLES for i in range(40)
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "12 + 3 ²"),
    (4, "漢字だけの文"),
    (None, generate_text(0, 80_000, "de")),
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "en"),
        ("", "xx"),
        (generate_text(0, 9), None),
        *TRAINING_ROWS[:1] * 50,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(TRAINING_ROWS + edge_cases, LABELLED_SCHEMA)
    )
    return fit_language_model(docs, n_landmarks=24)


def test_predicts_language_of_held_out_texts(spark, model):
    rows = [
        (generate_text(f"new {i}", 8, lang).upper(), lang)
        for lang in SYLLABLES
        for i in range(50)
    ]
    predictions = spark.createDataFrame(rows, LABELLED_SCHEMA).select(
        "lang", model.predict(F.col("text"))
    )
    assert model.languages == ("de", "en", "ru") and len(model.landmarks) == 24
    assert (
        sum(lang == prediction.lang for lang, prediction in predictions.collect())
        >= 148
    )


def test_predict_handles_edge_case_texts(spark, model):
    docs = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    predictions = dict(docs.select("doc_id", model.predict(F.col("text"))).collect())
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0.0)
    assert predictions[4].lang in model.languages and predictions[4].score < 0.5
    assert predictions[None].lang == "de" and 0.9 < predictions[None].score <= 1


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    a, b = "the cat sät", "that hat"
    hasher = NgramHasher(longest=3, bits=22)
    normalised_b = hasher.presence([b]).T / np.sqrt(len(extract_ngrams(b)))
    expected = len(extract_ngrams(a) & extract_ngrams(b)) / np.sqrt(
        len(extract_ngrams(a)) * len(extract_ngrams(b))
    )
    assert hasher.times([a], normalised_b)[0, 0] == pytest.approx(expected)


def test_predictions_match_dense_ridge_regression(spark, model):
    def kernel(left, right):
        return np.array(
            [[len(a & b) / np.sqrt(len(a) * len(b)) for b in right] for a in left]
        )

    def to_feature_sets(presence):
        return [set(np.flatnonzero(row)) for row in presence]

    train_texts, labels = zip(*TRAINING_ROWS)
    test_texts = [
        f"{generate_text(i, 3, 'de')} {generate_text(i, i % 7, 'en')}"
        for i in range(100, 120)
    ]
    landmarks = to_feature_sets(np.unpackbits(model.landmarks, axis=1))
    train_kernel, test_kernel = (
        kernel(to_feature_sets(NgramHasher().presence(t)), landmarks)
        for t in (train_texts, test_texts)
    )
    targets = np.array(labels)[:, None] == np.array(model.languages)
    weights = np.linalg.solve(
        train_kernel.T @ train_kernel + 0.01 * kernel(landmarks, landmarks),
        train_kernel.T @ targets,
    )
    exp_logits = np.exp(10 * test_kernel @ weights)
    predictions = spark.createDataFrame(zip(test_texts), "text string").select(
        model.predict(F.col("text"))
    )
    languages, scores = zip(*(row[0] for row in predictions.collect()))
    assert list(languages) == [
        model.languages[index] for index in exp_logits.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        exp_logits.max(axis=1) / exp_logits.sum(axis=1), abs=1e-3
    )


def test_fit_keeps_most_frequent_labels_when_over_limit(spark, caplog):
    mislabelled_rows = [(generate_text(i, 9), f"typo {i:03}") for i in range(998)]
    capped_model = fit_language_model(
        spark.createDataFrame(TRAINING_ROWS + mislabelled_rows, LABELLED_SCHEMA)
    )
    assert capped_model.languages == (
        "de",
        "en",
        "ru",
        *(f"typo {i:03}" for i in range(197)),
    )
    assert "200 commonest labels" in caplog.text
    assert (
        spark.range(1)
        .select(capped_model.predict(F.lit(generate_text(-1, 30, "de"))))
        .first()[0]
        .lang
        == "de"
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    english_rows = [(5, generate_text(5, 30))] * 2
    docs = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS + english_rows, DOCUMENTS_SCHEMA)
    )
    expected = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in english_rows]
    assert sort_rows(filter_by_language(docs, model, ["en"])) == expected
    assert sort_rows(filter_by_language(docs, model).select("doc_id")) == sort_rows(
        [[5], [5], [None]]
    )
    assert filter_by_language(docs.limit(0), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert spark.range(1).select(empty_model.predict(F.lit("words"))).first()[0] == (
        "und",
        0.0,
    )


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    rows = [(generate_text(i, 5), 0) for i in range(300)] + [
        ("x" * 900 + str(i % 8), 1) for i in range(30)
    ]
    examples = spark.createDataFrame(rows, "text string, label int")
    counts = count_labels(examples)
    samples = [
        sort_rows(sample_by_label(examples.repartition(n), counts, 20, 5000))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert [sum(row[0] == label for row in set(samples[0])) for label in (0, 1)] == [
        20,
        5,
    ]


def test_duplicate_skew_does_not_shrink_rare_language_sample(spark):
    rows = [
        (generate_text(i, 8, lang), lang)
        for lang, n in (("en", 900), ("de", 300))
        for i in range(n)
    ]
    docs = spark.createDataFrame(rows, LABELLED_SCHEMA)
    skewed_docs = docs.union(spark.range(200_000).select(*map(F.lit, rows[-1])))

    def sample(df):
        examples = df.toDF("text", "label")
        return sample_by_label(examples, count_labels(examples), 20, 5000)

    assert sort_rows(sample(skewed_docs).groupBy("label").count()) == sort_rows(
        [("de", 20), ("en", 20)]
    )
    assert sort_rows(sample(skewed_docs)) == sort_rows(sample(docs))
    assert fit_language_model(
        skewed_docs, n_landmarks=8, rows_per_language=20
    ).languages == ("de", "en")


def test_join_labels_deduplicates_and_drops_conflicting_labels(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")], DOCUMENTS_SCHEMA
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, None),
        (4, None),
        (None, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, good int")
    assert sort_rows(join_labels(docs, labels, "good")) == sort_rows(
        [("a", 1), ("", 0)]
    )
