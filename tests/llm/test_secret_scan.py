"""Tests for secret scanning. All credentials are synthetic test data."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from kithlink.llm import secret_scan
from kithlink.llm.secret_scan import (
    FINDING_SCHEMA,
    find_common_words,
    find_candidates,
    fit_forest,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

WORDS = "account balance request handler factory manager session provider".split()


def finding(i):
    """Return a labelled finding.

    Each false positive differs from a secret in one respect: dictionary words, file path,
    surrounding context or character pattern.
    """
    rng = random.Random(i)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 32))
    )
    false_positives = [
        ("src/app.py", 'token = "', "".join(rng.sample(WORDS, 3)), '"', 0),
        ("tests/data.py", 'token = "', token, '"', 0),
        ("src/app.py", 'checksum = "', token, '"', 0),
        ("src/app.py", 'token = "', "0" * len(token), '"', 0),
    ]
    return (
        false_positives[i % 7]
        if i % 7 < 4
        else ("src/app.py", 'token = "', token, '"', 1)
    )


def create_findings_df(spark, seeds):
    return spark.createDataFrame(map(finding, seeds), f"{FINDING_SCHEMA}, label int")


@pytest.fixture(scope="module")
def fitted(spark):
    """Return the forest compiled to SQL and the Spark ML model it was compiled from."""
    original_fit = RandomForestClassifier.fit
    models = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *args: models.append(original_fit(*args)) or models[0],
        )
        return (
            fit_forest(create_findings_df(spark, range(700)), WORDS, n_trees=15),
            models[0],
        )


@pytest.fixture(scope="module")
def forest(fitted):
    return fitted[0]


def test_sql_forest_scores_match_spark_ml_tree_votes(spark, fitted):
    (forest, model), held_out = fitted, create_findings_df(
        spark, range(2000, 2042)
    ).coalesce(1)
    features = held_out.select(
        secret_scan._build_features(forest.dictionary, forest.word_rates)
    ).collect()
    trees = model.trees
    expected = [
        sum(tree.predict(Vectors.dense(row)) for tree in trees) / 15 for row in features
    ]
    assert [row.score for row in forest.judge(held_out).collect()] == pytest.approx(
        expected
    )


def test_finds_password_in_url(spark):
    docs = spark.createDataFrame(
        [(1, "see postgres://admin:a~b(c)@host:5432/db")], DOCUMENTS_SCHEMA
    )
    assert [row.value for row in find_candidates(docs).collect()] == ["a~b(c)"]


def test_classifies_held_out_secrets_and_false_positives(spark, forest):
    predictions = forest.judge(create_findings_df(spark, range(1000, 1210))).collect()
    assert sum(row.is_secret == row.label for row in predictions) >= 206


def test_candidate_offsets_are_correct_for_edge_case_rows(spark):
    secret = finding(4)[2]
    line = f"😀 pass='p@ss w' pwd: 'hunter2!' url=https://x.example/?k={secret}&n=1 plain {secret}."
    long_text = f"{generate_text(0, 200_000)} {secret} {'.' * 50_000} {'A1' * 50_000}"
    rows = [(1, line), (1, line), (None, secret), (2, None), (3, ""), (4, long_text)]
    candidates = find_candidates(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ).collect()
    expected = [(1, "hunter2!"), (1, secret), (1, secret)] * 2
    expected += [(None, secret), (4, secret), (4, "A1" * 50_000)]
    assert sort_rows((row.doc_id, row.value) for row in candidates) == sort_rows(
        expected
    )
    for row in candidates:
        snippet = row.before + row.value + row.after
        assert dict(rows)[row.doc_id].startswith(snippet, row.start - len(row.before))


def test_scan_uses_file_path_and_avoids_python_udfs(spark, forest, capsys):
    text = f'token = "{finding(5)[2]}"'
    rows = [(1, text, "src/app.py"), (2, text, "tests/data.py"), (3, text, None)]
    rows.append((4, generate_text(1, 500), ""))
    docs = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, file string")
    findings = forest.scan(docs, F.col("file"))
    assert {row.doc_id: row.is_secret for row in findings.collect()} == {
        1: True,
        2: False,
        3: True,
    }
    assert forest.scan(docs.limit(0)).isEmpty()
    findings.explain()
    assert not re.search("EvalPython|InArrow|InPandas|UDF", capsys.readouterr().out)


def test_empty_training_set_flags_every_candidate_as_secret(spark):
    fallback_forest = fit_forest(create_findings_df(spark, []))
    assert {
        row.is_secret
        for row in fallback_forest.judge(create_findings_df(spark, range(7))).collect()
    } == {True}


def test_find_common_words_returns_most_frequent_words(spark):
    docs = spark.createDataFrame(
        [(1, "the cat, the dog, a dog, the end"), (2, None)], DOCUMENTS_SCHEMA
    )
    assert find_common_words(docs, 3) == ["the", "dog", "cat"]
