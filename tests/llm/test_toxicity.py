"""Toxicity scoring tests. All insults and obfuscated spellings are synthetic test data."""

import math
from collections import Counter
from fnmatch import fnmatch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithlink.llm.lexicon import TermMatcher
from kithlink.llm.toxicity import STARTER_LEXICON, fit_lexicon
from tests.llm.corpus import generate_text, with_conflicting_columns

EXAMPLES_SCHEMA = "text string, label int"
TERMS = ["idiot*", "loser", "trash", "shut up", "año", "ass"]


def find_matching_terms(text):
    densities = TermMatcher(TERMS, ["trash can", "idiot proof"]).densities(text)
    return sorted(TERMS[term_id] for term_id in densities)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("IDIOTS! @loser", ["idiot*", "loser"]),
        ("1d10t 1os3r tr@$h", ["idiot*", "loser", "trash"]),
        ("іdіоt ｌｏｓｅｒ 𝐭𝐫𝐚𝐬𝐡$$$", ["idiot*", "loser", "trash"]),
        ("lo\u200bser ídi\u0301ot id!ot", ["idiot*", "loser"]),
        ("shut...\n up", ["shut up"]),
        ("AÑO", ["año"]),
        ("closer trashy classic ano 455", []),
        ("an idiot-proof trash can", []),
        ("trash, the trash can", ["trash"]),
    ],
)
def test_term_matching(text, terms):
    assert find_matching_terms(text) == terms


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from("idiot idiots proof trash can shut up ass class loser".split())
    )
)
def test_term_matcher_agrees_with_brute_force(words):
    def find_spans(phrase):
        spans = (
            range(i, i + len(phrase.split()))
            for i in range(len(words) - phrase.count(" "))
        )
        return [
            set(span)
            for span in spans
            if fnmatch(" ".join(words[i] for i in span), phrase)
        ]

    exceptions = ["trash can", "idiot proof", "up loser"]
    allowed_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    matches = (
        (term_id, span)
        for term_id, term in enumerate(TERMS)
        for span in find_spans(term)
    )
    counts = Counter(
        term_id
        for term_id, span in matches
        if not any(span <= e for e in allowed_spans)
    )
    expected = {
        term_id: n / math.sqrt(1 + len(words) / 100) for term_id, n in counts.items()
    }
    assert TermMatcher(TERMS, exceptions).densities(", ".join(words)) == expected


def test_match_density_decreases_with_text_length():
    matcher = TermMatcher(TERMS, [])
    short, long = (matcher.densities(f"loser {'word ' * n}")[1] for n in (299, 1499))
    assert (short, long) == pytest.approx((1 / 2, 1 / 4))
    assert TermMatcher([], []).densities("anything") == {}


def test_scoring_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000) + " kill yourself" * 40
    rows = zip([None, "", "kind words", *["you idiot, you moron"] * 2, long_text])
    texts_df = with_conflicting_columns(spark.createDataFrame(rows, "text string"))
    actual = [
        row[0]
        for row in texts_df.select(STARTER_LEXICON.score(F.col("text"))).collect()
    ]
    assert (
        actual[0] == actual[1] == actual[2]
        and actual[0].score < 0.05
        and actual[0].terms == []
    )
    assert (
        actual[3] == actual[4]
        and actual[3].score > 0.5
        and actual[3].terms == ["idiot*", "moron*"]
    )
    assert actual[5].score > 0.5
    assert texts_df.limit(0).select(STARTER_LEXICON.score(F.col("text"))).isEmpty()


def test_fit_lexicon_generalizes_stems_and_ignores_near_duplicates(spark):
    def make_example(i):
        slurs = f" grubz{generate_text(i, 1)} snarv grubz{generate_text(-i, 1)}" * (
            i % 5 == 0
        )
        return generate_text(i, 60) + slurs, int(bool(slurs))

    near_duplicates = [
        (f"{make_example(0)[0]} gardening {generate_text(0, 200)} x{i}", 1)
        for i in range(150)
    ]
    rows = [
        *map(make_example, range(300)),
        *near_duplicates,
        (None, 1),
        ("", 0),
        ("unlabelled", None),
    ]
    lexicon = fit_lexicon(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    held_out = [
        *map(make_example, range(300, 500)),
        ("gardening " + generate_text(0, 200), 0),
    ]
    scored_df = spark.createDataFrame(held_out, EXAMPLES_SCHEMA).select(
        "label", lexicon.score(F.col("text"))
    )
    assert "grubz*" in lexicon.weights
    assert all(label == (result.score >= 0.5) for label, result in scored_df.collect())


@pytest.mark.parametrize("rows", [[], [("only clean text", 0)]])
def test_falls_back_to_starter_lexicon_without_both_labels(spark, rows):
    assert fit_lexicon(spark.createDataFrame(rows, EXAMPLES_SCHEMA)) is STARTER_LEXICON
