"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import itertools
import random

import pytest

from kithlink.llm import spelling
from kithlink.staging import stage
from tests.llm.corpus import DOCUMENTS_SCHEMA, sort_rows, with_conflicting_columns

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force_corrections(counts, ratio=5):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_variant_groups_match_brute_force(request, session):
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(1200)}
    )
    words += [f"a common opening {word}" for word in words[::4]]
    counts = {word: 5 ** rng.randint(0, 6) for word in words}
    vocabulary = request.getfixturevalue(session).createDataFrame(
        counts.items(), VOCABULARY_SCHEMA
    )
    assert sort_rows(spelling.group_variants(vocabulary)) == brute_force_corrections(
        counts
    )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    words = {"sharedhalf" + "".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)}
    original_verified = spelling._verified
    candidate_counts = []

    def spy(signatures):
        bucket_counts = (
            signatures.groupBy("bucket").pivot("is_chunk", [True, False]).count()
        )
        candidate_counts.append(
            bucket_counts.selectExpr("sum(`true` * `false`)").first()[0]
        )
        return original_verified(signatures)

    monkeypatch.setattr(spelling, "_verified", spy)
    pairs = spelling.find_single_edit_pairs(
        spark.createDataFrame([(w, 1) for w in words], VOCABULARY_SCHEMA)
    )
    edits = itertools.product(words, range(10, 16), "abcdefgh")
    substitution_pairs = (
        (word, word[:i] + letter + word[i + 1 :]) for word, i, letter in edits
    )
    assert sort_rows(pairs.select("word", "other")) == sort_rows(
        (a, b) for a, b in substitution_pairs if a < b in words
    )
    assert candidate_counts[0] < len(words) ** 2 / 50


def test_bucket_collisions_cause_no_false_positives_for_short_or_long_words(spark):
    words = [
        "".join(letters)
        for n in range(5)
        for letters in itertools.product("ab", repeat=n)
    ]
    words += [
        prefix * 150 + "z" * 149 + suffix
        for prefix in "xy"
        for suffix in ("a", "b", "ab")
    ]
    vocabulary = spark.createDataFrame([(word, 1) for word in words], VOCABULARY_SCHEMA)
    signatures = stage(
        spelling._extend_signatures(spelling._initial_signatures(vocabulary))
    )
    pairs = spelling._verified(signatures.withColumn("bucket", signatures.bucket % 1))
    all_pairs = itertools.combinations(
        sorted(words, key=lambda word: (len(word), word)), 2
    )
    assert sort_rows(pairs.select("word", "other")) == sort_rows(
        pair for pair in all_pairs if is_one_edit_apart(*pair)
    )


def test_long_correction_chain_resolves_to_root(spark):
    counts = {"x" * (6 + i): 5**i for i in range(20)}
    actual = spelling.group_variants(
        spark.createDataFrame(counts.items(), VOCABULARY_SCHEMA)
    )
    assert sort_rows(actual) == brute_force_corrections(counts) and {
        row.root for row in actual.collect()
    } == {"x" * 25}


def test_handles_nulls_duplicates_ties_and_very_long_words(spark):
    long_word = "ab" * 50_000
    rows = [(1, "Colour COLOURS colour's, coloür;Éclair éclair short")] * 2
    rows += [
        (None, "colous colouz " * 20),
        (2, None),
        (3, ""),
        (4, f"{long_word} {long_word[:-1]}x " * 2),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 word")
    assert sort_rows(spelling.spelling_variants(docs, min_count=2)) == sort_rows(
        [
            ("colour", "colous", "colous", 4, 4, 20),
            ("colours", "colous", "colous", 2, 2, 20),
            ("coloür", None, "coloür", 2, 1, None),
            ("colous", None, "colous", 20, 3, None),
            ("colouz", None, "colouz", 20, 2, None),
            *(
                (w, None, w, 2, 1, None)
                for w in ("Éclair", "éclair", long_word, long_word[:-1] + "x")
            ),
        ]
    )
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()


def test_group_variants_sums_duplicate_counts_and_drops_nulls(spark):
    rows = [("abc", 3), ("abc", 2), ("abd", 1), (None, 9), ("abe", None), ("abf", 0)]
    vocabulary = spark.createDataFrame(rows, VOCABULARY_SCHEMA)
    assert sort_rows(spelling.group_variants(vocabulary)) == brute_force_corrections(
        {"abc": 5, "abd": 1}
    )
    with pytest.raises(ValueError, match="ratio"):
        spelling.group_variants(vocabulary, ratio=1)
