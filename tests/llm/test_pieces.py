import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithlink.llm import lattice as lattices
from kithlink.llm.batches import mix64
from kithlink.llm.lattice import Lattice, Vocabulary
from kithlink.llm.pieces import PieceModel
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark)


@pytest.fixture(scope="module")
def vocabulary(model):
    return Vocabulary(model.content, alpha=0.1)


def sample(vocabulary, texts, k):
    lattice = Lattice(vocabulary, [vocabulary.normalise(text) for text in texts])
    return lattice.sample(mix64(np.arange(len(texts), dtype=np.uint64)), k)


def enumerate_segmentations(vocabulary, text):
    """Return the probability of each segmentation, computed by exhaustive enumeration."""

    def iter_paths(suffix):
        if not suffix:
            yield ()
        for n in range(1, len(suffix) + 1):
            if piece_id := vocabulary.processor.piece_to_id(suffix[:n]):
                yield from ((piece_id, *tail) for tail in iter_paths(suffix[n:]))

    paths = list(iter_paths(vocabulary.processor.normalize(text)))
    weights = np.exp([vocabulary.log_weights[list(path)].sum() for path in paths])
    return dict(zip(paths, weights / weights.sum()))


def test_large_k_returns_every_segmentation_once_with_its_probability(vocabulary):
    expected = enumerate_segmentations(vocabulary, "the cat.")
    (samples,) = sample(vocabulary, ["the cat."], len(expected) + 5)
    assert len(samples) == len(expected) > 50
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        expected
    )
    assert {s.log_inclusion for s in samples} == {0.0}


def test_distribution_matches_sampling_without_replacement(vocabulary):
    p = enumerate_segmentations(vocabulary, "to a")
    n = 12_000
    draws = sample(vocabulary, ["to a"] * n, 3)
    observed = Counter(
        (tuple(first.ids), tuple(second.ids)) for first, second, _ in draws
    )
    expected = {(a, b): n * p[a] * p[b] / (1 - p[a]) for a in p for b in p if a != b}
    chi_square = sum(
        (observed[pair] - count) ** 2 / count for pair, count in expected.items()
    )
    assert observed.keys() <= expected.keys() and chi_square < 2 * len(expected)

    estimates = Counter()
    for s in (s for samples in draws for s in samples):
        estimates[tuple(s.ids)] += math.exp(s.log_prob - s.log_inclusion) / n
    assert dict(estimates) == pytest.approx(p, rel=0.12)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁\n\rthe")), max_size=4
    )
)
def test_samples_are_distinct_and_round_trip(vocabulary, texts):
    for text, samples in zip(texts, sample(vocabulary, texts, 4)):
        assert len({tuple(s.ids) for s in samples}) == len(samples) > 0
        assert {vocabulary.decode(s.ids) for s in samples} == {text}
        assert {vocabulary.processor.decode(s.ids.tolist()) for s in samples} == {text}


def test_chunking_long_runs_preserves_probabilities(vocabulary, monkeypatch):
    runs = [
        "a" * 2047,
        "-" * 700,
        generate_text(3, 900).replace(" ", ""),
        "short words",
        "я" * 300,
    ]
    # These runs contain identical chunks followed by different bytes.
    runs += ["-" * 2600 + tail.ljust(840, "-") for tail in ("", "+", "-->")] + [
        "-=+" * 1500
    ]
    texts = [vocabulary.normalise(text) for text in runs]
    log_probs = []
    for chunk_bytes in (64, 840, 1024, 60_000):
        monkeypatch.setattr(lattices, "_STRETCH_BYTES", chunk_bytes)
        log_probs.append(Lattice(vocabulary, texts).log_p)
    assert np.allclose(log_probs[:-1], log_probs[-1], rtol=0, atol=1e-8)


def test_long_run_avoids_per_byte_iteration(vocabulary, monkeypatch):
    n_steps = Counter()
    original_edges_of = Lattice._edges_of
    monkeypatch.setattr(
        Lattice,
        "_edges_of",
        lambda *args: n_steps.update("n") or original_edges_of(*args),
    )
    (samples,) = sample(vocabulary, ["a" * 1_000_000], 2)
    assert {vocabulary.decode(s.ids) for s in samples} == {"a" * 1_000_000}
    assert len({s.ids.tobytes() for s in samples}) == 2 and n_steps["n"] <= 2048


def test_identical_chunks_reuse_maps(vocabulary, monkeypatch):
    chunk_counts = []
    original_stretch_maps = Lattice._stretch_maps

    def spy(lattice, starts, *args):
        chunk_counts.append(len(starts))
        return original_stretch_maps(lattice, starts, *args)

    monkeypatch.setattr(Lattice, "_stretch_maps", spy)
    Lattice(vocabulary, [b"-" * 100_000])
    assert chunk_counts == [2]


def test_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        PieceModel.load(None)


def test_encoding_is_seeded_by_key_and_independent_of_partitioning(spark, model):
    text = generate_text(1, 50, "de")
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, "a" * 3000),
    ]
    rows.append((6, generate_text(2, 200_000)))
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    decoded = model.decode(F.col("ids")).alias("text")
    actual = model.encode(docs, k=3).select("*", decoded).collect()
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        model.encode(docs.repartition(3), k=3)
    )
    assert Counter(row.doc_id for row in actual) == {
        1: 6,
        2: 3,
        None: 3,
        3: 1,
        4: 1,
        5: 3,
        6: 3,
    }
    assert len({tuple(row.ids) for row in actual if row.text == text}) == 9
    for row in actual:
        assert row.round_trip and row.text == (dict(rows)[row.doc_id] or "")
        assert row.n_tokens == len(row.ids) and -math.inf < row.log_inclusion <= 0


def test_handles_invalid_token_ids_and_empty_input(spark, model):
    rows = [(None,), ([],), ([None],), ([32_000],), ([1, 0, 258, 2],)]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(
        model.decode(F.col("ids"))
    )
    assert [row[0] for row in decoded.collect()] == [
        None,
        "",
        None,
        None,
        "\ufffd\ufffd",
    ]
    assert model.encode(spark.createDataFrame([], DOCUMENTS_SCHEMA)).isEmpty()


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, model):
    # The text is corrupted on purpose.
    encoded = model.encode(
        spark.sql("select 1 as doc_id, string(x'61ff') as text"), k=1
    )
    assert encoded.select(model.decode(F.col("ids"))).first()[0] == "a\ufffd"
