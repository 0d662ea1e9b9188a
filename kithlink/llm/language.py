"""Language identification with string kernels.

Similarity is measured with the blended-spectrum presence kernel: the number of character n-grams,
up to a maximum length, that two texts share, normalised to 1 for identical texts. Each language has
a one-vs-rest kernel ridge regression. The Nystroem method restricts the solution to a few landmark
texts, so training solves one small linear system built from partial sums computed on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.llm.batches import iter_batch_slices, make_text_udf
from kithlink.llm.documents import wrap_rows, count_labels, sample_by_label
from kithlink.staging import stage, temporary

UNDETERMINED = "und"

# ASCII digits, punctuation and whitespace carry little language signal, so they only separate words.
_NON_LETTERS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
# Rows per presence matrix: 16 MB at the default width.
_MATRIX_ROWS = 64
# Each training task returns one matrix of partial sums, so this bounds the size of the collect.
_TRAINING_TASKS = 12
# Softmax scale. Regression outputs are near 1 for the correct language and near 0 for the others.
_SHARPNESS = 10.0


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``bits``-bit feature indices."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a binary matrix with one row per text and one column per n-gram hash."""
        matrix = np.zeros((len(texts), 1 << self.bits), bool)
        for row, text in zip(matrix, texts):
            words = b" ".join(
                text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
            ).decode()
            code_points = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32)
            hashes = np.ones(len(code_points) + 1, np.uint32)
            for offset in range(min(self.longest, len(code_points))):
                hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
                row[(hashes >> np.uint32(32 - self.bits)).astype(np.intp)] = True
        return matrix

    def times(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by ``matrix``, one block at a time."""
        product = np.empty((len(texts), matrix.shape[1]))
        for start in range(0, len(texts), _MATRIX_ROWS):
            block = self.presence(texts[start : start + _MATRIX_ROWS])
            norms = np.sqrt([[np.count_nonzero(row)] for row in block])
            product[start : start + _MATRIX_ROWS] = (
                block.astype(np.float32) @ matrix / norms
            )
        return product


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``landmarks`` (bit-packed presence vectors) and ``weights`` each have one row per landmark.
    """

    languages: tuple[str, ...]
    spectrum: NgramHasher
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the whole text's most likely ``lang`` and a ``score`` from 0 to 1.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model had no
        training data. Ties are broken alphabetically.
        """
        return make_text_udf(self._scorer, "lang string, score double")(text)

    def _scorer(self):
        # Predictions are (texts x landmarks) x weights. Precomputing landmarks x weights gives the
        # same result with one narrow matrix product per block.
        feature_weights = _unit_columns(self.landmarks) @ self.weights.astype(
            np.float32
        )
        labels = np.array([*self.languages, UNDETERMINED], object)

        def score_batch(texts: list[str | None]) -> pa.Array:
            label_indices = np.full(len(texts), -1)
            confidence = np.zeros(len(texts))
            valid_indices = [
                i for i, text in enumerate(texts) if any(map(str.isalpha, text or ""))
            ]
            if valid_indices and self.languages:
                scores = self.spectrum.times(
                    [texts[i] for i in valid_indices], feature_weights
                )
                exp_scores = np.exp(_SHARPNESS * scores)
                label_indices[valid_indices] = exp_scores.argmax(axis=1)
                confidence[valid_indices] = exp_scores.max(axis=1) / exp_scores.sum(
                    axis=1
                )
            fields = [
                pa.array(labels[label_indices], pa.string()),
                pa.array(confidence.round(4)),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        return score_batch


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1500,
    bytes_per_language: int = 32 << 20,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    The training sample is capped per language at ``rows_per_language`` distinct texts and
    ``bytes_per_language`` bytes. ``n_landmarks`` is split evenly across languages, with at least
    four each. Model size therefore grows with the number of languages, so only the
    ``max_languages`` most frequent are learned, with ties broken alphabetically. Rows in rarer
    languages are excluded from training with a warning, but still get predictions. Empty input
    returns a model with no languages.
    """
    examples = docs.select("text", F.col("lang").alias("label"))
    counts = count_labels(examples, max_languages)
    sample = sample_by_label(examples, counts, rows_per_language, bytes_per_language)
    with temporary(docs.sparkSession):
        sample = stage(sample.filter(F.col("text").rlike(r"\p{L}")))
        min_ranks = dict(sample.groupBy("label").agg(F.min("rank")).collect())
        languages = tuple(sorted(min_ranks))
        if not languages:
            empty_landmarks = np.zeros((0, 1 << hasher.bits - 3), np.uint8)
            return LanguageModel((), hasher, empty_landmarks, np.zeros((0, 0)))
        min_rank_map = F.create_map(
            *[F.lit(x) for pair in min_ranks.items() for x in pair]
        )
        n_per_language = max(4, n_landmarks // len(languages))
        landmark_docs = sample.filter(
            F.col("rank") < min_rank_map[F.col("label")] + n_per_language
        )
        landmarks = _build_landmarks(landmark_docs, hasher)
        sums = _normal_equations(sample, landmarks, languages, hasher)
    landmark_vectors = _unit_columns(landmarks)
    n = len(landmarks)
    penalty = ridge * (landmark_vectors.T @ landmark_vectors + 1e-6 * np.eye(n))
    weights = np.linalg.solve(sums[:, :n] + penalty, sums[:, n:])
    return LanguageModel(languages, hasher, landmarks, weights)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. All columns are preserved. Null texts
    and texts with no letters are dropped. Duplicate rows are scored independently, and empty input
    returns an empty DataFrame.
    """
    target_languages = list(model.languages if languages is None else languages)
    predictions = wrap_rows(docs, found=model.predict(F.col("text")))
    is_match = F.col("found.lang").isin(target_languages) & (
        F.col("found.score") >= min_score
    )
    return predictions.filter(is_match).select("row.*")


def _unit_columns(landmarks: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(landmarks, axis=1).astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows.T


def _build_landmarks(landmark_docs: DataFrame, hasher: NgramHasher) -> np.ndarray:
    def pack_presence(texts: list[str]) -> pa.Array:
        rows = [np.packbits(hasher.presence([text])).tobytes() for text in texts]
        return pa.array(rows, pa.binary())

    presence = make_text_udf(lambda: pack_presence, "binary")(F.col("text"))
    rows = sorted({bytes(row[0]) for row in landmark_docs.select(presence).collect()})
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _normal_equations(
    sample: DataFrame,
    landmarks: np.ndarray,
    languages: tuple[str, ...],
    hasher: NgramHasher,
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y the targets."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        landmark_vectors = _unit_columns(landmarks)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                kernel = hasher.times(
                    batch["text"][batch_slice].to_pylist(), landmark_vectors
                )
                labels = np.array(batch["label"][batch_slice].to_pylist(), object)
                targets = labels[:, None] == np.array(languages, object)
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    n_tasks = min(_TRAINING_TASKS, sample.sparkSession.sparkContext.defaultParallelism)
    partials = (
        sample.repartition(n_tasks)
        .mapInArrow(aggregate_partition, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partials)
