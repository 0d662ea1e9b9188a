"""Toxicity scoring with a weighted lexicon that is hand-curated, learned from labels, or both."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.llm.batches import (
    ngram_hashes,
    iter_batch_slices,
    make_text_udf,
    word_hashes,
)
from kithlink.llm.documents import count_labels, sample_by_label
from kithlink.llm.lexicon import TermMatcher, normalise_words
from kithlink.llm.logistic import SparseFeature, fit_logistic_regression, sigmoid
from kithlink.staging import stage, stage_with_metrics, temporary

_STEM_LENGTHS = range(4, 9)
# Cap term counts so that repetition in a single text cannot mark a word as toxic.
_MAX_COUNT_PER_TEXT = 3
# A learned term must be this many times more frequent in toxic text, and pass a G-test at a
# significance level of about 1e-6.
_LEAST_RATIO, _LEAST_G = 5.0, 24.0


@dataclass(frozen=True)
class Lexicon:
    """Term weights and a bias in log-odds, plus exception phrases in which terms are ignored."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0

    def score(self, text: Column) -> Column:
        """Return a struct of the full text's ``score`` (0 to 1) and its sorted matching ``terms``.

        Null and empty texts score the same as a text with no matches. Rows are scored
        independently, so ties, duplicate rows and empty input need no special handling.
        """
        return make_text_udf(self._scorer, "score double, terms array<string>")(text)

    def _scorer(self):
        terms = list(self.weights)
        weights = list(self.weights.values())
        matcher = TermMatcher(terms, self.exceptions)

        def score_batch(texts: list[str | None]) -> pa.Array:
            densities = [matcher.densities(text or "") for text in texts]
            term_scores = [
                sum(weights[term] * x for term, x in hits.items()) for hits in densities
            ]
            scores = pa.array(
                sigmoid(self.bias + np.array(term_scores, float)).round(6)
            )
            matched_terms = [sorted(terms[term] for term in hits) for hits in densities]
            fields = [scores, pa.array(matched_terms, pa.list_(pa.string()))]
            return pa.StructArray.from_arrays(fields, ["score", "terms"])

        return score_batch


# Common English threats, profanity and insults, with exceptions for benign phrases.
STARTER_LEXICON = Lexicon(
    {
        **dict.fromkeys(
            ["go to hell", "hope you die", "i will kill you", "kill yourself"], 8.0
        ),
        **dict.fromkeys(
            ["asshole*", "bastard*", "bitch*", "fuck*", "piece of shit"], 5.0
        ),
        **dict.fromkeys(
            ["cretin*", "dumbass*", "idiot*", "imbecile*", "moron*", "scumbag*"], 3.5
        ),
        **dict.fromkeys(["dumb", "jerk", "loser", "shut up", "stupid"], 2.5),
    },
    exceptions=(
        "bastard sword",
        "class clown",
        "dumb waiter",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)


def fit_lexicon(
    examples: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    rows_per_label: int = 6000,
    bytes_per_label: int = 64 << 20,
    max_terms: int = 2000,
) -> Lexicon:
    """Extend and reweight a lexicon using examples with ``text`` and a 0/1 ``label``.

    Fits on a stratified sample capped at ``rows_per_label`` distinct texts and ``bytes_per_label``,
    and adds up to ``max_terms`` words and stems most strongly associated with label 1. Learned
    terms are stored in normalised form. Returns ``base_lexicon`` if either label has no texts.
    """
    examples = examples.filter("label in (0, 1)")
    spark = examples.sparkSession
    label_counts = count_labels(examples)
    sample = (
        sample_by_label(examples, label_counts, rows_per_label, bytes_per_label)
        .groupBy(
            "label", make_text_udf(lambda: _min_hashes, "long")("text").alias("family")
        )
        .agg(F.min_by("text", "rank").alias("text"), F.min("rank").alias("rank"))
        .repartition(spark.sparkContext.defaultParallelism)
    )
    with temporary(spark):
        sample, metrics = stage_with_metrics(
            sample, low=F.min("label"), high=F.max("label")
        )
        if (metrics["low"], metrics["high"]) != (0, 1):
            return base_lexicon
        base_terms = {
            (*normalise_words(term), term.endswith("*"))
            for term in base_lexicon.weights
        }
        learned_terms = [
            term
            for term in _select_discriminative_terms(sample, max_terms)
            if (term.rstrip("*"), term.endswith("*")) not in base_terms
        ]
        priors = {**base_lexicon.weights, **dict.fromkeys(learned_terms, 0.0)}
        labels, features = _collect_term_densities(
            sample, priors, base_lexicon.exceptions
        )
    bias, weights = fit_logistic_regression(features, labels, label_counts, ridge=0.05)
    selected_weights = {
        term: round(float(w), 4) for term, w in zip(priors, weights) if w >= 0.01
    }
    return Lexicon(selected_weights, base_lexicon.exceptions, round(bias, 4))


def _min_hashes(texts: list[str]) -> pa.Array:
    """Compute a MinHash per text to group most near-duplicates, which would inflate term counts."""
    hashes = (word_hashes(text.encode().split() or [b""]) for text in texts)
    return pa.array(
        [int(ngram_hashes(h, min(5, len(h))).min()) >> 1 for h in hashes], pa.int64()
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    counts = sample.mapInArrow(
        _count_terms_by_label, "term string, toxic long, clean long"
    )
    counts = stage(
        counts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean")))
    )
    n_toxic, n_clean = (
        n or 1 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic = F.col("toxic") + 0.01
    clean = F.col("clean") + 0.01
    rate = (toxic + clean) / (n_toxic + n_clean)
    g = 2 * (
        toxic * F.log(toxic / n_toxic / rate) + clean * F.log(clean / n_clean / rate)
    )
    selected = counts.filter(
        (toxic / n_toxic >= _LEAST_RATIO * clean / n_clean) & (g >= _LEAST_G)
    )
    return [
        row.term
        for row in selected.orderBy(g.desc(), "term").limit(max_terms).collect()
    ]


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})
    for batch in batches:
        for rows in iter_batch_slices(batch["text"], 4 << 20):
            clean, toxic = counts_by_label = Counter(), Counter()
            for text, label in zip(
                batch["text"][rows].to_pylist(), batch["label"][rows].to_pylist()
            ):
                words = normalise_words(text)
                stems = [
                    f"{word[:n]}*"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                ]
                counts = Counter(words + stems)
                for n in range(_MAX_COUNT_PER_TEXT):
                    counts_by_label[label].update(
                        [term for term, count in counts.items() if count > n]
                    )
            terms = list(clean.keys() | toxic.keys())
            columns = [
                terms,
                *(
                    [counter.get(term, 0) for term in terms]
                    for counter in (toxic, clean)
                ),
            ]
            yield pa.record_batch(columns, schema=schema)


def _collect_term_densities(
    sample: DataFrame, priors: dict[str, float], exceptions: tuple[str, ...]
) -> tuple[np.ndarray, list[SparseFeature]]:
    """Collect the sample's labels and one sparse density feature per term to the driver."""

    def make_extractor():
        matcher = TermMatcher(priors, exceptions)
        map_type = pa.map_(pa.int32(), pa.float64())
        return lambda texts: pa.array(
            [matcher.densities(text) for text in texts], map_type
        )

    densities = make_text_udf(make_extractor, "map<int,double>")("text").alias(
        "densities"
    )
    rows = sorted(
        sample.select("label", "rank", densities).collect(), key=lambda row: row[:2]
    )
    columns: list[dict[int, float]] = [{} for _ in priors]
    for row_index, row in enumerate(rows):
        for term_index, density in row.densities.items():
            columns[term_index][row_index] = density
    features = [
        SparseFeature(
            np.array(list(column), int), np.array(list(column.values())), prior
        )
        for column, prior in zip(columns, priors.values())
    ]
    return np.array([row.label for row in rows]), features
