"""Corpus preprocessing: language filtering, deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. All but the last are filters that return the retained rows unchanged, with every input
column regardless of its name. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithlink.llm.decontamination import Benchmark
from kithlink.llm.exact_dedup import drop_duplicates
from kithlink.llm.jaccard_join import drop_near_duplicates
from kithlink.llm.language import fit_language_model, filter_by_language
from kithlink.llm.pieces import PieceModel
from kithlink.llm.queries import read_table
from kithlink.llm.shingles import Similarity
from kithlink.staging import stage, temporary


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Rows with a null ``lang`` are classified like any other. Null texts and texts without letters
    are dropped. If no row has a language label, all rows are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words never match and are kept. Null ids sort last, and identical rows are reduced
    to one.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept.
    """
    return Benchmark(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids in two different segmentations, each verified by decoding.

    A null or empty text produces one row with no tokens.
    """
    return PieceModel.load(spark).encode(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as shared Parquet files."""
    *filters, last_filter, encoder = (stage_fn for _, stage_fn in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with temporary(spark) as outer_scope:
        for stage_fn in filters:
            docs = stage(stage_fn(spark, docs, sf_dir))
        docs = last_filter(spark, docs, sf_dir)
        with outer_scope():
            docs = stage(docs)
    return encoder(spark, docs, sf_dir)
