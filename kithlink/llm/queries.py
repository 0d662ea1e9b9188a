"""Predefined queries, each applying one operator with its standard settings to a full table.

Each query takes ``(spark, data_dir)``. The directory must contain ``<table>.parquet`` for every
table in :data:`TABLES` that the query reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import escape_glob
from kithlink.llm import warc
from kithlink.llm.decontamination import Benchmark
from kithlink.llm.documents import join_labels
from kithlink.llm.exact_dedup import find_duplicates
from kithlink.llm.html_text import render_html
from kithlink.llm.jaccard_join import cluster_near_duplicates
from kithlink.llm.language import fit_language_model
from kithlink.llm.pieces import PieceModel
from kithlink.llm.quality import fit_quality_model
from kithlink.llm.sharding import assign_shards, shard_of
from kithlink.llm.shingles import Similarity
from kithlink.llm.toxicity import fit_lexicon
from kithlink.sources.tables import table_path
from kithlink.staging import scratch_path, stage, temporary

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Storage overhead per document, in addition to its text.
RECORD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` of ``n_folds`` stable folds. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 10-gram benchmark overlap: words covered and items matched."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"), window=10)
    return benchmark.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = fit_language_model(docs.filter(~held_out)).predict(F.col("text"))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "found.lang lang_pred", "found.score score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree (3-word shingles, Jaccard >= 0.9)."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, Similarity(3, 90), count_links=True)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate documents, ignoring whitespace, and flag the one to keep in each group."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into two different SentencePiece segmentations and decode both."""
    return PieceModel.load(spark).encode(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and describe the records read back.

    If ``output`` is given, the normalised archives and their indexes are persisted there.
    """
    with temporary(spark) as outer_scope:
        raw_path = scratch_path(spark)
        seekable_path = output or scratch_path(spark)
        warc.write_pages(read_table(spark, data_dir, "pages"), raw_path)
        failure = (
            warc.normalise(spark, raw_path, seekable_path)
            .filter("error is not null")
            .first()
        )
        if failure:
            raise OSError(f"{failure.source}: {failure.error}")
        records = warc.read_records(
            warc.read_index(spark, seekable_path), seekable_path
        )
        with outer_scope():
            return warc.describe_pages(records)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving layout."""
    pages = read_table(spark, data_dir, "pages")
    rendered = pages.select("page_id", "url", render_html(F.col("html")).alias("page"))
    return rendered.select("page_id", "url", "page.title", "page.text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list the contributing terms, holding out 20% of labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    prediction = fit_lexicon(join_labels(docs, labels, "toxic")).score(F.col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5D) predicted",
        "found.terms",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    score = fit_quality_model(join_labels(docs, labels, "quality")).score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot by id only, plus its shard for ``n_shards + 1``."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(stage(records), n_shards).select(
        *("row.*", F.lit("key").alias("law"), "shard", "slot"),
        shard_of("row.doc_id", n_shards + 1).alias("grown_shard"),
    )
