"""Shared DataFrame helpers for row keys, labels and bounded sampling."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlink.operators.lookup import Lookup

log = logging.getLogger(__name__)

# Approximate minimum candidate pool size, so that sampling variance does not underfill tiny samples.
_MIN_SAMPLE_ROWS = 200


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def text_key(text: Column) -> Column:
    """Return a 16-byte content hash of the text, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text``, so rows with duplicate or null ids are distinguished by text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64(text), F.crc32(text))))


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add helper columns without name collisions."""
    helper_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(F.struct("*").alias("row"), *helper_cols)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags``, which has a ``row_key`` and ``kept`` flag per row.

    If duplicates of a row have conflicting flags, exactly one copy is kept.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        F.bool_or("kept").alias("once"), F.bool_and("kept").alias("all")
    )
    keys_to_filter = Lookup(
        flags_by_key.filter("not all").drop("all"),
        ["row_key"],
        n_repeated=F.count_if("once"),
    )
    joined = keys_to_filter.attach(
        wrap_rows(docs, row_key=row_key()), "left", stored=True
    )
    filtered = joined.filter("once is null")
    if keys_to_filter.measures["n_repeated"]:
        filtered = filtered.unionByName(
            joined.filter("once").dropDuplicates(["row_key"])
        )
    return filtered.select("row.*")


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join on ``doc_id`` and return ``text`` with a binary ``label`` from ``labels[label_col]``.

    Labels are deduplicated. Documents with missing or conflicting labels are dropped.
    """
    label = F.col(label_col)
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    return (
        Lookup(valid_labels, ["doc_id"])
        .attach(select_texts(docs), stored=True)
        .select("text", "label")
    )


def count_labels(examples: DataFrame, max_labels: int = 2) -> dict:
    """Return the row count of each non-null ``label``, sorted by label.

    Keeps only the ``max_labels`` most frequent labels, breaking ties by label, and logs a warning
    if any are dropped.
    """
    label_counts = examples.filter("label is not null").groupBy("label").count()
    top_labels = (
        label_counts.orderBy(F.desc("count"), "label").limit(max_labels + 1).collect()
    )
    if len(top_labels) > max_labels:
        message = (
            "Only the %d commonest labels are learned; the next is %r with %d rows"
        )
        log.warning(message, max_labels, *top_labels[-1])
    return dict(sorted(top_labels[:max_labels]))


def sample_by_label(
    examples: DataFrame, counts: dict, max_rows: int, max_bytes: int
) -> DataFrame:
    """For each label, sample up to ``max_rows`` distinct texts totaling at most ``max_bytes``.

    Texts are deduplicated and ranked by hash, so the sample is independent of partitioning. Only
    about twice the sample size is shuffled: labels with more rows than that in ``counts`` are first
    downsampled at a rate based on their distinct text count, which duplicates do not affect. Each
    row includes its 1-based ``rank`` within its label.
    """
    text_hash = F.xxhash64("text")
    pool_size = max(2 * max_rows, _MIN_SAMPLE_ROWS)
    candidates = examples.filter(
        F.col("label").isin(list(counts)) & (F.octet_length("text") <= max_bytes)
    )
    if max(counts.values(), default=0) > pool_size:
        n_texts = dict(
            candidates.groupBy("label")
            .agg(F.approx_count_distinct(text_hash))
            .collect()
        )
        rates = [
            F.lit(x)
            for label in counts
            for x in (label, pool_size / n_texts.get(label, 1))
        ]
        candidates = candidates.filter(
            text_hash / 2.0**64 + 0.5 <= F.create_map(*rates)[F.col("label")]
        )
    running_window = (
        Window.partitionBy("label")
        .orderBy(text_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates.select("label", F.make_valid_utf8("text").alias("text"))
        .distinct()
        .withColumn("rank", F.row_number().over(running_window))
        .withColumn("spent", F.sum(F.octet_length("text")).over(running_window))
        .filter((F.col("rank") <= max_rows) & (F.col("spent") <= max_bytes))
        .drop("spent")
    )
