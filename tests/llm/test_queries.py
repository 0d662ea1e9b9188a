"""Tests for the built-in queries and the corpus pipeline, using the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kithlink.llm import queries, queries_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "benchmark_overlap", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in queries.TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        actual = getattr(queries, name)(spark, data_dir)
        assert actual.columns == expected.columns
        assert sort_rows(actual) == sort_rows(expected.fetchall())


@pytest.mark.parametrize(
    "query, table, is_right, fold, least",
    [
        (queries.document_languages, "documents", "lang = lang_pred", (4, 2), 0.99),
        (queries.quality_scores, "labels", "quality = predicted", (4, 2), 0.97),
        (queries.toxicity_scores, "labels", "toxic = predicted", (5, 0), 0.95),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, table, is_right, fold, least):
    ground_truth = queries.read_table(spark, data_dir, table)
    joined = query(spark, data_dir).join(ground_truth, "doc_id", "left")
    rows = joined.select(
        "doc_id", "held_out", "score", F.expr(is_right).alias("right")
    ).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        assert 0 <= row.score <= 1
    outcomes = [row.right for row in rows if row.held_out and row.right is not None]
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert sum(outcomes) >= least * len(outcomes)


def test_every_page_is_archived_and_rendered(spark, data_dir):
    pages = queries.read_table(spark, data_dir, "pages")
    archived = queries.archived_pages(spark, data_dir).select(
        "page_id", "payload_bytes"
    )
    assert sort_rows(archived) == sort_rows(
        pages.select("page_id", F.octet_length("html"))
    )
    texts = [row.text for row in queries.page_texts(spark, data_dir).collect()]
    assert len(texts) == pages.count()
    assert all("©" in text and "</p>" not in text for text in texts)


def test_pipeline_removes_invalid_duplicate_and_contaminated_documents(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 120, lang), lang)
        for i, lang in enumerate(["en", "de"] * 10)
    ]
    benchmark_text = generate_text("item", 15)
    rejected_rows = [
        *[(20, None, "en"), (21, "", None), (22, "1234", "en"), clean_rows[0]],
        *[
            (23, clean_rows[1][1].replace(" ", "", 3), "de"),
            (24, apply_random_edits(clean_rows[2][1], 1, 2), "en"),
        ],
        (25, f"{generate_text(25, 30_000)} {benchmark_text}", "en"),
    ]
    valid_edge_cases = [
        (None, generate_text(26, 50), "en"),
        (27, generate_text(27, 50), None),
    ]
    rows = [(*row, None, None) for row in clean_rows + rejected_rows + valid_edge_cases]
    for table, table_rows in (
        ("documents", rows),
        ("benchmark", [(0, benchmark_text)]),
    ):
        df = spark.createDataFrame(table_rows, queries.TABLES[table])
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "rank", "round_trip"
    )
    retained_rows = clean_rows + valid_edge_cases
    assert sort_rows(encoded) == sort_rows(
        (row[0], rank, True) for row in retained_rows for rank in (1, 2)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_with_conflicting_columns(
    spark, data_dir, name, stage
):
    docs = with_conflicting_columns(
        spark.createDataFrame([], queries.TABLES["documents"])
    )
    result = stage(spark, docs, data_dir)
    assert result.isEmpty()
    assert name == "sentencepiece" or result.columns[5:] == CONFLICTING_COLUMNS
