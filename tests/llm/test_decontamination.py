import re

import pytest

from kithlink.llm.decontamination import Benchmark
from kithlink.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    sort_rows,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    *[(i, generate_text(f"item {i}", 25)) for i in (2, 9, 10)],
    *[
        (11, generate_text("item 2", 12)),
        (12, "Über 42 things"),
        (13, "solo"),
        (13, "solo"),
    ],
    *[(14, None), (15, "?!"), (None, "an item without id")],
]
ROWS = [
    *[(1, None), (2, ""), (3, "... Solo!"), (4, "soloist")],
    *[(5, "über 42 things"), (6, "Über-42, THINGS"), (None, "just an item without id")],
    *[(7, "repeated solo"), (7, "repeated solo"), (7, "same id")],
    (
        8,
        f"{generate_text(8, 60_000)} {BENCHMARK_ITEMS[1][1].upper()}; {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[2][1]}",
    ),
    (9, "solo x " * 3000),
    *[
        (
            100 + i,
            f"{generate_text(i, i)} {apply_random_edits(BENCHMARK_ITEMS[i % 3][1], i, i % 4)} the end",
        )
        for i in range(40)
    ],
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_matches(text):
    """Return the positions of contaminated words and the IDs of the matching benchmark items."""
    words = tokenize(text)
    positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        n = min(len(item), 10)
        ngrams = {item[i : i + n] for i in range(len(item) - n + 1)}
        for start in (i for i in range(len(words)) if n and words[i : i + n] in ngrams):
            positions.update(range(start, start + n))
            item_ids.add(item_id)
    return positions, sorted(str(item_id) for item_id in item_ids - {None})


@pytest.fixture(scope="module")
def benchmark(spark):
    return Benchmark(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA))


@pytest.mark.parametrize(
    "limit", [1 << 20, 1500, 0], ids=["words", "hashes", "filter shards"]
)
def test_scan_matches_brute_force_across_broadcast_thresholds(spark, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, limit)
    benchmark = Benchmark(
        session.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )
    result_df = benchmark.scan(
        with_conflicting_columns(session.createDataFrame(ROWS, DOCUMENTS_SCHEMA))
    )
    expected = (
        (doc_id, len(tokenize(text)), *brute_force_matches(text))
        for doc_id, text in ROWS
    )
    assert sort_rows(result_df.drop("spans")) == sort_rows(
        (i, n, len(positions), item_ids) for i, n, positions, item_ids in expected
    )


def test_prefilter_has_low_false_positive_rate_with_three_million_ngrams(
    spark, monkeypatch
):
    def generate_texts(start, end):
        words = "transform(sequence(1, 109), i -> hex(pmod(xxhash64(id, i), 4096)))"
        return spark.range(start, end, 1, 8).selectExpr(
            "id", f"array_join({words}, ' ')"
        )

    large_benchmark = Benchmark(generate_texts(0, 30_000).toDF("item_id", "text"))
    candidate_counts = []
    original_hash_hits = large_benchmark._hash_hits

    def spy_hash_hits(probes):
        hits_df = original_hash_hits(probes)
        candidate_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(large_benchmark, "_hash_hits", spy_hash_hits)
    result_df = large_benchmark.scan(
        generate_texts(29_999, 33_000).toDF("doc_id", "text")
    ).where("n_hit > 0")
    assert sort_rows(result_df.select("doc_id", "n_hit")) == [(29_999, 109)]
    assert candidate_counts[0] < 0.02 * 3000 * 100


def test_drop_documents_removes_contaminated_documents(benchmark, docs):
    expected = [
        (*row, *["extra"] * len(CONFLICTING_COLUMNS))
        for row in ROWS
        if not brute_force_matches(row[1])[0]
    ]
    assert sort_rows(benchmark.drop_documents(docs)) == sort_rows(expected)


def test_drop_spans_removes_only_contaminated_words(benchmark, docs):
    def get_clean_words(text):
        positions = brute_force_matches(text)[0]
        return tuple(
            word for i, word in enumerate(tokenize(text)) if i not in positions
        )

    cleaned_df = benchmark.drop_spans(docs)
    actual = [row[:2] for row in cleaned_df.collect()]
    assert cleaned_df.columns == docs.columns
    expected = [(doc_id, get_clean_words(text)) for doc_id, text in ROWS]
    assert sort_rows((doc_id, tokenize(text)) for doc_id, text in actual) == sort_rows(
        expected
    )
    assert {(1, None), (3, "... "), (4, "soloist"), (None, "just ")} <= set(actual)


def test_scan_handles_empty_tables(spark, benchmark, docs):
    assert benchmark.scan(docs.limit(0)).isEmpty()
    empty_benchmark = Benchmark(spark.createDataFrame([], "item_id long, text string"))
    assert {row.n_hit for row in empty_benchmark.scan(docs).collect()} == {0}


def test_scan_uses_broadcast_hash_joins_and_no_python_udfs(benchmark, docs, capsys):
    benchmark._occurrences(docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)
