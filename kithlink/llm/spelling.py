"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Neighbours are found with asymmetric signatures (Qin et al. 2011, "Efficient Exact Edit Similarity
Query Processing with the Asymmetric Signature Scheme"). For each pair, the shorter or equal-length
word emits two disjoint chunks of q letters, and the other emits its positional q-grams. A single
edit leaves one chunk intact and shifts it by at most one position, so joining on signatures finds
all candidate pairs, which are then verified.

q is half the word length, but thousands of words may still share a chunk. Such buckets are split
recursively before joining: the remainders after removing the chunk are still one edit apart, so
they are chunked again. This keeps the candidate count proportional to the words and true pairs.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.llm.documents import select_texts
from kithlink.operators.lookup import Lookup
from kithlink.settings import full_parallelism
from kithlink.staging import stage, stage_with_metrics, temporary

_LETTER = r"[A-Za-zÀ-ÿ]"
# A bucket is split again if its signature count or remainder length exceeds these limits.
_BUCKET_ROWS, _REST_LETTERS = 1024, 256
# Each bucket level has its own lookup, and they all share one query plan.
_LOOKUP_SHARE = 0.25


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Texts are not truncated. Null and empty texts yield no words, and
    duplicate rows are not deduplicated.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{_LETTER}{{{min_length},}}+"), 0)
    token = F.col("run")
    # ``translate`` is slow, so apply it only to the few words that need it.
    word = (
        F.when(F.octet_length(token) == F.length(token), F.lower(token))
        .when(
            token.rlike("[A-Z]"), F.translate(token, ascii_uppercase, ascii_lowercase)
        )
        .otherwise(token)
    )
    exploded = select_texts(docs).select("doc_id", F.explode(tokens).alias("run"))
    return exploded.select("doc_id", word.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return the count ``n`` of each ``word`` that meets ``min_length`` and ``min_count``."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate is not pushed below the aggregation, so each word is computed only once.
    return counts.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )


def find_single_edit_pairs(
    vocabulary: DataFrame, checks_per_row: int = 16
) -> DataFrame:
    """Return all distinct word pairs at Levenshtein distance 1, measured in code points.

    ``vocabulary`` has a unique ``word`` and its count ``n``. In the result these hold the shorter
    word (the lexicographically smaller on ties), paired with ``other`` and ``other_n``. A bucket is
    verified once it needs at most ``checks_per_row`` comparisons per signature. This setting only
    affects performance.
    """
    signatures = _extend_signatures(_initial_signatures(vocabulary))
    finalised = []
    while True:
        signatures = stage(signatures)
        oversized = Lookup(
            _oversized_buckets(signatures, checks_per_row), ["bucket"], _LOOKUP_SHARE
        )
        if not oversized.n_rows:
            return _verified(reduce(DataFrame.unionByName, finalised, signatures))
        finalised.append(oversized.attach(signatures, "anti", stored=True))
        signatures = _extend_signatures(
            oversized.attach(signatures, "semi", stored=True)
        )


def group_variants(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """Map each ``word`` to its preferred spelling ``form`` and canonical spelling ``root``.

    The form is the most frequent neighbour at edit distance 1, with ties broken by code point,
    provided it occurs at least ``ratio`` times as often. Otherwise ``form`` and its count
    ``form_n`` are null. The root is found by following forms transitively. The result also has the
    word count ``n`` and neighbour count ``n_near``. Counts of duplicate words are summed, rows with
    a null word or without a positive ``n`` are dropped, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            f"The ratio must exceed 1, or forms could go in circles: {ratio}"
        )
    by_word = vocabulary.filter("word is not null and n > 0").groupBy("word")
    with temporary(vocabulary.sparkSession) as outer_scope:
        words = stage(by_word.agg(F.sum("n").cast("long").alias("n")))
        edges = F.array(
            F.struct("word", "other", "other_n"),
            F.expr("struct(other as word, word as other, n as other_n)"),
        )
        best = F.min(F.struct(-F.col("other_n"), "other", "other_n"))
        neighbours = (
            find_single_edit_pairs(words).select(F.inline(edges)).groupBy("word")
        )
        neighbours = neighbours.agg(F.count("*").alias("n_near"), best.alias("best"))
        form = F.when(F.col("best.other_n") >= ratio * F.col("n"), F.col("best"))
        with_forms = words.join(neighbours, "word", "left").select(
            "word",
            form["other"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["other_n"].alias("form_n"),
        )
        with_forms = stage(with_forms)
        with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left").select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )
        with outer_scope():
            return stage(with_roots)


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Apply :func:`group_variants` to the long, frequent words from :func:`extract_words`."""
    return group_variants(
        count_words(extract_words(docs, min_length), min_length, min_count), ratio
    )


def _initial_signatures(vocabulary: DataFrame) -> DataFrame:
    """Expand each word into one chunk-side row and two gram-side rows with ``excess`` 0 and 1.

    ``size`` is the length of the remainder (``rest``) on the chunk side of the ``bucket``, and
    ``n_before`` is the remainder's offset within the word.
    """
    roles = F.expr(
        "inline(array(struct(true, 0), struct(false, 0), struct(false, 1))) as (is_chunk, excess)"
    )
    words = vocabulary.select("word", "n").repartition(
        full_parallelism(vocabulary.sparkSession), "word"
    )
    expanded = words.select("*", roles).withColumn(
        "size", F.length("word") - F.col("excess")
    )
    initial_exprs = "word as rest", "0 as n_before", "xxhash64(size) as bucket"
    return expanded.filter("size >= 0").selectExpr("*", *initial_exprs)


def _extend_signatures(signatures: DataFrame) -> DataFrame:
    """Remove a chunk, or the corresponding q-gram, from each remainder and hash it into the bucket.

    The chunks are the first and last q letters. Only one positional q-gram per chunk needs to be
    shuffled: an insertion that shifts the first chunk also shifts the second and leaves it intact.
    A remainder shorter than two letters has empty chunks and is left unchanged.
    """
    q = F.shiftright("size", 1)
    chunk_no = F.col("chunk_no")
    chunk_start = chunk_no * (F.col("size") - q)

    def aligns_with_chunk(start: Column) -> Column:
        return start - chunk_start == chunk_no * F.col("excess")

    gram_starts = F.filter(
        F.sequence(F.lit(0), F.length("rest") - q), aligns_with_chunk
    )
    starts = F.when(F.col("is_chunk"), F.array(chunk_start)).otherwise(gram_starts)
    exploded = signatures.withColumn("chunk_no", F.explode(F.lit([0, 1])))
    start_pos = F.col("start") + 1
    return exploded.withColumn("start", F.explode(starts)).select(
        *("word", "n", "is_chunk", "excess"),
        (F.col("size") - q).alias("size"),
        (F.col("n_before") + (1 - chunk_no) * q).alias("n_before"),
        F.overlay("rest", F.lit(""), start_pos, q).alias("rest"),
        F.xxhash64("bucket", chunk_no, F.substring("rest", start_pos, q)).alias(
            "bucket"
        ),
    )


def _oversized_buckets(signatures: DataFrame, checks_per_row: int) -> DataFrame:
    """Return the buckets that are cheaper to split again than to verify."""
    n_chunks = F.count_if("is_chunk")
    n_rows = F.count("*")
    is_oversized = (
        (n_rows > _BUCKET_ROWS)
        | (n_chunks / n_rows * (n_rows - n_chunks) > checks_per_row)
        | ((F.max("size") > _REST_LETTERS) & (F.min("word_hash") < F.max("word_hash")))
    )
    splittable = signatures.filter("size > 1").withColumn(
        "word_hash", F.xxhash64("word")
    )
    flagged = splittable.groupBy("bucket").agg(is_oversized.alias("is_crowded"))
    return flagged.filter("is_crowded").select("bucket")


def _verified(signatures: DataFrame) -> DataFrame:
    """Return the pairs that share a bucket and have edit distance 1.

    The remainders must be one edit apart and the surrounding letters must be equal. This makes the
    result safe against bucket hash collisions and avoids edit distances on very long strings.
    """

    def affixes(word_col: str, rest_col: str) -> Column:
        return F.overlay(word_col, F.lit(""), F.col("n_before") + 1, F.length(rest_col))

    join_keys = ["bucket", "n_before", "size"]
    chunks = signatures.filter("is_chunk").select(*join_keys, "word", "n", "rest")
    grams = signatures.filter("not is_chunk").selectExpr(
        *join_keys, "excess", "word as other", "n as other_n", "rest as other_rest"
    )
    affixes_match = affixes("word", "rest") == affixes("other", "other_rest")
    is_one_edit_apart = (F.levenshtein("rest", "other_rest", 1) == 1) & affixes_match
    candidates = grams.join(chunks.hint("merge"), join_keys).filter(
        "excess = 1 or word < other"
    )
    return (
        candidates.filter(is_one_edit_apart)
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form, using pointer jumping (path doubling)."""
    pointers = with_forms.filter("form is not null").selectExpr("word", "form as root")
    while True:
        next_lookup = Lookup(
            pointers.selectExpr("word as root", "root as next"), ["root"]
        )
        joined = next_lookup.attach(pointers, "left", stored=True)
        joined, metrics = stage_with_metrics(joined, n=F.count("next"))
        pointers = joined.select("word", F.coalesce("next", "root").alias("root"))
        if not metrics["n"]:
            return pointers
