"""Finds the passages of test sets in training text, and removes them. All of it runs in the JVM.

The hashes of the benchmark's word windows are broadcast. Every window of a training text is hashed
and looked up among them, and a hit counts only after the words themselves have been compared. For
that only the hits are shuffled, or nothing if the words fit the broadcast too.

Hashes that outgrow a broadcast are packed into a Bloom filter, whose false hits are about 1% of the
windows. Those that outgrow even that are cut into shards, and the texts are scanned once for each.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.llm.documents import wrap_rows, text_key, select_texts
from kithlink.operators.bloom import possible_matches, max_filter_capacity
from kithlink.operators.lookup import Lookup
from kithlink.staging import stage

# Everything in ASCII but digits and letters separates words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
# A window's first words are hashed to this many values. That bounds the table that spares most
# positions the hashing of a whole window, to about 40 MB however large the benchmark is.
_N_PREFIX_BUCKETS = 1 << 20
_PREFIX_WORDS = 3


class Benchmark:
    """The windows of the test items, which are rows of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or all of them if it has fewer. A to Z
    count as a to z. An item without words has no window, and a repeated item counts once. An item
    without an id still marks words, but is not listed or counted. Without items nothing is hit, and
    an empty table of documents gives an empty result.
    """

    def __init__(self, items: DataFrame, window: int = 10):
        if not 0 < window < 63:
            raise ValueError("A window has 1 to 62 words")
        listed = items.select(
            F.col("item_id").cast("string").alias("item"),
            _tokenize(F.col("text")).alias("words"),
        )
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))
        )
        windows = (
            listed.filter(F.size("words") > 0)
            .select("item", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", "start", window).alias("window"))
            .agg(F.array_sort(F.collect_set("item")).alias("items"))
            .withColumn("hash", F.xxhash64("window"))
        )
        self._windows = Lookup(
            windows, ["hash"], lengths=F.collect_set(F.size("window"))
        )
        self._hashes = self._windows
        if not self._windows.is_small:
            self._hashes = Lookup(self._windows.table.select("hash"), ["hash"])
        self._lengths = sorted(self._windows.measures["lengths"] or [window])

    def scan(self, docs: DataFrame) -> DataFrame:
        """For every row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

        A word is hit if it lies in any occurrence of a window. ``spans`` are the stretches of hit
        words, from ``start`` (counted from 0) to before ``stop``; ``items`` are the ids, sorted as
        strings, of the items that occur. A null text has no words. Repeated rows stay repeated.
        """
        counted = select_texts(docs).select(
            "doc_id",
            text_key(F.col("text")).alias("text_key"),
            F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
        )
        spans = F.coalesce("spans", F.array())
        n_hit = F.aggregate(
            spans, F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start
        )
        return (
            self._found(docs)
            .attach(counted, "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                spans.alias("spans"),
                F.coalesce("items", F.array()).alias("items"),
            )
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """The rows, with all their columns, in which no word is hit. Null and empty texts stay."""
        found = Lookup(
            self._occurrences(docs).select("text_key").distinct(), ["text_key"]
        )
        keyed = wrap_rows(docs, text_key=text_key(F.col("text")))
        return found.attach(keyed, "anti", stored=True).select("row.*")

    def drop_spans(self, docs: DataFrame) -> DataFrame:
        """All rows and columns, with each hit word and the separators after it cut out of ``text``.

        Other texts, null ones too, are unchanged.
        """
        keyed = wrap_rows(docs, text_key=text_key(F.col("text")))
        text, spans = F.col("row.text"), F.col("spans")
        pieces = F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
        marked = self._found(docs).attach(keyed, "left", stored=True)
        marked = marked.withColumn("pieces", F.when(spans.isNotNull(), pieces))
        clean = F.zip_with(
            F.array_prepend(spans.stop, 0),
            F.array_append(spans.start, F.size("pieces")),
            lambda start, stop: F.array_join(
                F.slice("pieces", start + 1, stop - start), ""
            ),
        )
        cut = F.concat(
            F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), F.array_join(clean, "")
        )
        row = F.col("row").withField(
            "text", F.when(spans.isNull(), text).otherwise(cut)
        )
        return marked.select(row.alias("row")).select("row.*")

    def _found(self, docs: DataFrame) -> Lookup:
        """The spans and items of each different text that has any. Copies merge in each task."""
        positions = F.sequence("start", F.col("start") + F.size("window") - 1)
        hits = self._occurrences(docs).withColumn("position", F.explode(positions))
        found = hits.groupBy("text_key").agg(
            F.sort_array(F.collect_set("position")).alias("hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "items"
            ),
        )
        after_hit = F.transform("hit", lambda position: position + 1)
        spans = F.arrays_zip(
            F.array_except("hit", after_hit).alias("start"),
            F.array_except(after_hit, "hit").alias("stop"),
        )
        return Lookup(
            found.select("text_key", spans.alias("spans"), "items"), ["text_key"]
        )

    def _occurrences(self, docs: DataFrame) -> DataFrame:
        """``text_key``, ``start``, ``window`` and ``items`` of every occurrence of a window."""
        lengths = F.bit_or(F.expr("shiftleft(1L, size(window))")).alias("lengths")
        opening = self._opening(F.col("window"), F.lit(0))
        openings = self._windows.table.groupBy(opening.alias("opening")).agg(lengths)

        # Passing through a generator has the key and the words worked out once per text.
        parsed = F.struct(
            text_key(F.col("text")).alias("text_key"),
            _tokenize(F.col("text")).alias("words"),
        )
        texts = select_texts(docs).select(F.inline(F.array(parsed)))
        starts = F.sequence(
            F.lit(0), F.greatest(F.size("words") - self._lengths[0], F.lit(0))
        )
        probes = (
            texts.withColumn("start", F.explode(starts))
            .withColumn("opening", self._opening(F.col("words"), F.col("start")))
            .join(F.broadcast(openings), "opening")
            .withColumn("length", F.explode(F.lit(self._lengths)))
            .filter(F.getbit("lengths", "length") == 1)
            .selectExpr("text_key", "start", "slice(words, start + 1, length) probe")
            .withColumn("hash", F.xxhash64("probe"))
        )
        if self._windows.is_small:
            return self._windows.attach(probes).filter("probe = window")
        return self._windows.attach(self._hash_hits(probes), stored=True).filter(
            "probe = window"
        )

    def _hash_hits(self, probes: DataFrame) -> DataFrame:
        """The probes that may be windows, staged. One broadcast is in use at a time."""
        if self._hashes.is_small:
            return stage(self._hashes.attach(probes, "semi"))
        n_shards = math.ceil(
            self._hashes.n_rows / max_filter_capacity(probes.sparkSession)
        )
        hits, n_keys = [], self._hashes.n_rows // n_shards
        for shard in range(n_shards):
            in_shard = F.pmod("hash", F.lit(n_shards)) == shard
            hashes = self._hashes.table.filter(in_shard)
            hits.append(
                stage(possible_matches(probes.filter(in_shard), hashes, n_keys))
            )
        return reduce(DataFrame.union, hits)

    def _opening(self, words: Column, start: Column) -> Column:
        first = [
            F.get(words, start + i) for i in range(min(_PREFIX_WORDS, self._lengths[0]))
        ]
        return F.pmod(F.xxhash64(*first), F.lit(_N_PREFIX_BUCKETS))


def _tokenize(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0)
