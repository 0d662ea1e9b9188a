"""SentencePiece encoding and decoding, with sampling of distinct segmentations.

Training on several segmentations of a text (subword regularisation) makes a model robust to how
words are split. Sampling without replacement avoids duplicates, and the inclusion probabilities
give unbiased estimates of sums: weight each segmentation by ``exp(log_prob - log_inclusion)``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlink.filesystem import Location
from kithlink.llm.batches import iter_batch_slices
from kithlink.llm.documents import select_texts
from kithlink.llm.lattice import Lattice, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SAMPLE_SCHEMA = (
    "doc_id long, rank int, ids array<int>, n_tokens long, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model, shipped to executors in the task closure."""

    content: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> PieceModel:
        """Read a model from any path; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    f"Give a model's path, or set TOKENIZER_DIR for {DEFAULT_MODEL}"
                )
            return cls(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())
        return cls(Location(spark, path).require("tokenizer model").read_bytes())

    def encode(
        self, docs: DataFrame, k: int = 2, alpha: float = 0.5, seed: int = 0
    ) -> DataFrame:
        """Sample ``k`` distinct segmentations of each full text, or all of them if it has fewer.

        Each row has ``doc_id``, the 1-based ``rank`` in sampling order, the piece ``ids``,
        ``n_tokens``, ``log_prob``, ``log_inclusion``, and ``round_trip`` (whether decoding
        reproduces the text). A lower ``alpha`` makes unusual segmentations more likely.

        Sampling depends only on ``seed``, ``doc_id`` and the text, so task retries are
        deterministic and duplicate rows get the same segmentations. A null id is a valid key. A
        null or empty text yields one empty segmentation, and an empty DataFrame yields no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        model_bytes = self.content

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = None
            for batch in batches:
                vocabulary = vocabulary or Vocabulary(model_bytes, alpha)
                for batch_slice in iter_batch_slices(batch["text"]):
                    yield _sample_batch(vocabulary, batch[batch_slice], k)

        seeded = select_texts(docs).withColumn(
            "seed", F.xxhash64(F.lit(seed), "doc_id")
        )
        sanitised = seeded.withColumn("text", F.make_valid_utf8("text"))
        return sanitised.mapInArrow(encode_batches, _SAMPLE_SCHEMA)

    def decode(self, ids: Column) -> Column:
        """Decode an array of piece ids to text, replacing invalid UTF-8 with U+FFFD.

        Returns null if the array is null or contains a null or out-of-vocabulary id.
        """
        model_bytes = self.content

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(model_bytes)

            def decode_row(row: pa.ListScalar) -> str | None:
                if not row.is_valid or row.values.null_count:
                    return None
                piece_ids = row.values.to_numpy()
                in_vocabulary = (piece_ids >= 0) & (
                    piece_ids < len(vocabulary.log_weights)
                )
                return vocabulary.decode(piece_ids) if in_vocabulary.all() else None

            for batch in batches:
                yield pa.array(map(decode_row, batch), pa.string())

        return F.arrow_udf(decode_batches, "string")(ids)


def _sample_batch(
    vocabulary: Vocabulary, docs: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    texts = docs["text"].to_pylist()
    lattice = Lattice(vocabulary, [vocabulary.normalise(text) for text in texts])
    per_doc = lattice.sample(docs["seed"].to_numpy().view(np.uint64), k)
    rows, ranks, samples = zip(
        *(
            (row, *ranked)
            for row, sampled in enumerate(per_doc)
            for ranked in enumerate(sampled, 1)
        )
    )
    lengths = [len(sample.ids) for sample in samples]
    ids = np.concatenate([sample.ids for sample in samples])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(list(rows)),
            "rank": pa.array(ranks, pa.int32()),
            "ids": pa.ListArray.from_arrays(
                np.cumsum([0, *lengths], dtype=np.int32), ids
            ),
            "n_tokens": lengths,
            "log_prob": [sample.log_prob for sample in samples],
            "log_inclusion": [sample.log_inclusion for sample in samples],
            "round_trip": [
                vocabulary.decode(s.ids) == texts[row] for row, s in zip(rows, samples)
            ],
        }
    )
