"""Scores candidate pairs as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kithlink.learning import link_model
from kithlink.sources.folders import Table
from kithlink.sources.store import Commit, Store
from kithlink.streaming.runner import start_stream

SCORES = Table("scores", "pair_id bigint, label boolean, score double")


def score_pairs(
    pairs: DataFrame,
    model: PipelineModel,
    featurizer: link_model.PairDescriber,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each pair's score to ``SCORES``. Results match batch scoring."""

    def append_scores(batch: DataFrame, commit: Commit) -> None:
        commit.add(SCORES, link_model.score(model, featurizer.describe(batch)))

    return start_stream(pairs, store, append_scores, trigger_interval)
