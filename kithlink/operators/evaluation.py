"""Binary classification metrics for link prediction scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlink.operators.ordering import exclusive_running_sum


def score_quality(
    scored: DataFrame, group_cols: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute counts, mean scores, AUC, precision and recall per group from ``score`` and ``label``.

    The AUC is exact: the probability that a positive scores above a negative, with ties counting
    half. Scores at or above ``threshold`` are predicted positive. Unlabeled rows are ignored.
    """
    score, label = F.col("score"), F.col("label")
    counts_by_score = (
        scored.filter(label.isNotNull())
        .groupBy(*group_cols, "score")
        .agg(F.count_if(label).alias("trues"), F.count_if(~label).alias("falses"))
    )
    positives = F.col("trues").cast("double")
    negatives = F.col("falses").cast("double")
    u_statistic = F.sum(positives * (F.col("falses_below") + negatives / 2))
    true_positives = F.sum(F.when(score >= threshold, positives).otherwise(0.0))
    predicted_positives = F.sum(F.when(score >= threshold, positives + negatives))
    return (
        exclusive_running_sum(
            counts_by_score, group_cols, ["score"], "falses", "falses_below"
        )
        .groupBy(*group_cols)
        .agg(
            F.coalesce(F.sum("trues"), F.lit(0)).alias("n_true"),
            F.coalesce(F.sum("falses"), F.lit(0)).alias("n_false"),
            F.try_divide(F.sum(score * positives), F.sum(positives)).alias("mean_true"),
            F.try_divide(F.sum(score * negatives), F.sum(negatives)).alias(
                "mean_false"
            ),
            F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
            F.try_divide(true_positives, predicted_positives).alias("precision"),
            F.try_divide(true_positives, F.sum(positives)).alias("recall"),
        )
    )


def score_auc(pairs: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Evaluate each score column against ``label``, returning one row of metrics per column."""
    scores = pairs.select("label", *[F.col(name).cast("double") for name in score_cols])
    metrics = score_quality(
        scores.unpivot("label", list(score_cols), "score_name", "score"), ["score_name"]
    )
    score_names = pairs.sparkSession.range(1).select(
        F.explode(F.lit(list(score_cols))).alias("score_name")
    )
    all_metrics = score_names.join(metrics, "score_name", "left").fillna(
        0, ["n_true", "n_false"]
    )
    return all_metrics.drop("precision", "recall")
