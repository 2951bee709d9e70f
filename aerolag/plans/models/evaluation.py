"""Exact evaluation metrics for binary classifiers."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, floor, try_divide

from aerolag.operators.running import aggregate_preceding_rows, total

# Number of buckets used to partition cumulative counts over the [0, 1] score range.
_NUM_SCORE_BUCKETS = 4096


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix of two boolean columns."""
    return [
        count_if(actual & predicted).alias("true_pos"),
        count_if(~actual & predicted).alias("false_pos"),
        count_if(actual & ~predicted).alias("false_neg"),
        count_if(~actual & ~predicted).alias("true_neg"),
    ]


def recall() -> Column:
    """Compute recall from the ``confusion_counts`` columns, or null if there are no positives."""
    return try_divide("true_pos", col("true_pos") + col("false_neg"))


def count_labels_by_score(
    scored: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Count ``positives``, ``negatives`` and higher-scoring positives (``positives_above``) per distinct score."""
    label_counts = scored.groupBy(col(score_col).alias("score")).agg(
        F.sum(label_col).alias("positives"),
        F.sum(1 - col(label_col)).alias("negatives"),
    )
    bucket = floor(-col("score") * _NUM_SCORE_BUCKETS)
    return aggregate_preceding_rows(
        label_counts,
        [],
        [desc("score")],
        [bucket],
        {"positives_above": total("positives")},
    )


def area_under_roc(scored: DataFrame, label_col: str, score_col: str) -> Column:
    """Compute ROC AUC, or null if only one class is present.

    This is the probability that a positive scores higher than a negative, with ties counting as half.
    """
    u_statistic = "sum(negatives * (positives_above + positives / 2))"
    pair_count = "double(sum(positives)) * sum(negatives)"
    return (
        count_labels_by_score(scored, label_col, score_col)
        .selectExpr(f"try_divide({u_statistic}, {pair_count})")
        .scalar()
    )


def threshold_for_recall(
    scored: DataFrame, label_col: str, score_col: str, target_recall: float
) -> float | None:
    """Return the highest inclusive score threshold that meets ``target_recall``, or None if there are no positives."""
    positives = scored.filter(col(label_col) == 1)
    min_true_positives = math.ceil(Fraction(str(target_recall)) * positives.count())
    meets_target = col("positives_above") + col("positives") >= min_true_positives
    return (
        count_labels_by_score(positives, label_col, score_col)
        .filter(meets_target)
        .agg(F.max("score"))
        .first()[0]
    )
