"""Delivered model scores: the current score of each applicant under each model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "SK_ID_CURR"


def current_scores(scores: DataFrame, key: str = KEY, model: str = "model_name",
                   stamp: str = "scored_at", delivery: str = "score_id") -> DataFrame:
    """One row per applicant and model: the delivery with the latest stamp.

    Ties on the stamp go to the larger delivery id; exact repeats collapse.
    A late delivery with an older stamp never wins.  ``max`` over a struct
    compares field by field and aggregates partially on the map side, so a
    heavily re-scored applicant costs no more than one row per map task.
    """
    latest = scores.groupBy(key, model).agg(
        F.max(F.struct(F.col(stamp), F.col(delivery), F.col("score"))).alias("_latest"))
    return latest.select(
        key, model,
        F.col("_latest")[delivery].alias(delivery),
        F.col("_latest.score").alias("score"),
        F.col("_latest")[stamp].alias(stamp),
    )


def scored_outcomes(current: DataFrame, applicants: DataFrame, key: str = KEY,
                    label: str = "TARGET") -> DataFrame:
    """Current scores joined to applicants with a known outcome; NULL scores drop out."""
    outcomes = applicants.where(F.col(label).isNotNull()).select(key, label)
    return (current.where(F.col("score").isNotNull())
            .join(outcomes, on=key, how="inner"))
