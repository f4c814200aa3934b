"""Credit history as it stood when each score was made.

Retraining a model on today's history would let it see credits that were
loaded after the score it is compared with. These features count only what was
loaded by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import exact_count_if
from riskframe.operators.ordered import running_totals, value_buckets
from riskframe.plans import preset as P
from riskframe.sources.tables import read_table

# Earlier applications counted: output column -> exact contract type and decision.
PREVIOUS_COUNTS = {
    "prev_cnt_consumer_approved": ("Consumer loans", "Approved"),
    "prev_cnt_revolving_refused": ("Revolving loans", "Refused"),
    "prev_cnt_revolving_canceled": ("Revolving loans", "Canceled"),
    "prev_cnt_cash_refused": ("Cash loans", "Refused"),
}
COUNTS = ["bur_cnt_active", *PREVIOUS_COUNTS]
# Presence flags and the row counts behind them.
PRESENCE = {"bur_has_history": "bur_rows", "prev_has_history": "prev_rows"}


def history_as_of(scores: DataFrame, bureau: DataFrame, previous: DataFrame) -> DataFrame:
    """History features of every score, from rows loaded at or before ``scored_at``.

    One row per ``score_id``. History is first counted per applicant and load
    time. Scores then join the counts as further points in time, and running
    totals over time slices give each score what came before it, so that
    neither an applicant with many credits nor one with many scores is handled
    in one task. A score without an applicant or a time gets zeros, and history
    rows without them count nowhere.
    """
    totals = [*COUNTS, *PRESENCE.values()]
    scores = scores.dropDuplicates(["score_id"]).select("score_id", P.KEY, "model_name", "scored_at")
    loaded = [P.KEY, F.col("loaded_at").alias("at")]
    credits = bureau.groupBy(*loaded).agg(
        exact_count_if(F.col("CREDIT_ACTIVE") == "Active").alias("bur_cnt_active"), F.count("*").alias("bur_rows"))
    applications = previous.groupBy(*loaded).agg(*[
        exact_count_if((F.col("NAME_CONTRACT_TYPE") == kind) & (F.col("NAME_CONTRACT_STATUS") == decision)).alias(name)
        for name, (kind, decision) in PREVIOUS_COUNTS.items()], F.count("*").alias("prev_rows"))
    known = (F.col(P.KEY).isNotNull()) & (F.col("scored_at").isNotNull())
    moments = scores.where(known).withColumn("at", F.col("scored_at"))
    events = (credits.unionByName(applications, allowMissingColumns=True).where(f"{P.KEY} is not null and at is not null")
              .unionByName(moments, allowMissingColumns=True).fillna(0, totals))
    summed = running_totals(value_buckets(events, [], "at"), [P.KEY], "at", totals).where("scored_at is not null")
    unknown = scores.where(~known).select("*", *[F.lit(0).cast("long").alias(f"{c}_cum") for c in totals])
    return summed.select(unknown.columns).union(unknown).select(
        "score_id", P.KEY, "model_name", "scored_at", *[F.col(f"{c}_cum").alias(c) for c in COUNTS],
        *[(F.col(f"{rows}_cum") > 0).cast("long").alias(flag) for flag, rows in PRESENCE.items()])


def history_at_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features of every delivered score, without later knowledge."""
    return history_as_of(*(read_table(spark, data_dir, t) for t in ("model_scores", "bureau", "previous_application")))


HISTORY_AT_SCORING_SQL = f"""
WITH s AS (SELECT DISTINCT score_id, SK_ID_CURR, model_name, scored_at FROM model_scores),
b AS (SELECT score_id, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS bur_cnt_active
      FROM s JOIN bureau h ON h.SK_ID_CURR = s.SK_ID_CURR AND h.loaded_at <= s.scored_at GROUP BY score_id),
p AS (SELECT score_id, {", ".join(
    f"count(*) FILTER (WHERE NAME_CONTRACT_TYPE = '{kind}' AND NAME_CONTRACT_STATUS = '{decision}') AS {name}"
    for name, (kind, decision) in PREVIOUS_COUNTS.items())}
      FROM s JOIN previous_application h ON h.SK_ID_CURR = s.SK_ID_CURR AND h.loaded_at <= s.scored_at GROUP BY score_id)
SELECT s.*, {", ".join(f"coalesce({c}, 0)::BIGINT AS {c}" for c in COUNTS)},
       (b.score_id IS NOT NULL)::BIGINT AS bur_has_history, (p.score_id IS NOT NULL)::BIGINT AS prev_has_history
FROM s LEFT JOIN b USING (score_id) LEFT JOIN p USING (score_id)"""
