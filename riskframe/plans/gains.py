"""Gains of delivered scores: how many defaults the riskiest applicants capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.joins import bounded_broadcast
from riskframe.operators.ordered import global_row_number, value_buckets
from riskframe.operators.scores import scored_outcomes
from riskframe.plans import preset as P
from riskframe.plans.score_reports import CURRENT_SCORES_CTE, current_delivered_scores
from riskframe.sources.tables import applicants


def gains_by_decile(scored: DataFrame) -> DataFrame:
    """Expected and observed defaults per model and score decile; decile 1 is the riskiest.

    ``scored`` holds ``SK_ID_CURR, model_name, score, TARGET`` without missing
    values. Equal scores are ordered by applicant, so sizes of deciles differ by
    at most one. The order is cut into slices; no model's scores are sorted in
    one task.
    """
    by_risk = value_buckets(scored.withColumn("safety", F.lit(0.0) - F.col("score")), ["model_name"], "safety")
    ranked = global_row_number(by_risk, ["model_name"], ["safety", P.KEY], "_bucket")
    sizes = bounded_broadcast(scored.groupBy("model_name").agg(F.count("*").alias("n")))
    deciles = ranked.join(sizes, "model_name").groupBy(
        "model_name", F.expr("cast(1 + (10 * (_rank - 1)) div n as int)").alias("decile")).agg(
        F.count("*").alias("applicants"), F.count_if(F.col(P.LABEL) == 1).alias("defaults"),
        F.sum("score").alias("expected_defaults"), F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    model = Window.partitionBy("model_name")
    so_far = F.sum("defaults").over(model.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rate, all_defaults = F.col("defaults") / F.col("applicants"), F.sum("defaults").over(model)
    return deciles.select(
        "*", rate.alias("default_rate"),
        F.try_divide(rate, all_defaults / F.sum("applicants").over(model)).alias("lift"),
        F.try_divide(so_far, all_defaults).alias("captured"))


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains of the current scores of each delivered model over applicants with a known outcome."""
    return gains_by_decile(scored_outcomes(current_delivered_scores(spark, data_dir), applicants(spark, data_dir)))


SCORE_GAINS_SQL = f"""WITH {CURRENT_SCORES_CTE},
a AS (SELECT SK_ID_CURR, any_value(TARGET) AS TARGET FROM application GROUP BY SK_ID_CURR),
r AS (SELECT model_name, score, TARGET, count(*) OVER (PARTITION BY model_name) AS n,
             row_number() OVER (PARTITION BY model_name ORDER BY score DESC, SK_ID_CURR) AS place
      FROM cur JOIN a USING (SK_ID_CURR) WHERE TARGET IS NOT NULL AND score IS NOT NULL),
d AS (SELECT model_name, (1 + 10 * (place - 1) // n)::INTEGER AS decile, count(*) AS applicants,
             count(*) FILTER (WHERE TARGET = 1) AS defaults, sum(score) AS expected_defaults,
             min(score) AS min_score, max(score) AS max_score FROM r GROUP BY ALL),
t AS (SELECT model_name, sum(applicants) AS n, sum(defaults) AS k FROM d GROUP BY model_name)
SELECT d.*, defaults / applicants AS default_rate, defaults / applicants / nullif(k / n, 0) AS lift,
       sum(defaults) OVER (PARTITION BY model_name ORDER BY decile) / nullif(k, 0) AS captured
FROM d JOIN t USING (model_name)"""
