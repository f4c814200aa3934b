"""What does a default model owe to history that was loaded only after scoring?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans import preset as P
from riskframe.plans import training as T
from riskframe.plans.feature_table import model_table
from riskframe.plans.point_in_time import COUNTS, PRESENCE, history_at_scoring
from riskframe.session import materialize, run_folder

HISTORY_FEATURES = [*COUNTS, *PRESENCE]


def scored_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model-table rows of applicants that were ever scored, split into training and test rows.

    ``scored_at`` is the first score of any model, and ``then`` holds the
    history features as they stood at that moment.
    """
    first = history_at_scoring(spark, data_dir).groupBy(P.KEY).agg(
        F.min(F.struct("scored_at", *HISTORY_FEATURES)).alias("then"))
    rows = model_table(spark, data_dir).join(first, P.KEY)
    return T.split_and_fold(rows.withColumn("scored_at", F.col("then.scored_at")))


def retrain_without_later_knowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default by two models: one that knows the history of today, one that of scoring time.

    Both are fitted on the same applicants with the same settings. The second
    one is saved with its inputs; no later record can change what it says.
    """
    now = scored_applicants(spark, data_dir)
    then = now.withColumns({c: F.col(f"then.{c}") for c in HISTORY_FEATURES})
    scores = {}
    for name, frame in (("then", then), ("now", now)):
        inputs, model = T._fit_logistic(frame.where(F.col("split") == "train"), 1.0, "l2", 1000)
        scores[name] = T.score_logistic(inputs, model, frame, [P.KEY]).withColumnRenamed("score", f"probability_{name}")
        if name == "then":
            folder = run_folder(spark, "saved_models/history_at_scoring")
            model.save(f"{folder}/model")
            spark.createDataFrame(inputs.to_rows(), "kind string, column_name string, value string, position int"
                                  ).write.parquet(f"{folder}/inputs")
    return materialize(now.select(P.KEY, P.LABEL, "split", "scored_at").join(scores["then"], P.KEY).join(scores["now"], P.KEY))
