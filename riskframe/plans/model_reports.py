"""Model inputs, fits, searches, thresholds and prediction tables as named jobs.

Input-layout jobs (scaling, modes, indicator levels) describe the model
table and have SQL statements.  Fits and searches have no SQL form; they
are checked by held-out accuracy, exact properties and reload round trips.
The searches and everything derived from the chosen models come from one
stored training run per input folder (see :mod:`riskframe.plans.training`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import modeling as MD
from riskframe.plans import preset as P
from riskframe.plans import training as T
from riskframe.plans.feature_table import MODEL_TABLE_CTE, model_table

KEY, LABEL = P.KEY, P.LABEL


# ---------------------------------------------------------------- input layout

def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 numeric features median-filled and scaled to mean 0, population std 1 (fit on all rows)."""
    mt = model_table(spark, data_dir)
    pre = MD.fit_preprocessor(mt, P.NUMERIC_FEATURES, [], [])
    return mt.select(KEY, *[pre.scaled(c).alias(c) for c in P.NUMERIC_FEATURES])


def impute_mode_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value (ties to the smallest) and its count for the string and flag features."""
    return MD.column_modes(model_table(spark, data_dir), P.STRING_FEATURES + P.FLAG_FEATURES)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted levels of each string feature after the mode fill; the first is dropped."""
    mt = model_table(spark, data_dir)
    pre = MD.fit_preprocessor(mt, [], P.STRING_FEATURES, [])
    rows = [(c, lvl, i, i > 1) for c in P.STRING_FEATURES for i, lvl in enumerate(pre.levels[c], start=1)]
    return spark.createDataFrame(rows, "column_name string, level string, position int, kept boolean")


def feature_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs before (36) and after indicator encoding."""
    mt = model_table(spark, data_dir)
    pre = MD.fit_preprocessor(mt, [], P.STRING_FEATURES, [])
    after = len(P.NUMERIC_FEATURES) + len(P.FLAG_FEATURES) + sum(len(v) - 1 for v in pre.levels.values())
    return spark.createDataFrame([(len(P.MODEL_FEATURES), after)], "features_before int, features_after int")


# ---------------------------------------------------------------- single fits

def fit_logistic_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression (C = 1) on the training split; every labelled applicant scored."""
    frame = T.modelling_frame(spark, data_dir)
    pre, model = T._fit_logistic(frame.where(F.col("split") == "train"), 1.0, "l2", 1000)
    return T.score_logistic(pre, model, frame, [KEY, "split"]).withColumnRenamed("score", "probability")


# ---------------------------------------------------------------- searches and chosen models

def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of held-out AUC for the eight logistic settings, ranked."""
    return T.logistic_run(spark, data_dir).table("search")


def grid_search_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out and training AUC for the 32 boosted-tree settings, ranked."""
    return T.trees_run(spark, data_dir).table("search")


def cv_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, each held-out fold's best ROC threshold and their mean (fold -1)."""
    return (T.logistic_run(spark, data_dir).table("cv_threshold")
            .unionByName(T.trees_run(spark, data_dir).table("cv_threshold")))


def train_default_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV AUC, threshold and test metrics of the chosen logistic and boosted-tree models."""
    return T.summary(T.logistic_run(spark, data_dir), T.trees_run(spark, data_dir))


# ---------------------------------------------------------------- SQL statements

def _standardize_sql() -> str:
    med = ", ".join(f"median({c}::DOUBLE) AS md_{c}" for c in P.NUMERIC_FEATURES)
    filled = ", ".join(f"coalesce({c}::DOUBLE, md_{c}) AS {c}" for c in P.NUMERIC_FEATURES)
    stats = ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in P.NUMERIC_FEATURES)
    z = ", ".join(f"CASE WHEN sd_{c} IS NULL OR sd_{c} = 0 THEN 0.0 ELSE ({c} - mu_{c}) / sd_{c} END AS {c}"
                  for c in P.NUMERIC_FEATURES)
    return f"""WITH {MODEL_TABLE_CTE},
mm AS (SELECT {med} FROM mt),
fl AS (SELECT SK_ID_CURR, {filled} FROM mt, mm),
st AS (SELECT {stats} FROM fl)
SELECT SK_ID_CURR, {z} FROM fl, st"""


STANDARDIZE_NUMERIC_SQL = _standardize_sql()


def _modes_cte() -> str:
    stacks = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, "
        f"{(c + '::DOUBLE') if c in P.FLAG_FEATURES else 'NULL::DOUBLE'} AS num FROM mt"
        for c in P.STRING_FEATURES + P.FLAG_FEATURES)
    return f"""{MODEL_TABLE_CTE},
sv AS ({stacks}),
vc AS (SELECT column_name, value, num, count(*) AS k FROM sv WHERE value IS NOT NULL GROUP BY column_name, value, num),
modes AS (SELECT column_name, value AS mode_value, k AS mode_count FROM (
            SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, num, value) AS rk FROM vc)
          WHERE rk = 1)"""


IMPUTE_MODE_CATEGORICAL_SQL = f"WITH {_modes_cte()}\nSELECT column_name, mode_value, mode_count::BIGINT AS mode_count FROM modes"


def _levels_cte() -> str:
    filled = " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, (SELECT mode_value FROM modes "
        f"WHERE column_name = '{c}')) AS level FROM mt" for c in P.STRING_FEATURES)
    return f"{_modes_cte()},\nlv AS ({filled})"


ONE_HOT_LEVELS_SQL = f"""WITH {_levels_cte()}
SELECT column_name, level,
       row_number() OVER (PARTITION BY column_name ORDER BY level)::INTEGER AS position,
       row_number() OVER (PARTITION BY column_name ORDER BY level) > 1 AS kept
FROM lv WHERE level IS NOT NULL"""

FEATURE_COUNT_REPORT_SQL = f"""WITH {_levels_cte()}
SELECT {len(P.MODEL_FEATURES)}::INTEGER AS features_before,
       ({len(P.NUMERIC_FEATURES) + len(P.FLAG_FEATURES)} + count(*) - {len(P.STRING_FEATURES)})::INTEGER AS features_after
FROM lv WHERE level IS NOT NULL"""
