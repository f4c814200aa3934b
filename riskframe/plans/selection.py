"""Feature selection by association with default, and the train/test design.

Association is measured on the feature table before any recoding (the
preparation step keeps that order).  The ``*_SQL`` constants state results
that plain SQL can express (chi-square, Pearson, the split and folds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import association as A
from riskframe.operators import sampling as M
from riskframe.plans import preset as P
from riskframe.plans.feature_table import FEATURE_TABLE_CTE, feature_table, model_table
from riskframe.sources.tables import applicants, labelled


def _labelled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    ft = labelled(feature_table(spark, data_dir))
    return ft, [c for c in ft.columns if c not in (P.KEY, P.LABEL)]


def pair_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned contingency of every feature with default: ``feature, n, feature_levels, chi2``."""
    ft, features = _labelled_features(spark, data_dir)
    return A.association_with_target(ft, features, P.LABEL).select(
        "feature", "n", F.col("r").alias("feature_levels"), "chi2")


def phik_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phi-k of every feature with default, the measure used to rank features."""
    ft, features = _labelled_features(spark, data_dir)
    return A.association_with_target(ft, features, P.LABEL).select("feature", "phik")


def phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phi-k for every pair of model-table columns (36 features and the outcome)."""
    mt = model_table(spark, data_dir)
    return A.association_matrix(mt, P.MODEL_FEATURES + [P.LABEL])


def ranked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature with its phi-k with default and its rank (1 = strongest)."""
    ft, features = _labelled_features(spark, data_dir)
    assoc = A.association_with_target(ft, features, P.LABEL).select("feature", "phik")
    return A.rank_by_association(assoc)


def rank_features_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 features most associated with default, in rank order."""
    return ranked_features(spark, data_dir).where(F.col("importance_rank") <= P.TOP_FEATURES).select(
        "importance_rank", "feature", "phik")


def _top_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    ranked = ranked_features(spark, data_dir).where(F.col("importance_rank") <= P.TOP_FEATURES)
    top = [r["feature"] for r in ranked.orderBy("importance_rank").select("feature").collect()]
    ft = feature_table(spark, data_dir)
    return A.association_matrix(ft, top), top


def high_association_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs among the top 41 features with phi-k above 0.7, strongest first."""
    matrix, _ = _top_pairs(spark, data_dir)
    return A.high_association_pairs(matrix, P.HIGH_ASSOCIATION).select("col_a", "col_b", "n", "phik")


def select_features_by_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole selection: rank, keep the top 41, flag high pairs, drop the redundant five.

    One row per feature: its phi-k and rank, whether it is in the top 41,
    the strongest partner it is highly associated with, whether it is one of
    the named redundant features, and whether it is kept in the model table.
    """
    ranked = ranked_features(spark, data_dir)
    matrix, top = _top_pairs(spark, data_dir)
    high = A.high_association_pairs(matrix, P.HIGH_ASSOCIATION)
    both = high.select(F.col("col_a").alias("feature"), F.col("col_b").alias("partner"), "phik").unionByName(
        high.select(F.col("col_b").alias("feature"), F.col("col_a").alias("partner"), "phik"))
    strongest = both.groupBy("feature").agg(
        F.max_by(F.struct("partner", "phik"), F.struct("phik", F.col("partner"))).alias("_p"))
    kept = set(A.drop_redundant(top, P.REDUNDANT_FEATURES))
    return ranked.join(strongest, on="feature", how="left").select(
        "feature", "phik", "importance_rank",
        (F.col("importance_rank") <= P.TOP_FEATURES).alias("in_top"),
        F.col("_p.partner").alias("high_association_partner"),
        F.col("_p.phik").alias("partner_phik"),
        F.col("feature").isin(P.REDUNDANT_FEATURES).alias("redundant"),
        F.col("feature").isin(sorted(kept)).alias("kept"),
    )


def pearson_ext_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the three external scores, pairwise deletion."""
    return A.pearson_pairs(applicants(spark, data_dir), P.EXT_SOURCES)


# ---------------------------------------------------------------- split and folds

def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled applicants with their stratified 80/20 split (seed 12)."""
    apps = applicants(spark, data_dir).select(P.KEY, P.LABEL)
    return M.stratified_split(apps, P.TEST_FRACTION, P.SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SK_ID_CURR, TARGET, split``: exactly round(0.2 n_c) test rows per class."""
    return labelled_split(spark, data_dir).select(P.KEY, P.LABEL, "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and default rate of the train and test splits."""
    return M.split_summary(labelled_split(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the training rows (seed 12)."""
    train = labelled_split(spark, data_dir).where(F.col("split") == "train")
    return M.stratified_folds(train, P.FOLDS, P.SEED).select(P.KEY, P.LABEL, "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and fixed class weights over the training rows."""
    train = labelled_split(spark, data_dir).where(F.col("split") == "train")
    return M.class_weights(train, P.FIXED_POSITIVE_WEIGHT)


# ---------------------------------------------------------------- SQL statements

def _level_sql(c: str, numeric: bool) -> str:
    if not numeric:
        return c
    v = f"{c}::DOUBLE"
    lo, hi = f"min({v}) OVER ()", f"max({v}) OVER ()"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {hi} = {lo} THEN '1' "
            f"ELSE greatest(1, least(10, ceil(({v} - {lo}) / (({hi} - {lo}) / 10.0))::INTEGER))::VARCHAR END")


def _chi_square_sql() -> str:
    from riskframe.sources.schemas import table_schema
    app_types = {f.name: f.dataType.simpleString() for f in table_schema("application").fields}
    strings = {c for c, t in app_types.items() if t == "string"}
    ft_cols = [c for c in _feature_columns() if c not in (P.KEY, P.LABEL)]
    levels = ", ".join(f"{_level_sql(c, c not in strings)} AS {c}" for c in ft_cols)
    stacks = "\n  UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS la, t AS lb FROM lv" for c in ft_cols)
    return f"""WITH {FEATURE_TABLE_CTE},
lab AS (SELECT * FROM ft WHERE TARGET IS NOT NULL),
lv AS (SELECT {_level_sql('TARGET', True)} AS t, {levels} FROM lab),
st AS ({stacks}),
cells AS (SELECT feature, la, lb, count(*) AS o FROM st WHERE la IS NOT NULL AND lb IS NOT NULL
          GROUP BY feature, la, lb),
tot AS (SELECT *, sum(o) OVER (PARTITION BY feature, la) AS rt, sum(o) OVER (PARTITION BY feature, lb) AS ct
        FROM cells)
SELECT feature, sum(o)::BIGINT AS n, count(DISTINCT la)::BIGINT AS feature_levels,
       sum(o) * (sum(o * o / (rt * ct)) - 1) AS chi2
FROM tot GROUP BY feature"""


def _feature_columns() -> list[str]:
    from riskframe.operators.history import BUREAU_ROLLUP_COLUMNS, PREVIOUS_COUNT_COLUMNS
    from riskframe.sources.schemas import table_schema
    cols = []
    for f in table_schema("application").fields:
        if f.name in P.HOUSING_COLUMNS:
            continue
        cols.append(f.name.replace("DAYS_", "YEARS_", 1) if f.name in P.DAYS_COLUMNS else f.name)
    return cols + BUREAU_ROLLUP_COLUMNS + PREVIOUS_COUNT_COLUMNS + [
        "bur_has_history", "prev_has_history", P.ENQUIRY_MISSING_FLAG]


PAIR_CHI_SQUARE_SQL = _chi_square_sql()

PEARSON_EXT_SOURCES_SQL = """
WITH a AS (SELECT SK_ID_CURR,
                  any_value(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS e1,
                  any_value(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS e2,
                  any_value(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS e3
           FROM application GROUP BY SK_ID_CURR),
p AS (SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_2' AS col_b, e1 AS x, e2 AS y FROM a
      UNION ALL SELECT 'EXT_SOURCE_1', 'EXT_SOURCE_3', e1, e3 FROM a
      UNION ALL SELECT 'EXT_SOURCE_2', 'EXT_SOURCE_3', e2, e3 FROM a)
SELECT col_a, col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)::BIGINT AS n,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND stddev_pop(x) FILTER (WHERE y IS NOT NULL) > 0
             AND stddev_pop(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(y, x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS corr
FROM p GROUP BY col_a, col_b"""

SPLIT_CTE = """
lab AS (SELECT SK_ID_CURR, any_value(TARGET) AS TARGET FROM application GROUP BY SK_ID_CURR
        HAVING any_value(TARGET) IS NOT NULL),
h AS (SELECT *, ('0x' || substr(md5('split:12:' || SK_ID_CURR::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
      FROM lab),
r AS (SELECT *, row_number() OVER (PARTITION BY TARGET ORDER BY u, SK_ID_CURR) AS rn,
             count(*) OVER (PARTITION BY TARGET) AS n_class FROM h),
sp AS (SELECT SK_ID_CURR, TARGET,
              CASE WHEN rn <= floor((2 * n_class + 5) / 10) THEN 'test' ELSE 'train' END AS split FROM r),
tr AS (SELECT *, ('0x' || substr(md5('fold:12:' || SK_ID_CURR::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u2
       FROM sp WHERE split = 'train'),
fo AS (SELECT SK_ID_CURR, TARGET,
              ((row_number() OVER (PARTITION BY TARGET ORDER BY u2, SK_ID_CURR) - 1) % 5)::INTEGER AS fold
       FROM tr)"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE}\nSELECT SK_ID_CURR, TARGET, split FROM sp"

SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE TARGET = 1))::BIGINT AS defaults,
       (count(*) FILTER (WHERE TARGET = 1))::DOUBLE / count(*) AS default_rate
FROM sp GROUP BY split"""

STRATIFIED_FOLDS_SQL = f"WITH {SPLIT_CTE}\nSELECT SK_ID_CURR, TARGET, fold FROM fo"

CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_CTE}
SELECT TARGET, count(*)::BIGINT AS rows,
       sum(count(*)) OVER () / (2.0 * count(*)) AS balanced_weight,
       CASE WHEN TARGET = 1 THEN 2.875 ELSE 1.0 END AS fixed_weight
FROM sp WHERE split = 'train' GROUP BY TARGET"""
