"""Risk tiers from delivered scores and the reports that profile them.

Each applicant's current score from the tier model is cut at 0.05, 0.10 and
0.20 into four tiers (upper edges inclusive).  Profiles read the model table,
so recodes and fills are applied.  The ``*_SQL`` constants state the same
results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import segments as G
from riskframe.operators.history import attach_rollup, bureau_rollup, previous_counts
from riskframe.operators.scores import current_scores
from riskframe.plans import preset as P
from riskframe.plans.feature_table import MODEL_TABLE_CTE, model_table
from riskframe.plans.score_reports import CURRENT_SCORES_CTE
from riskframe.sources.store import replace_table
from riskframe.sources.tables import applicants, read_table


def applicant_tiers(spark: SparkSession, data_dir: str, model: str = P.TIER_MODEL) -> DataFrame:
    """Every distinct applicant, scored or not: key, outcome, current score, tier and its order."""
    current = (current_scores(read_table(spark, data_dir, "model_scores"))
               .where(F.col("model_name") == F.lit(model)).select(P.KEY, "score"))
    apps = applicants(spark, data_dir).select(P.KEY, P.LABEL)
    joined = apps.join(current, on=P.KEY, how="left")
    return G.assign_tiers(joined, "score", P.TIER_EDGES, P.TIER_LABELS)


def segment_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier every applicant and store the segmented table, replacing the previous one."""
    return replace_table(applicant_tiers(spark, data_dir), "segmented_table")


def tiered_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table with each applicant's tier attached (both are keyed by applicant)."""
    tiers = applicant_tiers(spark, data_dir).select(P.KEY, "risk_segment", "segment_order")
    return model_table(spark, data_dir).join(tiers, on=P.KEY, how="left")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants and their share per tier; the unscored form a NULL-tier row."""
    return G.tier_distribution(applicant_tiers(spark, data_dir), P.TIER_LABELS)


def segment_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate per tier, to confirm that risk rises with the tier."""
    return G.tier_default_rate(applicant_tiers(spark, data_dir), P.TIER_LABELS)


def segment_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of age, tenure, car age, credit and history counts per tier and overall."""
    return G.numeric_profile(tiered_model_table(spark, data_dir), P.SEGMENT_NUMERIC_PROFILE,
                             overall=P.OVERALL_GROUP)


def segment_mode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common gender, education, family status, organisation and occupation per tier."""
    return G.mode_profile(tiered_model_table(spark, data_dir), P.SEGMENT_MODE_PROFILE,
                          overall=P.OVERALL_GROUP)


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5-IQR whiskers of five columns per tier."""
    return G.box_stats(tiered_model_table(spark, data_dir), P.SEGMENT_BOX_COLUMNS)


def approx_segment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quartiles of the box-plot columns per tier."""
    return G.sketched_quartiles(G.value_sketches(tiered_model_table(spark, data_dir), P.SEGMENT_BOX_COLUMNS))


def segment_gender_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of women and men within each tier (recoded gender)."""
    return G.crosstab_shares(tiered_model_table(spark, data_dir), "CODE_GENDER", ["F", "M"])


def segment_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active bureau credits, earlier refusals and history shares per tier."""
    tiers = applicant_tiers(spark, data_dir).select(P.KEY, "risk_segment").where(
        F.col("risk_segment").isNotNull())
    bureau = bureau_rollup(read_table(spark, data_dir, "bureau").select(
        P.KEY, "CREDIT_ACTIVE", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_DEBT")).select(P.KEY, "bur_cnt_active")
    prev = previous_counts(read_table(spark, data_dir, "previous_application").select(
        P.KEY, "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS"))
    refused = prev.select(P.KEY, (F.col("prev_cnt_cash_refused") + F.col("prev_cnt_revolving_refused")
                                  + F.col("prev_cnt_consumer_refused") + F.col("prev_cnt_xna_refused")
                                  ).alias("refused_previous"))
    out = attach_rollup(tiers, bureau, "bur_has_history")
    out = attach_rollup(out, refused, "prev_has_history")
    return out.groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.avg("bur_cnt_active").alias("mean_active_bureau"),
        F.avg("refused_previous").alias("mean_refused_previous"),
        (F.lit(100.0) * F.avg("bur_has_history")).alias("pct_bureau_history"),
        (F.lit(100.0) * F.avg("prev_has_history")).alias("pct_previous_history"),
    )


# ---------------------------------------------------------------- SQL statements

TIER_CASE = """CASE WHEN score >= 0 AND score <= 0.05 THEN 'Very Low Risk'
            WHEN score > 0.05 AND score <= 0.10 THEN 'Low Risk'
            WHEN score > 0.10 AND score <= 0.20 THEN 'Medium Risk'
            WHEN score > 0.20 AND score <= 1 THEN 'High Risk' END"""

TIERS_CTE = CURRENT_SCORES_CTE + f""",
ap AS (SELECT SK_ID_CURR, any_value(TARGET) AS TARGET FROM application GROUP BY SK_ID_CURR),
g AS (SELECT ap.SK_ID_CURR, ap.TARGET, cur.score FROM ap
      LEFT JOIN (SELECT * FROM cur WHERE model_name = 'gbt_2026_03') cur USING (SK_ID_CURR)),
t AS (SELECT SK_ID_CURR, TARGET, score, {TIER_CASE} AS risk_segment FROM g),
t2 AS (SELECT *, CASE risk_segment WHEN 'Very Low Risk' THEN 1 WHEN 'Low Risk' THEN 2
                 WHEN 'Medium Risk' THEN 3 WHEN 'High Risk' THEN 4 END AS segment_order FROM t)"""

SEGMENT_APPLICANTS_SQL = f"""WITH {TIERS_CTE}
SELECT SK_ID_CURR, TARGET, score, risk_segment, segment_order FROM t2"""

SEGMENT_DISTRIBUTION_SQL = f"""WITH {TIERS_CTE}
SELECT risk_segment, any_value(segment_order) AS segment_order, count(*)::BIGINT AS applicants,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM t2 GROUP BY risk_segment"""

SEGMENT_DEFAULT_RATE_SQL = f"""WITH {TIERS_CTE}
SELECT risk_segment, any_value(segment_order) AS segment_order, count(*)::BIGINT AS applicants,
       (count(*) FILTER (WHERE TARGET = 1))::BIGINT AS defaults,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate_pct
FROM t2 WHERE risk_segment IS NOT NULL AND TARGET IS NOT NULL GROUP BY risk_segment"""

PROFILE_CTE = TIERS_CTE + "," + MODEL_TABLE_CTE + """,
pm AS (SELECT mt.*, t2.risk_segment FROM mt LEFT JOIN t2 USING (SK_ID_CURR)),
grp AS (SELECT risk_segment AS group_name, * FROM pm WHERE risk_segment IS NOT NULL
        UNION ALL SELECT 'Overall Population' AS group_name, * FROM pm)"""

SEGMENT_NUMERIC_PROFILE_SQL = f"""WITH {PROFILE_CTE}
SELECT group_name, {", ".join(f"avg({c}) AS {c}" for c in P.SEGMENT_NUMERIC_PROFILE)}
FROM grp GROUP BY group_name"""


def _mode_sql() -> str:
    stacks = " UNION ALL ".join(
        f"SELECT group_name, '{c}' AS column_name, {c} AS value FROM grp" for c in P.SEGMENT_MODE_PROFILE)
    grid = " UNION ALL ".join(
        f"SELECT group_name, n, '{c}' AS column_name FROM sizes" for c in P.SEGMENT_MODE_PROFILE)
    return f"""WITH {PROFILE_CTE},
sizes AS (SELECT group_name, count(*) AS n FROM grp GROUP BY group_name),
st AS ({stacks}),
c AS (SELECT group_name, column_name, value, count(*) AS k FROM st WHERE value IS NOT NULL
      GROUP BY group_name, column_name, value),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_name, column_name
                                                  ORDER BY k DESC, value) AS rk FROM c) WHERE rk = 1),
gr AS ({grid})
SELECT gr.group_name, gr.column_name, m.value AS mode_value, 100.0 * m.k / gr.n AS mode_pct,
       CASE WHEN m.value IS NULL THEN NULL
            ELSE m.value || ' (' || printf('%.1f', round_even(100.0 * m.k / gr.n, 1)) || '%)' END AS label
FROM gr LEFT JOIN m USING (group_name, column_name)"""


SEGMENT_MODE_PROFILE_SQL = _mode_sql()


def _box_sql() -> str:
    stacks = " UNION ALL ".join(
        f"SELECT risk_segment, '{c}' AS column_name, {c}::DOUBLE AS value FROM pm "
        f"WHERE risk_segment IS NOT NULL AND {c} IS NOT NULL" for c in P.SEGMENT_BOX_COLUMNS)
    return f"""WITH {PROFILE_CTE},
st AS ({stacks}),
q AS (SELECT risk_segment, column_name, count(*)::BIGINT AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM st GROUP BY risk_segment, column_name)
SELECT q.risk_segment, q.column_name, q.n, q.q1, q.median, q.q3,
       min(st.value) FILTER (WHERE st.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(st.value) FILTER (WHERE st.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN st USING (risk_segment, column_name)
GROUP BY q.risk_segment, q.column_name, q.n, q.q1, q.median, q.q3"""


SEGMENT_BOX_STATS_SQL = _box_sql()

SEGMENT_GENDER_CROSSTAB_SQL = f"""WITH {PROFILE_CTE}
SELECT risk_segment,
       100.0 * count(*) FILTER (WHERE CODE_GENDER = 'F') / count(*) AS pct_f,
       100.0 * count(*) FILTER (WHERE CODE_GENDER = 'M') / count(*) AS pct_m
FROM pm WHERE risk_segment IS NOT NULL AND CODE_GENDER IN ('F', 'M') GROUP BY risk_segment"""

SEGMENT_HISTORY_PROFILE_SQL = f"""WITH {TIERS_CTE},
b AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS act FROM bureau GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused' AND NAME_CONTRACT_TYPE IN
                 ('Cash loans', 'Revolving loans', 'Consumer loans', 'XNA')) AS ref
      FROM previous_application GROUP BY SK_ID_CURR)
SELECT risk_segment, count(*)::BIGINT AS applicants, avg(coalesce(b.act, 0)) AS mean_active_bureau,
       avg(coalesce(p.ref, 0)) AS mean_refused_previous,
       100.0 * avg(CASE WHEN b.SK_ID_CURR IS NULL THEN 0 ELSE 1 END) AS pct_bureau_history,
       100.0 * avg(CASE WHEN p.SK_ID_CURR IS NULL THEN 0 ELSE 1 END) AS pct_previous_history
FROM t2 LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
WHERE risk_segment IS NOT NULL GROUP BY risk_segment"""

# Exact quartiles used to check the approximate ones (within 1% of rank).
SEGMENT_QUARTILES_EXACT_SQL = SEGMENT_BOX_STATS_SQL


def segment_tier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How applicants move between tiers under the two delivered models.

    One row per (tier under the boosted-tree model, tier under the logistic
    model) for applicants with a tier under both: applicants, their share of
    those applicants, and whether the tier is unchanged.
    """
    gbt = applicant_tiers(spark, data_dir, P.GBT_MODEL).select(P.KEY, F.col("risk_segment").alias("gbt_segment"))
    logit = applicant_tiers(spark, data_dir, P.LOGIT_MODEL).select(P.KEY, F.col("risk_segment").alias("logit_segment"))
    both = gbt.join(logit, P.KEY, "inner").where(
        F.col("gbt_segment").isNotNull() & F.col("logit_segment").isNotNull())
    counts = both.groupBy("gbt_segment", "logit_segment").agg(F.count(F.lit(1)).alias("applicants"))
    return counts.select(
        "gbt_segment", "logit_segment", "applicants",
        (F.lit(100.0) * F.col("applicants") / F.sum("applicants").over(Window.partitionBy())).alias("pct"),
        (F.col("gbt_segment") == F.col("logit_segment")).alias("same_tier"))


SEGMENT_TIER_STABILITY_SQL = f"""WITH {CURRENT_SCORES_CTE},
ap AS (SELECT DISTINCT SK_ID_CURR FROM application),
t AS (SELECT SK_ID_CURR, model_name, {TIER_CASE} AS seg FROM cur),
g AS (SELECT ap.SK_ID_CURR, tg.seg AS gbt_segment, tl.seg AS logit_segment FROM ap
      JOIN t tg ON tg.SK_ID_CURR = ap.SK_ID_CURR AND tg.model_name = 'gbt_2026_03'
      JOIN t tl ON tl.SK_ID_CURR = ap.SK_ID_CURR AND tl.model_name = 'logit_2026_03'
      WHERE tg.seg IS NOT NULL AND tl.seg IS NOT NULL)
SELECT gbt_segment, logit_segment, count(*)::BIGINT AS applicants,
       100.0 * count(*) / sum(count(*)) OVER () AS pct, gbt_segment = logit_segment AS same_tier
FROM g GROUP BY gbt_segment, logit_segment"""
