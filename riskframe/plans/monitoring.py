"""Watching deployed models: is one better than the other, are they fair, have their inputs moved?

All three jobs count equal values first and order only those counts, in
buckets, so no task holds a whole model, group or feature. The ``*_SQL``
constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import safe_ratio
from riskframe.operators import evaluation as E
from riskframe.operators.joins import bounded_broadcast
from riskframe.operators.ordered import running_totals, value_buckets
from riskframe.operators.scores import scored_outcomes
from riskframe.plans import preset as P
from riskframe.plans.feature_table import MODEL_TABLE_CTE, model_table
from riskframe.plans.score_reports import BY, LABELLED_CTE, current_delivered_scores
from riskframe.session import materialize
from riskframe.sources.tables import applicants, read_table

# Two-sided 95 % interval of a normal distribution.
INTERVAL_WIDTH = 1.96


def auc_difference(paired: DataFrame, first: str, second: str, label: str = P.LABEL) -> DataFrame:
    """AUC of two scores of the same rows, their difference and its 95 % interval, as one row.

    The standard error follows DeLong: it comes from how differently the two
    scores place each row among the rows of the other class. A measure that
    needs a class that is absent, or more than its single row, is NULL.
    """
    pairs = materialize(paired.groupBy(first, second, label).agg(F.count(F.lit(1)).alias("rows")))
    positive = F.col(label) == 1
    counts = pairs.select(
        F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col(first).alias("score")),
                          F.struct(F.lit(1).alias("side"), F.col(second).alias("score")))).alias("s"),
        F.when(positive, F.col("rows")).otherwise(0).alias("pos"),
        F.when(positive, 0).otherwise(F.col("rows")).alias("neg"),
    ).groupBy("s.side", "s.score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # Rows of the other class below a score, equal ones by half.
    places = running_totals(value_buckets(counts, ["side"], "score"), ["side"], "score", ["pos", "neg"]).select(
        "side", "score", (F.col("pos_cum") - F.col("pos") / 2).alias("pos_below"),
        (F.col("neg_cum") - F.col("neg") / 2).alias("neg_below"))

    def placed(rows: DataFrame, side: int, score: str) -> DataFrame:
        of_side = places.where(F.col("side") == side).select(
            F.col("score").alias(score), F.col("pos_below").alias(f"_p{side}"), F.col("neg_below").alias(f"_n{side}"))
        return rows.join(of_side, score)

    rows = placed(placed(pairs, 0, first), 1, second)
    k = F.col("rows")
    gap = F.when(positive, F.col("_n0") - F.col("_n1")).otherwise(F.col("_p1") - F.col("_p0"))

    def total(value, of_positive: bool):
        return F.coalesce(F.sum(F.when(positive if of_positive else ~positive, value)), F.lit(0))

    sums = rows.select("*", gap.alias("_gap")).agg(
        total(k, True).alias("m"), total(k, False).alias("n"),
        total(k * F.col("_n0"), True).alias("a0"), total(k * F.col("_n1"), True).alias("a1"),
        *[total(k * F.pow("_gap", F.lit(power)), cls).alias(f"g{int(cls)}{power}")
          for cls in (True, False) for power in (1, 2)])
    m, n = F.col("m"), F.col("n")

    def variance(cls: str, size, other):
        squares = F.greatest(F.col(f"g{cls}2") - safe_ratio(F.col(f"g{cls}1") * F.col(f"g{cls}1"), size), F.lit(0.0))
        return safe_ratio(safe_ratio(squares, size - 1), other.cast("double") * other)

    return sums.select(
        (m + n).cast("long").alias("applicants"), m.cast("long").alias("defaults"),
        safe_ratio(F.col("a0"), m.cast("double") * n).alias("auc_first"),
        safe_ratio(F.col("a1"), m.cast("double") * n).alias("auc_second"),
        F.sqrt(safe_ratio(variance("1", m, n), m) + safe_ratio(variance("0", n, m), n)).alias("std_error"),
    ).withColumn("difference", F.col("auc_first") - F.col("auc_second")).select(
        "*", (F.col("difference") - INTERVAL_WIDTH * F.col("std_error")).alias("lower"),
        (F.col("difference") + INTERVAL_WIDTH * F.col("std_error")).alias("upper"))


def auc_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does one delivered model rank risk better than the other, or is the gap in AUC chance?"""
    scored = scored_outcomes(current_delivered_scores(spark, data_dir), applicants(spark, data_dir))
    paired = scored.groupBy(P.KEY, P.LABEL).agg(
        F.max(F.when(F.col("model_name") == P.GBT_MODEL, F.col("score"))).alias("gbt"),
        F.max(F.when(F.col("model_name") == P.LOGIT_MODEL, F.col("score"))).alias("logit"),
    ).where("gbt IS NOT NULL AND logit IS NOT NULL")
    return auc_difference(paired, "gbt", "logit").select(
        "applicants", "defaults", F.col("auc_first").alias("auc_gbt"), F.col("auc_second").alias("auc_logit"),
        "difference", "std_error", "lower", "upper")


def model_performance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each delivered model ranks and flags risk within groups of applicants.

    Each model has one threshold for all groups, its best one. A missing value
    is a group of its own.
    """
    apps = applicants(spark, data_dir).select(P.KEY, P.LABEL, *P.SEGMENT_MODE_PROFILE)
    current = current_delivered_scores(spark, data_dir).where(F.col("score").isNotNull())
    scored = materialize(current.select(P.KEY, "model_name", "score").join(apps.where(F.col(P.LABEL).isNotNull()), P.KEY))
    thresholds = E.best_threshold(E.roc_points(scored, BY), BY)
    flagged = E.predict_at(scored, thresholds, BY, out="flagged")
    # NULL never equals NULL in a join, so groups are keyed by a text that is never NULL.
    keys = ["model_name", "column_name", "group_key"]
    rows = flagged.select("model_name", "score", P.LABEL, "flagged", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias("group_key"))
        for c in P.SEGMENT_MODE_PROFILE])))
    hit = F.col("flagged") == 1
    measures = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(F.col(P.LABEL) == 1).alias("defaults"),
        F.avg("score").alias("mean_score"), F.count_if(hit & (F.col(P.LABEL) == 1)).alias("_tp"),
        F.count_if(hit & (F.col(P.LABEL) == 0)).alias("_fp"))
    return measures.join(E.roc_auc(rows, keys), keys).select(
        "model_name", "column_name", F.when(F.col("group_key") != "", F.expr("substring(group_key, 2)")).alias("value"),
        "applicants", "defaults", "mean_score", "auc", safe_ratio(F.col("_tp"), F.col("defaults")).alias("recall"),
        safe_ratio(F.col("_fp"), F.col("applicants") - F.col("defaults")).alias("false_positive_rate"))


def _counted(rows: DataFrame, cols: list[str], kind: str) -> DataFrame:
    """Rows per feature, month and known value."""
    stacked = rows.select("scored_month", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in cols])))
    return stacked.where("value IS NOT NULL").groupBy("feature", "scored_month", "value").agg(
        F.count(F.lit(1)).alias("k"))


def _numeric_distance(counts: DataFrame) -> DataFrame:
    """Largest gap between the cumulative shares of a month and of all months, per feature.

    Between two values of the month only the overall share moves, so the gap
    is largest at a value of the month or just below one.
    """
    def shares(table: DataFrame, by: list[str], name: str) -> DataFrame:
        cum = running_totals(value_buckets(table, by, "value"), by, "value", ["k"])
        size = bounded_broadcast(table.groupBy(*by).agg(F.sum("k").alias("_size")))
        return cum.join(size, by).select(
            *by, "value", (F.col("k_cum") / F.col("_size")).alias(f"{name}_at"),
            ((F.col("k_cum") - F.col("k")) / F.col("_size")).alias(f"{name}_below"),
            *(["_size"] if name == "month" else []))

    overall = shares(counts.groupBy("feature", "value").agg(F.sum("k").alias("k")), ["feature"], "all")
    month = shares(counts, ["feature", "scored_month"], "month")
    return month.join(overall, ["feature", "value"]).groupBy("feature", "scored_month").agg(
        F.max("_size").alias("known"),
        F.max(F.greatest(F.abs(F.col("month_at") - F.col("all_at")),
                         F.abs(F.col("month_below") - F.col("all_below")))).alias("distance"))


def _text_distance(counts: DataFrame) -> DataFrame:
    """Half the summed differences in share of each value, between a month and all months."""
    overall = counts.groupBy("feature", "value").agg(F.sum("k").alias("_all"))
    sizes = bounded_broadcast(counts.groupBy("feature").agg(F.sum("k").alias("_all_size")))
    months = bounded_broadcast(counts.groupBy("feature", "scored_month").agg(F.sum("k").alias("known")))
    share = F.col("_all") / F.col("_all_size")
    joined = counts.join(overall, ["feature", "value"]).join(sizes, "feature").join(months, ["feature", "scored_month"])
    # Values that the month lacks add their whole overall share.
    return joined.groupBy("feature", "scored_month").agg(
        F.max("known").alias("known"),
        ((F.sum(F.abs(F.col("k") / F.col("known") - share)) + F.greatest(1 - F.sum(share), F.lit(0.0))) / 2).alias("distance"))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the applicants scored in a month is from that of all scored ones.

    An applicant belongs to the month of its first score. Numbers are compared
    by the largest gap between cumulative shares, texts by the share that
    would have to change its value.
    """
    first = read_table(spark, data_dir, "model_scores").groupBy(P.KEY).agg(F.min("scored_at").alias("_first"))
    scored = materialize(model_table(spark, data_dir).join(first, P.KEY).select(
        F.trunc(F.col("_first").cast("date"), "month").alias("scored_month"), *P.MODEL_FEATURES))
    months = scored.groupBy("scored_month").agg(F.count(F.lit(1)).alias("applicants"))
    grid = months.select("*", F.explode(F.array(*map(F.lit, P.MODEL_FEATURES))).alias("feature"))
    numbers = materialize(_counted(scored, P.NUMERIC_FEATURES + P.FLAG_FEATURES, "double"))
    texts = _counted(scored, P.STRING_FEATURES, "string")
    distances = _numeric_distance(numbers).unionByName(_text_distance(texts))
    return grid.join(distances, ["scored_month", "feature"], "left").select(
        "scored_month", "feature", "applicants",
        (1 - F.coalesce("known", F.lit(0)) / F.col("applicants")).alias("missing_share"), "distance")


# ---------------------------------------------------------------- SQL statements

AUC_DIFFERENCE_INTERVAL_SQL = f"""WITH {LABELLED_CTE},
b AS (SELECT a.TARGET, g.score AS gbt, l.score AS logit FROM a
      JOIN cur g ON g.SK_ID_CURR = a.SK_ID_CURR AND g.model_name = 'gbt_2026_03' AND g.score IS NOT NULL
      JOIN cur l ON l.SK_ID_CURR = a.SK_ID_CURR AND l.model_name = 'logit_2026_03' AND l.score IS NOT NULL
      WHERE a.TARGET IS NOT NULL),
p AS (SELECT row_number() OVER () AS i, * FROM b),
v AS (SELECT x.i, x.TARGET,
             avg(CASE WHEN (x.gbt > y.gbt) = (x.TARGET = 1) AND x.gbt <> y.gbt THEN 1.0 WHEN x.gbt = y.gbt THEN 0.5 ELSE 0 END) AS vg,
             avg(CASE WHEN (x.logit > y.logit) = (x.TARGET = 1) AND x.logit <> y.logit THEN 1.0
                      WHEN x.logit = y.logit THEN 0.5 ELSE 0 END) AS vl
      FROM p x JOIN p y ON x.TARGET <> y.TARGET GROUP BY x.i, x.TARGET),
r AS (SELECT avg(vg) FILTER (WHERE TARGET = 1) AS auc_gbt, avg(vl) FILTER (WHERE TARGET = 1) AS auc_logit,
             sqrt(var_samp(vg - vl) FILTER (WHERE TARGET = 1) / count(*) FILTER (WHERE TARGET = 1)
                  + var_samp(vg - vl) FILTER (WHERE TARGET = 0) / count(*) FILTER (WHERE TARGET = 0)) AS std_error FROM v)
SELECT (SELECT count(*) FROM b)::BIGINT AS applicants, (SELECT count(*) FROM b WHERE TARGET = 1)::BIGINT AS defaults,
       auc_gbt, auc_logit, auc_gbt - auc_logit AS difference, std_error,
       auc_gbt - auc_logit - 1.96 * std_error AS lower, auc_gbt - auc_logit + 1.96 * std_error AS upper FROM r"""


def _by_group_sql() -> str:
    stacks = " UNION ALL ".join(f"SELECT model_name, score, TARGET, flagged, '{c}' AS column_name, {c} AS value FROM f"
                                for c in P.SEGMENT_MODE_PROFILE)
    return f"""WITH {LABELLED_CTE},
ap AS (SELECT * FROM application QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR) = 1),
f AS (SELECT ap.*, cur.model_name, cur.score, cur.score >= best.threshold AS flagged
      FROM cur JOIN ap USING (SK_ID_CURR) JOIN best USING (model_name)
      WHERE cur.score IS NOT NULL AND ap.TARGET IS NOT NULL),
st AS ({stacks}),
rk AS (SELECT *, rank() OVER (PARTITION BY model_name, column_name, value ORDER BY score)
                 + (count(*) OVER (PARTITION BY model_name, column_name, value, score) - 1) / 2.0 AS mid FROM st)
SELECT model_name, column_name, value, count(*)::BIGINT AS applicants,
       (count(*) FILTER (WHERE TARGET = 1))::BIGINT AS defaults, avg(score) AS mean_score,
       (sum(mid) FILTER (WHERE TARGET = 1) - count(*) FILTER (WHERE TARGET = 1) * (count(*) FILTER (WHERE TARGET = 1) + 1) / 2.0)
         / nullif(count(*) FILTER (WHERE TARGET = 1) * count(*) FILTER (WHERE TARGET = 0), 0) AS auc,
       count(*) FILTER (WHERE TARGET = 1 AND flagged) / nullif(count(*) FILTER (WHERE TARGET = 1), 0)::DOUBLE AS recall,
       count(*) FILTER (WHERE TARGET = 0 AND flagged) / nullif(count(*) FILTER (WHERE TARGET = 0), 0)::DOUBLE
         AS false_positive_rate
FROM rk GROUP BY model_name, column_name, value"""


MODEL_PERFORMANCE_BY_GROUP_SQL = _by_group_sql()


def _drift_sql() -> str:
    def stack(cols: list[str], kind: str) -> str:
        return " UNION ALL ".join(f"SELECT m, '{c}' AS feature, {c}::{kind} AS v FROM sc" for c in cols)
    return f"""WITH {MODEL_TABLE_CTE},
fs AS (SELECT SK_ID_CURR, date_trunc('month', min(scored_at))::DATE AS m FROM model_scores GROUP BY SK_ID_CURR),
sc AS (SELECT mt.*, fs.m FROM mt JOIN fs USING (SK_ID_CURR)),
num AS (SELECT * FROM ({stack(P.NUMERIC_FEATURES + P.FLAG_FEATURES, "DOUBLE")}) WHERE v IS NOT NULL),
txt AS (SELECT * FROM ({stack(P.STRING_FEATURES, "VARCHAR")}) WHERE v IS NOT NULL),
months AS (SELECT m, count(*) AS applicants FROM sc GROUP BY m),
nc AS (SELECT feature, v, months.m, count(*) AS k_all, count(*) FILTER (WHERE num.m = months.m) AS k
       FROM num, months GROUP BY feature, v, months.m),
cum AS (SELECT feature, m, sum(k) OVER w / nullif(sum(k) OVER p, 0) AS fm, sum(k_all) OVER w / sum(k_all) OVER p AS fa,
               sum(k) OVER p AS known
        FROM nc WINDOW w AS (PARTITION BY feature, m ORDER BY v), p AS (PARTITION BY feature, m)),
tc AS (SELECT feature, v, months.m, count(*) AS k_all, count(*) FILTER (WHERE txt.m = months.m) AS k
       FROM txt, months GROUP BY feature, v, months.m),
sh AS (SELECT feature, m, k / nullif(sum(k) OVER p, 0) AS fm, k_all / sum(k_all) OVER p AS fa, sum(k) OVER p AS known
       FROM tc WINDOW p AS (PARTITION BY feature, m)),
d AS (SELECT feature, m, max(abs(fm - fa)) AS distance, any_value(known) AS known FROM cum GROUP BY feature, m
      UNION ALL SELECT feature, m, sum(abs(fm - fa)) / 2, any_value(known) FROM sh GROUP BY feature, m)
SELECT months.m AS scored_month, fe.feature, applicants::BIGINT AS applicants,
       1 - coalesce(d.known, 0) / applicants::DOUBLE AS missing_share, d.distance
FROM months CROSS JOIN (SELECT unnest([{", ".join(f"'{c}'" for c in P.MODEL_FEATURES)}]) AS feature) fe
LEFT JOIN d ON d.m = months.m AND d.feature = fe.feature"""


FEATURE_DRIFT_BY_MONTH_SQL = _drift_sql()
