"""Jobs over the credit-history tables and the application columns they feed.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet delivery
per raw table.  The ``*_SQL`` constants state the same results in plain SQL
over the raw tables (registered under their table names); the tests run them
in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import days_to_years as years_expr
from riskframe.functions.expressions import safe_ratio
from riskframe.operators import cleaning, history
from riskframe.operators.levels import as_category, level_order
from riskframe.plans import preset as P
from riskframe.sources.store import replace_table
from riskframe.sources.tables import applicants, read_table


def history_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of applicants with and without bureau records and earlier applications."""
    apps = applicants(spark, data_dir).select(P.KEY, P.LABEL)
    flagged = history.presence_flags(apps, {
        "bur_has_history": read_table(spark, data_dir, "bureau").select(P.KEY),
        "prev_has_history": read_table(spark, data_dir, "previous_application").select(P.KEY),
    })
    return flagged.groupBy("bur_has_history", "prev_has_history").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col(P.LABEL) == 1).cast("long").alias("defaults"),
        safe_ratio(F.count_if(F.col(P.LABEL) == 1), F.count(P.LABEL)).alias("default_rate"),
    )


HISTORY_DEFAULT_RATES_SQL = """
WITH a AS (SELECT SK_ID_CURR, any_value(TARGET) AS TARGET FROM application GROUP BY SK_ID_CURR),
f AS (
  SELECT a.TARGET,
         CASE WHEN b.k IS NULL THEN 0 ELSE 1 END::BIGINT AS bur_has_history,
         CASE WHEN p.k IS NULL THEN 0 ELSE 1 END::BIGINT AS prev_has_history
  FROM a
  LEFT JOIN (SELECT DISTINCT SK_ID_CURR AS k FROM bureau) b ON a.SK_ID_CURR = b.k
  LEFT JOIN (SELECT DISTINCT SK_ID_CURR AS k FROM previous_application) p ON a.SK_ID_CURR = p.k)
SELECT bur_has_history, prev_has_history,
       count(*)::BIGINT AS applicants,
       (count(*) FILTER (WHERE TARGET = 1))::BIGINT AS defaults,
       (count(*) FILTER (WHERE TARGET = 1))::DOUBLE / NULLIF(count(TARGET), 0) AS default_rate
FROM f GROUP BY bur_has_history, prev_has_history
"""


def bureau_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in bureau: credits by exact status, overdue and debt totals."""
    return history.bureau_rollup(read_table(spark, data_dir, "bureau"))


_BUREAU_ROLLUP_TEMPLATE = """
WITH b AS (
  SELECT SK_ID_CURR, CREDIT_ACTIVE,
         CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS mo,
         CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt
  FROM bureau {where})
SELECT SK_ID_CURR,
       (count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed'))::BIGINT AS bur_cnt_closed,
       (count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active'))::BIGINT AS bur_cnt_active,
       (count(*) FILTER (WHERE CREDIT_ACTIVE = 'Sold'))::BIGINT AS bur_cnt_sold,
       (count(*) FILTER (WHERE CREDIT_ACTIVE = 'Bad debt'))::BIGINT AS bur_bad_debt_count,
       coalesce(sum(mo), 0)::DOUBLE AS bur_sum_max_overdue,
       coalesce(max(mo), 0)::DOUBLE AS bur_max_single_overdue,
       coalesce(sum(debt), 0)::DOUBLE AS bur_sum_debt
FROM b GROUP BY SK_ID_CURR
"""
BUREAU_HISTORY_ROLLUP_SQL = _BUREAU_ROLLUP_TEMPLATE.format(where="")
SAMPLED_HISTORY_PREVIEW_SQL = _BUREAU_ROLLUP_TEMPLATE.format(where="WHERE SK_ID_CURR % 1000 = 0")


def sampled_history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau rollup of the applicants whose key is a multiple of 1000.

    Sampling by key keeps every row of a sampled applicant, so the sample
    agrees across history tables.  The key predicate is applied before the
    aggregation.
    """
    return history.bureau_rollup(history.key_rollup_sample(read_table(spark, data_dir, "bureau"), 1000))


def previous_application_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in previous_application: counts in the 16 type x decision cells."""
    return history.previous_counts(read_table(spark, data_dir, "previous_application"))


def _previous_counts_sql() -> str:
    types = {"cash": "Cash loans", "revolving": "Revolving loans", "consumer": "Consumer loans", "xna": "XNA"}
    decisions = {"approved": "Approved", "refused": "Refused", "canceled": "Canceled", "unused": "Unused offer"}
    cells = ",\n       ".join(
        f"(count(*) FILTER (WHERE NAME_CONTRACT_TYPE = '{tt}' AND NAME_CONTRACT_STATUS = '{st}'))::BIGINT AS prev_cnt_{t}_{s}"
        for t, tt in types.items() for s, st in decisions.items())
    return f"SELECT SK_ID_CURR,\n       {cells}\nFROM previous_application GROUP BY SK_ID_CURR"


PREVIOUS_APPLICATION_COUNTS_SQL = _previous_counts_sql()


def bureau_status_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by bureau credit status, weighted by bureau record."""
    rates = history.outcome_by_category(
        read_table(spark, data_dir, "bureau").select(P.KEY, "CREDIT_ACTIVE"),
        applicants(spark, data_dir), ["CREDIT_ACTIVE"])
    return rates.select(F.col("value").alias("credit_active"), "row_count", "pct_total",
                        "null_target", "pct_default")


BUREAU_STATUS_DEFAULT_RATE_SQL = """
WITH a AS (SELECT SK_ID_CURR, any_value(TARGET) AS TARGET FROM application GROUP BY SK_ID_CURR),
j AS (SELECT b.CREDIT_ACTIVE, a.TARGET FROM bureau b JOIN a USING (SK_ID_CURR))
SELECT CREDIT_ACTIVE AS credit_active, count(*)::BIGINT AS row_count,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_total,
       (count(*) FILTER (WHERE TARGET IS NULL))::BIGINT AS null_target,
       100.0 * avg(TARGET) AS pct_default
FROM j GROUP BY CREDIT_ACTIVE
"""


def previous_category_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by earlier-application contract type and by decision."""
    return history.outcome_by_category(
        read_table(spark, data_dir, "previous_application").select(
            P.KEY, "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS"),
        applicants(spark, data_dir), ["NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS"])


PREVIOUS_CATEGORY_DEFAULT_RATE_SQL = """
WITH a AS (SELECT SK_ID_CURR, any_value(TARGET) AS TARGET FROM application GROUP BY SK_ID_CURR),
j AS (SELECT p.NAME_CONTRACT_TYPE, p.NAME_CONTRACT_STATUS, a.TARGET
      FROM previous_application p JOIN a USING (SK_ID_CURR)),
s AS (SELECT 'NAME_CONTRACT_TYPE' AS attribute, NAME_CONTRACT_TYPE AS value, TARGET FROM j
      UNION ALL
      SELECT 'NAME_CONTRACT_STATUS', NAME_CONTRACT_STATUS, TARGET FROM j)
SELECT attribute, value, count(*)::BIGINT AS row_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS pct_total,
       (count(*) FILTER (WHERE TARGET IS NULL))::BIGINT AS null_target,
       100.0 * avg(TARGET) AS pct_default
FROM s GROUP BY attribute, value
"""


def orphan_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows (and keys) whose applicant is missing from the application table."""
    apps = read_table(spark, data_dir, "application").select(P.KEY)
    parts = [history.orphan_counts(read_table(spark, data_dir, t).select(P.KEY), apps, t)
             for t in ("bureau", "previous_application")]
    return parts[0].unionByName(parts[1])


ORPHAN_HISTORY_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT SK_ID_CURR FROM application),
h AS (SELECT 'bureau' AS table_name, SK_ID_CURR FROM bureau
      UNION ALL SELECT 'previous_application', SK_ID_CURR FROM previous_application)
SELECT table_name, count(*)::BIGINT AS total_rows,
       (count(*) FILTER (WHERE k.SK_ID_CURR IS NULL))::BIGINT AS orphan_rows,
       (count(DISTINCT h.SK_ID_CURR) FILTER (WHERE k.SK_ID_CURR IS NULL))::BIGINT AS orphan_keys
FROM h LEFT JOIN k ON h.SK_ID_CURR = k.SK_ID_CURR GROUP BY table_name
"""


def days_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five day offsets as years before the application; never-employed is NULL."""
    apps = applicants(spark, data_dir)
    return apps.select(P.KEY, *[
        years_expr(d, P.NEVER_EMPLOYED.get(d)).alias(d.replace("DAYS_", "YEARS_", 1))
        for d in ("DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH",
                  "DAYS_LAST_PHONE_CHANGE")])


DAYS_TO_YEARS_SQL = """
WITH a AS (SELECT SK_ID_CURR, any_value(DAYS_BIRTH) AS b, any_value(DAYS_EMPLOYED) AS e,
                  any_value(DAYS_REGISTRATION) AS r, any_value(DAYS_ID_PUBLISH) AS i,
                  any_value(DAYS_LAST_PHONE_CHANGE) AS p
           FROM application GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR,
       round(b / -365.0, 1) + 0.0 AS YEARS_BIRTH,
       CASE WHEN e = 365243 THEN NULL ELSE round(e / -365.0, 1) + 0.0 END AS YEARS_EMPLOYED,
       round(r / -365.0, 1) + 0.0 AS YEARS_REGISTRATION,
       round(i / -365.0, 1) + 0.0 AS YEARS_ID_PUBLISH,
       round(p / -365.0, 1) + 0.0 AS YEARS_LAST_PHONE_CHANGE
FROM a
"""


def housing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the percentage of the 19 housing summary columns that are filled."""
    apps = applicants(spark, data_dir)
    return cleaning.row_completeness(apps, P.HOUSING_MODE_COLUMNS, "housing_completeness").select(
        P.KEY, "housing_completeness")


def _housing_completeness_sql() -> str:
    measures = ["APARTMENTS", "BASEMENTAREA", "YEARS_BEGINEXPLUATATION", "YEARS_BUILD",
                "COMMONAREA", "ELEVATORS", "ENTRANCES", "FLOORSMAX", "FLOORSMIN", "LANDAREA",
                "LIVINGAPARTMENTS", "LIVINGAREA", "NONLIVINGAPARTMENTS", "NONLIVINGAREA"]
    terms = [f"(CASE WHEN {m}_MODE IS NULL OR isnan({m}_MODE) THEN 0 ELSE 1 END)" for m in measures]
    terms += ["(CASE WHEN TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE) THEN 0 ELSE 1 END)"]
    terms += [f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in
              ("FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE")]
    filled = " + ".join(terms)
    return (f"SELECT SK_ID_CURR, any_value(round(100.0 * ({filled}) / 19.0, 1) + 0.0) AS housing_completeness\n"
            f"FROM application GROUP BY SK_ID_CURR")


HOUSING_COMPLETENESS_SQL = _housing_completeness_sql()


def recode_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender XNA becomes F and family status Unknown becomes Married (exact text)."""
    apps = applicants(spark, data_dir).select(P.KEY, "CODE_GENDER", "NAME_FAMILY_STATUS")
    return cleaning.recode(apps, P.PLACEHOLDER_RECODES)


RECODE_PLACEHOLDERS_SQL = """
SELECT SK_ID_CURR,
       any_value(CASE WHEN CODE_GENDER = 'XNA' THEN 'F' ELSE CODE_GENDER END) AS CODE_GENDER,
       any_value(CASE WHEN NAME_FAMILY_STATUS = 'Unknown' THEN 'Married' ELSE NAME_FAMILY_STATUS END) AS NAME_FAMILY_STATUS
FROM application GROUP BY SK_ID_CURR
"""


def ordered_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education and weekday of every applicant with a fixed order, as the stored table gives it back."""
    apps = as_category(applicants(spark, data_dir).select(P.KEY, *P.ORDERED_LEVELS), P.ORDERED_LEVELS)
    stored = replace_table(apps, "ordered_categories")
    education, weekday = P.ORDERED_LEVELS
    return stored.select(P.KEY, education, level_order(stored, education).cast("int").alias("education_order"),
                         weekday, level_order(stored, weekday).cast("int").alias("weekday_order"))


def _ordered_levels_sql() -> str:
    (education, levels), (weekday, days) = P.ORDERED_LEVELS.items()
    return f"""
SELECT DISTINCT SK_ID_CURR, CASE WHEN e > 0 THEN {education} END AS {education}, nullif(e, 0)::INTEGER AS education_order,
       CASE WHEN w > 0 THEN {weekday} END AS {weekday}, nullif(w, 0)::INTEGER AS weekday_order
FROM (SELECT *, coalesce(list_position({levels}, {education}), 0) AS e,
             coalesce(list_position({days}, {weekday}), 0) AS w FROM application)"""


ORDERED_CATEGORY_LEVELS_SQL = _ordered_levels_sql()


def xna_gender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored application rows whose gender is the placeholder XNA, repeats kept."""
    return cleaning.filter_rows(read_table(spark, data_dir, "application"),
                                F.col("CODE_GENDER") == F.lit("XNA"),
                                [P.KEY, "CODE_GENDER", "NAME_INCOME_TYPE", P.LABEL])


XNA_GENDER_ROWS_SQL = """
SELECT SK_ID_CURR, CODE_GENDER, NAME_INCOME_TYPE, TARGET FROM application WHERE CODE_GENDER = 'XNA'
"""


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing annuity and years since phone change take the column's exact median."""
    apps = applicants(spark, data_dir).select(
        P.KEY, years_expr("DAYS_LAST_PHONE_CHANGE").alias("YEARS_LAST_PHONE_CHANGE"), "AMT_ANNUITY")
    return cleaning.impute_median(apps, P.MEDIAN_FILLED, flag="imputed")


MEDIAN_IMPUTE_SQL = """
WITH a AS (SELECT SK_ID_CURR,
                  any_value(round(DAYS_LAST_PHONE_CHANGE / -365.0, 1) + 0.0) AS y,
                  any_value(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS an
           FROM application GROUP BY SK_ID_CURR),
m AS (SELECT median(y) AS my, median(an) AS man FROM a)
SELECT SK_ID_CURR, coalesce(y, my) AS YEARS_LAST_PHONE_CHANGE, coalesce(an, man) AS AMT_ANNUITY,
       (y IS NULL OR an IS NULL) AS imputed
FROM a, m
"""


def collapse_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and organisation types held by fewer than 500 applicants map to Other."""
    apps = applicants(spark, data_dir)
    return cleaning.rare_level_map(apps, ["NAME_INCOME_TYPE", "ORGANIZATION_TYPE"],
                                   P.RARE_LEVEL_MIN_COUNT)


COLLAPSE_RARE_CATEGORIES_SQL = """
WITH a AS (SELECT SK_ID_CURR, any_value(NAME_INCOME_TYPE) AS it, any_value(ORGANIZATION_TYPE) AS ot
           FROM application GROUP BY SK_ID_CURR),
s AS (SELECT 'NAME_INCOME_TYPE' AS column_name, it AS value FROM a
      UNION ALL SELECT 'ORGANIZATION_TYPE', ot FROM a)
SELECT column_name, value, count(*)::BIGINT AS applicants,
       CASE WHEN count(*) < 500 THEN 'Other' ELSE value END AS mapped_value
FROM s WHERE value IS NOT NULL GROUP BY column_name, value
"""
