"""The feature table and the model table.

``build_feature_table`` is one lazy plan: two per-applicant aggregates (one
shuffle each, with partial aggregation), two left joins on the applicant key
(the rollups are one row per key, so no join task sees a hot key), and one
projection.  Catalyst prunes the history tables to the five columns used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, history
from riskframe.plans import preset as P
from riskframe.session import materialize, table_path
from riskframe.sources.store import current_version, read_bucketed, replace_table, write_version
from riskframe.sources.tables import delivery_fingerprint, distinct_applicants, read_table


def clean_applications(application: DataFrame) -> DataFrame:
    """One row per applicant without housing columns, with years for day offsets and 0/1 flags."""
    apps = cleaning.drop_columns(distinct_applicants(application), P.HOUSING_COLUMNS)
    apps = cleaning.days_columns_to_years(apps, P.DAYS_COLUMNS, P.NEVER_EMPLOYED)
    return cleaning.flags_to_int(apps, P.BOOLEAN_FLAGS)


def build_feature_table(application: DataFrame, bureau: DataFrame,
                        previous: DataFrame) -> DataFrame:
    """One row per applicant, 101 columns: cleaned application plus history.

    Housing columns are dropped; day offsets become years (never-employed is
    NULL); bureau and earlier-application rollups are attached with presence
    flags and zero-filled; boolean flags become 0/1; enquiry counts are
    flagged when missing and zero-filled; a missing occupation becomes
    ``Not Provided``; car age is NULL for applicants without a car.
    """
    return attach_history(clean_applications(application), *history_rollups(bureau, previous))


def history_rollups(bureau: DataFrame, previous: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both history tables as one row per applicant."""
    return (history.bureau_rollup(bureau.select(P.KEY, "CREDIT_ACTIVE", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_DEBT")),
            history.previous_counts(previous.select(P.KEY, "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS")))


def attach_history(apps: DataFrame, bureau_rollup: DataFrame, previous_rollup: DataFrame) -> DataFrame:
    """The feature table from cleaned applications and the history rollups, all keyed by applicant."""
    out = history.attach_rollup(apps, bureau_rollup, "bur_has_history")
    out = history.attach_rollup(out, previous_rollup, "prev_has_history")

    out = cleaning.missing_flag(out, P.ENQUIRY_PROBE, P.ENQUIRY_MISSING_FLAG)
    out = cleaning.fill_zero(out, P.ENQUIRY_COLUMNS)
    out = cleaning.fill_label(out, "OCCUPATION_TYPE", P.OCCUPATION_MISSING_LABEL)
    out = cleaning.null_when(out, "OWN_CAR_AGE", F.col("FLAG_OWN_CAR") == 0)
    ordered = [c for c in out.columns if c not in (
        *history.BUREAU_ROLLUP_COLUMNS, *history.PREVIOUS_COUNT_COLUMNS,
        "bur_has_history", "prev_has_history", P.ENQUIRY_MISSING_FLAG)]
    ordered += history.BUREAU_ROLLUP_COLUMNS + history.PREVIOUS_COUNT_COLUMNS
    ordered += ["bur_has_history", "prev_has_history", P.ENQUIRY_MISSING_FLAG]
    return out.select(*ordered)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built from the raw tables in ``data_dir``."""
    return build_feature_table(
        read_table(spark, data_dir, "application"),
        read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "previous_application"),
    )


APPLICANT_TABLES = ("clean_applications", "bureau_rollup", "previous_counts")


def store_by_applicant(spark: SparkSession, data_dir: str, buckets: int) -> str:
    """Store cleaned applications and history rollups in buckets by applicant; returns their folder.

    History is rolled up first, so an applicant with a large share of its rows
    takes one row of one bucket. Tables of an unchanged delivery are kept.
    """
    sources = ("application", "bureau", "previous_application")
    folder = table_path(spark, f"by_applicant/{delivery_fingerprint(spark, data_dir, sources)}-{buckets}")
    application, bureau, previous = (read_table(spark, data_dir, n) for n in sources)
    made = (clean_applications(application), *history_rollups(bureau, previous))
    for name, table in zip(APPLICANT_TABLES, made):
        if current_version(spark, f"{folder}/{name}") is None:
            write_version(table, f"{folder}/{name}", bucket_by=P.KEY, buckets=buckets)
    return folder


def feature_table_from_buckets(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The feature table, joined bucket by bucket from stored tables without exchanging any row.

    ``buckets`` defaults to the session's shuffle partitions.
    """
    folder = store_by_applicant(spark, data_dir, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return attach_history(*(read_bucketed(spark, f"{folder}/{name}", P.KEY) for name in APPLICANT_TABLES))


def prepare_model_table(features: DataFrame, medians: Mapping[str, float | None] | None = None) -> DataFrame:
    """Cut the feature table to the 36 model features and clean them.

    Placeholder categories are recoded, the listed rare income and
    organisation types become ``Other`` (exact text match), and the two
    median-filled columns take their exact median over all rows, or the given
    ``medians``.  Every other NULL stays: missingness is signal for the models.
    """
    out = features.select(*P.MODEL_TABLE_COLUMNS)
    out = cleaning.recode(out, P.PLACEHOLDER_RECODES)
    out = cleaning.collapse_listed(out, "NAME_INCOME_TYPE", P.RARE_INCOME_TYPES)
    out = cleaning.collapse_listed(out, "ORGANIZATION_TYPE", P.RARE_ORGANIZATION_TYPES)
    if medians is None:
        medians = cleaning.column_medians(out, P.MEDIAN_FILLED)
    return cleaning.impute_with(out, medians)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table built from the raw tables in ``data_dir``."""
    return prepare_model_table(feature_table(spark, data_dir), training_medians(spark, data_dir))


def training_medians(spark: SparkSession, data_dir: str) -> dict[str, float | None]:
    """Medians of the two median-filled columns, from the applications alone: history changes neither."""
    apps = clean_applications(read_table(spark, data_dir, "application"))
    return cleaning.column_medians(materialize(apps.select(*P.MEDIAN_FILLED)), P.MEDIAN_FILLED)


def prepare_model_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table from the raw tables and store it, replacing the previous one."""
    return replace_table(model_table(spark, data_dir), "model_table")


def _model_table_sql() -> str:
    rare_org = ", ".join("'" + v + "'" for v in P.RARE_ORGANIZATION_TYPES)
    rare_income = ", ".join("'" + v + "'" for v in P.RARE_INCOME_TYPES)

    def nf(c):
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

    def years(c, sentinel=None):
        expr = f"round({c} / -365.0, 1) + 0.0"
        return f"CASE WHEN {c} = {sentinel} THEN NULL ELSE {expr} END" if sentinel else expr

    return f"""
a AS (SELECT * FROM application QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR) = 1),
bur AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS bur_cnt_active
        FROM bureau GROUP BY SK_ID_CURR),
prv AS (SELECT SK_ID_CURR,
          count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans' AND NAME_CONTRACT_STATUS = 'Approved') AS ca,
          count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Revolving loans' AND NAME_CONTRACT_STATUS = 'Refused') AS rr,
          count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Revolving loans' AND NAME_CONTRACT_STATUS = 'Canceled') AS rc,
          count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans' AND NAME_CONTRACT_STATUS = 'Refused') AS cr
        FROM previous_application GROUP BY SK_ID_CURR),
f AS (
  SELECT a.SK_ID_CURR, a.TARGET,
         {nf('a.EXT_SOURCE_1')} AS EXT_SOURCE_1, {nf('a.EXT_SOURCE_2')} AS EXT_SOURCE_2,
         {nf('a.EXT_SOURCE_3')} AS EXT_SOURCE_3,
         {years('a.DAYS_BIRTH')} AS YEARS_BIRTH, {years('a.DAYS_EMPLOYED', 365243)} AS YEARS_EMPLOYED,
         {years('a.DAYS_ID_PUBLISH')} AS YEARS_ID_PUBLISH, {years('a.DAYS_REGISTRATION')} AS YEARS_REGISTRATION,
         {years('a.DAYS_LAST_PHONE_CHANGE')} AS YEARS_LAST_PHONE_CHANGE,
         CASE WHEN a.FLAG_OWN_CAR = false THEN NULL ELSE {nf('a.OWN_CAR_AGE')} END AS OWN_CAR_AGE,
         {nf('a.REGION_POPULATION_RELATIVE')} AS REGION_POPULATION_RELATIVE,
         {nf('a.AMT_CREDIT')} AS AMT_CREDIT, {nf('a.AMT_ANNUITY')} AS AMT_ANNUITY,
         a.HOUR_APPR_PROCESS_START, a.REGION_RATING_CLIENT_W_CITY,
         coalesce(bur.bur_cnt_active, 0)::BIGINT AS bur_cnt_active,
         coalesce(prv.ca, 0)::BIGINT AS prev_cnt_consumer_approved,
         coalesce(prv.rr, 0)::BIGINT AS prev_cnt_revolving_refused,
         coalesce(prv.rc, 0)::BIGINT AS prev_cnt_revolving_canceled,
         coalesce(prv.cr, 0)::BIGINT AS prev_cnt_cash_refused,
         coalesce(a.OCCUPATION_TYPE, 'Not Provided') AS OCCUPATION_TYPE,
         CASE WHEN a.ORGANIZATION_TYPE IN ({rare_org}) THEN 'Other' ELSE a.ORGANIZATION_TYPE END AS ORGANIZATION_TYPE,
         CASE WHEN a.CODE_GENDER = 'XNA' THEN 'F' ELSE a.CODE_GENDER END AS CODE_GENDER,
         CASE WHEN a.NAME_INCOME_TYPE IN ({rare_income}) THEN 'Other' ELSE a.NAME_INCOME_TYPE END AS NAME_INCOME_TYPE,
         CASE WHEN a.NAME_FAMILY_STATUS = 'Unknown' THEN 'Married' ELSE a.NAME_FAMILY_STATUS END AS NAME_FAMILY_STATUS,
         a.NAME_HOUSING_TYPE, a.NAME_CONTRACT_TYPE, a.NAME_EDUCATION_TYPE,
         a.REG_CITY_NOT_WORK_CITY, a.REG_CITY_NOT_LIVE_CITY, a.FLAG_DOCUMENT_3, a.FLAG_DOCUMENT_6,
         a.FLAG_WORK_PHONE, a.FLAG_PHONE, a.FLAG_OWN_CAR::BIGINT AS FLAG_OWN_CAR,
         (CASE WHEN bur.SK_ID_CURR IS NULL THEN 0 ELSE 1 END)::BIGINT AS bur_has_history,
         (CASE WHEN prv.SK_ID_CURR IS NULL THEN 0 ELSE 1 END)::BIGINT AS prev_has_history
  FROM a LEFT JOIN bur USING (SK_ID_CURR) LEFT JOIN prv USING (SK_ID_CURR)),
med AS (SELECT median(YEARS_LAST_PHONE_CHANGE) AS m_phone, median(AMT_ANNUITY) AS m_annuity FROM f),
mt AS (SELECT f.* REPLACE (coalesce(f.YEARS_LAST_PHONE_CHANGE, med.m_phone) AS YEARS_LAST_PHONE_CHANGE,
                           coalesce(f.AMT_ANNUITY, med.m_annuity) AS AMT_ANNUITY)
       FROM f, med)"""


# SQL CTEs (a, bur, prv, f, med, mt) that build the model table as ``mt``.
MODEL_TABLE_CTE = _model_table_sql()
PREPARE_MODEL_TABLE_SQL = "WITH " + MODEL_TABLE_CTE + "\nSELECT " + ", ".join(P.MODEL_TABLE_COLUMNS) + " FROM mt"


def _feature_table_sql() -> str:
    """SQL CTEs building the full feature table as ``ft`` (same columns as build_feature_table)."""
    from riskframe.operators.history import PREVIOUS_CONTRACT_TYPES, PREVIOUS_DECISIONS
    from riskframe.sources.schemas import table_schema
    cols = []
    for f in table_schema("application").fields:
        name, typ = f.name, f.dataType.simpleString()
        if name in P.HOUSING_COLUMNS:
            continue
        v = f"CASE WHEN isnan(a.{name}) THEN NULL ELSE a.{name} END" if typ == "double" else f"a.{name}"
        if name in P.DAYS_COLUMNS:
            y = name.replace("DAYS_", "YEARS_", 1)
            expr = f"round(a.{name} / -365.0, 1) + 0.0"
            if name in P.NEVER_EMPLOYED:
                expr = f"CASE WHEN a.{name} = {P.NEVER_EMPLOYED[name]} THEN NULL ELSE {expr} END"
            cols.append(f"{expr} AS {y}")
        elif name in P.BOOLEAN_FLAGS:
            cols.append(f"a.{name}::BIGINT AS {name}")
        elif name in P.ENQUIRY_COLUMNS:
            cols.append(f"coalesce({v}, 0) AS {name}")
        elif name == "OCCUPATION_TYPE":
            cols.append(f"coalesce(a.{name}, 'Not Provided') AS {name}")
        elif name == "OWN_CAR_AGE":
            cols.append(f"CASE WHEN a.FLAG_OWN_CAR = false THEN NULL ELSE {v} END AS {name}")
        else:
            cols.append(f"{v} AS {name}")
    b = "CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END"
    d = "CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END"
    bur = (f"SELECT SK_ID_CURR, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS bur_cnt_closed, "
           f"count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS bur_cnt_active, "
           f"count(*) FILTER (WHERE CREDIT_ACTIVE = 'Sold') AS bur_cnt_sold, "
           f"count(*) FILTER (WHERE CREDIT_ACTIVE = 'Bad debt') AS bur_bad_debt_count, "
           f"coalesce(sum({b}), 0) AS bur_sum_max_overdue, coalesce(max({b}), 0) AS bur_max_single_overdue, "
           f"coalesce(sum({d}), 0) AS bur_sum_debt FROM bureau GROUP BY SK_ID_CURR")
    cells = ", ".join(
        f"count(*) FILTER (WHERE NAME_CONTRACT_TYPE = '{tt}' AND NAME_CONTRACT_STATUS = '{st}') AS prev_cnt_{t}_{s}"
        for t, tt in PREVIOUS_CONTRACT_TYPES.items() for s, st in PREVIOUS_DECISIONS.items())
    prv = f"SELECT SK_ID_CURR, {cells} FROM previous_application GROUP BY SK_ID_CURR"
    bcols = ["bur_cnt_closed", "bur_cnt_active", "bur_cnt_sold", "bur_bad_debt_count"]
    bamts = ["bur_sum_max_overdue", "bur_max_single_overdue", "bur_sum_debt"]
    pcols = [f"prev_cnt_{t}_{s}" for t in PREVIOUS_CONTRACT_TYPES for s in PREVIOUS_DECISIONS]
    cols += [f"coalesce(fb.{c}, 0)::BIGINT AS {c}" for c in bcols]
    cols += [f"coalesce(fb.{c}, 0)::DOUBLE AS {c}" for c in bamts]
    cols += [f"coalesce(fp.{c}, 0)::BIGINT AS {c}" for c in pcols]
    cols += ["(CASE WHEN fb.SK_ID_CURR IS NULL THEN 0 ELSE 1 END)::BIGINT AS bur_has_history",
             "(CASE WHEN fp.SK_ID_CURR IS NULL THEN 0 ELSE 1 END)::BIGINT AS prev_has_history",
             "(CASE WHEN a.AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(a.AMT_REQ_CREDIT_BUREAU_YEAR) "
             "THEN 1 ELSE 0 END)::BIGINT AS AMT_REQ_CREDIT_BUREAU_flag_na"]
    return (f"fa AS (SELECT * FROM application QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR) = 1),\n"
            f"fb AS ({bur}),\nfp AS ({prv}),\n"
            f"ft AS (SELECT {', '.join(cols)} FROM fa a LEFT JOIN fb USING (SK_ID_CURR) "
            f"LEFT JOIN fp USING (SK_ID_CURR))")


# SQL CTEs (fa, fb, fp, ft) that build the feature table as ``ft``.
FEATURE_TABLE_CTE = _feature_table_sql()
BUILD_FEATURE_TABLE_SQL = "WITH " + FEATURE_TABLE_CTE + "\nSELECT * FROM ft"
