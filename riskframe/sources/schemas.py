"""Declared schemas of the raw loan tables, in stored column order.

Reading with a declared schema skips inference and fails fast when a
delivery changes type.  Long runs of same-typed columns (the housing block and
the document flags) are built from their naming rule.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(), "DOUBLE": DoubleType(), "STRING": StringType(),
    "BOOLEAN": BooleanType(), "TIMESTAMP_NTZ": TimestampNTZType(),
}

# The 14 housing measures, each delivered as _AVG, _MODE and _MEDI.
HOUSING_MEASURES = [
    "APARTMENTS", "BASEMENTAREA", "YEARS_BEGINEXPLUATATION", "YEARS_BUILD",
    "COMMONAREA", "ELEVATORS", "ENTRANCES", "FLOORSMAX", "FLOORSMIN",
    "LANDAREA", "LIVINGAPARTMENTS", "LIVINGAREA", "NONLIVINGAPARTMENTS",
    "NONLIVINGAREA",
]
# Housing summary columns delivered once, with the _MODE suffix.
HOUSING_EXTRA_MODE = [
    "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "TOTALAREA_MODE",
    "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE",
]


def _housing_ddl() -> list[str]:
    cols = [f"{m}_{s} DOUBLE" for m in HOUSING_MEASURES for s in ("AVG", "MODE", "MEDI")]
    cols += [
        "FONDKAPREMONT_MODE STRING", "HOUSETYPE_MODE STRING", "TOTALAREA_MODE DOUBLE",
        "WALLSMATERIAL_MODE STRING", "EMERGENCYSTATE_MODE STRING",
    ]
    return cols


def _application_ddl() -> str:
    head = [
        "SK_ID_CURR BIGINT", "TARGET BIGINT", "NAME_CONTRACT_TYPE STRING",
        "CODE_GENDER STRING", "FLAG_OWN_CAR BOOLEAN", "FLAG_OWN_REALTY BOOLEAN",
        "CNT_CHILDREN BIGINT", "AMT_INCOME_TOTAL DOUBLE", "AMT_CREDIT DOUBLE",
        "AMT_ANNUITY DOUBLE", "AMT_GOODS_PRICE DOUBLE", "NAME_TYPE_SUITE STRING",
        "NAME_INCOME_TYPE STRING", "NAME_EDUCATION_TYPE STRING",
        "NAME_FAMILY_STATUS STRING", "NAME_HOUSING_TYPE STRING",
        "REGION_POPULATION_RELATIVE DOUBLE", "DAYS_BIRTH BIGINT",
        "DAYS_EMPLOYED BIGINT", "DAYS_REGISTRATION BIGINT", "DAYS_ID_PUBLISH BIGINT",
        "OWN_CAR_AGE DOUBLE", "FLAG_MOBIL BIGINT", "FLAG_EMP_PHONE BIGINT",
        "FLAG_WORK_PHONE BIGINT", "FLAG_CONT_MOBILE BIGINT", "FLAG_PHONE BIGINT",
        "FLAG_EMAIL BIGINT", "OCCUPATION_TYPE STRING", "CNT_FAM_MEMBERS BIGINT",
        "REGION_RATING_CLIENT BIGINT", "REGION_RATING_CLIENT_W_CITY BIGINT",
        "WEEKDAY_APPR_PROCESS_START STRING", "HOUR_APPR_PROCESS_START BIGINT",
        "REG_REGION_NOT_LIVE_REGION BIGINT", "REG_REGION_NOT_WORK_REGION BIGINT",
        "LIVE_REGION_NOT_WORK_REGION BIGINT", "REG_CITY_NOT_LIVE_CITY BIGINT",
        "REG_CITY_NOT_WORK_CITY BIGINT", "LIVE_CITY_NOT_WORK_CITY BIGINT",
        "ORGANIZATION_TYPE STRING", "EXT_SOURCE_1 DOUBLE", "EXT_SOURCE_2 DOUBLE",
        "EXT_SOURCE_3 DOUBLE",
    ]
    tail = [
        "OBS_30_CNT_SOCIAL_CIRCLE DOUBLE", "DEF_30_CNT_SOCIAL_CIRCLE DOUBLE",
        "OBS_60_CNT_SOCIAL_CIRCLE DOUBLE", "DEF_60_CNT_SOCIAL_CIRCLE DOUBLE",
        "DAYS_LAST_PHONE_CHANGE BIGINT",
    ]
    tail += [f"FLAG_DOCUMENT_{i} BIGINT" for i in range(2, 22)]
    tail += [f"AMT_REQ_CREDIT_BUREAU_{p} DOUBLE"
             for p in ("HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR")]
    return ", ".join(head + _housing_ddl() + tail)


BUREAU_DDL = ", ".join([
    "SK_ID_BUREAU BIGINT", "SK_ID_CURR BIGINT", "CREDIT_ACTIVE STRING",
    "CREDIT_CURRENCY STRING", "DAYS_CREDIT BIGINT", "CREDIT_DAY_OVERDUE BIGINT",
    "DAYS_CREDIT_ENDDATE DOUBLE", "DAYS_ENDDATE_FACT DOUBLE",
    "AMT_CREDIT_MAX_OVERDUE DOUBLE", "CNT_CREDIT_PROLONG BIGINT",
    "AMT_CREDIT_SUM DOUBLE", "AMT_CREDIT_SUM_DEBT DOUBLE",
    "AMT_CREDIT_SUM_LIMIT DOUBLE", "AMT_CREDIT_SUM_OVERDUE DOUBLE",
    "CREDIT_TYPE STRING", "DAYS_CREDIT_UPDATE BIGINT", "AMT_ANNUITY DOUBLE",
    "loaded_at TIMESTAMP_NTZ",
])

PREVIOUS_APPLICATION_DDL = ", ".join([
    "SK_ID_PREV BIGINT", "SK_ID_CURR BIGINT", "NAME_CONTRACT_TYPE STRING",
    "AMT_ANNUITY DOUBLE", "AMT_APPLICATION DOUBLE", "AMT_CREDIT DOUBLE",
    "AMT_DOWN_PAYMENT DOUBLE", "AMT_GOODS_PRICE DOUBLE",
    "WEEKDAY_APPR_PROCESS_START STRING", "HOUR_APPR_PROCESS_START BIGINT",
    "FLAG_LAST_APPL_PER_CONTRACT STRING", "NFLAG_LAST_APPL_IN_DAY BIGINT",
    "NAME_CASH_LOAN_PURPOSE STRING", "NAME_CONTRACT_STATUS STRING",
    "DAYS_DECISION BIGINT", "NAME_PAYMENT_TYPE STRING", "CODE_REJECT_REASON STRING",
    "NAME_CLIENT_TYPE STRING", "NAME_GOODS_CATEGORY STRING", "NAME_PORTFOLIO STRING",
    "CHANNEL_TYPE STRING", "SELLERPLACE_AREA BIGINT", "CNT_PAYMENT DOUBLE",
    "NAME_YIELD_GROUP STRING", "DAYS_FIRST_DUE DOUBLE", "DAYS_TERMINATION DOUBLE",
    "NFLAG_INSURED_ON_APPROVAL DOUBLE", "loaded_at TIMESTAMP_NTZ",
])

MODEL_SCORES_DDL = ", ".join([
    "score_id BIGINT", "SK_ID_CURR BIGINT", "model_name STRING", "score DOUBLE",
    "scored_at TIMESTAMP_NTZ",
])

APPLICATION_DDL = _application_ddl()

TABLE_DDL = {
    "application": APPLICATION_DDL,
    "bureau": BUREAU_DDL,
    "previous_application": PREVIOUS_APPLICATION_DDL,
    "model_scores": MODEL_SCORES_DDL,
}

# The first column of each table, which identifies a delivered row.
TABLE_KEY = {
    "application": "SK_ID_CURR",
    "bureau": "SK_ID_BUREAU",
    "previous_application": "SK_ID_PREV",
    "model_scores": "score_id",
}


def table_schema(name: str) -> StructType:
    """The declared ``StructType`` of a raw table (no session needed)."""
    fields = []
    for item in TABLE_DDL[name].split(", "):
        col, typ = item.split(" ")
        fields.append(StructField(col, _TYPES[typ], True))
    return StructType(fields)
