"""The dataset preset: column groups and the constants the jobs use.

Operators take column names as arguments; this module is the one place where
the loan dataset's names, levels and edges are written down.
"""

from __future__ import annotations

from riskframe.sources.schemas import HOUSING_EXTRA_MODE, HOUSING_MEASURES

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Housing block removed from the feature table: 42 measure columns plus 5 summaries.
HOUSING_COLUMNS = [f"{m}_{s}" for m in HOUSING_MEASURES for s in ("AVG", "MEDI", "MODE")] + HOUSING_EXTRA_MODE
# The 19 housing summary columns whose completeness is reported.
HOUSING_MODE_COLUMNS = [f"{m}_MODE" for m in HOUSING_MEASURES] + HOUSING_EXTRA_MODE

# Day offsets converted to years before the application.
DAYS_COLUMNS = ["DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH",
                "DAYS_LAST_PHONE_CHANGE"]
YEARS_COLUMNS = [c.replace("DAYS_", "YEARS_", 1) for c in DAYS_COLUMNS]
NEVER_EMPLOYED = {"DAYS_EMPLOYED": 365243}

BOOLEAN_FLAGS = ["FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
ENQUIRY_COLUMNS = [f"AMT_REQ_CREDIT_BUREAU_{p}" for p in ("HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR")]
ENQUIRY_PROBE = "AMT_REQ_CREDIT_BUREAU_YEAR"
ENQUIRY_MISSING_FLAG = "AMT_REQ_CREDIT_BUREAU_flag_na"
OCCUPATION_MISSING_LABEL = "Not Provided"

# The ten categorical application columns.
CATEGORICAL_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
    "ORGANIZATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
]
# Text columns whose levels have an order, lowest first.
ORDERED_LEVELS = {
    "NAME_EDUCATION_TYPE": ["Lower secondary", "Secondary", "Incomplete higher", "Higher", "Academic degree"],
    "WEEKDAY_APPR_PROCESS_START": ["MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY"],
}
MISSING_CATEGORY_LABEL = "Other_NULL"

# Main numeric application columns that are described.
DESCRIBED_NUMERIC = [
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "OWN_CAR_AGE",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "REGION_POPULATION_RELATIVE",
    "CNT_CHILDREN", "CNT_FAM_MEMBERS", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION",
    "DAYS_ID_PUBLISH", "DAYS_LAST_PHONE_CHANGE",
]
UNIT_RANGE_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "REGION_POPULATION_RELATIVE"]
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Placeholder recodes applied to the model table.
PLACEHOLDER_RECODES = {
    "CODE_GENDER": {"XNA": "F"},
    "NAME_FAMILY_STATUS": {"Unknown": "Married"},
}
# Levels merged into "Other" in the model table (each held by few applicants).
RARE_INCOME_TYPES = ["Unemployed", "Maternity leave", "Student", "Businessman"]
RARE_ORGANIZATION_TYPES = [
    "Industry: type 13", "Trade: type 5", "Trade: type 4", "Religion", "Industry: type 10",
    "Industry: type 6", "Transport: type 1", "Cleaning", "Legal Services", "Mobile",
    "Trade: type 1", "Industry: type 12", "Culture", "Realtor", "Advertising",
    "Industry: type 2",
]
RARE_LEVEL_MIN_COUNT = 500
MEDIAN_FILLED = ["YEARS_LAST_PHONE_CHANGE", "AMT_ANNUITY"]

# Number of features kept by association rank, and the redundant ones then removed.
TOP_FEATURES = 41
REDUNDANT_FEATURES = ["AMT_GOODS_PRICE", "AMT_REQ_CREDIT_BUREAU_flag_na", "FLAG_EMP_PHONE",
                      "REGION_RATING_CLIENT", "LIVE_CITY_NOT_WORK_CITY"]
HIGH_ASSOCIATION = 0.7

# The 36 model features by role.
NUMERIC_FEATURES = [
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "YEARS_BIRTH", "YEARS_EMPLOYED",
    "YEARS_ID_PUBLISH", "YEARS_REGISTRATION", "YEARS_LAST_PHONE_CHANGE", "OWN_CAR_AGE",
    "REGION_POPULATION_RELATIVE", "AMT_CREDIT", "AMT_ANNUITY", "HOUR_APPR_PROCESS_START",
    "REGION_RATING_CLIENT_W_CITY", "bur_cnt_active", "prev_cnt_consumer_approved",
    "prev_cnt_revolving_refused", "prev_cnt_revolving_canceled", "prev_cnt_cash_refused",
]
STRING_FEATURES = [
    "OCCUPATION_TYPE", "ORGANIZATION_TYPE", "CODE_GENDER", "NAME_INCOME_TYPE",
    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "NAME_CONTRACT_TYPE", "NAME_EDUCATION_TYPE",
]
FLAG_FEATURES = [
    "REG_CITY_NOT_WORK_CITY", "REG_CITY_NOT_LIVE_CITY", "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_6",
    "FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_OWN_CAR", "bur_has_history", "prev_has_history",
]
MODEL_FEATURES = NUMERIC_FEATURES + STRING_FEATURES + FLAG_FEATURES
MODEL_TABLE_COLUMNS = [KEY, LABEL] + MODEL_FEATURES

# Risk tiers: upper edges (inclusive) and labels, lowest first.
TIER_EDGES = [0.05, 0.10, 0.20, 1.0]
TIER_LABELS = ["Very Low Risk", "Low Risk", "Medium Risk", "High Risk"]
OVERALL_GROUP = "Overall Population"

# Delivered models and the one whose scores drive the tiers.
GBT_MODEL = "gbt_2026_03"
LOGIT_MODEL = "logit_2026_03"
TIER_MODEL = GBT_MODEL

# Profile columns of the tier reports.
SEGMENT_NUMERIC_PROFILE = ["YEARS_BIRTH", "YEARS_EMPLOYED", "OWN_CAR_AGE", "AMT_CREDIT",
                           "bur_cnt_active", "prev_cnt_consumer_approved", "prev_cnt_cash_refused"]
SEGMENT_MODE_PROFILE = ["CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
                        "ORGANIZATION_TYPE", "OCCUPATION_TYPE"]
SEGMENT_BOX_COLUMNS = ["YEARS_BIRTH", "YEARS_EMPLOYED", "AMT_CREDIT", "bur_cnt_active",
                       "prev_cnt_cash_refused"]

# Split, folds and search settings.
SEED = 12
TEST_FRACTION = 0.2
FOLDS = 5
FIXED_POSITIVE_WEIGHT = 2.875
LOGISTIC_GRID = {"C": [0.01, 0.1, 1.0, 10.0], "penalty": ["l1", "l2"]}
BOOSTED_TREES_GRID = {
    "trees": [350, 500], "rate": [0.01, 0.05], "positive_weight": [2.875, 1.0],
    "leaves": [30, 50], "depth": [6, 8],
}
MIN_ROWS_PER_LEAF = 50
OPERATING_CUTOFF = 0.10
