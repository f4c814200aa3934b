"""The table behind risk dashboards: model features, current score and tier, kept as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskframe.functions.expressions import tier_order_expr
from riskframe.plans import preset as P
from riskframe.plans.feature_table import MODEL_TABLE_CTE, model_table
from riskframe.plans.segment_reports import TIERS_CTE, applicant_tiers
from riskframe.session import table_path
from riskframe.sources.store import write_version

# NULL is an empty field and an empty text a pair of quotes; quotes inside a text are doubled.
CSV_FORMAT = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": '""',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for an empty text while a file is read, since the reader takes "" for NULL.
EMPTY_TEXT = "\u0001"


def read_segmented(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV folder of segmented applicants, with its types and tier order restored.

    Texts come back exactly. A ``risk_segment`` that isn't one of the fixed
    tiers, letter by letter, becomes NULL, and so does its ``segment_order``.
    """
    rows = spark.read.schema(schema).options(**{**CSV_FORMAT, "emptyValue": EMPTY_TEXT}).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    rows = rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})
    known = F.when(F.col("risk_segment").isin(P.TIER_LABELS), F.col("risk_segment"))
    return rows.withColumn("risk_segment", known).withColumn(
        "segment_order", tier_order_expr("risk_segment", P.TIER_LABELS).cast("int"))


def segmented_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant's model features, current score and tier, written as CSV and read back."""
    tiers = applicant_tiers(spark, data_dir).select(P.KEY, "score", "risk_segment")
    table = model_table(spark, data_dir).join(tiers, P.KEY, "left")
    path = write_version(table, table_path(spark, "segmented_features"), "csv", CSV_FORMAT)
    return read_segmented(spark, path, table.schema)


SEGMENTED_FEATURE_TABLE_SQL = f"""WITH {MODEL_TABLE_CTE},
{TIERS_CTE}
SELECT {", ".join("mt." + c for c in P.MODEL_TABLE_COLUMNS)}, t2.score, t2.risk_segment,
       t2.segment_order::INTEGER AS segment_order
FROM mt LEFT JOIN t2 ON mt.SK_ID_CURR = t2.SK_ID_CURR"""
