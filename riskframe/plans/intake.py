"""Taking deliveries in: set bad rows aside with a reason, and keep the periods in which versions were current."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import missing_sql, quote, sql_string
from riskframe.operators.joins import bounded_broadcast
from riskframe.operators.profiling import binary_candidates
from riskframe.plans import preset as P
from riskframe.session import table_path
from riskframe.sources.schemas import TABLE_KEY, table_schema
from riskframe.sources.store import current_version, read_current, write_version
from riskframe.sources.tables import read_raw

ACCEPTED = "accepted"
INVALID, UNKNOWN, REPEAT = "invalid value", "unknown applicant", "repeat"

# Exact texts that a column may hold.
KNOWN_LEVELS = {
    "bureau": {"CREDIT_ACTIVE": ["Closed", "Active", "Sold", "Bad debt"]},
    "previous_application": {
        "NAME_CONTRACT_STATUS": ["Approved", "Refused", "Canceled", "Unused offer"],
        "NAME_CONTRACT_TYPE": ["Cash loans", "Consumer loans", "Revolving loans", "XNA"],
    },
}


def invalid_value(rows: DataFrame, table: str) -> str:
    """SQL condition: some column of the row holds a value that its table doesn't allow."""
    if table == "application":
        flags = binary_candidates(rows, ("FLAG_", "REG_", "LIVE_"), [P.LABEL])
        found = [f"coalesce({quote(c)} NOT IN (0, 1), false)" for c in flags]
        found += [f"(NOT {missing_sql(rows, c)} AND {quote(c)} NOT BETWEEN 0 AND 1)" for c in P.UNIT_RANGE_COLUMNS]
    elif table == "model_scores":
        found = [f"({missing_sql(rows, 'score')} OR score NOT BETWEEN 0 AND 1)"]
    else:
        found = [f"coalesce({quote(c)} NOT IN ({', '.join(map(sql_string, levels))}), true)"
                 for c, levels in KNOWN_LEVELS[table].items()]
    return " OR ".join(found)


def sort_out(rows: DataFrame, table: str, known_applicants: DataFrame | None = None) -> DataFrame:
    """``rows`` with the ``verdict`` of each: accepted, or the first reason against it.

    Equal rows are counted where they are read, so a row that was delivered a
    million times costs one row per task; all but one come back as repeats.
    ``known_applicants`` holds distinct keys; without it no key is unknown.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    verdict = F.when(F.expr(invalid_value(rows, table)), F.lit(INVALID))
    if known_applicants is not None:
        counted = counted.join(known_applicants.select(P.KEY, F.lit(True).alias("_known")), P.KEY, "left")
        verdict = verdict.when(F.col("_known").isNull(), F.lit(UNKNOWN))
    first = counted.withColumn("_verdict", verdict)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")
    return first.select(*rows.columns, "_verdict", copies).select(
        *rows.columns, F.coalesce("_verdict", F.when(F.col("_copy") > 1, REPEAT).otherwise(ACCEPTED)).alias("verdict"))


def accepted_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of ``table`` that passed the latest check; other rows' files are not read."""
    checked = read_current(spark, table_path(spark, f"checked_{table}"))
    return checked.where(F.col("verdict") == ACCEPTED).drop("verdict")


def quarantined_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the latest check of ``table`` set aside, unchanged, each with its ``reason``."""
    checked = read_current(spark, table_path(spark, f"checked_{table}"))
    return checked.where(F.col("verdict") != ACCEPTED).withColumnRenamed("verdict", "reason")


def check_delivery(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Store every row of the four ``tables`` as accepted or set aside, and count the latter.

    Applications are checked first, since the other tables' rows must name an
    accepted applicant.
    """
    known, reports = None, []
    for name in ("application", "bureau", "previous_application", "model_scores"):
        write_version(sort_out(tables[name], name, known), table_path(spark, f"checked_{name}"),
                      partition_by=["verdict"])
        if known is None:
            known = bounded_broadcast(accepted_rows(spark, name).select(P.KEY).distinct())
        reports.append(quarantined_rows(spark, name).groupBy(F.col(TABLE_KEY[name]).alias("record_key"), "reason").agg(
            F.count(F.lit(1)).alias("quarantined")).select(F.lit(name).alias("table_name"), "record_key", "reason", "quarantined"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2]).unionByName(reports[3])


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the delivery in ``data_dir``; one row per record and reason against it."""
    return check_delivery(spark, {name: read_raw(spark, data_dir, name) for name in TABLE_KEY})


# ---------------------------------------------------------------- periods of versions

VERSION_KEY, VERSION_STAMP = "SK_ID_BUREAU", "loaded_at"
VERSION_VALUES = ["SK_ID_CURR", "CREDIT_ACTIVE", "AMT_CREDIT_SUM_DEBT", "DAYS_CREDIT_UPDATE"]


def version_periods(versions: DataFrame) -> DataFrame:
    """Number the versions of each credit, and say from when to when each was current."""
    by_stamp = Window.partitionBy(VERSION_KEY).orderBy(VERSION_STAMP)
    number = F.row_number().over(by_stamp)
    return versions.select(
        VERSION_KEY, number.alias("version"), *VERSION_VALUES, F.col(VERSION_STAMP).alias("valid_from"),
        F.lead(VERSION_STAMP).over(by_stamp).alias("valid_to"),
        ((number > 1) & ~F.col("CREDIT_ACTIVE").eqNullSafe(F.lag("CREDIT_ACTIVE").over(by_stamp))).alias("status_changed"))


def add_versions(delivery: DataFrame, name: str) -> DataFrame:
    """Add a bureau delivery to the stored periods ``name`` and return the new contents.

    A late version takes its place by its stamp and ends the period before it.
    Versions that are stored already change nothing. Of rows that share credit
    and stamp but differ, which no delivery should hold, the largest is kept.
    """
    spark = delivery.sparkSession
    root = table_path(spark, name)
    rows = delivery.select(VERSION_KEY, VERSION_STAMP, *VERSION_VALUES)
    if current_version(spark, root):
        stored = read_current(spark, root).withColumnRenamed("valid_from", VERSION_STAMP)
        rows = rows.unionByName(stored.select(*rows.columns))
    versions = rows.groupBy(VERSION_KEY, VERSION_STAMP).agg(F.max(F.struct(*VERSION_VALUES)).alias("_v")).select(
        VERSION_KEY, VERSION_STAMP, "_v.*")
    return spark.read.parquet(write_version(version_periods(versions), root))


def current_at(periods: DataFrame, moment) -> DataFrame:
    """The version of each credit that was current at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def bureau_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the bureau delivery in ``data_dir`` to its stored periods (one table per source folder)."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return add_versions(read_raw(spark, data_dir, "bureau"), f"bureau_periods/{digest}")


# ---------------------------------------------------------------- SQL statements

def _quarantine_sql() -> str:
    fields = table_schema("application").fields
    flags = [f.name for f in fields if f.dataType.simpleString() == "bigint"
             and f.name.startswith(("FLAG_", "REG_", "LIVE_"))] + [P.LABEL]
    bad = {"application": " OR ".join([f"coalesce({c} NOT IN (0, 1), false)" for c in flags] + [
               f"coalesce(NOT isnan({c}) AND ({c} < 0 OR {c} > 1), false)" for c in P.UNIT_RANGE_COLUMNS]),
           "model_scores": "score IS NULL OR isnan(score) OR score < 0 OR score > 1"}
    for table, columns in KNOWN_LEVELS.items():
        bad[table] = " OR ".join(f"coalesce({c} NOT IN ({', '.join(map(sql_string, levels))}), true)"
                                 for c, levels in columns.items())
    parts = []
    for table, key in TABLE_KEY.items():
        unknown = "false" if table == "application" else "SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM ok)"
        columns = ", ".join(f.name for f in table_schema(table).fields)
        parts.append(f"""
SELECT '{table}' AS table_name, record_key, reason, sum(c - (reason = 'repeat')::INTEGER)::BIGINT AS quarantined FROM (
  SELECT {key} AS record_key, c, CASE WHEN {bad[table]} THEN 'invalid value' WHEN {unknown} THEN 'unknown applicant'
                                      ELSE 'repeat' END AS reason
  FROM (SELECT {columns}, count(*) AS c FROM {table} GROUP BY ALL))
GROUP BY record_key, reason HAVING quarantined > 0""")
    return (f"WITH ok AS (SELECT DISTINCT SK_ID_CURR FROM application WHERE NOT ({bad['application']}))"
            + "\nUNION ALL".join(parts))


QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()

BUREAU_VERSION_PERIODS_SQL = """
WITH v AS (SELECT * FROM bureau QUALIFY row_number() OVER (
             PARTITION BY SK_ID_BUREAU, loaded_at
             ORDER BY SK_ID_CURR DESC, CREDIT_ACTIVE DESC NULLS LAST, AMT_CREDIT_SUM_DEBT DESC NULLS LAST,
                      DAYS_CREDIT_UPDATE DESC) = 1)
SELECT SK_ID_BUREAU, (row_number() OVER w)::INTEGER AS version, SK_ID_CURR, CREDIT_ACTIVE, AMT_CREDIT_SUM_DEBT,
       DAYS_CREDIT_UPDATE, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       row_number() OVER w > 1 AND CREDIT_ACTIVE IS DISTINCT FROM lag(CREDIT_ACTIVE) OVER w AS status_changed
FROM v WINDOW w AS (PARTITION BY SK_ID_BUREAU ORDER BY loaded_at)"""
