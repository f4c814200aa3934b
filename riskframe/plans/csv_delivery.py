"""Loading a folder of CSV files whose columns are not known beforehand."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import quote, sql_string
from riskframe.sources.store import replace_table

# Stands for an empty field while a file is read, which keeps it apart from an empty text in quotes.
NULL_MARK = "null"
READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": NULL_MARK, "emptyValue": "",
                "mode": "FAILFAST"}
# So many tables are loaded at once; the last tasks of one then leave no cores idle.
TABLES_AT_ONCE = 4

# What a value can be read as, one bit each; the bits of a column tell its type.
FLAG, INTEGER, NUMBER, TIME, TEXT = 1, 2, 4, 8, 16
TYPES = {FLAG: "boolean", INTEGER: "bigint", NUMBER: "double", INTEGER | NUMBER: "double", TIME: "timestamp"}


def delivered_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of each ``NAME.csv`` right below ``folder``: a file, or a folder of part files."""
    folder = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
             .load(folder).select(F.split(F.substring_index("path", f"{folder}/", -1), "/")[0].alias("entry")))
    entries = files.where(F.col("entry").endswith(".csv")).distinct().collect()
    return {r["entry"][:-len(".csv")]: f"{folder}/{r['entry']}" for r in sorted(entries)}


def _kinds(column: str) -> str:
    c = quote(column)
    return f"""CASE WHEN {c} IS NULL THEN 0 WHEN {c} IN ('Y', 'N') THEN {FLAG}
        WHEN {c} RLIKE '^[+-]?[0-9]+$' AND try_cast({c} AS BIGINT) IS NOT NULL THEN {INTEGER}
        WHEN {c} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?Infinity$' THEN {NUMBER}
        WHEN {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND try_cast({c} AS TIMESTAMP_NTZ) IS NOT NULL THEN {TIME}
        ELSE {TEXT} END"""


def infer_types(text: DataFrame) -> dict[str, str]:
    """Type of each text column: the first of boolean (Y and N), bigint, double, timestamp and
    string that fits all its values; string if there are none. One pass over the rows."""
    seen = text.agg(*[F.expr(f"bit_or({_kinds(c)})").alias(f"k{i}") for i, c in enumerate(text.columns)]).first()
    return {c: TYPES.get(kinds, "string") for c, kinds in zip(text.columns, seen)}


def typed(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """The text columns as values of their types; times carry no zone."""
    def value(c: str) -> str:
        if types[c] == "boolean":
            return f"{quote(c)} = 'Y'"
        return f"CAST({quote(c)} AS {types[c].replace('timestamp', 'timestamp_ntz')})"

    return text.selectExpr(*[f"{value(c)} AS {quote(c)}" for c in types])


def column_report(table: DataFrame, name: str, types: dict[str, str]) -> DataFrame:
    """Rows, filled values and distinct values of every column, from one pass over ``table``."""
    def value(c: str) -> str:
        return f"CAST({quote(c)}{' + 0D' if types[c] == 'double' else ''} AS STRING)"  # -0.0 becomes 0.0

    cells = ", ".join(f"named_struct('position', {i}, 'value', {value(c)})" for i, c in enumerate(types, 1))
    counts = table.selectExpr(f"inline(array({cells}))").groupBy("position", "value").agg(F.count("*").alias("n"))
    found = counts.groupBy("position").agg(
        F.sum("n").alias("rows_loaded"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"))
    columns = ", ".join(f"named_struct('table_name', {sql_string(name)}, 'column_name', {sql_string(c)}, "
                        f"'position', {i}, 'data_type', '{t}')" for i, (c, t) in enumerate(types.items(), 1))
    listed = table.sparkSession.range(1).selectExpr(f"inline(array({columns}))")
    return listed.join(found, "position", "left").fillna(0, ["rows_loaded", "filled", "distinct_values"]).select(
        "table_name", "column_name", "position", "data_type", "rows_loaded", "filled", "distinct_values")


def load_csv_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load every ``NAME.csv`` in ``folder`` into the stored table ``csv/NAME``, replacing it as a whole.

    Files have a header row; an empty field is NULL, ``""`` an empty text, and
    quotes within quotes are doubled. Column types are inferred from all
    values. Other files are ignored. Since texts may hold line breaks, a file
    is read by one task; large tables should come as folders of part files.
    Returns one row per table and column.
    """
    def load(table: tuple[str, str]) -> DataFrame:
        name, path = table
        text = spark.read.options(**READ_OPTIONS).csv(path)
        types = infer_types(text)
        return column_report(replace_table(typed(text, types), f"csv/{name}"), name, types)

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        reports = list(pool.map(load, delivered_tables(spark, folder).items()))
    if not reports:
        raise FileNotFoundError(f"no CSV files in {folder}")
    return reduce(DataFrame.unionByName, reports)
