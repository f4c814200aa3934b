"""Reading the raw loan tables.

Every table is read with its declared schema, and double NaN (left behind by
text exports) is turned into NULL on the way in, so that later steps need to
handle only one kind of missing value.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskframe.sources.schemas import TABLE_DDL, table_schema

APPLICANT_KEY = "SK_ID_CURR"
LABEL = "TARGET"


def table_location(data_dir: str, name: str) -> str:
    """Where the Parquet delivery of a table lives inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table exactly as stored, read with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_location(data_dir, name))


def delivery_fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """A digest of the files behind some tables: their names, sizes and times of change.

    Files are listed, not read. It changes when a file is replaced, added or removed.
    """
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_location(data_dir, n))
             .select(F.lit(n).alias("table"), F.element_at(F.split("path", "/"), -1).alias("file"), "length",
                     "modificationTime") for n in sorted(names)]
    every = reduce(DataFrame.unionByName, files)
    total = every.agg(F.sum(F.xxhash64(*every.columns).cast("decimal(38,0)")), F.count("*")).first()
    return f"{int(total[0] or 0) % 2**64:016x}-{total[1]}"


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def quote(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column.

    Built as one SQL projection so that wide tables cost one call to plan.
    """
    doubles = set(double_columns(df))
    if not doubles:
        return df
    return df.selectExpr(*[
        f"CASE WHEN isnan({quote(c)}) THEN NULL ELSE {quote(c)} END AS {quote(c)}" if c in doubles
        else quote(c) for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with its declared schema and NaN normalised to NULL.

    Repeated rows are kept; use :func:`distinct_applicants` or the current-version
    operators to collapse them.
    """
    if name not in TABLE_DDL:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLE_DDL)}")
    return nan_to_null(read_raw(spark, data_dir, name))


def distinct_applicants(application: DataFrame) -> DataFrame:
    """One row per applicant key.

    Rows of the application table that share a key are identical copies, so
    keeping any one of them is exact.  The shuffle is on the key, which later
    joins on the same key reuse.
    """
    return application.dropDuplicates([APPLICANT_KEY])


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application table as one row per applicant, NaN as NULL."""
    return distinct_applicants(read_table(spark, data_dir, "application"))


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose outcome is known."""
    return df.where(F.col(label).isNotNull())
