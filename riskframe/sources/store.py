"""Stored tables that are replaced as a whole, safely.

A stored table lives in a folder with one sub-folder per written version and
a ``_commits`` log.  Writing a new version never deletes or rewrites an
earlier one: the data goes to a fresh folder, and only once it is complete a
one-row commit record (a new file, appended) makes it the current version.
Readers take the newest committed version, so a job that stops half way
leaves the previous contents in place, and a rerun writes a new complete
version with the same contents.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import quote, sql_string
from riskframe.session import table_path


COMMIT_SCHEMA = "version string, path string, format string, rows long, buckets int"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_log(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records of a stored table, or None when it was never written."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits")
    except Exception as err:  # the commit folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def write_version(df: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None,
                  partition_by: list[str] | None = None, bucket_by: str | None = None, buckets: int | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and commit it; returns the data folder.

    With ``bucket_by``, rows are stored in ``buckets`` files by the hash of that
    column, for :func:`read_bucketed`. Use it for tables with few rows per key.
    """
    spark = df.sparkSession
    version = _new_version()
    path = f"{root}/version={version}"
    # Rows are counted as they are written, so that nothing is read again.
    written = Observation()
    if bucket_by:
        df = df.repartition(buckets, bucket_by)
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer.bucketBy(buckets, bucket_by).sortBy(bucket_by).option("path", path).saveAsTable(_catalog_name(path))
    else:
        writer.save(path)
    rows = written.get["rows"]
    record = spark.createDataFrame([(version, path, fmt, rows, buckets)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root}/_commits")
    return path


def current_version(spark: SparkSession, root: str) -> dict | None:
    """The newest committed version record of a stored table."""
    log = commit_log(spark, root)
    if log is None:
        return None
    row = log.orderBy(F.col("version").desc()).first()
    return row.asDict() if row else None


def read_current(spark: SparkSession, root: str, schema=None, options: dict | None = None) -> DataFrame:
    """The current contents of a stored table."""
    record = current_version(spark, root)
    if record is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(record["format"]).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(record["path"])


def _catalog_name(path: str) -> str:
    return "stored_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def read_bucketed(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The current contents of a table stored in buckets by ``key``.

    Joins and groupings on ``key`` read matching buckets together and exchange
    no rows. Only catalog tables know their buckets, so a session that doesn't
    list the stored files yet registers them first.
    """
    record = current_version(spark, root)
    name = _catalog_name(record["path"])
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}"
                            for f in spark.read.parquet(record["path"]).schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({quote(key)}) SORTED BY ({quote(key)}) "
                  f"INTO {record['buckets']} BUCKETS LOCATION {sql_string(record['path'])}")
    return spark.table(name)


def append_version(df: DataFrame, root: str) -> str:
    """Add rows to a stored table that keeps all its versions; :func:`read_all` reads them together."""
    return write_version(df, root)


def read_all(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """The rows of every committed Parquet version under ``root``, or None when there is none."""
    log = commit_log(spark, root)
    paths = [r["path"] for r in log.select("path").collect()] if log is not None else []
    return spark.read.schema(schema).parquet(*paths) if paths else None


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Replace the stored table ``name`` (under the output folder) and return its new contents."""
    spark = df.sparkSession
    root = table_path(spark, name)
    path = write_version(df, root, fmt, options)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    return reader.load(path)
