"""Structured Streaming jobs over the delivery stream of the history and score tables.

Each job reads a table as a file stream (new files are new deliveries),
keeps its aggregate in Spark's state store, and upserts the keys that
changed in every micro-batch into a changelog table (exactly once, see
:mod:`riskframe.streaming.changelog`).  Progress lives in a checkpoint under
the session's shared checkpoint folder, so a restarted job resumes where it
stopped.  ``trigger(availableNow=True)`` processes what has arrived and
stops, which suits scheduled runs; a long-running deployment uses a
processing-time trigger instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.history import bureau_rollup_exprs, previous_count_exprs
from riskframe.session import output_root
from riskframe.sources.schemas import table_schema
from riskframe.sources.tables import nan_to_null
from riskframe.streaming.changelog import ChangelogTable

KEY = "SK_ID_CURR"


def source_digest(text: str) -> str:
    return hashlib.sha1(text.rstrip("/").encode()).hexdigest()[:16]


def delivery_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table's deliveries as a stream, with the declared schema and the values as stored.

    ``source`` is a folder of delivered Parquet files or a glob naming them.
    """
    reader = spark.readStream.schema(table_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def table_source(data_dir: str, table: str) -> str:
    """The stream source of a table delivered as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.{{parquet}}"


def run_to_table(spark: SparkSession, name: str, source_id: str, aggregated: DataFrame,
                 keys: list[str]) -> ChangelogTable:
    """Run an update-mode aggregation until the available input is processed.

    The stream's progress and state are kept beside the table they belong to,
    so that a later session goes on where this one stops.
    """
    digest = source_digest(source_id)
    sink = ChangelogTable(spark, f"{output_root(spark)}/streams/{name}/{digest}", keys)
    query = (aggregated.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: sink.upsert_batch(df, batch_id))
             .option("checkpointLocation", f"{sink.root}/_progress")
             .trigger(availableNow=True)
             .queryName(f"{name}_{digest}")
             .start())
    query.awaitTermination()
    return sink


def _schema_of(df: DataFrame) -> StructType:
    return df.schema


def stream_bureau_rollup_from(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Keep the per-applicant bureau rollup current from a bureau delivery stream."""
    stream = nan_to_null(delivery_stream(spark, source, "bureau", max_files))
    agg = stream.groupBy(KEY).agg(*bureau_rollup_exprs())
    sink = run_to_table(spark, "bureau_rollup", source, agg, [KEY])
    return sink.current(_schema_of(agg))


def stream_previous_counts_from(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Keep the per-applicant counts of earlier applications current from their delivery stream."""
    stream = nan_to_null(delivery_stream(spark, source, "previous_application", max_files))
    agg = stream.groupBy(KEY).agg(*previous_count_exprs())
    sink = run_to_table(spark, "previous_counts", source, agg, [KEY])
    return sink.current(_schema_of(agg))


def current_model_scores_from(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Keep each applicant's current score per model: latest ``scored_at``, ties to the larger id."""
    stream = delivery_stream(spark, source, "model_scores", max_files)
    agg = stream.groupBy(KEY, "model_name").agg(
        F.max(F.struct("scored_at", "score_id", "score")).alias("_latest"))
    flat = agg.select(KEY, "model_name", F.col("_latest.score_id").alias("score_id"),
                      F.col("_latest.score").alias("score"), F.col("_latest.scored_at").alias("scored_at"))
    sink = run_to_table(spark, "current_scores", source, flat, [KEY, "model_name"])
    return sink.current(_schema_of(flat))


def daily_load_volume_from(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Bureau records loaded per day and status, in one-day tumbling windows, late rows included.

    The stream keeps a count per (day, status, credit); no watermark is set,
    because no row may be dropped for lateness, so that state grows with the
    number of distinct (day, status, credit) triples.  The report sums it.
    """
    stream = delivery_stream(spark, source, "bureau", max_files)
    per_credit = stream.groupBy(F.window("loaded_at", "1 day").alias("w"), F.col("CREDIT_ACTIVE"),
                                F.col("SK_ID_BUREAU")).agg(F.count(F.lit(1)).alias("records"))
    flat = per_credit.select(F.to_date(F.col("w.start")).alias("load_day"),
                             F.col("CREDIT_ACTIVE").alias("credit_active"), "SK_ID_BUREAU", "records")
    sink = run_to_table(spark, "daily_load_volume", source, flat, ["load_day", "credit_active", "SK_ID_BUREAU"])
    current = sink.current(_schema_of(flat))
    return current.groupBy("load_day", "credit_active").agg(
        F.sum("records").cast("long").alias("records"), F.count(F.lit(1)).alias("credits"))


def stream_bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau rollup kept by a stream over the bureau delivery in ``data_dir``."""
    return stream_bureau_rollup_from(spark, table_source(data_dir, "bureau"))


def stream_previous_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier-application counts kept by a stream over the delivery in ``data_dir``."""
    return stream_previous_counts_from(spark, table_source(data_dir, "previous_application"))


def current_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per applicant and model kept by a stream over the score deliveries."""
    return current_model_scores_from(spark, table_source(data_dir, "model_scores"))


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bureau load volume per status kept by a stream over the bureau delivery."""
    return daily_load_volume_from(spark, table_source(data_dir, "bureau"))


# ---------------------------------------------------------------- SQL statements

CURRENT_MODEL_SCORES_SQL = """
SELECT SK_ID_CURR, model_name, score_id, score, scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR, model_name ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM model_scores) WHERE rn = 1"""

DAILY_LOAD_VOLUME_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, CREDIT_ACTIVE AS credit_active, count(*)::BIGINT AS records,
       count(DISTINCT SK_ID_BUREAU)::BIGINT AS credits
FROM bureau GROUP BY CAST(loaded_at AS DATE), CREDIT_ACTIVE"""
