"""Late arrivals: records whose load stamp the stream's watermark has already passed.

Before each micro-batch the watermark is the newest stamp of all earlier
batches minus the allowed delay.  A record with an older stamp is *late*: a
windowed aggregation with that watermark may drop it.  Within a batch no
record makes another one late, since a watermark only moves between batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import safe_ratio
from riskframe.session import output_root
from riskframe.streaming.changelog import ChangelogTable
from riskframe.streaming.jobs import delivery_stream, source_digest

NOTED = ("batch long, load_day date, rows long, late_rows long, newest timestamp_ntz, max_lag_hours double")


def late_arrivals_from(spark: SparkSession, source: str, table: str, allowed_delay_seconds: int = 86400,
                       max_files: int | None = None, stamp: str = "loaded_at") -> DataFrame:
    """Follow a table's delivery stream, and report its late records per load day.

    Each batch adds its counts per day, from which the next one's watermark
    follows, so a later run goes on where this one stops.
    """
    digest = source_digest(source)
    sink = ChangelogTable(spark, f"{output_root(spark)}/streams/late_{table}/{digest}", ["batch", "load_day"])
    schema = spark.createDataFrame([], NOTED).schema

    def note(rows: DataFrame, batch_id: int) -> None:
        newest = sink.current(schema).where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]
        mark = newest - dt.timedelta(seconds=allowed_delay_seconds) if newest else None
        watermark = F.lit(str(mark) if mark else None).cast("timestamp_ntz")
        lag = F.timestamp_diff("SECOND", F.col(stamp), watermark) / 3600
        late = F.coalesce(F.col(stamp) < watermark, F.lit(False))
        sink.upsert_batch(rows.groupBy(F.to_date(stamp).alias("load_day")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"), F.max(stamp).alias("newest"),
            F.max(F.when(late, lag)).alias("max_lag_hours"),
        ).select(F.lit(batch_id).cast("long").alias("batch"), "*"), batch_id)

    (delivery_stream(spark, source, table, max_files).select(stamp).writeStream.foreachBatch(note)
     .option("checkpointLocation", f"{sink.root}/_progress").trigger(availableNow=True)
     .queryName(f"late_{table}_{digest}").start().awaitTermination())
    return sink.current(schema).groupBy("load_day").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"), F.max("max_lag_hours").alias("max_lag_hours"),
    ).select(F.lit(table).alias("table_name"), "load_day", "rows", "late_rows",
             safe_ratio(F.col("late_rows"), F.col("rows")).alias("late_share"), "max_lag_hours")
