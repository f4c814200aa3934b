"""A keyed table kept current from a stream, with exactly-once upserts.

Streaming aggregations in update mode emit, for every micro-batch, the new
*absolute* value of each key that changed.  ``ChangelogTable`` stores those
rows append-only, one folder per committed batch attempt, and a batch is
visible only after its commit record is written.  The current table is the
newest committed row of each key.

* A batch replayed after a failure writes a new attempt; the unfinished one
  is never committed, so it is ignored (nothing is deleted).
* A batch replayed after its commit was written is written and committed
  again. It must not be skipped: the stream restores its state by running it.
* Replaying an absolute value twice cannot double count, so a restart from
  the streaming checkpoint loses nothing and counts nothing twice.

Every ``compact_every`` batches the newest rows are written as one *base*,
which stands for all batches up to its own.  Readers take the newest committed
base and the few batches after it, and open no other file, so reading doesn't
slow down as batches add up.  A stop before a base is committed leaves the
batches in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COMMIT_SCHEMA = "batch_id long, attempt string"
COMPACT_EVERY = 50


class ChangelogTable:
    """Append-only changelog of keyed rows with a commit log per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def _log(self, folder: str, span_from: int | None = None) -> DataFrame | None:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA + ", span long").json(f"{self.root}/{folder}")
        except AnalysisException as err:  # nothing committed yet
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return log if span_from is None else log.where(F.col("span") >= span_from)

    def _commit(self, folder: str, batch_id: int, attempt: str) -> None:
        record = self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        span = batch_id // self.compact_every
        record.coalesce(1).write.mode("append").json(f"{self.root}/{folder}/span={span}")

    def live(self) -> list[tuple[int, str]]:
        """Batch and attempt of the newest base and of every batch committed after it."""
        bases = self._log("_bases")
        base = bases.orderBy(F.desc("span"), F.desc("batch_id"), "attempt").first() if bases is not None else None
        done = base["batch_id"] if base else -1
        log = self._log("_commits", (done + 1) // self.compact_every)
        later = log.where(F.col("batch_id") > done).select("batch_id", "attempt").distinct().collect() if log is not None else []
        return [(r["batch_id"], r["attempt"]) for r in ([base] if base else []) + later]

    def upsert_batch(self, changed: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store the batch's changed rows, then commit the batch."""
        self._commit("_commits", batch_id, self._write(changed.withColumn("_batch_id", F.lit(batch_id).cast("long"))))
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(changed.schema)

    def _write(self, rows: DataFrame) -> str:
        attempt = "a" + uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self.root}/data/attempt={attempt}")
        return attempt

    def _newest(self, live: list[tuple[int, str]], schema: StructType) -> DataFrame:
        """The newest row of every key among the ``live`` attempts, with its batch."""
        stored = StructType([*schema.fields, StructField("_batch_id", LongType())])
        rows = self.spark.read.schema(stored).parquet(*(f"{self.root}/data/attempt={a}" for _, a in live))
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "_batch_id"), F.col("_batch_id")).alias("_v"))
        return latest.select(*self.keys, "_v.*").select(*schema.fieldNames(), "_batch_id")

    def compact(self, schema: StructType) -> None:
        """Write the newest row of every key as one base for all batches committed so far."""
        live = self.live()
        if len(live) > 1:
            self._commit("_bases", max(b for b, _ in live), self._write(self._newest(live, schema)))

    def current(self, schema: StructType) -> DataFrame:
        """The newest committed row of every key (``schema`` describes the value rows)."""
        live = self.live()
        return self._newest(live, schema).drop("_batch_id") if live else self.spark.createDataFrame([], schema)
