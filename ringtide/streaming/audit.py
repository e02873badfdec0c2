"""A running audit of a topic that can be read as it stood after any second.

The audit counts the messages of each partition and knows their smallest and largest
offset. A micro-batch may hold many seconds of arrivals, so the states of its seconds are
built inside it, from per-second sums and the totals of the batch before. They go to three
tables below the job's folder, written per batch id, so a retried or restarted batch
overwrites what it wrote before:

* ``state/batch=N``: the audit after batch N, with the last second of each partition;
* ``history/batch=N``: the audit after each second that batch N completed;
* ``audit``: the audit after the latest batch.

The last second of a batch may go on in the next one. It joins the history once a later
second has arrived, or when the input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
AUDIT_SCHEMA = "topic STRING, partition INT, n_records BIGINT, min_offset BIGINT, max_offset BIGINT"
HISTORY_SCHEMA = "topic STRING, partition INT, second_start TIMESTAMP, n_records BIGINT, min_offset BIGINT, max_offset BIGINT"


def per_second(messages: DataFrame) -> DataFrame:
    """Messages and offsets of each partition and second of arrival."""
    return messages.groupBy(*PARTITION, F.date_trunc("second", "timestamp").alias("second_start")).agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def running(seconds: DataFrame) -> DataFrame:
    """The audit after each second, from the sums of the seconds."""
    so_far = Window.partitionBy(*PARTITION).orderBy("second_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return seconds.select(
        *PARTITION, "second_start",
        F.sum("n_records").over(so_far).alias("n_records"),
        F.min("min_offset").over(so_far).alias("min_offset"),
        F.max("max_offset").over(so_far).alias("max_offset"),
    )


class RunningAudit:
    """``foreachBatch`` handler that keeps the tables above in ``folder``.

    A message that arrives with an earlier second than one before it counts in the
    latest second.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.folder}/{table}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sums = per_second(batch)
        done = None
        if batch_id > 0:
            before = self._read(f"state/batch={batch_id - 1}")
            done = before.agg(F.max("second_start")).first()[0]
            # The totals so far enter as sums of each partition's last second.
            sums = sums.withColumn("second_start", F.greatest("second_start", F.lit(done))).unionByName(before)
            sums = sums.groupBy(*PARTITION, "second_start").agg(
                F.sum("n_records").alias("n_records"), F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset")
            )
        states = running(sums).checkpoint()
        latest = states.agg(F.max("second_start")).first()[0]
        complete = states.where(F.col("second_start") < F.lit(latest))
        if done is not None:
            complete = complete.where(F.col("second_start") >= F.lit(done))
        complete.write.mode("overwrite").parquet(f"{self.folder}/history/batch={batch_id}")
        last = F.max(F.struct("second_start", "n_records", "min_offset", "max_offset")).alias("last")
        audit = states.groupBy(*PARTITION).agg(last).select(*PARTITION, "last.*")
        audit.write.mode("overwrite").parquet(f"{self.folder}/state/batch={batch_id}")
        self._read(f"state/batch={batch_id}").drop("second_start").write.mode("overwrite").parquet(f"{self.folder}/audit")

    def finish(self) -> None:
        """The input has ended: the last second is complete."""
        batches = self.spark.read.parquet(f"{self.folder}/state").agg(F.max("batch")).first()[0]
        state = self._read(f"state/batch={batches}")
        latest = state.agg(F.max("second_start")).first()[0]
        state.where(F.col("second_start") == F.lit(latest)).write.mode("overwrite").parquet(f"{self.folder}/history/batch=end")

    def history(self) -> DataFrame:
        """Every state so far: (topic, partition, second_start, n_records, min_offset, max_offset)."""
        return self._read("history").select(*[c.split()[0] for c in HISTORY_SCHEMA.split(", ")])


def audit_at(history: DataFrame, second) -> DataFrame:
    """The audit as it stood after ``second``, a timestamp."""
    last = F.max_by(F.struct("n_records", "min_offset", "max_offset"), "second_start").alias("last")
    return history.where(F.col("second_start") <= F.lit(second)).groupBy(*PARTITION).agg(last).select(*PARTITION, "last.*")
