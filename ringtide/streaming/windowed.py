"""Sliding-window counts on a stream, with a watermark per second of arrival.

The stream behaves as a job triggered once per second of arrival: the
watermark of each arrival second is the largest event time of all earlier
seconds minus a delay, a row counts only in windows that end after its second's
watermark, and a window is emitted once, when the watermark reaches its end (or
when a finite input ends).

Micro-batches may hold many arrival seconds (a replay, or a slow trigger), so the
rule is applied inside each micro-batch by ``foreachBatch``: the per-second
watermarks of the batch come from :mod:`ringtide.operators.watermark`, seeded
with the largest event time of earlier batches. Between batches the job keeps two
pieces of state under its state folder, written per batch id so that a retried
or restarted batch overwrites what it wrote before:

* ``max/batch_id=N``: the last arrival second seen up to batch N, its largest event
  time, and the largest one of all seconds before it (one row);
* ``panes/batch_id=N``: records per item and slide of event time that still count in open
  windows after batch N. A pane becomes window counts only when its windows close, so the
  state holds one row per item and minute, however many windows the minute lies in.

An arrival second may be spread over several micro-batches. Its rows keep the
watermark of the seconds before it, and windows close only by seconds that are
complete, that is, once a later second has arrived.

Closed windows go to an emitter (rankings, counts, report text or the ranking
sink table), again keyed by batch id, so each window is emitted exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.operators.watermark import arrival_second, attach_watermarks, batch_watermarks
from ringtide.operators.windows import HOUR_MS, MINUTE_MS, counts_of_panes, window_panes

PANES_SCHEMA = "item_id STRING, first_end BIGINT, last_end BIGINT, n BIGINT"
MAX_SCHEMA = "last_second BIGINT, last_second_max BIGINT, max_before BIGINT"


@dataclass(frozen=True)
class SeenTimes:
    """The last arrival second, its largest event time so far, and the largest one before it."""

    last_second: int | None = None
    last_second_max: int | None = None
    max_before: int | None = None

    @property
    def max_event_ms(self) -> int | None:
        return max((m for m in (self.last_second_max, self.max_before) if m is not None), default=None)


@dataclass(frozen=True)
class WindowRule:
    """Window size and slide, and the watermark delay, in milliseconds."""

    size_ms: int = HOUR_MS
    slide_ms: int = MINUTE_MS
    delay_ms: int = 10_000


Emitter = Callable[[DataFrame, str], None]
# A prepared micro-batch: its rows, or its rows and the cached frames they are read from, to release afterwards.
Prepared = DataFrame | tuple[DataFrame, list[DataFrame]]


class WindowedCountState:
    """The per-batch state folders of one windowed-count job."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.saved: list[int] = []

    def _path(self, part: str, batch_id: int) -> str:
        return f"{self.state_dir}/{part}/batch_id={batch_id}"

    def load(self, batch_id: int) -> tuple[SeenTimes, DataFrame]:
        """(times seen, open panes) after ``batch_id``; empty before batch 0."""
        if batch_id < 0:
            return SeenTimes(), self.spark.createDataFrame([], PANES_SCHEMA)
        row = self.spark.read.schema(MAX_SCHEMA).parquet(self._path("max", batch_id)).first()
        panes = self.spark.read.schema(PANES_SCHEMA).parquet(self._path("panes", batch_id))
        return SeenTimes(**row.asDict()), panes

    def save(self, batch_id: int, seen: SeenTimes, open_panes: DataFrame) -> None:
        open_panes.select("item_id", "first_end", "last_end", "n").write.mode("overwrite").parquet(
            self._path("panes", batch_id)
        )
        row = (seen.last_second, seen.last_second_max, seen.max_before)
        self.spark.createDataFrame([row], MAX_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            self._path("max", batch_id)
        )
        self.saved.append(batch_id)

    def forget_before(self, batch_id: int) -> None:
        """Delete what this run saved for batches before ``batch_id``."""
        jvm = self.spark.sparkContext._jvm
        for old in [i for i in self.saved if i < batch_id]:
            for part in ("max", "panes"):
                path = jvm.org.apache.hadoop.fs.Path(self._path(part, old))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.saved.remove(old)

    def last_batch_id(self) -> int | None:
        """The last batch with state, or null if no batch has run; unreadable state raises."""
        try:
            rows = self.spark.read.parquet(f"{self.state_dir}/max")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return rows.agg(F.max("batch_id")).first()[0]


class WindowedCounter:
    """``foreachBatch`` handler: per-arrival-second watermarks, window counts, emission.

    ``prepare`` turns a micro-batch into rows with ``item_id`` (null for rows that
    only advance time), ``event_ms`` and ``arrival_time``. If it cached them, it also
    returns the cached frames, which are released when the batch is done.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rule: WindowRule,
        prepare: Callable[[DataFrame, int], Prepared],
        emit: Emitter,
    ):
        self.state = WindowedCountState(spark, state_dir)
        self.rule = rule
        self.prepare = prepare
        self.emit = emit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rule = self.rule
        # Batch N - 1 is committed now, so only its state can be asked for again.
        self.state.forget_before(batch_id - 1)
        seen, open_panes = self.state.load(batch_id - 1)
        prepared = self.prepare(batch, batch_id)
        rows, held = prepared if isinstance(prepared, tuple) else (prepared, [])
        keyed = rows.withColumn("arrival_second", arrival_second(F.col("arrival_time")))
        if not held:
            held.append(keyed.persist(StorageLevel.MEMORY_AND_DISK))
        try:
            times = keyed.select("arrival_second", "event_ms")
            if seen.last_second is not None:
                carried = self.state.spark.createDataFrame([(seen.last_second, seen.last_second_max)], times.schema)
                times = times.unionByName(carried)
            marks = batch_watermarks(
                times, F.col("arrival_second"), F.col("event_ms"), rule.delay_ms, seen.max_before
            ).checkpoint()
            last = marks.orderBy(F.col("arrival_second").desc()).first()
            if last is not None:
                before = None if last["watermark_ms"] is None else last["watermark_ms"] + rule.delay_ms
                seen = SeenTimes(last["arrival_second"], last["second_max"], before)
            marked = attach_watermarks(keyed, marks, materialized=True)
            panes = window_panes(
                marked.where(F.col("item_id").isNotNull()),
                F.col("item_id"),
                F.col("event_ms"),
                rule.size_ms,
                rule.slide_ms,
                watermark_ms=F.col("watermark_ms"),
            ).select("item_id", "first_end", "last_end", "n")
            # Read twice, for the windows that close and for those that stay open.
            merged = open_panes.unionByName(panes).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(merged)
            closing = self._last_closed(seen.max_before)
            self.emit(self._closed(merged, closing), str(batch_id))
            self.state.save(batch_id, seen, self._still_open(merged, closing))
        finally:
            for df in held:
                df.unpersist()

    def _last_closed(self, max_event_ms: int | None) -> int | None:
        """The last window end, in slides, that this event time closes."""
        return None if max_event_ms is None else (max_event_ms - self.rule.delay_ms) // self.rule.slide_ms

    def _closed(self, panes: DataFrame, last: int | None) -> DataFrame:
        """The counts of the windows up to ``last``."""
        if last is None:
            panes = panes.limit(0)
        ended = panes.where(F.col("first_end") <= F.lit(last)).withColumn("last_end", F.least("last_end", F.lit(last).cast("bigint")))
        return counts_of_panes(ended, self.rule.size_ms, self.rule.slide_ms).select("window_end_ms", "item_id", "cnt")

    @staticmethod
    def _still_open(panes: DataFrame, last: int | None) -> DataFrame:
        """What the panes add to later windows, one row for all records of an item and slide."""
        if last is not None:
            panes = panes.where(F.col("last_end") > last).withColumn("first_end", F.greatest("first_end", F.lit(last + 1).cast("bigint")))
        return panes.groupBy("item_id", "first_end", "last_end").agg(F.sum("n").alias("n"))

    def flush(self, all_windows: bool = True) -> None:
        """The input has ended: close every open window, or only those that the last second closes."""
        last = self.state.last_batch_id()
        if last is None:
            return
        seen, panes = self.state.load(last)
        if all_windows:
            closed = counts_of_panes(panes, self.rule.size_ms, self.rule.slide_ms).select("window_end_ms", "item_id", "cnt")
        else:
            closed = self._closed(panes, self._last_closed(seen.max_event_ms))
        self.emit(closed, "end")


def end_block_of(window_end_ms, rule: WindowRule):
    """The ranking partition (block of ``size / slide`` window ends) of a window end."""
    per_row = rule.size_ms // rule.slide_ms
    index = (window_end_ms / F.lit(rule.slide_ms)).cast("bigint")
    return (index - F.pmod(index, F.lit(per_row))) / F.lit(per_row)
