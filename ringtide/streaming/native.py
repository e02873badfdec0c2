"""The main trending job with Spark's own event-time machinery, for live topics.

With a one-second processing-time trigger on a live topic, each micro-batch is
one second of arrivals, and Spark's watermark (largest event time of earlier
micro-batches minus the delay) is exactly the per-second rule of
:mod:`ringtide.streaming.windowed`. This form keeps all state in Spark's state
store: ``withWatermark`` + ``groupBy(window, item)`` in append mode emits each
window's counts once, when the watermark passes its end; ``foreachBatch`` ranks
them (``row_number`` is not available on a streaming DataFrame, but each closed
window arrives whole in one micro-batch).

The answer filter is folded into the aggregate rather than applied before it:
a filter would be pushed below ``withWatermark``, and rejected rows would stop
advancing event time. Rejected rows instead share a null item and are dropped
after counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.operators.decode import accepted_records, decode_envelope
from ringtide.streaming.jobs import batch_path, rank_closed
from ringtide.streaming.windowed import WindowRule

ANSWER_MARK = "answer"


def native_window_counts(envelope_stream: DataFrame, rule: WindowRule, item: str = "answer") -> DataFrame:
    """Append-mode window counts (window_end_ms, item_id, cnt) of a streaming topic envelope."""
    decoded = accepted_records(decode_envelope(envelope_stream, carry=()))
    events = decoded.select(
        F.when(F.col("answer").contains(ANSWER_MARK), F.col(item)).alias("item_id"),
        F.timestamp_millis(F.col("timestamp")).alias("event_time"),
    )
    counts = (
        events.withWatermark("event_time", f"{rule.delay_ms} milliseconds")
        .groupBy(F.window("event_time", f"{rule.size_ms} milliseconds", f"{rule.slide_ms} milliseconds"), "item_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.select(
        F.unix_millis(F.col("window.end")).alias("window_end_ms"), "item_id", "cnt"
    )


def start_native_rankings(
    envelope_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    rule: WindowRule = WindowRule(),
    n: int = 5,
    trigger_seconds: int = 1,
):
    """Start the job: each closed window's top ``n`` written once per micro-batch to ``out_dir``."""

    def rank_batch(closed: DataFrame, batch_id: int) -> None:
        kept = closed.where(F.col("item_id").isNotNull())
        rank_closed(kept, rule, n).write.mode("overwrite").parquet(batch_path(out_dir, str(batch_id)))

    return (
        native_window_counts(envelope_stream, rule)
        .writeStream.outputMode("append")
        .foreachBatch(rank_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
