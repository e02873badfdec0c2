"""Arrival-batch watermarks: the event-time rule of a stream, evaluated on a table.

A stream that triggers once per second of arrival time sees its input in
batches, one per whole arrival second. The watermark of a batch is the largest
event time in all *earlier* batches minus a delay (unset before any). A row
counts in a window only if the window ends after its batch's watermark.

Given the whole arrival log as a table, the watermark of every batch is an
exclusive running maximum over arrival seconds. It is computed on the
per-second maxima (one row per arrival second, bounded by the time span, not by
the data volume) in two levels: a running maximum inside each arrival day,
plus the running maximum of the earlier days' maxima. The per-second table is
materialised in the checkpoint folder, so the rows are summed up once, and joined
back by arrival second, broadcast when its checked size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtide.operators.common import checked_broadcast

DAY_SECONDS = 86_400


def arrival_second(arrival_time: Column) -> Column:
    """Whole arrival second (epoch seconds) of a timestamp column."""
    return F.floor(F.unix_millis(arrival_time) / F.lit(1000)).cast("bigint")


def batch_watermarks(
    rows: DataFrame,
    second: Column,
    event_ms: Column,
    delay_ms: int,
    carried_max_ms: int | None = None,
) -> DataFrame:
    """(arrival_second, second_max, watermark_ms) for every arrival second present in ``rows``.

    ``carried_max_ms`` is the largest event time seen before ``rows`` (by a
    stream's earlier micro-batches); it seeds the running maximum.
    """
    per_second = (
        rows.select(second.alias("arrival_second"), event_ms.alias("event_ms"))
        .groupBy("arrival_second")
        .agg(F.max("event_ms").alias("second_max"))
        .withColumn("arrival_day", F.col("arrival_second") - F.pmod("arrival_second", F.lit(DAY_SECONDS)))
    )
    earlier_in_day = Window.partitionBy("arrival_day").orderBy("arrival_second").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_days = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    # Materialised, as the days' maxima and the result both read it.
    in_day = per_second.select(
        "arrival_second",
        "arrival_day",
        "second_max",
        F.max("second_max").over(earlier_in_day).alias("before_in_day"),
    ).checkpoint()
    day_prefix = (
        in_day.groupBy("arrival_day")
        .agg(F.max("second_max").alias("day_max"))
        .select("arrival_day", F.max("day_max").over(earlier_days).alias("before_day"))
    )
    carried = F.lit(carried_max_ms).cast("bigint")
    # One row a day, so it is small however much arrives.
    return in_day.join(F.broadcast(day_prefix), "arrival_day").select(
        "arrival_second",
        "second_max",
        (F.greatest("before_in_day", "before_day", carried) - F.lit(delay_ms)).alias("watermark_ms"),
    )


def attach_watermarks(keyed: DataFrame, marks: DataFrame, materialized: bool = False) -> DataFrame:
    """Join each row (with ``arrival_second``) to its second's ``watermark_ms``.

    ``marks`` is one row per arrival second, bounded by the time span rather
    than the data volume; it is materialised, counted and broadcast when small
    enough, else joined by shuffle.
    """
    lookup = checked_broadcast(marks.select("arrival_second", "watermark_ms"), materialized=materialized)
    return keyed.join(lookup, "arrival_second", "left")


def with_batch_watermark(
    rows: DataFrame,
    arrival_time: Column,
    event_ms: Column,
    delay_ms: int,
    carried_max_ms: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """``rows`` plus ``arrival_second`` and its batch's ``watermark_ms`` (null when unset).

    The rows are read twice (per-second maxima, then the join). With
    ``materialize`` they are checkpointed first, so an expensive upstream (JSON
    decoding) runs once; pass ``False`` when ``rows`` is already persisted.
    Select only the columns needed before calling this.
    """
    keyed = rows.withColumn("arrival_second", arrival_second(arrival_time))
    if materialize:
        keyed = keyed.checkpoint()
    marks = batch_watermarks(keyed, F.col("arrival_second"), event_ms, delay_ms, carried_max_ms)
    return attach_watermarks(keyed, marks)
