"""Sliding event-time window counts and Top-N per window.

Windows are half-open ``[end - size, end)`` and end on whole multiples of the
slide (epoch-aligned), so a record at time ``t`` lies in the ``size / slide``
windows whose end is a multiple of the slide in ``(t, t + size]``.

Plan, chosen for large inputs:

1. Count records per (key, pane) where a pane is one slide of event time. The
   partial aggregate runs before the shuffle, so the raw rows never move.
2. Copy each pane to the one or two *end blocks* (runs of ``size / slide``
   consecutive window ends) that its windows end in, and hash-partition on the
   block. The copy is at most 2x, not ``size / slide`` x.
3. Inside each block partition, turn each pane into two count changes (+n at
   its first window end in the block, -n after its last), take a running sum
   per (block, key) in end order, and expand each run of equal count to its
   window ends. This sorts two rows per pane instead of aggregating one row per
   pane and window end. The block is part of the grouping, running-sum and
   ranking keys, so none of them needs another exchange, and the ranking keeps
   only the top rows per window (``WindowGroupLimit``).

An optional per-row ``watermark`` column drops the windows whose end is at or
below it, which is how a stream admits a late row into its still-open windows
only. What late rows would add to the windows dropped can be counted alongside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtide.functions.report import leaderboard_text

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def _floor_div(x: Column, d: int) -> Column:
    """floor(x / d) for a bigint column and positive integer d."""
    return (x - F.pmod(x, F.lit(d))) / F.lit(d)


def _floor_div_long(x: Column, d: int) -> Column:
    return _floor_div(x, d).cast("bigint")


def window_panes(
    records: DataFrame,
    item: Column,
    time_ms: Column,
    size_ms: int = HOUR_MS,
    slide_ms: int = MINUTE_MS,
    watermark_ms: Column | None = None,
    late_too: bool = False,
) -> DataFrame:
    """Pane counts: (item_id, pane, first_end, last_end, n), end indices in slide units.

    ``first_end`` is the first window end index the rows count in; with a
    watermark it is the first end strictly above it. Rows that count in no window
    are dropped here. With ``late_too``, the windows that late rows missed follow as
    panes of their own, whose rows are in ``n_late`` and not in ``n``.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per_row = size_ms // slide_ms
    pane = _floor_div_long(time_ms, slide_ms)
    first_end = pane + F.lit(1)
    if watermark_ms is not None:
        above_wm = _floor_div_long(watermark_ms, slide_ms) + F.lit(1)
        first_end = F.when(watermark_ms.isNull(), first_end).otherwise(F.greatest(first_end, above_wm))
    rows = records.select(item.alias("item_id"), pane.alias("pane"), first_end.alias("first_end"))
    counts_somewhere = F.col("first_end") <= F.col("pane") + F.lit(per_row)
    panes = (
        (rows if late_too else rows.where(counts_somewhere))
        .groupBy("item_id", "pane", "first_end")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("last_end", F.col("pane") + F.lit(per_row))
    )
    if not late_too:
        return panes
    none = F.lit(0).cast("bigint")
    counted = F.struct("first_end", "last_end", "n", none.alias("n_late"))
    missed = F.struct(
        (F.col("pane") + F.lit(1)).alias("first_end"),
        F.least(F.col("first_end") - F.lit(1), "last_end").alias("last_end"),
        none.alias("n"),
        F.col("n").alias("n_late"),
    )
    return panes.select("item_id", "pane", F.inline(F.array(counted, missed))).where(F.col("first_end") <= F.col("last_end"))


def sliding_counts(
    records: DataFrame,
    item: Column,
    time_ms: Column,
    size_ms: int = HOUR_MS,
    slide_ms: int = MINUTE_MS,
    watermark_ms: Column | None = None,
    num_partitions: int | None = None,
    late_too: bool = False,
) -> DataFrame:
    """Counts per window and item: (end_block, window_end_ms, item_id, cnt).

    The counting is spread by ``end_block`` and item, so a busy hour with many
    items is shared by many tasks. Rows with a null item are not counted.
    With ``late_too``, ``late_cnt`` has the rows that the watermark kept out of the window.
    """
    panes = window_panes(records.where(item.isNotNull()), item, time_ms, size_ms, slide_ms, watermark_ms, late_too)
    return counts_of_panes(panes, size_ms, slide_ms, num_partitions)


def counts_of_panes(
    panes: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = MINUTE_MS, num_partitions: int | None = None
) -> DataFrame:
    """The window counts, as in :func:`sliding_counts`, of panes (item_id, first_end, last_end, n[, n_late])."""
    per_row = size_ms // slide_ms
    counts = {"n": "cnt"} | ({"n_late": "late_cnt"} if "n_late" in panes.columns else {})
    blocks = panes.withColumn(
        "end_block",
        F.explode(
            F.sequence(
                _floor_div_long(F.col("first_end"), per_row),
                _floor_div_long(F.col("last_end"), per_row),
            )
        ),
    )
    parts = [num_partitions] if num_partitions else []
    block_start = F.col("end_block") * F.lit(per_row)
    lo = F.greatest(F.col("first_end"), block_start)
    next_block = block_start + F.lit(per_row)
    # Each pane adds n to its window ends in the block: +n at the first, -n after the last if the block goes on.
    changes = blocks.repartition(*parts, "end_block", "item_id").select(
        "end_block",
        "item_id",
        F.explode(
            F.array(
                F.struct(lo.alias("at"), *[F.col(n) for n in counts]),
                F.struct((F.col("last_end") + F.lit(1)).alias("at"), *[(-F.col(n)).alias(n) for n in counts]),
            )
        ).alias("change"),
    ).where(F.col("change.at") < next_block)
    # The sums take in all changes at the same window end.
    along = Window.partitionBy("end_block", "item_id").orderBy("at")
    runs = changes.select("end_block", "item_id", "change.*").select(
        "end_block",
        "item_id",
        "at",
        *[
            F.sum(n).over(along.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(cnt)
            for n, cnt in counts.items()
        ],
        F.coalesce(F.lead("at").over(along), next_block).alias("next_at"),
    )
    # A run's count holds for every window end from its last change up to the next one.
    counted = sum((F.col(cnt) for cnt in counts.values()), F.lit(0)) > 0
    ends = runs.where((F.col("next_at") > F.col("at")) & counted).select(
        "end_block",
        F.explode(F.sequence(F.col("at"), F.col("next_at") - F.lit(1))).alias("end_index"),
        "item_id",
        *[F.col(cnt).cast("bigint").alias(cnt) for cnt in counts.values()],
    )
    return ends.select(
        "end_block", (F.col("end_index") * F.lit(slide_ms)).alias("window_end_ms"), "item_id", *counts.values()
    )


def top_n_per_window(
    counts: DataFrame, n: int = 5, keep_block: bool = False, parts: tuple[str, ...] = ("end_block",)
) -> DataFrame:
    """Keep the ``n`` items with the highest count per window, numbered from 1.

    Ties are broken by item in ascending code-point (binary) order. ``counts``
    comes from :func:`sliding_counts`. Each task first keeps its own ``n`` best per
    window, so only these are exchanged for the ranking. ``keep_block`` keeps ``end_block`` for a
    following per-window step. Windows are ranked separately for each value of ``parts``.
    """
    by_count = Window.partitionBy(*parts, "window_end_ms").orderBy(
        F.col("cnt").desc(), F.col("item_id").asc()
    )
    return (
        counts.withColumn("rnk", F.row_number().over(by_count))
        .where(F.col("rnk") <= n)
        .select(
            *(parts if keep_block else []),
            "window_end_ms",
            "item_id",
            "cnt",
            F.col("rnk").cast("bigint").alias("rnk"),
        )
    )


def window_reports(ranked: DataFrame) -> DataFrame:
    """One leaderboard block per window from ``top_n_per_window(..., keep_block=True)``.

    Each window holds at most N ranked rows, so collecting them is bounded.
    """
    return (
        ranked.groupBy("end_block", "window_end_ms")
        .agg(F.collect_list(F.struct("rnk", "item_id", "cnt")).alias("ranked"))
        .select("window_end_ms", leaderboard_text(F.col("window_end_ms"), F.col("ranked")).alias("report"))
    )


def counts_only(counts: DataFrame) -> DataFrame:
    return counts.select("window_end_ms", "item_id", "cnt")
