"""Topic partitions and consumer-group positions: audit, lag and resume points.

All results here are per topic partition (or per group and partition), so they
are small; the message table is only scanned with partial aggregation or joined
to a broadcast table of per-partition start offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.operators.common import checked_broadcast

PARTITION_KEY = ["topic", "partition"]


def partition_audit(envelope: DataFrame) -> DataFrame:
    """Per topic partition: messages (every row counts), smallest and largest offset."""
    return envelope.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def partition_extents(envelope: DataFrame) -> DataFrame:
    """Per topic partition: smallest present offset and log end (largest offset + 1)."""
    return envelope.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("min_offset"),
        (F.max("offset") + F.lit(1)).alias("log_end_offset"),
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each group's latest commit per topic partition.

    The latest is the largest ``commit_ts``; among equal times, the largest offset.
    """
    return offsets.groupBy("group_id", *PARTITION_KEY).agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed_offset")
    )


def resume_positions(envelope: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Where ``group_id`` resumes on each partition: (topic, partition, start_offset, log_end_offset).

    The committed offset is used when it lies between the partition's smallest
    present offset and its log end, inclusive; otherwise (or with no commit)
    reading starts at the log end.
    """
    commits = latest_commits(offsets.where(F.col("group_id") == group_id)).drop("group_id")
    extents = partition_extents(envelope)
    usable = F.col("committed_offset").between(F.col("min_offset"), F.col("log_end_offset"))
    return extents.join(commits, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        F.when(usable, F.col("committed_offset")).otherwise(F.col("log_end_offset")).alias("start_offset"),
        "log_end_offset",
    )


def read_from_positions(envelope: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after each partition's start offset.

    ``positions`` has one row per topic partition; it is materialised, measured
    and broadcast (a shuffle join above the limit). The same join works on a
    streaming envelope (stream-static join). The lowest start offset is a plain
    filter, so that files and row groups read long ago are skipped.
    """
    positions = positions.select(*PARTITION_KEY, "start_offset").checkpoint()
    lowest = positions.agg(F.min("start_offset")).first()[0] or 0
    starts = checked_broadcast(positions, materialized=True)
    return envelope.where(F.col("offset") >= lowest).join(starts, PARTITION_KEY).where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def reached_offsets(messages: DataFrame, positions: DataFrame, group_id: str, only_read: bool = False) -> DataFrame:
    """Commits of ``group_id`` after it read ``messages``: the next offset of each partition in ``positions``.

    Partitions without messages stay at their start offset, or with ``only_read`` are left out.
    """
    read = messages.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))
    return positions.join(read, PARTITION_KEY, "inner" if only_read else "left").select(
        F.lit(group_id).alias("group_id"),
        *PARTITION_KEY,
        F.coalesce("next_offset", "start_offset").alias("committed_offset"),
        F.current_timestamp().alias("commit_ts"),
    )


def group_lag(envelope: DataFrame, offsets: DataFrame) -> DataFrame:
    """Every group's committed offset, log end and lag on every topic partition.

    The rows are (groups of ``offsets``) x (partitions of ``envelope``); the
    group list is a scalar subquery (one array, bounded by the number of
    consumer groups) exploded next to each partition.
    """
    extents = partition_extents(envelope)
    groups = offsets.select(F.array_sort(F.collect_set("group_id"))).scalar()
    per_group = extents.select("*", F.explode(groups).alias("group_id"))
    commits = latest_commits(offsets)
    joined = per_group.join(commits, ["group_id", *PARTITION_KEY], "left")
    return joined.select(
        "group_id",
        *PARTITION_KEY,
        "committed_offset",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
    )
