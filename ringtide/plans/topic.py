"""Topic jobs: partition audit, consumer-group lag and resume from committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.operators.common import landed
from ringtide.operators.offsets import (
    group_lag,
    partition_audit,
    reached_offsets,
    read_from_positions,
    resume_positions,
)
from ringtide.session import use_utc
from ringtide.sources.tables import read_table

# The consumer group of the trending job.
TRENDING_GROUP = "trend-topn-job"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "chat_messages")


def topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic partition and the offsets they span."""
    return partition_audit(_topic(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer group's committed offset, log end and lag on every partition."""
    return group_lag(_topic(spark, tables_dir), read_table(spark, tables_dir, "group_offsets"))


def resume_group(envelope: DataFrame, offsets: DataFrame, group_id: str) -> tuple[DataFrame, DataFrame]:
    """Read what a restarted group has not read yet; return the messages and the offset table with its new commits.

    Reading starts at the committed offset, or without a usable one at the log end.
    """
    positions = resume_positions(envelope, offsets, group_id)
    messages = landed(read_from_positions(envelope, positions), "resumed_messages")
    commits = reached_offsets(messages, positions, group_id)
    return messages, landed(offsets.select(commits.columns).unionByName(commits), "group_offsets")


def consumer_resume(spark: SparkSession, tables_dir: str, group_id: str = TRENDING_GROUP) -> DataFrame:
    """Messages a restarted consumer group reads; the offsets it reached are committed."""
    messages, _ = resume_group(_topic(spark, tables_dir), read_table(spark, tables_dir, "group_offsets"), group_id)
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


# DuckDB reference SQL over the table views, used by the tests as an independent check.
TOPIC_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset
FROM chat_messages GROUP BY 1, 2"""

_LATEST_COMMITS_CTE = """
latest AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
  FROM group_offsets GROUP BY 1, 2, 3
), extents AS (
  SELECT topic, "partition", min("offset") AS min_offset, max("offset") + 1 AS log_end_offset
  FROM chat_messages GROUP BY 1, 2
)"""

CONSUMER_LAG_SQL = (
    "WITH" + _LATEST_COMMITS_CTE + """
SELECT g.group_id, e.topic, e."partition", l.committed_offset, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag
FROM (SELECT DISTINCT group_id FROM group_offsets) g, extents e
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l."partition" = e."partition\""""
)

# Where the trending job's consumer group resumes on each partition.
RESUME_STARTS_CTE = _LATEST_COMMITS_CTE + """,
starts AS (
  SELECT e.topic, e."partition",
         CASE WHEN l.committed_offset BETWEEN e.min_offset AND e.log_end_offset
              THEN l.committed_offset ELSE e.log_end_offset END AS start_offset
  FROM extents e LEFT JOIN latest l
    ON l.group_id = 'trend-topn-job' AND l.topic = e.topic AND l."partition" = e."partition"
)"""

CONSUMER_RESUME_SQL = (
    "WITH" + RESUME_STARTS_CTE + """
SELECT m.topic, m."partition", m."offset",
       CASE WHEN m.key IS NULL THEN NULL ELSE decode(m.key) END AS key,
       CASE WHEN m.value IS NULL THEN NULL ELSE decode(m.value) END AS value
FROM chat_messages m JOIN starts s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE m."offset" >= s.start_offset"""
)

TOPIC_AUDIT_HISTORY_SQL = """
WITH seconds AS (
  SELECT topic, "partition", date_trunc('second', "timestamp") AS second_start,
         count(*) AS n, min("offset") AS low, max("offset") AS high
  FROM chat_messages GROUP BY ALL
)
SELECT topic, "partition", second_start, CAST(sum(n) OVER so_far AS BIGINT) AS n_records,
       min(low) OVER so_far AS min_offset, max(high) OVER so_far AS max_offset
FROM seconds WINDOW so_far AS (PARTITION BY topic, "partition" ORDER BY second_start)"""
