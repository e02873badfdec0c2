"""The ranking sink table: (item_id, buy_count, create_date) rows, appended per window.

Each ranked row becomes ``(item_id, buy_count = cnt, create_date = window end)``;
the rank is not stored. The table has no key and may already hold repeated
rows, so appends are made idempotent by an anti join on ``(create_date,
item_id)`` against the rows already stored in the batch's time range: a
retried or replayed batch adds nothing, and existing rows are never touched.

Two table implementations share that logic: a JDBC table (the production
database) and a Parquet folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SINK_COLUMNS = ["item_id", "buy_count", "create_date"]


def ranking_rows(ranked: DataFrame) -> DataFrame:
    """Sink rows of ranked windows (window_end_ms, item_id, cnt[, rnk])."""
    return ranked.select(
        F.col("item_id").cast("string").alias("item_id"),
        F.col("cnt").cast("bigint").alias("buy_count"),
        F.timestamp_millis(F.col("window_end_ms")).alias("create_date"),
    )


class ParquetRankingSink:
    """The ranking table as a Parquet folder (append-only)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def seed(self, rows: DataFrame) -> None:
        """Write the table's initial contents (used when the table starts from a copy)."""
        rows.select(*SINK_COLUMNS).write.mode("errorifexists").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            "item_id STRING, buy_count BIGINT, create_date TIMESTAMP"
        ).parquet(self.path)

    def stored_keys(self, lo, hi) -> DataFrame:
        return self.read().where(F.col("create_date").between(lo, hi)).select("create_date", "item_id")

    def append(self, rows: DataFrame) -> None:
        rows.select(*SINK_COLUMNS).write.mode("append").parquet(self.path)


class JdbcRankingSink:
    """The ranking table in a database reached through Spark's JDBC data source.

    The caller supplies the URL, table name and connection properties (user,
    password, driver). The time-range filter on reads is pushed to the database.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str]):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties).select(
            F.col("itemId").alias("item_id"),
            F.col("buyCount").alias("buy_count"),
            F.col("createDate").alias("create_date"),
        )

    def stored_keys(self, lo, hi) -> DataFrame:
        return self.read().where(F.col("create_date").between(lo, hi)).select("create_date", "item_id")

    def append(self, rows: DataFrame) -> None:
        (
            rows.select(
                F.col("item_id").alias("itemId"),
                F.col("buy_count").alias("buyCount"),
                F.col("create_date").alias("createDate"),
            )
            .write.option("batchsize", "1000")
            .jdbc(self.url, self.table, mode="append", properties=self.properties)
        )


def append_new_rankings(ranked: DataFrame, sink) -> DataFrame:
    """Append the sink rows of ``ranked`` that the table doesn't hold yet; return them.

    The new rows are materialised once (checkpoint) before the write, so the
    anti join reads the table as it was before this append.
    """
    rows = ranking_rows(ranked).checkpoint()
    bounds = rows.agg(F.min("create_date").alias("lo"), F.max("create_date").alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    stored = sink.stored_keys(bounds["lo"], bounds["hi"]).distinct()
    new_rows = rows.join(stored, ["create_date", "item_id"], "left_anti").select(*SINK_COLUMNS).checkpoint()
    sink.append(new_rows)
    return new_rows


def write_text_reports(reports: DataFrame, folder: str) -> None:
    """Write each window's ``report`` to text files, exactly as it is, replacing what ``folder`` holds.

    The text writer ends every row with a newline, which stands for the block's last one.
    """
    block = F.expr("substring(report, 1, length(report) - 1)")
    reports.select(block.alias("report")).write.mode("overwrite").option("lineSep", "\n").text(folder)
