"""Report text, the ranking table's idempotent appends, consumer offsets and message keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ringtide.functions.report import leaderboard_text
from ringtide.operators.offsets import group_lag, resume_positions
from ringtide.operators.sequence import with_global_index
from ringtide.operators.sink import ParquetRankingSink, append_new_rankings, write_text_reports

ORIGIN = 1704067200000  # 2024-01-01 00:00:00 UTC


def test_leaderboard_block_is_exact(spark):
    ranked = spark.createDataFrame(
        [(ORIGIN + 60000, 1, "answer-a", 2), (ORIGIN + 60000, 2, "answer-b", 2)],
        "end bigint, rnk bigint, item_id string, cnt bigint",
    )
    block = (
        ranked.groupBy("end")
        .agg(F.collect_list(F.struct("rnk", "item_id", "cnt")).alias("r"))
        .select(leaderboard_text(F.col("end"), F.col("r")))
        .first()[0]
    )
    assert block == (
        "===================================\n"
        "窗口结束时间：2024-01-01 00:01:00.0\n"
        "NO 1: 问题 = answer-a 热门度 = 2\n"
        "NO 2: 问题 = answer-b 热门度 = 2\n"
        "===============================\n\n"
    )


def test_ranking_table_appends_each_window_item_once(spark, tmp_path):
    end = dt.datetime(2024, 3, 4, 1, 0, tzinfo=dt.timezone.utc)
    sink = ParquetRankingSink(spark, str(tmp_path / "ranking"))
    # Existing rows, one of them stored twice by a retried batch.
    sink.seed(
        spark.createDataFrame(
            [("answer-0", 5, end), ("answer-0", 5, end), ("answer-1", 4, end)],
            "item_id string, buy_count bigint, create_date timestamp",
        )
    )
    end_ms = int(end.timestamp() * 1000)
    ranked = spark.createDataFrame(
        [(end_ms, "answer-0", 9, 1), (end_ms, "answer-2", 3, 2), (end_ms + 60000, "answer-0", 8, 1)],
        "window_end_ms bigint, item_id string, cnt bigint, rnk bigint",
    )
    first = append_new_rankings(ranked, sink)
    assert sorted((r.item_id, r.buy_count) for r in first.collect()) == [("answer-0", 8), ("answer-2", 3)]
    again = append_new_rankings(ranked, sink)
    assert again.count() == 0
    assert sink.read().count() == 5


def test_consumer_positions_and_lag(spark):
    topic = spark.createDataFrame(
        [("t", p, o) for p in (0, 1, 2) for o in range(10, 20)], "topic string, partition int, offset bigint"
    )
    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 12, t0),
            ("g", "t", 0, 15, t0 + dt.timedelta(hours=1)),
            ("g", "t", 0, 14, t0 + dt.timedelta(hours=1)),  # same time, smaller offset: not the latest
            ("g", "t", 1, 25, t0),  # beyond the log end
            ("h", "t", 2, 3, t0),  # before the first offset still present
        ],
        "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp",
    )
    starts = {r.partition: r.start_offset for r in resume_positions(topic, commits, "g").collect()}
    assert starts == {0: 15, 1: 20, 2: 20}
    lag = {(r.group_id, r.partition): (r.committed_offset, r.lag) for r in group_lag(topic, commits).collect()}
    assert lag == {
        ("g", 0): (15, 5),
        ("g", 1): (25, -5),
        ("g", 2): (None, None),
        ("h", 0): (None, None),
        ("h", 1): (None, None),
        ("h", 2): (3, 17),
    }


def test_global_index_is_dense_in_arrival_order(spark):
    t = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(t + dt.timedelta(seconds=i // 7), i % 3, 1000 - i) for i in range(500)]
    df = spark.createDataFrame(rows, "broker_time timestamp, partition int, offset bigint").repartition(5)
    indexed = with_global_index(df, ["broker_time", "partition", "offset"], "idx").collect()
    ordered = sorted(indexed, key=lambda r: (r.broker_time, r.partition, r.offset))
    assert [r.idx for r in ordered] == list(range(500))


def test_resumed_group_continues_where_it_stopped(spark, sf_small):
    from ringtide.plans.topic import TRENDING_GROUP, resume_group
    from ringtide.sources.tables import read_table

    topic, offsets = read_table(spark, sf_small, "chat_messages"), read_table(spark, sf_small, "group_offsets")
    first, commits = resume_group(topic, offsets, TRENDING_GROUP)
    again, _ = resume_group(topic, commits, TRENDING_GROUP)
    assert first.count() > 0 and again.count() == 0


def test_report_files_hold_the_blocks_as_they_are(spark, tmp_path):
    block = "===\nNO 1\n===\n\n"
    write_text_reports(spark.createDataFrame([(block,)], "report string"), str(tmp_path / "text"))
    assert "".join(part.read_text() for part in (tmp_path / "text").glob("part-*")) == block
