"""The streaming trending job: window edges, ties, late rows, restarts and the quarantine.

Each delivery below is one arrival second and one new file; after every file the
job is started again from its checkpoint and runs until caught up.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ringtide.operators.watermark import batch_watermarks

ORIGIN = 1704067200000  # 2024-01-01 00:00:00 UTC, in epoch ms
MIN = 60_000

# (answer, ms after ORIGIN) per delivery; made-up chat records for the test.
DELIVERIES = [
    [("answer-a", 0), ("answer-a", 30000), ("answer-b", 59999)],
    [("answer-b", 60000), ("answer-c", 69999)],
    [("answer-b", 50000)],
    [("answer-c", 70000)],
    [("answer-d", 20000)],
    [("fallback", 135000)],
    [("answer-z", 7200000)],
    [("answer-e", 10000)],
]


def _ranked(df):
    return {(r.window_end_ms - ORIGIN) // MIN: [(r.item_id[-1], r.cnt) for r in sorted(g, key=lambda x: x.rnk)]
            for r, g in _group(df.collect())}


def _group(rows):
    by_end = {}
    for r in rows:
        by_end.setdefault(r.window_end_ms, []).append(r)
    return [(g[0], g) for g in by_end.values()]


def test_unreadable_state_is_an_error(spark, tmp_path):
    from ringtide.streaming.windowed import WindowedCountState

    folder = tmp_path / "state" / "max" / "batch_id=0"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        WindowedCountState(spark, str(tmp_path / "state")).last_batch_id()
    assert WindowedCountState(spark, str(tmp_path / "none")).last_batch_id() is None


def test_watermarks_follow_earlier_seconds_across_days(spark):
    day = 86_400
    rows = [(day - 1, 9000), (day - 1, 7000), (day, 5000), (day + 1, 20000), (3 * day, None), (3 * day + 5, 1), (None, 30000)]
    seconds = spark.createDataFrame(rows, "second bigint, event_ms bigint")
    for carried, first in ((None, None), (8000, 7000)):
        marks = batch_watermarks(
            seconds.where("second is not null"), F.col("second"), F.col("event_ms"), 1000, carried
        )
        assert {tuple(r) for r in marks.collect()} == {
            (day - 1, 9000, first), (day, 5000, 8000), (day + 1, 20000, 8000), (3 * day, None, 19000), (3 * day + 5, 1, 19000)
        }
    # A record without an arrival time has no mark of its own, and comes before all days.
    unknown = batch_watermarks(seconds, F.col("second"), F.col("event_ms"), 1000)
    assert {r.arrival_second: r.watermark_ms for r in unknown.collect()} == dict.fromkeys(
        (day - 1, day, day + 1, 3 * day, 3 * day + 5), 29000
    )
    plan = unknown._jdf.queryExecution().optimizedPlan().toString()
    assert "event_ms" not in plan
